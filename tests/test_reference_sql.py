"""Each job against its reference SQL, on the sf0.01 tables and on the odd-rows copy."""

from __future__ import annotations

import os

import pytest

from patchlens.operators import artifacts, events, figures, fork, markers, objects, quality, requests, rollout, runs, sync, triage
from patchlens.plans import jobs
from tests.compare import assert_same_rows

CASES = [
    (jobs.discover_runs, runs.DISCOVER_RUNS_SQL),
    (jobs.load_run_catalog, runs.LOAD_RUN_CATALOG_SQL),
    (jobs.status_disagreements, runs.STATUS_DISAGREEMENTS_SQL),
    (jobs.run_labels, runs.RUN_LABELS_SQL),
    (jobs.select_versions, runs.SELECT_ALL_VERSIONS_SQL),
    (jobs.patch_time_order, runs.PATCH_TIME_ORDER_SQL),
    (jobs.read_workload_configs, runs.WORKLOAD_CONFIGS_SQL),
    (jobs.run_bounds, markers.RUN_BOUNDS_SQL),
    (jobs.load_worker_markers, markers.LOAD_WORKER_MARKERS_SQL),
    (jobs.load_benchmark_windows, markers.LOAD_BENCHMARK_WINDOWS_SQL),
    (jobs.load_request_log, requests.LOAD_REQUEST_LOG_SQL),
    (jobs.throughput_per_run, requests.THROUGHPUT_PER_RUN_SQL),
    (jobs.request_buckets, requests.REQUEST_BUCKETS_SQL),
    (jobs.latency_summary, requests.LATENCY_SUMMARY_SQL),
    (jobs.tail_threshold, requests.TAIL_THRESHOLD_SQL),
    (jobs.split_tail, requests.SPLIT_TAIL_SQL),
    (jobs.requests_around_patch, requests.REQUESTS_AROUND_PATCH_SQL),
    (jobs.request_intervals, requests.REQUEST_INTERVALS_SQL),
    (jobs.load_event_tables, events.LOAD_EVENT_TABLES_SQL),
    (jobs.event_parse_rejects, events.EVENT_PARSE_REJECTS_SQL),
    (jobs.patch_cycles, events.PATCH_CYCLES_SQL),
    (jobs.thread_switch_cost, events.THREAD_SWITCH_COST_SQL),
    (jobs.phase_breakdown, events.PHASE_BREAKDOWN_SQL),
    (jobs.memory_map_summary, events.MEMORY_MAP_SUMMARY_SQL),
    (jobs.page_table_class, events.PAGE_TABLE_CLASS_SQL),
    (jobs.load_redis_patch_times, events.LOAD_REDIS_PATCH_TIMES_SQL),
    (jobs.migration_span, events.MIGRATION_SPAN_SQL),
    (jobs.latency_breakdown, jobs.LATENCY_BREAKDOWN_SQL),
    (jobs.sync_time_distribution, sync.SYNC_TIME_DISTRIBUTION_SQL),
    (jobs.sync_time_box_stats, sync.SYNC_TIME_BOX_STATS_SQL),
    (jobs.sync_time_whiskers, sync.SYNC_TIME_WHISKERS_SQL),
    (jobs.finished_extremes, sync.FINISHED_EXTREMES_SQL),
    (jobs.deadlock_summary, sync.DEADLOCK_SUMMARY_SQL),
    (jobs.thread_block_intervals, sync.THREAD_BLOCK_INTERVALS_SQL),
    (jobs.throughput_timeline, figures.THROUGHPUT_TIMELINE_SQL),
    (jobs.throughput_range, figures.THROUGHPUT_RANGE_SQL),
    (jobs.throughput_overview, figures.THROUGHPUT_OVERVIEW_SQL),
    (jobs.strategy_comparison, figures.STRATEGY_COMPARISON_SQL),
    (jobs.peak_requests, figures.PEAK_REQUESTS_SQL),
    (jobs.worker_timeline, figures.WORKER_TIMELINE_SQL),
    (jobs.load_patch_files, artifacts.LOAD_PATCH_FILES_SQL),
    (jobs.load_patch_sections, artifacts.LOAD_PATCH_SECTIONS_SQL),
    (jobs.artifact_footprint, artifacts.ARTIFACT_FOOTPRINT_SQL),
    (jobs.patch_cost_by_size, artifacts.PATCH_COST_BY_SIZE_SQL),
    (jobs.size_time_trend, artifacts.SIZE_TIME_TREND_SQL),
    (jobs.load_fork_trials, fork.LOAD_FORK_TRIALS_SQL),
    (jobs.action_stall, fork.ACTION_STALL_SQL),
    (jobs.stall_vs_memory, fork.STALL_VS_MEMORY_SQL),
    (jobs.request_start_gaps, fork.REQUEST_START_GAPS_SQL),
    (jobs.address_space_cost_range, fork.ADDRESS_SPACE_COST_RANGE_SQL),
    (jobs.load_rollout_trace, rollout.LOAD_ROLLOUT_TRACE_SQL),
    (jobs.trim_percentile_band, rollout.TRIM_PERCENTILE_BAND_SQL),
    (jobs.version_rollout, rollout.VERSION_ROLLOUT_SQL),
    (jobs.clean_commit_lists, triage.CLEAN_COMMIT_LISTS_SQL),
    (jobs.commit_funnel, triage.COMMIT_FUNNEL_SQL),
    (jobs.commit_list_drift, triage.COMMIT_LIST_DRIFT_SQL),
    (jobs.order_commits_by_history, triage.ORDER_COMMITS_BY_HISTORY_SQL),
    (jobs.build_outcomes, triage.BUILD_OUTCOMES_SQL),
    (jobs.test_failures, triage.TEST_FAILURES_SQL),
    (jobs.test_regressions, triage.TEST_REGRESSIONS_SQL),
    (jobs.parse_stack_samples, triage.PARSE_STACK_SAMPLES_SQL),
    (jobs.parse_disassembly, triage.PARSE_DISASSEMBLY_SQL),
    (jobs.changed_functions, triage.CHANGED_FUNCTIONS_SQL),
    (jobs.changed_objects, triage.CHANGED_OBJECTS_SQL),
    (jobs.patched_object_pairs, triage.PATCHED_OBJECT_PAIRS_SQL),
    (jobs.stack_reachability, triage.STACK_REACHABILITY_SQL),
    (jobs.call_path_reachability, triage.CALL_PATH_REACHABILITY_SQL),
    (jobs.patch_work_list, objects.PATCH_WORK_LIST_SQL),
    (jobs.commit_reachability, triage.COMMIT_REACHABILITY_SQL),
    (jobs.commit_triage, triage.COMMIT_TRIAGE_SQL),
    (jobs.validate_store, quality.VALIDATE_STORE_SQL),
]

# Some cases occur only at sf0.1: the smaller copies log no failing test and
# have no fork trial without an action line.
TRIAGE = [
    c for c in CASES if c[1] in {
        triage.TEST_FAILURES_SQL, triage.TEST_REGRESSIONS_SQL, triage.COMMIT_TRIAGE_SQL, triage.COMMIT_LIST_DRIFT_SQL,
        triage.STACK_REACHABILITY_SQL, triage.BUILD_OUTCOMES_SQL, triage.CHANGED_FUNCTIONS_SQL,
        quality.VALIDATE_STORE_SQL}]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_dir, folder, job, sql):
    root = os.path.join(data_dir, folder)
    assert_same_rows(job(spark, root), root, sql)


@pytest.mark.parametrize("job,sql", TRIAGE, ids=[c[0].__name__ for c in TRIAGE])
def test_triage_matches_reference_sql_at_larger_scale(spark, data_dir, job, sql):
    root = os.path.join(data_dir, "sf0.1")
    assert_same_rows(job(spark, root), root, sql)
