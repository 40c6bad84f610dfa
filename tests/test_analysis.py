"""The whole analysis in one job, and the questions asked about its results; runs and logs are made up for the test."""

from __future__ import annotations

import os

import pytest

from patchlens.operators import events
from patchlens.operators.runs import runs_to_repeat
from patchlens.plans import jobs
from patchlens.plans import store as st
from patchlens.sources.tables import SCHEMAS
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def test_analysis_writes_every_result_as_its_own_job_gives_it(spark, odd, scratch):
    out = os.path.join(scratch, "out")
    counts = {r["result"]: r["row_count"] for r in jobs.reproduce_analysis(spark, odd, out=out).collect()}
    assert counts == {name: getattr(jobs, name)(spark, odd).count() for name in (
        "version_rollout", "throughput_timeline", "throughput_overview", "worker_timeline", "sync_time_distribution",
        "stall_vs_memory", "patch_cost_by_size", "latency_breakdown", "deadlock_summary")}
    assert spark.read.parquet(f"{out}/results/latency_cutout").columns == jobs.latency_cutout(spark, odd).columns
    assert_same_rows(st.store_row_counts(spark, f"{out}/store"), odd, st.STORE_ROW_COUNTS_SQL)


def test_store_counts_go_by_short_table_names(spark, odd):
    found = jobs.store_row_counts(spark, odd)
    names = {r["table_name"] for r in found.select("table_name").distinct().collect()}
    assert names <= {"run", "benchmark", "latencies", "benchmark_log_warmup", "benchmark_log_done", "patch_file", "patch_elf", "birth", "death", "apply", "finished",
                     "migrated", "quiescence", "reach_quiescence", "as_new", "as_delete", "as_switch", "patched", "vma"}
    assert {"run", "apply", "finished"} <= names


def test_missing_runs_are_counted_against_the_best_commit(spark):
    rows = [("s/w/c1/0-5-1-8", True), ("s/w/c1/1-5-1-8", True), ("s/w/c1/2-5-1-8", False), ("s/w/c2/0-5-1-8", None), ("s/w/c2/0-5.0-1-8", False),
            ("s/v/c1/0-9", False), ("s/w/c3/x-5-1-8", True), ("s/w/c3", True)]
    manifests = spark.createDataFrame([(path, None, {"success": ok}, None) for path, ok in rows], SCHEMAS["run_manifests"])
    assert sorted(map(tuple, runs_to_repeat(manifests).collect())) == [
        ("s/v", "c1", "9", 1, 0, 1, 1), ("s/w", "c1", "5.0-1-8", 0, 0, 1, 1), ("s/w", "c2", "5-1-8", 1, 0, 2, 2), ("s/w", "c2", "5.0-1-8", 1, 0, 1, 1)]


def test_phases_are_ranged_per_mode_and_page_table(spark):
    cycle = ['- [apply, 1.0, global, 2, "(null)"]', '- [address-space-new, 3.0, "(null)"]', '- [reach-quiescence-point, 2.0, "t", "(null)", 7]', '- [migrated, 1.5, 1, "t", "(null)", 7]']
    logs = {
        "s/a/c/1/runtime_log": [*cycle, '- [address-space-new, 5.0, "(null)"]'], "s/a/c/2/runtime_log": cycle[:2],
        "redis-patches/patch-k/rt_log_1": cycle[:2], "redis-breakdown/k/rt_log_0_5": ["[VmPTE 0, 137]", *cycle[:2], "- [patched, 9.0, x]"], "one-by-one/t/rt_log": cycle}
    log = spark.createDataFrame([(path, i, line) for path, lines in logs.items() for i, line in enumerate(lines)], SCHEMAS["event_log"])
    manifests = spark.createDataFrame([("s/a/c/1", None, {"patch": {"global_quiescence": True}}, None)], SCHEMAS["run_manifests"])
    parsed = events.parse_events(log)
    found = events.phase_cost_by_mode(parsed, manifests, events.redis_runs(log, parsed)).collect()
    assert {tuple(r) for r in found} == {
        ("s", True, None, "as_new", 2, 3.0, 5.0), ("s", True, None, "reach_quiescence", 1, 2.0, 2.0), ("s", True, None, "switch", 1, -0.5, -0.5), ("s", None, None, "as_new", 1, 3.0, 3.0),
        ("redis", True, None, "as_new", 1, 3.0, 3.0), ("redis", False, "0.1MB PTE", "as_new", 1, 3.0, 3.0), ("redis", False, "0.1MB PTE", "patched", 1, 9.0, 9.0)}
