"""Jobs: each reads the raw tables below ``root`` and returns one result DataFrame.

Every job has the signature ``job(spark, root, ...)``; optional keyword
arguments tune parameters or name output folders. Loading jobs always write
their tables, to ``out`` or else to a fresh folder below the checkpoint
folder, and return the main table read back from what they wrote. Nothing is
collected on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchlens.functions.labels import with_labels
from patchlens.operators import artifacts, events, figures, fork, manifests, markers, objects, overlap, quality, requests, rollout, runs, sync, triage
from patchlens.session import scratch_path
from patchlens.sources.reports import write_concurrently, write_parquet
from patchlens.sources.tables import Tables


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def _out(spark: SparkSession, out: str | None, kind: str) -> str:
    """The folder a loading job writes to: ``out``, or a fresh one below the checkpoint folder."""
    return out or scratch_path(spark, kind)


# Runs and manifests

def discover_runs(spark: SparkSession, root: str) -> DataFrame:
    return runs.discover_runs(_t(spark, root).run_manifests)


def load_run_catalog(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes ``out/run`` and ``out/run_quarantine``; returns the run table."""
    table, quarantine = runs.run_catalog(_t(spark, root).run_manifests)
    out = _out(spark, out, "run-catalog")
    write_parquet({f"{out}/run": table, f"{out}/run_quarantine": quarantine})
    return spark.read.parquet(f"{out}/run")


def load_manifest_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Decodes the YAML manifests; writes ``out/run`` and ``out/run_quarantine``; returns the run table."""
    out = _out(spark, out, "manifest-files")
    files = _t(spark, root).manifest_files
    write_parquet({f"{out}/decoded_manifests": files.select("run_path", manifests.decoded(F.col("text")).alias("m"))})
    table, quarantine = manifests.manifest_catalog(spark.read.parquet(f"{out}/decoded_manifests"))
    write_parquet({f"{out}/run": table, f"{out}/run_quarantine": quarantine})
    return spark.read.parquet(f"{out}/run")


def run_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    return runs.run_fingerprint(_t(spark, root).run_manifests)


def read_workload_configs(spark: SparkSession, root: str) -> DataFrame:
    return runs.workload_configs(_t(spark, root).run_manifests)


def status_disagreements(spark: SparkSession, root: str) -> DataFrame:
    return runs.status_disagreements(_t(spark, root).run_manifests)


def run_labels(spark: SparkSession, root: str) -> DataFrame:
    return with_labels(_t(spark, root).run_manifests).select(
        "run_path", "strategy", "workload_key", "workload", "is_big", "thread_model", "db_cores", "client_cores")


def core_counts(spark: SparkSession, root: str) -> DataFrame:
    """Server and client core counts per run."""
    return run_labels(spark, root).select("run_path", "db_cores", "client_cores")


def select_versions(spark: SparkSession, root: str, commits: Sequence[str] = ()) -> DataFrame:
    return runs.select_versions(spark, _t(spark, root).run_manifests, commits)


def runs_to_repeat(spark: SparkSession, root: str) -> DataFrame:
    return runs.runs_to_repeat(_t(spark, root).run_manifests)


def patch_time_order(spark: SparkSession, root: str) -> DataFrame:
    return runs.patch_time_order(_t(spark, root).run_manifests)


# Markers

def run_bounds(spark: SparkSession, root: str) -> DataFrame:
    return markers.run_bounds(_t(spark, root).marker_log)


def load_benchmark_windows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes and returns the benchmark table ``out/benchmark``."""
    t = _t(spark, root)
    table = markers.benchmark_windows(t.marker_log, runs.workload_configs(t.run_manifests))
    out = _out(spark, out, "benchmark")
    write_parquet({f"{out}/benchmark": table})
    return spark.read.parquet(f"{out}/benchmark")


WORKER_TABLES = {"warmup": "benchmark_log_warmup", "done": "benchmark_log_done"}


def load_worker_markers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes the warm-up and done tables; returns both, read back, with their ``phase``."""
    table = markers.worker_markers(_t(spark, root).marker_log)
    out = _out(spark, out, "worker-markers")
    write_parquet({f"{out}/{name}": table.filter(F.col("phase") == phase).drop("phase")
                   for phase, name in WORKER_TABLES.items()})
    frames = [spark.read.parquet(f"{out}/{name}").withColumn("phase", F.lit(phase))
              for phase, name in WORKER_TABLES.items()]
    return frames[0].unionByName(frames[1]).select(*table.columns)


# Requests

def load_request_log(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes ``out/latencies`` and ``out/latencies_quarantine``; returns the latencies table."""
    t = _t(spark, root)
    table, quarantine = requests.load_request_log(t.request_log, t.marker_log)
    out = _out(spark, out, "latencies")
    write_parquet({f"{out}/latencies": table, f"{out}/latencies_quarantine": quarantine})
    return spark.read.parquet(f"{out}/latencies")


def throughput_per_run(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return requests.throughput_per_run(t.request_log, t.marker_log)


def request_buckets(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return requests.request_buckets(t.request_log, t.marker_log)


def latency_summary(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return requests.latency_summary(t.request_log, t.marker_log)


def tail_threshold(spark: SparkSession, root: str) -> DataFrame:
    return requests.tail_threshold(_t(spark, root).request_log)


def tail_threshold_approx(spark: SparkSession, root: str) -> DataFrame:
    return requests.tail_threshold_approx(_t(spark, root).request_log)


def split_tail(spark: SparkSession, root: str) -> DataFrame:
    return requests.split_tail(_t(spark, root).request_log)


def sample_requests(spark: SparkSession, root: str, rate: float = requests.SAMPLE_RATE) -> DataFrame:
    return requests.sample_requests(_t(spark, root).request_log, rate=rate)


def requests_around_patch(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return requests.requests_around_patch(t.request_log, t.marker_log, t.run_manifests)


def request_intervals(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return requests.request_intervals(t.request_log, t.marker_log)


# Figures

def throughput_timeline(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return figures.throughput_timeline(t.request_log, t.marker_log, t.run_manifests)


def throughput_range(spark: SparkSession, root: str) -> DataFrame:
    return figures.throughput_range(throughput_timeline(spark, root))


def throughput_overview(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return figures.throughput_overview(t.request_log, t.marker_log, t.run_manifests)


def strategy_comparison(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return figures.strategy_comparison(t.request_log, t.marker_log, t.run_manifests)


def peak_requests(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return figures.peak_requests(t.request_log, t.marker_log, t.run_manifests)


def latency_cutout(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return figures.latency_cutout(t.request_log, t.marker_log, t.run_manifests, events.parse_events(t.event_log))


def worker_timeline(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return figures.worker_timeline(t.request_log, t.marker_log, events.parse_events(t.event_log), t.run_manifests)


# Runtime log events

def _events(spark: SparkSession, root: str) -> DataFrame:
    return events.parse_events(_t(spark, root).event_log)


def _all_events(spark: SparkSession, root: str) -> DataFrame:
    """Events of the benchmark runs' logs and of the Redis logs."""
    t = _t(spark, root)
    return events.parse_events(t.event_log.unionByName(t.redis_logs))


def patch_cycle_report(spark: SparkSession, root: str) -> DataFrame:
    """Threads expected, stopped and migrated per patch cycle of every log, and whether it got stuck."""
    return events.patch_cycle_report(_all_events(spark, root))


def thread_switch_by_cycle(spark: SparkSession, root: str) -> DataFrame:
    """Switch time of every thread in every patch cycle."""
    return events.thread_switch_by_cycle(_all_events(spark, root))


def load_event_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes one table per event kind and ``out/event_rejects_per_log``; returns all kept events.

    The log is parsed once: the parse is written first and the twelve
    tables are projections of it.
    """
    t = _t(spark, root)
    out = _out(spark, out, "events")
    write_parquet({f"{out}/parsed_events": events.parse_events(t.event_log)})
    parsed = spark.read.parquet(f"{out}/parsed_events")
    write_parquet({
        **{f"{out}/{name}": events.event_table(parsed, kind) for kind, name in events.EVENT_TABLES.items()},
        f"{out}/event_rejects_per_log": events.rejects_per_log(t.event_log),
    })
    return parsed


def event_parse_rejects(spark: SparkSession, root: str) -> DataFrame:
    return events.event_parse_rejects(_t(spark, root).event_log)


def patch_cycles(spark: SparkSession, root: str) -> DataFrame:
    return events.patch_cycles(_events(spark, root))


def thread_switch_cost(spark: SparkSession, root: str) -> DataFrame:
    return events.thread_switch_cost(_events(spark, root))


def phase_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return events.phase_breakdown(_events(spark, root))


def memory_map_summary(spark: SparkSession, root: str) -> DataFrame:
    return events.memory_map_summary(_events(spark, root))


def page_table_class(spark: SparkSession, root: str) -> DataFrame:
    return events.page_table_class(_t(spark, root).event_log)


def net_patch_latency(spark: SparkSession, root: str) -> DataFrame:
    return events.net_patch_latency(_events(spark, root))


def migration_span(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return events.migration_span(events.parse_events(t.event_log), t.run_manifests)


def load_redis_patch_times(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes the Redis run table ``out/redis_run`` and ``out/redis_skipped_commits``; returns the run table."""
    times, skipped = events.redis_patch_times(_t(spark, root).event_log)
    out = _out(spark, out, "redis-runs")
    write_parquet({f"{out}/redis_run": times, f"{out}/redis_skipped_commits": skipped})
    return spark.read.parquet(f"{out}/redis_run")


def load_redis_runs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Loads the Redis logs of both trials; writes ``out/redis_log_run`` and one table per event kind; returns the runs."""
    t = _t(spark, root)
    logs = t.event_log.where(F.col("log_path").startswith("redis-patches/")).unionByName(t.redis_logs).where(F.col("log_path").rlike(events.REDIS_LOG))
    out = _out(spark, out, "redis-log-runs")
    write_parquet({f"{out}/parsed_events": events.parse_events(logs)})
    parsed = spark.read.parquet(f"{out}/parsed_events")
    write_parquet({
        f"{out}/redis_log_run": events.redis_runs(logs, parsed),
        **{f"{out}/{name}": events.event_table(parsed, kind) for kind, name in events.EVENT_TABLES.items()},
    })
    return spark.read.parquet(f"{out}/redis_log_run")


def requests_during_patching(spark: SparkSession, root: str) -> DataFrame:
    """Number and latency of the requests in flight during each finished patch cycle."""
    return overlap.requests_during_patching(_t(spark, root).request_log, _events(spark, root))


def phase_cost_by_mode(spark: SparkSession, root: str) -> DataFrame:
    """Duration range of each patch phase for all systems, by quiescence mode and page-table size."""
    t, out = _t(spark, root), scratch_path(spark, "phase-cost")
    # Durations, switches and runs all need the events, so the logs are parsed once.
    write_parquet({out: _all_events(spark, root)})
    parsed = spark.read.parquet(out)
    return events.phase_cost_by_mode(parsed, t.run_manifests, events.redis_runs(t.event_log.unionByName(t.redis_logs), parsed))


def latency_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Patch latency breakdown: per suite and phase, plus the Redis address-space creation range."""
    t = _t(spark, root)
    return _latency_breakdown(t, events.parse_events(t.event_log))


def _latency_breakdown(t: Tables, parsed: DataFrame) -> DataFrame:
    phases = events.phase_breakdown(parsed).select(
        F.col("suite").alias("source"), "phase", "min_ms", "max_ms")
    redis = fork.address_space_cost_range(t.fork_actions).filter(F.col("trials") > 0).select(
        F.lit("redis").alias("source"), F.lit("as_new").alias("phase"), "min_ms", "max_ms")
    return phases.unionByName(redis)


# Synchronisation time

def sync_time_distribution(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return sync.sync_time_distribution(events.parse_events(t.event_log), t.run_manifests)


def sync_time_box_stats(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    dist = sync.sync_time_distribution(events.parse_events(t.event_log), t.run_manifests)
    return sync.box_stats(dist, sync.SYNC_GROUP, "duration_ms", sync.sync_runs(t.run_manifests))


def sync_time_whiskers(spark: SparkSession, root: str) -> DataFrame:
    return sync.whisker_limits(sync_time_distribution(spark, root), ["commit", "strategy", "workload"], "duration_ms")


def finished_extremes(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return sync.finished_extremes(events.parse_events(t.event_log), t.run_manifests)


def deadlock_summary(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return sync.deadlock_summary(t.run_manifests, events.parse_events(t.event_log), t.request_log)


def thread_block_intervals(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return sync.thread_block_intervals(events.parse_events(t.event_log), t.marker_log, t.run_manifests)


# Patch artifacts

def load_patch_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes and returns the ``patch_file`` table."""
    t = _t(spark, root)
    out = _out(spark, out, "patch-files")
    write_parquet({f"{out}/patch_file": artifacts.patch_files(t.patch_objects, t.run_manifests)})
    return spark.read.parquet(f"{out}/patch_file")


SECTION_TABLES = {"MariaDB": "patch_elf", "Redis": "redis_patch_elf"}


def load_patch_sections(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes the run and the Redis ``patch_elf`` tables; returns the section rows of both, read back."""
    t = _t(spark, root)
    table = artifacts.patch_sections(t.patch_objects, t.run_manifests)
    out = _out(spark, out, "patch-sections")
    write_parquet({f"{out}/{name}": table.filter(F.col("db") == db).drop("db") for db, name in SECTION_TABLES.items()})
    frames = [spark.read.parquet(f"{out}/{name}") for name in SECTION_TABLES.values()]
    return frames[0].unionByName(frames[1]).select(*table.drop("db").columns)


def load_object_sections(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Reads the crawled builds' object files; writes ``out/build_elf`` and ``out/damaged_objects``; returns the sections."""
    out = _out(spark, out, "object-sections")
    write_parquet({f"{out}/section_tables": objects.section_tables(_t(spark, root).build_objects)})
    tables = spark.read.parquet(f"{out}/section_tables")
    damaged = tables.where("damage IS NOT NULL").select("object_path", "file_bytes", "damage")
    write_parquet({f"{out}/build_elf": objects.object_sections(tables), f"{out}/damaged_objects": damaged})
    return spark.read.parquet(f"{out}/build_elf")


def artifact_footprint(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return artifacts.artifact_footprint(artifacts.patch_sections(t.patch_objects, t.run_manifests))


def patch_cost_by_size(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return artifacts.patch_cost_by_size(t.patch_objects, t.run_manifests, events.parse_events(t.event_log), t.event_log)


def size_time_trend(spark: SparkSession, root: str) -> DataFrame:
    return artifacts.size_time_trend(patch_cost_by_size(spark, root))


# Redis fork trials and rollout traces

def load_fork_trials(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return fork.fork_trials(t.fork_requests, t.fork_actions)


def action_stall(spark: SparkSession, root: str) -> DataFrame:
    return fork.action_stall(load_fork_trials(spark, root))


def stall_vs_memory(spark: SparkSession, root: str) -> DataFrame:
    return fork.stall_vs_memory(action_stall(spark, root))


def request_start_gaps(spark: SparkSession, root: str) -> DataFrame:
    return fork.request_start_gaps(_t(spark, root).fork_requests)


def address_space_cost_range(spark: SparkSession, root: str) -> DataFrame:
    return fork.address_space_cost_range(_t(spark, root).fork_actions)


def load_rollout_trace(spark: SparkSession, root: str) -> DataFrame:
    return rollout.rollout_trace(_t(spark, root).rollout_requests)


def trim_percentile_band(spark: SparkSession, root: str) -> DataFrame:
    return rollout.trim_percentile_band(_t(spark, root).rollout_requests)


def version_rollout(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return rollout.version_rollout(t.rollout_requests, events.parse_events(t.event_log))


# Commit triage

def _clean(spark: SparkSession, root: str) -> DataFrame:
    return triage.clean_commit_lists(_t(spark, root).commit_lists)


def clean_commit_lists(spark: SparkSession, root: str) -> DataFrame:
    return _clean(spark, root)


def commit_funnel(spark: SparkSession, root: str) -> DataFrame:
    return triage.commit_funnel(_clean(spark, root))


def commit_list_drift(spark: SparkSession, root: str) -> DataFrame:
    return triage.commit_list_drift(_clean(spark, root))


def order_commits_by_history(spark: SparkSession, root: str) -> DataFrame:
    return triage.order_commits_by_history(_clean(spark, root))


def _build_outcomes(t: Tables) -> DataFrame:
    return triage.build_outcomes(triage.clean_commit_lists(t.commit_lists), t.commit_logs)


def patch_work_list(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The changed object pairs of every crawled commit.

    Writes ``out/work_list`` with one folder per system and commit, so that a
    patch build reads only its own list, and ``out/idle_commits``, the commits
    without a pair to patch. Returns the work list.
    """
    out = _out(spark, out, "patch-work")
    write_parquet({f"{out}/build_files": objects.build_files(_t(spark, root).build_objects)})
    pairs, idle = objects.patch_work(spark.read.parquet(f"{out}/build_files"))
    folders = ["system", "commit"]
    write_concurrently([
        lambda: pairs.repartition(*folders).write.mode("errorifexists").partitionBy(*folders).parquet(f"{out}/work_list"),
        lambda: idle.write.mode("errorifexists").parquet(f"{out}/idle_commits"),
    ])
    # Folder names are text, also where a commit looks like a number.
    return spark.read.schema(pairs.schema).parquet(f"{out}/work_list").select(*pairs.columns)


def build_outcomes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build status per commit; writes the sorted lists of success and partial commits per system."""
    table = _build_outcomes(_t(spark, root))
    out = _out(spark, out, "build-outcomes")
    write_concurrently([
        partial(triage.write_sorted_list, table.filter(F.col("status") == status), "commit", f"{out}/{status}",
                "system")
        for status in ("success", "partial")
    ])
    return table


def test_failures(spark: SparkSession, root: str) -> DataFrame:
    return triage.test_failures(_t(spark, root).commit_logs)


def test_regressions(spark: SparkSession, root: str) -> DataFrame:
    return triage.test_regressions(_t(spark, root).commit_logs)


def parse_stack_samples(spark: SparkSession, root: str) -> DataFrame:
    return triage.parse_stack_samples(_t(spark, root).stack_samples)


def parse_disassembly(spark: SparkSession, root: str) -> DataFrame:
    return triage.parse_disassembly(_t(spark, root).disassembly)


def changed_functions(spark: SparkSession, root: str) -> DataFrame:
    return triage.changed_functions(parse_disassembly(spark, root))


def changed_objects(spark: SparkSession, root: str) -> DataFrame:
    return triage.changed_objects(_t(spark, root).disassembly)


def patched_object_pairs(spark: SparkSession, root: str) -> DataFrame:
    return triage.patched_object_pairs(_t(spark, root).disassembly)


def stack_reachability(spark: SparkSession, root: str) -> DataFrame:
    return triage.stack_reachability(changed_functions(spark, root), parse_stack_samples(spark, root))


def call_path_reachability(spark: SparkSession, root: str) -> DataFrame:
    """Whether changed functions run anywhere on the sampled call paths."""
    return triage.call_path_reachability(changed_functions(spark, root), parse_stack_samples(spark, root))


def commit_reachability(spark: SparkSession, root: str) -> DataFrame:
    return triage.commit_reachability(stack_reachability(spark, root))


def commit_triage(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Triage of every crawled commit; writes the sorted list of usable commits per system."""
    table = triage.commit_triage(
        _build_outcomes(_t(spark, root)), test_regressions(spark, root), commit_reachability(spark, root))
    out = _out(spark, out, "commit-triage")
    triage.write_sorted_list(table.filter(F.col("usable")), "commit", f"{out}/usable", "system")
    return table


# Store

def load_new_runs(spark: SparkSession, root: str, store: str) -> DataFrame:
    """Add the runs not yet in ``store`` in one atomic batch; returns the store's run table."""
    from patchlens.plans import store as st

    runs_table = st.load_new_runs(spark, _t(spark, root), store)
    return runs_table.select("run_path", "run_success", "experiment_name", "experiment_commit", "patch_time_s",
                             "patch_every_s")


def merge_suite_stores(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Load each suite into its own store below ``work``, merge them into ``work/merged``.

    Returns the merged store's row count per table and run_path. The suite
    names are collected on the driver (one row per suite).
    """
    from patchlens.functions.columns import segment
    from patchlens.plans import store as st

    work = work or scratch_path(spark, "merge")
    t = _t(spark, root)
    suites = [r[0] for r in t.run_manifests.select(segment("run_path", 1)).distinct().collect()]
    stores = []
    for suite in sorted(suites):
        path = f"{work}/suites/{suite}"
        st.load_runs(spark, st.suite_slice(t, suite), path)
        stores.append(path)
    st.merge_stores(spark, stores, f"{work}/merged")
    return st.store_row_counts(spark, f"{work}/merged")


def store_row_counts(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Load all runs into a fresh store below ``work`` and count its rows per table and run.

    Event tables go by the short names that the counts of other loads use.
    """
    from patchlens.plans import store as st

    work = work or scratch_path(spark, "store")
    st.load_runs(spark, _t(spark, root), work)
    return st.store_row_counts(spark, work).withColumn("table_name", F.regexp_replace("table_name", "^wf_log_", ""))


# The latency report of a store: per experiment and run, the recorded
# requests at or above a latency floor and the largest latency among them.
STORE_LATENCY_REPORT = """
SELECT r.experiment_name, l.run_path, count(*) AS requests, max(l.latency_us) AS max_latency_us
FROM latencies l JOIN run r USING (run_path)
WHERE l.latency_us >= :floor_us
GROUP BY r.experiment_name, l.run_path
"""


def query_store(spark: SparkSession, root: str, sql: str = STORE_LATENCY_REPORT, store: str | None = None,
                **args) -> DataFrame:
    """Load every run into a store (a fresh one below the checkpoint folder by default), then run ``sql`` on it.

    ``args`` bind the named parameters of ``sql``; the latency report's
    ``floor_us`` defaults to 0 (every recorded request).
    """
    from patchlens.plans import store as st

    store = store or scratch_path(spark, "store")
    st.load_new_runs(spark, _t(spark, root), store)
    if sql is STORE_LATENCY_REPORT:
        args = {"floor_us": 0.0, **args}
    return st.query_store(spark, store, sql, **args)


def export_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the throughput timeline as sorted distinct ``;``-separated lines; returns the written lines.

    The lines are what a figure script or a text diff of two runs of the
    analysis reads.
    """
    from patchlens.sources.reports import export_report as write_report

    out = _out(spark, out, "report")
    write_report(throughput_timeline(spark, root), out, fmt="lines", sep=";")
    return spark.read.text(out)


# The whole analysis

def published_results(t: Tables, parsed: DataFrame) -> dict[str, DataFrame]:
    """The table behind every published figure and table, from the raw tables and the parsed runtime logs."""
    telemetry = t.request_log, t.marker_log
    return {
        "version_rollout": rollout.version_rollout(t.rollout_requests, parsed),
        "throughput_timeline": figures.throughput_timeline(*telemetry, t.run_manifests),
        "throughput_overview": figures.throughput_overview(*telemetry, t.run_manifests),
        "worker_timeline": figures.worker_timeline(*telemetry, parsed, t.run_manifests),
        "sync_time_distribution": sync.sync_time_distribution(parsed, t.run_manifests),
        "stall_vs_memory": fork.stall_vs_memory(fork.action_stall(fork.fork_trials(t.fork_requests, t.fork_actions))),
        "patch_cost_by_size": artifacts.patch_cost_by_size(t.patch_objects, t.run_manifests, parsed, t.event_log),
        "latency_breakdown": _latency_breakdown(t, parsed),
        "deadlock_summary": sync.deadlock_summary(t.run_manifests, parsed, t.request_log),
    }


def reproduce_analysis(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Repeat the whole analysis: load everything into a fresh store and write every published result.

    The runtime logs, which most results need, are parsed once and written
    first. The store ``out/store`` and the tables ``out/results/<name>`` are
    then written side by side. Returns the row count of every result; the
    latency cut-out is written too but not counted, since it holds a sample.
    """
    from patchlens.plans import store as st

    t, out = _t(spark, root), _out(spark, out, "analysis")
    write_parquet({f"{out}/parsed_events": events.parse_events(t.event_log)})
    parsed = spark.read.parquet(f"{out}/parsed_events")
    results = published_results(t, parsed)
    cutout = {"latency_cutout": figures.latency_cutout(t.request_log, t.marker_log, t.run_manifests, parsed)}
    write_concurrently([
        lambda: st.load_parsed(spark, t, parsed, f"{out}/store"),
        lambda: write_parquet({f"{out}/results/{name}": df for name, df in (results | cutout).items()}),
    ])
    counts = [spark.read.schema(df.schema).parquet(f"{out}/results/{name}").agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("result"), "row_count")
              for name, df in results.items()]
    return reduce(DataFrame.unionByName, counts)


# Streams

def stream_request_ingest(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Ingest the request table as a stream into a latencies table; returns what it committed."""
    from patchlens.streaming import requests as streaming

    return streaming.stream_request_ingest(spark, root, work)


def stream_bucket_counts(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Per-run counts in 100 ms slots, maintained while request rows stream in."""
    from patchlens.streaming import requests as streaming

    return streaming.stream_bucket_counts(spark, root, work)


# Quality

def validate_store(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes and returns the violations table ``out/violations``."""
    t = _t(spark, root)
    table = quality.validate_store(t.request_log, t.run_manifests, t.patch_objects,
                                   t.fork_requests, t.fork_actions, t.disassembly)
    out = _out(spark, out, "violations")
    write_parquet({f"{out}/violations": table})
    return spark.read.parquet(f"{out}/violations")


# Reference SQL (DuckDB, over the raw tables as views) for the jobs composed here.

# The store's latency report stated over the raw tables: a full load holds
# the recorded requests and the run catalog, so the report is their join.
LATENCY_REPORT_FROM_RAW_SQL = f"""
SELECT r.experiment_name, l.run_path, count(*) AS requests, max(l.latency_us) AS max_latency_us
FROM ({requests.LOAD_REQUEST_LOG_SQL}) l JOIN ({runs.LOAD_RUN_CATALOG_SQL}) r USING (run_path)
WHERE l.latency_us >= 0
GROUP BY r.experiment_name, l.run_path
"""

LATENCY_BREAKDOWN_SQL = f"""
WITH {events.EVENTS_CTE}, {events.SWITCH_CTE}, {events.PHASES_CTE}, {fork.AS_COST_CTE}
SELECT suite AS source, phase, min_ms, max_ms FROM phases
UNION ALL
SELECT 'redis', 'as_new', min_ms, max_ms FROM as_cost WHERE trials > 0
"""
