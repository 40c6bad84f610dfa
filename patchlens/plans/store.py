"""The Parquet store: every loaded table of a set of runs, appended in atomic batches.

Layout below a store folder::

    <table>/batch_id=<id>/part-*.parquet   rows of one batch, one folder per table
    _runs/batch_id=<id>/                  the run_paths the batch loaded
    _commits/batch_id=<id>/               written last; a batch without it does not exist

Readers see only committed batches, so a load stopped at any moment leaves
the store as it was; the next load takes a fresh batch id and the stale
files stay invisible. A run is loaded whole in one batch, so its facts are
all present or all absent, and a run already committed is never loaded again.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchlens.functions.columns import parent_path, segment
from patchlens.operators import artifacts, events, markers, requests, runs
from patchlens.session import checkpoint_root, path_exists
from patchlens.sources.reports import WRITE_PARALLELISM, write_parquet
from patchlens.sources.tables import Tables

FACT_TABLES = ["benchmark", "latencies", "benchmark_log_warmup", "benchmark_log_done", "patch_file", "patch_elf"]
STORE_TABLES = ["run", *FACT_TABLES, *events.EVENT_TABLES.values()]
RUNS_DIR = "_runs"
COMMITS_DIR = "_commits"


def restrict(tables: Tables, run_paths: DataFrame) -> Tables:
    """The raw tables cut down to the given runs (a one-column DataFrame of run_path)."""
    keys = run_paths.select("run_path").distinct()
    # Bounds on the path let the scan skip row groups that hold other runs only.
    first, last = keys.agg(F.min("run_path"), F.max("run_path")).first()
    bounded = tables.request_log.where(F.col("run_path").between(first, last))
    logs = keys.select(F.concat(F.col("run_path"), F.lit(events.RUNTIME_LOG)).alias("log_path"))
    folders = keys.select(parent_path("run_path").alias("folder")).distinct()
    objects = (
        tables.patch_objects.withColumn("folder", parent_path("object_path"))
        .join(folders, "folder", "left_semi").drop("folder")
    )
    return Tables.from_frames(
        tables.spark,
        run_manifests=tables.run_manifests.join(keys, "run_path", "left_semi"),
        request_log=bounded.join(keys, "run_path", "left_semi"),
        marker_log=tables.marker_log.join(keys, "run_path", "left_semi"),
        event_log=tables.event_log.join(logs, "log_path", "left_semi"),
        patch_objects=objects,
    )


def build_tables(tables: Tables, parsed: DataFrame | None = None) -> dict[str, DataFrame]:
    """A full load of every run in ``tables.run_manifests``: the store's tables, keyed by run_path.

    ``parsed`` are the events of the runs' logs, where a job has them already.
    """
    manifests = tables.run_manifests
    run_table, _ = runs.run_catalog(manifests)
    configs = runs.workload_configs(manifests)
    latencies, _ = requests.load_request_log(tables.request_log, tables.marker_log)
    worker = markers.worker_markers(tables.marker_log)
    sections = artifacts.patch_sections(tables.patch_objects, manifests)
    # The twelve event tables are projections of one parse; cut its lineage
    # so the log is read and parsed once, not once per table.
    if parsed is None:
        checkpoint_root(tables.spark)
        parsed = events.parse_events(tables.event_log).checkpoint()
    parsed = events.with_run_path(parsed)
    out = {
        "run": run_table,
        "benchmark": markers.benchmark_windows(tables.marker_log, configs),
        "latencies": latencies,
        "benchmark_log_warmup": worker.filter(F.col("phase") == "warmup").drop("phase"),
        "benchmark_log_done": worker.filter(F.col("phase") == "done").drop("phase"),
        "patch_file": artifacts.patch_files(tables.patch_objects, manifests),
        "patch_elf": sections.filter(F.col("db") == "MariaDB").drop("db").withColumnRenamed("owner", "run_path"),
    }
    for kind, name in events.EVENT_TABLES.items():
        out[name] = events.event_table(parsed, kind, owner="run_path")
    return out


def write_batch(spark: SparkSession, store: str, frames: dict[str, DataFrame], run_paths: DataFrame,
                parallel: int = WRITE_PARALLELISM) -> str:
    """Append one batch of tables and commit it; returns the batch id.

    The tables are independent, so up to ``parallel`` of them are written
    as concurrent Spark jobs. The commit marker is written only after every
    table has been written, so a failed table leaves the batch invisible.
    """
    batch = uuid.uuid4().hex
    writes = {**frames, RUNS_DIR: run_paths.select("run_path").distinct()}
    write_parquet({f"{store}/{name}/batch_id={batch}": df for name, df in writes.items()}, parallel)
    spark.createDataFrame([(batch,)], "committed string").write.mode("errorifexists").parquet(
        f"{store}/{COMMITS_DIR}/batch_id={batch}")
    return batch


def committed_batches(spark: SparkSession, store: str) -> list[str]:
    """Ids of the committed batches, one per load.

    The schema is declared, so markers that a stopped load left half written
    count as no marker at all.
    """
    if not path_exists(spark, f"{store}/{COMMITS_DIR}"):
        return []
    marks = spark.read.schema("committed string").parquet(f"{store}/{COMMITS_DIR}")
    return sorted(row.committed for row in marks.distinct().collect())


def read_store_table(spark: SparkSession, store: str, name: str) -> DataFrame:
    """Committed rows of one table of the store; None if no committed batch has the table.

    Only the folders of committed batches are read. Those were written whole,
    whatever else a stopped load has left beside them.
    """
    paths = [f"{store}/{name}/batch_id={batch}" for batch in committed_batches(spark, store)]
    paths = [path for path in paths if path_exists(spark, path)]
    return spark.read.parquet(*paths) if paths else None


def loaded_runs(spark: SparkSession, store: str) -> DataFrame:
    runs_df = read_store_table(spark, store, RUNS_DIR)
    return runs_df if runs_df is not None else spark.createDataFrame([], "run_path string")


def load_runs(spark: SparkSession, tables: Tables, store: str, run_paths: DataFrame | None = None) -> str:
    """Load the given runs (all runs by default) into the store as one committed batch."""
    keys = (tables.run_manifests if run_paths is None else run_paths).select("run_path").distinct()
    return write_batch(spark, store, build_tables(restrict(tables, keys)), keys)


def load_parsed(spark: SparkSession, tables: Tables, parsed: DataFrame, store: str) -> str:
    """Load all runs into the store as one committed batch, with the events that ``parsed`` holds of their logs."""
    keys = tables.run_manifests.select("run_path")
    logs = keys.select(F.concat("run_path", F.lit(events.RUNTIME_LOG)).alias("log_path"))
    return write_batch(spark, store, build_tables(restrict(tables, keys), parsed.join(logs, "log_path", "left_semi")), keys)


def load_new_runs(spark: SparkSession, tables: Tables, store: str) -> DataFrame:
    """Incremental load: add only runs not yet committed to the store, in one atomic batch.

    Returns the store's run table. Rerunning with unchanged input writes
    nothing; a load stopped before its commit is redone under a new batch id.
    """
    new = tables.run_manifests.select("run_path").join(loaded_runs(spark, store), "run_path", "left_anti").cache()
    try:
        if new.limit(1).count() > 0:
            load_runs(spark, tables, store, new)
    finally:
        new.unpersist()
    return read_store_table(spark, store, "run")


def merge_stores(spark: SparkSession, stores: Iterable[str], target: str) -> str:
    """Concatenate stores table by table into a new store; the inputs stay as they are.

    Refuses an existing target before writing anything. Nothing is
    deduplicated: the merged store is the multiset union of the inputs.
    """
    stores = list(stores)
    if path_exists(spark, target):
        raise FileExistsError(f"merge target already exists: {target}")
    frames = {}
    for name in [*STORE_TABLES, RUNS_DIR]:
        parts = [df for df in (read_store_table(spark, s, name) for s in stores) if df is not None]
        if parts:
            merged = parts[0]
            for p in parts[1:]:
                merged = merged.unionByName(p)
            frames[name] = merged
    run_paths = frames.pop(RUNS_DIR)
    return write_batch(spark, target, frames, run_paths)


def store_row_counts(spark: SparkSession, store: str) -> DataFrame:
    """Rows per stored table and run_path."""
    counts = None
    for name in STORE_TABLES:
        df = read_store_table(spark, store, name)
        if df is None:
            continue
        c = df.groupBy("run_path").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "run_path", "row_count")
        counts = c if counts is None else counts.unionByName(c)
    return counts


def query_store(spark: SparkSession, store: str, sql: str, **args) -> DataFrame:
    """Run parameterised SQL over a store's committed tables.

    Every table of the store is visible under its own name (``run``,
    ``latencies``, ``wf_log_finished``, ...); ``args`` bind named parameters
    (``:name`` in the SQL) as literals, so values are never spliced into
    the text. The store is only read.
    """
    for name in STORE_TABLES:
        df = read_store_table(spark, store, name)
        if df is not None:
            df.createOrReplaceTempView(name)
    return spark.sql(sql, args=args or None)


def suite_slice(tables: Tables, suite: str) -> Tables:
    """The raw tables of one suite (first path segment of run_path or log_path)."""
    keys = tables.run_manifests.filter(segment("run_path", 1) == suite).select("run_path")
    return restrict(tables, keys)


# Reference SQL (DuckDB, over the raw tables as views): rows per table and
# run_path of a full load of every run, which is what a merge of per-suite
# stores must hold.

def _counted(name: str, sql: str, where: str = "TRUE", run_path: str = "run_path") -> str:
    return (f"SELECT '{name}' AS table_name, {run_path} AS run_path, count(*) AS row_count "
            f"FROM ({sql}) WHERE {where} GROUP BY ALL")


_EVENT_TABLE_CASE = "CASE kind " + " ".join(f"WHEN '{k}' THEN '{t}'" for k, t in events.EVENT_TABLES.items()) + " END"

STORE_ROW_COUNTS_SQL = "\nUNION ALL\n".join([
    _counted("run", runs.LOAD_RUN_CATALOG_SQL),
    _counted("benchmark", markers.LOAD_BENCHMARK_WINDOWS_SQL),
    _counted("latencies", requests.LOAD_REQUEST_LOG_SQL),
    _counted("benchmark_log_warmup", markers.LOAD_WORKER_MARKERS_SQL, "phase = 'warmup'"),
    _counted("benchmark_log_done", markers.LOAD_WORKER_MARKERS_SQL, "phase = 'done'"),
    _counted("patch_file", artifacts.LOAD_PATCH_FILES_SQL),
    _counted("patch_elf", artifacts.LOAD_PATCH_SECTIONS_SQL, "owner LIKE '%/%'", "owner"),
    f"SELECT {_EVENT_TABLE_CASE} AS table_name, regexp_extract(log_path, '^(.*)/[^/]*$', 1) AS run_path, "
    f"count(*) AS row_count FROM ({events.LOAD_EVENT_TABLES_SQL}) WHERE log_path LIKE '%{events.RUNTIME_LOG}' "
    "GROUP BY ALL",
])

# The same counts under the event tables' short names.
SHORT_NAME_COUNTS_SQL = f"SELECT regexp_replace(table_name, '^wf_log_', '') AS table_name, run_path, row_count FROM ({STORE_ROW_COUNTS_SQL})"
