"""Run catalog operators over the run manifests.

A run folder is ``<suite>/result-<workload>/<commit>-<workload>/<leaf>``.
Its YAML manifest carries the run's outcome flags and configuration; its
status marker file names the outcome too, but may be missing.
"""

from __future__ import annotations

from collections.abc import Sequence
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patchlens.functions.columns import parent_path, segment

# Columns of the stored run table, in order. ``None`` marks values that may be
# NULL; every other value is required and a manifest lacking it is quarantined.
RUN_COLUMNS: list[tuple[str, str]] = [
    ("run_success", "manifest.success"),
    ("run_db_failure", "manifest.db_failure"),
    ("run_benchmark_failure", "manifest.benchmark_failure"),
    ("run_benchmark_timeout", "manifest.benchmark_timeout"),
    ("experiment_name", "manifest.name"),
    ("experiment_commit", "manifest.commit"),
    ("db_taskset_start", "manifest.database.taskset_start"),
    ("db_taskset_end", "manifest.database.taskset_end"),
    ("db_taskset_step", "manifest.database.taskset_step"),
    ("db_threadpool_size", "manifest.database.threadpool_size"),
    ("db_flags", "manifest.database.flags"),
    ("benchmark_name", "manifest.benchmark.name"),
    ("benchmark_output_name", "manifest.benchmark.output_name"),
    ("benchmark_taskset_start", "manifest.benchmark.taskset_start"),
    ("benchmark_taskset_end", "manifest.benchmark.taskset_end"),
    ("benchmark_taskset_step", "manifest.benchmark.taskset_step"),
    ("benchmark_trigger_signal", "manifest.benchbase.trigger_signal"),
    ("benchmark_jvm_heap_size", "manifest.benchbase.jvm_heap_size"),
    ("benchmark_jvm_arguments", "manifest.benchbase.jvm_arguments"),
    ("benchmark_kill_min", "manifest.benchmark.kill_min"),
    ("patch_global_quiescence", "manifest.patch.global_quiescence"),
    ("patch_group", "manifest.patch.patch_group"),
    ("patch_skip_patch_file", "manifest.patch.skip_patch_file"),
    ("patch_apply_all_patches_at_once", "manifest.patch.apply_all_patches_at_once"),
    ("patch_measure_vma", "manifest.patch.measure_vma"),
    ("patch_patch_only_active", "manifest.patch.patch_only_active"),
    ("patch_single_as_for_each_thread", "manifest.patch.single_as_for_each_thread"),
    ("patch_time_s", "manifest.patch.time"),
    ("patch_every_s", "manifest.patch.every"),
]
OPTIONAL_RUN_COLUMNS = {"db_threadpool_size", "patch_time_s", "patch_every_s"}
LIST_RUN_COLUMNS = {"db_flags", "benchmark_jvm_arguments"}

# Status marker file names, in the order the manifest flags are checked.
STATUS_FLAGS = [
    ("SUCCESS", "success"),
    ("DB_FAILURE", "db_failure"),
    ("BENCHMARK_FAILURE", "benchmark_failure"),
    ("BENCHMARK_TIMEOUT", "benchmark_timeout"),
]


def _run_values(manifests: DataFrame) -> DataFrame:
    cols = [F.col("run_path")]
    for name, source in RUN_COLUMNS:
        c = F.col(source)
        if name in LIST_RUN_COLUMNS:
            c = F.array_join(c, ";")
        cols.append(c.alias(name))
    return manifests.select(*cols)


def run_catalog(manifests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Flatten manifests into the 30-column run table.

    Returns ``(runs, quarantine)``: a manifest missing any required value goes
    to the quarantine with its run_path and the names of the missing values.
    """
    values = _run_values(manifests)
    missing = F.filter(
        F.array(*[F.when(F.col(n).isNull(), F.lit(n)) for n, _ in RUN_COLUMNS if n not in OPTIONAL_RUN_COLUMNS]),
        lambda x: x.isNotNull(),
    )
    flagged = values.withColumn("_missing", missing)
    runs = flagged.filter(F.size("_missing") == 0).drop("_missing")
    quarantine = flagged.filter(F.size("_missing") > 0).select(
        "run_path", F.array_join("_missing", ",").alias("missing_values")
    )
    return runs, quarantine


def discover_runs(manifests: DataFrame) -> DataFrame:
    """Run folders whose manifest says the run succeeded, with path parts."""
    p = F.col("run_path")
    return manifests.filter(F.col("manifest.success")).select(
        "run_path",
        segment(p, 1).alias("suite"),
        F.regexp_replace(segment(p, 2), r"^result-", "").alias("workload"),
        F.concat_ws("/", segment(p, 1), segment(p, 2), segment(p, 3)).alias("experiment_path"),
        F.substring_index(p, "/", -1).alias("leaf"),
        "status_file",
    )


def run_fingerprint(manifests: DataFrame) -> DataFrame:
    """A SHA-512 content id per run, salted with its relative path.

    The digest covers the canonical JSON of ``(run_path, manifest)``, so it is
    the same on every execution and partitioning, differs for repeated runs
    in other folders, and changes with any manifest value.
    """
    return manifests.select(
        "run_path",
        F.sha2(F.to_json(F.struct(F.col("run_path"), F.col("manifest"))), 512).alias("run_id"),
    )


def manifest_status():
    expr = None
    for label, flag in STATUS_FLAGS:
        cond = F.col(f"manifest.{flag}")
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def status_disagreements(manifests: DataFrame) -> DataFrame:
    """Runs whose marker file is missing or names another outcome than the flags."""
    return (
        manifests.select("run_path", "status_file", manifest_status().alias("manifest_status"))
        .filter(F.col("status_file").isNull() | ~F.col("status_file").eqNullSafe(F.col("manifest_status")))
    )


def config_fields(documents: Column) -> Column:
    """The workload settings of XML documents as text; NULL for a document that is not well formed or has another root."""

    @F.arrow_udf("scalefactor string, terminals string, warmup string, time string, rate string")
    def fields(texts: pa.Array) -> pa.Array:
        paths = {"scalefactor": "scalefactor", "terminals": "terminals", "warmup": "works/work/warmup", "time": "works/work/time", "rate": "works/work/rate"}
        rows = []
        for text in texts.to_pylist():
            try:
                root = ElementTree.fromstring(text or "")
            except ElementTree.ParseError:
                root = None
            known = root is not None and root.tag == "configuration"
            rows.append({name: (root.findtext(path) or "").strip() or None if known else None for name, path in paths.items()})
        return pa.array(rows, pa.struct([(name, pa.string()) for name in paths]))

    return fields(documents)


def workload_configs(manifests: DataFrame) -> DataFrame:
    """Parse each run's workload XML config (root ``configuration``).

    Missing optional elements give NULL; a document that is not well formed,
    or whose root is not ``configuration``, gives NULL in every column. There is
    one small document per run, so a full XML parser reads them in Arrow batches.
    """
    parsed = manifests.filter(F.col("config_xml").isNotNull()).select("run_path", config_fields(F.col("config_xml")).alias("c"))
    return parsed.select(
        "run_path",
        F.col("c.scalefactor").try_cast("int").alias("benchmark_scalefactor"),
        F.col("c.terminals").try_cast("int").alias("benchmark_terminals"),
        F.col("c.warmup").try_cast("int").alias("benchmark_warmup_s"),
        F.col("c.time").try_cast("int").alias("benchmark_duration_s"),
        F.col("c.rate").alias("benchmark_rate"),
    )


def successful(manifests: DataFrame) -> DataFrame:
    return manifests.filter(F.col("manifest.success"))


def select_versions(spark: SparkSession, manifests: DataFrame, commits: Sequence[str] = ()) -> DataFrame:
    """Successful runs of the listed commits, aliased 'ID: n' by first list position.

    With an empty list every successful run is kept and the alias is NULL.
    The alias table has one row per listed commit and is broadcast.
    """
    runs = successful(manifests).select("run_path", F.col("manifest.commit").alias("commit"))
    if not commits:
        return runs.withColumn("alias", F.lit(None).cast("string"))
    first: dict[str, int] = {}
    for i, c in enumerate(commits, start=1):
        first.setdefault(c, i)
    aliases = spark.createDataFrame(
        [(c, f"ID: {i}") for c, i in first.items()], "commit string, alias string"
    )
    return runs.join(F.broadcast(aliases), "commit", "inner").select("run_path", "commit", "alias")


REPEATED_RUN = r"^([^/]+/[^/]+)/([^/]+)/[0-9]+-([^/]*)$"


def runs_to_repeat(manifests: DataFrame) -> DataFrame:
    """Configurations of which a commit has fewer successful runs than the best commit of its folder.

    Within a folder every commit is meant to run every configuration equally
    often, and at least once, so a pair that was never tried is listed too. The
    list is empty once all missing runs have succeeded.
    """
    path = F.col("run_path")
    tried = manifests.where(path.rlike(REPEATED_RUN)).select(
        *[F.regexp_extract(path, REPEATED_RUN, i).alias(name) for i, name in enumerate(["folder", "commit_folder", "configuration"], 1)],
        F.coalesce("manifest.success", F.lit(False)).alias("success"),
    ).groupBy("folder", "commit_folder", "configuration").agg(F.count(F.lit(1)).alias("attempts"), F.count_if("success").alias("successful"))
    needed = tried.groupBy("folder", "configuration").agg(F.greatest(F.max("successful"), F.lit(1)).alias("needed"))
    expected = tried.select("folder", "commit_folder").distinct().join(needed, "folder")
    none = F.lit(0).cast("bigint")
    return expected.join(tried, ["folder", "commit_folder", "configuration"], "left").select(
        "folder", "commit_folder", "configuration", F.coalesce("attempts", none).alias("attempts"), F.coalesce("successful", none).alias("successful"), "needed",
    ).where("successful < needed").withColumn("missing", F.col("needed") - F.col("successful"))


def patch_time_order(manifests: DataFrame) -> DataFrame:
    """Distinct configured patch-time labels in display order ('-' first, then numeric)."""
    t = F.col("manifest.patch.time")
    labels = (
        successful(manifests)
        .select(F.coalesce(t.cast("string"), F.lit("-")).alias("label"), t.alias("t"))
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("runs"), F.min("t").alias("t"))
    )
    # One row per distinct label: the window runs over a handful of rows.
    order = Window.orderBy(F.col("t").asc_nulls_first())
    return labels.select("label", "runs", F.row_number().over(order).cast("int").alias("rank"))


def experiment_path(run_path: str = "run_path"):
    return parent_path(run_path)


# Reference SQL (DuckDB, over the raw tables as views) stating what each job returns.

DISCOVER_RUNS_SQL = """
SELECT run_path,
       split_part(run_path, '/', 1) AS suite,
       regexp_replace(split_part(run_path, '/', 2), '^result-', '') AS workload,
       split_part(run_path, '/', 1) || '/' || split_part(run_path, '/', 2) || '/' || split_part(run_path, '/', 3)
           AS experiment_path,
       regexp_extract(run_path, '[^/]*$') AS leaf,
       status_file
FROM run_manifests
WHERE manifest.success
"""


def _catalog_sql() -> str:
    cols, required = [], []
    for name, source in RUN_COLUMNS:
        expr = f"array_to_string({source}, ';')" if name in LIST_RUN_COLUMNS else source
        cols.append(f"{expr} AS {name}")
        if name not in OPTIONAL_RUN_COLUMNS:
            required.append(f"{expr} IS NOT NULL")
    return "SELECT run_path, " + ",\n       ".join(cols) + "\nFROM run_manifests\nWHERE " + "\n  AND ".join(required)


LOAD_RUN_CATALOG_SQL = _catalog_sql()

STATUS_DISAGREEMENTS_SQL = """
WITH m AS (
    SELECT run_path, status_file,
           CASE WHEN manifest.success THEN 'SUCCESS'
                WHEN manifest.db_failure THEN 'DB_FAILURE'
                WHEN manifest.benchmark_failure THEN 'BENCHMARK_FAILURE'
                WHEN manifest.benchmark_timeout THEN 'BENCHMARK_TIMEOUT' END AS manifest_status
    FROM run_manifests)
SELECT run_path, status_file, manifest_status
FROM m
WHERE status_file IS NULL OR status_file IS DISTINCT FROM manifest_status
"""

# Labels of every run; a CTE body reused by the figure queries.
LABELS_CTE = """
labels AS (
    SELECT run_path, strategy, workload_key,
           CASE workload_key WHEN 'noop' THEN 'NoOp' WHEN 'ycsb' THEN 'YCSB' WHEN 'ycsb-active' THEN 'YCSB2'
                             WHEN 'tpcc' THEN 'TPC-C' WHEN 'tpch' THEN 'TPC-H' END AS workload,
           coalesce(workload_key IN ('ycsb-big', 'ycsb-big-active'), false) AS is_big,
           CASE WHEN starts_with(run_path, 'threadpool') THEN 'Thread Pool' ELSE 'One-Th.-Per-Conn.' END
               AS thread_model,
           CAST(CASE WHEN db_step <> 0 THEN (db_end - db_start) // db_step + 1 END AS INTEGER) AS db_cores,
           CAST(CASE WHEN cl_step <> 0 THEN (cl_end - cl_start) // cl_step + 1 END AS INTEGER) AS client_cores,
           success, commit, pool_size, patch_time_s, patch_every_s, global_q
    FROM (
        SELECT run_path,
               CASE WHEN manifest.patch.time IS NULL AND manifest.patch.every IS NULL THEN 'Baseline'
                    WHEN manifest.patch.global_quiescence THEN 'Global Q'
                    WHEN NOT manifest.patch.global_quiescence THEN 'Local Q' END AS strategy,
               CASE WHEN contains(manifest.name, 'YCSB Big active') THEN 'ycsb-big-active'
                    WHEN manifest.benchmark.output_name = 'ycsb-big' THEN 'ycsb-big'
                    WHEN contains(manifest.name, 'YCSB active') THEN 'ycsb-active'
                    ELSE manifest.benchmark.name END AS workload_key,
               manifest.database.taskset_start AS db_start, manifest.database.taskset_end AS db_end,
               manifest.database.taskset_step AS db_step,
               manifest.benchmark.taskset_start AS cl_start, manifest.benchmark.taskset_end AS cl_end,
               manifest.benchmark.taskset_step AS cl_step,
               manifest.success AS success, manifest.commit AS commit,
               manifest.database.threadpool_size AS pool_size, manifest.patch.time AS patch_time_s,
               manifest.patch.every AS patch_every_s, manifest.patch.global_quiescence AS global_q
        FROM run_manifests))
"""

RUN_LABELS_SQL = f"""
WITH {LABELS_CTE}
SELECT run_path, strategy, workload_key, workload, is_big, thread_model, db_cores, client_cores FROM labels
"""

SELECT_ALL_VERSIONS_SQL = """
SELECT run_path, manifest.commit AS commit, CAST(NULL AS VARCHAR) AS alias
FROM run_manifests
WHERE manifest.success
"""

PATCH_TIME_ORDER_SQL = """
SELECT label, runs, CAST(row_number() OVER (ORDER BY t NULLS FIRST) AS INTEGER) AS rank
FROM (
    SELECT coalesce(CAST(manifest.patch.time AS VARCHAR), '-') AS label, count(*) AS runs,
           min(manifest.patch.time) AS t
    FROM run_manifests
    WHERE manifest.success
    GROUP BY 1)
"""


def _xml_value(element: str) -> str:
    return (f"nullif(regexp_extract(config_xml, '<{element}>\\s*([^<]*?)\\s*</{element}>', 1), '')")


WORKLOAD_CONFIGS_SQL = f"""
SELECT run_path,
       TRY_CAST({_xml_value('scalefactor')} AS INTEGER) AS benchmark_scalefactor,
       TRY_CAST({_xml_value('terminals')} AS INTEGER) AS benchmark_terminals,
       TRY_CAST({_xml_value('warmup')} AS INTEGER) AS benchmark_warmup_s,
       TRY_CAST({_xml_value('time')} AS INTEGER) AS benchmark_duration_s,
       {_xml_value('rate')} AS benchmark_rate
FROM run_manifests
WHERE config_xml IS NOT NULL
"""
