"""Data-quality checks over the raw tables, collected into one violations table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patchlens.functions.columns import parent_path
from patchlens.operators.fork import trial_keys
from patchlens.operators.triage import DISASSEMBLY


def _rows(df: DataFrame, check: str, subject: str, items) -> DataFrame:
    return df.select(F.lit(check).alias("check_name"), F.col(subject).alias("subject"), items.cast("bigint").alias("items"))


def _violations(df: DataFrame, subject: str, items: dict[str, Column]) -> DataFrame:
    """One row per check whose items are not NULL, for every row of ``df``; NULL means no violation."""
    pairs = F.array(*[F.struct(F.lit(name).alias("check_name"), value.cast("bigint").alias("items"))
                      for name, value in items.items()])
    return (
        df.select(F.col(subject).alias("subject"), F.explode(pairs).alias("c"))
        .filter(F.col("c.items").isNotNull())
        .select("c.check_name", "subject", "c.items")
    )


def validate_store(requests: DataFrame, manifests: DataFrame, objects: DataFrame,
                   fork_requests: DataFrame, fork_actions: DataFrame, disassembly: DataFrame) -> DataFrame:
    """One row per violated (check_name, subject) with the number of offending rows or items."""
    lat = F.col("latency_us")
    # Several checks of one table come from one aggregate: each row fans out
    # into (check, items) pairs, so the table is read once for all of them.
    per_run = _violations(
        requests.groupBy("run_path").agg(
            F.count_if(lat < 0).alias("negative_latency"), F.count_if(lat.isNull()).alias("null_latency")),
        "run_path", {c: F.when(F.col(c) > 0, F.col(c)) for c in ("negative_latency", "null_latency")})
    dup = _rows(
        manifests.groupBy("run_path").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"),
        "duplicate_run", "run_path", F.col("n"))
    folders = manifests.select(parent_path("run_path").alias("folder")).distinct()
    orphans = _rows(
        objects.filter(~F.col("object_path").startswith("redis-patches/"))
        .withColumn("folder", parent_path("object_path"))
        .join(folders, "folder", "left_anti"),
        "orphan_object", "object_path", F.lit(1))
    spans = fork_requests.groupBy("trial_path").agg(
        ((F.max("time") - F.min("time")) / F.lit(1000.0)).alias("span_s"))
    action_counts = fork_actions.groupBy("trial_path").agg(F.count(F.lit(1)).alias("n"))
    n = F.coalesce(F.col("n"), F.lit(0).cast("bigint"))
    trials = _violations(
        spans.select("trial_path", "span_s", *trial_keys()).join(action_counts, "trial_path", "left"),
        "trial_path", {
            "trace_before_action": F.when(F.col("span_s") < F.col("delay_s"), F.lit(1)),
            "action_count": F.when(n != 1, n),
        })
    p = F.col("object_path")
    sides = disassembly.select(
        F.concat_ws("/", F.regexp_extract(p, DISASSEMBLY, 1), F.regexp_extract(p, DISASSEMBLY, 3)).alias("subject"),
        F.regexp_extract(p, DISASSEMBLY, 2).alias("side"),
    ).filter(F.col("side") != "")
    one_sided = _rows(
        sides.groupBy("subject").agg(F.count_distinct("side").alias("sides")).filter("sides = 1"),
        "one_sided_object", "subject", F.lit(1))
    return per_run.unionByName(dup).unionByName(orphans).unionByName(trials).unionByName(one_sided)


# Reference SQL (DuckDB, over the raw tables as views) stating what each job returns.

VALIDATE_STORE_SQL = f"""
WITH per_run AS (
    SELECT run_path, count(*) FILTER (WHERE latency_us < 0) AS neg, count(*) FILTER (WHERE latency_us IS NULL) AS nul
    FROM request_log GROUP BY run_path),
spans AS (
    SELECT trial_path, (max(time) - min(time)) / 1000 AS span_s,
           TRY_CAST(regexp_extract(trial_path, '-([0-9]+)g/result-([0-9]+)-([0-9]+)$', 3) AS INTEGER) AS delay_s
    FROM fork_requests GROUP BY trial_path),
acts AS (SELECT trial_path, count(*) AS n FROM fork_actions GROUP BY trial_path),
sides AS (
    SELECT regexp_extract(object_path, '{DISASSEMBLY}', 1) || '/' || regexp_extract(object_path, '{DISASSEMBLY}', 3)
               AS subject,
           regexp_extract(object_path, '{DISASSEMBLY}', 2) AS side
    FROM disassembly WHERE regexp_matches(object_path, '{DISASSEMBLY}'))
SELECT 'negative_latency' AS check_name, run_path AS subject, neg AS items FROM per_run WHERE neg > 0
UNION ALL SELECT 'null_latency', run_path, nul FROM per_run WHERE nul > 0
UNION ALL SELECT 'duplicate_run', run_path, count(*) FROM run_manifests GROUP BY run_path HAVING count(*) > 1
UNION ALL SELECT 'orphan_object', object_path, 1 FROM patch_objects
    WHERE NOT starts_with(object_path, 'redis-patches/')
      AND regexp_extract(object_path, '^(.*)/[^/]*$', 1) NOT IN (
          SELECT regexp_extract(run_path, '^(.*)/[^/]*$', 1) FROM run_manifests)
UNION ALL SELECT 'trace_before_action', trial_path, 1 FROM spans WHERE span_s < delay_s
UNION ALL SELECT 'action_count', s.trial_path, coalesce(a.n, 0) FROM spans s LEFT JOIN acts a USING (trial_path)
    WHERE coalesce(a.n, 0) <> 1
UNION ALL SELECT 'one_sided_object', subject, 1 FROM sides GROUP BY subject HAVING count(DISTINCT side) = 1
"""
