"""One-by-one rollout traces: requests served by successive code versions while patches land."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchlens.operators.events import patch_cycles
from patchlens.operators.quantiles import exact_quantiles

ROLLOUT_COLUMNS = ["trace_path", "start", "end", "latency_ms", "version", "worker"]


def rollout_trace(requests: DataFrame) -> DataFrame:
    """Requests with start and end in seconds from the trace's first request, 1-based worker."""
    t0 = requests.groupBy("trace_path").agg(F.min("start").alias("t0"))
    return requests.join(t0, "trace_path").select(
        "trace_path",
        (F.col("start") - F.col("t0")).alias("start_s"),
        (F.col("end") - F.col("t0")).alias("end_s"),
        "latency_ms", "version", (F.col("worker") + 1).alias("worker"),
    )


def trim_percentile_band(requests: DataFrame, lo: float = 0.1, hi: float = 0.9) -> DataFrame:
    """Rows whose latency lies between the trace's ``lo`` and ``hi`` quantiles, inclusive."""
    band = exact_quantiles(requests, ["trace_path"], "latency_ms", {"_lo": lo, "_hi": hi}).drop("n")
    return (
        requests.join(band, "trace_path")
        .filter((F.col("latency_ms") >= F.col("_lo")) & (F.col("latency_ms") <= F.col("_hi")))
        .select(*ROLLOUT_COLUMNS)
    )


def version_rollout(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Trimmed requests by version and worker, plus patch marks at apply time plus patch duration.

    One origin per trace, its first request before trimming, serves both kinds.
    """
    t0 = requests.groupBy("trace_path").agg(F.min("start").alias("t0"))
    req = trim_percentile_band(requests).join(t0, "trace_path").select(
        "trace_path", F.lit("request").alias("kind"), (F.col("start") - F.col("t0")).alias("time_s"),
        "latency_ms", "version", (F.col("worker") + 1).alias("worker"))
    cycles = patch_cycles(events).filter(F.col("log_path").endswith("/rt_log")).withColumn(
        "trace_path", F.regexp_replace("log_path", "/rt_log$", ""))
    marks = cycles.join(t0, "trace_path").select(
        "trace_path", F.lit("patch").alias("kind"),
        (F.col("apply_time") - F.col("t0") + F.col("patched_ms") / F.lit(1000.0)).alias("time_s"),
        F.col("patched_ms").alias("latency_ms"),
        F.lit(None).cast("int").alias("version"), F.lit(None).cast("int").alias("worker"))
    return req.unionByName(marks)


# Reference SQL (DuckDB, over the raw tables as views) stating what each job returns.

ORIGINS_CTE = "origins AS (SELECT trace_path, min(start) AS t0 FROM rollout_requests GROUP BY trace_path)"

LOAD_ROLLOUT_TRACE_SQL = f"""
WITH {ORIGINS_CTE}
SELECT trace_path, start - t0 AS start_s, "end" - t0 AS end_s, latency_ms, version, worker + 1 AS worker
FROM rollout_requests JOIN origins USING (trace_path)
"""

TRIMMED_CTE = """
bands AS (
    SELECT trace_path, quantile_cont(latency_ms, 0.1) AS lo, quantile_cont(latency_ms, 0.9) AS hi
    FROM rollout_requests GROUP BY trace_path),
trimmed AS (
    SELECT trace_path, start, "end", latency_ms, version, worker
    FROM rollout_requests JOIN bands USING (trace_path)
    WHERE latency_ms BETWEEN lo AND hi)
"""

TRIM_PERCENTILE_BAND_SQL = f"WITH {TRIMMED_CTE} SELECT * FROM trimmed"


def _version_rollout_sql() -> str:
    from patchlens.operators.events import EVENTS_CTE

    return f"""
WITH {EVENTS_CTE}, {ORIGINS_CTE}, {TRIMMED_CTE},
cycles AS (
    SELECT regexp_replace(a.log_path, '/rt_log$', '') AS trace_path, a.time AS apply_time, p.duration_ms AS patched_ms
    FROM (SELECT * FROM events WHERE kind = 'apply') a
    JOIN (SELECT * FROM events WHERE kind = 'patched') p USING (log_path, entry_counter)
    WHERE ends_with(a.log_path, '/rt_log'))
SELECT trace_path, 'request' AS kind, start - t0 AS time_s, latency_ms, version, worker + 1 AS worker
FROM trimmed JOIN origins USING (trace_path)
UNION ALL
SELECT trace_path, 'patch', apply_time - t0 + patched_ms / 1000, patched_ms, CAST(NULL AS INTEGER),
       CAST(NULL AS INTEGER)
FROM cycles JOIN origins USING (trace_path)
"""


VERSION_ROLLOUT_SQL = _version_rollout_sql()
