"""Marker log operators: run bounds, patch triggers and per-worker markers.

The marker CSV of a run holds ``<START>`` and ``<END>`` of the measured
phase, one line per worker that ran into warm-up or past the end, and one
line per patch trigger. File order (``line_no``), not time order, decides
which of repeated lines counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchlens.functions.columns import unwrap_uint32

START = "<START>"
END = "<END>"
WARMUP = "<WARMUP>"
DONE = "<DONE>"
WARMUP_DONE = "<WARMUP-DONE>"


def is_trigger(application: str = "application"):
    """A marker line that is not a bound or a worker line is a patch trigger."""
    a = F.col(application)
    return ~(
        (a == START) | (a == END) | a.startswith(WARMUP) | a.startswith(DONE) | a.startswith(WARMUP_DONE)
    )


def run_bounds(markers: DataFrame) -> DataFrame:
    """Per run: first <START> and last <END> by line order, and their difference."""
    app = F.col("application")
    return (
        markers.groupBy("run_path")
        .agg(
            F.min_by("time", F.when(app == START, F.col("line_no"))).alias("start_time"),
            F.max_by("time", F.when(app == END, F.col("line_no"))).alias("end_time"),
        )
        .withColumn("duration_s", F.col("end_time") - F.col("start_time"))
    )


def run_starts(markers: DataFrame) -> DataFrame:
    """Per run with a <START> line: the time of the first one, as ``start``."""
    return (
        markers.filter(F.col("application") == START)
        .groupBy("run_path")
        .agg(F.min_by("time", "line_no").alias("start"))
    )


def first_triggers(markers: DataFrame) -> DataFrame:
    """Per run: time of the first patch trigger by line order."""
    return (
        markers.filter(is_trigger())
        .groupBy("run_path")
        .agg(F.min_by("time", "line_no").alias("trigger_time"))
    )


def worker_markers(markers: DataFrame) -> DataFrame:
    """Warm-up and done lines per worker, latencies unwrapped, times relative to START.

    ``<WARMUP> n`` is a request begun in warm-up; ``<DONE> n`` and
    ``<WARMUP-DONE> n`` are requests that ended after the run.
    """
    app = F.col("application")
    phase = (
        F.when(app.startswith(WARMUP + " "), F.lit("warmup"))
        .when(app.startswith(DONE + " ") | app.startswith(WARMUP_DONE + " "), F.lit("done"))
    )
    lines = markers.withColumn("phase", phase).filter(F.col("phase").isNotNull())
    return (
        lines.join(run_starts(markers), "run_path", "left")
        .select(
            "run_path",
            "line_no",
            "phase",
            F.substring_index(app, " ", -1).try_cast("int").alias("worker_id"),
            F.col("time").alias("start_time_us"),
            unwrap_uint32("latency_us").cast("double").alias("latency_us"),
            (F.col("time") - F.col("start")).alias("time_s"),
        )
    )


def benchmark_windows(markers: DataFrame, configs: DataFrame) -> DataFrame:
    """The benchmark table: bounds per run, one row per patch trigger, workload config.

    A run with marker lines but no trigger keeps one row with NULL patch
    columns. ``configs`` is the output of ``runs.workload_configs``.
    """
    bounds = run_bounds(markers)
    triggers = markers.filter(is_trigger()).select(
        "run_path", F.col("time").alias("benchmark_log_patch_time")
    )
    cfg = configs.select(
        "run_path", "benchmark_scalefactor", "benchmark_terminals", "benchmark_warmup_s",
        "benchmark_duration_s", "benchmark_rate",
    )
    return (
        bounds.join(triggers, "run_path", "left")
        .join(cfg, "run_path", "left")
        .select(
            "run_path",
            "benchmark_scalefactor",
            "benchmark_terminals",
            "benchmark_warmup_s",
            "benchmark_duration_s",
            "benchmark_rate",
            F.col("start_time").alias("benchmark_log_start_time"),
            F.col("end_time").alias("benchmark_log_end_time"),
            F.col("duration_s").alias("benchmark_log_duration_s"),
            "benchmark_log_patch_time",
            (F.col("benchmark_log_patch_time") - F.col("start_time")).alias("benchmark_log_patch_time_s"),
        )
    )


# Reference SQL (DuckDB, over the raw tables as views) stating what each job returns.

STARTS_CTE = """
starts AS (
    SELECT run_path, arg_min(time, line_no) AS start
    FROM marker_log WHERE application = '<START>' GROUP BY run_path)
"""

BOUNDS_CTE = """
bounds AS (
    SELECT run_path, start_time, end_time, end_time - start_time AS duration_s
    FROM (
        SELECT run_path,
               arg_min(time, line_no) FILTER (WHERE application = '<START>') AS start_time,
               arg_max(time, line_no) FILTER (WHERE application = '<END>') AS end_time
        FROM marker_log GROUP BY run_path))
"""

RUN_BOUNDS_SQL = f"WITH {BOUNDS_CTE} SELECT run_path, start_time, end_time, duration_s FROM bounds"

WORKER_LINE = ("(starts_with(application, '<WARMUP> ') OR starts_with(application, '<DONE> ') "
               "OR starts_with(application, '<WARMUP-DONE> '))")
UNWRAPPED = "CAST(CASE WHEN latency_us < 0 THEN latency_us + 4294967296 ELSE latency_us END AS DOUBLE)"

LOAD_WORKER_MARKERS_SQL = f"""
WITH {STARTS_CTE}
SELECT m.run_path, m.line_no,
       CASE WHEN starts_with(application, '<WARMUP> ') THEN 'warmup' ELSE 'done' END AS phase,
       TRY_CAST(split_part(application, ' ', 2) AS INTEGER) AS worker_id,
       m.time AS start_time_us,
       {UNWRAPPED} AS latency_us,
       m.time - s.start AS time_s
FROM marker_log m LEFT JOIN starts s USING (run_path)
WHERE {WORKER_LINE}
"""

TRIGGER_LINE = ("NOT (application IN ('<START>', '<END>') OR starts_with(application, '<WARMUP>') "
                "OR starts_with(application, '<DONE>') OR starts_with(application, '<WARMUP-DONE>'))")


def _benchmark_windows_sql() -> str:
    from patchlens.operators.runs import WORKLOAD_CONFIGS_SQL

    return f"""
WITH {BOUNDS_CTE},
cfg AS ({WORKLOAD_CONFIGS_SQL}),
triggers AS (SELECT run_path, time AS patch_time FROM marker_log WHERE {TRIGGER_LINE})
SELECT b.run_path, benchmark_scalefactor, benchmark_terminals, benchmark_warmup_s, benchmark_duration_s,
       benchmark_rate,
       b.start_time AS benchmark_log_start_time, b.end_time AS benchmark_log_end_time,
       b.duration_s AS benchmark_log_duration_s,
       t.patch_time AS benchmark_log_patch_time, t.patch_time - b.start_time AS benchmark_log_patch_time_s
FROM bounds b LEFT JOIN triggers t USING (run_path) LEFT JOIN cfg USING (run_path)
"""


LOAD_BENCHMARK_WINDOWS_SQL = _benchmark_windows_sql()
