"""Request log operators: loading, throughput, buckets, tails and samples.

``request_log`` is the large table: one row per request of every run, with
one run holding a large share of all rows. Every operator here aggregates
per run (partial aggregation runs map-side, so a hot run never lands whole in
one task) and joins per-run results, one row per run, back onto requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patchlens.functions.columns import floor_div, recorded, whole_micros
from patchlens.functions.columns import unwrap_uint32
from patchlens.operators.markers import (
    BOUNDS_CTE, DONE, STARTS_CTE, UNWRAPPED, WARMUP, WARMUP_DONE, WORKER_LINE, run_bounds, run_starts,
)
from patchlens.operators.quantiles import exact_quantiles

REQUEST_COLUMNS = [
    "run_path", "transaction_type", "transaction_name", "start_time_us", "latency_us", "worker_id", "phase_id",
]

# Tail quantile of the latency figure and the share of body requests it samples.
TAIL_QUANTILE = 0.9995
SAMPLE_RATE = 0.001
SAMPLE_SEED = 20240101

# The request values a sampling decision depends on.
SAMPLED_COLUMNS = ["run_path", "start_time_us", "latency_us", "worker_id", "transaction_name"]

# Keys that the requests of one run are dealt over in joins with per-run values.
RUN_SPREAD = 16

EXTREME = "Extreme Latency"
STANDARD = "Standard Latency"


def with_run_values(requests: DataFrame, values: DataFrame, how: str = "inner", spread: int = RUN_SPREAD) -> DataFrame:
    """Join per-run ``values`` to requests, with the requests of one run dealt over ``spread`` keys.

    A run can hold a large share of all requests. Each run's values are copied
    once per key and each request picks a key by its own values, so no task
    gets a whole run even when the values are too large to broadcast.
    """
    key = F.pmod(F.xxhash64("start_time_us", "worker_id"), F.lit(spread)).cast("int")
    copies = values.withColumn("_key", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
    return requests.withColumn("_key", key).join(copies, ["run_path", "_key"], how).drop("_key")


def recorded_requests(requests: DataFrame) -> DataFrame:
    return requests.filter(recorded())


def load_request_log(requests: DataFrame, markers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The latencies table and its quarantine.

    Rows with a present, non-negative latency get ``time_s`` relative to the
    run's first <START> (NULL without one); the rest go to the quarantine
    unchanged. Together they are the input as a multiset.
    """
    starts = run_starts(markers)
    latencies = (
        with_run_values(recorded_requests(requests), starts, "left")
        .select(*REQUEST_COLUMNS, (F.col("start_time_us") - F.col("start")).alias("time_s"))
    )
    quarantine = requests.filter(~F.coalesce(recorded(), F.lit(False))).select(*REQUEST_COLUMNS)
    return latencies, quarantine


def request_counts(requests: DataFrame) -> DataFrame:
    """Recorded requests per run."""
    return recorded_requests(requests).groupBy("run_path").agg(F.count(F.lit(1)).alias("requests"))


def throughput_per_run(requests: DataFrame, markers: DataFrame) -> DataFrame:
    """Recorded requests over the logged duration, one row per run with requests.

    Counts are taken before the join, so a run's rows never multiply with
    its number of patch triggers.
    """
    bounds = run_bounds(markers).select("run_path", "duration_s")
    d = F.col("duration_s")
    return (
        request_counts(requests)
        .join(bounds, "run_path", "left")
        .select("run_path", "requests", "duration_s",
                F.when(d > 0, F.col("requests") / d).alias("qps"))
    )


def request_buckets(requests: DataFrame, markers: DataFrame, gap_us: int = 100_000, tail_us: int = 500_000) -> DataFrame:
    """Recorded requests per run in ``gap_us`` slots over the measured phase, zeros included.

    Slots run from 0 to floor((duration - tail) / gap); a run shorter than
    the tail has none. Times are whole microseconds from the first <START>.
    """
    bounds = run_bounds(markers).filter(F.col("start_time").isNotNull() & F.col("end_time").isNotNull())
    d_us = whole_micros(F.col("end_time") - F.col("start_time"))
    slots = (
        bounds.select("run_path", "start_time", d_us.alias("d_us"))
        .filter(F.col("d_us") >= tail_us)
        .select("run_path", F.explode(F.sequence(F.lit(0).cast("bigint"),
                                                 floor_div(F.col("d_us") - tail_us, gap_us))).alias("slot"))
    )
    counts = (
        with_run_values(recorded_requests(requests), bounds.select("run_path", "start_time"))
        .select("run_path", floor_div(whole_micros(F.col("start_time_us") - F.col("start_time")), gap_us).alias("slot"))
        .groupBy("run_path", "slot")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    return slots.join(counts, ["run_path", "slot"], "left").select(
        "run_path",
        "slot",
        (F.col("slot") * F.lit(gap_us / 1_000_000)).alias("start_s"),
        F.coalesce(F.col("requests"), F.lit(0).cast("bigint")).alias("requests"),
    )


def latency_summary(requests: DataFrame, markers: DataFrame) -> DataFrame:
    """A load tool's summary per run: rate, mean, min, p50, p95, p99 and max latency.

    Everything comes from one pass over the requests: the exact quantiles'
    distinct values with their counts also give the count, the sum (for the
    mean) and, as the 0th and 100th percentiles, the minimum and maximum.
    """
    d = F.col("duration_s")
    stats = exact_quantiles(
        recorded_requests(requests), ["run_path"], "latency_us",
        {"min_us": 0.0, "p50_us": 0.5, "p95_us": 0.95, "p99_us": 0.99, "max_us": 1.0}, with_sum=True,
    )
    bounds = run_bounds(markers).select("run_path", "duration_s")
    return stats.join(bounds, "run_path", "left").select(
        "run_path", F.col("n").alias("requests"), F.when(d > 0, F.col("n") / d).alias("rate"),
        (F.col("sum") / F.col("n")).alias("mean_us"), "min_us", "p50_us", "p95_us", "p99_us", "max_us",
    )


def tail_threshold(requests: DataFrame, q: float = TAIL_QUANTILE) -> DataFrame:
    """Exact, linearly interpolated ``q`` quantile of latency per run, over the whole run.

    Computed by ranks over range-partitioned distinct values, so the largest
    run is spread over many tasks instead of merged in one.
    """
    return exact_quantiles(recorded_requests(requests), ["run_path"], "latency_us", {"threshold_us": q})


def tail_threshold_approx(requests: DataFrame, q: float = TAIL_QUANTILE, accuracy: int = 50_000) -> DataFrame:
    """Approximate ``q`` quantile per run from a bounded-size sketch.

    The rank error is at most n / ``accuracy`` (0.002 % of a run by
    default); the count stays exact.
    """
    return recorded_requests(requests).groupBy("run_path").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("latency_us", F.lit(q), F.lit(accuracy)).alias("threshold_us"),
    )


def split_tail(requests: DataFrame, q: float = TAIL_QUANTILE, thresholds: DataFrame | None = None) -> DataFrame:
    """Label each recorded request extreme (at or above its run's quantile) or standard."""
    thresholds = tail_threshold(requests, q) if thresholds is None else thresholds
    return (
        with_run_values(recorded_requests(requests), thresholds.select("run_path", "threshold_us"))
        .select(
            "run_path", "start_time_us", "latency_us", "worker_id", "transaction_name",
            F.when(F.col("latency_us") >= F.col("threshold_us"), F.lit(EXTREME)).otherwise(F.lit(STANDARD)).alias("class"),
        )
    )


def hash_sample(df: DataFrame, rate: float, seed: int = SAMPLE_SEED, columns: list[str] | None = None) -> DataFrame:
    """Keep each distinct row value with probability ``rate``, decided by its values alone.

    The 64-bit hash of the row's values under a fixed seed is mapped to
    [0, 1) and compared with the rate, so identical rows share the decision
    and reruns or repartitioning keep the same rows.
    """
    return df.filter(sampled(columns or df.columns, rate, seed))


def sampled(columns: list[str], rate: float, seed: int = SAMPLE_SEED) -> Column:
    """True for a ``rate`` share of row values: their seeded 64-bit hash mapped to [0, 1)."""
    u = F.xxhash64(F.lit(seed), *[F.col(c) for c in columns]).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)) / F.lit(float(2**63))
    return u < F.lit(rate)


def sample_requests(requests: DataFrame, rate: float = SAMPLE_RATE, seed: int = SAMPLE_SEED,
                    labelled: DataFrame | None = None) -> DataFrame:
    """A reproducible ``rate`` sample of the standard-latency requests.

    The decision hashes the values of ``SAMPLED_COLUMNS``, so a request is
    sampled the same way wherever it appears.
    """
    labelled = split_tail(requests) if labelled is None else labelled
    body = labelled.filter(F.col("class") == STANDARD).drop("class")
    return hash_sample(body, rate, seed, SAMPLED_COLUMNS)


def requests_around_patch(requests: DataFrame, markers: DataFrame, manifests: DataFrame, band_s: float = 1.5) -> DataFrame:
    """Recorded requests of successful runs within ``band_s`` of the configured patch time.

    Runs without a patch time keep every request; requests without a run
    start are kept only there.
    """
    runs = manifests.filter(F.col("manifest.success")).select(
        "run_path", F.col("manifest.patch.time").alias("patch_time_s")
    )
    t = F.col("time_s")
    p = F.col("patch_time_s")
    return (
        with_run_values(recorded_requests(requests), runs.join(run_starts(markers), "run_path", "left"))
        .withColumn("time_s", F.col("start_time_us") - F.col("start"))
        .filter(p.isNull() | ((t >= p - F.lit(band_s)) & (t <= p + F.lit(band_s))))
        .select("run_path", "transaction_name", "start_time_us", "latency_us", "worker_id", "time_s", "patch_time_s")
    )


def request_intervals(requests: DataFrame, markers: DataFrame) -> DataFrame:
    """Start and end of every request in minutes from run start, per 1-based worker.

    Warm-up marker requests join the measured ones; requests that ended after
    the run (done markers) form phase 'done'. Runs without <START> are absent.
    """
    measured = recorded_requests(requests).select(
        "run_path", F.lit("measured").alias("phase"), "worker_id",
        F.col("start_time_us").alias("t"), "latency_us",
    )
    app = F.col("application")
    marker_rows = (
        markers.withColumn(
            "phase",
            F.when(app.startswith(WARMUP + " "), F.lit("measured"))
            .when(app.startswith(DONE + " ") | app.startswith(WARMUP_DONE + " "), F.lit("done")),
        )
        .filter(F.col("phase").isNotNull())
        .select(
            "run_path", "phase",
            F.substring_index(app, " ", -1).try_cast("int").alias("worker_id"),
            F.col("time").alias("t"),
            unwrap_uint32("latency_us").cast("double").alias("latency_us"),
        )
    )
    start_min = (F.col("t") - F.col("start")) / F.lit(60.0)
    return (
        measured.unionByName(marker_rows)
        .join(run_starts(markers), "run_path")
        .select(
            "run_path", "phase",
            (F.col("worker_id") + 1).alias("worker"),
            start_min.alias("start_min"),
            (start_min + F.col("latency_us") / F.lit(1e6) / F.lit(60.0)).alias("end_min"),
        )
    )


# Reference SQL (DuckDB, over the raw tables as views) stating what each job returns.

RECORDED_SQL = "latency_us IS NOT NULL AND latency_us >= 0"

LOAD_REQUEST_LOG_SQL = f"""
WITH {STARTS_CTE}
SELECT r.run_path, transaction_type, transaction_name, start_time_us, latency_us, worker_id, phase_id,
       start_time_us - s.start AS time_s
FROM request_log r LEFT JOIN starts s USING (run_path)
WHERE {RECORDED_SQL}
"""

THROUGHPUT_PER_RUN_SQL = f"""
WITH {BOUNDS_CTE},
counts AS (SELECT run_path, count(*) AS requests FROM request_log WHERE {RECORDED_SQL} GROUP BY run_path)
SELECT c.run_path, requests, b.duration_s,
       CASE WHEN b.duration_s > 0 THEN requests / b.duration_s END AS qps
FROM counts c LEFT JOIN bounds b USING (run_path)
"""

BUCKETS_CTE = f"""
{BOUNDS_CTE},
spans AS (
    SELECT run_path, start_time, CAST(round((end_time - start_time) * 1000000) AS BIGINT) AS d_us
    FROM bounds WHERE start_time IS NOT NULL AND end_time IS NOT NULL),
slots AS (
    SELECT run_path, unnest(generate_series(0, CAST(floor((d_us - 500000) / 100000) AS BIGINT))) AS slot
    FROM spans WHERE d_us >= 500000),
slot_counts AS (
    SELECT r.run_path,
           CAST(floor(CAST(round((r.start_time_us - p.start_time) * 1000000) AS BIGINT) / 100000) AS BIGINT) AS slot,
           count(*) AS n
    FROM request_log r JOIN spans p USING (run_path)
    WHERE {RECORDED_SQL}
    GROUP BY ALL),
buckets AS (
    SELECT s.run_path, s.slot, CAST(s.slot AS DOUBLE) * 0.1 AS start_s, coalesce(c.n, 0) AS requests
    FROM slots s LEFT JOIN slot_counts c USING (run_path, slot))
"""

REQUEST_BUCKETS_SQL = f"WITH {BUCKETS_CTE} SELECT run_path, slot, start_s, requests FROM buckets"

LATENCY_SUMMARY_SQL = f"""
WITH {BOUNDS_CTE},
stats AS (
    SELECT run_path, count(*) AS requests, avg(latency_us) AS mean_us, min(latency_us) AS min_us,
           quantile_cont(latency_us, 0.5) AS p50_us, quantile_cont(latency_us, 0.95) AS p95_us,
           quantile_cont(latency_us, 0.99) AS p99_us, max(latency_us) AS max_us
    FROM request_log WHERE {RECORDED_SQL} GROUP BY run_path)
SELECT s.run_path, requests, CASE WHEN b.duration_s > 0 THEN requests / b.duration_s END AS rate,
       mean_us, min_us, p50_us, p95_us, p99_us, max_us
FROM stats s LEFT JOIN bounds b USING (run_path)
"""

TAIL_CTE = f"""
tails AS (
    SELECT run_path, count(*) AS n, quantile_cont(latency_us, {TAIL_QUANTILE}) AS threshold_us
    FROM request_log WHERE {RECORDED_SQL} GROUP BY run_path)
"""

TAIL_THRESHOLD_SQL = f"WITH {TAIL_CTE} SELECT run_path, n, threshold_us FROM tails"

SPLIT_TAIL_SQL = f"""
WITH {TAIL_CTE}
SELECT r.run_path, start_time_us, latency_us, worker_id, transaction_name,
       CASE WHEN latency_us >= threshold_us THEN '{EXTREME}' ELSE '{STANDARD}' END AS class
FROM request_log r JOIN tails t USING (run_path)
WHERE {RECORDED_SQL}
"""

AROUND_CTE = f"""
{STARTS_CTE},
patch_runs AS (SELECT run_path, manifest.patch.time AS patch_time_s FROM run_manifests WHERE manifest.success),
around AS (
    SELECT r.run_path, transaction_name, start_time_us, latency_us, worker_id,
           start_time_us - s.start AS time_s, patch_time_s
    FROM request_log r JOIN patch_runs USING (run_path) LEFT JOIN starts s USING (run_path)
    WHERE {RECORDED_SQL}
      AND (patch_time_s IS NULL OR (start_time_us - s.start BETWEEN patch_time_s - 1.5 AND patch_time_s + 1.5)))
"""

REQUESTS_AROUND_PATCH_SQL = f"""
WITH {AROUND_CTE}
SELECT run_path, transaction_name, start_time_us, latency_us, worker_id, time_s, patch_time_s FROM around
"""

INTERVAL_ROWS_CTE = f"""
interval_rows AS (
    SELECT run_path, 'measured' AS phase, worker_id, start_time_us AS t, latency_us
    FROM request_log WHERE {RECORDED_SQL}
    UNION ALL
    SELECT run_path, CASE WHEN starts_with(application, '<WARMUP> ') THEN 'measured' ELSE 'done' END,
           TRY_CAST(split_part(application, ' ', 2) AS INTEGER), time, {UNWRAPPED}
    FROM marker_log WHERE {WORKER_LINE}),
intervals AS (
    SELECT run_path, phase, worker_id + 1 AS worker, (t - s.start) / 60 AS start_min,
           (t - s.start) / 60 + latency_us / 1e6 / 60 AS end_min
    FROM interval_rows JOIN starts s USING (run_path))
"""

INTERVALS_CTE = f"{STARTS_CTE}, {INTERVAL_ROWS_CTE}"

REQUEST_INTERVALS_SQL = f"WITH {INTERVALS_CTE} SELECT run_path, phase, worker, start_min, end_min FROM intervals"
