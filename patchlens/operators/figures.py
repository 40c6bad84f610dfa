"""Figure tables: labelled throughput, latency and thread timelines around a patch.

Each function returns the data behind one published figure. They compose
the request, marker, event and label operators; facts stay narrow and the
run labels (one row per run) are joined last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patchlens.functions.labels import BASELINE, GLOBAL_Q, LOCAL_Q
from patchlens.operators.events import with_run_path, of_kind
from patchlens.operators.quantiles import exact_quantiles
from patchlens.operators.requests import (
    SAMPLE_RATE, SAMPLED_COLUMNS, TAIL_QUANTILE, recorded_requests, request_buckets, request_intervals,
    requests_around_patch, sampled, with_run_values, tail_threshold, throughput_per_run,
)
from patchlens.operators.requests import (
    AROUND_CTE, BUCKETS_CTE, INTERVAL_ROWS_CTE, RECORDED_SQL, THROUGHPUT_PER_RUN_SQL,
)
from patchlens.operators.runs import LABELS_CTE
from patchlens.operators.sync import BLOCKS_CTE, labelled_runs, thread_block_intervals

TIMELINE_BAND_S = 2.0
CUTOUT_BAND_S = 1.5
PEAK_GROUP = ["commit", "thread_model", "workload", "strategy", "patch_time_s"]


def comparisons():
    """Comparison panels a run appears in: baselines appear in both."""
    s = F.col("strategy")
    return F.filter(
        F.array(
            F.when((s == BASELINE) | (s == GLOBAL_Q), F.lit(GLOBAL_Q)),
            F.when((s == BASELINE) | (s == LOCAL_Q), F.lit(LOCAL_Q)),
        ),
        lambda x: x.isNotNull(),
    )


def throughput_timeline(requests: DataFrame, markers: DataFrame, manifests: DataFrame,
                        band_s: float = TIMELINE_BAND_S, gap_us: int = 100_000) -> DataFrame:
    """Requests per slot within ``band_s`` of the configured patch time, labelled per comparison."""
    runs = labelled_runs(manifests).filter(~F.col("is_big"))
    buckets = request_buckets(requests, markers, gap_us=gap_us)
    p = F.col("patch_time_s")
    s = F.col("start_s")
    return (
        buckets.join(runs, "run_path")
        .filter(p.isNull() | ((s >= p - F.lit(band_s)) & (s <= p + F.lit(band_s))))
        .withColumn("comparison", F.explode(comparisons()))
        .select("run_path", "commit", "thread_model", "workload", "strategy", "patch_time_s",
                "comparison", "slot", "start_s", "requests")
    )


def throughput_range(timeline: DataFrame) -> DataFrame:
    """Smallest and largest slot count per thread model, workload and comparison."""
    return timeline.groupBy("thread_model", "workload", "comparison").agg(
        F.min("requests").alias("min_requests"), F.max("requests").alias("max_requests")
    )


def throughput_overview(requests: DataFrame, markers: DataFrame, manifests: DataFrame) -> DataFrame:
    """Mean requests per second by commit, thread model, workload, strategy and patch time."""
    runs = labelled_runs(manifests).filter(~F.col("is_big"))
    qps = throughput_per_run(requests, markers).filter(F.col("qps").isNotNull())
    return (
        qps.join(runs, "run_path")
        .groupBy("commit", "thread_model", "workload", "strategy", "patch_time_s")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.avg("qps").alias("mean_qps"),
            F.min("qps").alias("min_qps"),
            F.max("qps").alias("max_qps"),
        )
    )


STRATEGY_GROUP = ["commit", "thread_model", "workload", "strategy"]


def strategy_comparison(requests: DataFrame, markers: DataFrame, manifests: DataFrame) -> DataFrame:
    """Throughput and tail latency of each patching strategy, and their ratios to the unpatched baseline.

    The tail is taken over all of a group's requests together, by exact ranks,
    so no task holds a group. Groups without a baseline have no ratios.
    """
    runs = labelled_runs(manifests).filter(~F.col("is_big")).select("run_path", *STRATEGY_GROUP)
    rates = runs.join(throughput_per_run(requests, markers), "run_path", "left").groupBy(*STRATEGY_GROUP).agg(
        F.count(F.lit(1)).alias("runs"), F.avg("qps").alias("mean_qps"))
    grouped = with_run_values(recorded_requests(requests).select("run_path", "start_time_us", "worker_id", "latency_us"), runs)
    tails = exact_quantiles(grouped, STRATEGY_GROUP, "latency_us", {"tail_us": TAIL_QUANTILE}).drop("n")
    # Grouping, unlike a join, meets NULL labels with each other.
    both = rates.unionByName(tails, allowMissingColumns=True).groupBy(*STRATEGY_GROUP).agg(
        *[F.max(c).alias(c) for c in ("runs", "mean_qps", "tail_us")])
    beside = Window.partitionBy("commit", "thread_model", "workload")

    def ratio(column: str) -> Column:
        base = F.max(F.when(F.col("strategy") == BASELINE, F.col(column))).over(beside)
        return F.when(base != 0, F.col(column) / base)

    return both.select(*STRATEGY_GROUP, "runs", "mean_qps", "tail_us", ratio("mean_qps").alias("qps_ratio"), ratio("tail_us").alias("tail_ratio"))


def peak_requests(requests: DataFrame, markers: DataFrame, manifests: DataFrame,
                  band_s: float = CUTOUT_BAND_S) -> DataFrame:
    """Requests with the group's largest latency near the patch, ties kept.

    A first pass finds each run's group maximum, one row per run. Requests meet
    it before they meet any other table, so of all requests only those with
    that latency are labelled and moved.
    """
    runs = labelled_runs(manifests).filter(~F.col("is_big")).select(
        "run_path", "commit", "thread_model", "workload", "strategy")

    def near(some: DataFrame) -> DataFrame:
        return requests_around_patch(some, markers, manifests, band_s).join(runs, "run_path")

    peaks = run_peaks(near(requests)).withColumnRenamed("_peak", "latency_us")
    return near(requests.join(F.broadcast(peaks), ["run_path", "latency_us"])).select(
        *PEAK_GROUP, "run_path", "time_s", "latency_us", "worker_id")


def run_peaks(near: DataFrame) -> DataFrame:
    """Per run of ``near``: ``_peak``, the largest latency of the run's ``PEAK_GROUP``.

    Every run belongs to one group, so the group maximum is taken over the
    per-run maxima (a partial aggregate, one row per run) and handed back to
    each run of the group. Requests then meet their peak by ``run_path``,
    like every other per-run table, instead of being hashed on the few
    group keys.
    """
    per_run = near.groupBy("run_path", *PEAK_GROUP).agg(F.max("latency_us").alias("_run_max"))
    group = Window.partitionBy(*PEAK_GROUP)
    return per_run.select("run_path", F.max("_run_max").over(group).alias("_peak"))


def latency_cutout(requests: DataFrame, markers: DataFrame, manifests: DataFrame, events: DataFrame,
                   band_s: float = CUTOUT_BAND_S, rate: float = SAMPLE_RATE) -> DataFrame:
    """Rows of the tail-latency figure near the patch of each successful, non-big run.

    ``part`` tells the row kind: 'tail' (every extreme request), 'sample' (a
    reproducible ``rate`` sample of the standard requests, decided as in
    ``sample_requests``), 'peak' (group peaks) and 'span' (how long patching
    held threads, one row per run or finished event, in ms). Thresholds use
    the whole run; the band is cut afterwards.

    The requests in the band are read once for the rows they give: each
    request meets its run's threshold and its group's peak (one small table
    of one row per run, broadcast to where the requests are) and yields a tail
    or sample row, a peak row, both or neither. No request is matched against another.
    """
    from patchlens.operators.events import migration_span

    labels = ["commit", "thread_model", "workload", "strategy"]
    runs = labelled_runs(manifests).filter(~F.col("is_big")).select("run_path", *labels)
    thresholds = tail_threshold(requests).select("run_path", "threshold_us")
    near = requests_around_patch(requests, markers, manifests, band_s).join(runs, "run_path")
    per_run = thresholds.join(run_peaks(near), "run_path")
    latency = F.col("latency_us")
    is_tail, in_sample, at_peak = latency >= F.col("threshold_us"), sampled(SAMPLED_COLUMNS, rate), latency == F.col("_peak")
    parts = F.filter(
        F.array(F.when(is_tail, F.lit("tail")).when(in_sample, F.lit("sample")), F.when(at_peak, F.lit("peak"))),
        lambda x: x.isNotNull(),
    )
    is_peak = F.col("part") == F.lit("peak")
    request_rows = (
        near.join(F.broadcast(per_run), "run_path")
        .where(is_tail | in_sample | at_peak)  # few requests have a part, and arrays are slow to build
        .select("*", F.explode(parts).alias("part"))
        .select(
            "run_path",
            F.when(~is_peak, F.col("start_time_us")).alias("start_time_us"),
            "latency_us", "worker_id",
            F.when(~is_peak, F.col("transaction_name")).alias("transaction_name"),
            "time_s", "part", *labels, "patch_time_s",
        )
    )
    span_rows = migration_span(events, manifests).join(
        labelled_runs(manifests).filter(~F.col("is_big")).select("run_path", *labels, "patch_time_s"), "run_path"
    ).select(
        "run_path", F.lit(None).cast("double").alias("start_time_us"), F.col("span_ms").alias("latency_us"),
        F.lit(None).cast("int").alias("worker_id"), F.lit(None).cast("string").alias("transaction_name"),
        F.lit(None).cast("double").alias("time_s"), F.lit("span").alias("part"), *labels, "patch_time_s")
    return request_rows.unionByName(span_rows)


def worker_timeline(requests: DataFrame, markers: DataFrame, events: DataFrame, manifests: DataFrame) -> DataFrame:
    """Per worker: request intervals, blocked intervals and patch windows, in seconds."""
    runs = labelled_runs(manifests).filter(F.col("patch_every_s").isNull()).select(
        "run_path", "strategy", "workload", "thread_model")
    req = request_intervals(requests, markers).select(
        "run_path", F.lit("request").alias("kind"), "phase", "worker",
        (F.col("start_min") * F.lit(60.0)).alias("start_s"), (F.col("end_min") * F.lit(60.0)).alias("end_s"))
    # Blocked intervals keep every copy, windows one per run and window. Both
    # come from one pass over the block rows: counted per distinct value,
    # then blocked values are repeated by their count.
    blocks = thread_block_intervals(events, markers, manifests)
    has_window = F.col("window_start_s").isNotNull() | F.col("window_end_s").isNotNull()
    block_rows = (
        blocks.select("run_path", F.explode(F.filter(F.array(
            F.when(F.col("thread_id").isNotNull(), F.struct(
                F.lit("blocked").alias("kind"), F.col("thread_id").alias("worker"),
                F.col("reach_s").alias("start_s"), F.col("resume_s").alias("end_s"))),
            F.when(has_window, F.struct(
                F.lit("window").alias("kind"), F.lit(None).cast("int").alias("worker"),
                F.col("window_start_s").alias("start_s"), F.col("window_end_s").alias("end_s"))),
        ), lambda x: x.isNotNull())).alias("r"))
        .select("run_path", "r.*")
        .groupBy("run_path", "kind", "worker", "start_s", "end_s")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.when(F.col("kind") == "window", F.lit(1))
                                                      .otherwise(F.col("_n").cast("int")))))
        .select("run_path", "kind", F.lit(None).cast("string").alias("phase"), "worker", "start_s", "end_s")
    )
    return req.unionByName(block_rows).join(runs, "run_path").select(
        "run_path", "strategy", "workload", "thread_model", "kind", "phase", "worker", "start_s", "end_s")


# Reference SQL (DuckDB, over the raw tables as views) stating what each job returns.

FIGURE_RUNS_CTE = f"""
{LABELS_CTE},
figure_runs AS (SELECT * FROM labels WHERE success AND NOT is_big)
"""

TIMELINE_CTE = f"""
{BUCKETS_CTE}, {FIGURE_RUNS_CTE},
timeline AS (
    SELECT b.run_path, r.commit, r.thread_model, r.workload, r.strategy, r.patch_time_s, c.comparison,
           b.slot, b.start_s, b.requests
    FROM buckets b JOIN figure_runs r USING (run_path)
    JOIN (VALUES ('{GLOBAL_Q}'), ('{LOCAL_Q}')) c(comparison)
      ON r.strategy = '{BASELINE}' OR r.strategy = c.comparison
    WHERE r.patch_time_s IS NULL OR b.start_s BETWEEN r.patch_time_s - {TIMELINE_BAND_S} AND r.patch_time_s + {TIMELINE_BAND_S})
"""

THROUGHPUT_TIMELINE_SQL = f"""
WITH {TIMELINE_CTE}
SELECT run_path, commit, thread_model, workload, strategy, patch_time_s, comparison, slot, start_s, requests
FROM timeline
"""

THROUGHPUT_RANGE_SQL = f"""
WITH {TIMELINE_CTE}
SELECT thread_model, workload, comparison, min(requests) AS min_requests, max(requests) AS max_requests
FROM timeline GROUP BY ALL
"""

THROUGHPUT_OVERVIEW_SQL = f"""
WITH {FIGURE_RUNS_CTE}, per_run AS ({THROUGHPUT_PER_RUN_SQL})
SELECT r.commit, r.thread_model, r.workload, r.strategy, r.patch_time_s, count(*) AS runs,
       avg(q.qps) AS mean_qps, min(q.qps) AS min_qps, max(q.qps) AS max_qps
FROM per_run q JOIN figure_runs r USING (run_path)
WHERE q.qps IS NOT NULL
GROUP BY ALL
"""

PEAK_REQUESTS_SQL = f"""
WITH {AROUND_CTE}, {FIGURE_RUNS_CTE},
near AS (
    SELECT r.commit, r.thread_model, r.workload, r.strategy, a.patch_time_s, a.run_path, a.time_s, a.latency_us,
           a.worker_id
    FROM around a JOIN figure_runs r USING (run_path))
SELECT * FROM near
QUALIFY latency_us = max(latency_us) OVER (PARTITION BY commit, thread_model, workload, strategy, patch_time_s)
"""

WORKER_TIMELINE_SQL = f"""
WITH {BLOCKS_CTE}, {INTERVAL_ROWS_CTE},
timeline_runs AS (
    SELECT run_path, strategy, workload, thread_model FROM labels WHERE success AND patch_every_s IS NULL),
rows AS (
    SELECT run_path, 'request' AS kind, phase, worker, start_min * 60 AS start_s, end_min * 60 AS end_s
    FROM intervals
    UNION ALL
    SELECT run_path, 'blocked', NULL, thread_id, reach_s, resume_s FROM blocks WHERE thread_id IS NOT NULL
    UNION ALL
    SELECT DISTINCT run_path, 'window', NULL, CAST(NULL AS INTEGER), window_start_s, window_end_s FROM blocks
    WHERE window_start_s IS NOT NULL OR window_end_s IS NOT NULL)
SELECT r.run_path, t.strategy, t.workload, t.thread_model, r.kind, r.phase, r.worker, r.start_s, r.end_s
FROM rows r JOIN timeline_runs t USING (run_path)
"""

STRATEGY_COMPARISON_SQL = f"""
WITH {FIGURE_RUNS_CTE}, per_run AS ({THROUGHPUT_PER_RUN_SQL}),
rates AS (
    SELECT r.commit, r.thread_model, r.workload, r.strategy, count(*) AS runs, avg(q.qps) AS mean_qps
    FROM figure_runs r LEFT JOIN per_run q USING (run_path) GROUP BY ALL),
tails AS (
    SELECT r.commit, r.thread_model, r.workload, r.strategy, quantile_cont(l.latency_us, {TAIL_QUANTILE}) AS tail_us
    FROM figure_runs r JOIN request_log l USING (run_path) WHERE {RECORDED_SQL} GROUP BY ALL),
groups AS (
    SELECT r.*, t.tail_us FROM rates r LEFT JOIN tails t
    ON t.commit IS NOT DISTINCT FROM r.commit AND t.thread_model = r.thread_model AND t.workload IS NOT DISTINCT FROM r.workload
       AND t.strategy IS NOT DISTINCT FROM r.strategy)
SELECT g.commit, g.thread_model, g.workload, g.strategy, g.runs, g.mean_qps, g.tail_us,
       g.mean_qps / nullif(b.mean_qps, 0) AS qps_ratio, g.tail_us / nullif(b.tail_us, 0) AS tail_ratio
FROM groups g LEFT JOIN (SELECT * FROM groups WHERE strategy = 'Baseline') b
ON b.commit IS NOT DISTINCT FROM g.commit AND b.thread_model = g.thread_model AND b.workload IS NOT DISTINCT FROM g.workload
"""
