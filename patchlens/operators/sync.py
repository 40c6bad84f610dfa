"""Synchronisation-time operators: how long patching stopped the server's threads.

Inputs are parsed events (``events.parse_events``) of benchmark run logs
joined with the run manifests. Group statistics aggregate first and join
the small per-group result back, instead of windows over whole groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patchlens.functions.columns import parent_path
from patchlens.functions.labels import with_labels
from patchlens.operators.events import EVENTS_CTE, RUN_EVENTS_CTE, of_kind, with_run_path
from patchlens.operators.markers import STARTS_CTE, TRIGGER_LINE, first_triggers, run_starts
from patchlens.operators.quantiles import exact_quantiles
from patchlens.operators.runs import LABELS_CTE

SYNC_GROUP = ["commit", "workload", "strategy", "pool_size"]
# IQR multiple of the box-plot whiskers (the ggplot2 default).
WHISKER_IQR = 1.5


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Join on ``keys`` where NULL matches NULL, keeping the left key columns."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond).drop(*[f"_r_{k}" for k in keys])


def labelled_runs(manifests: DataFrame) -> DataFrame:
    """Successful runs with their display labels, commit and pool size."""
    return with_labels(manifests.filter(F.col("manifest.success"))).select(
        "run_path", "strategy", "workload_key", "workload", "is_big", "thread_model",
        F.col("manifest.commit").alias("commit"),
        F.col("manifest.database.threadpool_size").alias("pool_size"),
        F.col("manifest.patch.time").alias("patch_time_s"),
        F.col("manifest.patch.every").alias("patch_every_s"),
        F.col("manifest.patch.global_quiescence").alias("global"),
    )


def sync_runs(manifests: DataFrame) -> DataFrame:
    """The runs of the sync-time figures: successful and not big, with their labels."""
    return labelled_runs(manifests).filter(~F.col("is_big"))


def _to_runs(group_values: DataFrame, runs: DataFrame, keys: list[str]) -> DataFrame:
    """Per run: the values of its group.

    Each run belongs to one group, so a group's results reach the fact rows
    through ``run_path`` (a small table of one row per run) instead of
    hashing fact rows on the few group keys.
    """
    values = [c for c in group_values.columns if c not in keys]
    return _null_safe_join(runs.select("run_path", *keys), group_values, keys).select("run_path", *values)


def sync_time_distribution(events: DataFrame, manifests: DataFrame) -> DataFrame:
    """Every ``finished`` duration of a successful, non-big run, with its labels."""
    runs = sync_runs(manifests)
    finished = of_kind(with_run_path(events), "finished").select("run_path", "entry_counter", "duration_ms")
    return finished.join(runs, "run_path").select(
        "run_path", "entry_counter", "commit", "workload", "strategy", "thread_model", "pool_size", "duration_ms"
    )


def box_stats(df: DataFrame, keys: list[str], value: str, runs: DataFrame | None = None) -> DataFrame:
    """Quartiles, whiskers at the furthest values within 1.5 IQR, and outlier count per group.

    With ``runs`` (``run_path`` and ``keys`` of every run in ``df``), the
    quartiles meet the values through ``run_path``.
    """
    q = (
        exact_quantiles(df, keys, value, {"q1": 0.25, "median": 0.5, "q3": 0.75})
        .withColumn("_lo", F.col("q1") - F.lit(WHISKER_IQR) * (F.col("q3") - F.col("q1")))
        .withColumn("_hi", F.col("q3") + F.lit(WHISKER_IQR) * (F.col("q3") - F.col("q1")))
    )
    v = F.col(value)
    inside = (v >= F.col("_lo")) & (v <= F.col("_hi"))
    bounds = q.select(*keys, "_lo", "_hi")
    if runs is None:
        valued = _null_safe_join(df.select(*keys, value), bounds, keys)
    else:
        valued = df.select("run_path", *keys, value).join(_to_runs(bounds, runs, keys), "run_path")
    whiskers = (
        valued
        .groupBy(*keys)
        .agg(
            F.min(F.when(inside, v)).alias("lower_whisker"),
            F.max(F.when(inside, v)).alias("upper_whisker"),
            F.count_if(v.isNotNull() & ~inside).alias("outliers"),
        )
    )
    return _null_safe_join(q.drop("_lo", "_hi"), whiskers, keys).select(
        *keys, "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"
    )


def whisker_limits(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Axis limits: whisker limits clipped to the data range (need not be data values)."""
    agg = exact_quantiles(df, keys, value, {"_min": 0.0, "_q1": 0.25, "_q3": 0.75, "_max": 1.0})
    iqr = F.col("_q3") - F.col("_q1")
    return agg.select(
        *keys,
        F.greatest(F.col("_min"), F.col("_q1") - F.lit(WHISKER_IQR) * iqr).alias("lower_limit"),
        F.least(F.col("_max"), F.col("_q3") + F.lit(WHISKER_IQR) * iqr).alias("upper_limit"),
    )


def group_extremes(df: DataFrame, keys: list[str], value: str, runs: DataFrame | None = None) -> DataFrame:
    """Rows equal to their group's minimum or maximum, ties kept; 'both' for a one-value group.

    With ``runs`` (``run_path`` and ``keys`` of every run in ``df``), the
    extremes meet the rows through ``run_path``.
    """
    ext = df.groupBy(*keys).agg(F.min(value).alias("_min"), F.max(value).alias("_max"))
    v = F.col(value)
    joined = _null_safe_join(df, ext, keys) if runs is None else df.join(_to_runs(ext, runs, keys), "run_path")
    return (
        joined
        .filter((v == F.col("_min")) | (v == F.col("_max")))
        .withColumn(
            "extreme",
            F.when(F.col("_min") == F.col("_max"), F.lit("both")).when(v == F.col("_min"), F.lit("min")).otherwise(F.lit("max")),
        )
        .drop("_min", "_max")
    )


def finished_extremes(events: DataFrame, manifests: DataFrame) -> DataFrame:
    dist = sync_time_distribution(events, manifests)
    return group_extremes(dist, SYNC_GROUP, "duration_ms", sync_runs(manifests)).select(
        "run_path", "entry_counter", *SYNC_GROUP, "duration_ms", "extreme"
    )


def deadlock_summary(manifests: DataFrame, events: DataFrame, requests: DataFrame) -> DataFrame:
    """Per experiment: runs, deadlocked runs (at most one finished), patchings and request counts.

    Every run of the manifests counts, whatever its status; counts are
    aggregated per run before they meet the run list.
    """
    finished = (
        of_kind(with_run_path(events), "finished").groupBy("run_path").agg(F.count(F.lit(1)).alias("finished"))
    )
    reqs = requests.groupBy("run_path").agg(F.count(F.lit(1)).alias("requests"))
    per_run = (
        manifests.select("run_path")
        .join(finished, "run_path", "left")
        .join(reqs, "run_path", "left")
        .select(
            parent_path("run_path").alias("experiment_path"),
            F.coalesce("finished", F.lit(0).cast("bigint")).alias("finished"),
            F.coalesce("requests", F.lit(0).cast("bigint")).alias("requests"),
        )
    )
    return per_run.groupBy("experiment_path").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("finished") <= 1).alias("deadlocks"),
        F.sum("finished").alias("patchings"),
        F.sum("requests").alias("total_requests"),
        F.max("requests").alias("max_requests"),
    )


def thread_block_intervals(events: DataFrame, markers: DataFrame, manifests: DataFrame,
                           threads: tuple[int, int] = (1, 10)) -> DataFrame:
    """When threads ``threads[0]..threads[1]`` of single-patch runs blocked, and the patch window.

    Times are seconds from run start: P (first trigger minus START) plus
    event milliseconds / 1000. Local runs resume at the thread's own
    ``migrated``, global runs at ``finished``. Baselines and runs without
    events keep one row of NULLs.
    """
    runs = labelled_runs(manifests).filter(F.col("patch_every_s").isNull()).select("run_path", "strategy", "global")
    p = (
        run_starts(markers).join(first_triggers(markers), "run_path")
        .select(F.col("run_path").alias("_pr"), (F.col("trigger_time") - F.col("start")).alias("p"))
    )
    ev = with_run_path(events)
    reach = of_kind(ev, "reach-quiescence-point").filter(
        F.col("thread_id").between(threads[0], threads[1])
    ).select(F.col("run_path").alias("_rr"), "thread_id", F.col("duration_ms").alias("reach_ms"))
    finished = of_kind(ev, "finished").select(F.col("run_path").alias("_fr"), F.col("duration_ms").alias("finished_ms"))
    migrated = of_kind(ev, "migrated").select(
        F.col("run_path").alias("_mr"), F.col("thread_id").alias("_mt"), F.col("duration_ms").alias("migrated_ms"))
    # Baselines and runs without a reach event keep one row whose thread is
    # NULL; the later joins leave such a row unmatched, so it stays single.
    run = F.col("run_path")
    blocks = (
        runs.join(reach, (run == F.col("_rr")) & ~F.col("strategy").eqNullSafe("Baseline"), "left")
        .join(finished, (run == F.col("_fr")) & F.col("thread_id").isNotNull(), "left")
        .join(migrated, (run == F.col("_mr")) & (F.col("thread_id") == F.col("_mt")) & ~F.col("global"), "left")
        .join(p, (run == F.col("_pr")) & F.col("thread_id").isNotNull(), "left")
    )

    def sec(ms: str) -> Column:
        return F.col("p") + F.col(ms) / F.lit(1000.0)

    return blocks.select(
        "run_path", "thread_id",
        sec("reach_ms").alias("reach_s"),
        F.when(F.col("global"), sec("finished_ms")).when(~F.col("global"), sec("migrated_ms")).alias("resume_s"),
        F.col("p").alias("window_start_s"),
        sec("finished_ms").alias("window_end_s"),
    )


# Reference SQL (DuckDB, over the raw tables as views) stating what each job returns.
DIST_CTE = f"""
{EVENTS_CTE}, {RUN_EVENTS_CTE}, {LABELS_CTE},
dist AS (
    SELECT e.run_path, e.entry_counter, l.commit, l.workload, l.strategy, l.thread_model, l.pool_size, e.duration_ms
    FROM run_events e JOIN labels l USING (run_path)
    WHERE e.kind = 'finished' AND l.success AND NOT l.is_big)
"""

SYNC_TIME_DISTRIBUTION_SQL = f"""
WITH {DIST_CTE}
SELECT run_path, entry_counter, commit, workload, strategy, thread_model, pool_size, duration_ms FROM dist
"""

_SAME_GROUP = " AND ".join(f"d.{k} IS NOT DISTINCT FROM q.{k}" for k in SYNC_GROUP)

SYNC_TIME_BOX_STATS_SQL = f"""
WITH {DIST_CTE},
q AS (
    SELECT commit, workload, strategy, pool_size, count(duration_ms) AS n,
           quantile_cont(duration_ms, 0.25) AS q1, quantile_cont(duration_ms, 0.5) AS median,
           quantile_cont(duration_ms, 0.75) AS q3
    FROM dist GROUP BY ALL),
w AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT q.commit, q.workload, q.strategy, q.pool_size, q.n, q.q1, q.median, q.q3,
       min(d.duration_ms) FILTER (WHERE d.duration_ms BETWEEN q.lo AND q.hi) AS lower_whisker,
       max(d.duration_ms) FILTER (WHERE d.duration_ms BETWEEN q.lo AND q.hi) AS upper_whisker,
       count(*) FILTER (WHERE NOT (d.duration_ms BETWEEN q.lo AND q.hi)) AS outliers
FROM w q JOIN dist d ON {_SAME_GROUP}
GROUP BY q.commit, q.workload, q.strategy, q.pool_size, q.n, q.q1, q.median, q.q3
"""

SYNC_TIME_WHISKERS_SQL = f"""
WITH {DIST_CTE},
q AS (
    SELECT commit, strategy, workload, min(duration_ms) AS lo, max(duration_ms) AS hi,
           quantile_cont(duration_ms, 0.25) AS q1, quantile_cont(duration_ms, 0.75) AS q3
    FROM dist GROUP BY ALL)
SELECT commit, strategy, workload, greatest(lo, q1 - 1.5 * (q3 - q1)) AS lower_limit,
       least(hi, q3 + 1.5 * (q3 - q1)) AS upper_limit
FROM q
"""

FINISHED_EXTREMES_SQL = f"""
WITH {DIST_CTE},
x AS (
    SELECT *, min(duration_ms) OVER g AS mn, max(duration_ms) OVER g AS mx FROM dist
    WINDOW g AS (PARTITION BY commit, workload, strategy, pool_size))
SELECT run_path, entry_counter, commit, workload, strategy, pool_size, duration_ms,
       CASE WHEN mn = mx THEN 'both' WHEN duration_ms = mn THEN 'min' ELSE 'max' END AS extreme
FROM x WHERE duration_ms = mn OR duration_ms = mx
"""

DEADLOCK_SUMMARY_SQL = f"""
WITH {EVENTS_CTE}, {RUN_EVENTS_CTE},
fin AS (SELECT run_path, count(*) AS finished FROM run_events WHERE kind = 'finished' GROUP BY run_path),
req AS (SELECT run_path, count(*) AS requests FROM request_log GROUP BY run_path),
per AS (
    SELECT regexp_extract(m.run_path, '^(.*)/[^/]*$', 1) AS experiment_path,
           coalesce(finished, 0) AS finished, coalesce(requests, 0) AS requests
    FROM run_manifests m LEFT JOIN fin USING (run_path) LEFT JOIN req USING (run_path))
SELECT experiment_path, count(*) AS runs, count(*) FILTER (WHERE finished <= 1) AS deadlocks,
       CAST(sum(finished) AS BIGINT) AS patchings, CAST(sum(requests) AS BIGINT) AS total_requests,
       max(requests) AS max_requests
FROM per GROUP BY experiment_path
"""

BLOCKS_CTE = f"""
{EVENTS_CTE}, {RUN_EVENTS_CTE}, {LABELS_CTE}, {STARTS_CTE},
block_runs AS (SELECT run_path, strategy, global_q FROM labels WHERE success AND patch_every_s IS NULL),
offsets AS (
    SELECT s.run_path, t.trig - s.start AS p
    FROM starts s JOIN (
        SELECT run_path, arg_min(time, line_no) AS trig FROM marker_log WHERE {TRIGGER_LINE} GROUP BY run_path
    ) t USING (run_path)),
reach AS (
    SELECT run_path, thread_id, duration_ms AS reach_ms FROM run_events
    WHERE kind = 'reach-quiescence-point' AND thread_id BETWEEN 1 AND 10),
fin AS (SELECT run_path, duration_ms AS fin_ms FROM run_events WHERE kind = 'finished'),
mig AS (SELECT run_path, thread_id, duration_ms AS mig_ms FROM run_events WHERE kind = 'migrated'),
block_rows AS (
    SELECT r.run_path, rc.thread_id, o.p + rc.reach_ms / 1000 AS reach_s,
           CASE WHEN r.global_q THEN o.p + f.fin_ms / 1000 WHEN NOT r.global_q THEN o.p + m.mig_ms / 1000 END
               AS resume_s,
           o.p AS window_start_s, o.p + f.fin_ms / 1000 AS window_end_s
    FROM block_runs r JOIN reach rc USING (run_path)
    LEFT JOIN fin f ON f.run_path = r.run_path
    LEFT JOIN mig m ON m.run_path = r.run_path AND m.thread_id = rc.thread_id AND NOT r.global_q
    LEFT JOIN offsets o ON o.run_path = r.run_path
    WHERE r.strategy <> 'Baseline'),
blocks AS (
    SELECT * FROM block_rows
    UNION ALL
    SELECT run_path, CAST(NULL AS INTEGER), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE),
           CAST(NULL AS DOUBLE)
    FROM block_runs WHERE run_path NOT IN (SELECT run_path FROM block_rows))
"""

THREAD_BLOCK_INTERVALS_SQL = f"""
WITH {BLOCKS_CTE}
SELECT run_path, thread_id, reach_s, resume_s, window_start_s, window_end_s FROM blocks
"""
