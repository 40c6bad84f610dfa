"""Redis fork-versus-new-address-space trials: request traces against one kernel action.

A trial folder ``redis-fork/<batch>-<M>g/result-<K>-<D>`` holds a request
trace (epoch milliseconds) and an action CSV; K is the method (0 baseline,
5 new address space, 6 fork), D the delay in seconds, M the memory in GB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patchlens.session import checkpoint_root

TRIAL = r"-([0-9]+)g/result-([0-9]+)-([0-9]+)$"
METHOD_LABELS = {0: "Baseline", 5: "New AS", 6: "Fork"}
NEW_AS_METHOD = 5
# Half-width of the window around the kernel action, in seconds.
STALL_WINDOW_S = 1.0


def trial_keys(path: str = "trial_path") -> list:
    return [
        F.regexp_extract(path, TRIAL, 2).try_cast("int").alias("method"),
        F.regexp_extract(path, TRIAL, 3).try_cast("int").alias("delay_s"),
        F.regexp_extract(path, TRIAL, 1).try_cast("int").alias("memory_gb"),
    ]


def fork_trials(requests: DataFrame, actions: DataFrame) -> DataFrame:
    """Each usable trial's requests with times in seconds from its first request.

    Trials need exactly one action row and a trace that reaches the delay.
    """
    span = requests.groupBy("trial_path").agg(F.min("time").alias("t0"), F.max("time").alias("t1"))
    one_action = (
        actions.groupBy("trial_path")
        .agg(F.count(F.lit(1)).alias("_n"), F.first("latency_kernel_time").alias("k"),
             F.first("latency_switch_time").alias("s"), F.first("pte_size_kb").alias("pte_size_kb"))
        .filter(F.col("_n") == 1)
    )
    trials = (
        span.join(one_action, "trial_path")
        .select("trial_path", *trial_keys(), "t0", "t1", "k", "s", "pte_size_kb")
        .filter((F.col("t1") - F.col("t0")) / F.lit(1000.0) >= F.col("delay_s"))
    )

    def rel(c: str):
        return F.when(F.col(c) > 0, (F.col(c) - F.col("t0")) / F.lit(1000.0))

    return requests.join(trials, "trial_path").select(
        "trial_path", "method", "delay_s", "memory_gb", "thread_id", "latency_ms",
        ((F.col("time") - F.col("t0")) / F.lit(1000.0)).alias("time_s"),
        rel("k").alias("kernel_time_s"),
        rel("s").alias("switch_time_s"),
        "pte_size_kb",
    )


def action_stall(trials: DataFrame) -> DataFrame:
    """Worst latency (s) of requests starting strictly within 1 s of the kernel action; baselines use all."""
    t = F.col("time_s")
    k = F.col("kernel_time_s")
    near = (t > k - F.lit(STALL_WINDOW_S)) & (t < k + F.lit(STALL_WINDOW_S))
    counted = F.when(F.col("method") == 0, F.col("latency_ms")).when(near, F.col("latency_ms"))
    return trials.groupBy("trial_path", "method", "delay_s", "memory_gb", "pte_size_kb").agg(
        (F.max(counted) / F.lit(1000.0)).alias("stall_s")
    ).select("trial_path", "method", "delay_s", "memory_gb", "pte_size_kb", "stall_s")


def stall_vs_memory(stalls: DataFrame) -> DataFrame:
    """Worst stall per trial against page-table size in MB, labelled by method."""
    m = F.col("method")
    label = None
    for code, name in METHOD_LABELS.items():
        label = F.when(m == code, F.lit(name)) if label is None else label.when(m == code, F.lit(name))
    return stalls.select(
        "trial_path", label.alias("method_label"), "delay_s",
        (F.col("pte_size_kb") / F.lit(1000.0)).alias("pte_size_mb"), "stall_s")


def request_start_gaps(requests: DataFrame, pieces: int | None = None) -> DataFrame:
    """Per trial and thread: the largest pause to the next request start of any thread.

    Of the requests that start together only the last thread's has a pause; the
    others are followed at once. So the distinct start times of each trial are
    cut into ``pieces`` ranges (default: ``spark.sql.shuffle.partitions``), and a
    trial of any size spreads over many tasks. Pauses are taken inside each
    piece, whose last start gets its successor from the first of the next piece.
    """
    spark = requests.sparkSession
    pieces = pieces or int(spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_root(spark)
    cut = (
        requests.groupBy("trial_path", "time").agg(F.max("thread_id").alias("thread_id"))
        .repartitionByRange(pieces, "trial_path", "time").withColumn("_piece", F.spark_partition_id()).checkpoint()
    )
    in_piece = Window.partitionBy("trial_path", "_piece").orderBy("time")
    across = Window.partitionBy("trial_path").orderBy("_piece")
    firsts = cut.groupBy("trial_path", "_piece").agg(F.min("time").alias("_first"))
    following = firsts.select("trial_path", "_piece", F.lead("_first").over(across).alias("_following"))
    pauses = cut.withColumn("_next", F.lead("time").over(in_piece)).join(following, ["trial_path", "_piece"]).select(
        "trial_path", "thread_id", ((F.coalesce("_next", "_following") - F.col("time")) / F.lit(1000.0)).alias("gap_s"))
    own = pauses.groupBy("trial_path", "thread_id").agg(F.max("gap_s").alias("gap_s"), F.bool_or(F.col("gap_s").isNull()).alias("_ends"))
    counts = requests.groupBy("trial_path", "thread_id").agg(F.count(F.lit(1)).alias("requests"))
    # Nothing follows a trial's very last request.
    alone = (F.col("requests") == 1) & F.coalesce("_ends", F.lit(False))
    return counts.join(own, ["trial_path", "thread_id"], "left").select(
        "trial_path", "thread_id", "requests", F.coalesce("gap_s", F.when(~alone, F.lit(0.0))).alias("max_gap_s"))


def address_space_cost_range(actions: DataFrame) -> DataFrame:
    """Smallest and largest kernel time (ms) to create a new address space over method-5 trials."""
    first = (
        actions.filter(F.col("trial_path").rlike(r"result-5-[^/]*$"))
        .groupBy("trial_path")
        .agg(F.min_by("latency_kernel_ms", "line_no").alias("ms"))
    )
    return first.agg(F.count(F.lit(1)).alias("trials"), F.min("ms").alias("min_ms"), F.max("ms").alias("max_ms"))


# Reference SQL (DuckDB, over the raw tables as views) stating what each job returns.

FORK_TRIALS_CTE = f"""
spans AS (SELECT trial_path, min(time) AS t0, max(time) AS t1 FROM fork_requests GROUP BY trial_path),
acts AS (
    SELECT trial_path, count(*) AS n, any_value(latency_kernel_time) AS k, any_value(latency_switch_time) AS sw,
           any_value(pte_size_kb) AS pte_size_kb
    FROM fork_actions GROUP BY trial_path),
trials AS (
    SELECT s.trial_path,
           TRY_CAST(regexp_extract(s.trial_path, '{TRIAL}', 2) AS INTEGER) AS method,
           TRY_CAST(regexp_extract(s.trial_path, '{TRIAL}', 3) AS INTEGER) AS delay_s,
           TRY_CAST(regexp_extract(s.trial_path, '{TRIAL}', 1) AS INTEGER) AS memory_gb,
           t0, t1, k, sw, pte_size_kb
    FROM spans s JOIN acts a USING (trial_path) WHERE a.n = 1),
fork_trials AS (
    SELECT r.trial_path, method, delay_s, memory_gb, r.thread_id, r.latency_ms, (r.time - t0) / 1000 AS time_s,
           CASE WHEN k > 0 THEN (k - t0) / 1000 END AS kernel_time_s,
           CASE WHEN sw > 0 THEN (sw - t0) / 1000 END AS switch_time_s, pte_size_kb
    FROM fork_requests r JOIN trials t USING (trial_path)
    WHERE (t1 - t0) / 1000 >= delay_s),
stalls AS (
    SELECT trial_path, method, delay_s, memory_gb, pte_size_kb,
           max(CASE WHEN method = 0 THEN latency_ms
                    WHEN time_s > kernel_time_s - {STALL_WINDOW_S} AND time_s < kernel_time_s + {STALL_WINDOW_S}
                    THEN latency_ms END) / 1000 AS stall_s
    FROM fork_trials GROUP BY ALL)
"""

LOAD_FORK_TRIALS_SQL = f"""
WITH {FORK_TRIALS_CTE}
SELECT trial_path, method, delay_s, memory_gb, thread_id, latency_ms, time_s, kernel_time_s, switch_time_s,
       pte_size_kb
FROM fork_trials
"""

ACTION_STALL_SQL = f"WITH {FORK_TRIALS_CTE} SELECT trial_path, method, delay_s, memory_gb, pte_size_kb, stall_s FROM stalls"

STALL_VS_MEMORY_SQL = f"""
WITH {FORK_TRIALS_CTE}
SELECT trial_path,
       CASE method WHEN 0 THEN 'Baseline' WHEN 5 THEN 'New AS' WHEN 6 THEN 'Fork' END AS method_label,
       delay_s, pte_size_kb / 1000 AS pte_size_mb, stall_s
FROM stalls
"""

REQUEST_START_GAPS_SQL = """
SELECT trial_path, thread_id, count(*) AS requests, max(gap_s) AS max_gap_s
FROM (
    SELECT trial_path, thread_id,
           (lead(time) OVER (PARTITION BY trial_path ORDER BY time, thread_id) - time) / 1000 AS gap_s
    FROM fork_requests)
GROUP BY trial_path, thread_id
"""

AS_COST_CTE = """
as_cost AS (
    SELECT count(*) AS trials, min(ms) AS min_ms, max(ms) AS max_ms
    FROM (
        SELECT trial_path, arg_min(latency_kernel_ms, line_no) AS ms FROM fork_actions
        WHERE regexp_matches(trial_path, 'result-5-[^/]*$') GROUP BY trial_path))
"""

ADDRESS_SPACE_COST_RANGE_SQL = f"WITH {AS_COST_CTE} SELECT trials, min_ms, max_ms FROM as_cost"
