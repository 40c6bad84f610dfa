"""Display labels of runs, derived from their manifests.

The labels mirror the categories of the published figures: patching strategy,
workload display name, thread model and core counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Workload keys and the display names the figures use for them.
WORKLOAD_NAMES = {"noop": "NoOp", "ycsb": "YCSB", "ycsb-active": "YCSB2", "tpcc": "TPC-C", "tpch": "TPC-H"}

# Big YCSB variants, left out of most figures.
BIG_WORKLOADS = ("ycsb-big", "ycsb-big-active")

# Comparison panels of the throughput figures.
GLOBAL_Q = "Global Q"
LOCAL_Q = "Local Q"
BASELINE = "Baseline"


def strategy(manifest: str = "manifest") -> Column:
    """'Baseline' without patch timing, else the quiescence mode."""
    p = F.col(f"{manifest}.patch")
    return (
        F.when(p.time.isNull() & p.every.isNull(), F.lit(BASELINE))
        .when(p.global_quiescence, F.lit(GLOBAL_Q))
        .when(~p.global_quiescence, F.lit(LOCAL_Q))
    )


def workload_key(manifest: str = "manifest") -> Column:
    m = F.col(manifest)
    return (
        F.when(m["name"].contains("YCSB Big active"), F.lit("ycsb-big-active"))
        .when(m.benchmark.output_name == "ycsb-big", F.lit("ycsb-big"))
        .when(m["name"].contains("YCSB active"), F.lit("ycsb-active"))
        .otherwise(m.benchmark["name"])
    )


def workload_name(key: Column) -> Column:
    expr = None
    for k, v in WORKLOAD_NAMES.items():
        expr = F.when(key == k, F.lit(v)) if expr is None else expr.when(key == k, F.lit(v))
    return expr


def thread_model(run_path: str = "run_path") -> Column:
    return F.when(F.col(run_path).startswith("threadpool"), F.lit("Thread Pool")).otherwise(F.lit("One-Th.-Per-Conn."))


def core_count(start: Column, end: Column, step: Column) -> Column:
    """(end - start) / step + 1 in integers; NULL for a zero or missing step."""
    return F.when(step.isNotNull() & (step != 0), ((end - start) / step).cast("int") + 1).cast("int")


def with_labels(runs: DataFrame, manifest: str = "manifest") -> DataFrame:
    """Add strategy, workload_key, workload, is_big, thread_model and core counts."""
    m = F.col(manifest)
    key = workload_key(manifest)
    return (
        runs.withColumn("strategy", strategy(manifest))
        .withColumn("workload_key", key)
        .withColumn("workload", workload_name(F.col("workload_key")))
        .withColumn("is_big", F.coalesce(F.col("workload_key").isin(*BIG_WORKLOADS), F.lit(False)))
        .withColumn("thread_model", thread_model())
        .withColumn("db_cores", core_count(m.database.taskset_start, m.database.taskset_end, m.database.taskset_step))
        .withColumn("client_cores", core_count(m.benchmark.taskset_start, m.benchmark.taskset_end, m.benchmark.taskset_step))
    )
