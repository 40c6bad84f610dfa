"""Requests in flight while a patch cycle lasted: an interval join that no run gathers in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patchlens.functions.columns import recorded, whole_micros
from patchlens.operators.events import patch_cycle_report, with_run_path

# Length of a time bucket, and the number of doublings that reach any latency.
BUCKET_US = 1_000_000
DOUBLINGS = 44


def requests_during_patching(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Per finished patch cycle of every run: the number and the latency of the requests in flight meanwhile.

    A request belongs to each cycle of its run with which it shares an instant,
    end points included. Apply and start times count in whole microseconds and
    durations in tenths of them. Cycles without requests stay, with 0 and NULL.

    Requests are dealt by run and time bucket. Buckets double in length from one
    level to the next, and a request goes to the first level whose buckets are
    no shorter than its latency. A request that shares an instant with a cycle
    then starts in a bucket from the one before the cycle's first to its last.
    Each cycle is copied to these buckets, on the levels in use, and each
    request stays a single row, so a pair meets exactly once.
    """
    cycles = with_run_path(patch_cycle_report(events)).where(F.col("finished_ms").isNotNull() & F.col("apply_time").isNotNull()).select(
        "run_path", "cycle", "apply_time", "finished_ms",
        whole_micros("apply_time").alias("from_us"), F.round(F.col("finished_ms") * 10_000).cast("bigint").alias("lasted"))

    def bucket(us: Column, level: Column) -> Column:
        return F.floor(us / (F.lit(BUCKET_US) * F.pow(F.lit(2.0), level))).cast("bigint")

    latency, level = F.col("latency_us"), F.col("level")
    flights = requests.where(recorded()).select("run_path", "latency_us", whole_micros("start_time_us").alias("start_us")).withColumn(
        "level", F.when(latency <= BUCKET_US, F.lit(0)).otherwise(F.least(F.lit(DOUBLINGS), F.ceil(F.log2(latency / BUCKET_US)) + 1)).cast("int")
    ).withColumn("bucket", bucket(F.col("start_us"), level))
    ends_us = F.col("from_us") + F.ceil(F.col("lasted") / 10).cast("bigint")
    places = cycles.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(DOUBLINGS)))).withColumn(
        "bucket", F.explode(F.sequence(bucket(F.col("from_us"), level) - 1, bucket(ends_us, level))))
    # Tenths of microseconds between the two starts: neither may lie behind the other's end.
    apart = (F.col("start_us") - F.col("from_us")) * 10
    found = flights.join(places, ["run_path", "level", "bucket"]).where((apart <= F.col("lasted")) & (-apart <= latency * 10)).groupBy("run_path", "cycle").agg(
        F.count(F.lit(1)).alias("requests"), F.avg("latency_us").alias("mean_latency_us"), F.max("latency_us").alias("max_latency_us"))
    return cycles.join(found, ["run_path", "cycle"], "left").select(
        "run_path", "cycle", "apply_time", "finished_ms", F.coalesce("requests", F.lit(0).cast("bigint")).alias("requests"), "mean_latency_us", "max_latency_us")
