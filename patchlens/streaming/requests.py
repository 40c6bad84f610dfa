"""Request rows arriving as a stream: exactly-once ingest and per-slot counts.

Marker logs are complete before requests stream in, so each run's start is
a static table joined to every micro-batch. Both jobs keep their progress
in a checkpoint folder and commit each micro-batch's outputs with a marker,
so a restart neither loses nor repeats rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchlens.functions.columns import floor_div, recorded, whole_micros
from patchlens.operators.markers import STARTS_CTE, run_starts
from patchlens.operators.requests import LOAD_REQUEST_LOG_SQL, RECORDED_SQL, REQUEST_COLUMNS
from patchlens.session import path_exists
from patchlens.sources.reports import write_parquet
from patchlens.sources.tables import read_table, stream_table


COMMITTED = "_committed"
PARTIALS = "partials"


def _run(query, wait: bool):
    if wait:
        query.awaitTermination()
    return query


def _start(stream: DataFrame, write, checkpoint: str, available_now: bool, wait: bool):
    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return _run(writer.start(), wait)


def _batch_committed(spark: SparkSession, out: str, batch_id: int) -> bool:
    """Whether some attempt of the batch wrote its marker to the end (the marker's success file)."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{out}/{COMMITTED}/batch_id={batch_id}/attempt=*/_SUCCESS")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(pattern)
    return found is not None and len(found) > 0


def exactly_once(spark: SparkSession, out: str, write_attempt: Callable[[DataFrame, str], None]):
    """A ``foreachBatch`` function that lands each micro-batch once, however often it is replayed.

    ``write_attempt(batch, part)`` writes the batch's outputs below folders
    ending in ``part`` (``batch_id=<n>/attempt=<id>``). A marker written
    afterwards commits that attempt. A batch already committed is skipped;
    an attempt cut short is never committed, so readers (``committed_rows``)
    never see it. The batch is persisted while its outputs are written, so
    the source is read once per batch.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        if _batch_committed(spark, out, batch_id):
            return
        # The 't' keeps the attempt a string when partition values are inferred.
        part = f"batch_id={batch_id}/attempt=t{uuid.uuid4().hex}"
        batch.persist()
        try:
            write_attempt(batch, part)
        finally:
            batch.unpersist()
        spark.createDataFrame([(batch_id,)], "marker bigint").write.mode("errorifexists").parquet(
            f"{out}/{COMMITTED}/{part}")

    return run


def committed_rows(spark: SparkSession, out: str, name: str, schema: str) -> DataFrame:
    """Rows of output ``name`` written by committed attempts only."""
    if not path_exists(spark, f"{out}/{COMMITTED}") or not path_exists(spark, f"{out}/{name}"):
        return spark.createDataFrame([], schema)
    keys = [F.col("batch_id").cast("long").alias("batch_id"), F.col("attempt").cast("string").alias("attempt")]
    # With declared schemas a folder that a stopped batch left without files reads as empty.
    parts = "batch_id long, attempt string"
    committed = spark.read.schema(f"marker bigint, {parts}").parquet(f"{out}/{COMMITTED}").select(*keys).distinct()
    rows = spark.read.schema(f"{schema}, {parts}").parquet(f"{out}/{name}")
    data = [c for c in rows.columns if c not in ("batch_id", "attempt")]
    return rows.select(*data, *keys).join(committed, ["batch_id", "attempt"], "left_semi").select(*data)


INGEST_SCHEMA = ("run_path string, transaction_type int, transaction_name string, start_time_us double, "
                 "latency_us double, worker_id int, phase_id int")


def start_request_ingest(spark: SparkSession, root: str, out: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True, wait: bool = True):
    """Stream ``request_log`` into ``out/latencies`` and the quarantine ``out/quarantine``.

    One streaming query reads each micro-batch once and writes both tables
    from it; ``exactly_once`` makes a replayed batch land once. Returns the
    streaming query.
    """
    stream = stream_table(spark, root, "request_log", max_files_per_trigger)
    starts = run_starts(read_table(spark, root, "marker_log")).cache()

    def write_attempt(batch: DataFrame, part: str) -> None:
        good = (
            batch.filter(recorded())
            .join(starts, "run_path", "left")
            .select(*REQUEST_COLUMNS, (F.col("start_time_us") - F.col("start")).alias("time_s"))
        )
        bad = batch.filter(~F.coalesce(recorded(), F.lit(False))).select(*REQUEST_COLUMNS)
        write_parquet({f"{out}/latencies/{part}": good, f"{out}/quarantine/{part}": bad})

    return _start(stream, exactly_once(spark, out, write_attempt), checkpoint, available_now, wait)


def read_ingested(spark: SparkSession, out: str, name: str = "latencies") -> DataFrame:
    """What the ingest has committed so far: ``latencies`` or ``quarantine``."""
    schema = INGEST_SCHEMA + (", time_s double" if name == "latencies" else "")
    return committed_rows(spark, out, name, schema)


def stream_request_ingest(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Ingest the whole request table as a stream and return the latencies it produced."""
    from patchlens.session import scratch_path

    work = work or scratch_path(spark, "stream-ingest")
    start_request_ingest(spark, root, f"{work}/out", f"{work}/checkpoint")
    return read_ingested(spark, f"{work}/out")


def _slot_counts(batch: DataFrame, starts: DataFrame, gap_us: int) -> DataFrame:
    return (
        batch.filter(recorded())
        .join(starts, "run_path")
        .select("run_path", floor_div(whole_micros(F.col("start_time_us") - F.col("start")), gap_us).alias("slot"))
        .groupBy("run_path", "slot")
        .agg(F.count(F.lit(1)).alias("requests"))
    )


def start_bucket_counts(spark: SparkSession, root: str, out: str, checkpoint: str, gap_us: int = 100_000,
                        max_files_per_trigger: int | None = None, available_now: bool = True, wait: bool = True):
    """Maintain per-run request counts per slot while request rows stream in.

    Each micro-batch is aggregated on its own and appended under
    ``out/partials/batch_id=<n>/attempt=<id>``, committed by
    ``exactly_once``, so no count is ever taken twice and late rows of any
    age still add to their slot. No state grows with the stream.
    """
    stream = stream_table(spark, root, "request_log", max_files_per_trigger)
    starts = run_starts(read_table(spark, root, "marker_log")).cache()

    def write_attempt(batch: DataFrame, part: str) -> None:
        _slot_counts(batch, starts, gap_us).write.mode("errorifexists").parquet(f"{out}/{PARTIALS}/{part}")

    return _start(stream, exactly_once(spark, out, write_attempt), checkpoint, available_now, wait)


def read_bucket_counts(spark: SparkSession, out: str) -> DataFrame:
    """Current counts: committed per-batch partial counts summed per run and slot."""
    partials = committed_rows(spark, out, PARTIALS, "run_path string, slot bigint, requests bigint")
    return partials.groupBy("run_path", "slot").agg(F.sum("requests").alias("requests"))


def stream_bucket_counts(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Stream the whole request table through the slot counter and return the counts."""
    from patchlens.session import scratch_path

    work = work or scratch_path(spark, "stream-buckets")
    start_bucket_counts(spark, root, f"{work}/out", f"{work}/checkpoint")
    return read_bucket_counts(spark, f"{work}/out")


# Reference SQL (DuckDB, over the raw tables as views): once the stream has
# consumed the whole table, each job's result equals its batch query.

STREAM_REQUEST_INGEST_SQL = LOAD_REQUEST_LOG_SQL

STREAM_BUCKET_COUNTS_SQL = f"""
WITH {STARTS_CTE}
SELECT r.run_path,
       CAST(floor(CAST(round((r.start_time_us - s.start) * 1000000) AS BIGINT) / 100000) AS BIGINT) AS slot,
       count(*) AS requests
FROM request_log r JOIN starts s USING (run_path)
WHERE {RECORDED_SQL}
GROUP BY ALL
"""
