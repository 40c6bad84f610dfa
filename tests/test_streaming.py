"""Streaming jobs: the final result equals the batch result, across restarts."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from patchlens.operators import requests as rq
from patchlens.plans import jobs
from patchlens.sources.tables import read_table, table_path
from patchlens.streaming import requests as streaming
from tests.compare import assert_same_rows


def _rows(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def source(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture()
def arriving(spark, source, scratch):
    """A copy of the raw tables whose request table receives its rows in two drops of files."""
    root = os.path.join(scratch, "raw")
    read_table(spark, source, "marker_log").write.parquet(table_path(root, "marker_log"))
    requests = read_table(spark, source, "request_log")
    half = F.abs(F.xxhash64(*requests.columns)) % 2
    first = requests.filter(half == 0).repartition(3)
    second = requests.filter(half == 1).repartition(2)

    def drop(part):
        part.write.mode("append").parquet(table_path(root, "request_log"))

    drop(first)
    return root, lambda: drop(second)


def test_ingest_restart_from_checkpoint_is_exactly_once(spark, source, arriving, scratch):
    root, second_drop = arriving
    out, checkpoint = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    streaming.start_request_ingest(spark, root, out, checkpoint, max_files_per_trigger=1)
    second_drop()
    streaming.start_request_ingest(spark, root, out, checkpoint, max_files_per_trigger=1)
    # A third start with nothing new must add nothing.
    streaming.start_request_ingest(spark, root, out, checkpoint)

    latencies, quarantine = rq.load_request_log(read_table(spark, source, "request_log"),
                                                read_table(spark, source, "marker_log"))
    assert _rows(streaming.read_ingested(spark, out)) == _rows(latencies)
    assert _rows(streaming.read_ingested(spark, out, "quarantine")) == _rows(quarantine)


def test_bucket_counts_restart_and_replayed_batch(spark, source, arriving, scratch):
    root, second_drop = arriving
    out, checkpoint = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    streaming.start_bucket_counts(spark, root, out, checkpoint, max_files_per_trigger=1)
    # A batch that wrote its counts but stopped before committing them must not count.
    spark.createDataFrame([("made-up-run", 0, 5)], "run_path string, slot bigint, requests bigint").write.parquet(
        f"{out}/{streaming.PARTIALS}/batch_id=0/attempt=stopped")
    second_drop()
    streaming.start_bucket_counts(spark, root, out, checkpoint, max_files_per_trigger=1)
    assert_same_rows(streaming.read_bucket_counts(spark, out).select("run_path", "slot", "requests"),
                     source, streaming.STREAM_BUCKET_COUNTS_SQL)


def test_stream_jobs_match_reference_sql(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    assert_same_rows(jobs.stream_request_ingest(spark, root), root, streaming.STREAM_REQUEST_INGEST_SQL)
    assert_same_rows(jobs.stream_bucket_counts(spark, root), root, streaming.STREAM_BUCKET_COUNTS_SQL)


def test_an_attempt_whose_marker_was_cut_short_stays_invisible(spark, source, arriving, scratch):
    root, _ = arriving
    out, checkpoint = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    streaming.start_request_ingest(spark, root, out, checkpoint)
    before = _rows(streaming.read_ingested(spark, out))
    # Made up for the test: a batch whose rows were written but whose marker
    # write stopped before its success file, as after a crash.
    part = "batch_id=99/attempt=tcrashed"
    streaming.read_ingested(spark, out).limit(3).write.parquet(os.path.join(out, "latencies", part))
    os.makedirs(os.path.join(out, streaming.COMMITTED, part, "_temporary"))
    assert not streaming._batch_committed(spark, out, 99)
    assert streaming._batch_committed(spark, out, 0)
    assert _rows(streaming.read_ingested(spark, out)) == before
