"""Plan shape: the large request table is read no more often than each job needs."""

from __future__ import annotations

import os
import re

import pytest

from patchlens.operators import quality
from patchlens.plans import jobs
from patchlens.sources.tables import Tables

# Scans of request_log in the final plan. Exact quantiles read it once more,
# inside their checkpoint, before the plan is built.
REQUEST_SCANS = [
    (jobs.latency_summary, 0),
    (jobs.tail_threshold, 0),
    (jobs.split_tail, 1),
    (jobs.throughput_timeline, 1),
    (jobs.worker_timeline, 1),
    (jobs.latency_cutout, 2),
    (jobs.peak_requests, 2),
]


def _scans(df, table: str) -> int:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return len(re.findall(rf"FileScan parquet [^\n]*/{table}\.parquet", plan))


@pytest.mark.parametrize("job,scans", REQUEST_SCANS, ids=[j.__name__ for j, _ in REQUEST_SCANS])
def test_request_table_scans(spark, data_dir, job, scans):
    df = job(spark, os.path.join(data_dir, "sf0.01"))
    assert _scans(df, "request_log") == scans


@pytest.mark.parametrize("job,key", [(jobs.peak_requests, "latency_us"), (jobs.latency_cutout, "run_path")])
def test_requests_meet_the_group_peaks_where_they_are_read(spark, sf, job, key):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        plan = job(spark, sf)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(threshold, before)
    assert re.search(rf"BroadcastHashJoin \[[^\]]*{key}", plan)


def test_quality_checks_read_the_request_table_once(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.01"))
    df = quality.validate_store(t.request_log, t.run_manifests, t.patch_objects, t.fork_requests, t.fork_actions,
                                t.disassembly)
    assert _scans(df, "request_log") == 1
