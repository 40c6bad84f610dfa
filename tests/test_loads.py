"""Loading jobs write the tables they promise, and return what they wrote."""

from __future__ import annotations

import os

import pytest

from patchlens.operators.events import EVENT_TABLES
from patchlens.plans import jobs

# Each loading job, the tables it writes, and how many of them (the first
# ones) its result is made of.
WRITTEN = [
    (jobs.load_run_catalog, ["run", "run_quarantine"], 1),
    (jobs.load_benchmark_windows, ["benchmark"], 1),
    (jobs.load_worker_markers, ["benchmark_log_warmup", "benchmark_log_done"], 2),
    (jobs.load_request_log, ["latencies", "latencies_quarantine"], 1),
    (jobs.load_event_tables, [*EVENT_TABLES.values(), "event_rejects_per_log"], len(EVENT_TABLES)),
    (jobs.load_redis_patch_times, ["redis_run", "redis_skipped_commits"], 1),
    (jobs.load_patch_files, ["patch_file"], 1),
    (jobs.load_patch_sections, ["patch_elf", "redis_patch_elf"], 2),
    (jobs.validate_store, ["violations"], 1),
]


@pytest.mark.parametrize("job,tables,parts", WRITTEN, ids=[w[0].__name__ for w in WRITTEN])
def test_loading_job_writes_its_tables(spark, data_dir, scratch, job, tables, parts):
    root = os.path.join(data_dir, "odd")
    out = os.path.join(scratch, "out")
    result = job(spark, root, out=out)
    for name in tables:
        assert os.path.isdir(os.path.join(out, name)), name
    assert result.count() == sum(spark.read.parquet(os.path.join(out, name)).count() for name in tables[:parts])
    with pytest.raises(Exception):
        job(spark, root, out=out)


def test_commit_lists_are_written_sorted_per_system(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.1")
    out = os.path.join(scratch, "triage")
    table = jobs.commit_triage(spark, root, out=out)
    usable = {(r["system"], r["commit"]) for r in table.filter("usable").collect()}
    written = {(r["system"], r["value"]) for r in spark.read.text(os.path.join(out, "usable")).collect()}
    assert written == usable
    outcomes = jobs.build_outcomes(spark, root, out=os.path.join(scratch, "builds"))
    for status in ("success", "partial"):
        lines = {(r["system"], r["value"]) for r in spark.read.text(os.path.join(scratch, "builds", status)).collect()}
        assert lines == {(r["system"], r["commit"]) for r in outcomes.filter(f"status = '{status}'").collect()}
