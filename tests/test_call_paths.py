"""Call paths and Redis logs made up for the test, with results worked out by hand."""

from __future__ import annotations

import os

from patchlens.operators.events import EVENT_TABLES
from patchlens.operators.triage import call_path_reachability
from patchlens.plans import jobs


def test_functions_count_once_per_sample_wherever_they_run(spark):
    changed = spark.createDataFrame([("c1", f) for f in ("leaf", "deep", "free", "idle", "Leaf", None, "deep")] + [("c2", "leaf")], "commit string, function string")
    stacks = [
        ("c1", "p1", ["leaf", "deep", "deep", "do_command", "main"]),
        ("c1", "p1", ["deep", "main"]),
        ("c1", "p1", ["other", "free", "main"]),
        ("c1", "p1", ["do_command", "leaf"]),  # the dispatcher below the function counts too
        ("c1", "p1", []),
        ("c1", "p2", ["main"]),
        ("c3", "p3", ["leaf"]),
    ]
    samples = spark.createDataFrame(stacks, "commit string, profile_path string, frames array<string>")
    found = {tuple(r)[1:] for r in call_path_reachability(changed, samples).collect()}
    assert found == {
        ("leaf", "p1", 2, 2, "SIBLING"), ("deep", "p1", 2, 1, "SIBLING_AND_MORE"), ("free", "p1", 1, 0, "NO_SIBLING"), ("idle", "p1", 0, 0, "NOT_EXECUTED"), ("Leaf", "p1", 0, 0, "NOT_EXECUTED"),
        *[(f, "p2", 0, 0, "NOT_EXECUTED") for f in ("leaf", "deep", "free", "idle", "Leaf")]}


def test_redis_logs_become_runs(spark, scratch):
    event_log = [
        ("redis-patches/patch-AbC/rt_log_1", 0, "[VmPTE 0, 137]"), ("redis-patches/patch-AbC/rt_log_1", 1, "- [patched, 7.5, x]"), ("redis-patches/patch-AbC/rt_log_0", 0, "- [torn"),
        ("redis-patches/patch-AbC/other", 0, "- [patched, 7.5, x]"), ("a/b/c/d/runtime_log", 0, "- [patched, 7.5, x]"), ("redis-patches/patch-AbC/rt_log_12", 0, "---")]
    redis_logs = [
        ("redis-breakdown/AbC/rt_log_0_5000", 1, "[VmPTE 0, 425000]"), ("redis-breakdown/AbC/rt_log_0_5000", 2, "[VmPTE 0, 1]"),
        ("redis-breakdown/AbC/rt_log_0_5000", 3, "- [patched, 7.5, x]"), ("redis-breakdown/AbC/rt_log_0_5000", 4, "- [address-space-switch, 1.5]"), ("redis-breakdown/AbC/rt_log_2_5000", 0, "---")]
    for name, rows in (("event_log", event_log), ("redis_logs", redis_logs)):
        spark.createDataFrame(rows, "log_path string, line_no bigint, line string").write.parquet(os.path.join(scratch, f"{name}.parquet"))
    out = os.path.join(scratch, "out")
    found = sorted(map(tuple, jobs.load_redis_runs(spark, scratch, out=out).collect()))
    assert [row[:3] + row[4:] for row in found] == [
        ("redis-breakdown/AbC/rt_log_0_5000", "AbC", False, "425MB PTE", 2), ("redis-patches/patch-AbC/rt_log_0", "AbC", False, None, 0),
        ("redis-patches/patch-AbC/rt_log_1", "AbC", True, "0.1MB PTE", 1)]
    assert [row[3] for row in found] == [425000, None, 137]
    assert sum(spark.read.parquet(f"{out}/{name}").count() for name in EVENT_TABLES.values()) == 3
