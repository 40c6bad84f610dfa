"""Manifest files of many spellings, whole and broken; all texts are made up for the test."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from patchlens.operators.runs import RUN_COLUMNS
from patchlens.plans import jobs

WHOLE = """
success: true
db_failure: false
benchmark_failure: false
benchmark_timeout: false
name: NoOp run
commit: c0ffee
database: {taskset_start: 1, taskset_end: 47, taskset_step: 2, threadpool_size: null, flags: [--a=1, --b]}
benchmark: {kill_min: 10, name: noop, output_name: noop, taskset_start: 2, taskset_end: 46, taskset_step: 2}
benchbase: {trigger_signal: SIGUSR1, jvm_heap_size: 8, jvm_arguments: [-Xss1m]}
patch:
  global_quiescence: true
  patch_group: mysqld
  skip_patch_file: false
  apply_all_patches_at_once: false
  measure_vma: false
  patch_only_active: true
  single_as_for_each_thread: false
  time: 25
  every: null
"""

# What replaces what in the whole text, and which values of the row it changes.
ACCEPTED = {
    "as it is": ([], {}),
    "null list": ([("flags: [--a=1, --b]", "flags: null")], {"db_flags": None}),
    "null commit": ([("commit: c0ffee", "commit:")], {"experiment_commit": None}),
    "empty list": ([("[-Xss1m]", "[]")], {"benchmark_jvm_arguments": ""}),
    "whole number of seconds": ([("every: null", "every: 3")], {"patch_every_s": 3.0}),
    "alias": ([("success: true", "build: {flags: &f [--x, '--y z ']}\nsuccess: yes"), ("[--a=1, --b]", "*f")], {"db_flags": "--x;--y z "}),
    "comments and quotes": ([("name: NoOp run", 'name: "NoOp: Ä \\u00e9"  # note')], {"experiment_name": "NoOp: Ä é"}),
    "quoted number": ([("commit: c0ffee", "commit: '1234567'")], {"experiment_commit": "1234567"}),
    "more keys": ([("success: true", "success: true\nother: [1, {a: b}]")], {}),
}

REJECTED = {
    "": "not a mapping", "- a\n- b": "not a mapping", "a: b\n---\nc: d": "not well formed", "a: [1": "not well formed", "a: 2001-02-31": "not well formed",
    WHOLE.replace("commit: c0ffee\n", ""): "missing: commit", WHOLE.replace("threadpool_size: null, ", ""): "missing: database.threadpool_size",
    WHOLE.replace("benchbase: {", "bench: {"): "missing: benchbase", WHOLE.split("patch:")[0] + "patch: null": "no section: patch", WHOLE.split("patch:")[0] + "patch: text": "no section: patch",
    WHOLE.replace("commit: c0ffee", "commit: 1234567"): "wrong type: commit", WHOLE.replace("time: 25", "time: 2.5"): "wrong type: patch.time", WHOLE.replace("time: 25", "time: 3000000000"): "wrong type: patch.time",
    WHOLE.replace("success: true", "success: 1"): "wrong type: success", WHOLE.replace("time: 25", "time: true"): "wrong type: patch.time", WHOLE.replace("[-Xss1m]", "[-Xss1m, 4]"): "wrong type: benchbase.jvm_arguments",
    WHOLE.replace("[-Xss1m]", "-Xss1m"): "wrong type: benchbase.jvm_arguments", WHOLE.replace("[-Xss1m]", "&a [*a]"): "wrong type: benchbase.jvm_arguments",
    # Half a character; some loaders read it.
    WHOLE.replace("NoOp run", '"\\ud800"'): ("not well formed", "wrong type: name"),
}


def test_manifests_are_decoded_or_turned_away_with_a_reason(spark, scratch):
    rows = []
    for name, (changes, _) in ACCEPTED.items():
        text = WHOLE
        for old, new in changes:
            assert old in text
            text = text.replace(old, new)
        rows.append((name, text))
    rows += [(f"bad {i}", text) for i, text in enumerate(REJECTED)]
    spark.createDataFrame(rows, "run_path string, text string").write.parquet(os.path.join(scratch, "manifest_files.parquet"))
    out = os.path.join(scratch, "out")
    table = jobs.load_manifest_files(spark, scratch, out=out)
    assert table.columns == ["run_path", *[name for name, _ in RUN_COLUMNS]]
    found = {r["run_path"]: r.asDict() for r in table.collect()}
    assert found.keys() == ACCEPTED.keys()
    plain = found["as it is"]
    assert (plain["run_success"], plain["db_flags"], plain["patch_time_s"], plain["patch_every_s"], plain["db_threadpool_size"]) == (True, "--a=1;--b", 25, None, None)
    for name, (_, changed) in ACCEPTED.items():
        assert found[name] == plain | changed | {"run_path": name}, name
    errors = {r["run_path"]: r["error"] for r in spark.read.parquet(f"{out}/run_quarantine").collect()}
    for i, reason in enumerate(REJECTED.values()):
        assert errors.pop(f"bad {i}").startswith(reason), reason
    assert not errors


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_manifest_files_agree_with_the_decoded_manifests(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    files, structs = jobs.load_manifest_files(spark, root), jobs.load_run_catalog(spark, root)
    both = files.join(structs.select("run_path"), "run_path", "left_semi")
    assert both.exceptAll(structs.select(*files.columns)).count() == 0
    assert files.where(F.col("run_success").isNull()).count() == 0
