"""Figure tables without a SQL statement of their result, checked against brute-force versions.

The request sample hashes row values with Spark's seeded XXH64; here the same
decision is recomputed in Python, value by value, and the latency cut-out is
rebuilt from its already verified parts with plain Python joins.
"""

from __future__ import annotations

import math
import os
import struct
from collections import Counter

import pytest
import xxhash

from patchlens.operators.requests import SAMPLE_RATE, SAMPLE_SEED, SAMPLED_COLUMNS, STANDARD, EXTREME
from patchlens.operators.sync import labelled_runs
from patchlens.plans import jobs
from patchlens.sources.tables import Tables

MASK = 0x7FFFFFFFFFFFFFFF
SPARK_HASH_SEED = 42


def _xxh64(data: bytes, seed: int) -> int:
    return xxhash.xxh64_intdigest(data, seed=seed & 0xFFFFFFFFFFFFFFFF)


def _spark_xxhash64(values: list[tuple[str, object]]) -> int:
    """Spark's ``xxhash64``: each non-NULL value hashed with the previous hash as seed."""
    h = SPARK_HASH_SEED
    for kind, v in values:
        if v is None:
            continue
        if kind == "int":
            data = struct.pack("<i", v)
        elif kind == "double":
            data = struct.pack("<d", 0.0 if v == 0.0 else v)
        else:
            data = v.encode("utf-8")
        h = _xxh64(data, h)
    return h


def _python_sampled(row: dict) -> bool:
    kinds = {"run_path": "str", "start_time_us": "double", "latency_us": "double", "worker_id": "int",
             "transaction_name": "str"}
    h = _spark_xxhash64([("int", SAMPLE_SEED)] + [(kinds[c], row[c]) for c in SAMPLED_COLUMNS])
    return (h & MASK) / float(2**63) < SAMPLE_RATE


def _key(row: dict) -> tuple:
    return tuple(row[c] for c in SAMPLED_COLUMNS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_request_sample_matches_a_python_hash(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    labelled = [r.asDict() for r in jobs.split_tail(spark, root).collect()]
    expected = Counter(_key(r) for r in labelled if r["class"] == STANDARD and _python_sampled(r))
    actual = Counter(_key(r.asDict()) for r in jobs.sample_requests(spark, root).collect())
    assert actual == expected
    if folder == "sf0.01":
        standard = sum(1 for r in labelled if r["class"] == STANDARD)
        assert 0 < sum(expected.values()) < 4 * SAMPLE_RATE * standard


def _rounded(row: tuple) -> tuple:
    return tuple(round(v, 6) if isinstance(v, float) and not math.isnan(v) else v for v in row)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_latency_cutout_is_the_union_of_its_parts(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    t = Tables(spark, root)
    label_cols = ["commit", "thread_model", "workload", "strategy"]
    runs = {r["run_path"]: r.asDict() for r in labelled_runs(t.run_manifests).filter("NOT is_big").collect()}
    classes = {_key(r.asDict()): r["class"] for r in jobs.split_tail(spark, root).collect()}
    sample = {_key(r.asDict()) for r in jobs.sample_requests(spark, root).collect()}

    expected = Counter()
    for r in jobs.requests_around_patch(spark, root).collect():
        r = r.asDict()
        run = runs.get(r["run_path"])
        if run is None:
            continue
        part = "tail" if classes[_key(r)] == EXTREME else "sample" if _key(r) in sample else None
        if part:
            expected[_rounded((r["run_path"], r["start_time_us"], r["latency_us"], r["worker_id"],
                               r["transaction_name"], r["time_s"], part,
                               *[run[c] for c in label_cols], r["patch_time_s"]))] += 1
    for r in jobs.peak_requests(spark, root).collect():
        expected[_rounded((r["run_path"], None, r["latency_us"], r["worker_id"], None, r["time_s"], "peak",
                           *[r[c] for c in label_cols], r["patch_time_s"]))] += 1
    for r in jobs.migration_span(spark, root).collect():
        run = runs.get(r["run_path"])
        if run is not None:
            expected[_rounded((r["run_path"], None, r["span_ms"], None, None, None, "span",
                               *[run[c] for c in label_cols], run["patch_time_s"]))] += 1

    df = jobs.latency_cutout(spark, root)
    assert df.columns == ["run_path", "start_time_us", "latency_us", "worker_id", "transaction_name", "time_s",
                          "part", *label_cols, "patch_time_s"]
    actual = Counter(_rounded(tuple(r)) for r in df.collect())
    assert actual == expected
    assert {k[6] for k in actual} >= ({"tail", "peak"} if folder == "sf0.01" else set())
