"""Report sinks and parameterised store queries, as exact round trips."""

from __future__ import annotations

import os

import pytest

from patchlens.plans import jobs
from patchlens.plans import store as st
from patchlens.sources.reports import export_report
from tests.compare import assert_same_rows


def _lines(folder: str) -> list[str]:
    out = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name)) as fh:
                out += fh.read().splitlines()
    return out


def test_line_report_is_sorted_distinct_and_keeps_nulls_as_empty_fields(spark, scratch):
    rows = [("b", 2), ("a", 1), ("b", 2), (None, 3), ("c", None)]
    df = spark.createDataFrame(rows, "k string, v int")
    export_report(df, os.path.join(scratch, "lines"), fmt="lines", sep=";")
    assert _lines(os.path.join(scratch, "lines")) == sorted({";3", "a;1", "b;2", "c;"})


def test_csv_report_round_trips(spark, scratch):
    df = spark.createDataFrame([("x", 1.5), ("y", None)], "k string, v double")
    path = os.path.join(scratch, "csv")
    export_report(df, path)
    back = spark.read.schema(df.schema).option("header", True).csv(path)
    assert sorted(back.collect()) == sorted(df.collect())
    with pytest.raises(Exception):
        export_report(df, path)


def test_query_store_binds_parameters(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    store = os.path.join(scratch, "store")
    jobs.load_new_runs(spark, root, store)
    counts = st.query_store(
        spark, store,
        "SELECT run_path, count(*) AS n FROM latencies WHERE latency_us >= :floor GROUP BY run_path",
        floor=1000.0)
    direct = (st.read_store_table(spark, store, "latencies").filter("latency_us >= 1000.0")
              .groupBy("run_path").count().withColumnRenamed("count", "n"))
    assert sorted(counts.collect()) == sorted(direct.collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_store_latency_report_matches_the_raw_tables(spark, data_dir, scratch, folder):
    root = os.path.join(data_dir, folder)
    report = jobs.query_store(spark, root, store=os.path.join(scratch, "store"))
    assert_same_rows(report, root, jobs.LATENCY_REPORT_FROM_RAW_SQL)


def test_timeline_report_lines_are_the_distinct_timeline_rows(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.01")
    out = os.path.join(scratch, "timeline")
    lines = [r.value for r in jobs.export_report(spark, root, out).collect()]
    timeline = jobs.throughput_timeline(spark, root)
    expected = {";".join("" if v is None else str(v) for v in r) for r in timeline.selectExpr(
        *[f"CAST({c} AS STRING) AS {c}" for c in timeline.columns]).collect()}
    assert lines == sorted(expected)
    assert _lines(out) == lines
