"""The approximate tail threshold stays within its stated rank error, and times round to whole microseconds."""

from __future__ import annotations

import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from patchlens.functions.columns import whole_micros
from patchlens.operators.requests import TAIL_QUANTILE
from patchlens.plans import jobs
from patchlens.sources.tables import table_path


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_approximate_threshold_rank_error(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    approx = {r["run_path"]: (r["n"], r["threshold_us"]) for r in jobs.tail_threshold_approx(spark, root).collect()}
    con = duckdb.connect()
    con.execute(f"CREATE VIEW v AS SELECT run_path, latency_us FROM read_parquet('{table_path(root, 'request_log')}') "
                "WHERE latency_us IS NOT NULL AND latency_us >= 0")
    counts = dict(con.execute("SELECT run_path, count(*) FROM v GROUP BY run_path").fetchall())
    assert set(approx) == set(counts)
    for run, (n, t) in approx.items():
        assert n == counts[run]
        below, upto = con.execute(
            "SELECT count(*) FILTER (WHERE latency_us < ?), count(*) FILTER (WHERE latency_us <= ?) "
            "FROM v WHERE run_path = ?", [t, t, run]).fetchone()
        assert upto > below, "the threshold is a value of the run"
        target = math.ceil(TAIL_QUANTILE * n)
        nearest = min(max(target, below + 1), upto)
        assert abs(nearest - target) <= 0.0001 * n + 1


def test_times_round_to_the_nearest_microsecond_and_halves_away_from_zero(spark):
    micros = [0.0, 0.5, 1.5, 2.5, -0.5, -1.5, -2.5, 0.49999999999999994, 2.4999, -2.5001, 4503599627370497.0]
    rows = spark.createDataFrame([(x / 1_000_000,) for x in micros] + [(None,)], "s double")
    found = rows.select(whole_micros("s").alias("found"), F.round(F.col("s") * 1_000_000).cast("bigint").alias("rounded")).collect()
    assert [r["found"] for r in found] == [r["rounded"] for r in found]
    assert [r["found"] for r in found[:7]] == [0, 1, 2, 3, -1, -2, -3]
