"""Exact quantiles per group against a brute-force computation in plain Python."""

from __future__ import annotations

import math
import random

import pytest

from patchlens.operators.quantiles import exact_quantiles

PROBS = {"p0": 0.0, "p10": 0.1, "p50": 0.5, "p90": 0.9, "p9995": 0.9995, "p100": 1.0}


def _brute(values: list[float], p: float) -> float:
    xs = sorted(values)
    h = (len(xs) - 1) * p
    lo, hi = xs[math.floor(h)], xs[math.ceil(h)]
    return lo + (h - math.floor(h)) * (hi - lo)


def _rows(seed: int) -> list[tuple]:
    rnd = random.Random(seed)
    rows = []
    # One hot group with many repeated values, a few small groups, a NULL key,
    # single-value and constant groups, and NULL values that must be ignored.
    for _ in range(3000):
        rows.append(("hot", rnd.choice([1.0, 2.0, 2.5, 1000.0]) if rnd.random() < 0.5 else rnd.expovariate(0.01)))
    for g in range(12):
        for _ in range(rnd.randint(1, 40)):
            rows.append((f"g{g}", float(rnd.randint(-5, 50))))
    rows += [(None, 3.0), (None, 7.0), (None, None), ("single", 42.0), ("const", 5.0), ("const", 5.0),
             ("hot", None), ("nulls-only", None)]
    return rows


@pytest.mark.parametrize("seed,pieces", [(1, 1), (2, 8), (3, 37)])
def test_exact_quantiles_match_brute_force(spark, seed, pieces):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, "g string, v double")
    result = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", PROBS, pieces=pieces).collect()}

    groups: dict = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert set(result) == set(groups)
    for g, values in groups.items():
        assert result[g]["n"] == len(values)
        for name, p in PROBS.items():
            assert math.isclose(result[g][name], _brute(values, p), rel_tol=1e-12, abs_tol=1e-12), (g, name)


def test_a_group_split_over_many_pieces_keeps_exact_ranks(spark):
    values = [float(i % 997) for i in range(20000)]
    df = spark.createDataFrame([("one", v) for v in values], "g string, v double")
    r = exact_quantiles(df, ["g"], "v", {"q": 0.9995, "m": 0.5}, pieces=16).collect()[0]
    assert r["q"] == _brute(values, 0.9995)
    assert r["m"] == _brute(values, 0.5)


def test_sum_comes_with_the_quantiles(spark):
    rows = _rows(4)
    df = spark.createDataFrame(rows, "g string, v double")
    result = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", {"m": 0.5}, pieces=8, with_sum=True).collect()}
    sums: dict = {}
    for g, v in rows:
        if v is not None:
            sums[g] = sums.get(g, 0.0) + v
    assert set(result) == set(sums)
    for g, total in sums.items():
        assert math.isclose(result[g]["sum"], total, rel_tol=1e-12, abs_tol=1e-9), g
