"""Hard negatives against brute force, on made-up vectors with ties, repeats, nulls and odd numbers."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from patchlens.llm import negatives

SCHEMA = "vec_id long, label int, embedding array<float>"


def made_up_vectors(seed: int, n: int = 300) -> list[tuple]:
    rng = random.Random(seed)
    base = [[rng.uniform(-1, 1) for _ in range(6)] for _ in range(12)]
    rows = [(i, rng.randrange(3), [round(x + rng.choice([0, 0, 0.1, -0.3]), 1) for x in rng.choice(base)]) for i in range(n)]
    return rows + [(1000, 1, None), (1001, None, base[0]), (None, 1, base[0]), (1002, 1, [math.nan] * 6), (1003, 1, [None] * 6), (1004, 1, [math.inf] * 6),
                   (1010, 1, [0.0] * 6), (1020, 2, [0.5, 0.5]), (1021, 2, [0.5, 0.4]), (1022, 0, [0.2, 0.2]), rows[20], rows[21]]


def expected(rows: list[tuple], asked) -> Counter:
    """Every anchor scored with every row."""
    whole = [(i, label, tuple(math.floor(256 * float(np.float32(x))) for x in values)) for i, label, values in rows
             if i is not None and label is not None and values is not None and all(x is not None and math.isfinite(x) for x in values)]
    score = lambda a, b: sum(x * y for x, y in zip(a[2], b[2]))
    found = Counter()
    for anchor in {row for row in whole if asked(row[0])}:
        others = sorted(((-score(anchor, row), row[0], row[1]) for row in whole if row[0] != anchor[0] and len(row[2]) == len(anchor[2])))
        for best, positive, _ in [other for other in others if other[2] == anchor[1]][:5]:
            fits = [(i, -s) for s, i, label in others if label != anchor[1] and 30 * -best <= 100 * -s <= 90 * -best][:10]
            found.update((anchor[0], positive, rank, i, -best, s) for rank, (i, s) in enumerate(fits, 1))
    return found


def test_hard_negatives_match_brute_force(spark, monkeypatch):
    for name, size in (("ROWS", 60), ("ANCHORS", 7), ("TILE", 16)):
        monkeypatch.setattr(negatives, name, size)
    rows = made_up_vectors(3)
    vectors = spark.createDataFrame(rows, SCHEMA).withColumns({name: F.lit("x") for name in ("id", "key", "rank", "norm", "positives")})
    found = negatives.hard_negatives(vectors, F.col("vec_id") % 10 == 0)
    assert Counter(map(tuple, found.collect())) == expected(rows, lambda i: i % 10 == 0)


def test_no_vectors_give_no_negatives(spark):
    found = negatives.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0)
    assert found.count() == 0 and found.columns[:3] == ["anchor_id", "positive_id", "rank"]


def test_score_bounds_hold_for_every_vector_of_a_tile():
    rng = np.random.default_rng(1)
    rows, anchors, references = (rng.normal(size=(n, 5)) for n in (40, 30, 4))
    norms = lambda v: np.linalg.norm(v, axis=1)
    angles = lambda v: np.arccos(np.clip(v @ references.T / norms(v)[:, None] / norms(references), -1, 1))
    least, greatest = negatives.score_bounds(angles(anchors), norms(anchors), angles(rows[:3]), norms(rows[:3]))
    scores = anchors @ rows[:3].T
    assert (least[:, None] <= scores).all() and (scores <= greatest[:, None]).all()
