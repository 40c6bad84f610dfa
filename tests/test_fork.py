"""Pauses between request starts on a made-up trial, cut into more pieces than it has distinct times."""

from __future__ import annotations

import random
from collections import defaultdict

from patchlens.operators.fork import request_start_gaps
from patchlens.sources.tables import SCHEMAS


def test_pauses_reach_across_pieces(spark):
    rng = random.Random(4)
    rows = [(trial, rng.randrange(4), 1.0, float(rng.choice(range(0, 4000, 50)))) for trial in "ab" for _ in range(60)]
    rows += [rows[0], ("a", 9, 1.0, 9000.0), ("b", 8, 1.0, 9000.0), ("b", 8, 1.0, 9000.0), ("b", 7, 1.0, 9000.0), ("one", 1, 1.0, 5.0)]
    expected, counts = {}, defaultdict(int)
    for trial in {row[0] for row in rows}:
        own = sorted((row[3], row[1]) for row in rows if row[0] == trial)
        for (time, thread), after in zip(own, [*own[1:], None]):
            counts[trial, thread] += 1
            gaps = [gap for gap in (expected.get((trial, thread)), (after[0] - time) / 1000 if after else None) if gap is not None]
            expected[trial, thread] = max(gaps, default=None)
    cut = request_start_gaps(spark.createDataFrame(rows, SCHEMAS["fork_requests"]), pieces=30)
    assert {(r["trial_path"], r["thread_id"]): (r["requests"], r["max_gap_s"]) for r in cut.collect()} == {key: (counts[key], gap) for key, gap in expected.items()}
    spread = cut.sparkSession.createDataFrame(rows, SCHEMAS["fork_requests"]).groupBy("trial_path", "time").count().repartitionByRange(30, "trial_path", "time")
    assert sum(1 for part in spread.rdd.glom().collect() if any(row["trial_path"] == "a" for row in part)) > 5
