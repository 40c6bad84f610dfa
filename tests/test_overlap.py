"""Requests and patch cycles made up to touch, contain and miss one another, against all pairs."""

from __future__ import annotations

import os
import random
from collections import Counter

from patchlens.plans import jobs
from patchlens.sources.tables import SCHEMAS

T0 = 1_700_000_000


def test_requests_meet_the_cycles_they_overlap(spark, scratch):
    rng = random.Random(2)
    lines, requests, cycles = [], [], []
    for run in ("s/a/c/1", "s/a/c/2"):
        starts = sorted(rng.sample(range(0, 400), 12))
        for n, start in enumerate(starts):
            at, ms = T0 + start / 10, rng.choice([0.0, 100.0, 250.5, 3000.0, 0.0001])
            lines += [(f"{run}/runtime_log", 3 * n, f'- [apply, {at!r}, global, 2, "(null)"]'), (f"{run}/runtime_log", 3 * n + 1, f'- [finished, {ms}, "(null)"]' if n != 5 else "---")]
            if n != 5:
                cycles.append((run, n, at, ms))
        for _ in range(300):
            requests.append((run, T0 + rng.randrange(-50, 450) / 10, rng.choice([0.0, 100_000.0, 99_999.9, 1_500_000.0, 7_000_000.0, 40_000_000.0])))
    requests += [requests[0]] * 2 + [("s/a/c/1", T0 - 1e6, 1e13), ("s/a/c/1", float(T0), None), ("s/a/c/1", float(T0), -1.0), ("s/a/c/9", float(T0), 1e9)]
    lines.append(("s/a/c/8/runtime_log", 0, f'- [apply, {T0}.0, local, 2, "(null)"]'))
    lines.append(("s/a/c/8/runtime_log", 1, '- [finished, 5.0, "(null)"]'))
    spark.createDataFrame(lines, "log_path string, line_no bigint, line string").write.parquet(os.path.join(scratch, "event_log.parquet"))
    rows = [(run, 1, "t", start, latency, 0, 0) for run, start, latency in requests]
    spark.createDataFrame(rows, SCHEMAS["request_log"]).write.parquet(os.path.join(scratch, "request_log.parquet"))
    expected = Counter({("s/a/c/8", 0, float(T0), 5.0, 0, None, None): 1})
    for run, n, at, ms in cycles:
        own = []
        for other, start, latency in requests:
            if other == run and latency is not None and latency >= 0:
                apart = 10 * (round(start * 1e6) - round(at * 1e6))
                if apart <= round(ms * 1e4) and -apart <= latency * 10:
                    own.append(latency)
        expected[run, n, at, ms, len(own), round(sum(own) / len(own), 3) if own else None, max(own, default=None)] += 1
    found = jobs.requests_during_patching(spark, scratch).collect()
    assert Counter((*tuple(r)[:5], None if r[5] is None else round(r[5], 3), r[6]) for r in found) == expected
    assert any(key[4] > 5 for key in expected)
