"""Patch cycles: times net of waiting, reports and thread switches, on small logs with results worked out by hand."""

from __future__ import annotations

from patchlens.operators import events

def _events(spark, rows):
    """Parsed events from (kind, line_no, duration, thread)."""
    data = [("log", line, kind, duration, thread, 100.0 if kind == "apply" else None, "local" if kind == "apply" else None, 2 if kind == "apply" else None)
            for line, (kind, duration, thread) in enumerate(rows)]
    return spark.createDataFrame(data, "log_path string, line_no long, kind string, duration_ms double, thread_id int, time double, quiescence string, amount_threads int")


# Made up for these tests: a global cycle, a local one whose threads report in different orders, and a stuck one.
CYCLES = [
    ("finished", 99.0, None),  # before the first apply: in no cycle
    ("apply", None, None), ("quiescence", 3.0, None), ("patched", 1.0, None), ("finished", 10.0, None),
    ("apply", None, None), ("address-space-new", 2.0, None), ("address-space-switch", 0.5, None), ("address-space-switch", 4.0, None),
    ("reach-quiescence-point", 1.0, 1), ("reach-quiescence-point", 2.0, 2), ("migrated", 2.5, 2), ("migrated", 3.0, 1), ("finished", 8.0, None),
    ("apply", None, None), ("reach-quiescence-point", 1.0, 1),
]


def test_net_latency_takes_the_wait_from_the_whole_cycle(spark):
    rows = events.net_patch_latency(_events(spark, CYCLES)).collect()
    assert {r["cycle"]: r["net_ms"] for r in rows} == {0: 7.0, 1: 5.5, 2: None}


def test_cycle_report_tells_stuck_cycles(spark):
    rows = {r["cycle"]: r for r in events.patch_cycle_report(_events(spark, CYCLES)).collect()}
    assert [(rows[c]["reached"], rows[c]["migrated"], rows[c]["finished_ms"], rows[c]["stuck"]) for c in range(3)] == [
        (0, 0, 10.0, False), (2, 2, 8.0, False), (1, 0, None, True)]


def test_thread_switches_do_not_depend_on_the_order_of_threads(spark):
    rows = events.thread_switch_by_cycle(_events(spark, CYCLES)).collect()
    assert {(r["cycle"], r["thread_id"], r["n"]): r["switch_ms"] for r in rows} == {(1, 1, 0): 2.0, (1, 2, 0): 0.5}
