"""Changed objects on made-up disassembly blocks, against the SQL statement of the result."""

from __future__ import annotations

import os

from patchlens.operators.triage import CHANGED_OBJECTS_SQL
from patchlens.plans import jobs
from tests.compare import assert_same_rows

# Made up for the test: tiny objdump-like blocks of four objects of one commit.
BLOCKS = {
    # The same text cut into blocks at another line: not changed.
    "moved.o": (["0000000000000000 <f>:\n  ret", "0000000000000010 <g>:\n  nop"],
                ["0000000000000000 <f>:", "  ret\n0000000000000010 <g>:\n  nop"]),
    # One character differs: changed.
    "edited.o": (["0000000000000000 <f>:\n  mov %rax,%rbx"], ["0000000000000000 <f>:\n  mov %rax,%rcx"]),
    # A trailing empty line is content: changed.
    "trailing.o": (["0000000000000000 <f>:\n  ret"], ["0000000000000000 <f>:\n  ret\n"]),
    # Block numbers with gaps, same order and text: not changed.
    "gaps.o": (["a", "b", "c"], ["a", "b", "c"]),
}


def test_changed_objects_compare_whole_texts(spark, scratch):
    rows = []
    for obj, (old, new) in BLOCKS.items():
        for side, blocks, step in (("old", old, 1), ("new", new, 7)):
            rows += [(f"objdump/c0ffee/{side}/{obj}.dis", i * step, b) for i, b in enumerate(blocks)]
    rows.append(("objdump/c0ffee/old/only-old.o.dis", 0, "x"))
    root = os.path.join(scratch, "raw")
    spark.createDataFrame(rows, "object_path string, block_no bigint, block string").write.parquet(
        os.path.join(root, "disassembly.parquet"))
    df = jobs.changed_objects(spark, root)
    assert sorted(r["object"] for r in df.collect()) == ["edited.o.dis", "trailing.o.dis"]
    assert_same_rows(df, root, CHANGED_OBJECTS_SQL)
