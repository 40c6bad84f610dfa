"""Object files built by the test, whole and damaged, read into sections and compared between two build trees."""

from __future__ import annotations

import os
import struct

from patchlens.operators.objects import PATCH_WORK_LIST_SQL
from patchlens.plans import jobs
from tests.compare import assert_same_rows

# Made up for the test: name, type number and stated size of a file's sections after the first.
SECTIONS = [(".text", 1, 5), (".bss", 8, 1 << 40), (".text", 1, 0), (".odd", 0x60000001, 7), (".shstrtab", 3, None)]


def elf(sections=SECTIONS, body: bytes = b"code!", many: bool = False, tail: bytes = b"") -> bytes:
    """A relocatable 64-bit little-endian object; ``many`` leaves the counts to the first section entry."""
    names = b"\0" + b"".join(name.encode() + b"\0" for name, _, _ in sections)
    names_at = 64 + len(body)
    table_at = names_at + len(names)
    count, index = len(sections) + 1, len(sections)
    entry = lambda name, kind, offset, size, link=0: struct.pack("<IIQQQQIIQQ", name, kind, 0, 0, offset, size, link, 0, 1, 0)
    table = entry(0, 0, 0, count if many else 0, index if many else 0)
    at = 1
    for name, kind, size in sections:
        table += entry(at, kind, names_at if size is None else 64, len(names) if size is None else size)
        at += len(name) + 1
    header = b"\x7fELF\x02\x01\x01" + bytes(9) + struct.pack("<HHIQQQIHHHHHH", 1, 62, 1, 0, 0, table_at, 0, 64, 0, 0, 64, 0 if many else count, 0xFFFF if many else index)
    return header + body + names + table + tail


def write_objects(spark, scratch, files: dict[str, bytes]) -> str:
    rows = [(path, bytearray(content)) for path, content in files.items()]
    spark.createDataFrame(rows, "object_path string, content binary").write.parquet(os.path.join(scratch, "build_objects.parquet"))
    return scratch


def test_sections_are_read_and_damaged_files_are_set_aside(spark, scratch):
    whole = elf()
    files = {
        "whole": whole, "many": elf(many=True), "tail": elf(tail=b"more"), "no-sections": whole[:40] + bytes(8) + whole[48:60] + bytes(4),
        "empty": b"", "text": b"hello", "magic": b"\x7fELF", "header": whole[:63], "table": whole[:-1], "far": whole[:40] + b"\xff" * 8 + whole[48:],
        "wide": whole[:4] + b"\x01" + whole[5:], "unnamed": whole[:62] + struct.pack("<H", 99) + whole[64:],
        # The name table's entry states more bytes than the file has.
        "names": whole[:-32] + struct.pack("<Q", 10_000) + whole[-24:],
    }
    out = os.path.join(scratch, "out")
    rows = jobs.load_object_sections(spark, write_objects(spark, scratch, files), out=out).collect()
    names = sum(len(name) + 1 for name, _, _ in SECTIONS) + 1
    expected = [(0, "", 0, "NULL"), (1, ".text", 5, "PROGBITS"), (2, ".bss", 1 << 40, "NOBITS"), (3, ".text", 0, "PROGBITS"), (4, ".odd", 7, "0x60000001"), (5, ".shstrtab", names, "STRTAB")]
    found = {}
    for r in rows:
        found.setdefault(r["object_path"], []).append(tuple(r)[1:])
    assert {path: sorted(own) for path, own in found.items()} == {"whole": expected, "tail": expected, "many": [(0, "", 6, "NULL"), *expected[1:]]}
    damaged = {r["object_path"]: r["damage"] for r in spark.read.parquet(f"{out}/damaged_objects").collect()}
    assert damaged == {
        "empty": "empty", "text": "no ELF file", "magic": "ends in the file header", "header": "ends in the file header", "table": "ends in the section header table",
        "far": "ends in the section header table", "wide": "not a 64-bit little-endian file", "unnamed": "no section name table", "names": "ends in the section name table"}


def test_every_cut_of_a_file_is_damaged(spark, scratch):
    whole = elf()
    root = write_objects(spark, scratch, {f"{i:04}": whole[:i] for i in range(0, len(whole), 7)})
    assert jobs.load_object_sections(spark, root).count() == 0


def test_build_trees_are_compared_path_by_path(spark, scratch):
    old, new = "crawl/db/1234/build/", "crawl/db/1234/build-new/"
    files = {
        old + "a/x.o": b"1", new + "a/x.o": b"2", old + "b/c/x.o": b"1", new + "b/c/x.o": b"22",  # the same name twice
        old + "y.o": b"", new + "y.o": b"1", old + "z/y.o": b"1", new + "z/y.o": b"1",  # only one of two is changed
        old + "gone.o": b"1", new + "added.o": b"1", old + "Case.o": b"1", new + "case.o": b"2",
        "crawl/db/5e10/build/k.o": b"1", "crawl/db/5e10/build-new/k.o": b"1", "elsewhere/k.o": b"1",
    }
    root, out = write_objects(spark, scratch, files), os.path.join(scratch, "out")
    found = jobs.patch_work_list(spark, root, out=out)
    assert sorted(map(tuple, found.collect())) == [
        ("db", "1234", "a/x.o", 1, 1, True), ("db", "1234", "b/c/x.o", 1, 2, True), ("db", "1234", "y.o", 0, 1, False)]
    assert [tuple(r) for r in spark.read.parquet(f"{out}/idle_commits").collect()] == [("db", "5e10", 1)]
    assert_same_rows(found, root, PATCH_WORK_LIST_SQL)
