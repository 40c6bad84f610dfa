"""Object files of crawled builds, read from their bytes: section tables, and the files that a patch is made from.

A path is ``crawl/<system>/<commit>/<build|build-new>/<folders>/<object>.o``:
``build`` holds the commit before, ``build-new`` the commit itself. Contents stay
where they are scanned. Only header fields, section tables and digests leave the
scan.
"""

from __future__ import annotations

import struct

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patchlens.functions.columns import last_segment

BUILD_OBJECT = r"^crawl/([^/]+)/([^/]+)/(build|build-new)/(.+)$"

# Sizes of the file header and of one entry of the section header table.
HEADER_BYTES = 64
SECTION_BYTES = 64
# Section types by their standard names.
SECTION_TYPES = {
    0: "NULL", 1: "PROGBITS", 2: "SYMTAB", 3: "STRTAB", 4: "RELA", 5: "HASH", 6: "DYNAMIC", 7: "NOTE", 8: "NOBITS", 9: "REL", 10: "SHLIB", 11: "DYNSYM",
    14: "INIT_ARRAY", 15: "FINI_ARRAY", 16: "PREINIT_ARRAY", 17: "GROUP", 18: "SYMTAB_SHNDX", 19: "RELR",
    0x6FFFFFF5: "GNU_ATTRIBUTES", 0x6FFFFFF6: "GNU_HASH", 0x6FFFFFF7: "GNU_LIBLIST", 0x6FFFFFFD: "GNU_verdef", 0x6FFFFFFE: "GNU_verneed", 0x6FFFFFFF: "GNU_versym",
    0x70000001: "X86_64_UNWIND",
}


def cut(data: Column, at: Column, size: Column | int) -> Column:
    """``size`` bytes of binary data from the 0-based place ``at``."""
    return F.substring(data, at.cast("int") + 1, size.cast("int") if isinstance(size, Column) else F.lit(size))


def number(data: Column, at: int, size: int) -> Column:
    """The little-endian unsigned number of ``size`` bytes at a place; NULL where it is beyond a bigint or the data."""
    digits = F.hex(F.substring(data, at + 1, size))
    return F.conv(F.concat(*[F.substring(digits, 2 * i + 1, 2) for i in reversed(range(size))]), 16, 10).try_cast("bigint")


def section_entries(table: Column, names: Column, stride: Column) -> Column:
    """Name, size and type of each entry of a section header table, given the bytes of the name table."""

    @F.arrow_udf("array<struct<section_name: string, size_bytes: bigint, type: string>>")
    def entries(tables: pa.Array, names: pa.Array, strides: pa.Array) -> pa.Array:
        rows = []
        for table, known, stride in zip(tables.to_pylist(), names.to_pylist(), strides.to_pylist()):
            found = []
            for at in range(0, len(table), stride):
                name, kind = struct.unpack_from("<II", table, at)
                size, = struct.unpack_from("<q", table, at + 32)
                end = known.find(b"\0", name)
                text = known[name:] if end < 0 else known[name:end]
                found.append({"section_name": text.decode(errors="replace"), "size_bytes": size, "type": SECTION_TYPES.get(kind, hex(kind))})
            rows.append(found)
        return pa.array(rows, pa.list_(pa.struct([("section_name", pa.string()), ("size_bytes", pa.int64()), ("type", pa.string())])))

    return entries(table, names, stride)


def section_tables(objects: DataFrame) -> DataFrame:
    """The bytes of each object file's section header ``table`` and section ``names``, or what ``damage`` the file has.

    Every offset that a file states is checked against its length before it is
    followed. The header may leave the number of sections and the place of the
    name table to the first entry, for files with very many sections. These
    bytes are all that later steps need, so contents are read once.
    """
    content, size = F.col("content"), F.col("file_bytes")
    first = cut(content, F.col("table_at"), SECTION_BYTES)
    names_header = cut(content, F.col("table_at") + F.col("names_index") * F.col("stride"), SECTION_BYTES)
    # Each step reads only what the step before has found to lie inside the file.
    sound = F.col("damage").isNull()
    within = lambda at, length: at.isNotNull() & length.isNotNull() & (at <= size) & (length <= size - at)
    header = objects.select("object_path", "content", F.octet_length("content").cast("bigint").alias("file_bytes")).withColumn(
        "damage",
        F.when(size == 0, F.lit("empty"))
        .when(F.hex(F.substring(content, 1, 4)) != "7F454C46", F.lit("no ELF file"))
        .when(size < HEADER_BYTES, F.lit("ends in the file header"))
        .when(F.hex(F.substring(content, 5, 2)) != "0201", F.lit("not a 64-bit little-endian file")),
    ).withColumns({
        "table_at": F.when(sound, number(content, 40, 8)), "stride": number(content, 58, 2),
        "stated": number(content, 60, 2), "stated_names": number(content, 62, 2),
    })
    table = header.withColumn(
        "first", F.when(sound & (F.col("table_at") > 0) & within(F.col("table_at"), F.lit(SECTION_BYTES)), first),
    ).withColumns({
        "sections": F.when(F.col("table_at") == 0, F.lit(0)).when(F.col("stated") == 0, number(F.col("first"), 32, 8)).otherwise(F.col("stated")),
        "names_index": F.when(F.col("stated_names") == 0xFFFF, number(F.col("first"), 40, 4)).otherwise(F.col("stated_names")),
    }).withColumn(
        "damage",
        F.when(~sound, F.col("damage"))
        .when((F.col("sections") > 0) & (F.col("stride") < SECTION_BYTES), F.lit("section headers too short"))
        # The number of sections is compared with the file's length first, so the product stays small.
        .when(F.col("sections").isNull() | (F.col("sections") > size) | ~F.coalesce(within(F.col("table_at"), F.col("sections") * F.col("stride")), F.lit(False)),
              F.lit("ends in the section header table"))
        .when((F.col("names_index") > 0) & (F.col("names_index") >= F.col("sections")), F.lit("no section name table")),
    )
    named = table.withColumn("names_header", F.when(sound & (F.col("names_index") > 0), names_header)).withColumns({
        "names_at": F.when(F.col("names_header").isNull(), F.lit(0)).otherwise(number(F.col("names_header"), 24, 8)),
        "names_bytes": F.when(F.col("names_header").isNull(), F.lit(0)).otherwise(number(F.col("names_header"), 32, 8)),
    }).withColumn("damage", F.when(~sound, F.col("damage")).when(~within(F.col("names_at"), F.col("names_bytes")), F.lit("ends in the section name table")))
    return named.select(
        "object_path", "file_bytes", "damage", "stride",
        F.when(sound, cut(content, F.col("table_at"), F.col("sections") * F.col("stride"))).alias("table"),
        F.when(sound, cut(content, F.col("names_at"), F.col("names_bytes"))).alias("names"))


def object_sections(tables: DataFrame) -> DataFrame:
    """One row per section of every undamaged file of ``section_tables``, in the file's order.

    A type without a standard name is written as a hexadecimal number.
    """
    readable = tables.where(F.col("damage").isNull() & (F.octet_length("table") > 0))
    return readable.select("object_path", F.posexplode(section_entries(F.col("table"), F.col("names"), F.col("stride"))).alias("section_index", "s")).select(
        "object_path", "section_index", "s.section_name", "s.size_bytes", "s.type")


def build_files(objects: DataFrame) -> DataFrame:
    """System, commit, side and path of each object file in a build tree, with its length and SHA-256."""
    path = F.col("object_path")
    return objects.select(
        *[F.regexp_extract(path, BUILD_OBJECT, i).alias(name) for i, name in enumerate(["system", "commit", "side", "object"], 1)],
        F.struct(F.octet_length("content").cast("bigint").alias("bytes"), F.sha2("content", 256).alias("digest")).alias("file"),
    ).where(F.col("side") != "")


def patch_work(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The object pairs that each commit's patch must be made from, and the commits without any, from ``build_files``.

    Returns ``(pairs, idle)``. A pair is a path that both build trees of a
    commit have with different contents. ``ambiguous`` marks pairs whose file
    name another pair of the commit has in another folder, since a profile
    names only the file.
    """
    sides = files.groupBy("system", "commit", "object").agg(
        F.max(F.when(F.col("side") == "build", F.col("file"))).alias("old"), F.max(F.when(F.col("side") == "build-new", F.col("file"))).alias("new"))
    same_name = Window.partitionBy("system", "commit", last_segment("object"))
    pairs = sides.where(F.col("old") != F.col("new")).select(
        "system", "commit", "object", F.col("old.bytes").alias("old_bytes"), F.col("new.bytes").alias("new_bytes"),
        (F.count(F.lit(1)).over(same_name) > 1).alias("ambiguous"))
    idle = sides.groupBy("system", "commit").agg(
        F.count_if(F.col("old").isNotNull() & F.col("new").isNotNull()).alias("compared"), F.count_if(F.col("old") != F.col("new")).alias("changed"),
    ).where(F.col("changed") == 0).drop("changed")
    return pairs, idle


# Reference SQL (DuckDB, over the raw tables as views) stating what each job returns.

PATCH_WORK_LIST_SQL = f"""
WITH files AS (
    SELECT regexp_extract(object_path, '{BUILD_OBJECT}', 1) AS system, regexp_extract(object_path, '{BUILD_OBJECT}', 2) AS commit,
           regexp_extract(object_path, '{BUILD_OBJECT}', 3) AS side, regexp_extract(object_path, '{BUILD_OBJECT}', 4) AS object, content
    FROM build_objects),
pairs AS (
    SELECT system, commit, object, octet_length(o.content) AS old_bytes, octet_length(n.content) AS new_bytes
    FROM (SELECT * FROM files WHERE side = 'build') o JOIN (SELECT * FROM files WHERE side = 'build-new') n USING (system, commit, object)
    WHERE o.content <> n.content)
SELECT *, count(*) OVER (PARTITION BY system, commit, regexp_extract(object, '[^/]*$')) > 1 AS ambiguous FROM pairs
"""
