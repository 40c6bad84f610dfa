"""Shared helpers: texts as bytes inside tasks, tables that cut lineage, bounded broadcasts."""

from __future__ import annotations

import re
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchlens.session import scratch_path

#: A word: ASCII letters and digits and everything beyond ASCII, in text whose A-Z is lower-cased.
WORD = re.compile(rb"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
#: Bytes of text whose words are held as a list at one time.
SLICE = 1 << 22


def byte_texts(column: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text; a null text is empty."""
    for text in column.cast(pa.large_binary()):
        yield text.as_py() or b""


def word_lists(text: bytes, size: int = SLICE) -> Iterator[list[bytes]]:
    """The words of a text in order, lower-cased in A-Z, as lists from about ``size`` bytes each.

    A slice ends where a word ends, so a text of any length is read whole in
    bounded memory.
    """
    text = text.lower()
    if len(text) <= size:
        yield WORD.findall(text)
        return
    at = 0
    while at < len(text):
        end = min(at + size, len(text))
        if end < len(text) and (rest := WORD.match(text, end)):
            end = rest.end()
        yield WORD.findall(text, at, end)
        at = end


def staged(df: DataFrame, kind: str) -> DataFrame:
    """Write a table below the shared checkpoint folder and read it back.

    The copy cuts the lineage: a lost executor costs a re-read, not the work
    before it, and what reads the table sees the same rows every time. These
    copies take most of the disk, hence the denser compression.
    """
    path = scratch_path(df.sparkSession, kind)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the text tables below ``root``.

    Python workers that do not have this package installed look for it where
    this process found it.
    """
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).parents[2]))
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def fold(column: str, parts: int) -> F.Column:
    """``crc32`` of an id written as text, modulo ``parts``; null for a null id."""
    return F.pmod(F.crc32(F.col(column).cast("string").cast("binary")), F.lit(parts))
