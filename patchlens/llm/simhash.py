"""Near-duplicate documents by SimHash fingerprints.

A fingerprint holds, for each of 64 bits, whether most of a text's word
shingles set it in their hash. Texts whose fingerprints differ in few bits are
linked, and linked documents form a component.

Links are found by deletion-variant signatures. For a distance d the 64 bits
are cut into d // 2 + 1 segments: if every segment differed in two bits or
more, the total would exceed d, so one differs in at most one bit. Each
segment is indexed once per bit with that bit wiped out; fingerprints that
agree on such a variant meet in an equality join and are verified on all bits.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patchlens.llm.components import components
from patchlens.llm.texts import byte_texts, staged

SEED = 42
#: Shingles of one text that are hashed at a time.
BLOCK = 1 << 18
#: Set bits of each byte value, lowest bit first.
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes, shingle: int) -> int:
    """The text's fingerprint as a signed 64-bit number; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    stops = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    first = np.concatenate(([0], stops[:-1]))[: max(1, len(words) - shingle + 1)]
    last = stops[min(shingle, len(words)) - 1 :] - 1
    ones = np.zeros(64, np.int64)
    for at in range(0, len(first), BLOCK):
        spans = zip(first[at : at + BLOCK].tolist(), last[at : at + BLOCK].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[i:j], SEED) for i, j in spans], np.uint64)
        for k, column in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
            ones[8 * k : 8 * k + 8] += np.bincount(column, minlength=256) @ BITS
    return int(np.packbits(2 * ones > len(first), bitorder="little").view(np.int64)[0])


def fingerprints(shingle: int) -> Column:
    """Column function from a text column to its fingerprints."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(text, shingle) for text in byte_texts(texts)], pa.int64())

    return of


def signed(bits: int) -> int:
    """A 64-bit mask as the signed number that a long column holds."""
    return bits - (1 << 64) if bits >> 63 else bits


def close_pairs(prints: DataFrame, distance: int) -> DataFrame:
    """Pairs ``a`` < ``b`` of distinct fingerprints (column ``print``) at most ``distance`` bits apart, each once."""
    count = distance // 2 + 1
    starts = [64 * i // count for i in range(count + 1)]
    segments = [signed((1 << j) - (1 << i)) for i, j in zip(starts, starts[1:])]
    masks = [signed(((1 << j) - (1 << i)) & ~(1 << bit)) for i, j in zip(starts, starts[1:]) for bit in range(i, j)]
    variants = prints.select("print", F.posexplode(F.array(*map(F.lit, masks))).alias("bit", "mask")) \
        .select("print", "bit", F.col("print").bitwiseAND(F.col("mask")).alias("rest"))
    a, b = variants.alias("a"), variants.alias("b")
    differ = F.col("a.print").bitwiseXOR(F.col("b.print"))
    # A pair can meet in several variants. It is kept in the first segment that
    # differs in at most one bit, at that bit, or at the segment's start if none differs.
    earlier = [(F.col("a.bit") < start) | (F.bit_count(differ.bitwiseAND(F.lit(segment))) > 1)
               for segment, start in zip(segments, starts[1:-1])]
    own = F.col("a.bit").isin(starts[:-1]) | (F.getbit(differ, F.col("a.bit")) == 1)
    wanted = reduce(Column.__and__, earlier, own & (F.bit_count(differ) <= distance))
    same = (F.col("a.bit") == F.col("b.bit")) & (F.col("a.rest") == F.col("b.rest"))
    # Spark estimates the variants by the size of the fingerprints, 64 times too
    # low, and would gather them on the driver to broadcast them.
    return a.join(b.hint("merge"), same & (F.col("a.print") < F.col("b.print")) & wanted) \
        .select(F.col("a.print").alias("a"), F.col("b.print").alias("b"))


def print_groups(prints: DataFrame, distance: int) -> DataFrame:
    """For a written table of ``id`` and ``print``: each distinct ``print``, its ``label`` and the group's smallest ``id``.

    Equal fingerprints collapse before any pairing, so copies cost one row.
    """
    distinct = staged(prints.groupBy("print").agg(F.min("id").alias("id")), "prints")
    labels = components(close_pairs(distinct.select("print"), distance))
    labelled = distinct.join(labels, distinct["print"] == labels["node"], "left") \
        .select("print", F.coalesce("label", "print").alias("label"), "id")
    smallest = labelled.groupBy("label").agg(F.min("id").alias("component_id"))
    return staged(labelled.drop("id").join(smallest, "label"), "groups")


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 4, distance: int = 4) -> DataFrame:
    """One row per input row: its id, ``fingerprint`` as 16 hex digits, and ``component_id``.

    ``component_id`` is the smallest id that links reach, the row's own included.
    Null and blank texts have fingerprint zero and link like others. A null id
    is never the smallest; a component without ids has a null ``component_id``.
    Repeated rows are each returned. Other columns are not read.
    """
    prints = staged(docs.select(F.col(id).alias("id"), fingerprints(shingle)(F.col(text)).alias("print")), "prints")
    groups = print_groups(prints, distance)
    return prints.join(groups, "print") \
        .select(F.col("id").alias(id), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 4, distance: int = 4) -> DataFrame:
    """Keep one row of each component, one with its smallest id, in all its columns.

    Rows that share this id and a component count as copies, so one stays.
    """
    own = F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row")
    # No fingerprint is null. Unless Spark knows that, it computes all of them once more before the join, to leave out nulls.
    found = F.coalesce(fingerprints(shingle)(F.col(text)), F.lit(0).cast("long"))
    rows = docs.select(own, F.col(id).alias("id"), found.alias("print"))
    groups = print_groups(staged(rows.select("id", "print"), "prints"), distance)
    first = rows.join(groups, "print").where(F.col("id").eqNullSafe(F.col("component_id")))
    return first.groupBy("label").agg(F.first("row").alias("row")).select("row.*")
