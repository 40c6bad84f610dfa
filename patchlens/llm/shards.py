"""Documents dealt into shards of bounded size by extendible hashing.

A directory maps prefixes of a document's hash to shards. It starts as one
shard; a shard above the byte limit splits on the next bit, and only that one,
until every shard fits. The splits are worked out on sums per prefix, so
documents are read once and never moved to find them.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchlens.llm.texts import staged

#: Bits read at a time beyond those that an even spread would need.
SPARE = 4


def prefix(bits) -> F.Column:
    """The first ``bits`` bits of the column ``hash`` as a string of 0 and 1."""
    return F.substring(F.lpad(F.bin("hash"), 64, "0"), F.lit(1), bits)


def split(rows: DataFrame, limit: int) -> DataFrame:
    """The directory for written rows of ``hash`` and ``n_bytes``: disjoint ``shard`` prefixes with ``depth`` and ``shard_bytes``.

    Each pass sums the rows that are still open by a longer prefix, rolls the
    sums up to every depth in between and closes each prefix at the first depth
    that fits. Prefixes too large even there go to the next pass.
    """
    directory, depth, above = None, 0, rows.select("hash", "n_bytes", F.lit("").alias("open"))
    while depth < 64 or directory is None:
        total = above.agg(F.sum("n_bytes")).first()[0]
        if total is None:
            break
        deeper = min(64, depth + math.ceil(math.log2(max(1.0, total / limit))) + SPARE)
        sums = above.groupBy(prefix(F.lit(deeper)).alias("prefix")).agg(F.sum("n_bytes").alias("n_bytes"))
        levels = sums.select("n_bytes", F.explode(F.sequence(F.lit(depth), F.lit(deeper))).alias("depth"), "prefix") \
            .groupBy("depth", F.substring("prefix", F.lit(1), F.col("depth")).alias("shard")).agg(F.sum("n_bytes").alias("shard_bytes"))
        parents = levels.select((F.col("depth") + 1).alias("depth"), F.col("shard").alias("parent"), F.col("shard_bytes").alias("parent_bytes"))
        sized = levels.withColumn("parent", F.expr("substring(shard, 1, depth - 1)")).join(parents, ["depth", "parent"], "left")
        # Sums only grow towards the root, so a shard is closed where it fits and its parent does not.
        first = F.col("parent_bytes").isNull() | (F.col("parent_bytes") > limit)
        closed = staged(sized.where(first & ((F.col("shard_bytes") <= limit) | (F.col("depth") == 64))).select("shard", "depth", "shard_bytes"), "shards")
        directory = closed if directory is None else directory.union(closed)
        large = staged(levels.where((F.col("depth") == deeper) & (F.col("shard_bytes") > limit)).select(F.col("shard").alias("open")), "open")
        if deeper == 64 or large.isEmpty():
            break
        above = above.drop("open").withColumn("open", prefix(F.lit(deeper))).join(large, "open")
        depth = deeper
    return directory


def assign_shards(docs: DataFrame, id: str = "doc_id", text: str = "text", limit: int = 64 << 20) -> DataFrame:
    """One row per input row: its id, ``n_bytes`` of text, ``shard``, the shard's ``depth`` in bits and its ``shard_bytes``.

    Each shard holds at most ``limit`` bytes. A text larger than that gets a
    shard of its own, named by the letter x and its whole hash. A null text has
    0 bytes. Rows are hashed with their place in the input, so repeated rows and
    repeated or null ids spread like all others. An empty table has no shards.
    """
    place = F.monotonically_increasing_id()
    rows = staged(docs.select(F.col(id).alias("id"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
                              F.xxhash64(F.col(id), place).alias("hash")), "rows")
    fits = rows.where(F.col("n_bytes") <= limit)
    alone = rows.where(F.col("n_bytes") > limit).select("id", "n_bytes", F.concat(F.lit("x"), F.lower(F.lpad(F.hex("hash"), 16, "0"))).alias("shard"),
                                                        F.lit(64).alias("depth"), F.col("n_bytes").alias("shard_bytes"))
    directory = split(fits.select("hash", "n_bytes"), limit)
    if directory is None:
        return alone.withColumnRenamed("id", id)
    # All rows of a shard share its prefix; joining per depth keeps this an equality join.
    depths = [row.depth for row in directory.select("depth").distinct().collect()]
    keyed = fits.withColumn("shard", F.explode(F.array(*[prefix(F.lit(depth)) for depth in depths])))
    return keyed.join(directory, "shard").select("id", "n_bytes", "shard", "depth", "shard_bytes").union(alone).withColumnRenamed("id", id)


def write_shards(docs: DataFrame, path: str, text: str = "text", limit: int = 64 << 20) -> None:
    """Write all rows and columns as Parquet below ``path``, which must not exist yet, with one folder for each shard.

    The folders are named ``shard=s`` and the shard's name, so that readers take
    it as text. ``docs`` has no columns ``shard`` and ``place``.
    """
    # Written once, so that each row keeps its place, by which it meets its shard.
    rows = staged(docs.withColumn("place", F.monotonically_increasing_id()), "placed")
    shards = assign_shards(rows, "place", text, limit).select("place", F.concat(F.lit("s"), "shard").alias("shard"))
    rows.join(shards, "place").drop("place").repartition("shard").write.partitionBy("shard").parquet(path)
