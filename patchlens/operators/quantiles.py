"""Exact, linearly interpolated quantiles per group, for groups of any size.

Spark's ``percentile`` merges a group's whole value-count map in one task, so
one very large group (a soak run holding a large share of all requests) has
to fit in a single task. Here the work is cut so that no task holds more
than one range partition of the distinct values:

1. Distinct values per group with their multiplicity. The aggregation is
   combined map-side and hashed on (group, value), so a large group spreads
   over all tasks.
2. A range partitioning on (group, value) cuts a large group into many
   contiguous pieces of similar size. A reliable checkpoint freezes the cut,
   so every later step (and a recomputation after a lost executor) sees the
   same pieces.
3. Per (group, piece) totals give each piece's offset, the count of all
   earlier pieces (a table of at most pieces + groups rows). Only the pieces
   holding a wanted rank, at most two per probability and group, are read
   again, and inside them a running count in value order places every
   distinct value.
4. A distinct value covers the 0-based ranks [before, before + count). For
   each probability p the values at ranks floor(h) and ceil(h),
   h = (n - 1) * p, are picked by a grouped max and interpolated as
   lo + (h - floor(h)) * (hi - lo), the definition of QUANTILE_CONT and
   R's default quantile type.

Groups whose values are all NULL are absent from the result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patchlens.session import checkpoint_root


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Mapping[str, float],
                    pieces: int | None = None, with_sum: bool = False) -> DataFrame:
    """Per group of ``keys``: ``n`` (non-NULL values) and one column per name in ``probs``.

    ``pieces`` is the number of range partitions the distinct values are cut
    into (default: ``spark.sql.shuffle.partitions``). With ``with_sum`` a
    ``sum`` column (of the values, as double) is added, so a mean needs no
    second pass over the input.
    """
    spark = df.sparkSession
    keys = list(keys)
    v = F.col(value).cast("double")
    counted = (
        df.select(*keys, v.alias("_v"))
        .filter(F.col("_v").isNotNull())
        .groupBy(*keys, "_v")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    pieces = pieces or int(spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_root(spark)
    cut = (
        counted.repartitionByRange(pieces, *keys, "_v")
        .withColumn("_piece", F.spark_partition_id())
        .checkpoint()
    )

    # Per (group, piece): its count, and the count of all earlier pieces.
    totals = cut.groupBy(*keys, "_piece").agg(
        F.sum("_c").alias("_t"), *([F.sum(F.col("_v") * F.col("_c")).alias("_s")] if with_sum else []))
    earlier = Window.partitionBy(*keys).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    offsets = totals.select(
        *keys, "_piece", "_t",
        F.coalesce(F.sum("_t").over(earlier), F.lit(0)).alias("_off"),
        F.sum("_t").over(whole).alias("n"),
        *([F.sum("_s").over(whole).alias("sum")] if with_sum else []),
    )
    # Only pieces holding a wanted rank are read again: at most two per
    # probability and group, so the running count below sorts a few pieces,
    # not every distinct value.
    n = F.col("n")
    ranks = [r for p in probs.values() for h in [(n - F.lit(1)) * F.lit(float(p))] for r in (F.floor(h), F.ceil(h))]
    holds = None
    for r in ranks:
        c = (r >= F.col("_off")) & (r < F.col("_off") + F.col("_t"))
        holds = c if holds is None else holds | c
    needed = offsets.filter(holds).select(
        *[F.col(k).alias(f"_o_{k}") for k in keys], F.col("_piece").alias("_o_piece"), "_off", "n",
        *(["sum"] if with_sum else []))
    on = cut["_piece"] == needed["_o_piece"]
    for k in keys:
        on = on & cut[k].eqNullSafe(needed[f"_o_{k}"])
    in_piece = Window.partitionBy("_piece", *keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    local = (
        cut.join(needed, on)
        .drop(*[f"_o_{k}" for k in keys], "_o_piece")
        .withColumn("_upto", F.sum("_c").over(in_piece))
    )

    before = F.col("_off") + F.col("_upto") - F.col("_c")
    after = before + F.col("_c")

    def covers(rank: Column) -> Column:
        return (rank >= before) & (rank < after)

    picks = []
    for i, p in enumerate(probs.values()):
        h = (n - F.lit(1)) * F.lit(float(p))
        picks.append(F.max(F.when(covers(F.floor(h)), F.col("_v"))).alias(f"_lo{i}"))
        picks.append(F.max(F.when(covers(F.ceil(h)), F.col("_v"))).alias(f"_hi{i}"))
    if with_sum:
        picks.append(F.max("sum").alias("sum"))
    grouped = local.groupBy(*keys).agg(F.max(n).alias("n"), *picks)

    out = []
    for i, (name, p) in enumerate(probs.items()):
        h = (F.col("n") - F.lit(1)) * F.lit(float(p))
        lo, hi = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        out.append((lo + (h - F.floor(h)) * (hi - lo)).alias(name))
    return grouped.select(*keys, "n", *out, *(["sum"] if with_sum else []))
