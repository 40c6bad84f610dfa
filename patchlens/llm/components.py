"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchlens.llm.texts import staged


def components(links: DataFrame) -> DataFrame:
    """Give every linked node (``a``, ``b``: one row per link) a ``label`` that its component shares.

    Every round points each node to the neighbour, or itself, with the
    smallest hash under that round's seed, then contracts the graph: links
    inside a merged group vanish and parallel links collapse. A new seed each
    round keeps chains from shrinking by one node at a time, so the rounds grow
    with the logarithm of the graph. Nothing is gathered on the driver, and
    each round is written, so its joins read plain tables whose hot keys Spark
    can split. Returns ``node`` and ``label``; a graph without links gives no rows.
    """
    links = staged(links.where("a != b").select("a", "b").distinct(), "links")
    labels = staged(links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
                    .select("node", F.col("node").alias("label")), "labels")
    seed = 0
    while not links.isEmpty():
        rank = lambda c: F.struct(F.xxhash64(c, F.lit(seed)).alias("rank"), F.col(c).alias("to"))
        both = links.union(links.select("b", "a"))
        moves = staged(both.groupBy("a").agg(F.min(rank("b")).alias("next"))
                       .select(F.col("a").alias("from"), F.least("next", rank("a")).getField("to").alias("to")), "moves")
        labels = staged(labels.join(moves, labels["label"] == moves["from"], "left")
                        .select("node", F.coalesce("to", "label").alias("label")), "labels")
        left, right = moves.toDF("a", "to_a"), moves.toDF("b", "to_b")
        links = staged(links.join(left, "a").join(right, "b").where("to_a != to_b")
                       .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(), "links")
        seed += 1
    return labels
