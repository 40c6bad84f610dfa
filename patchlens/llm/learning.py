"""What the text classifiers share: bounded labelled samples, and what to say without labels to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patchlens.llm.texts import staged

#: Ids are dealt into this many slots to take a share of them.
SLOTS = 1 << 20


def slot(id: str, seed: int) -> Column:
    """A row's slot, from 0 to ``SLOTS`` - 1; another seed deals the ids anew."""
    return F.pmod(F.xxhash64(F.col(id), F.lit(seed)), F.lit(SLOTS))


def labelled_texts(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Write and return ``id``, ``text`` and ``label`` of about ``limit`` labelled documents, or of all if there are fewer.

    ``docs`` has ``id`` and ``text``, ``labels`` has ``id`` and ``label``. Only
    ids with one label, 0 or 1, count. The sample is drawn by id from the
    labels, so what is broadcast has a bounded size and no text is shuffled.
    """
    known = labels.where(F.col("id").isNotNull() & F.col("label").isin(0, 1)).groupBy("id") \
        .agg(F.min("label").cast("double").alias("label"), F.max("label").alias("other")).where("label = other").drop("other")
    share = min(1.0, limit / max(1, known.count()))
    sample = known.where(slot("id", 0) < int(SLOTS * share))
    return staged(docs.select("id", "text").where("text is not null").join(F.broadcast(sample), "id"), "labelled")


def prior(labelled: DataFrame) -> tuple[bool, float]:
    """Whether both labels occur in column ``label``, and the smoothed share of label 1."""
    n, ones = labelled.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    return 0 < ones < n, (ones + 1) / (n + 2)
