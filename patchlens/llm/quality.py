"""Quality scores from compression: does a text pack better beside good text or beside bad text?

Two zstandard dictionaries hold labelled text, one of label 1 and one of label
0. A text is compressed with each in blocks of equal size, so a long text
depends on the dictionaries as much as a short one. The difference of the two
compressed sizes per byte, calibrated on labelled rows outside the
dictionaries, is the score.
"""

from __future__ import annotations

import pyarrow as pa
import zstandard
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patchlens.llm.learning import SLOTS, labelled_texts, prior, slot
from patchlens.llm.texts import byte_texts, staged

BLOCK = 1024
LEVEL = 3


def size_differences(good: bytes, bad: bytes, spark: SparkSession) -> Column:
    """Column function from a text to how many bytes, per byte of text, the good dictionary saves over the bad one."""
    shared = spark.sparkContext.broadcast((good, bad))

    @F.arrow_udf("double")
    def difference(texts: pa.Array) -> pa.Array:
        packers = [zstandard.ZstdCompressor(level=LEVEL, write_content_size=False, write_dict_id=False, dict_data=zstandard.ZstdCompressionDict(words))
                   for words in shared.value]
        found = []
        for text in byte_texts(texts):
            blocks = [text[i : i + BLOCK] for i in range(0, len(text), BLOCK)]
            to_good, to_bad = (sum(len(packer.compress(block)) for block in blocks) for packer in packers)
            found.append((to_bad - to_good) / max(1, len(text)))
        return pa.array(found, pa.float64())

    return difference


def dictionary(rows: DataFrame, size: int, examples: int) -> bytes:
    """A zstandard dictionary of at most ``size`` bytes, trained on every block of at most ``examples`` whole texts.

    Rows are taken in an order drawn from their ids. Rows too few to train on
    are themselves the dictionary.
    """
    texts = rows.where(F.length("text") > 0).orderBy(F.xxhash64("id", F.lit(2)), "text").limit(examples).select(F.col("text").cast("binary"))
    taken = [bytes(row.text[i : i + BLOCK]) for row in texts.toLocalIterator() for i in range(0, len(row.text), BLOCK)]
    try:
        return zstandard.train_dictionary(size, taken).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(taken)[-size:]


class QualityModel:
    """Two dictionaries with a logistic curve, or one score for all when there was nothing to learn from."""

    def __init__(self, share: float, good: bytes = b"", bad: bytes = b"", slope: float = 0.0, offset: float = 0.0):
        self.share, self.good, self.bad, self.slope, self.offset = share, good, bad, slope, offset

    def score(self, text: Column, spark: SparkSession) -> Column:
        """The score of a text column, from 0 to 1."""
        if not self.good:
            return F.lit(self.share)
        difference = size_differences(self.good, self.bad, spark)(text)
        return 1 / (1 + F.exp(-(self.slope * difference + self.offset)))


def fit_quality(docs: DataFrame, labels: DataFrame, limit: int = 20_000, size: int = 1 << 16, examples: int = 2000) -> QualityModel:
    """Learn from documents (``id``, ``text``) and labels (``id``, ``label``).

    About ``limit`` documents, chosen by id, are used at most: half are for
    the dictionaries of ``size`` bytes, each learned from up to ``examples`` whole
    texts of its label, and half fit the curve. Without both labels in
    both halves every text gets the smoothed share of label 1 as its score.
    """
    rows = labelled_texts(docs, labels, limit)
    words = slot("id", 1) < SLOTS // 2
    (first, share), (second, _) = prior(rows.where(words)), prior(rows.where(~words))
    if not (first and second):
        return QualityModel(share)
    good, bad = (dictionary(rows.where(words & (F.col("label") == label)), size, examples) for label in (1, 0))
    if not (good and bad):
        return QualityModel(share)
    curve = rows.where(~words).select("label", array_to_vector(F.array(size_differences(good, bad, rows.sparkSession)(F.col("text")))).alias("vector"))
    fitted = LogisticRegression(featuresCol="vector", labelCol="label", maxIter=50).fit(staged(curve, "differences"))
    return QualityModel(share, good, bad, float(fitted.coefficients[0]), float(fitted.intercept))
