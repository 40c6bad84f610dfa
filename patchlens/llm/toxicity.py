"""Toxicity scores: gradient-boosted trees over dense text features, calibrated by isotonic regression.

The features are rates of a text, whatever its length: insults from a lexicon,
insults near second-person words, insults written with digits, symbols or
spaces in place of letters, capitals, exclamation marks, other punctuation, and
words with symbols inside. A general lexicon of known insults is joined by one
learned from labelled texts, which covers words and stems that no list has.
"""

from __future__ import annotations

import re
from math import log1p
from zlib import crc32

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patchlens.llm.learning import SLOTS, labelled_texts, prior, slot
from patchlens.llm.texts import byte_texts, staged, word_lists

#: Insults in English, German, French and Spanish.
LEXICON = frozenset("""
asshole bastard bitch clown coward creep crap cretin cunt disgusting dumb dumbass fool freak fuck fucking garbage idiot idiotic idiots
imbecile jerk loser losers lowlife moron morons moronic pathetic pig prick psycho retard scum scumbag shit slut stupid trash ugly vermin
whore worthless wretch
abschaum arschloch depp dreck drecksau dummkopf hurensohn idioten miststück scheiße schlampe schwachkopf trottel versager wertlos widerlich
abruti connard connasse crétin débile imbécile merde minable ordure pourriture salaud salope stupide
basura cabrón estúpido estúpida gilipollas idiota imbécil inútil mierda patético perdedor puta
""".encode().split())
SECOND_PERSON = frozenset("you your yours yourself youre u ur du dich dir dein deine ihr euch tu toi ton ta tes vous votre vos tú te ti tus usted vosotros".encode().split())
#: Words between an insult and a second-person word that still count as near.
NEAR = 5
CAPITALS, LETTERS = bytes(range(65, 91)), bytes([*range(65, 91), *range(97, 123)])
PUNCTUATION = bytes(i for i in range(33, 127) if not chr(i).isalnum() and i != 33)
DISGUISED = re.compile(rb"(?<![a-z])[a-z]+[0-9@$!*#%]+[a-z][a-z0-9@$!*#%]*")
SPACED = re.compile(rb"(?<![a-z])(?:[a-z][ ._*-]){3,}[a-z](?![a-z])")
PLAIN = bytes.maketrans(b"0134578@$!", b"oieastbasi")
#: Bytes that make up the stem of a longer word.
STEM = 5
FEATURES = ["learned_insults", "learned_count", "insults", "insult_count", "near_you", "disguised_insults", "disguised", "capitals", "exclamations", "punctuation", "length"]


def features(text: bytes, learned: frozenset[bytes]) -> list[float]:
    """The rates named in ``FEATURES``; all zero for an empty text."""
    lower = text.lower()
    n = known = insults = near = 0
    for words in word_lists(lower):
        n += len(words)
        found = [i for i, word in enumerate(words) if word in LEXICON or word in learned or word[:STEM] in learned]
        if found:
            insults += len(found)
            known += sum(words[i] not in LEXICON for i in found)
            near += sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR) : i + NEAR + 1]) for i in found)
    odd = DISGUISED.findall(lower)
    hidden = sum(word.translate(PLAIN) in LEXICON for word in odd)
    hidden += sum(run[::2] in LEXICON for run in SPACED.findall(lower))
    size, letters, words = max(1, len(text)), max(1, len(text) - len(text.translate(None, LETTERS))), max(1, n)
    rate = lambda chars, of: (len(text) - len(text.translate(None, chars))) / of
    return [known / words, log1p(known), insults / words, log1p(insults), near / words, hidden / words, len(odd) / words,
            rate(CAPITALS, letters), rate(b"!", size), rate(PUNCTUATION, size), log1p(n)]


def feature_column(text: Column, learned: frozenset[bytes], spark: SparkSession) -> Column:
    """The features of a text column."""
    shared = spark.sparkContext.broadcast(learned)

    @F.arrow_udf("array<double>")
    def rates(texts: pa.Array) -> pa.Array:
        return pa.array([features(value, shared.value) for value in byte_texts(texts)], pa.list_(pa.float64()))

    return rates(text)


def learn_lexicon(rows: DataFrame, contexts: int = 4, purity: float = 0.95) -> frozenset[bytes]:
    """Words and stems that mark label 1 in rows of ``text`` and ``label``.

    A term counts once for each word that it follows, so copies of one text
    count as one. It is taken if it has at least ``contexts`` such words under
    label 1 and they make up ``purity`` of all, both labels weighted alike. Of
    the rows with label 0, about twice as many as there are of label 1 are read.
    """

    @F.arrow_udf("array<struct<term: binary, after: long>>")
    def terms(texts: pa.Array) -> pa.Array:
        found = []
        for text in byte_texts(texts):
            before, own = b"", set()
            for words in word_lists(text):
                for word in words:
                    after = crc32(before)
                    own.add((word, after))
                    if len(word) > STEM:
                        own.add((word[:STEM], after))
                    before = word
            found.append([{"term": term, "after": after} for term, after in own])
        return pa.array(found, pa.list_(pa.struct([("term", pa.binary()), ("after", pa.int64())])))

    marked, clean = rows.where("label = 1"), rows.where("label = 0")
    n_marked, n_clean = marked.count(), clean.count()
    fewer = clean.where(slot("id", 4) < int(SLOTS * min(1.0, 2 * n_marked / max(1, n_clean))))
    seen = marked.union(fewer).select("label", F.explode(terms(F.col("text"))).alias("seen")).select("label", "seen.*").distinct()
    weight = n_marked / max(1, fewer.count())
    counts = seen.groupBy("term").agg(F.sum("label").alias("ones"), F.sum(1 - F.col("label")).alias("zeros"))
    taken = counts.where((F.col("ones") >= contexts) & (F.col("ones") >= purity * (F.col("ones") + weight * F.col("zeros"))))
    return frozenset(bytes(row.term) for row in taken.select("term").collect())


class ToxicityModel:
    """A learned lexicon, trees and the calibration of their margins, or one score for all when there was nothing to learn from."""

    def __init__(self, share: float, learned: frozenset[bytes] = frozenset(), trees: GBTClassificationModel | None = None,
                 calibration: IsotonicRegressionModel | None = None):
        self.share, self.learned, self.trees, self.calibration = share, learned, trees, calibration

    def margins(self, rows: DataFrame) -> DataFrame:
        """Replace the column ``text`` by the trees' ``margin``."""
        vector = array_to_vector(feature_column(F.col("text"), self.learned, rows.sparkSession))
        raw = self.trees.transform(rows.withColumn("vector", vector).drop("text"))
        return raw.withColumn("margin", vector_to_array("rawPrediction")[1]).drop("vector", "rawPrediction", "probability", "prediction")

    def score(self, rows: DataFrame) -> DataFrame:
        """For rows with a column ``text`` and columns of other names than this class uses: ``score``, from 0 to 1, in place of the text."""
        if not self.trees:
            return rows.withColumn("score", F.lit(self.share)).drop("text")
        scored = self.calibration.transform(self.margins(rows))
        return scored.withColumn("score", F.least(F.greatest("calibrated", F.lit(0.0)), F.lit(1.0))).drop("margin", "calibrated")


def fit_toxicity(docs: DataFrame, labels: DataFrame, limit: int = 30_000, trees: int = 20, depth: int = 3) -> ToxicityModel:
    """Learn from documents (``id``, ``text``) and labels (``id``, ``label``).

    About ``limit`` documents, chosen by id, are used at most: half teach the
    lexicon (of those with label 0, at most about twice as many as with label 1), a third grows the trees, the rest calibrates their margins. Without
    both labels every text gets the smoothed share of label 1 as its score.
    """
    rows = labelled_texts(docs, labels, limit)
    part = slot("id", 1) * 6 / SLOTS
    words, grow, steps = rows.where(part < 3), rows.where((part >= 3) & (part < 5)), rows.where(part >= 5)
    both, share = prior(grow)
    if not both:
        return ToxicityModel(prior(rows)[1])
    model = ToxicityModel(share, learn_lexicon(words))
    vector = array_to_vector(feature_column(F.col("text"), model.learned, rows.sparkSession))
    model.trees = GBTClassifier(featuresCol="vector", maxIter=trees, maxDepth=depth, stepSize=0.3, seed=7) \
        .fit(staged(grow.select("label", vector.alias("vector")), "vectors"))
    isotonic = IsotonicRegression(featuresCol="margin", labelCol="label", predictionCol="calibrated")
    model.calibration = isotonic.fit(model.margins(steps if prior(steps)[0] else grow).select("label", "margin"))
    return model
