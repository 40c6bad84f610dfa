"""License phrases and notices in documents, found by diagonal voting.

Every pair of neighbouring words is hashed and joined to the positions at which
templates hold the same pair. A hit at document word p and template word t votes
for the diagonal p - t, where the template would begin. Hits on neighbouring
diagonals belong to one place whose text has words added or left out. A place
counts when its span is not much longer than the template and the hits cover
enough of it; a phrase needs every pair on a single diagonal.

All of it is built-in expressions. Only word positions with a hit are shuffled.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


class Template(NamedTuple):
    """Words to look for (two at least); ``slack`` is how far hits may shift, 0 for an exact phrase."""

    label: str
    words: str
    slack: int = 0


PHRASES = [Template("cc-by", "cc by"), Template("gpl", "general public license"), Template("reserved", "all rights reserved")]
#: Opening sentences of well-known notices, and short names that need no more than themselves.
NOTICES = [
    Template("agpl", "gnu affero general public license"),
    Template("lgpl", "gnu lesser general public license"),
    Template("cc-by-nc", "cc by nc"),
    Template("cc-by-nd", "cc by nd"),
    Template("cc-by-sa", "cc by sa"),
    Template("creative-commons", "licensed under a creative commons", 2),
    Template("public-domain", "released into the public domain"),
    Template("apache", "licensed under the apache license version 2 0", 3),
    Template("mpl", "this source code form is subject to the terms of the mozilla public license", 3),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", 3),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", 3),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", 3),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license", 3),
]
#: Share of a notice's word pairs that a place must have.
COVERAGE = 0.7
#: What separates words: ASCII other than letters and digits.
GAPS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """A text's words in order; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAPS), "")


def word_pairs(rows: DataFrame, *kept: str) -> DataFrame:
    """Columns ``kept``, and each position ``at`` of column ``words`` with the hash ``pair`` of its word and the next, in lower case."""
    pair = F.transform("words", lambda word, i: F.xxhash64(F.lower(word), F.lower(F.get("words", i + 1))))
    return rows.select(*kept, F.posexplode(pair).alias("at", "pair"))


def template_pairs(spark: SparkSession, templates: list[Template], exact: int) -> DataFrame:
    """One row per word pair of each template; the first ``exact`` templates are the base phrases."""
    rows = [(i, i < exact, t.label, t.words, t.slack) for i, t in enumerate(templates)]
    table = spark.createDataFrame(rows, "template int, base boolean, label string, words string, slack int")
    table = table.withColumn("words", words(F.col("words"))).withColumn("pairs", F.size("words") - 1)
    return word_pairs(table, "template", "base", "label", "slack", "pairs").where("at < pairs")


def license_places(docs: DataFrame, phrases: list[Template] = PHRASES, notices: list[Template] = NOTICES, coverage: float = COVERAGE) -> DataFrame:
    """Each place of a template in the rows of ``id`` and ``text``.

    Returns ``id``, ``digest`` (a hash of the text, which tells rows that share
    an id apart), ``base``, ``label``, ``first`` and ``last`` word, and
    ``covered``, the share of the template found. Equal rows give their places
    once.
    """
    pairs = F.broadcast(template_pairs(docs.sparkSession, [*phrases, *notices], len(phrases)))
    rolling = word_pairs(docs.select("id", F.xxhash64("text").alias("digest"), words(F.col("text")).alias("words")), "id", "digest") \
        .withColumnRenamed("at", "word")
    hits = rolling.join(pairs, "pair").withColumn("diagonal", F.col("word") - F.col("at")).drop("pair").distinct()
    template = ["id", "digest", "template"]
    along = Window.partitionBy(*template).orderBy("diagonal", "word")
    shift = F.col("diagonal") - F.lag("diagonal").over(along)
    placed = hits.withColumn("starts", F.coalesce((shift > F.col("slack")).cast("int"), F.lit(1))) \
        .withColumn("place", F.sum("starts").over(along.rowsBetween(Window.unboundedPreceding, 0)))
    spans = placed.groupBy(*template, "place").agg(
        F.first("base").alias("base"), F.first("label").alias("label"), F.first("pairs").alias("pairs"), F.first("slack").alias("slack"),
        F.min("word").alias("first"), (F.max("word") + 1).alias("last"), F.countDistinct("at").alias("found"))
    needed = F.when(F.col("slack") == 0, F.col("pairs")).otherwise(F.ceil(F.col("pairs") * coverage))
    whole = (F.col("found") >= needed) & (F.col("last") - F.col("first") <= F.col("pairs") + 2 * F.col("slack"))
    return spans.where(whole).select("id", "digest", "base", "label", "first", "last", (F.col("found") / F.col("pairs")).alias("covered"))


def scan_licenses(docs: DataFrame, id: str = "doc_id", text: str = "text", **templates) -> DataFrame:
    """One row per input row, with what ``license_places`` finds in it.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell of the
    phrases alone (their number, smallest and largest start, labels), ``labels``
    of phrases and notices, ``places`` lists them all, and ``score`` is the
    largest covered share. A null or blank text has no words and no places: zero
    counts, null starts, empty label strings, score 0. Null ids and repeated
    rows are kept; other columns are not read.
    """
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    starts = lambda pick: pick(F.when(F.col("base"), F.col("first"))).cast("long")
    names = lambda labels: F.array_join(F.array_sort(labels), ",")
    found = license_places(rows, **templates).groupBy("id", "digest").agg(
        F.count_if("base").alias("n_base"), starts(F.min).alias("first_word"), starts(F.max).alias("last_word"),
        names(F.collect_set(F.when(F.col("base"), F.col("label")))).alias("base_labels"), names(F.collect_set("label")).alias("labels"),
        F.max("covered").alias("score"), F.array_sort(F.collect_list(F.struct("first", "last", "label"))).alias("places"))
    counted = rows.select("id", F.xxhash64("text").alias("digest"), F.size(words(F.col("text"))).cast("long").alias("n_words"))
    joined = counted.join(found.withColumnsRenamed({"id": "found_id", "digest": "found_digest"}),
                          F.col("id").eqNullSafe(F.col("found_id")) & (F.col("digest") == F.col("found_digest")), "left")
    none = {"n_base": F.lit(0).cast("long"), "base_labels": F.lit(""), "labels": F.lit(""), "score": F.lit(0.0)}
    filled = joined.withColumns({name: F.coalesce(name, value) for name, value in none.items()})
    return filled.select(F.col("id").alias(id), "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "places")
