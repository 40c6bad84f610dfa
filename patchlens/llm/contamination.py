"""Benchmark passages inside documents.

Every run of ``size`` consecutive words of a benchmark item is a window; a
shorter item is one window of its own. A document word inside any occurrence of
a window is hit.

The windows travel to the scan tasks as a hash set, so documents are never
shuffled. A set has at most ``limit`` windows; a larger benchmark is dealt into
several sets, and the rows pass each of them in turn and carry their hits along.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patchlens.llm.texts import WORD, byte_texts, staged, word_lists

#: Most windows that one broadcast holds, about 200 bytes each in a task.
LIMIT = 500_000
HITS = "n_words long, spans array<struct<first: int, last: int>>, items array<string>"


class Windows:
    """A set of word windows with the items that hold them; words are numbered to compare runs as bytes."""

    def __init__(self, rows: list[tuple[str, bytes]]):
        self.codes: dict[bytes, int] = {}
        self.items: dict[int, dict[bytes, list[str]]] = defaultdict(dict)
        for item, window in rows:
            words = window.split(b" ")
            key = np.array([self.codes.setdefault(word, len(self.codes) + 1) for word in words], np.int32).tobytes()
            self.items[len(words)].setdefault(key, []).append(item)

    def find(self, text: bytes) -> tuple[int, np.ndarray, set[str]]:
        """Number of words, which of them are hit, and the items found."""
        codes = np.concatenate([np.array([self.codes.get(word, 0) for word in words], np.int32) for words in word_lists(text)])
        hit, found = np.zeros(len(codes) + 1, np.int32), set()
        # Only where enough known words follow one another can a window begin.
        stops = np.append(np.flatnonzero(codes == 0), len(codes))
        known = stops[np.searchsorted(stops, np.arange(len(codes)))] - np.arange(len(codes))
        for size, windows in self.items.items():
            for at in np.flatnonzero(known >= size).tolist():
                if items := windows.get(codes[at : at + size].tobytes()):
                    hit[at] += 1
                    hit[at + size] -= 1
                    found.update(items)
        return len(codes), np.cumsum(hit[:-1]) > 0, found


def item_windows(benchmark: DataFrame, id: str, text: str, size: int) -> DataFrame:
    """Distinct ``item`` and ``window`` (words joined by spaces, as bytes) of all items that have words."""

    @F.arrow_udf("array<binary>")
    def windows(texts: pa.Array) -> pa.Array:
        found = []
        for value in byte_texts(texts):
            words = [word for part in word_lists(value) for word in part]
            found.append([b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else [])
        return pa.array(found, pa.list_(pa.binary()))

    return benchmark.select(F.coalesce(F.col(id).cast("string"), F.lit("")).alias("item"), F.explode(windows(F.col(text))).alias("window")).distinct()


def finder(windows: Windows, spark) -> Column:
    """Column function from a text and the hits of earlier sets to the hits so far."""
    shared = spark.sparkContext.broadcast(windows)

    @F.arrow_udf(HITS)
    def hits(texts: pa.Array, before: pa.Array) -> pa.Array:
        rows = []
        for text, old in zip(byte_texts(texts), before):
            count, hit, found = shared.value.find(text)
            if old.is_valid:
                for span in old.as_py()["spans"]:
                    hit[span["first"] : span["last"] + 1] = True
                found.update(old.as_py()["items"])
            edges = np.flatnonzero(np.diff(hit, prepend=False, append=False)).tolist()
            spans = [{"first": i, "last": j - 1} for i, j in zip(edges[::2], edges[1::2])]
            rows.append({"n_words": count, "spans": spans, "items": sorted(found)})
        span = pa.struct([("first", pa.int32()), ("last", pa.int32())])
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("spans", pa.list_(span)), ("items", pa.list_(pa.string()))]))

    return hits


def with_hits(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
              size: int = 13, limit: int = LIMIT, hits: str = "hits") -> DataFrame:
    """Add a struct column ``hits`` to every row; a column of that name is replaced.

    Its fields are ``n_words``, ``spans`` (first and last word of each maximal
    hit run, words from 0) and ``items`` (ids of the items with occurring
    windows, as strings in order). A null or blank text has no words and no
    hits, an empty benchmark hits nothing, repeated items count once, and an
    item with a null id is called by the empty string.
    """
    windows = staged(item_windows(benchmark, item_id, item_text, size), "windows")
    parts = max(1, math.ceil(windows.count() / limit))
    docs = docs.withColumn(hits, F.lit(None).cast(f"struct<{HITS}>"))
    for part in range(parts):
        if part:
            docs = staged(docs, "scanned")
        own = windows.where(F.pmod(F.xxhash64("window"), F.lit(parts)) == part)
        found = Windows([(row.item, bytes(row.window)) for row in own.collect()])
        docs = docs.withColumn(hits, finder(found, docs.sparkSession)(F.col(text), F.col(hits)))
    return docs


def n_hit(hits: str = "hits") -> Column:
    """How many words are hit."""
    return F.aggregate(F.col(hits)["spans"], F.lit(0).cast("long"), lambda n, span: n + span["last"] - span["first"] + 1)


def contaminated(hits: str = "hits", share: int = 20) -> Column:
    """Whether at least one word in ``share`` is hit."""
    return (n_hit(hits) > 0) & (share * n_hit(hits) >= F.col(hits)["n_words"])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", size: int = 13, share: int = 20) -> DataFrame:
    """Keep the rows that are not contaminated, unchanged in all their columns."""
    own = docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row"), F.col(text).alias("text"))
    return with_hits(own, benchmark, size=size).where(~contaminated(share=share)).select("row.*")


def cut(text: bytes, spans: list[dict]) -> bytes:
    """The text without its hit word runs; what stands between other words stays."""
    kept, at, runs = [], 0, iter(spans)
    run = next(runs, None)
    for i, word in enumerate(WORD.finditer(text.lower())):
        if run is None:
            break
        if i == run["first"]:
            kept.append(text[at : word.start()])
        if i == run["last"]:
            at, run = word.end(), next(runs, None)
    return b"".join([*kept, text[at:]])


def without_spans(text: Column, spans: Column) -> Column:
    """Each text without its hit word runs (``hits.spans``); null stays null."""

    @F.arrow_udf("string")
    def kept(texts: pa.Array, runs: pa.Array) -> pa.Array:
        rows = zip(texts.cast(pa.large_binary()).to_pylist(), runs.to_pylist())
        return pa.array([value and cut(value, found or []) for value, found in rows], pa.binary()).cast(pa.string())

    return kept(text, spans)
