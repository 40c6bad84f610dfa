"""Long strings that stand in more than one place, cut from all of them.

A suffix array of every byte would be many times the text. Hashes of a few
suffixes take its place, and equal ones meet by joins, not by their order: of
the suffixes that begin inside any ``length``-byte window, the one whose first
``KEY`` bytes hash lowest is indexed. Equal windows pick the same suffix at the
same offset, so a repeated window always shows as a repeated suffix.

Documents arrive in batches. Each batch gets its own table of hashes, is joined
with the levels that stand, and levels of equal size merge, so a suffix is
rewritten only a logarithmic number of times.

A suffix stands for a run of windows. Runs that repeat as a whole are settled by
their hash. Runs that repeat in part, where a copied passage begins or ends, are
divided into blocks of windows: all windows of a block repeat if the string that
covers them does, and none does if the string that they share stands only once.
Only the blocks in between are compared window by window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchlens.llm.texts import byte_texts, staged

#: Bytes that name a suffix, and windows that are worked on at a time.
KEY, SLICE = 32, 1 << 21
#: Rows that a task hands over at a time, about.
ROWS = 1 << 17
#: Windows in the blocks that a partly repeated run is divided into, from coarse to single ones.
STEPS = (16, 1)
ODD, LOW = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xFFFFFFFF)
RUN = "key long, run long, low int, high int"


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A hash of two neighbouring or overlapping strings from theirs."""
    both = left + (right ^ (right >> np.uint64(29))) * ODD
    both ^= both >> np.uint64(32)
    return both * ODD


def window_hashes(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of the ``KEY`` bytes and of the ``length`` bytes (64 at least) from each position that has them."""
    hashes = np.ndarray((len(text) - 7,), "<u8", text, 0, (1,)) * ODD
    hashes ^= hashes >> np.uint64(32)
    size, keys = 8, None
    while size < length:
        step = min(size, length - size)
        hashes = joined(hashes[: len(hashes) - step], hashes[step:])
        size += step
        keys = hashes if size == KEY else keys
    return keys, hashes


def picked(text: bytes, length: int) -> Iterator[tuple]:
    """For each slice of a text: its start, the hashes of all keys and windows, and for each run the picked suffix and the first and last window."""
    for begin in range(0, len(text) - length + 1, SLICE):
        keys, windows = window_hashes(text[begin : begin + SLICE + length - 1], length)
        least = (keys & ~LOW) | np.arange(len(keys), dtype=np.uint64)
        span, reach = 1, length - KEY + 1
        while span < reach:
            step = min(span, reach - span)
            least = np.minimum(least[: len(least) - step], least[step:])
            span += step
        suffix = (least & LOW).astype(np.int64)
        low = np.flatnonzero(np.diff(suffix, prepend=-1))
        high = np.append(low[1:], len(suffix)) - 1
        yield begin, keys, windows, suffix[low], low, high


def runs(text: bytes, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """The fields of ``RUN`` for the sparse suffixes of a text."""
    for begin, keys, windows, at, low, high in picked(text, length):
        whole = np.add.reduceat((windows ^ (windows >> np.uint64(31))) * ODD, low) + joined((at - low).astype(np.uint64), (high - low).astype(np.uint64))
        yield keys[at].view(np.int64), whole.view(np.int64), low + begin, high + begin


def blocks(text: bytes, length: int, step: int, wanted: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """The fields of ``RUN`` for blocks of ``step`` windows of the runs whose first and last windows are the sorted rows of ``wanted``.

    Blocks are counted from the run's suffix, so equal windows lie in blocks of
    equal place. The key is the hash of the string that all windows of a whole
    block share, also where the run holds only part of the block.
    """
    for begin, _, windows, suffix, first, _ in picked(text, length):
        low, high = within(wanted, begin)
        if not len(low):
            continue
        at = suffix[np.searchsorted(first, low, "right") - 1]
        start = (low - at) // step
        run, place = spread((high - at) // step - start + 1)
        at, place = at[run], place + start[run]
        low, high = np.maximum(low[run], at + place * step), np.minimum(high[run], at + place * step + step - 1)
        shared = window_hashes(text[begin : begin + SLICE + length - 1], length - step + 1)[1]
        key = joined(shared[at + place * step + step - 1], place.astype(np.uint64))
        cover = joined(joined(windows[low], windows[high]), joined((low - at).astype(np.uint64), (high - at).astype(np.uint64)))
        yield key.view(np.int64), cover.view(np.int64), low + begin, high + begin


def single_windows(text: bytes, length: int, wanted: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """The fields of ``RUN`` for each window of the blocks whose first and last windows are the sorted rows of ``wanted``; key and run are its ``KEY`` bytes and itself."""
    for begin in range(0, len(text) - length + 1, SLICE):
        low, high = within(wanted, begin)
        if len(low):
            keys, windows = window_hashes(text[begin : begin + SLICE + length - 1], length)
            block, place = spread(high - low + 1)
            at = low[block] + place
            yield keys[at].view(np.int64), windows[at].view(np.int64), at + begin, at + begin


def within(wanted: np.ndarray, begin: int) -> np.ndarray:
    """First and last windows, counted from ``begin``, of the stretches in the slice that starts there."""
    return wanted[(wanted[:, 0] >= begin) & (wanted[:, 0] < begin + SLICE)].T - begin


def spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For as many rows as ``counts`` adds up to: which count each belongs to, and its place from 0 there."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)


def located(docs: DataFrame, find: Callable[[bytes, dict | None], Iterator[tuple[np.ndarray, ...]]]) -> DataFrame:
    """``id``, ``digest`` and the fields of ``RUN`` for all that ``find`` yields for a text and its column ``partial``, if there is one."""

    def together(batch: pa.RecordBatch, owners: list[np.ndarray], fields: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        own = batch.select(["id", "digest"]).take(pa.array(np.concatenate(owners)))
        key, run, low, high = map(np.concatenate, zip(*fields))
        return pa.RecordBatch.from_arrays([*own.columns, pa.array(key), pa.array(run), pa.array(low.astype(np.int32)), pa.array(high.astype(np.int32))],
                                          ["id", "digest", "key", "run", "low", "high"])

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, fields, held = [], [], 0
            for i, text in enumerate(byte_texts(batch["text"])):
                for part in find(text, batch["partial"][i].as_py() if "partial" in batch.schema.names else None):
                    owners.append(np.full(len(part[0]), i))
                    fields.append(part)
                    held += len(part[0])
                    if held >= ROWS:
                        yield together(batch, owners, fields)
                        owners, fields, held = [], [], 0
            if held:
                yield together(batch, owners, fields)

    return docs.mapInArrow(found, f"id {docs.schema['id'].dataType.simpleString()}, digest long, {RUN}")


def sparse_suffixes(docs: DataFrame, length: int) -> DataFrame:
    """One row per run of windows."""
    return located(docs, lambda text, _: runs(text, length))


def divided(docs: DataFrame, length: int, step: int) -> DataFrame:
    """One row per block of ``step`` windows, or per window if that is 1, in the stretches that the column ``partial`` lists."""

    def find(text: bytes, partial: list[dict]) -> Iterator[tuple[np.ndarray, ...]]:
        wanted = np.array(sorted((one["low"], one["high"]) for one in partial), np.int64)
        return single_windows(text, length, wanted) if step == 1 else blocks(text, length, step, wanted)

    return located(docs, find)


def verdicts(counts: DataFrame) -> DataFrame:
    """For a table of ``key``, ``run`` and number ``n``, the runs of repeated keys: ``whole`` if the run itself repeats, ``mixed`` if a run of its key does not."""
    keys = counts.groupBy("key").agg(F.sum("n").alias("total"), (F.min("n") == 1).alias("mixed")).where("total > 1").drop("total")
    return staged(counts.join(keys, "key").select("key", "run", (F.col("n") > 1).alias("whole"), "mixed"), "runs")


class SuffixIndex:
    """Tables of hashed suffixes whose sizes double from level to level."""

    def __init__(self):
        self.levels: dict[int, DataFrame] = {}
        self.repeated: list[DataFrame] = []

    def add(self, suffixes: DataFrame) -> None:
        """Index a batch and note the keys that it repeats, within itself or from an earlier batch."""
        new, rank = staged(self.sorted(suffixes.select("key", "run", F.lit(1).alias("n"))), "level"), 0
        self.repeated.append(staged(new.groupBy("key").agg(F.sum("n").alias("n")).where("n > 1").select("key"), "repeated"))
        for level in self.levels.values():
            self.repeated.append(staged(new.join(level, "key", "left_semi").select("key").distinct(), "repeated"))
        while rank in self.levels:
            new, rank = staged(self.sorted(new.union(self.levels.pop(rank))), "level"), rank + 1
        self.levels[rank] = new

    @staticmethod
    def sorted(entries: DataFrame) -> DataFrame:
        return entries.groupBy("key", "run").agg(F.sum("n").alias("n")).sortWithinPartitions("key")

    def runs(self) -> DataFrame:
        """The verdicts on all runs of repeated keys."""
        keys, levels = reduce(DataFrame.union, self.repeated).distinct(), [*self.levels.values()]
        entries = levels[0] if len(levels) == 1 else self.sorted(reduce(DataFrame.union, levels))
        return verdicts(staged(entries.join(keys, "key", "left_semi"), "entries"))


def same_row(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    found = found.withColumnsRenamed({"id": "found_id", "digest": "found_digest"})
    return docs.join(found, F.col("id").eqNullSafe(F.col("found_id")) & (F.col("digest") == F.col("found_digest")), how).drop("found_id", "found_digest")


def cut(text: bytes, starts: list[dict], length: int) -> tuple[bytes, int]:
    """The text without the windows that start from ``low`` to ``high``, and how many stretches went."""
    edges = np.zeros(len(text) + 1, np.int64)
    for run in starts:
        edges[run["low"]] += 1
        edges[run["high"] + length] -= 1
    gone = np.cumsum(edges[:-1]) > 0
    return np.frombuffer(text, np.uint8)[~gone].tobytes(), int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))


def drop_repeated_strings(docs: DataFrame, id: str = "doc_id", text: str = "text", length: int = 200, batches: int = 2) -> DataFrame:
    """One row per input row: id, ``n_bytes``, ``n_removed``, ``n_spans``, the ``kept`` bytes and their ``kept_sha256``.

    Every byte goes that lies in a string of ``length`` bytes (64 at least) which
    also starts elsewhere, in the same row or another. A null text counts as
    empty, and texts shorter than ``length`` stay whole. Repeated rows repeat
    each other; null ids are kept. Other columns are not read.
    """
    rows = docs.select(F.col(id).alias("id"), F.xxhash64(text).alias("digest"), F.col(text).alias("text"))
    suffixes = staged(sparse_suffixes(rows, length), "suffixes")
    index = SuffixIndex()
    for batch in range(batches):
        index.add(suffixes.where(F.pmod("digest", F.lit(batches)) == batch))
    marked = staged(suffixes.join(index.runs(), ["key", "run"]), "marked")
    starts = marked.where("whole")
    for step in STEPS:
        # Of a run that repeats as a whole, one place is enough to compare its windows with partial runs of its key.
        chosen = marked.where("whole and mixed").groupBy("key", "run").agg(F.min(F.struct("digest", "low", "high", "id")).alias("one")).select("one.*")
        partial = marked.where("not whole").select("digest", "low", "high", "id").union(chosen) \
            .groupBy("id", "digest").agg(F.collect_set(F.struct("low", "high")).alias("partial"))
        parts = staged(divided(same_row(rows, partial, "inner").select("id", "digest", "text", "partial"), length, step), "parts")
        counts = parts.groupBy("key", "run").agg(F.count("*").alias("n"))
        marked = staged(parts.join(verdicts(counts), ["key", "run"]), "marked")
        starts = starts.union(marked.where("whole"))
    found = starts.groupBy("id", "digest").agg(F.collect_set(F.struct("low", "high")).alias("starts"))

    @F.arrow_udf("n_bytes long, n_spans long, kept binary")
    def kept(texts: pa.Array, starts: pa.Array) -> pa.Array:
        values = list(byte_texts(texts))
        rest = [cut(value, own.as_py(), length) if own.is_valid else (value, 0) for value, own in zip(values, starts)]
        return pa.StructArray.from_arrays([pa.array([len(value) for value in values], pa.int64()), pa.array([spans for _, spans in rest], pa.int64()),
                                           pa.array([value for value, _ in rest], pa.binary())], ["n_bytes", "n_spans", "kept"])

    whole = same_row(rows, found, "left").select(F.col("id").alias(id), kept(F.col("text"), F.col("starts")).alias("own")).select(id, "own.*")
    return whole.select(id, "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "n_spans", "kept", F.sha2("kept", 256).alias("kept_sha256"))
