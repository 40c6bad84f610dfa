"""Near-duplicate lines by an exact set-similarity join.

A line is the set of its word shingles; a shorter line is one token of its own.
Two sets with a Jaccard similarity of at least t share a token among their first
ones when both are ordered by rarity, so only those prefixes are joined. Length
and place in the prefix rule out most other pairs, the rest are verified on the
whole sets. A line goes if an earlier line, by document id and place, matches it.

Rarity comes from counts in a table of fixed size. Any order that all lines
share gives the exact result; the counts only keep common passages out of the
prefixes. Each line first meets the earliest line of each shared token, which
settles copies without pairing them with one another. Only lines still open then
meet all earlier ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patchlens.llm.texts import WORD, byte_texts, staged

#: Leading bits of a token that name the cell it is counted in, and bits that mark sets to look up.
CELL, BITS = 16, 1 << 24
SHIFT = np.uint64(64 - CELL)
ODD = np.uint64(0x9E3779B97F4A7C15)
#: Bytes of text whose tokens are worked on at a time; a longer text is taken alone.
TOGETHER = 1 << 22
#: Byte values that belong to words, and masks that keep the first 0 to 8 of eight bytes.
INSIDE = np.array([WORD.match(bytes([value])) is not None for value in range(256)])
FIRST = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
#: Words above this many bytes are hashed one by one.
LONG = 128


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * ODD
    return values ^ (values >> np.uint64(29))


def word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts, and its hash, in lower-case text that begins with a line break and ends with eight."""
    inside = INSIDE[np.frombuffer(text, np.uint8)]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    eights = np.ndarray((len(text) - 7,), "<u8", text, 0, (1,))
    hashes = mixed(mixed((eights[starts] & FIRST[np.minimum(sizes, 8)]) + sizes.astype(np.uint64)))
    at, longer = 8, np.flatnonzero((sizes > 8) & (sizes <= LONG))
    while len(longer):
        part = eights[starts[longer] + at] & FIRST[np.minimum(sizes[longer] - at, 8)]
        hashes[longer] = mixed(mixed(hashes[longer] + part))
        at += 8
        longer = longer[sizes[longer] > at]
    for i in np.flatnonzero(sizes > LONG).tolist():
        hashes[i] = xxhash.xxh3_64_intdigest(text[starts[i] : starts[i] + sizes[i]])
    return starts, hashes


def line_tokens(texts: list[bytes], size: int) -> tuple[np.ndarray, ...]:
    """For each line that has words its text, number and count of tokens; then the tokens of all lines as they stand.

    A token is a run of ``size`` words, or all words of a line that has fewer.
    """
    text = b"\n".join([b"", *texts, bytes(8).replace(b"\0", b"\n")]).lower()
    starts, hashes = word_hashes(text)
    breaks = np.flatnonzero(np.frombuffer(text, np.uint8) == 10)
    until = np.searchsorted(starts, breaks)
    lines = np.flatnonzero(np.diff(until))
    first, counts = until[lines], np.diff(until)[lines]
    runs, short = hashes, []
    for i in range(min(size, len(hashes))):
        runs = mixed(runs[:-1] + hashes[i:] if i else hashes)
        whole = first[counts == i + 1]
        short.append((whole, runs[whole]))
    tokens = np.append(runs, np.zeros(len(hashes) - len(runs), np.uint64))
    for whole, values in short:
        tokens[whole] = values
    begins = np.searchsorted(breaks, np.cumsum([0, *[len(text) + 1 for text in texts]])[:-1])
    owners = np.searchsorted(begins, lines, "right") - 1
    sizes = np.maximum(counts - size + 1, 1)
    return owners, lines - begins[owners], sizes, tokens[spread(first, sizes)]


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of all stretches of ``sizes`` from ``starts``, one after another."""
    stops = np.cumsum(sizes)
    return np.repeat(starts - (stops - sizes), sizes) + np.arange(stops[-1] if len(stops) else 0)


def ordered_sets(tokens: np.ndarray, sizes: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's distinct tokens, those of rare cells first, and how many there are.

    A token's cell gives way to the cell's rank, so tokens sort as plain numbers.
    """
    tokens = (ranks[tokens >> SHIFT] << SHIFT) | (tokens & ((np.uint64(1) << SHIFT) - np.uint64(1)))
    line = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
    bits = np.uint64(len(sizes).bit_length())
    ordered = tokens[np.argsort((line << (np.uint64(64) - bits)) | (tokens >> bits))] if len(sizes) else tokens
    same = line[1:] == line[:-1]
    if np.any(same & (ordered[1:] < ordered[:-1])):  # Tokens that differ only in the bits left out.
        ordered = tokens[np.lexsort((tokens, line))]
    tokens, line = ordered, line.astype(np.int64)
    new = np.ones(len(tokens), bool)
    new[1:] = (tokens[1:] != tokens[:-1]) | ~same
    return tokens[new], np.bincount(line[new], minlength=len(sizes))


def line_names(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One number for each line, the same for lines of the same tokens in any order."""
    return np.add.reduceat(mixed(mixed(tokens)), np.cumsum(sizes) - sizes).view(np.int64) if len(sizes) else np.zeros(0, np.int64)


def portions(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """A batch in portions of limited text."""
    texts, start, held = [], 0, 0
    for i, text in enumerate(byte_texts(batch["text"])):
        texts.append(text)
        held += len(text)
        if held >= TOGETHER or i == batch.num_rows - 1:
            yield batch.slice(start, len(texts)), texts
            texts, start, held = [], i + 1, 0
            pa.default_memory_pool().release_unused()  # Else arrow keeps most of what each portion took.


def cell_ranks(docs: DataFrame, size: int) -> np.ndarray:
    """The place of each cell when cells are ordered by how many tokens of all documents fall into them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(1 << CELL, np.int64)
        for batch in batches:
            for _, texts in portions(batch):
                cells += np.bincount((line_tokens(texts, size)[-1] >> SHIFT).astype(np.int64), minlength=1 << CELL)
        yield pa.RecordBatch.from_pydict({"cell": np.flatnonzero(cells), "n": cells[cells > 0]})

    found = docs.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts, ranks = np.zeros(1 << CELL, np.int64), np.zeros(1 << CELL, np.uint64)
    counts[np.asarray(found["cell"])] = np.asarray(found["n"])
    ranks[np.argsort(counts, kind="stable")] = np.arange(1 << CELL, dtype=np.uint64)
    return ranks


def listed(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Lists of the first ``sizes`` values from each start."""
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(values[spread(starts, sizes)].view(np.int64)))


def line_sets(ranks: Broadcast, size: int, similarity: float) -> Callable:
    """Each line's name, its number of distinct tokens and its prefix."""

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in portions(batch):
                owners, numbers, sizes, tokens = line_tokens(texts, size)
                names = line_names(tokens, sizes)
                tokens, sizes = ordered_sets(tokens, sizes, ranks.value)
                prefix = sizes - np.ceil(similarity * sizes - 1e-9).astype(np.int64) + 1
                own = part.select(["id", "digest"]).take(pa.array(owners))
                yield pa.RecordBatch.from_arrays([own["id"], own["digest"], pa.array(numbers), pa.array(names), pa.array(sizes), listed(tokens, np.cumsum(sizes) - sizes, prefix)],
                                                 ["id", "digest", "line", "set", "size", "prefix"])

    return lines


def whole_sets(ranks: Broadcast, marks: Broadcast, size: int) -> Callable:
    """The whole sets of lines that ``marks`` may name."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in portions(batch):
                _, _, sizes, tokens = line_tokens(texts, size)
                names = line_names(tokens, sizes)
                bit = names & (BITS - 1)
                wanted = np.flatnonzero((marks.value[bit >> 3] >> (bit & 7)) & 1)
                wanted = wanted[np.unique(names[wanted], return_index=True)[1]]
                own, distinct = ordered_sets(tokens[spread((np.cumsum(sizes) - sizes)[wanted], sizes[wanted])], sizes[wanted], ranks.value)
                yield pa.RecordBatch.from_arrays([pa.array(names[wanted]), listed(own, np.cumsum(distinct) - distinct, distinct)], ["set", "tokens"])

    return sets


def repeated_lines(docs: DataFrame, size: int = 5, similarity: float = 0.8) -> DataFrame:
    """``id``, ``digest`` and ``lines`` (numbers from 0) to remove, for rows of ``id``, ``digest`` and ``text`` that have any."""
    context = docs.sparkSession.sparkContext
    ranks = context.broadcast(cell_ranks(docs, size))
    lines = staged(docs.mapInArrow(line_sets(ranks, size, similarity), f"id {docs.schema['id'].dataType.simpleString()}, digest long, line long, set long, size long, prefix array<long>"), "lines")
    place = F.struct(F.col("id").isNull().alias("last"), "id", "digest", "line").alias("first")
    sets = staged(lines.select("set", place).groupBy("set").agg(F.min("first").alias("first")), "sets")

    # Most tokens stand in one set only. Finding the others takes two numbers a token; all else is joined to those few.
    tokens = lines.select("set", "size", F.posexplode("prefix").alias("at", "token"))
    shared = staged(tokens.groupBy("token").agg(F.min("set").alias("a"), F.max("set").alias("b")).where("a != b").select("token"), "shared")
    meets = staged(tokens.join(shared, "token").distinct().join(sets, "set"), "meets")
    earliest = staged(meets.groupBy("token").agg(F.min(F.struct("first", "set", "size", "at")).alias("other")), "earliest")
    marks = np.zeros(BITS // 8, np.uint8)
    bits = meets.select(F.col("set").bitwiseAND(F.lit(BITS - 1)).alias("bit")).groupBy(F.shiftright("bit", 3).alias("byte")).agg(F.bit_or(F.expr("shiftleft(1, cast(bit & 7 as int))")).alias("bits"))
    found = bits.toArrow()
    marks[np.asarray(found["byte"])] = np.asarray(found["bits"])
    whole = staged(docs.mapInArrow(whole_sets(ranks, context.broadcast(marks), size), "set long, tokens array<long>").groupBy("set").agg(F.first("tokens").alias("tokens")), "whole")

    def matched(pairs: DataFrame) -> DataFrame:
        """Sets of ``set`` whose similarity with ``other_set`` is enough."""
        left, right = whole.toDF("set", "left"), whole.toDF("other_set", "right")
        both = F.size(F.array_intersect("left", "right"))
        enough = both >= similarity * (F.size("left") + F.size("right") - both) - 1e-9
        pairs = staged(pairs.select("set", "other_set").distinct(), "pairs")
        return staged(pairs.join(left, "set").join(right, "other_set").where(enough).select("set").distinct(), "matched")

    def possible(other_size: Column, other_at: Column) -> Column:
        """Whether sizes and places leave room for enough common tokens if this is the first; every similar pair meets at its first."""
        return F.least(F.col("size") - F.col("at"), other_size - other_at) >= similarity / (1 + similarity) * (F.col("size") + other_size) - 1e-9

    other = F.col("other")
    first = matched(meets.join(earliest, "token").where((F.col("set") != other["set"]) & possible(other["size"], other["at"])).select("set", other["set"].alias("other_set")))
    still = meets.join(first, "set", "left_anti")
    earlier = meets.select("token", F.col("set").alias("other_set"), F.col("first").alias("other_first"), F.col("size").alias("other_size"), F.col("at").alias("other_at"))
    rest = matched(still.join(earlier, "token").where((F.col("other_first") < F.col("first")) & possible(F.col("other_size"), F.col("other_at"))))

    gone = staged(sets.join(first.union(rest).withColumn("gone", F.lit(True)), "set", "left"), "gone")
    named = lines.select("set", "id", "digest", "line", place.alias("here")).join(gone, "set")
    return named.where(F.coalesce("gone", F.lit(False)) | (F.col("here") != F.col("first"))).groupBy("id", "digest").agg(F.collect_set("line").alias("lines"))


def without_lines(text: Column, lines: Column) -> Column:
    """The text without the numbered lines; the others keep their order and line breaks."""
    kept = F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains(lines, i.cast("long")))
    return F.when(lines.isNull(), text).otherwise(F.array_join(kept, "\n"))


def drop_repeated_lines(docs: DataFrame, id: str = "doc_id", text: str = "text", removed: str = "removed_lines", size: int = 5, similarity: float = 0.8) -> DataFrame:
    """Every row in all its columns, its text without lines that match an earlier one, their numbers in ``removed``.

    Lines without words stay. Null ids come last. Rows equal in id and text are
    one document and are treated alike. A null text stays null, and a text all
    of whose lines go becomes empty. A column named ``removed`` is replaced.
    """
    rows = docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns if name != removed]).alias("row"), F.col(id).alias("id"), F.xxhash64(text).alias("digest"), F.col(text).alias("text"))
    found = repeated_lines(rows.select("id", "digest", "text"), size, similarity).toDF("found_id", "found_digest", "lines")
    joined = rows.drop("text").join(found, F.col("id").eqNullSafe(F.col("found_id")) & (F.col("digest") == F.col("found_digest")), "left")
    fields = [F.col("row")[name].alias(name) for name in docs.columns if name != removed]
    numbers = F.coalesce(F.array_sort("lines"), F.array().cast("array<bigint>"))
    return joined.select(*fields, numbers.alias(removed), F.col("lines").alias("_lines")).withColumn(text, without_lines(F.col(text), F.col("_lines"))).drop("_lines")
