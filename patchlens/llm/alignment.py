"""How the tokens of two tokenizers lie over each other in a corpus.

Two tokens are linked where their byte ranges overlap. Documents are taken in
chunks. Within a chunk every pair of ids has a compressed bitmap of the documents
that hold it linked, and further bitmaps, the planes, for the binary digits of
how often. The bitmaps of all chunks count the documents of each pair in the
whole corpus. The pairs' counts then go back along the same postings to every
document.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from patchlens.llm.texts import staged

#: Bytes from which on a chunk of documents ends, and the most documents in one.
CHUNK, DOCUMENTS = 4_000_000, 1 << 15
#: Text up to where a space follows something else. No token of either kind reaches across.
UNIT = re.compile(r"\s*\S+(?:[^\S ]\s*\S*)*|\s+")
#: Units that are encoded as one text.
TOGETHER = 64
#: What a byte-level vocabulary splits a text into before it merges bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A cell of a bitmap: its plane, its place, and one bit for each of 16 documents.
PLANE, PLACE, WIDTH = 1 << 32, 1 << 16, 16
FIGURES = ["n_a", "n_b", "n_groups", "n_links"]


def default_files() -> tuple[str, str]:
    """The byte-level vocabulary and the piece model in the folder that TOKENIZER_DIR names."""
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def byte_level(vocabulary: str) -> tuple[tiktoken.Encoding, list[bytes]]:
    """The encoding of a byte-level vocabulary in JSON, and each id's bytes."""
    told = json.loads(vocabulary)["model"]
    # Bytes that don't print are written as the characters from 256 on, in order.
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    ids = told["vocab"]
    merged = [ids["".join(pair if isinstance(pair, list) else pair.split(" "))] for pair in told["merges"]]
    if merged != sorted(merged):
        raise ValueError("the ids do not follow the order of the merges")
    known = {*merged, *map(ids.get, letters)}
    ranks = {bytes(map(letters.__getitem__, piece)): i for piece, i in ids.items() if i in known}
    texts = [b""] * (max(ids.values()) + 1)
    for text, i in ranks.items():
        texts[i] = text
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), texts


class Aligner:
    """Both tokenizers, and how their tokens lie over each other in units of text."""

    def __init__(self, vocabulary: str, model: bytes):
        self.a, a_texts = byte_level(vocabulary)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = range(self.b.get_piece_size())
        b_texts = [bytes([int(self.b.id_to_piece(i)[1:-1], 16)]) if self.b.is_byte(i) else self.b.id_to_piece(i).replace("▁", " ").encode() for i in size]
        self.texts = a_texts, b_texts
        self.sizes = tuple(np.array(list(map(len, texts))) for texts in self.texts)
        self.space = self.b.piece_to_id("▁")
        #: Each id of A, then of B, as text, followed by what parts it from the next id, or by what ends its side of a group.
        self.told = [f"{i}{end}" for texts, last in zip(self.texts, "|;") for i in range(len(texts)) for end in (",", last)]

    def encode(self, texts: list[str]) -> list[tuple[list[int], list[int]]]:
        """The ids of texts that begin with a space; the piece model puts that space before each text itself."""
        others = self.b.encode([text[1:] for text in texts], num_threads=1)
        return [(self.a.encode_ordinary(text), ids or [self.space]) for text, ids in zip(texts, others)]

    def whole(self, text: str, found: tuple[list[int], list[int]]) -> bool:
        """Whether both tokenizers give the text back."""
        return all(b"".join(map(texts.__getitem__, ids)) == text.encode() for texts, ids in zip(self.texts, found))

    def tokens(self, units: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
        """The ids of all units one after another by each tokenizer, and which units don't come back whole; those have no ids."""
        broken, found = np.zeros(len(units), bool), ([], [])
        # Units go together in short texts. One that ends in white space would share tokens with the next one.
        cuts = sorted({0, len(units), *range(0, len(units), TOGETHER), *[i for i, unit in enumerate(units, 1) if unit[-1].isspace()]})
        texts = ["".join(units[start:stop]) for start, stop in zip(cuts, cuts[1:])]
        for start, stop, text, ids in zip(cuts, cuts[1:], texts, self.encode(texts)):
            parts = [ids]
            if not self.whole(text, ids):
                own = units[start:stop]
                parts = self.encode(own)
                kept = [self.whole(unit, part) for unit, part in zip(own, parts)]
                broken[start:stop] = ~np.array(kept)
                parts = [part for part, whole in zip(parts, kept) if whole]
            for part in parts:
                found[0].append(part[0])
                found[1].append(part[1])
        return [np.fromiter(chain.from_iterable(side), np.int64) for side in found], broken

    def align(self, units: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Per unit its ``FIGURES``, its groups as text and where its links begin; all links as ``a`` times the ids of B plus ``b``; the broken units."""
        ids, broken = self.tokens(units)
        ends = [sizes[own].cumsum() for sizes, own in zip(self.sizes, ids)]
        stops = np.where(broken, 0, np.fromiter(map(len, map(str.encode, units)), np.int64, len(units))).cumsum()
        counts = [np.diff(np.searchsorted(end, stops, "right"), prepend=0) for end in ends]
        # Between two neighbouring ends of any token lies one token of each kind, and every link is one such place.
        merged = np.sort(np.concatenate(ends), kind="stable")
        first = np.append(True, merged[1:] != merged[:-1])[: len(merged)]
        every, shared = merged[first], merged[~first]
        links = ids[0][np.searchsorted(ends[0], every)] * len(self.texts[1]) + ids[1][np.searchsorted(ends[1], every)]
        link_stops, group_stops = np.searchsorted(every, stops, "right"), np.searchsorted(shared, stops, "right")
        groups = [np.searchsorted(shared, end) for end in ends]
        last = [np.append(group[1:] != group[:-1], True)[: len(group)] for group in groups]
        order = np.argsort(np.concatenate([2 * groups[0], 2 * groups[1] + 1]), kind="stable")
        told = list(map(self.told.__getitem__, np.concatenate([2 * ids[0] + last[0], 2 * len(self.texts[0]) + 2 * ids[1] + last[1]])[order].tolist()))
        token_stops = (counts[0] + counts[1]).cumsum().tolist()
        texts = ["".join(told[start:stop]) for start, stop in zip([0, *token_stops], token_stops)]
        figures = np.stack([*counts, np.diff(group_stops, prepend=0), np.diff(link_stops, prepend=0)], 1)
        return figures, texts, np.append(0, link_stops), links, broken


def digest(texts: list[str], units: list[int], step: int = 1 << 18) -> str:
    """SHA-256 of the units' groups without the last separator."""
    own = hashlib.sha256()
    for at in range(0, len(units), step):
        part = "".join(map(texts.__getitem__, units[at : at + step]))
        own.update((part if at + step < len(units) else part[:-1]).encode())
    return own.hexdigest()


def bitmaps(pairs: np.ndarray, places: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The cells of each pair's bitmaps, and where each pair's cells end.

    ``pairs`` count from 0 and, with the documents' ``places``, are in order.
    Plane 0 holds the documents, plane i the digit i - 1 of the count less one.
    """
    cells, owners = [], []
    for plane in range(int(counts.max(initial=1) - 1).bit_length() + 1):
        some = slice(None) if plane == 0 else ((counts - 1) >> (plane - 1) & 1).astype(bool)
        pair, place = pairs[some], places[some]
        starts = np.flatnonzero(np.append(True, (pair[1:] != pair[:-1]) | (place[1:] // WIDTH != place[:-1] // WIDTH))[: len(pair)])
        bits = np.bitwise_or.reduceat(1 << place % WIDTH, starts) if len(starts) else starts
        cells.append(plane * PLANE + place[starts] // WIDTH * PLACE + bits)
        owners.append(pair[starts])
    owner = np.concatenate(owners)
    return np.concatenate(cells)[np.argsort(owner, kind="stable")], np.bincount(owner).cumsum()


def chunk_links(aligner: Aligner, texts: list[bytes]) -> tuple[dict, dict]:
    """A chunk's documents with their figures, and its pairs with their bitmaps."""
    split = []
    for raw in texts:
        text = raw.decode(errors="replace")
        whole = "\ufffd" not in text or text.encode() == raw
        split.append(UNIT.findall(" " + text) if text and whole else [])
    known = {unit: i for i, unit in enumerate(dict.fromkeys(chain.from_iterable(split)))}
    codes = [list(map(known.__getitem__, units)) for units in split]
    figures, told, stops, links, broken = aligner.align(list(known))
    codes = [[] if broken[units].any() else units for units in codes] if broken.any() else codes
    sizes = np.fromiter(map(len, codes), np.int64, len(codes))
    document, unit = np.repeat(np.arange(len(codes)), sizes), np.fromiter(chain.from_iterable(codes), np.int64, sizes.sum())
    rows = {name: np.bincount(document, figures[unit, i], len(codes)).astype(np.int64) for i, name in enumerate(FIGURES)}
    rows["groups_sha256"] = [digest(told, units) if units else "" for units in codes]
    # Each document's distinct units with their links, then each pair's documents.
    once, times = np.unique(document * (len(known) + 1) + unit, return_counts=True)
    document, unit = np.divmod(once, len(known) + 1)
    many = np.diff(stops)[unit]
    at = np.repeat(stops[unit] - many.cumsum() + many, many) + np.arange(many.sum())
    pairs, place = np.unique(links, return_inverse=True)
    key = place[at] * len(codes) + np.repeat(document, many)
    order = np.argsort(key)
    key, times = key[order], np.repeat(times, many)[order]
    starts = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
    held, document = np.divmod(key[starts], len(codes))
    held, own = np.unique(held, return_inverse=True)
    cells, ends = bitmaps(own, document, np.add.reduceat(times, starts) if len(starts) else starts)
    a, b = np.divmod(pairs[held], len(aligner.texts[1]))
    return rows, {"a": a, "b": b, "cells": pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(cells))}


def linked(docs: DataFrame, files: tuple[str, str] | None = None, id: str = "doc_id", text: str = "text", chunk: int = CHUNK) -> DataFrame:
    """The postings of a corpus, written: one row for each document and one for each pair and chunk.

    A document's row has its ``chunk`` and ``place``, its ``id``, how many
    tokens, groups and links it has, and a digest of its groups. A pair's row has
    the ``cells`` of its bitmaps over the chunk. ``files`` are a byte-level
    vocabulary in JSON and a piece model; a ``chunk`` ends with the document that
    fills so many bytes.
    """
    vocabulary, model = files or default_files()
    with open(vocabulary, encoding="utf-8") as one, open(model, "rb") as other:
        shared = docs.sparkSession.sparkContext.broadcast((one.read(), other.read()))
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    figures = ", ".join(f"{name} long" for name in FIGURES)
    schema = f"chunk long, id {rows.schema['id'].dataType.simpleString()}, place int, {figures}, groups_sha256 string, a int, b int, cells array<long>"
    fields = to_arrow_schema(rows.sparkSession.createDataFrame([], schema).schema)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, number = Aligner(*shared.value), TaskContext.get().partitionId() << 32
        for batch in batches:
            start = 0
            while start < len(batch):
                texts, size = [], 0
                while start + len(texts) < len(batch) and size < chunk and len(texts) < DOCUMENTS:
                    texts.append((batch["text"][start + len(texts)].as_py() or "").encode())
                    size += len(texts[-1])
                documents, pairs = chunk_links(aligner, texts)
                documents |= {"id": batch["id"].slice(start, len(texts)), "place": np.arange(len(texts))}
                for columns in (documents, pairs):
                    n = len(columns["a"] if "a" in columns else texts)
                    columns["chunk"] = np.full(n, number)
                    yield pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in fields], schema=fields)
                start, number = start + len(texts), number + 1

    return staged(rows.mapInArrow(measure, schema), "links")


def pair_counts(postings: DataFrame) -> DataFrame:
    """Per pair of ids that are linked anywhere: in how many documents (``n_documents``) and how often (``n_links``)."""
    none = F.lit(0).cast("long")
    bits = lambda cell: F.bit_count(cell.bitwiseAND(F.lit(PLACE - 1))).cast("long")
    documents = F.aggregate("cells", none, lambda n, cell: n + F.when(cell < PLANE, bits(cell)).otherwise(none))
    worth = lambda cell: F.when(cell < PLANE, F.lit(1.0)).otherwise(F.pow(F.lit(2.0), F.floor(cell / F.lit(PLANE)) - 1)).cast("long")
    links = F.aggregate("cells", none, lambda n, cell: n + bits(cell) * worth(cell))
    return postings.where(F.col("cells").isNotNull()).groupBy("a", "b").agg(F.sum(documents).alias("n_documents"), F.sum(links).alias("n_links"))


def returned(held: pa.Table, told: pa.Table) -> pa.Table:
    """What the pairs of one chunk tell each of its documents: ``held`` has their bitmaps, ``told`` their counts, both in any order."""
    sizes = np.asarray(held["cells"].combine_chunks().value_lengths())
    cells = np.asarray(held["cells"].combine_chunks().flatten())
    plane, place = cells // PLANE, cells % PLANE // PLACE * WIDTH
    times = np.where(plane == 0, 1, 1 << np.maximum(plane - 1, 0))
    own, other = (np.asarray(side["a"]).astype(np.int64) << 32 | np.asarray(side["b"]) for side in (held, told))
    order = np.argsort(other)
    at = order[np.searchsorted(other, own, sorter=order)]
    count, best = (np.repeat(np.asarray(told[name])[at], sizes).astype(np.int64) * times for name in ("n_documents", "best"))
    sums = np.zeros((int(place.max(initial=0)) + WIDTH, 2), np.int64)
    for bit in range(WIDTH):
        some = cells >> bit & 1 == 1
        np.add.at(sums, place[some] + bit, np.stack([best[some], count[some]], 1))
    found = np.flatnonzero(sums[:, 1])
    return pa.table({"chunk": np.full(len(found), held["chunk"][0].as_py()), "place": found.astype(np.int32), "n_best": sums[found, 0], "count_sum": sums[found, 1]})


def chunk_sums(postings: DataFrame, told: DataFrame) -> DataFrame:
    """``n_best`` and ``count_sum`` by ``chunk`` and ``place``, from each pair's ``n_documents`` and ``best``.

    The bitmaps are nearly all of the postings. They are moved once, to their
    chunk; only the ids of a chunk's pairs go to the counts and come back.
    """
    held = postings.where(F.col("cells").isNotNull()).select("chunk", "a", "b", "cells")
    counted = held.select(*[F.col(name).alias(name) for name in ("chunk", "a", "b")]).join(told, ["a", "b"])
    return held.groupBy("chunk").cogroup(counted.groupBy("chunk")).applyInArrow(returned, "chunk long, place int, n_best long, count_sum long")


def link_scores(postings: DataFrame) -> DataFrame:
    """Each document's ``id``, figures and digest, with ``n_best`` and ``count_sum``.

    A pair's count is the number of documents that hold it linked. ``count_sum``
    is the sum over a document's links, and ``n_best`` counts the links that no
    other pair with the same first id surpasses. Documents without tokens (null
    or empty texts and those that a tokenizer changes) have zeros and an empty
    digest. Repeated rows are documents of their own.
    """
    pairs = staged(pair_counts(postings), "pairs")
    most = pairs.groupBy("a").agg(F.max("n_documents").alias("most"))
    told = pairs.join(most, "a").select("a", "b", "n_documents", (F.col("n_documents") == F.col("most")).cast("int").alias("best"))
    zero = F.lit(0).cast("long")
    return postings.where(F.col("cells").isNull()).join(chunk_sums(postings, told), ["chunk", "place"], "left").select(
        "id", *FIGURES, F.coalesce("n_best", zero).alias("n_best"), F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256")
