"""Texts as SentencePiece ids and back, with the n best segmentations.

A text is a lattice of the model's pieces, and a segmentation is a path through
it whose score is the sum of its pieces' scores: the logarithms of how often the
model itself uses them. A forward Viterbi pass gives
the best score from the start to every position. An A* search from the end back
to the start uses these as its heuristic; they are exact, so paths leave the
search in order of their score.

No piece spans the end of a word, so the lattice falls apart there. Each
distinct word gets its best path and, from a backward Viterbi pass, what its next
one loses. A document's next segmentations change the words that lose least, and
only those are searched.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush, nsmallest
from itertools import chain, count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes of words that a task remembers before it starts afresh, and what a word takes besides its text and ids.
REMEMBERED, WORD_BYTES = 32 << 20, 20
#: Characters from which on a word is long, and bytes of texts whose words are looked up together.
LONG, TOGETHER = 40, 4 << 20
#: Pieces, found or not, that words of one length have room for while they are segmented together.
ROOM = 1 << 19
#: Open paths that the search holds before it drops those that can't be among the best.
OPEN = 1000
#: Scores are multiples of 1 / GRAIN, so their sums are exact and equal paths tie.
GRAIN = 1 << 20
#: What a character that no piece covers costs beyond the worst single character.
UNKNOWN = 10.0


def default_model() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Pieces:
    """A model's pieces with plain spaces, their scores, and the ids of the 256 single bytes."""

    def __init__(self, scored: dict[str, tuple[int, float]], byte_ids: list[int]):
        self.scored, self.byte_ids = scored, byte_ids
        #: By character, the id and score of the piece that ends there (None if none does), and how longer ones go on.
        self.tree: dict[str, list] = {}
        for piece, found in scored.items():
            nodes = self.tree
            for character in piece[:-1]:
                nodes = nodes.setdefault(character, [None, {}])[1]
            nodes.setdefault(piece[-1], [None, {}])[0] = found
        self.single = {piece for piece in scored if len(piece) == 1}
        self.arrays: tuple[np.ndarray, ...] | None = None
        self.longest = max(map(len, scored), default=1)
        self.unknown = min((scored[piece][1] for piece in self.single), default=0.0) - UNKNOWN
        self.texts = {i: piece.encode() for piece, (i, _) in scored.items()} | {i: bytes([b]) for b, i in enumerate(byte_ids)}
        inner = {c for piece in scored for c in piece}
        #: Characters that are words of their own; None if pieces cross spaces, so that a text is one word.
        self.stops = None if crossing(scored) else "".join(c for c in "\n\t\r" if c not in inner).encode()

    @classmethod
    def fit(cls, texts: DataFrame, path: str) -> Pieces:
        """A model file's pieces, scored by their smoothed log share of the model's own encoding of column ``text``.

        The scores in the file of a BPE model only rank its merges; their sum
        would favour many short pieces over one whole word.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        counts = piece_counts(texts, model)
        scores = (np.round(np.log((counts + 1) / (counts.sum() + len(counts))) * GRAIN) / GRAIN).tolist()
        ids = range(len(counts))
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        scored = {model.id_to_piece(i).replace("▁", " "): (i, scores[i]) for i in plain}
        return cls(scored, [i for i in ids if model.is_byte(i)])

    def edges(self, word: str) -> tuple[list[tuple], list[float], list[tuple]]:
        """The word's pieces as edges (start, end, ids, score) by start, the best score up to each position, and the longest last edge that gives it."""
        best, last, edges = [0.0] + [-float("inf")] * len(word), [()] * (len(word) + 1), []
        for i, character in enumerate(word):
            here, j, nodes = best[i], i, self.tree
            if character not in nodes or not nodes[character][0]:
                edges.append(edge := (i, i + 1, [self.byte_ids[b] for b in character.encode()], self.unknown))
                if here + self.unknown > best[i + 1]:
                    best[i + 1], last[i + 1] = here + self.unknown, edge
            for character in word[i : i + self.longest]:
                node = nodes.get(character)
                if node is None:
                    break
                j += 1
                found, nodes = node
                if found:
                    edges.append(edge := (i, j, (found[0],), found[1]))
                    score = here + found[1]
                    if score > best[j]:
                        best[j], last[j] = score, edge
        return edges, best, last

    def best(self, word: str) -> tuple[float, list[int], float]:
        """The best segmentation's score and ids, and what the next best one loses against it (endless if there is none)."""
        edges, best, last = self.edges(word)
        parts, at, taken = [], len(word), set()
        while at:
            edge = last[at]
            parts.append(edge[2])
            at = edge[0]
            taken.add(id(edge))
        ids = [i for part in reversed(parts) for i in part]
        if len(edges) == len(taken):
            return best[-1], ids, float("inf")
        # A path that is not the best one has an edge that the best one lacks.
        after, other = [-float("inf")] * len(word) + [0.0], -float("inf")
        for edge in reversed(edges):
            i, j, _, score = edge
            score += after[j]
            if score > after[i]:
                after[i] = score
            if best[i] + score > other and id(edge) not in taken:
                other = best[i] + score
        return best[-1], ids, best[-1] - other

    def table(self) -> tuple[np.ndarray, ...]:
        """The tree as arrays: the node of each first character (0 for none), sorted keys (node and character) and the
        nodes they lead to, and per node the id and score of its piece (-1 and endlessly bad for none)."""
        if self.arrays is None:
            firsts, keys, targets, ids, scores, open_ = np.zeros(0x110000, np.int32), [], [], [-1], [-np.inf], [(0, self.tree)]
            while open_:
                node, children = open_.pop()
                for character, (found, further) in children.items():
                    keys.append(node << 21 | ord(character))
                    targets.append(len(ids))
                    open_.append((len(ids), further))
                    id, score = found or (-1, -np.inf)
                    ids.append(id)
                    scores.append(score)
            order = np.argsort(keys)
            firsts[list(map(ord, self.tree))] = targets[: len(self.tree)]
            self.arrays = firsts, np.array(keys, np.int64)[order], np.array(targets, np.int32)[order], np.array(ids, np.int32), np.array(scores)
        return self.arrays

    def best_of_all(self, words: list[str]) -> Iterator[tuple[float, bytes, float]]:
        """What ``best`` gives for each of many words, with the ids as bytes. Words of one length are segmented together."""
        firsts, _, _, piece, _ = self.table()
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        characters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        begins = sizes.cumsum() - sizes
        scores, ids, losses = np.zeros(len(words)), [b""] * len(words), np.zeros(len(words))
        # Long words and characters without a piece are rare and go one by one.
        alone = (sizes > LONG) | np.logical_or.reduceat(piece[firsts[characters]] < 0, begins)
        for i in alone.nonzero()[0].tolist():
            scores[i], found, losses[i] = self.best(words[i])
            ids[i] = np.array(found, np.int32).tobytes()
        for size in np.unique(sizes[~alone]).tolist():
            same = ((sizes == size) & ~alone).nonzero()[0]
            for own in np.array_split(same, len(same) * size * min(size, self.longest) // ROOM + 1):
                scores[own], losses[own], path = self.best_of_equal(characters[begins[own] + np.arange(size)[:, None]])
                used = path >= 0
                found, ends = path[used].tobytes(), (4 * used.sum(axis=1).cumsum()).tolist()
                for i, low, high in zip(own.tolist(), [0, *ends], ends):
                    ids[i] = found[low:high]
        return zip(scores.tolist(), ids, losses.tolist())

    def best_of_equal(self, characters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For words of one length, a column of characters each: the best scores, what the next best paths lose, and a
        row per word with the best path's ids where their pieces begin (-1 elsewhere)."""
        firsts, keys, targets, piece, worth = self.table()
        size, n = characters.shape
        longest, characters = min(size, self.longest), characters.ravel()
        # By length and start, the node that the tree leads to; all places advance together.
        nodes = np.zeros((longest, size, n), np.int32)
        at, node = np.arange(size * n), firsts[characters]
        nodes[0] = node.reshape(size, n)
        for length in range(1, longest):
            inside = at[: np.searchsorted(at, (size - length) * n)]
            key = node[: len(inside)].astype(np.int64) << 21 | characters[inside + length * n]
            place = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            hit = keys[place] == key
            at, node = inside[hit], targets[place[hit]]
            nodes[length].ravel()[at] = node
        best, following = np.full((2, size + 1, n), -np.inf)
        last = np.zeros((size + 1, n), np.int8 if longest < 128 else np.int32)
        best[0] = 0
        for end in range(1, size + 1):
            first, second = best[end], following[end]
            for length in range(min(end, longest), 0, -1):
                scores = worth[nodes[length - 1, end - length]]
                score = best[end - length] + scores
                scores += following[end - length]
                np.maximum(second, scores, out=second)
                np.maximum(second, np.minimum(first, score), out=second)
                last[end][score > first] = length
                np.maximum(first, score, out=first)
        path, own, end = np.full((n, size), -1, np.int32), np.arange(n), np.full(n, size)
        while len(own):
            length = last[end, own]
            end = end - length
            path[own, end] = piece[nodes[length - 1, end, own]]
            own, end = own[end > 0], end[end > 0]
        return best[size], best[size] - following[size], path

    def segment(self, word: str, n: int) -> list[tuple[float, list[int]]]:
        """The word's n best segmentations (fewer if it has fewer), best first; of equal scores, those with the longer last piece."""
        edges, best, _ = self.edges(word)
        end, into = len(word), [[] for _ in range(len(word) + 1)]
        for i, j, ids, score in edges:
            into[j].append((i, ids, score))
        # The latest of equal paths comes first, so one is completed before the others grow.
        order, paths = count(0, -1), []
        open_ = [(-best[end], 0, end, 0.0, None)]
        while open_ and len(paths) < n:
            _, _, at, after, path = heappop(open_)
            if at == 0:
                ids, step = [], path
                while step:
                    ids += step[0]
                    step = step[1]
                paths.append((after, ids))
            for i, ids, score in reversed(into[at]):
                heappush(open_, (-(best[i] + score + after), next(order), i, score + after, (ids, path)))
            if len(open_) > OPEN:  # each open path leads to a whole one with the score it is ordered by
                open_ = nsmallest(n, open_)
        return paths

    def decode(self, ids: np.ndarray) -> bytes:
        """The text that the ids stand for, without the space before its first word."""
        return b"".join(map(self.texts.__getitem__, ids.tolist()))[1:]


def crossing(pieces: Iterable[str]) -> bool:
    """Whether a piece holds a space after another character, so that texts can't be cut at spaces."""
    return any(" " in piece.lstrip(" ") for piece in pieces)


def portions(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts in order as UTF-8 bytes, in parts of about ``TOGETHER`` bytes; a null text is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    part = pc.binary_length(texts).to_numpy().cumsum() // TOGETHER
    for low, high in pairwise([0, *(np.diff(part).nonzero()[0] + 1).tolist(), len(texts)]):
        yield texts[low:high]
        pa.default_memory_pool().release_unused()  # Else arrow keeps most of what each part took.


def cut(texts: pa.Array, stops: bytes | None) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, and where each text's words begin and the last one's end. An empty text has none.

    A text gets a space before it. A word begins with its spaces; those at the
    end of a text belong to its last word. Each of ``stops`` is a word of its
    own. If that is None, a text is one word.
    """
    blank = pa.scalar(b"", pa.large_binary())
    spaced = pc.if_else(pc.equal(pc.binary_length(texts), 0), blank, pc.binary_join_element_wise(blank, texts, pa.scalar(b" ", pa.large_binary())))
    _, offsets, held = spaced.buffers()
    offsets = np.frombuffer(offsets, np.int64)[: len(texts) + 1]
    data = np.frombuffer(held or b"", np.uint8)[: offsets[-1]]
    begins, ends = offsets[:-1][np.diff(offsets) > 0], offsets[1:][np.diff(offsets) > 0]
    first = np.zeros(len(data), bool)
    if stops is not None:
        space = data == ord(" ")
        first[1:] = space[1:] & ~space[:-1]
        for stop in stops:
            here = data == stop
            first |= here
            first[1:] |= here[:-1]
    first[begins] = True
    first = first.nonzero()[0]
    last = np.searchsorted(first, ends) - 1
    first = np.delete(first, last[(data[ends - 1] == ord(" ")) & (first[last] > begins)])
    words = pa.Array.from_buffers(pa.large_binary(), len(first), [None, pa.py_buffer(np.append(first, len(data))), held])
    return words, np.searchsorted(first, offsets)


def piece_counts(texts: DataFrame, model: sentencepiece.SentencePieceProcessor) -> np.ndarray:
    """How often each id stands in the model's own encoding of all rows of column ``text``."""
    size = model.get_piece_size()
    # The model puts a space before each text, so a word that begins with one is encoded as it is inside its text.
    stops = None if crossing(model.id_to_piece(i).replace("▁", " ") for i in range(size)) else b""
    shared = texts.sparkSession.sparkContext.broadcast(model.serialized_model_proto())

    def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, total = sentencepiece.SentencePieceProcessor(model_proto=shared.value), np.zeros(size, np.int64)
        for part in chain.from_iterable(portions(batch.column(0)) for batch in batches):
            words, often = cut(part, stops)[0].value_counts().flatten()
            found = own.encode([word[1:] for word in words.to_numpy(zero_copy_only=False).tolist()], num_threads=1)
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            np.add.at(total, np.fromiter(chain.from_iterable(found), np.int64, lengths.sum()), np.repeat(often.to_numpy(), lengths))
        used = total.nonzero()[0]
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], ["id", "n"])

    counts = np.zeros(size, np.int64)
    for row in texts.select("text").mapInArrow(count_ids, "id int, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[row.id] = row.n
    return counts


class Encoder:
    """Encodes whole texts and remembers the words it has seen."""

    def __init__(self, pieces: Pieces, n: int):
        self.pieces, self.n = pieces, n
        self.forget()

    def forget(self) -> None:
        #: By word, the ids of the best segmentation, its score, what the next best one loses against it, and whether the ids give the word back.
        self.seen, self.ids = pa.array([], pa.large_binary()), pa.array([], pa.large_binary())
        self.scores, self.losses, self.exact = np.zeros(0), np.zeros(0), np.zeros(0, bool)
        #: The n best segmentations of words that texts change most often.
        self.search = lru_cache(10_000)(self.pieces.segment)

    def learn(self, words: pa.Array) -> np.ndarray:
        """Remember the words, all different, and return their places in ``seen``."""
        places = pc.index_in(words, value_set=self.seen).fill_null(-1).to_numpy().copy()
        new = (places < 0).nonzero()[0]
        if not len(new):
            return places
        if self.seen.nbytes + self.ids.nbytes + WORD_BYTES * (len(self.seen) + len(new)) >= REMEMBERED:
            self.forget()
            new = np.arange(len(words))
        places[new] = len(self.seen) + np.arange(len(new))
        words = words.take(pa.array(new))
        texts = words.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        scores, ids, losses = zip(*self.pieces.best_of_all(texts))
        exact = np.ones(len(new), bool)
        if self.spell(b"".join(ids)) != "".join(texts).encode():
            exact[:] = [self.spell(found) == text.encode() for found, text in zip(ids, texts)]
        self.seen, self.ids = pa.concat_arrays([self.seen, words]), pa.concat_arrays([self.ids, pa.array(ids, pa.large_binary())])
        self.scores, self.losses, self.exact = np.append(self.scores, scores), np.append(self.losses, losses), np.append(self.exact, exact)
        return places

    def spell(self, ids: bytes) -> bytes:
        return b"".join(map(self.pieces.texts.__getitem__, np.frombuffer(ids, np.int32).tolist()))

    def encode(self, text: str) -> list[tuple[float, bytes]]:
        """Score and ids (32-bit) of the text's n best segmentations, best first; one without ids for an empty text."""
        (found, _), = self.encode_all(pa.array([text.encode()], pa.large_binary()))
        return [(score, b"".join(parts)) for score, parts in found]

    def encode_all(self, texts: pa.Array) -> Iterator[tuple[list[tuple[float, list[np.ndarray]]], bool]]:
        """What ``encode`` gives for each text, with the ids in parts, and whether they give the text back."""
        words, bounds = cut(texts, self.pieces.stops)
        coded = words.dictionary_encode()
        places = self.learn(coded.dictionary)[coded.indices.to_numpy()]
        _, stops, ids = self.ids.take(pa.array(places)).buffers()
        stops, ids = np.frombuffer(stops, np.int64) // 4, np.frombuffer(ids or b"", np.int32)
        scores, losses, exact = self.scores[places], self.losses[places], self.exact[places]
        for low, high in pairwise(bounds.tolist()):
            found = []
            for lost, changes in self.changes(words[low:high], losses[low:high]):
                parts, at = [], stops[low]
                for i, other in sorted(changes, key=lambda change: change[0]):
                    parts += [ids[at : stops[low + i]], other]
                    at = stops[low + i + 1]
                found.append((float(scores[low:high].sum()) - lost, [*parts, ids[at : stops[high]]]))
            yield found, bool(exact[low:high].all())

    def changes(self, words: pa.Array, losses: np.ndarray) -> list[tuple[float, tuple]]:
        """What a text's n best segmentations lose against the best one, and the places and ids of the words that they change."""
        # n - 1 changes are cheapest at n - 1 places, so no other place can matter.
        places = {}
        while len(places) < min(self.n - 1, len(words)) and losses[place := int(losses.argmin())] < float("inf"):
            word = words[place].as_py().decode()
            (first, _), *others = (self.search if len(word) <= LONG else self.pieces.segment)(word, self.n)
            places[place] = [(first - worse, np.array(ids, np.int32)) for worse, ids in others]
            losses[place] = float("inf")
        sums = [(0.0, ())]
        for i, others in places.items():
            sums = nsmallest(self.n, sums + [(lost + more, (*changes, (i, ids))) for lost, changes in sums for more, ids in others], key=lambda x: x[0])
        return sums


def encode(text: Column, pieces: Pieces, spark: SparkSession, n: int = 1) -> Column:
    """Each text's n best segmentations as an array of ``score``, ``ids`` and ``exact`` (decoding gives the text back).

    An empty text has one segmentation without ids; null stays null.
    """
    shared = spark.sparkContext.broadcast(pieces)

    @F.arrow_udf("array<struct<score: double, ids: array<int>, exact: boolean>>")
    def segmentations(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = Encoder(shared.value, n)  # It remembers words from batch to batch of this task.
        for texts in batches:
            for part in portions(texts):
                yield segmented(own, part)

    return F.when(text.isNotNull(), segmentations(text))


def segmented(own: Encoder, texts: pa.Array) -> pa.Array:
    """The texts' segmentations as lists of ``score``, ``ids`` and ``exact``."""
    stops, scores, ids, exact, sizes = [0], [], bytearray(), [], [0]
    for found, whole in own.encode_all(texts):
        for score, parts in found:
            scores.append(score)
            for part in parts:
                ids.extend(part.data)
            sizes.append(len(ids) // 4)
            exact.append(whole)
        stops.append(len(scores))
    lists = pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(np.frombuffer(ids, np.int32)))
    rows = pa.StructArray.from_arrays([pa.array(scores, pa.float64()), lists, pa.array(exact, pa.bool_())], ["score", "ids", "exact"])
    return pa.ListArray.from_arrays(pa.array(stops, pa.int32()), rows)


def decode(ids: Column, pieces: Pieces, spark: SparkSession) -> Column:
    """The text of each array of ids; null stays null."""
    shared = spark.sparkContext.broadcast(pieces)

    @F.arrow_udf("string")
    def texts(lists: pa.Array) -> pa.Array:
        return pa.array([shared.value.decode(np.array(found.as_py(), np.int64)).decode(errors="replace") if found.is_valid else None for found in lists], pa.string())

    return texts(ids)
