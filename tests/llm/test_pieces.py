"""The best segmentation and the loss of the next one, against all segmentations of made-up words."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from patchlens.llm import jobs, pieces


def all_paths(own: pieces.Pieces, word: str) -> list[float]:
    """The scores of every way to cut a word into pieces, best first."""
    if not word:
        return [0.0]
    found = []
    for i in range(1, len(word) + 1):
        if i == 1 and word[:1] not in own.scored:
            found += [own.unknown + rest for rest in all_paths(own, word[1:])]
        if word[:i] in own.scored:
            found += [own.scored[word[:i]][1] + rest for rest in all_paths(own, word[i:])]
    return sorted(found, reverse=True)


def test_best_path_and_loss_match_all_paths():
    rng = random.Random(3)
    scored = {piece: (256 + i, -float(rng.randrange(1, 9))) for i, piece in enumerate(["a", "b", " ", "ab", "ba", "aab", " a", " ab", "bab", "abab"])}
    own = pieces.Pieces(scored, list(range(256)))
    tried = []
    for _ in range(300):
        word = "".join(rng.choices("ab cé", weights=[5, 5, 2, 1, 1], k=rng.randrange(1, 9)))
        score, ids, loss = own.best(word)
        every = all_paths(own, word)
        assert score == every[0] and loss == (every[0] - every[1] if len(every) > 1 else float("inf"))
        assert (score, ids) == own.segment(word, 1)[0]
        assert [path for path, _ in own.segment(word, 3)] == every[:3]
        assert b"".join(own.texts[i] for i in ids) == word.encode()
        tried.append((word, score, ids, loss))
    plain = [row for row in tried if own.single.issuperset(row[0])]
    together = own.best_of_all([row[0] for row in plain])
    assert [(score, np.frombuffer(ids, np.int32).tolist(), loss) for score, ids, loss in together] == [row[1:] for row in plain]


def test_remembered_words_are_bounded_and_forgetting_changes_nothing(monkeypatch):
    own = pieces.Pieces({c: (256 + i, -float(i + 1)) for i, c in enumerate(["a", "b", " ", "ab", " a"])}, list(range(256)))
    texts = ["ab aab b a", "b ba ab", "a b"] * 5
    whole = pieces.Encoder(own, 2)
    expected = [whole.encode(text) for text in texts]
    monkeypatch.setattr(pieces, "REMEMBERED", 700)
    small = pieces.Encoder(own, 2)
    for text, found in zip(texts, expected):
        assert small.encode(text) == found
        assert len(small.seen) <= 6


def test_texts_are_cut_at_spaces_and_stops():
    rng = random.Random(4)
    texts = ["".join(rng.choices("aé \n\t", k=rng.randrange(9))) for _ in range(500)] + [None, "", " ", "  ", "a ", "a\n "]
    (part,) = pieces.portions(pa.array(texts))
    for stops, pattern in ((b"\n\t", r"(?:[\n\t]| +[^ \n\t]+|[^ \n\t]+)(?: +\Z)?| +\Z| +(?=[\n\t])"), (b"", r" +[^ ]+(?: +\Z)?| +"), (None, r"(?s:.+)")):
        words, bounds = pieces.cut(part, stops)
        found = [[word.decode() for word in words[low:high].to_pylist()] for low, high in zip(bounds, bounds[1:])]
        assert found == [re.findall(pattern, " " + text) if text else [] for text in texts]


def test_a_word_that_many_texts_change_is_searched_once(monkeypatch):
    own = pieces.Pieces({c: (256 + i, -float(i + 1)) for i, c in enumerate(["a", "b", " ", "ab", " a"])}, list(range(256)))
    searched, segment = [], own.segment
    monkeypatch.setattr(own, "segment", lambda word, n: searched.append(word) or segment(word, n))
    encoder = pieces.Encoder(own, 2)
    assert len({tuple(encoder.encode("ab aab b a")) for _ in range(50)}) == 1
    assert len(searched) == 1


def test_stage_adds_ids_beside_columns_of_the_same_names(spark):
    rows = [(1, "the text", 1), (2, None, 2), (3, "", 3), (3, "", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int").withColumn("segmentations", F.lit("own"))
    found = jobs.with_piece_ids(docs)
    assert len(set(found.columns)) == len(found.columns) and {"doc_id", "text", "segmentations", "ids", "next_ids"} <= set(found.columns)
    assert sorted((r["doc_id"], r["segmentations"], r["ids"] is None) for r in found.collect()) == [(1, "own", False), (2, "own", True), (3, "own", False), (3, "own", False)]
    assert jobs.with_piece_ids(docs.where("false")).count() == 0
