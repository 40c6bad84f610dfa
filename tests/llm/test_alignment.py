"""Linked tokens against whole texts taken one by one, made up to hold copies, marks, odd spaces and control strings."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from patchlens.llm import alignment

PARTS = ["the", " the", "inter", "national", "Übergröße", " ", "  ", "\n", "\t", "\n \n", " ", "\x1c", "!?", "'s", "don't", "12345", "東京", "🙂", "é", "<s>", "</s>", "<|endoftext|>", "<0x41>", "<unk>", ".", ",", " and", " of", "\x00"]


def made_up_texts() -> list[tuple]:
    rng = random.Random(7)
    texts = ["".join(rng.choices(PARTS, k=rng.choice([1, 3, 30, 120]))) for _ in range(60)]
    return [*enumerate(texts), (60, texts[4]), (60, texts[4]), (None, texts[5]), (61, None), (62, ""), (63, "the▁the and of"), (64, " "), (65, "the the " * 700)]


def expected(rows: list[tuple]) -> tuple[Counter, dict]:
    vocabulary, model = alignment.default_files()
    a, b = Tokenizer.from_file(vocabulary), sentencepiece.SentencePieceProcessor(model_file=model)
    a.encode_special_tokens = True
    byte_of = {chr(256 + i): c for i, c in enumerate(c for c in range(256) if not (33 <= c <= 126 or 161 <= c <= 172 or 174 <= c))}
    found = []
    for i, text in rows:
        whole = (" " + (text or "")).encode()
        ones = [(t, bytes(byte_of.get(c, ord(c)) if c in byte_of or ord(c) < 256 else 0 for c in a.id_to_token(t))) for t in a.encode(whole.decode(), add_special_tokens=False).ids]
        others = [(t, bytes([int(b.id_to_piece(t)[3:5], 16)]) if b.is_byte(t) else b.id_to_piece(t).replace("▁", " ").encode()) for t in b.encode(text or "")]
        if not text or b"".join(x for _, x in ones) != whole or b"".join(x for _, x in others) != whole:
            found.append((i, 0, 0, 0, Counter(), ""))
            continue
        spans = []
        for side in (ones, others):
            at, own = 0, []
            for t, x in side:
                own.append((at, at + len(x), t))
                at += len(x)
            spans.append(own)
        cuts = sorted({end for _, end, _ in spans[0]} & {end for _, end, _ in spans[1]})
        groups = [tuple([t for start, end, t in side if low <= start and end <= high] for side in spans) for low, high in zip([0, *cuts], cuts)]
        links = Counter((s, t) for low, high, s in spans[0] for start, end, t in spans[1] if start < high and low < end)
        told = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        found.append((i, len(ones), len(others), len(groups), links, hashlib.sha256(told.encode()).hexdigest()))
    count = Counter(pair for row in found for pair in row[4])
    total = sum((row[4] for row in found), Counter())
    most = {}
    for (s, _), n in count.items():
        most[s] = max(most.get(s, 0), n)
    rows = Counter((i, x, y, groups, links.total(), sum(n for p, n in links.items() if count[p] == most[p[0]]), sum(n * count[p] for p, n in links.items()), told) for i, x, y, groups, links, told in found)
    return rows, {pair: (count[pair], total[pair]) for pair in count}


@pytest.mark.parametrize("chunk", [alignment.CHUNK, 200])
def test_links_and_counts_match_whole_texts_taken_one_by_one(spark, chunk):
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({name: F.lit("x") for name in ("id", "a", "cells", "chunk", "place")})
    postings = alignment.linked(docs, chunk=chunk)
    documents, pairs = expected(rows)
    assert {(r["a"], r["b"]): (r["n_documents"], r["n_links"]) for r in alignment.pair_counts(postings).collect()} == pairs
    assert Counter(map(tuple, alignment.link_scores(postings).collect())) == documents


def test_no_documents_have_no_links(spark):
    postings = alignment.linked(spark.createDataFrame([], "doc_id long, text string"))
    assert alignment.link_scores(postings).count() == alignment.pair_counts(postings).count() == 0


def test_counts_reach_pairs_without_their_bitmaps(spark):
    postings = alignment.linked(spark.createDataFrame(made_up_texts(), "doc_id long, text string"))
    nodes, joined = [alignment.link_scores(postings)._jdf.queryExecution().optimizedPlan()], []
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        joined += [node.output().toString()] if node.nodeName() == "Join" else []
    assert len(joined) == 3 and not any("cells" in columns for columns in joined)
