"""Text operators against brute force, on small rows that hold nulls, blanks, repeats and clashing columns.

All texts, labels and vectors are made up for these tests.
"""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

from patchlens.llm import contamination, jobs, licenses, lines, pieces, quality, shards, simhash, substrings, topk, toxicity
from patchlens.llm.texts import WORD, word_lists

VOCABULARY = [f"w{i}" for i in range(40)]


def words(text: str | None) -> list[bytes]:
    return WORD.findall((text or "").encode().lower())


def made_up_texts(seed: int) -> list[tuple[int | None, str | None]]:
    """Texts with copies, near copies and odd rows."""
    rng = random.Random(seed)
    base = ["\n".join(" ".join(rng.choices(VOCABULARY, k=rng.choice([1, 3, 8, 30, 60]))) for _ in range(3)) for _ in range(12)]
    rows = []
    for i in range(50):
        text = rng.choice(base).split(" ")
        if rng.random() < 0.6:
            text[rng.randrange(len(text))] = rng.choice(VOCABULARY)
        rows.append((i, " ".join(text)))
    return [*rows, (100, ""), (101, None), (102, " \n ! "), (None, base[0]), (103, base[1]), (103, base[1])]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts(5)


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts beside columns whose names the operators use themselves."""
    return spark.createDataFrame(texts, "doc_id long, text string").withColumns({name: F.lit("x") for name in ("id", "row", "hits", "label", "digest")})


def test_long_texts_are_read_in_slices_that_end_between_words():
    text = " ".join(VOCABULARY * 50).encode()
    assert [word for part in word_lists(text, 100) for word in part] == words(text.decode())


def test_license_phrases_are_found_at_every_place(spark):
    rows = [(1, "Licensed under CC BY-NC 4.0. All rights\nreserved. cc BY"), (2, "GNU General Public License"), (2, "all rights"), (3, None), (None, "Cc by"), (None, "Cc by"),
            (4, "Permission is hereby granted, free of any charge, to any person obtaining a copy of this software and associated documentation files")]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string").withColumn("base", F.lit(1))).collect()
    told = Counter((r["doc_id"], r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"], r["labels"]) for r in found)
    assert told == Counter([(1, 12, 3, 2, 10, "cc-by,reserved", "cc-by,cc-by-nc,reserved"), (2, 4, 1, 1, 1, "gpl", "gpl"), (2, 2, 0, None, None, "", ""), (3, 0, 0, None, None, "", ""),
                            (None, 2, 1, 0, 0, "cc-by", "cc-by"), (None, 2, 1, 0, 0, "cc-by", "cc-by"), (4, 21, 0, None, None, "", "mit")])


def test_fingerprints_and_groups_match_brute_force(docs, texts):
    def fingerprint(text):
        own = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(own[i : i + 4]), 42) for i in range(max(1, len(own) - 3))] if own else []
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    prints = [(i, fingerprint(text)) for i, text in texts]
    group = list(range(len(prints)))
    for _ in prints:
        group = [min(group[j] for j, (_, other) in enumerate(prints) if bin(own ^ other).count("1") <= 4) for _, own in prints]
    smallest = [min((i for (i, _), g in zip(prints, group) if g == own and i is not None), default=None) for own in group]
    expected = Counter((i, f"{own:016x}", first) for (i, own), first in zip(prints, smallest))
    assert Counter(map(tuple, simhash.near_duplicates(docs).collect())) == expected
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))


def test_close_fingerprints_meet_on_the_executors(spark, scratch):
    spark.range(1000).select(F.xxhash64("id").alias("print")).write.parquet(f"{scratch}/prints")
    pairs = simhash.close_pairs(spark.read.parquet(f"{scratch}/prints"), 4)
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "Join" in plan and "Broadcast" not in plan


def test_benchmark_words_match_brute_force_in_one_set_or_several(spark, docs, texts):
    items = [("b1", texts[0][1]), ("b2", "w1 w2"), ("b2", "w1 w2"), (None, texts[3][1]), ("b4", ""), ("b5", None)]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    expected = {}
    for i, text in texts:
        own, hit, found = words(text), set(), set()
        for item, passage in items:
            other = words(passage)
            for window in ([other[j : j + 13] for j in range(max(1, len(other) - 12))] if other else []):
                for at in range(len(own) - len(window) + 1):
                    if own[at : at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        found.add(item or "")
        expected[i] = len(own), len(hit), sorted(found)
    for limit in (1000, 20):
        rows = contamination.with_hits(docs, benchmark, limit=limit).select("doc_id", "hits.*", contamination.n_hit().alias("n")).collect()
        assert {r["doc_id"]: (r["n_words"], r["n"], r["items"]) for r in rows} == expected and len(rows) == len(texts)
    assert contamination.cut(b"a B, c. d", [{"first": 1, "last": 2}]) == b"a . d"


def test_repeated_lines_match_brute_force(docs, texts):
    def tokens(line):
        own = words(line)
        return frozenset(tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))) if own else None

    seen, expected = [], {}
    for i, text in sorted(set(texts), key=lambda row: (row[0] is None, row[0] or 0)):
        expected[i] = []
        for number, line in enumerate((text or "").split("\n")):
            if own := tokens(line):
                if any(len(own & other) >= 0.8 * len(own | other) - 1e-9 for other in seen):
                    expected[i].append(number)
                seen.append(own)
    rows = lines.drop_repeated_lines(docs).collect()
    assert len(rows) == len(texts) and {r["doc_id"]: r["removed_lines"] for r in rows} == expected


def test_line_tokens_tell_the_same_word_runs_apart_as_plain_text():
    rng = random.Random(3)
    own = ["a", "B", "ab", "eightlet", "ninelette", "ninelettf", "é" * 40, "x" * 128, "x" * 129, "x" * 300, "y" + "x" * 299]
    texts = ["\n".join(" ".join(rng.choices(own, k=rng.randrange(9))) for _ in range(6)).encode() for _ in range(60)] + [b"", b"\n", b"a"]
    places, runs = [], []
    for owner, text in enumerate(texts):
        for number, line in enumerate(text.split(b"\n")):
            if found := words(line.decode()):
                places.append((owner, number, max(1, len(found) - 4)))
                runs += [tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))]
    owners, numbers, sizes, tokens = lines.line_tokens(texts, 5)
    assert list(zip(owners.tolist(), numbers.tolist(), sizes.tolist())) == places
    assert len(tokens) == len(runs) and len(set(runs)) == len(set(tokens.tolist())) == len(set(zip(runs, tokens.tolist())))
    assert [len(part) for part in lines.line_tokens([b"", b" "], 5)] == [0, 0, 0, 0]


@pytest.mark.parametrize("length, batches", [(70, 2), (130, 4)])
def test_repeated_strings_match_brute_force(docs, texts, length, batches):
    values = [(i, (text or "").encode()) for i, text in texts]
    seen = Counter(text[at : at + length] for _, text in values for at in range(len(text) - length + 1))
    expected = Counter()
    for i, text in values:
        gone = {at + k for at in range(len(text) - length + 1) if seen[text[at : at + length]] > 1 for k in range(length)}
        kept = bytes(byte for at, byte in enumerate(text) if at not in gone)
        expected[i, len(text), len(gone), len([at for at in gone if at - 1 not in gone]), hashlib.sha256(kept).hexdigest()] += 1
    found = substrings.drop_repeated_strings(docs, length=length, batches=batches).drop("kept")
    assert Counter(map(tuple, found.collect())) == expected


def test_shards_fit_their_limit(docs, texts):
    for limit in (300, 1 << 20):
        rows = shards.assign_shards(docs, limit=limit).collect()
        sums = Counter()
        for r in rows:
            sums[r["shard"]] += r["n_bytes"]
        assert len(rows) == len(texts) and all(sums[r["shard"]] == r["shard_bytes"] for r in rows)
        assert all(r["shard_bytes"] <= limit or r["n_bytes"] == r["shard_bytes"] for r in rows)
        names = [name for name in sums if not name.startswith("x")]
        assert not any(a != b and b.startswith(a) for a in names for b in names)


def test_written_shards_hold_every_row_once(spark, docs, scratch):
    for limit in (300, 1 << 20):
        path = f"{scratch}/{limit}"
        shards.write_shards(docs, path, limit=limit)
        rows = spark.read.parquet(path)
        assert Counter(map(tuple, rows.select(*docs.columns).collect())) == Counter(map(tuple, docs.collect()))
        sizes = rows.groupBy("shard").agg(F.count("*").alias("n"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("n_bytes")).collect()
        assert all(r["shard"].startswith("s") and (r["n_bytes"] <= limit or r["n"] == 1) for r in sizes)
        assert (len(sizes) > 1) == (limit == 300)


def test_best_segmentations_match_brute_force():
    model = pieces.Pieces({" a": (0, -1.0), "a": (1, -2.0), "b": (2, -2.5), "ab": (3, -3.0), "ba": (4, -4.0), "aba": (5, -5.5), " ": (6, -3.0)}, list(range(10, 266)))

    def every(text):
        if not text:
            return [0.0]
        found = [model.scored[text[:j]][1] + rest for j in range(1, len(text) + 1) if text[:j] in model.scored for rest in every(text[j:])]
        return found if text[0] in model.scored else found + [model.unknown + rest for rest in every(text[1:])]

    encoder = pieces.Encoder(model, 5)
    for text in ("ab", "abab ab", "aé b  a", "ababa ba\nab", "▁a"):
        found = encoder.encode(text)
        assert np.allclose([score for score, _ in found], sorted(every(" " + text), reverse=True)[:5])
        assert all(model.decode(np.frombuffer(ids, np.int32)).decode() == text for _, ids in found)


def test_pieces_are_scored_by_the_models_own_encoding_and_common_words_stay_whole(spark):
    texts = ["the international license", "the  license\nof the\tpeople ", " ", "", None, "  the international é▁ people"] * 3
    model = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    docs = spark.createDataFrame([(text,) for text in texts], "text string")
    used = Counter(i for text in texts for i in model.encode(text or ""))
    counts = pieces.piece_counts(docs, model)
    assert {i: n for i, n in enumerate(counts.tolist()) if n} == used
    encoder = pieces.Encoder(pieces.Pieces.fit(docs, pieces.default_model()), 2)
    for text in ("the international license", "people of the license"):
        assert np.frombuffer(encoder.encode(text)[0][1], np.int32).tolist() == model.encode(text)


@pytest.mark.parametrize("symbol", ["#", "-", " ", "é"])
def test_long_runs_of_one_symbol_are_segmented_at_once(symbol):
    scored = {symbol * n: (n, -8.0 - n % 3) for n in range(1, 17)} | {"a": (17, -3.0)}
    encoder = pieces.Encoder(pieces.Pieces(scored, list(range(20, 276))), 3)
    for n in (1007, 20_000):
        text = "a" + symbol * n
        found = encoder.encode(text)
        assert len({ids for _, ids in found}) == 3 and found == sorted(found, key=lambda one: -one[0])
        assert all(encoder.pieces.decode(np.frombuffer(ids, np.int32)).decode() == text for _, ids in found)


def test_nearest_vectors_match_brute_force(spark):
    rng = random.Random(1)
    rows = [(i, [rng.choice([-0.5, 0.25, 0.75]) for _ in range(4)]) for i in range(60)]
    odd = [(100, None), (101, [1.0, None, 0.0, 0.0]), (102, [float("nan")] * 4), (103, [1.0]), (None, [1.0] * 4)]
    found = topk.top_k(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0).collect()
    whole = {i: [int(np.floor(256 * x)) for x in vector] for i, vector in rows}
    for query in (0, 20, 40):
        best = sorted((-sum(a * b for a, b in zip(whole[query], vector)), i) for i, vector in whole.items() if i != query)[:5]
        assert [(r["id"], -r["score"]) for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == query] == [(i, score) for score, i in best]


def test_classifiers_rank_held_out_texts(spark):
    rng = random.Random(2)
    bad = lambda: " ".join(rng.choices(VOCABULARY, k=40) + rng.choices(["idiot", "moron", "blorgified", "blorgish"], k=5) + ["!!"] * 10)
    rows = [(i, bad() if i % 3 == 0 else " ".join(rng.choices(VOCABULARY, k=45)), int(i % 3 == 0)) for i in range(400)] + [(900, None, 1), (901, "", 0)]
    known = spark.createDataFrame(rows, "id long, text string, label int")
    train, held = known.where("id < 300 or id >= 900"), known.where("id >= 300 and id < 900")
    toxic = toxicity.fit_toxicity(train.select("id", "text"), train.select("id", "label"), trees=3).score(held).collect()
    assert np.mean([(r["score"] >= 0.3) == (r["label"] == 1) for r in toxic]) > 0.95
    model = quality.fit_quality(train.select("id", "text"), train.select("id", "label"))
    good = held.withColumn("score", model.score(F.col("text"), spark)).collect()
    assert np.mean([(r["score"] >= 0.3) == (r["label"] == 1) for r in good]) > 0.95
    none = known.where("false")
    assert {r["score"] for r in toxicity.fit_toxicity(none, none).score(held).collect()} == {0.5}
    assert {r["score"] for r in held.select(quality.fit_quality(none, none).score(F.col("text"), spark).alias("score")).collect()} == {0.5}


def test_no_document_is_dropped_as_toxic_without_labels_to_learn_from(spark, docs, texts):
    for known in ([], [(i, None) for i in range(50)], [(i, 1) for i in range(50)]):
        kept = jobs.drop_toxic(docs, spark.createDataFrame(known, "doc_id long, toxic int"))
        assert kept.columns == docs.columns and kept.count() == len(texts)


@pytest.mark.parametrize("operator", [licenses.scan_licenses, simhash.near_duplicates, simhash.drop_near_duplicates, lines.drop_repeated_lines, substrings.drop_repeated_strings, shards.assign_shards])
def test_empty_tables_give_no_rows(docs, operator):
    assert operator(docs.where("false")).count() == 0
