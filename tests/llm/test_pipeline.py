"""The whole preparation of a corpus, on documents made up for the test."""

from __future__ import annotations

import os
import random

import corpus_pipeline
from patchlens.llm import simhash


def test_stages_drop_copies_and_benchmark_passages_and_keep_the_rest(spark, scratch):
    rng = random.Random(5)
    line = lambda: " ".join("".join(rng.choices("abcdefghij", k=rng.randrange(3, 9))) for _ in range(40))
    clean = [(i, "\n".join([line(), line()])) for i in range(20)]
    passage = line()
    rows = [*clean, (100, clean[3][1]), (101, passage), (102, None), (103, "")]
    docs = [(i, text, "en", "made up", len(text or "")) for i, text in rows]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(os.path.join(scratch, "documents.parquet"))
    spark.createDataFrame([("b1", passage)], "item_id string, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(os.path.join(scratch, "labels.parquet"))
    found = {r["doc_id"]: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert {i for i, _ in clean} <= found.keys() and not {100, 101} & found.keys()
    assert all(found[i]["text"] == text and len(found[i]["ids"]) > 0 for i, text in clean)


def test_near_copies_are_paired_without_the_driver(spark, monkeypatch):
    plans = []

    def components(links):
        plans.append(links._jdf.queryExecution().executedPlan().toString())
        return found(links)

    found = simhash.components
    monkeypatch.setattr(simhash, "components", components)
    docs = spark.createDataFrame([(i, f"text {i // 2} made up for the test") for i in range(10)], "doc_id long, text string")
    assert {r["doc_id"] for r in corpus_pipeline.near_dedup(spark, docs, "").collect()} == {0, 2, 4, 6, 8}
    assert len(plans) == 1 and "Broadcast" not in plans[0]


def test_near_dedup_computes_fingerprints_once_in_a_pass(spark):
    docs = spark.createDataFrame([(i, f"text {i // 2} made up for the test") for i in range(10)], "doc_id long, text string")
    plan = corpus_pipeline.near_dedup(spark, docs, "")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
