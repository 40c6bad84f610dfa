"""The operators applied to a folder of text tables, each with its production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patchlens.llm import alignment, articles, contamination, licenses, lines, pieces, shards, simhash, substrings, topk
from patchlens.llm.quality import fit_quality
from patchlens.llm.texts import fold, table
from patchlens.llm.toxicity import fit_toxicity

#: A score from here on predicts label 1.
THRESHOLD = 0.3


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id among its near copies."""
    return simhash.near_duplicates(table(spark, root, "documents"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Each document's words that also stand in benchmark items, and whether they make it contaminated."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    found = contamination.with_hits(docs, table(spark, root, "benchmark"))
    return found.select(
        "doc_id", F.col("hits.n_words").alias("n_words"), contamination.n_hit().alias("n_hit"),
        F.size("hits.items").cast("long").alias("n_items"), F.sha2(F.array_join("hits.items", ",").cast("binary"), 256).alias("items_sha256"),
        contamination.contaminated().alias("contaminated"), F.col("hits.spans").alias("spans"))


def learned_part(spark: SparkSession, root: str, label: str, held_out: Column) -> tuple[DataFrame, DataFrame]:
    """Documents and one kind of label, the latter without the ids held out."""
    docs = table(spark, root, "documents").select(F.col("doc_id").alias("id"), "text")
    labels = table(spark, root, "labels").where(~held_out).select(F.col("doc_id").alias("id"), F.col(label).alias("label"))
    return docs, labels


def predicted(rows: DataFrame, held_out: Column) -> DataFrame:
    return rows.select(F.col("id").alias("doc_id"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")) \
        .select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each document's toxicity, learned from the labelled documents outside the held-out quarter."""
    held_out = fold("doc_id", 4) == 2
    docs, labels = learned_part(spark, root, "toxic", held_out)
    return predicted(fit_toxicity(docs, labels).score(docs), held_out)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each document's quality, learned from the labelled documents outside the held-out fifth."""
    held_out = fold("doc_id", 5) == 0
    docs, labels = learned_part(spark, root, "quality", held_out)
    return predicted(docs.select("id", fit_quality(docs, labels).score(F.col("text"), spark).alias("score")), held_out)


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Each document's license phrases and notices."""
    return licenses.scan_licenses(table(spark, root, "documents"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard of at most 64 MiB that each document goes to."""
    return shards.assign_shards(table(spark, root, "documents"))


def piece_ids(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """Each document's two best SentencePiece segmentations, and whether the ids give the whole text back."""
    docs = table(spark, root, "documents")
    own = pieces.Pieces.fit(docs, model or pieces.default_model())
    found = docs.select("doc_id", pieces.encode(F.col("text"), own, spark, n=2).alias("found"))
    first, second = F.get("found", F.lit(0)), F.get("found", F.lit(1))
    return found.select("doc_id", first["ids"].alias("ids"), first["score"].alias("score"), second["ids"].alias("next_ids"), second["score"].alias("next_score"),
                        F.forall("found", lambda one: one["exact"]).alias("exact"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding, by exact inner product."""
    found = topk.top_k(table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def repeated_line_removal(spark: SparkSession, root: str) -> DataFrame:
    """Each document without the lines that nearly repeat an earlier line of any document."""
    return lines.drop_repeated_lines(table(spark, root, "documents").select("doc_id", "text"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that do not score as toxic, unchanged; held-out labels teach nothing here either.

    Where the labels can't teach the two kinds apart, all documents stay.
    """
    known = labels.where(fold("doc_id", 4) != 2).select(F.col("doc_id").alias("id"), F.col("toxic").alias("label"))
    model = fit_toxicity(docs.select(F.col("doc_id").alias("id"), "text"), known)
    if not model.trees:
        return docs
    own = docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row"), "text")
    return model.score(own).where(F.col("score") < THRESHOLD).select("row.*")


def drop_repeats(docs: DataFrame) -> DataFrame:
    """The documents without repeated lines; one that had nothing else goes as a whole."""
    found = lines.drop_repeated_lines(docs, removed="removed_lines")
    changed = F.size("removed_lines") > 0
    return found.where(~changed | F.col("text").rlike(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]")) \
        .withColumn("n_chars", F.when(changed, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))).select(*docs.columns)


def with_piece_ids(docs: DataFrame, model: str | None = None) -> DataFrame:
    """The documents with their best and second-best SentencePiece ids, ``ids`` and ``next_ids``.

    These replace columns of the same names. A null text has null ids and an
    empty one an empty list. Repeated rows stay, and an empty table stays empty.
    """
    own = pieces.Pieces.fit(docs, model or pieces.default_model())
    kept = [F.col(f"`{name}`") for name in docs.columns if name not in ("ids", "next_ids")]
    found = docs.select(F.struct(*kept).alias("row"), pieces.encode(F.col("text"), own, docs.sparkSession, n=2).alias("found"))
    return found.select("row.*", F.get("found", F.lit(0))["ids"].alias("ids"), F.get("found", F.lit(1))["ids"].alias("next_ids"))


def repeated_string_removal(spark: SparkSession, root: str) -> DataFrame:
    """Each document's bytes outside 200-byte strings that stand in more than one place, counted and digested."""
    return substrings.drop_repeated_strings(table(spark, root, "documents")).drop("kept")


def article_texts(spark: SparkSession, root: str) -> DataFrame:
    """Each page's main text and how many characters it has."""
    return articles.with_articles(table(spark, root, "pages").select("page_id", "url", "html"), text="text").select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def token_links(spark: SparkSession, root: str) -> DataFrame:
    """How each document's tokens by a byte-level vocabulary and by a piece model lie over each other."""
    return alignment.link_scores(alignment.linked(table(spark, root, "documents"))).withColumnRenamed("id", "doc_id")
