"""Exact nearest vectors by distributed histogram selection.

Queries go to the scan tasks in blocks of bounded size. Every task scores its
vectors against the block and counts the scores in equal bins; the sums over all
tasks tell in which bin each query's k-th score lies. That bin is cut into bins
again until a bin is one score wide. A last pass keeps what reaches the k-th
score, with ties broken by the smaller id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patchlens.llm.texts import staged

BINS = 1024
#: Queries that travel together, and vectors scored at a time.
QUERIES, ROWS = 2048, 1024
#: Above this, sums in double precision are no longer exact.
EXACT = float(1 << 53)


def scores(rows: pa.RecordBatch, queries: list[tuple[int, list[int]]]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of scores: which queries (rows), which ids (columns), and their inner products; a query's own id scores lowest of all."""
    lengths = np.asarray(rows["values"].value_lengths())
    for length in np.unique(lengths):
        mine = np.array([i for i, (_, values) in enumerate(queries) if len(values) == length], np.int64)
        same = rows.filter(pa.array(lengths == length))
        if not len(mine):
            continue
        asked = np.array([queries[i][1] for i in mine], np.int64).reshape(len(mine), length)
        names = np.array([queries[i][0] for i in mine], np.int64)
        for at in range(0, len(same), ROWS):
            part = same.slice(at, ROWS)
            values = np.asarray(part["values"].flatten()).reshape(len(part), length)
            reach = np.sqrt((asked.astype(float) ** 2).sum(1).max(initial=0) * (values.astype(float) ** 2).sum(1).max(initial=0))
            products = (asked.astype(float) @ values.T.astype(float)).astype(np.int64) if reach < EXACT else asked @ values.T
            ids = np.asarray(part["id"])
            products[names[:, None] == ids[None, :]] = np.iinfo(np.int64).min
            yield mine, ids, products


def counted(queries, low: np.ndarray, span: int, width: int, need: np.ndarray) -> Callable:
    """A task's highest filled bins of ``width`` scores in each query's ``span`` from ``low``, down to the one with its ``need``-th score; lower ones cannot matter."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(low), BINS), np.int64)
        for batch in batches:
            for mine, _, products in scores(batch, queries.value):
                bins = (products - low[mine, None]) // width
                inside = (products >= low[mine, None]) & (products - low[mine, None] < span)
                flat = (np.arange(len(mine))[:, None] * BINS + bins)[inside]
                counts[mine] += np.bincount(flat, minlength=len(mine) * BINS).reshape(len(mine), BINS)
        higher = counts[:, ::-1].cumsum(1)[:, ::-1] - counts
        query, bin_ = np.nonzero((counts > 0) & (higher < need[:, None]))
        yield pa.RecordBatch.from_pydict({"query": query, "bin": bin_, "n": counts[query, bin_]})

    return count


def kept(queries, least: np.ndarray, k: int) -> Callable:
    """Of each scored block, every query's best k that reach its k-th score."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for mine, ids, products in scores(batch, queries.value):
                query, column = np.nonzero((products >= least[mine, None]) & (products != np.iinfo(np.int64).min))
                found, names = products[query, column], ids[column]
                order = np.lexsort((names, -found, query))
                query, found, names = query[order], found[order], names[order]
                rank = np.arange(len(query)) - np.searchsorted(query, query)
                top = rank < k
                yield pa.RecordBatch.from_pydict({"query": mine[query[top]], "id": names[top], "score": found[top]})

    return keep


def top_of_block(rows: DataFrame, queries: list[tuple[int, list[int]]], reach: float, k: int) -> DataFrame:
    """``query`` (position in the list), ``id``, ``score`` and ``rank`` of each query's best k."""
    shared = rows.sparkSession.sparkContext.broadcast(queries)
    size = np.sqrt([float(sum(v * v for v in values)) for _, values in queries])
    low = -np.ceil(size * reach).astype(np.int64) - 1
    span = int(-2 * low.min() + 1)
    need = np.full(len(queries), k, np.int64)
    down = Window.partitionBy("query").orderBy(F.desc("bin"))
    while span > 1:
        width = -(-span // BINS)
        bins = rows.mapInArrow(counted(shared, low, span, width, need), "query long, bin long, n long").groupBy("query", "bin").agg(F.sum("n").alias("n"))
        wanted = rows.sparkSession.createDataFrame([(i, int(n)) for i, n in enumerate(need)], "query long, need long")
        filled = bins.withColumn("total", F.sum("n").over(down)).join(F.broadcast(wanted), "query")
        hit = filled.where("total >= need and total - n < need").collect()
        found = {row.query: row for row in hit}
        for i in range(len(queries)):
            if i in found:
                low[i] += found[i].bin * width
                need[i] -= found[i].total - found[i].n
        span = width
    best = rows.mapInArrow(kept(shared, low, k), "query long, id long, score long")
    return best.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))).where(F.col("rank") <= k)


def top_k(vectors: DataFrame, asked: Column, id: str = "vec_id", vector: str = "embedding", scale: int = 256, k: int = 5) -> DataFrame:
    """For each row that ``asked`` selects, the k other rows with the largest inner product: ``query_id``, ``rank`` from 1, ``id`` and ``score``.

    Components count as floor(scale * x). Rows take no part if their id or
    vector is null or a component is null or not finite. Vectors of different
    lengths do not meet. Rows that share the query's id are not its candidates;
    equal query rows are asked once, other repeated rows are each a candidate.
    A query with fewer candidates gets them all.
    """
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    whole = F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double")))
    usable = F.col(id).isNotNull() & F.col(vector).isNotNull() & ~F.exists(vector, odd)
    rows = staged(vectors.where(usable).select(F.col(id).cast("long").alias("id"), whole.alias("values"), F.coalesce(asked, F.lit(False)).alias("asked")), "vectors")
    norm = F.aggregate("values", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    reach = rows.agg(F.sqrt(F.max(norm))).first()[0] or 0.0
    questions = ((row.id, list(row["values"])) for row in rows.where("asked").select("id", "values").distinct().toLocalIterator())
    results = []
    while block := list(islice(questions, QUERIES)):
        names = rows.sparkSession.createDataFrame([(i, name) for i, (name, _) in enumerate(block)], "query long, query_id long")
        best = top_of_block(rows.select("id", "values"), block, reach, k).join(F.broadcast(names), "query")
        results.append(best.select("query_id", F.col("rank").cast("int").alias("rank"), "id", "score"))
    if not results:
        return rows.where("false").select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), "id", F.col("id").alias("score"))
    return reduce(DataFrame.union, results if len(results) == 1 else [staged(result, "nearest") for result in results])
