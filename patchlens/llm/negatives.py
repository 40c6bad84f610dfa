"""Hard negatives: for an anchor and each of its positives, the best rows of other labels that score clearly below the positive.

Scores are inner products of whole numbers. Every vector is stored with its
angles to a few reference directions. By the triangle inequality these bound the
angle between an anchor and a tile of vectors, hence the cosine, and with the
norms the score. Only tiles whose bounds reach into a wanted range of scores are
scored. Vectors and anchors meet in blocks of bounded size, so no task holds all
of either.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patchlens.llm.texts import staged

#: Directions that angles are stored to.
REFERENCES = 16
#: Vectors and anchors of one block, and vectors whose angles are bounded together.
ROWS, ANCHORS, TILE = 16384, 2048, 256
#: Above this, sums in double precision are no longer exact.
EXACT = float(1 << 53)
#: Far beyond the error of a computed angle.
SLACK = 1e-6
LEAST = np.iinfo(np.int64).min


def matrix(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """Lists of one length as the rows of a matrix."""
    flat = column.combine_chunks().flatten() if len(column) else pa.array([], pa.int64())
    return np.asarray(flat).astype(kind).reshape(len(column), -1) if len(column) else np.zeros((0, 0), kind)


def measured(directions: dict[int, np.ndarray]) -> Callable:
    """Adds each vector's norm and its angles to the directions of its length."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            norms, angles = [], []
            for values in batch["values"]:
                own = np.array(values.as_py(), float)
                norms.append(float(np.linalg.norm(own)))
                known = directions.get(len(own), np.zeros((1, len(own))))
                angles.append(np.arccos(np.clip(known @ own / (norms[-1] or 1.0), -1, 1)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(norms, pa.float64()), pa.array(angles, pa.list_(pa.float64()))], [*batch.schema.names, "norm", "angles"])

    return measure


def score_bounds(angles: np.ndarray, norms: np.ndarray, tile_angles: np.ndarray, tile_norms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and the greatest score that each anchor can have with any vector of a tile."""
    low, high = tile_angles.min(0), tile_angles.max(0)
    nearest = np.maximum(np.maximum(low - angles, angles - high), 0).max(1) - SLACK
    farthest = np.minimum(angles + high, 2 * np.pi - angles - low).min(1) + SLACK
    least, greatest = np.cos(np.clip(farthest, 0, np.pi)), np.cos(np.clip(nearest, 0, np.pi))
    shortest, longest = tile_norms.min(), tile_norms.max()
    slack = 1 + SLACK * norms * longest
    return norms * least * np.where(least < 0, longest, shortest) - slack, norms * greatest * np.where(greatest > 0, longest, shortest) + slack


def best(found: tuple[np.ndarray, ...], k: int) -> tuple[np.ndarray, ...]:
    """Of rows (place, id, score) the k of each place with the highest score, ties to smaller ids."""
    place, ids, scores = found
    order = np.lexsort((ids, -scores, place))
    kept = order[np.arange(len(order)) - np.searchsorted(place[order], place[order]) < k]
    return place[kept], ids[kept], scores[kept]


def searched(same: bool, k: int) -> Callable:
    """Finds, in one block, each anchor's k best rows of its own label or of others within each of its ranges of scores (100 times the score)."""

    def search(_, rows: pa.Table, anchors: pa.Table) -> pa.Table:
        names = ["key", "place", "id", "score"]
        if not (len(rows) and len(anchors)):
            return pa.table([pa.array([], pa.int64())] * 4, names)
        values, asked = matrix(rows["values"], np.int64), matrix(anchors["values"], np.int64)
        row_angles, angles = matrix(rows["angles"], float), matrix(anchors["angles"], float)
        row_norms, norms = np.asarray(rows["norm"]), np.asarray(anchors["norm"])
        ids, labels, own, label = (np.asarray(t[c]) for t in (rows, anchors) for c in ("id", "label"))
        ranges = [np.array(r, np.int64).reshape(-1, 2) for r in anchors["ranges"].to_pylist()]
        places = max(map(len, ranges))
        low, high = np.full((len(own), places), np.iinfo(np.int64).max), np.full((len(own), places), LEAST)
        for i, r in enumerate(ranges):
            low[i, : len(r)], high[i, : len(r)] = r.T
        exact = (row_norms.max() * norms.max()) < EXACT
        found = (np.zeros(0, np.int64),) * 3
        floor = np.full(low.shape, LEAST)
        order = np.lexsort((row_angles.min(1), row_angles.argmin(1)))
        for at in range(0, len(order), TILE):
            tile = order[at : at + TILE]
            least, greatest = score_bounds(angles, norms, row_angles[tile], row_norms[tile])
            reached = (100 * greatest[:, None] >= low) & (100 * least[:, None] <= high) & (greatest[:, None] >= floor)
            some = np.flatnonzero(reached.any(1))
            scores = (asked[some].astype(float) @ values[tile].T.astype(float)).astype(np.int64) if exact else asked[some] @ values[tile].T
            allowed = ((label[some, None] == labels[tile]) == same) & (own[some, None] != ids[tile])
            for place in range(places):
                fits = allowed & (100 * scores >= low[some, place, None]) & (100 * scores <= high[some, place, None]) & (scores >= floor[some, place, None])
                anchor, column = np.nonzero(fits)
                if len(anchor):
                    new = some[anchor] * places + place, ids[tile][column], scores[anchor, column]
                    found = best(tuple(map(np.concatenate, zip(found, new))), k)
            full = np.flatnonzero(np.bincount(found[0], minlength=floor.size) == k)
            floor.flat[full] = found[2][np.searchsorted(found[0], full, "right") - 1]
        key = np.asarray(anchors["key"])[found[0] // places]
        return pa.table([key, found[0] % places, found[1], found[2]], names)

    return search


def best_rows(rows: DataFrame, anchors: DataFrame, same: bool, k: int) -> DataFrame:
    """``key``, ``place`` (of the range), ``rank``, ``id`` and ``score`` of each anchor's k best rows in each of its ``ranges``."""
    blocks, sheets = (max(1, -(-part.count() // size)) for part, size in ((rows, ROWS), (anchors, ANCHORS)))

    def dealt(part: DataFrame, own: str, count: int, other: str, copies: int) -> DataFrame:
        return part.withColumn(own, F.pmod(F.xxhash64("key"), F.lit(count)).cast("int")).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))) \
            .groupBy("block", "sheet", F.size("values").alias("length"))

    pairs = dealt(rows, "block", blocks, "sheet", sheets).cogroup(dealt(anchors, "sheet", sheets, "block", blocks))
    found = pairs.applyInArrow(searched(same, k), "key long, place long, id long, score long")
    order = Window.partitionBy("key", "place").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, asked: Column, id: str = "vec_id", label: str = "label", vector: str = "embedding", scale: int = 256,
                   positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and ``negative_score``.

    Anchors are the rows that ``asked`` selects. An anchor's positives are the
    best other rows of its label; a positive's negatives are the best rows of
    other labels that score from ``low`` to ``high`` percent of what the positive
    does. Components count as floor(scale * x), and ties go to the smaller id.

    Rows take no part if their id, label or vector is null or a component is null
    or not finite. Vectors of different lengths do not meet, nor do rows with
    equal ids. An anchor that is repeated as a whole is asked once; other
    repeated rows each count. An empty table gives an empty result.
    """
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    usable = vectors.where(F.col(id).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & ~F.exists(vector, odd)).select(
        F.col(id).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
        F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double"))).alias("values"), F.coalesce(asked, F.lit(False)).alias("asked"))
    directions: dict[int, list] = {}
    for row in usable.where(F.exists("values", lambda x: x != 0)).orderBy("id", "values").limit(REFERENCES).collect():
        directions.setdefault(len(row["values"]), []).append(np.array(row["values"], float) / np.linalg.norm(np.array(row["values"], float)))
    stored = usable.withColumn("key", F.monotonically_increasing_id())
    rows = staged(stored.mapInArrow(measured({size: np.array(own) for size, own in directions.items()}),
                                    "id long, label long, values array<long>, asked boolean, key long, norm double, angles array<double>"), "vectors")
    anchors = rows.where("asked").groupBy("id", "label", "values").agg(*[F.min_by(c, "key").alias(c) for c in ("norm", "angles")], F.min("key").alias("key"))
    rows = rows.drop("asked")
    everything = F.array(F.array(F.lit(-(1 << 62)), F.lit(1 << 62)))
    top = staged(best_rows(rows, anchors.withColumn("ranges", everything), True, positives), "positives")
    ranges = F.transform("positives", lambda p: F.array(low * p["score"], high * p["score"]))
    own = top.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("rank", "id", "score"))).alias("positives"))
    told = staged(anchors.join(own, "key").withColumn("ranges", ranges), "anchors")
    found = best_rows(rows, told.drop("positives"), False, negatives)
    positive = F.get("positives", F.col("place").cast("int"))
    return found.withColumnsRenamed({"id": "negative_id", "score": "negative_score"}).join(told.select("key", F.col("id").alias("anchor_id"), "positives"), "key").select(
        "anchor_id", positive["id"].alias("positive_id"), "rank", "negative_id", positive["score"].alias("positive_score"), "negative_score")
