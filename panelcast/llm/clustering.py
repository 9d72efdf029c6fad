"""Exact k-means over whole-number vectors, with few distance computations.

Every vector carries its nearest and second-nearest centroid, an upper bound on
the distance to the first and a lower bound on that to all others.  After the
centroids have moved, the bounds move with them and mostly prove that nothing
has changed.  Where they don't, the search starts from the closer of the two
remembered centroids and looks through that one's neighbours, nearest first.
No centroid outside a ball around the start can be among the two nearest; the
ball shrinks with every better one found.  Bounds are floating-point numbers
with a margin; what they leave open is compared in integers, so the result
equals a full search, ties included.

Vectors stay in their partitions.  A round moves only a count and a sum for
each centroid and task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.session import cut_lineage

BLOCK = 1 << 14  # vectors compared at once
MARGIN = 1e-9
STATE = ["nearest", "second", "upper", "lower"]


@dataclass
class Centroids:
    """Centroids, their neighbours in order of distance, and how far each has just moved."""

    at: np.ndarray
    moved: np.ndarray

    def __post_init__(self) -> None:
        gaps = np.sqrt(((self.at[:, None, :] - self.at[None, :, :]).astype(float) ** 2).sum(axis=2))
        np.fill_diagonal(gaps, -1.0)
        self.order = np.argsort(gaps, axis=1, kind="stable")[:, 1:]
        self.gaps = np.take_along_axis(gaps, self.order, axis=1)
        np.fill_diagonal(gaps, 0.0)
        others = np.tile(self.moved, (len(self.at), 1))
        np.fill_diagonal(others, 0.0)
        self.others_moved = others.max(axis=1)


def _squared(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    apart = points - centroids
    return np.einsum("ij,ij->i", apart, apart)


def two_nearest(points: np.ndarray, first: np.ndarray, second: np.ndarray, c: Centroids) -> tuple[np.ndarray, ...]:
    """Nearest and second-nearest centroid of each point with their squared distances; ties go to smaller numbers.

    The search starts from the closer of ``first`` and ``second``, two different centroids.
    """
    one, two = _squared(points, c.at[first]), _squared(points, c.at[second])
    swap = (two < one) | ((two == one) & (second < first))
    start, known = np.where(swap, second, first), np.where(swap, first, second)
    best, best_at, next_best, next_at = np.minimum(one, two), start.copy(), np.maximum(one, two), known.copy()
    reach, open_rows = np.sqrt(best), np.arange(len(points))
    for step in range(c.order.shape[1]):
        ball = (reach[open_rows] + np.sqrt(next_best[open_rows])) * (1 + MARGIN)
        open_rows = open_rows[c.gaps[start[open_rows], step] <= ball]
        if not open_rows.size:
            break
        rows = open_rows[c.order[start[open_rows], step] != known[open_rows]]
        other = c.order[start[rows], step]
        apart = _squared(points[rows], c.at[other])
        nearer = (apart < best[rows]) | ((apart == best[rows]) & (other < best_at[rows]))
        later = ~nearer & ((apart < next_best[rows]) | ((apart == next_best[rows]) & (other < next_at[rows])))
        up = rows[nearer]
        next_best[up], next_at[up] = best[up], best_at[up]
        best[up], best_at[up] = apart[nearer], other[nearer]
        next_best[rows[later]], next_at[rows[later]] = apart[later], other[later]
    return best_at, next_at, best, next_best


def reassign(points: np.ndarray, state: list[np.ndarray], c: Centroids) -> list[np.ndarray]:
    """The state of each point after the centroids have moved."""
    if len(c.at) == 1:
        return [np.zeros(len(points), np.int32)] * 2 + [np.zeros(len(points)), np.full(len(points), np.inf)]
    nearest, second, upper, lower = (x.copy() for x in state)
    upper += c.moved[nearest]
    lower -= c.others_moved[nearest]
    safe = np.maximum(lower, c.gaps[nearest, 0] / 2) * (1 - MARGIN)
    unsure = np.flatnonzero(~(upper < safe))
    upper[unsure] = np.sqrt(_squared(points[unsure], c.at[nearest[unsure]])) * (1 + MARGIN)
    unsure = unsure[~(upper[unsure] < safe[unsure])]
    a, b, da, db = two_nearest(points[unsure], nearest[unsure], second[unsure], c)
    nearest[unsure], second[unsure] = a, b
    upper[unsure], lower[unsure] = np.sqrt(da) * (1 + MARGIN), np.sqrt(db) * (1 - MARGIN)
    return [nearest, second, upper, lower]


def _points(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), size).astype(np.int64)


def _round(batches: Iterator[pa.RecordBatch], c: Centroids, size: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows with their new state, and at the end a row for each centroid with the count and sums of its points."""
    sums = np.zeros((len(c.at), size + 1), np.int64)
    for whole in batches:
        for i in range(0, len(whole), BLOCK):
            part = whole.slice(i, BLOCK)
            points = _points(part.column("point"), size)
            state = reassign(points, [part.column(s).to_numpy() for s in STATE], c)
            order = np.argsort(state[0], kind="stable")
            found, begin = np.unique(state[0][order], return_index=True)
            sums[found, 1:] += np.add.reduceat(points[order], begin, axis=0)
            sums[found, 0] += np.diff(np.append(begin, len(points)))
            yield pa.RecordBatch.from_arrays(
                [part.column("vec_id"), part.column("point"), *map(pa.array, state), pa.nulls(len(part), schema.field("sums").type)],
                schema=schema)
    full = np.flatnonzero(sums[:, 0])
    blank = {"nearest": pa.array(full, pa.int32()), "sums": pa.array(sums[full].tolist(), schema.field("sums").type)}
    yield pa.RecordBatch.from_arrays([blank.get(f.name, pa.nulls(len(full), f.type)) for f in schema], schema=schema)


def whole_vectors(vectors: DataFrame, vector: str, size: int, scale: int) -> DataFrame:
    """``vectors`` with the column ``point``: floor(``scale`` * x) of every component x.

    Left out are vectors that are null, have another number of components, or
    one that is null, not finite or too large to be squared exactly in 64 bits.
    """
    most = int((2 ** 61 / size) ** 0.5 / 2)
    scaled = F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) * scale <= most, F.lit(False)) & ~F.isnan(x))
    return vectors.where((F.size(vector) == size) & usable).withColumn("point", scaled.cast("array<int>"))


def cluster_vectors(
    vectors: DataFrame, k: int = 8, rounds: int = 10, size: int = 64, scale: int = 1024, seed: str = "3",
    vector: str = "embedding", vec_id: str = "vec_id",
) -> tuple[DataFrame, list[list[int]]]:
    """Assign vectors to ``k`` centroids: a row (vec_id, cluster, distance) for each, and the centroids.

    Vectors are compared as whole numbers, see :func:`whole_vectors`, by squared
    distance.  The first centroids are the vectors with the smallest SHA-256 of
    ``<seed>:<vec_id>``; with fewer vectors there are fewer centroids.  Each of
    ``rounds`` rounds assigns all vectors and moves every centroid that has any
    to the floor of their mean; then all are assigned once more.  The smaller
    centroid number wins ties.  Repeated ids are vectors of their own.
    """
    spark = vectors.sparkSession
    points = whole_vectors(vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector")), "vector", size, scale)
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = points.select(key.alias("key"), "point").orderBy("key", "point").limit(k).collect()
    at = np.array([r["point"] for r in first], np.int64).reshape(len(first), size)
    if not len(at):
        return points.selectExpr("vec_id", "0 AS cluster", "0L AS distance"), []

    far = float("inf")
    state = points.select("vec_id", "point", F.lit(0).alias("nearest"), F.lit(min(1, len(at) - 1)).alias("second"),
                          F.lit(far).alias("upper"), F.lit(-far).alias("lower"), F.lit(None).cast("array<bigint>").alias("sums"))
    kind, moved, held = dict(points.dtypes)["vec_id"], np.zeros(len(at)), None
    schema = f"vec_id {kind}, point array<int>, nearest int, second int, upper double, lower double, sums array<bigint>"
    for _ in range(rounds):
        now = Centroids(at, moved)
        state = state.where("sums IS NULL").mapInArrow(_each_round(now, size), schema).persist(StorageLevel.MEMORY_AND_DISK)
        sums = state.where("sums IS NOT NULL").select("nearest", F.posexplode("sums").alias("place", "part")).groupBy(
            "nearest", "place").agg(F.sum("part").alias("total")).collect()
        total = np.zeros((len(at), size + 1), np.int64)
        for r in sums:
            total[r["nearest"], r["place"]] = r["total"]
        after = np.where(total[:, :1] > 0, total[:, 1:] // np.maximum(total[:, :1], 1), at)
        moved, at = np.sqrt(((after - at).astype(float) ** 2).sum(axis=1)) * (1 + MARGIN), after
        if held is not None:
            held.unpersist()
        held = state

    last = Centroids(at, moved)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            own = _points(part.column("point"), size)
            nearest = reassign(own, [part.column(s).to_numpy() for s in STATE], last)[0]
            yield pa.RecordBatch.from_arrays(
                [part.column("vec_id"), pa.array(nearest, pa.int32()), pa.array(_squared(own, last.at[nearest]))],
                ["vec_id", "cluster", "distance"])

    done = cut_lineage(state.where("sums IS NULL").mapInArrow(finish, f"vec_id {kind}, cluster int, distance bigint"))
    if held is not None:
        held.unpersist()
    return done, at.tolist()


def _each_round(c: Centroids, size: int):
    """The function that a round applies to each partition."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is not None:
            yield from _round((b for part in ([first], batches) for b in part), c, size, first.schema)

    return run
