"""Clusters around centroids, with bounds that spare most distance computations.

Every vector carries a lower bound of its distance to all centroids but its own.
When the centroids move, the bound must be loosened by as much as another one
can have come closer.  That is less than the full way it went: the members of a
cluster lie in a sphere around its old centroid, and in the plane through that
centroid and the two ends of the way, one can read off how much closer any point
of the sphere can be to the new end than to the old one.

A vector that is nearer to its own centroid than the loosened bound stays where
it is; all others are compared with every centroid.  Vectors are whole numbers,
so distances are exact and ties are real ones.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.exact_sums import EXACT, matrix, summed_arrays
from encore.llm.rows import packed
from encore.session import IntermediateTables, materialize

# Allowance for rounding in the bounds, relative to the bound.
MARGIN = 1e-9


def squared_distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances (rows, centroids) between vectors of whole numbers."""
    largest = max(float(np.abs(x).max(initial=0)), float(np.abs(centroids).max(initial=0)))
    kind = np.float64 if 4 * x.shape[1] * largest ** 2 < EXACT else object
    a, b = x.astype(kind), centroids.astype(kind)
    return ((a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)).astype(np.int64)


def loosening(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """Per cluster, how much closer any other centroid can have come to a member.

    Points that are nearer to ``new`` than to ``old`` by some amount lie inside a
    branch of a hyperbola with these foci, and so between its asymptotes: the
    amount is at most the way times the cosine of the angle, at its middle,
    between the way and the point.  The members' sphere is seen from there under
    a known angle, and its edge nearest to the way gives the bound.
    """
    old, new = old.astype(np.float64), new.astype(np.float64)
    way = np.linalg.norm(new - old, axis=1)
    middle = (old + new) / 2
    to_sphere = old[:, None] - middle  # (cluster, moved centroid, dimension)
    away = np.linalg.norm(to_sphere, axis=2)
    along = (to_sphere * (new - old)).sum(axis=2) / np.maximum(way, 1e-300)
    aside = np.sqrt(np.maximum(away ** 2 - along ** 2, 0))
    wide = np.broadcast_to(radius[:, None] * (1 + MARGIN), away.shape)
    edge = np.sqrt(np.maximum(away ** 2 - wide ** 2, 0))
    cosine = (along * edge + aside * wide) / np.maximum(away ** 2, 1e-300)
    hit = (wide >= away) | ((along > 0) & (aside <= wide))
    closer = np.where(hit, way, way * np.clip(cosine, 0, 1))
    np.fill_diagonal(closer, 0)
    return closer.max(axis=1, initial=0)


def reassign(x: np.ndarray, cluster: np.ndarray, bound: np.ndarray, centroids: np.ndarray,
             loosened: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Nearest centroid (the lower number among equals), squared distance, new
    lower bound for all other centroids, and which vectors were compared with all."""
    cluster, bound = cluster.copy(), bound - loosened[cluster]
    bound -= MARGIN * np.abs(np.where(np.isfinite(bound), bound, 0))
    distance = np.empty(len(x), dtype=np.int64)
    for number in np.unique(cluster):
        own = cluster == number
        distance[own] = squared_distances(x[own], centroids[number:number + 1])[:, 0]
    open_ = np.sqrt(distance) * (1 + MARGIN) >= bound
    if open_.any():
        every = squared_distances(x[open_], centroids)
        nearest = every.argmin(axis=1)
        rows = np.arange(len(every))
        cluster[open_], distance[open_] = nearest, every[rows, nearest]
        others = every.astype(np.float64)
        others[rows, nearest] = np.inf
        bound[open_] = np.sqrt(others.min(axis=1))
    return cluster, distance, bound, open_


def _reassign_rows(centroids, loosened, batches):
    for batch in batches:
        cluster, distance, bound, _ = reassign(
            matrix(batch.column(1)), batch.column(2).to_numpy(), batch.column(4).to_numpy(),
            centroids, loosened)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(cluster.astype(np.int32)),
             pa.array(distance), pa.array(bound)], names=["doc", "x", "cluster", "distance", "bound"])


def _sum_members(batches) -> dict:
    """Per cluster: its members, then their sums per dimension."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        x, cluster = matrix(batch.column(0)), batch.column(1).to_numpy()
        for number in np.unique(cluster):
            own = x[cluster == number].astype(object)
            totals[int(number)] = totals.get(int(number), 0) + np.concatenate([[len(own)], own.sum(axis=0)])
    return totals


def cluster_vectors(vectors: DataFrame, start: np.ndarray, rounds: int,
                    vector_col: str = "vector") -> tuple[DataFrame, np.ndarray]:
    """Move centroids to their members' mean ``rounds`` times, then assign once more.

    ``start`` holds the first centroids (centroids, dimensions), whole numbers as
    the vectors (``array<bigint>``) are.  A mean is rounded down in every
    dimension; a centroid without members stays.  Returns the rows in the struct
    ``doc``, with ``cluster`` (a tie goes to the lower number) and ``distance``
    (squared), and the last centroids.

    Rows whose vector is NULL, holds a NULL or has another length than the
    centroids are left out, as is every row when there is no centroid.  Repeated
    rows count each time, and ids are not looked at.  A distance too great for
    64 bits is an error.
    """
    column = F.col(vector_col)
    usable = vectors.where(column.isNotNull() & ~F.exists(column, lambda x: x.isNull())
                           & (F.size(column) == start.shape[1]) & F.lit(len(start) > 0))
    rows = packed(usable)
    schema = (f"doc {rows.schema['doc'].dataType.simpleString()}, x array<bigint>, cluster int, "
              "distance long, bound double")
    state = rows.select("doc", F.col(f"doc.`{vector_col}`").alias("x"), F.lit(0).alias("cluster"),
                        F.lit(0).cast("long").alias("distance"), F.lit(float("-inf")).alias("bound"))
    centroids, loosened = start.astype(np.int64), np.zeros(len(start))
    before = None
    for last in [False] * rounds + [True]:
        written = None if last else IntermediateTables()
        state = materialize(state.mapInArrow(partial(_reassign_rows, centroids, loosened), schema), written)
        if before:
            before.release(vectors.sparkSession)
        before = written
        if not last:
            moved, radius = centroids.copy(), np.zeros(len(centroids))
            for number, (n, *sums) in summed_arrays(state.select("x", "cluster"), _sum_members).items():
                moved[number] = [total // n for total in sums]
            for row in state.groupBy("cluster").agg(F.max("distance").alias("far")).collect():
                radius[row.cluster] = np.sqrt(row.far)
            loosened, centroids = loosening(centroids, moved, radius), moved
    return state.select("doc", "cluster", "distance"), centroids
