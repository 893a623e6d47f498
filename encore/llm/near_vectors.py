"""Near-duplicate embeddings by product quantisation.

Vectors of one label are dealt to inverted lists around coarse centroids, and
what is left of a vector beside its centroid is coded by the nearest codeword
of each subspace.  A vector looks for neighbours in its own list and in every
list that a neighbour at the threshold could lie in.

Inside a list, table lookups give the distance from a vector to another's
decoded code.  As the coding error of every vector is known, a pair can only
be ruled out when no vector that close could be near enough; all others are
confirmed by their exact cosine in double precision.  Lists are searched in
blocks of bounded size, and a block returns link counts and one link to a
common neighbour per vector, never its pairs.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.components import connected_components
from encore.llm.rows import ROW, numbered, smallest_id
from encore.session import materialize

MIN_COSINE = 0.93
SAMPLE_VECTORS = 16_384
VECTORS_PER_LIST = 1_024
MOST_LISTS = 1_024
SUBSPACES = 8
CODEWORDS = 256
BLOCK_VECTORS = 1_024


@dataclass(frozen=True)
class VectorIndex:
    """Coarse centroids (lists, d) and codewords (subspaces, words, d / subspaces)."""

    centroids: np.ndarray
    codewords: np.ndarray

    def residual_parts(self, residuals: np.ndarray) -> np.ndarray:
        """Residuals (n, d), padded with zeros, as (n, subspaces, part)."""
        parts, width = self.codewords.shape[0], self.codewords.shape[2]
        padded = np.zeros((len(residuals), parts * width), dtype=np.float32)
        padded[:, :residuals.shape[1]] = residuals
        return padded.reshape(len(residuals), parts, width)


def _distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Squared distances (points, centers)."""
    return np.maximum((points ** 2).sum(1)[:, None] - 2 * points @ centers.T
                      + (centers ** 2).sum(1), 0)


def _k_means(points: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    centers = points[np.random.default_rng(7).permutation(len(points))[:k]].copy()
    for _ in range(rounds):
        nearest = _distances(points, centers).argmin(1)
        sums = np.zeros_like(centers)
        np.add.at(sums, nearest, points)
        counts = np.bincount(nearest, minlength=len(centers))[:, None]
        centers = np.where(counts > 0, sums / np.maximum(counts, 1), centers)
    return centers.astype(np.float32)


def fit_index(sample: np.ndarray, n_lists: int) -> VectorIndex:
    """Fit centroids and residual codewords to unit vectors."""
    sample = sample.astype(np.float32)
    centroids = _k_means(sample, max(1, min(n_lists, len(sample))))
    width = -(-sample.shape[1] // SUBSPACES)
    empty = VectorIndex(centroids, np.zeros((SUBSPACES, 1, width), dtype=np.float32))
    residuals = empty.residual_parts(sample - centroids[_distances(sample, centroids).argmin(1)])
    k = min(CODEWORDS, len(sample))
    return VectorIndex(centroids, np.stack([_k_means(residuals[:, m], k) for m in range(SUBSPACES)]))


def unit_vectors(vectors: list) -> np.ndarray:
    matrix = np.array(vectors, dtype=np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _reach(min_cosine: float) -> float:
    """Distance between two unit vectors at the threshold."""
    return float(np.sqrt(max(0.0, 2 - 2 * min_cosine)))


def index_vectors(units: np.ndarray, index: VectorIndex, reach: float):
    """List, code and coding error of each vector, and the later lists that a
    neighbour within ``reach`` may lie in."""
    points = units.astype(np.float32)
    squared = _distances(points, index.centroids)
    own = squared.argmin(1)
    parts = index.residual_parts(points - index.centroids[own])
    codes = np.stack([_distances(parts[:, m], words).argmin(1)
                      for m, words in enumerate(index.codewords)], axis=1).astype(np.uint8)
    decoded = np.stack([words[codes[:, m]] for m, words in enumerate(index.codewords)], axis=1)
    errors = np.sqrt(((parts - decoded) ** 2).sum(axis=(1, 2)))
    # Distance from each vector to the border between its list and another.
    gaps = np.sqrt(_distances(index.centroids, index.centroids))[own]
    border = (squared - squared[np.arange(len(own)), own][:, None]) / np.maximum(2 * gaps, 1e-9)
    # A neighbour in that list lies beyond the border, so no link is missed; the
    # allowance is for single precision.
    near = border <= reach + 1e-3
    # A pair is looked up once, from the list with the lower number.
    near &= np.arange(len(index.centroids)) > own[:, None]
    return own, codes, errors, [np.flatnonzero(row) for row in near]


def _index_rows(indexes, reach, batches):
    for batch in batches:
        frame = batch.to_pandas()
        for size, part in frame.groupby(frame["vector"].map(len)):
            own, codes, errors, probes = index_vectors(unit_vectors(part["vector"].tolist()),
                                                       indexes[size], reach)
            yield pa.RecordBatch.from_arrays(
                [pa.array(part["node"]), pa.array(own.astype(np.int32)),
                 pa.array([c.tobytes() for c in codes], pa.binary()),
                 pa.array(errors.astype(np.float32)),
                 pa.array([p.astype(np.int32) for p in probes], pa.list_(pa.int32())),
                 pa.array(part["vector"], pa.list_(pa.float64())),
                 pa.array(part["label"], pa.string()), pa.array(part["copies"])],
                names=["node", "list", "code", "error", "probes", "vector", "label", "copies"])


def linked_pairs(seekers: np.ndarray, units: np.ndarray, codes: np.ndarray, errors: np.ndarray,
                 centroid: np.ndarray, index: VectorIndex, min_cosine: float) -> np.ndarray:
    """(seekers, units) true where the cosine is at least ``min_cosine``.

    Lookup distances rule pairs out; the rest is confirmed exactly.
    """
    parts = index.residual_parts(seekers - centroid)
    distance = np.zeros((len(seekers), len(units)), dtype=np.float32)
    for m, words in enumerate(index.codewords):
        distance += _distances(parts[:, m], words)[:, codes[:, m]]
    candidate = np.sqrt(distance) <= _reach(min_cosine) + errors + 1e-3
    linked = np.zeros(candidate.shape, dtype=bool)
    rows, columns = np.flatnonzero(candidate.any(1)), np.flatnonzero(candidate.any(0))
    exact = seekers[rows] @ units[columns].T >= min_cosine
    linked[np.ix_(rows, columns)] = exact & candidate[np.ix_(rows, columns)]
    return linked


def _search_block(indexes, min_cosine, key, group: pd.DataFrame) -> pd.DataFrame:
    """Link counts of a block's vectors, and a link to the smallest vector that
    each is joined to inside the block."""
    group = group.sort_values("node")
    index = indexes[len(group["vector"].iloc[0])]
    is_member = group["role"].to_numpy() == "member"
    nodes, copies = group["node"].to_numpy(), group["copies"].to_numpy()
    units = unit_vectors(group["vector"].tolist())
    members = np.flatnonzero(is_member)
    if not len(members):
        return pd.DataFrame({"node": [], "links": [], "joined": []}, dtype="int64")
    codes = np.frombuffer(b"".join(group["code"].iloc[members]), np.uint8).reshape(len(members), -1)
    linked = linked_pairs(units, units[members], codes, group["error"].to_numpy()[members],
                          index.centroids[key[2]], index, min_cosine)
    if key[3] == key[4]:  # the members among themselves, each pair from both sides
        linked[members, np.arange(len(members))] = False
    else:
        linked[members] = False
    links = linked @ copies[members]
    seekers = np.flatnonzero(~is_member)
    links[members] += linked[seekers].T @ copies[seekers]
    joined = nodes.copy()
    while True:
        low = np.where(linked, joined[members], joined[:, None]).min(1)
        back = np.where(linked, low[:, None], joined[members]).min(0)
        low[members] = np.minimum(low[members], back)
        if (low == joined).all():
            break
        joined = low
    found = links > 0
    return pd.DataFrame({"node": nodes[found], "links": links[found], "joined": joined[found]})


def _in_blocks(indexed: DataFrame) -> DataFrame:
    """Deal the vectors of each list, and those that look into it, to pairs of
    blocks: row block ``i`` looks for neighbours in member block ``j``."""
    keys = ["label", "size", "list"]
    seeking = indexed.withColumn("list", F.explode("probes"))
    both = (indexed.withColumn("role", F.lit("member"))
            .unionByName(seeking.withColumn("role", F.lit("seeker"))).drop("probes"))
    sizes = both.groupBy(*keys).agg(
        F.ceil(F.count_if(F.col("role") == "member") / BLOCK_VECTORS).alias("members"),
        F.ceil(F.count_if(F.col("role") == "seeker") / BLOCK_VECTORS).alias("seekers"))
    dealt = both.join(sizes, keys)
    blocks = F.sequence(F.lit(0).cast("long"), F.col("members") - 1)
    own = F.pmod(F.xxhash64("node"), F.when(F.col("role") == "member", F.col("members"))
                 .otherwise(F.col("seekers")))

    def pair(i, j, role):
        return F.struct(i.alias("i"), j.alias("j"), F.lit(role).alias("role"))

    # Seeker block s meets member block j as (members + s, j); the first one
    # shares the task in which that member block is searched in itself.
    def seeker_task(j):
        return pair(F.when(own == 0, j).otherwise(F.col("members") + own), j, "seeker")

    def member_tasks():
        later = F.transform(F.filter(blocks, lambda j: j > own), lambda j: pair(own, j, "seeker"))
        earlier = F.transform(F.filter(blocks, lambda i: i < own), lambda i: pair(i, own, "member"))
        visited = F.transform(
            F.filter(F.sequence(F.lit(0).cast("long"), F.greatest("seekers", F.lit(1)) - 1),
                     lambda s: s > 0), lambda s: pair(F.col("members") + s, own, "member"))
        return F.concat(F.array(pair(own, own, "member")), later, earlier, visited)

    tasks = F.when(F.col("role") == "member", member_tasks()).otherwise(
        F.transform(blocks, seeker_task))
    return (dealt.where("members > 0").withColumn("task", F.explode(tasks))
            .select(*keys, "task.*", "node", "code", "error", "vector", "copies"))


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id",
                           vector_col: str = "embedding", label_col: str = "label",
                           min_cosine: float = MIN_COSINE) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``min_cosine``.

    Returns one row per vector: its id, ``n_links`` (other vectors linked to
    it directly), ``component_id`` (smallest id that can be reached over links, its
    own included) and ``kept`` (true for one row of each component, that with the
    smallest id).

    A vector that is NULL, empty or zero or holds a NULL, NaN or infinite
    number, or whose label is NULL, links with nothing, as do vectors of
    different lengths.  Equal vectors are searched once and all count.  Ids may
    repeat or be NULL; an empty table gives an empty result.
    """
    rows = numbered(vectors.select(
        F.col(id_col).alias("id"), F.col(label_col).cast("string").alias("label"),
        F.col(vector_col).cast("array<double>").alias("vector")))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("label").isNotNull() & F.coalesce(finite, F.lit(False))
                        & F.exists("vector", lambda x: x != 0))
    classes = materialize(usable.groupBy("label", "vector").agg(
        F.min(ROW).alias("node"), F.count(F.lit(1)).alias("copies")))

    sample = (classes.orderBy(F.xxhash64("node")).limit(SAMPLE_VECTORS)
              .select("vector").toPandas()["vector"])
    # Only vectors of one label meet in a list, so the largest label sets their number.
    largest = classes.groupBy("label").count().agg(F.coalesce(F.max("count"), F.lit(0))).first()[0]
    n_lists = min(MOST_LISTS, max(1, largest // VECTORS_PER_LIST))
    sizes = [r[0] for r in classes.select(F.size("vector")).distinct().collect()]
    by_size = sample.groupby(sample.map(len)).apply(list).to_dict() if len(sample) else {}
    indexes = {n: fit_index(unit_vectors(by_size.get(n) or [[1.0] * n]), n_lists) for n in sizes}

    indexed = materialize(classes.mapInArrow(
        partial(_index_rows, indexes, _reach(min_cosine)),
        "node long, list int, code binary, error float, probes array<int>, "
        "vector array<double>, label string, copies long").withColumn("size", F.size("vector")))
    found = materialize(
        _in_blocks(indexed).groupBy("label", "size", "list", "i", "j")
        .applyInPandas(_block_search(indexes, min_cosine), "node long, links long, joined long"))

    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(found, "node", "joined")
    placed = (classes.join(links, "node", "left").join(components, "node", "left")
              .select("label", "vector", "node", F.coalesce("component", "node").alias("component"),
                      (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    members = (rows.join(placed, ["label", "vector"], "left")
               .select(ROW, "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                       F.coalesce("component", ROW).alias("component")))
    first = members.groupBy("component").agg(smallest_id("id").alias("first"))
    return members.join(first, "component").select(
        F.col("id").alias(id_col), "n_links", F.col("first.id").alias("component_id"),
        (F.col("first.row") == F.col(ROW)).alias("kept"))


def _block_search(indexes, min_cosine):
    def search(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        return _search_block(indexes, min_cosine, key, group)

    return search
