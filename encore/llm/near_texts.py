"""Near-duplicate texts by min-max hashing.

A text is the set of its distinct five-word shingles.  Each random
permutation of the shingle hashes gives two signature values, the smallest and the
largest, so a signature of 120 values costs 60 permutations.  Bands of six
values are the buckets in which candidates meet.  The lower the similarity
asked for, the more bands there are (20 for 85%, 32 for 80%), so that two texts
just similar enough miss each other in all bands less than once in 10,000 pairs.

Candidates are confirmed on their full shingle sets without listing every
pair of a bucket:

1. texts with equal words are one class from the start;
2. every member of a bucket is compared with the bucket's first member, which
   joins large families of copies in one step;
3. buckets that still hold texts of different components compare those, in
   blocks of bounded size, until no pair that met in a bucket is open.
"""

from __future__ import annotations

import hashlib
from functools import partial
from math import ceil, log, log1p

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.components import connected_components
from encore.llm.rows import ROW, numbered, smallest_id
from encore.llm.words import constants, mix, shingles, text_slices, word_hashes
from encore.session import materialize

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 85
ROWS_PER_BAND = 6
# Share of the pairs at exactly the similarity asked for that may meet in no band.
MISSED_PAIRS = 8e-5
BLOCK_SHINGLES = 400_000


def band_count(percent: int) -> int:
    """Bands needed to find texts that share ``percent`` of their shingles."""
    meet = (percent / 100) ** ROWS_PER_BAND
    return ceil(log(MISSED_PAIRS) / log1p(-meet)) if meet < 1 else 1


def signature(shingle_set: np.ndarray, bands: int) -> np.ndarray:
    """Smallest and largest value under each permutation, as (permutations, 2)."""
    n = bands * ROWS_PER_BAND // 2
    factors, shifts = constants(n, 11)[:, None], constants(n, 12)[:, None]
    low = np.full(n, np.iinfo(np.uint64).max, dtype=np.uint64)
    high = np.zeros(n, dtype=np.uint64)
    for at in range(0, len(shingle_set), 4096):
        values = shingle_set[None, at:at + 4096] * factors
        values += shifts
        np.minimum(low, values.min(axis=1), out=low)
        np.maximum(high, values.max(axis=1), out=high)
    return np.stack([low, high], axis=1)


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One bucket key per text and band from (texts, permutations, 2) values."""
    banded = signatures.reshape(len(signatures), -1, ROWS_PER_BAND)
    keys = (mix(banded) * constants(ROWS_PER_BAND, 13)).sum(axis=2, dtype=np.uint64)
    return mix(keys + constants(banded.shape[1], 14))


def _digest(words: np.ndarray) -> bytes | None:
    return hashlib.blake2b(words.tobytes(), digest_size=16).digest() if len(words) else None


def _sketches(n_bands, batches):
    for batch in batches:
        for part in text_slices(batch, "text"):
            words, first = word_hashes(part.column(1))
            sizes = np.zeros(part.num_rows, dtype=np.int64)
            digests, found, sketched = [], [], []
            for i in range(part.num_rows):
                own = words[first[i]:first[i + 1]]
                digests.append(_digest(own))
                if len(own):
                    shingle_set = shingles(own, SHINGLE_WORDS)
                    sizes[i] = len(shingle_set)
                    found.append(i)
                    sketched.append(signature(shingle_set, n_bands))
            counts = np.zeros(part.num_rows + 1, dtype=np.int32)
            counts[np.array(found, dtype=np.int64) + 1] = n_bands
            keys = (band_keys(np.stack(sketched)).ravel().view(np.int64) if found
                    else np.zeros(0, dtype=np.int64))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(digests, pa.binary()), pa.array(sizes),
                 pa.ListArray.from_arrays(pa.array(np.cumsum(counts, dtype=np.int32)),
                                          pa.array(keys))],
                names=["id", "digest", "n_shingles", "bands"])


def _shingle_sets(batches):
    for batch in batches:
        for part in text_slices(batch, "text", 2 << 20):
            words, first = word_hashes(part.column(1))
            own = [words[first[i]:first[i + 1]] for i in range(part.num_rows)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([_digest(w) for w in own], pa.binary()),
                 pa.array([shingles(w, SHINGLE_WORDS).view(np.int64) for w in own],
                          pa.list_(pa.int64()))],
                names=["digest", "shingles"])


def compare_block(group: pd.DataFrame, percent: int = SIMILARITY_PERCENT) -> pd.DataFrame:
    """Links that join the components met in one block of texts.

    ``group`` has ``node``, ``component`` and ``shingles``.  A text of the
    smallest component is compared with all others at once, then set aside;
    the rest is settled when it lies in one component.
    """
    nodes, own = group["node"].to_numpy(), group["component"].to_numpy().copy()
    sizes = group["shingles"].map(len).to_numpy()
    _, ids = np.unique(np.concatenate(group["shingles"].to_list()), return_inverse=True)
    first = np.concatenate([[0], np.cumsum(sizes)])
    here = np.zeros(ids.max() + 1, dtype=np.int32)
    is_open = np.ones(len(nodes), dtype=bool)
    links = []
    while True:
        names, counts = np.unique(own[is_open], return_counts=True)
        if len(names) < 2:
            break
        pivot = int(np.flatnonzero(is_open & (own == names[counts.argmin()]))[0])
        here[:] = 0
        here[ids[first[pivot]:first[pivot + 1]]] = 1
        shared = np.add.reduceat(here[ids], first[:-1])
        near = 100 * shared >= percent * (sizes + sizes[pivot] - shared)
        for other in np.unique(own[near & (own != own[pivot])]):
            member = int(np.flatnonzero(near & (own == other))[0])
            links.append((int(nodes[pivot]), int(nodes[member])))
            own[own == other] = own[pivot]
        is_open[pivot] = False
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _may_link(a, b, percent: int):
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def _links_to_leaders(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between the members of each bucket and its first member."""
    pairs = (members.where("node <> leader")
             .where(_may_link(F.col("n_shingles"), F.col("n_leader"), percent))
             .select("node", "leader").distinct())
    shared = F.size(F.array_intersect("shingles", "leader_shingles"))
    union = F.size("shingles") + F.size("leader_shingles") - shared
    return (pairs.join(sets, "node")
            .join(sets.select(F.col("node").alias("leader"),
                              F.col("shingles").alias("leader_shingles")), "leader")
            .where(100 * shared >= percent * union)
            .select(F.col("node").alias("a"), F.col("leader").alias("b")))


def _links_left_open(members: DataFrame, sets: DataFrame, joined: DataFrame,
                     percent: int) -> DataFrame:
    """Links between members of a bucket that comparing with its first member
    left in different components."""
    placed = (members.where("n_members > 2")
              .join(joined, "node", "left")
              .select("bucket", "node", "n_shingles",
                      F.coalesce("component", "node").alias("component")))
    # Bands often gather the same texts; one bucket per set of members is enough.
    open_buckets = (placed.groupBy("bucket")
                    .agg(F.min("component").alias("low"), F.max("component").alias("high"),
                         F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("size"),
                         F.expr("bit_xor(xxhash64(node))").alias("members"))
                    .where("low <> high")
                    .groupBy("members", "n", "low", "high", "size")
                    .agg(F.min("bucket").alias("bucket"))
                    .select("bucket", F.ceil(F.col("size") / BLOCK_SHINGLES).alias("n_blocks")))
    own_block = F.pmod(F.xxhash64("node"), F.col("n_blocks"))
    blocks = (placed.join(open_buckets, "bucket")
              .withColumn("block", own_block)
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"),
                                                        F.col("n_blocks") - 1)))
              .select("bucket", F.least("block", "other").alias("i"),
                      F.greatest("block", "other").alias("j"), "node", "component"))
    return (blocks.join(sets, "node").groupBy("bucket", "i", "j")
            .applyInPandas(lambda group: compare_block(group, percent), "a long, b long"))


def near_duplicate_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Group texts that share at least ``percent`` of their five-word shingles.

    Two texts are linked when ``100 * |A & B| >= percent * |A | B|`` for their
    sets of distinct shingles (A-Z lower-cased); a text of fewer words is one
    shingle.  Returns one row per input row, in the table's own columns names:
    the id, ``n_shingles``, ``component_id`` (smallest id that can be reached
    over links, the row's own included) and ``kept`` (true for one row of each
    component, that with the smallest id).

    NULL and blank texts have no shingles and link with nothing.  Rows without
    an id take part; they are kept only where no row of their component has
    one.  Of rows that repeat an id and belong together, one is kept.  An
    empty table gives an empty result; other columns are ignored.
    """
    marked = mark_near_duplicates(docs.select(F.col(id_col).alias("id"),
                                              F.col(text_col).alias("text")), percent)
    return marked.select(F.col("id").alias(id_col), "n_shingles", "component_id", "kept")


def mark_near_duplicates(texts: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``near_duplicate_texts`` over a table of ``id`` and ``text``."""
    id_type = texts.schema["id"].dataType.simpleString()
    sketches = numbered(texts.select("id", "text").mapInArrow(
        partial(_sketches, band_count(percent)),
        f"id {id_type}, digest binary, n_shingles long, bands array<long>"))
    classes = (sketches.where("digest is not null").groupBy("digest")
               .agg(F.min(ROW).alias("node")))
    classed = sketches.join(classes, "digest", "left")

    firsts = classed.where(F.col(ROW) == F.col("node"))
    banded = firsts.select("node", "n_shingles", F.explode("bands").alias("bucket"))
    buckets = (banded.groupBy("bucket")
               .agg(F.count(F.lit(1)).alias("n_members"),
                    F.min(F.struct("node", "n_shingles")).alias("first"))
               .where("n_members > 1")
               .select("bucket", "n_members", F.col("first.node").alias("leader"),
                       F.col("first.n_shingles").alias("n_leader")))
    members = materialize(banded.join(buckets, "bucket"))

    wanted = materialize(firsts.select("node", "id", "digest")
                         .join(members.select("node").distinct(), "node", "left_semi"))
    wanted_ids = wanted.select(F.col("id").alias("wanted_id")).distinct()
    sets = materialize(
        texts.join(wanted_ids, F.col("id").eqNullSafe(F.col("wanted_id")), "left_semi")
        .select("id", "text").mapInArrow(_shingle_sets, "digest binary, shingles array<long>")
        .join(wanted.select("node", "digest"), "digest")
        .dropDuplicates(["node"]).select("node", "shingles"))

    joined = connected_components(_links_to_leaders(members, sets, percent))
    rest = _links_left_open(members, sets, joined, percent)
    joined = connected_components(
        joined.select(F.col("node").alias("a"), F.col("component").alias("b")).union(rest))

    placed = (classed.join(joined, "node", "left")
              .select(ROW, "id", "n_shingles",
                      F.coalesce("component", "node", ROW).alias("component")))
    leaders = placed.groupBy("component").agg(smallest_id("id").alias("first"))
    return (placed.join(leaders, "component")
            .select("id", "n_shingles", F.col("first.id").alias("component_id"),
                    (F.col(ROW) == F.col("first.row")).alias("kept")))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """The documents with one of each group of near duplicates, all columns
    unchanged: that with the smallest id (see ``near_duplicate_texts``)."""
    kept = numbered(docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc")))
    own_id = F.col(f"doc.`{id_col}`")
    unique_id = F.struct(own_id.isNull().alias("missing"), own_id.alias("own"), ROW)
    marked = mark_near_duplicates(
        kept.select(unique_id.alias("id"), F.col(f"doc.`{text_col}`").alias("text")), percent)
    dropped = marked.where(~F.col("kept")).select(F.col(f"id.{ROW}").alias(ROW))
    return kept.join(dropped, ROW, "left_anti").select("doc.*")
