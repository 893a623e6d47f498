"""Implicit feedback tables and ground truth.

There is no rating: the strength of a preference is how often a listener
played a recording.  ``interaction_counts`` is the table the models learn
from; ``relevant_items`` and ``top_items_per_user`` are the truth that ranked
lists are scored against.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.encoding import ITEM_ID, ROW_ID
from encore.sources.listens import KEY, USER

SPLITS = ("train", "validation", "test")


def count_pairs(events: DataFrame) -> DataFrame:
    """Rows per (user, key) of a log, NULL user or key left out."""
    return (events.where(F.col(USER).isNotNull() & F.col(KEY).isNotNull())
            .groupBy(USER, KEY).agg(F.count(F.lit(1)).alias("n_events")))


def interaction_counts(pair_counts: DataFrame, item_map: DataFrame) -> DataFrame:
    """``(split, user_id, recording_id, n_events)`` from key-level counts.

    ``pair_counts`` has ``split, user_id, recording_msid, n_events``.  The
    item map is joined after counting, so the join sees one row per pair
    instead of one per listen.
    """
    return (pair_counts.where(F.col("n_events") > 0)
            .join(item_map, on=KEY, how="inner")
            .select("split", USER, ITEM_ID, F.col("n_events").cast("long")))


def relevant_pairs(counts: DataFrame) -> DataFrame:
    """The (user, recording id) pairs of a count table: the truth set.

    A count table has one row per (split, user, id) already, so this is a
    projection; no shuffle is needed to make the pairs distinct."""
    keys = [c for c in ("split",) if c in counts.columns]
    return counts.select(*keys, USER, ITEM_ID)


def relevant_items(counts: DataFrame) -> DataFrame:
    """Per split and user, the ascending array of its distinct recording ids."""
    keys = [c for c in ("split",) if c in counts.columns]
    return (relevant_pairs(counts)
            .groupBy(*keys, USER)
            .agg(F.array_sort(F.collect_list(ITEM_ID)).alias("items")))


def top_items_per_user(counts: DataFrame, k: int = 100, keep_ties: bool = True,
                       by: str = "n_events") -> DataFrame:
    """Each user's pairs ranked ``k`` or better by ``by`` descending.

    With ``keep_ties`` the rank is 1 + the number of the user's pairs with a
    strictly larger count, so ties at the cut can yield more than ``k`` rows;
    otherwise ties break by ascending recording id and exactly ``k`` rows are
    kept.  A literal rank filter lets Spark cut each group to its top rows
    before the shuffle.
    """
    keys = [c for c in ("split",) if c in counts.columns]
    window = Window.partitionBy(*keys, USER)
    if keep_ties:
        rank = F.rank().over(window.orderBy(F.col(by).desc()))
    else:
        rank = F.row_number().over(window.orderBy(F.col(by).desc(), F.col(ITEM_ID).asc()))
    return (counts.withColumn("rank", rank.cast("int"))
            .where(F.col("rank") <= k))


def ranked_lists(ranked: DataFrame, column: str = "items") -> DataFrame:
    """Fold ranked rows into one array per user, by rank then id ascending."""
    keys = [c for c in ("split",) if c in ranked.columns]
    entries = F.array_sort(F.collect_list(F.struct(F.col("rank"), F.col(ITEM_ID))))
    return (ranked.groupBy(*keys, USER)
            .agg(F.transform(entries, lambda e: e[ITEM_ID]).alias(column)))


def interaction_matrix(train_counts: DataFrame, user_map: DataFrame) -> DataFrame:
    """Sparse user x item count matrix of the training split as coordinates.

    Rows are ``row_id`` of the user map; columns are recording ids of the
    whole item map, so test-only ids are empty columns.
    """
    return (train_counts.join(user_map, on=USER, how="inner")
            .select(F.col(ROW_ID), F.col(ITEM_ID), F.col("n_events")))
