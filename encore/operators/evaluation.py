"""Ranking metrics computed as joins and aggregations.

For one user, ``P`` is a ranked prediction list (positions from 1) and ``T``
the set of relevant items; ``hits(j)`` counts relevant items among the first
``j`` predictions.

* average precision: ``sum(hits(j) / j for P[j] in T) / |T|`` (not cut at k)
* NDCG@k, binary relevance:
  ``sum(1/log2(j+1) for j <= k, P[j] in T) / sum(1/log2(j+1) for j <= min(k, |T|))``
* precision@k: ``hits(k) / k``, dividing by k even when ``P`` is shorter.

The predictions are never folded into arrays.  Prediction rows
``(user, position, item)`` are joined to truth pairs ``(user, item)``; only
the hits survive, so a user's work is bounded by the length of its list.
A list shared by every user (a popularity top-k) has no user column and is
broadcast: it is at most ``k`` rows per list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.encoding import ITEM_ID
from encore.operators.positions import running_positions
from encore.sources.listens import USER


def ideal_dcg(m: Column) -> Column:
    """``sum(1 / log2(j + 1) for j in 1..m)``; 0 when ``m`` is 0."""
    series = F.aggregate(F.sequence(F.lit(1), F.greatest(m, F.lit(1))), F.lit(0.0),
                         lambda acc, j: acc + F.lit(1.0) / F.log2(j + 1))
    return F.when(m > 0, series).otherwise(F.lit(0.0))


def per_user_metrics(predictions: DataFrame, truth: DataFrame, ndcg_k: int = 10,
                     precision_k: int | None = 100, list_keys: tuple = (),
                     truth_keys: tuple = (), users: DataFrame | None = None,
                     bounded_lists: bool = True) -> DataFrame:
    """AP, NDCG@``ndcg_k`` and precision@``precision_k`` per user.

    ``predictions``: ``(*list_keys, [user_id,] position, recording_id)`` with
    distinct items per list.  Without ``user_id`` it is one list per
    ``list_keys`` value, given to every user; if it has ``truth_keys``, to those
    of that part alone.  ``truth``:
    ``(*truth_keys, user_id, recording_id)``, distinct pairs.  ``users``
    (``*truth_keys, user_id``) restricts the scored users; by default every
    user with truth is scored, and a user without predictions scores 0.

    ``bounded_lists`` says every list is short (a top-k), so hits can be
    numbered with a window; otherwise a skew-safe running count is used.
    """
    list_keys, truth_keys = list(list_keys), list(truth_keys)
    shared_list = USER not in predictions.columns
    truth_stats = truth.groupBy(*truth_keys, USER).agg(
        F.count(F.lit(1)).alias("n_relevant"))
    if users is not None:
        truth_stats = truth_stats.join(users.select(*truth_keys, USER).distinct(),
                                       on=[*truth_keys, USER], how="inner")
    if list_keys:
        # Only the distinct list keys (a handful of parameter values) fan out.
        truth_stats = truth_stats.crossJoin(
            F.broadcast(predictions.select(*list_keys).distinct()))

    parts = [k for k in truth_keys if k in predictions.columns]
    if shared_list:
        hits = truth.join(F.broadcast(predictions), on=[*parts, ITEM_ID], how="inner")
    else:
        hits = predictions.join(truth, on=[*parts, USER, ITEM_ID], how="inner")
    group = [*truth_keys, *list_keys, USER]
    if bounded_lists:
        hit_no = F.row_number().over(Window.partitionBy(*group).orderBy("position"))
        hits = hits.withColumn("hit_no", hit_no)
    else:
        hits = running_positions(hits.select(*group, "position"), group, ["position"],
                                 before="_hits_before")
        hits = hits.withColumn("hit_no", F.col("_hits_before") + 1)
    aggs = [
        F.sum(F.col("hit_no") / F.col("position")).alias("_ap_sum"),
        F.sum(F.when(F.col("position") <= ndcg_k,
                     F.lit(1.0) / F.log2(F.col("position") + 1))).alias("_dcg"),
    ]
    if precision_k:
        aggs.append(F.count_if(F.col("position") <= precision_k).alias("_p_hits"))
    hit_stats = hits.groupBy(*group).agg(*aggs)
    joined = truth_stats.join(hit_stats, on=group, how="left")
    n_rel = F.col("n_relevant")
    cols = [*group, n_rel,
            (F.coalesce(F.col("_ap_sum"), F.lit(0.0)) / n_rel).alias("ap"),
            (F.coalesce(F.col("_dcg"), F.lit(0.0))
             / ideal_dcg(F.least(n_rel, F.lit(ndcg_k)).cast("int"))).alias("ndcg")]
    if precision_k:
        cols.append((F.coalesce(F.col("_p_hits"), F.lit(0)) / F.lit(float(precision_k)))
                    .alias("precision"))
    return joined.select(*cols)


def mean_metrics(per_user: DataFrame, keys: tuple = ()) -> DataFrame:
    """Means over users of whatever metric columns ``per_user`` has."""
    metric_cols = [c for c in ("ap", "ndcg", "precision") if c in per_user.columns]
    names = {"ap": "map", "ndcg": "ndcg", "precision": "precision"}
    return per_user.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_users"),
        *[F.avg(c).alias(names[c]) for c in metric_cols])


def list_rows(lists: DataFrame, items: str = "items", keys: tuple = (USER,)) -> DataFrame:
    """Unfold ordered arrays into ``(*keys, position, recording_id)`` rows."""
    return lists.select(*keys, F.posexplode(items).alias("_pos", ITEM_ID)).select(
        *keys, (F.col("_pos") + 1).cast("int").alias("position"), ITEM_ID)
