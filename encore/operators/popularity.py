"""Damped popularity.

``score(item) = events(item) / (listeners(item) + beta)`` over the training
split: plays per listener, damped so that a recording with few listeners
needs many plays to rank.  A recording played 50 times by one listener
outranks one played once by each of 30 listeners.  Ties break by ascending
recording id, so every list is deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.encoding import ITEM_ID
from encore.operators.positions import running_positions
from encore.sources.listens import USER

# The damping values the sweep tries: 2 to 4096, doubling.
BETAS = (2, 4, 8, 16, 32, 64, 128, 256, 512, 1024, 2048, 4096)
DEFAULT_BETA = 16


def item_statistics(train_counts: DataFrame) -> DataFrame:
    """Per recording id: ``n_events`` (plays) and ``n_listeners`` (distinct
    users), from per-(user, id) counts, so the distinct count is a plain count."""
    return train_counts.groupBy(ITEM_ID).agg(
        F.sum("n_events").cast("long").alias("n_events"),
        F.count(F.lit(1)).alias("n_listeners"))


def damped_score(beta) -> F.Column:
    return F.col("n_events") / (F.col("n_listeners") + F.lit(beta))


def popularity_scores(train_counts: DataFrame, beta: float = DEFAULT_BETA) -> DataFrame:
    """``(recording_id, n_events, n_listeners, score)`` for ids with plays."""
    return item_statistics(train_counts).withColumn("score", damped_score(beta))


def top_popular(scores: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` best ids, score descending then id ascending, with
    ``position`` 1..k.  Spark takes the top k per partition before merging."""
    order = [F.col("score").desc(), F.col(ITEM_ID).asc()]
    top = scores.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                      ITEM_ID, "score")


def top_lists_by_beta(stats: DataFrame, betas=BETAS, k: int = 100) -> DataFrame:
    """``(beta, position, recording_id, score)``: the top ``k`` for every beta
    in one plan over one scan of the item statistics.

    The literal rank filter lets Spark keep only the top ``k`` rows per beta
    in each partition before the shuffle, so the final sort per beta sees at
    most ``k`` rows per input partition, not the catalogue.
    """
    beta_values = F.array(*[F.lit(int(b)) for b in betas])
    scored = stats.select(ITEM_ID, F.explode(beta_values).alias("beta"),
                          "n_events", "n_listeners")
    scored = scored.withColumn("score", F.col("n_events") / (F.col("n_listeners") + F.col("beta")))
    window = Window.partitionBy("beta").orderBy(F.col("score").desc(), F.col(ITEM_ID).asc())
    return (scored.withColumn("position", F.row_number().over(window).cast("int"))
            .where(F.col("position") <= k)
            .select(F.col("beta").cast("int"), "position", ITEM_ID, "score"))


def recommend_popular(users: DataFrame, top: DataFrame) -> DataFrame:
    """Every user gets the same list: ``(user_id, position, recording_id)``.

    ``top`` is a top-k list (at most k rows), so it is broadcast."""
    return (users.select(USER).distinct()
            .crossJoin(F.broadcast(top.select("position", ITEM_ID)))
            .select(USER, "position", ITEM_ID))


def ranked_catalogue(scores: DataFrame) -> DataFrame:
    """Every scored id with its global ``rank`` (1-based) by score descending,
    id ascending, numbered without gathering the catalogue in one task."""
    ranked = running_positions(scores.select(ITEM_ID, "score"), [],
                               [F.col("score").desc(), F.col(ITEM_ID)],
                               before="_rank_before")
    return ranked.select(ITEM_ID, "score", (F.col("_rank_before") + 1).alias("rank"))


def recommend_popular_unseen(users: DataFrame, seen: DataFrame, scores: DataFrame,
                             k: int = 100) -> DataFrame:
    """Per user, the first ``k`` ids of the popularity order it has not seen.

    A user who has seen ``m`` of the ids ranked before its k-th unseen one
    needs exactly the ranks ``1..k+m``.  Sorting a user's seen ranks as
    ``r_1 < r_2 < ...``, ``r_i - i`` unseen ids precede ``r_i``, so
    ``m = #{i : r_i - i < k}``.  Each user therefore expands only its own
    ``k + m`` candidate ranks; nobody's candidates depend on the heaviest
    user's history.
    """
    catalogue = ranked_catalogue(scores)
    seen_ranks = (seen.select(USER, ITEM_ID).distinct()
                  .join(catalogue.select(ITEM_ID, "rank"), on=ITEM_ID, how="inner"))
    numbered = running_positions(seen_ranks, [USER], ["rank"], before="_seen_before")
    blocked = (numbered.where(F.col("rank") - (F.col("_seen_before") + 1) < k)
               .groupBy(USER).agg(F.count(F.lit(1)).alias("m")))
    people = (users.select(USER).where(F.col(USER).isNotNull()).distinct()
              .join(blocked, on=USER, how="left")
              .select(USER, F.coalesce(F.col("m"), F.lit(0)).alias("m")))
    candidates = people.select(
        USER, F.explode(F.sequence(F.lit(1).cast("long"), (F.col("m") + k).cast("long")))
        .alias("rank"))
    unseen = candidates.join(seen_ranks.select(USER, "rank"), on=[USER, "rank"],
                             how="left_anti")
    picked = unseen.join(catalogue.select("rank", ITEM_ID), on="rank", how="inner")
    window = Window.partitionBy(USER).orderBy("rank")
    return (picked.withColumn("position", F.row_number().over(window).cast("int"))
            .where(F.col("position") <= k)
            .select(USER, "position", ITEM_ID))
