"""Estimation jobs: distinct counts, heavy hitters and activity quantiles.

Sketches are used where one small summary serves a whole log: HyperLogLog++
for a log's distinct listeners, keys and pairs; Greenwald-Khanna quantiles
for the activity distribution; the frequent-items summary for heavy hitters.

Per-key distinct counts are computed exactly instead.  A per-key sketch
precise to a few percent holds kilobytes per key in every task that sees the
key, and with one key per few dozen listens that shuffles far more than the
distinct (key, listener) pairs themselves, which map-side de-duplication
already shrinks.  The exact answer is then the cheaper one and its error is 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.operators.popularity import DEFAULT_BETA
from encore.session import apply_job_conf
from encore.sources.listens import KEY, USER, read_log

QUANTILES = (0.5, 0.9, 0.99, 0.999, 1.0)
HEAVY_SHARE = 0.005
PROFILE_RSD = 0.005
QUANTILE_ACCURACY = 10000


def listeners_per_key(events: DataFrame) -> DataFrame:
    """``(recording_msid, n_rows, n_listeners)`` per non-NULL key: rows with
    the key and its distinct non-NULL listeners, in two aggregations."""
    keyed = events.where(F.col(KEY).isNotNull())
    per_pair = keyed.groupBy(KEY, USER).agg(F.count(F.lit(1)).alias("_rows"))
    return per_pair.groupBy(KEY).agg(
        F.sum("_rows").cast("long").alias("n_rows"),
        F.count(USER).alias("n_listeners"))


def approx_listeners_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct listeners of every key of the training log; a row
    without a listener is a row of its key, but no listener."""
    apply_job_conf(spark)
    counts = listeners_per_key(read_log(spark, data_dir, "train"))
    return counts.select(KEY, "n_rows", F.col("n_listeners").alias("est_listeners"))


def approx_popularity_top100(spark: SparkSession, data_dir: str) -> DataFrame:
    """Damped-popularity top 100 (beta = 16) of the whole training log by
    key; rows with a NULL user or key are left out."""
    apply_job_conf(spark)
    events = read_log(spark, data_dir, "train").where(F.col(USER).isNotNull())
    counts = listeners_per_key(events)
    scored = counts.withColumn(
        "est_score", F.col("n_rows") / (F.col("n_listeners") + F.lit(DEFAULT_BETA)))
    top = scored.orderBy(F.col("est_score").desc(), F.col(KEY).asc()).limit(100)
    order = Window.orderBy(F.col("est_score").desc(), F.col(KEY).asc())
    return top.select(F.row_number().over(order).cast("int").alias("position"), KEY,
                      "est_score")


def log_estimates(events: DataFrame, keys=(), rsd: float = PROFILE_RSD) -> DataFrame:
    """Per ``keys`` group: exact rows and HyperLogLog++ estimates of distinct
    users, keys and (user, key) pairs with both present.  Pairs are sketched
    by their 64-bit hash."""
    both = F.col(USER).isNotNull() & F.col(KEY).isNotNull()
    return events.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct(USER, rsd).alias("est_users"),
        F.approx_count_distinct(KEY, rsd).alias("est_items"),
        F.approx_count_distinct(F.when(both, F.xxhash64(USER, KEY)), rsd).alias("est_pairs"))


def approx_log_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log: rows, and estimated distinct listeners, keys and pairs, all
    three logs in one aggregation."""
    apply_job_conf(spark)
    logs = [read_log(spark, data_dir, log).withColumn("log", F.lit(log))
            for log in ("train", "train_small", "test")]
    union = logs[0].unionByName(logs[1]).unionByName(logs[2])
    return log_estimates(union, ["log"]).select(
        "log", "n_rows", "est_users", "est_items", "est_pairs")


def heavy_hitters(events: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """``(recording_msid, est_rows)`` for keys holding at least ``share`` of
    all rows.

    The frequent-items summary (one pass, at most ``1 / share`` counters
    per partition) yields a superset of the heavy keys; those candidates,
    bounded by ``1 / share``, are broadcast and counted exactly in a second
    pass, and only keys at or above the share are kept.
    """
    spark = events.sparkSession
    summary = events.select(KEY).freqItems([KEY], support=share).collect()[0][0]
    candidates = [k for k in summary if k is not None]
    if not candidates:
        return spark.createDataFrame([], f"{KEY} string, est_rows bigint")
    wanted = spark.createDataFrame([(k,) for k in candidates], f"{KEY} string")
    n_all = events.count()
    counted = (events.join(F.broadcast(wanted), on=KEY, how="inner")
               .groupBy(KEY).agg(F.count(F.lit(1)).alias("est_rows")))
    return counted.where(F.col("est_rows") >= F.lit(share * n_all))


def heavy_hitter_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys that each make up at least 0.5% of the training log."""
    apply_job_conf(spark)
    return heavy_hitters(read_log(spark, data_dir, "train"))


def activity_quantiles(events: DataFrame, quantiles=QUANTILES,
                       accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """``(q, est_rows, max_user)``: quantiles of rows per non-NULL user.

    Rows per user are exact (one aggregation with map-side combining); their
    distribution is summarised by a Greenwald-Khanna sketch with rank error
    at most ``1 / accuracy``.  The maximum and a user holding it are exact.
    """
    per_user = (events.where(F.col(USER).isNotNull())
                .groupBy(USER).agg(F.count(F.lit(1)).alias("m")))
    inner = [q for q in quantiles if q < 1.0]
    summary = per_user.agg(
        F.percentile_approx("m", inner, accuracy).alias("values"),
        F.max("m").alias("max_rows"),
        F.max_by(USER, "m").alias("max_user"))
    entries = [F.struct(F.lit(float(q)).alias("q"),
                        F.col("values")[i].cast("long").alias("est_rows"),
                        F.lit(None).cast("long").alias("max_user"))
               for i, q in enumerate(inner)]
    entries.append(F.struct(F.lit(1.0).alias("q"), F.col("max_rows").cast("long").alias("est_rows"),
                            F.col("max_user").cast("long").alias("max_user")))
    return summary.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def approx_user_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantiles of listens per listener in the training log."""
    apply_job_conf(spark)
    return activity_quantiles(read_log(spark, data_dir, "train"))


# DuckDB restatements, over views named after the logs; the estimates of
# these jobs are exact, so they can be compared as equal.
APPROX_LISTENERS_PER_ITEM_SQL = """
SELECT recording_msid, COUNT(*) AS n_rows, COUNT(DISTINCT user_id) AS est_listeners
FROM interactions_train WHERE recording_msid IS NOT NULL
GROUP BY recording_msid
"""

HEAVY_HITTER_RECORDINGS_SQL = """
SELECT recording_msid, COUNT(*) AS est_rows FROM interactions_train
WHERE recording_msid IS NOT NULL
GROUP BY recording_msid
HAVING COUNT(*) >= 0.005 * (SELECT COUNT(*) FROM interactions_train)
"""

APPROX_USER_ACTIVITY_QUANTILES_SQL = """
WITH m AS (SELECT user_id, COUNT(*) AS m FROM interactions_train
           WHERE user_id IS NOT NULL GROUP BY user_id),
qs AS (SELECT unnest([0.5, 0.9, 0.99, 0.999]) AS q)
SELECT q, CAST(quantile_disc(m.m, q) AS BIGINT) AS est_rows, CAST(NULL AS BIGINT) AS max_user
FROM qs, m GROUP BY q
UNION ALL
SELECT 1.0, MAX(m), arg_max(user_id, m) FROM m
"""
