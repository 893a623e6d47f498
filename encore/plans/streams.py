"""Streaming jobs over the training log, each returning its final result.

Every job reads ``interactions_train`` from ``data_dir`` as a stream, runs
until everything that has arrived is processed, and returns the state of its
output table.  Run again with the same ``output_dir`` it resumes from its
progress record, so the result is the same however often it was stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.sources.listens import KEY, TS, USER, log_path
from encore.streaming import listens as streams

BETA = 16


def _source(spark: SparkSession, data_dir: str, max_files: int | None) -> DataFrame:
    return streams.listen_stream(spark, log_path(data_dir, "train"), max_files)


def ingest_listens_stream(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Append every row of the arriving log to a listens table."""
    target, progress = streams.job_folders(spark, output_dir, "ingest")
    streams.ingest(_source(spark, data_dir, max_files_per_trigger), target, progress)
    return spark.read.parquet(target).select(USER, KEY, TS)


def stream_dedup_listens(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Pass each distinct listen through once, however far apart its copies."""
    target, progress = streams.job_folders(spark, output_dir, "dedup")
    streams.dedup(_source(spark, data_dir, max_files_per_trigger), target, progress)
    return spark.read.parquet(target).select(USER, KEY, TS)


def stream_interaction_counts(spark: SparkSession, data_dir: str,
                              output_dir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Listens per (user, key) with first and last listen times, maintained
    as the log arrives."""
    target, progress = streams.job_folders(spark, output_dir, "pair-counts")
    stream = _source(spark, data_dir, max_files_per_trigger)
    streams.keyed_aggregate(streams.interaction_counts_stream(stream), target, progress,
                            [USER, KEY])
    return streams.read_keyed(
        spark, target,
        f"{USER} bigint, {KEY} string, n_events bigint, first_ts timestamp, last_ts timestamp")


def stream_duplicate_total(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Surplus repeated listens, rows and distinct triples of the arrived
    log, from running copy counts per triple."""
    target, progress = streams.job_folders(spark, output_dir, "copies")
    stream = _source(spark, data_dir, max_files_per_trigger)
    streams.keyed_aggregate(streams.copy_counts_stream(stream), target, progress, [USER, KEY, TS])
    copies = streams.read_keyed(spark, target,
                                f"{USER} bigint, {KEY} string, {TS} timestamp, n_copies bigint")
    totals = copies.agg(F.coalesce(F.sum("n_copies"), F.lit(0)).cast("long").alias("n_rows"),
                        F.count(F.lit(1)).alias("n_distinct"))
    return totals.select((F.col("n_rows") - F.col("n_distinct")).alias("total_duplicates"),
                         "n_rows", "n_distinct")


def stream_item_popularity(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Damped popularity (beta = 16) per key of the arrived log; each
    listener counts once per key however often and late it plays it."""
    target, progress = streams.job_folders(spark, output_dir, "popularity")
    stream = _source(spark, data_dir, max_files_per_trigger)
    streams.keyed_aggregate(streams.listener_plays_stream(stream), target, progress, [KEY, USER])
    plays = streams.read_keyed(spark, target,
                               f"{KEY} string, {USER} bigint, n_events bigint")
    per_key = plays.groupBy(KEY).agg(F.sum("n_events").cast("long").alias("n_events"),
                                     F.count(F.lit(1)).alias("n_listeners"))
    return per_key.withColumn("score", F.col("n_events") / (F.col("n_listeners") + F.lit(BETA)))


def stream_null_key_count(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Running counts of rows missing the user, the key, the time or any."""
    target, progress = streams.job_folders(spark, output_dir, "null-counts")
    stream = _source(spark, data_dir, max_files_per_trigger)
    streams.keyed_aggregate(streams.null_counts_stream(stream), target, progress, ["scope"])
    values = ["n_rows", "n_null_user", "n_null_key", "n_null_time", "n_null_any"]
    table = streams.read_keyed(spark, target,
                               "scope string, " + ", ".join(f"{v} bigint" for v in values))
    # Before any row arrives the table is empty; report zeros then.
    zero = spark.createDataFrame([("all",) + (0,) * len(values)], table.schema)
    return (table.unionByName(zero).groupBy("scope")
            .agg(*[F.max(v).alias(v) for v in values]).select(*values))


# DuckDB restatements of the final results, over views named after the logs.
INGEST_LISTENS_STREAM_SQL = """
SELECT user_id, recording_msid, "timestamp" FROM interactions_train
"""

STREAM_INTERACTION_COUNTS_SQL = """
SELECT user_id, recording_msid, COUNT(*) AS n_events, MIN("timestamp") AS first_ts,
       MAX("timestamp") AS last_ts
FROM interactions_train
WHERE user_id IS NOT NULL AND recording_msid IS NOT NULL
GROUP BY user_id, recording_msid
"""

STREAM_DUPLICATE_TOTAL_SQL = """
WITH g AS (SELECT COUNT(*) AS c FROM interactions_train
           GROUP BY user_id, recording_msid, "timestamp")
SELECT CAST(COALESCE(SUM(c - 1), 0) AS BIGINT) AS total_duplicates,
       CAST(COALESCE(SUM(c), 0) AS BIGINT) AS n_rows, COUNT(*) AS n_distinct
FROM g
"""

STREAM_ITEM_POPULARITY_SQL = """
SELECT recording_msid, COUNT(*) AS n_events, COUNT(DISTINCT user_id) AS n_listeners,
       COUNT(*) / (COUNT(DISTINCT user_id) + 16.0) AS score
FROM interactions_train
WHERE user_id IS NOT NULL AND recording_msid IS NOT NULL
GROUP BY recording_msid
"""

STREAM_NULL_KEY_COUNT_SQL = """
SELECT COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE user_id IS NULL) AS n_null_user,
       COUNT(*) FILTER (WHERE recording_msid IS NULL) AS n_null_key,
       COUNT(*) FILTER (WHERE "timestamp" IS NULL) AS n_null_time,
       COUNT(*) FILTER (WHERE user_id IS NULL OR recording_msid IS NULL
                        OR "timestamp" IS NULL) AS n_null_any
FROM interactions_train
"""
