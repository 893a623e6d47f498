"""Preparation jobs: id maps, the 70/30 time split, the datasets it writes,
and the feedback tables the models learn from.

Each job takes ``(spark, data_dir)``; ``data_dir`` holds the
``interactions_train`` and ``interactions_test`` Parquet logs.  Jobs that
write datasets take an optional ``output_dir``; by default they write below
a fresh folder of the session's checkpoint folder, which is shared storage on
a cluster.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import feedback
from encore.operators.encoding import (ITEM_ID, ROW_ID, build_user_map as number_users,
                                       encode_items, pair_universe as pairs_over_splits)
from encore.operators.split import (sequence_rows, train_rows, user_boundaries,
                                    validation_rows)
from encore.plans.data import ListenData
from encore.session import ensure_checkpoint_dir, materialize
from encore.sources.datasets import in_order, write_once, write_sorted
from encore.sources.listens import EVENT_COLUMNS, KEY, USER

TOP_K = 100


def _output_dir(spark: SparkSession, output_dir: str | None, stem: str) -> str:
    if output_dir:
        return output_dir.rstrip("/")
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{stem}-{uuid.uuid4().hex}"


def build_recording_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense ids, in ascending byte order, for every key of both logs."""
    return ListenData(spark, data_dir).item_map


def encode_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of both logs with its recording id; NULL keys get NULL."""
    data = ListenData(spark, data_dir)
    logs = (data.train_log.select(F.lit("train").alias("log"), *EVENT_COLUMNS)
            .unionByName(data.test_log.select(F.lit("test").alias("log"), *EVENT_COLUMNS)))
    return encode_items(logs, data.item_map).select("log", *EVENT_COLUMNS, ITEM_ID)


def training_user_map(data: ListenData) -> DataFrame:
    """``(user_id, row_id)`` for users with a counted training pair."""
    return number_users(data.train_counts.select(USER))


def build_user_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense row ids, in ascending user id, for every training listener."""
    return training_user_map(ListenData(spark, data_dir))


def sequence_user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training-log row with its position in the listener's time order,
    the listener's row count and whether it falls in the first 70%."""
    return sequence_rows(ListenData(spark, data_dir).sequenced)


def _part_in_order(data: ListenData, rows_of) -> DataFrame:
    """A part of the training log, ordered by user and time.  Short histories lie in
    this order since they were split; only the few long ones are sorted again."""
    short, long = data.sequenced_in_order
    return rows_of(short) if long is None else rows_of(short).unionByName(in_order(rows_of(long)))


def _written_split(spark, data_dir, rows_of, stem, output_dir):
    data = ListenData(spark, data_dir)
    target = _output_dir(spark, output_dir, stem)
    _part_in_order(data, rows_of).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def train_split(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The earliest 70% of each listener's rows, written as a Parquet dataset
    ordered by user and time, with the listener's last training time.  Listeners
    with very long histories follow after all others."""
    return _written_split(spark, data_dir, train_rows, "train", output_dir)


def validation_split(spark: SparkSession, data_dir: str,
                     output_dir: str | None = None) -> DataFrame:
    """The remaining 30%, written likewise, with the listener's first
    validation time."""
    return _written_split(spark, data_dir, validation_rows, "validation", output_dir)


def user_split_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listener: part sizes and the times at which the parts meet."""
    return user_boundaries(ListenData(spark, data_dir).sequenced)


def split_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split: rows, listeners, keys and distinct listener-key pairs."""
    data = ListenData(spark, data_dir)
    test = materialize(data.test_log.groupBy(USER, KEY).agg(F.count(F.lit(1)).alias("n")))
    splits = {"train": data.parts.select(USER, ITEM_ID, F.col("n_train").alias("n")),
              "validation": data.parts.select(USER, ITEM_ID, F.col("n_validation").alias("n")),
              "test": test.withColumnRenamed(KEY, ITEM_ID)}

    def statistics(name: str, pairs: DataFrame) -> DataFrame:
        pairs = pairs.where("n > 0")
        sizes = pairs.agg(F.sum("n").alias("n_rows"), F.count_if(
            F.col(USER).isNotNull() & F.col(ITEM_ID).isNotNull()).alias("n_pairs"))
        users, items = (pairs.select(c).distinct().agg(F.count(c).alias(n))
                        for c, n in ((USER, "n_users"), (ITEM_ID, "n_items")))
        return (sizes.crossJoin(users).crossJoin(items).where("n_rows > 0")
                .select(F.lit(name).alias("split"), "n_rows", "n_users", "n_items", "n_pairs"))

    frames = [statistics(name, pairs) for name, pairs in splits.items()]
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def split_rows(data: ListenData) -> DataFrame:
    """``(split, user_id, recording_msid, timestamp, time_split)``: every row
    of both logs, training-log rows labelled by part; test rows have no
    ``time_split``."""
    train = train_rows(data.sequenced).select(F.lit("train").alias("split"), "*")
    validation = validation_rows(data.sequenced).select(F.lit("validation").alias("split"), "*")
    test = data.test_log.select(F.lit("test").alias("split"), *EVENT_COLUMNS,
                                F.lit(None).cast("timestamp").alias("time_split"))
    return train.unionByName(validation).unionByName(test)


def prepare_time_splits(spark: SparkSession, data_dir: str,
                        output_dir: str | None = None) -> DataFrame:
    """Write train, validation and test splits and the recording id map as
    four Parquet datasets (failing if one exists), and return every row with
    its split."""
    data = ListenData(spark, data_dir)
    root = _output_dir(spark, output_dir, "splits")
    for name, rows_of in (("train", train_rows), ("validation", validation_rows)):
        _part_in_order(data, rows_of).write.mode("errorifexists").parquet(f"{root}/{name}")
    write_sorted(data.test_log, f"{root}/test")
    data.item_map.write.mode("errorifexists").parquet(f"{root}/recording_map")
    train = spark.read.parquet(f"{root}/train").select(F.lit("train").alias("split"), "*")
    validation = spark.read.parquet(f"{root}/validation").select(
        F.lit("validation").alias("split"), "*")
    test = spark.read.parquet(f"{root}/test").select(
        F.lit("test").alias("split"), *EVENT_COLUMNS,
        F.lit(None).cast("timestamp").alias("time_split"))
    return train.unionByName(validation).unionByName(test)


def prepare_splits_restartable(spark: SparkSession, data_dir: str, output_dir: str) -> dict:
    """Write the four datasets so that a stopped run can simply be started
    again: completed datasets are kept, incomplete ones rewritten, and each
    becomes visible only once whole.  Returns the committed folders."""
    data = ListenData(spark, data_dir)
    root = output_dir.rstrip("/")
    return {
        "train": write_once(_part_in_order(data, train_rows), f"{root}/train", sort_cols=None),
        "validation": write_once(_part_in_order(data, validation_rows), f"{root}/validation",
                                 sort_cols=None),
        "test": write_once(data.test_log, f"{root}/test"),
        "recording_map": write_once(data.item_map, f"{root}/recording_map", sort_cols=None),
    }


def prepare_splits_restart(spark: SparkSession, data_dir: str,
                           output_dir: str | None = None) -> DataFrame:
    """Run (or finish) the restartable preparation and report the rows each
    committed dataset holds."""
    root = _output_dir(spark, output_dir, "splits")
    folders = prepare_splits_restartable(spark, data_dir, root)
    frames = [spark.read.parquet(path).agg(F.count(F.lit(1)).alias("n_rows"))
              .select(F.lit(name).alias("dataset"), "n_rows")
              for name, path in folders.items()]
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result


def interaction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listens per (split, user, recording id): the implicit feedback."""
    return ListenData(spark, data_dir).counts


def pair_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (user, recording id) pairs over the three splits, with the
    number of splits holding each."""
    return pairs_over_splits(ListenData(spark, data_dir).counts)


def relevant_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split and user, its distinct recording ids in ascending order."""
    return feedback.relevant_items(ListenData(spark, data_dir).counts)


def validation_top_items(data: ListenData, k: int = TOP_K) -> DataFrame:
    return feedback.top_items_per_user(data.split_counts("validation"), k=k, keep_ties=True)


def top_items_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's validation pairs ranked 100 or better by count, ties kept."""
    return validation_top_items(ListenData(spark, data_dir)).select(
        USER, ITEM_ID, "n_events", "rank")


def ranked_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's top-ranked validation ids folded into one ordered list."""
    return feedback.ranked_lists(validation_top_items(ListenData(spark, data_dir)))


def interaction_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training split's user x recording count matrix as coordinates."""
    data = ListenData(spark, data_dir)
    return feedback.interaction_matrix(data.train_counts, training_user_map(data)).select(
        ROW_ID, ITEM_ID, "n_events")


def cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each held-out split a model trained on the training split
    cannot score: pairs with a listener or key never seen in training."""
    data = ListenData(spark, data_dir)
    pairs = data.key_counts.select("split", USER, KEY).distinct()
    train = pairs.where(F.col("split") == "train")
    known_users = train.select(USER).distinct().withColumn("_user_known", F.lit(True))
    known_keys = train.select(KEY).distinct().withColumn("_key_known", F.lit(True))
    held = (pairs.where(F.col("split").isin("validation", "test"))
            .join(known_users, on=USER, how="left")
            .join(known_keys, on=KEY, how="left"))
    user_known = F.coalesce(F.col("_user_known"), F.lit(False))
    key_known = F.coalesce(F.col("_key_known"), F.lit(False))
    survives = user_known & key_known
    return held.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.count_if(~user_known).alias("n_cold_user"),
        F.count_if(~key_known).alias("n_cold_item"),
        F.count_if(survives).alias("n_surviving"),
        F.count_distinct(USER).alias("n_users"),
        F.count_distinct(F.when(survives, F.col(USER))).alias("n_users_surviving"),
    )


# DuckDB restatements of the preparation jobs; each follows SPLIT_COUNTS_SQL.
BUILD_RECORDING_MAP_SQL = """
SELECT recording_msid, recording_id FROM item_map
"""

ENCODE_LISTENS_SQL = """
SELECT 'train' AS log, t.user_id, t.recording_msid, t."timestamp", m.recording_id
FROM interactions_train t LEFT JOIN item_map m ON t.recording_msid = m.recording_msid
UNION ALL
SELECT 'test', t.user_id, t.recording_msid, t."timestamp", m.recording_id
FROM interactions_test t LEFT JOIN item_map m ON t.recording_msid = m.recording_msid
"""

BUILD_USER_MAP_SQL = """
SELECT user_id, CAST(ROW_NUMBER() OVER (ORDER BY user_id) - 1 AS INTEGER) AS row_id
FROM (SELECT DISTINCT user_id FROM counts WHERE split = 'train')
"""

SEQUENCE_USER_HISTORY_SQL = """
SELECT user_id, recording_msid, ts AS "timestamp", CAST(p AS INTEGER) AS position,
       n AS n_user_rows, 10 * p <= 7 * n AS is_train
FROM seq
"""

TRAIN_SPLIT_SQL = """
SELECT user_id, recording_msid, ts AS "timestamp",
       MAX(ts) OVER (PARTITION BY user_id) AS time_split
FROM seq WHERE 10 * p <= 7 * n
"""

VALIDATION_SPLIT_SQL = """
SELECT user_id, recording_msid, ts AS "timestamp",
       MIN(ts) OVER (PARTITION BY user_id) AS time_split
FROM seq WHERE 10 * p > 7 * n
"""

USER_SPLIT_BOUNDARIES_SQL = """
SELECT user_id, COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE 10 * p <= 7 * n) AS n_train,
       COUNT(*) FILTER (WHERE 10 * p > 7 * n) AS n_validation,
       MAX(ts) FILTER (WHERE 10 * p <= 7 * n) AS last_train_ts,
       MIN(ts) FILTER (WHERE 10 * p > 7 * n) AS first_validation_ts
FROM seq GROUP BY user_id
"""

SPLIT_STATISTICS_SQL = """
, pair_counts AS (
  SELECT split, COUNT(*) AS n_pairs
  FROM (SELECT DISTINCT split, user_id, recording_msid FROM splits
        WHERE user_id IS NOT NULL AND recording_msid IS NOT NULL)
  GROUP BY split)
SELECT s.split, COUNT(*) AS n_rows, COUNT(DISTINCT s.user_id) AS n_users,
       COUNT(DISTINCT s.recording_msid) AS n_items, ANY_VALUE(pc.n_pairs) AS n_pairs
FROM splits s LEFT JOIN pair_counts pc ON s.split = pc.split
GROUP BY s.split
"""

PREPARE_TIME_SPLITS_SQL = """
SELECT 'train' AS split, user_id, recording_msid, ts AS "timestamp",
       MAX(ts) OVER (PARTITION BY user_id) AS time_split
FROM seq WHERE 10 * p <= 7 * n
UNION ALL
SELECT 'validation', user_id, recording_msid, ts, MIN(ts) OVER (PARTITION BY user_id)
FROM seq WHERE 10 * p > 7 * n
UNION ALL
SELECT 'test', user_id, recording_msid, "timestamp", CAST(NULL AS TIMESTAMPTZ)
FROM interactions_test
"""

PREPARE_SPLITS_RESTART_SQL = """
SELECT split AS dataset, COUNT(*) AS n_rows FROM splits GROUP BY split
UNION ALL
SELECT 'recording_map', COUNT(*) FROM item_map
"""

INTERACTION_COUNTS_SQL = """
SELECT split, user_id, recording_id, n_events FROM counts
"""

PAIR_UNIVERSE_SQL = """
SELECT user_id, recording_id, CAST(COUNT(DISTINCT split) AS INTEGER) AS n_splits
FROM counts GROUP BY user_id, recording_id
"""

RELEVANT_ITEMS_SQL = """
SELECT split, user_id, list(recording_id ORDER BY recording_id) AS items
FROM counts GROUP BY split, user_id
"""

TOP_ITEMS_PER_USER_SQL = """
SELECT user_id, recording_id, n_events,
       CAST(RANK() OVER (PARTITION BY user_id ORDER BY n_events DESC) AS INTEGER) AS rank
FROM counts WHERE split = 'validation'
QUALIFY rank <= 100
"""

RANKED_LISTS_SQL = """
SELECT user_id, list(recording_id ORDER BY rank, recording_id) AS items
FROM (SELECT user_id, recording_id,
             RANK() OVER (PARTITION BY user_id ORDER BY n_events DESC) AS rank
      FROM counts WHERE split = 'validation' QUALIFY rank <= 100)
GROUP BY user_id
"""

INTERACTION_MATRIX_SQL = """
, users AS (
  SELECT user_id, CAST(ROW_NUMBER() OVER (ORDER BY user_id) - 1 AS INTEGER) AS row_id
  FROM (SELECT DISTINCT user_id FROM counts WHERE split = 'train'))
SELECT u.row_id, c.recording_id, c.n_events
FROM counts c JOIN users u ON c.user_id = u.user_id
WHERE c.split = 'train'
"""

COLD_START_REPORT_SQL = """
, pairs AS (
  SELECT DISTINCT split, user_id, recording_msid FROM splits
  WHERE user_id IS NOT NULL AND recording_msid IS NOT NULL),
known_users AS (SELECT DISTINCT user_id FROM pairs WHERE split = 'train'),
known_keys AS (SELECT DISTINCT recording_msid FROM pairs WHERE split = 'train'),
flagged AS (
  SELECT p.split, p.user_id,
         ku.user_id IS NOT NULL AS user_known, kk.recording_msid IS NOT NULL AS key_known
  FROM pairs p
  LEFT JOIN known_users ku ON p.user_id = ku.user_id
  LEFT JOIN known_keys kk ON p.recording_msid = kk.recording_msid
  WHERE p.split IN ('validation', 'test'))
SELECT split, COUNT(*) AS n_pairs,
       COUNT(*) FILTER (WHERE NOT user_known) AS n_cold_user,
       COUNT(*) FILTER (WHERE NOT key_known) AS n_cold_item,
       COUNT(*) FILTER (WHERE user_known AND key_known) AS n_surviving,
       COUNT(DISTINCT user_id) AS n_users,
       COUNT(DISTINCT user_id) FILTER (WHERE user_known AND key_known) AS n_users_surviving
FROM flagged GROUP BY split
"""
