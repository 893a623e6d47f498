"""Audit jobs over the raw listen logs: missing fields, exact repeats,
profiles, the key universe, validated reads and a listener sample.

Each job takes ``(spark, data_dir)``; ``data_dir`` holds the
``interactions_train``, ``interactions_train_small`` and
``interactions_test`` Parquet logs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import quality
from encore.operators.encoding import item_universe as key_universe
from encore.operators.sampling import sample_users
from encore.session import apply_job_conf
from encore.sources.listens import log_path, read_log
from encore.sources.listens import read_listens_validated as split_complete_rows

LOG_ORDER = ("train", "train_small", "test")


def _per_log(spark: SparkSession, data_dir: str, build) -> DataFrame:
    apply_job_conf(spark)
    frames = [build(read_log(spark, data_dir, log)).select(F.lit(log).alias("log"), "*")
              for log in LOG_ORDER]
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result


def null_key_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log: rows, and rows missing the user, the key, the time or any."""
    return _per_log(spark, data_dir, quality.null_key_count)


def listening_log_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log: rows, listeners, keys, pairs, surplus repeats, time range."""
    return _per_log(spark, data_dir, quality.log_profile)


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every repeated (user, key, time) triple of the training log."""
    apply_job_conf(spark)
    return quality.duplicate_groups(read_log(spark, data_dir, "train"))


def dedup_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training log with exact repeats removed."""
    apply_job_conf(spark)
    return quality.dedup_listens(read_log(spark, data_dir, "train"))


def audit_duplicate_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus copies of exactly repeated listens in the small training log."""
    apply_job_conf(spark)
    return quality.duplicate_total(read_log(spark, data_dir, "train_small"))


def item_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct key of the training or test log, with where it occurs."""
    apply_job_conf(spark)
    return key_universe(read_log(spark, data_dir, "train"), read_log(spark, data_dir, "test"))


def read_listens_validated(spark: SparkSession, data_dir: str,
                           quarantine_dir: str | None = None) -> DataFrame:
    """Complete rows of both logs with their source; rows missing a field
    are written to a quarantine dataset with the names of the NULL columns.

    ``quarantine_dir`` defaults to a fresh folder under the checkpoint
    folder, which is shared storage on a cluster.
    """
    apply_job_conf(spark)
    if quarantine_dir is None:
        from encore.session import ensure_checkpoint_dir
        base = ensure_checkpoint_dir(spark)
        quarantine_dir = _fresh_child(base, "quarantine")
    paths = {log: log_path(data_dir, log) for log in ("train", "test")}
    clean, _ = split_complete_rows(spark, paths, quarantine_path=quarantine_dir)
    return clean


def _fresh_child(base: str, stem: str) -> str:
    """A new, unused path below ``base`` (a local or shared folder URI)."""
    return f"{base.rstrip('/')}/{stem}-{uuid.uuid4().hex}"


def sample_train_small(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """All listens of a seeded random tenth of the training log's listeners."""
    apply_job_conf(spark)
    return sample_users(read_log(spark, data_dir, "train"), fraction=0.1, seed=seed)



def recording_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recordings of both logs whose plays are split over several spellings of one
    key (case, blanks at the ends, kind of hyphen), with the rows and listeners of
    each spelling.  Look at these before an id map is built: every spelling would
    get an id of its own."""
    apply_job_conf(spark)
    logs = read_log(spark, data_dir, "train").unionByName(read_log(spark, data_dir, "test"))
    return quality.spelling_groups(logs)


# DuckDB restatements of the audit jobs, over views named after the logs.
def _per_log_sql(select_list: str) -> str:
    parts = [f"SELECT '{log}' AS log, {select_list} FROM {table}"
             for log, table in (("train", "interactions_train"),
                                ("train_small", "interactions_train_small"),
                                ("test", "interactions_test"))]
    return "\nUNION ALL\n".join(parts)


NULL_KEY_COUNT_SQL = _per_log_sql(
    "COUNT(*) AS n_rows, "
    "COUNT(*) FILTER (WHERE user_id IS NULL) AS n_null_user, "
    "COUNT(*) FILTER (WHERE recording_msid IS NULL) AS n_null_key, "
    "COUNT(*) FILTER (WHERE \"timestamp\" IS NULL) AS n_null_time, "
    "COUNT(*) FILTER (WHERE user_id IS NULL OR recording_msid IS NULL "
    "OR \"timestamp\" IS NULL) AS n_null_any")

LISTENING_LOG_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{log}' AS log, COUNT(*) AS n_rows, COUNT(DISTINCT user_id) AS n_users,
       COUNT(DISTINCT recording_msid) AS n_items,
       (SELECT COUNT(*) FROM (SELECT DISTINCT user_id, recording_msid FROM {table}
                              WHERE user_id IS NOT NULL AND recording_msid IS NOT NULL)) AS n_pairs,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT user_id, recording_msid, "timestamp"
                                         FROM {table})) AS n_surplus,
       MIN("timestamp") AS min_ts, MAX("timestamp") AS max_ts
FROM {table}"""
    for log, table in (("train", "interactions_train"),
                       ("train_small", "interactions_train_small"),
                       ("test", "interactions_test")))

DUPLICATE_GROUPS_SQL = """
SELECT user_id, recording_msid, "timestamp", COUNT(*) AS n_copies, COUNT(*) - 1 AS n_surplus
FROM interactions_train
GROUP BY user_id, recording_msid, "timestamp"
HAVING COUNT(*) > 1
"""

DEDUP_LISTENS_SQL = """
SELECT DISTINCT user_id, recording_msid, "timestamp" FROM interactions_train
"""

AUDIT_DUPLICATE_LISTENS_SQL = """
WITH g AS (SELECT COUNT(*) AS c FROM interactions_train_small
           GROUP BY user_id, recording_msid, "timestamp")
SELECT CAST(COALESCE(SUM(c - 1), 0) AS BIGINT) AS total_duplicates,
       CAST(COALESCE(SUM(c), 0) AS BIGINT) AS n_rows, COUNT(*) AS n_distinct
FROM g
"""

ITEM_UNIVERSE_SQL = """
SELECT recording_msid, bool_or(src = 'train') AS in_train, bool_or(src = 'test') AS in_test
FROM (SELECT 'train' AS src, recording_msid FROM interactions_train
      UNION ALL SELECT 'test', recording_msid FROM interactions_test)
WHERE recording_msid IS NOT NULL
GROUP BY recording_msid
"""

READ_LISTENS_VALIDATED_SQL = """
SELECT 'train' AS log, user_id, recording_msid, "timestamp" FROM interactions_train
WHERE user_id IS NOT NULL AND recording_msid IS NOT NULL AND "timestamp" IS NOT NULL
UNION ALL
SELECT 'test', user_id, recording_msid, "timestamp" FROM interactions_test
WHERE user_id IS NOT NULL AND recording_msid IS NOT NULL AND "timestamp" IS NOT NULL
"""

RECORDING_SPELLING_GROUPS_SQL = """
WITH both_logs AS (
  SELECT user_id, recording_msid FROM interactions_train
  UNION ALL SELECT user_id, recording_msid FROM interactions_test),
keys AS (
  SELECT trim(replace(translate(recording_msid, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                'abcdefghijklmnopqrstuvwxyz'), chr(8209), '-'), ' ') AS plain_form,
         recording_msid, COUNT(*) AS n_rows, COUNT(DISTINCT user_id) AS n_users
  FROM both_logs WHERE recording_msid IS NOT NULL GROUP BY recording_msid)
SELECT * FROM keys QUALIFY COUNT(*) OVER (PARTITION BY plain_form) > 1
"""
