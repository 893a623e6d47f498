"""Jobs that put the raw listen logs in order before models see them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import sessions
from encore.operators.quality import plain_form
from encore.session import apply_job_conf, ensure_checkpoint_dir
from encore.sources.listens import KEY, TS, USER, read_log

# First moment of each log's period and of the time after it.
PERIODS = {
    "train": ("2020-01-01T00:00:00Z", "2022-06-01T00:00:00Z"),
    "test": ("2022-06-01T00:00:00Z", "2022-09-01T00:00:00Z"),
}


def repair_listen_logs(spark: SparkSession, data_dir: str, rejected_dir: str | None = None,
                       periods: dict[str, tuple[str, str]] = PERIODS) -> DataFrame:
    """Both logs with one spelling per recording and each listen once, as ``log,
    user_id, recording_msid, timestamp``.

    Rows that miss a field or whose time lies outside their log's period are written
    as they are to ``rejected_dir`` (default: a new folder below the checkpoint
    folder), with ``log`` and ``reason``.
    """
    apply_job_conf(spark)
    rows = None
    for log, (start, end) in periods.items():
        inside = (F.col(TS) >= F.lit(start).cast("timestamp")) & (F.col(TS) < F.lit(end).cast("timestamp"))
        reason = F.coalesce(*[F.when(F.col(c).isNull(), f"{c} is missing") for c in (USER, KEY, TS)],
                            F.when(~inside, "outside the period"))
        own = read_log(spark, data_dir, log).select(F.lit(log).alias("log"), USER, KEY, TS,
                                                    reason.alias("reason"))
        rows = own if rows is None else rows.unionByName(own)
    rejected = rejected_dir or f"{ensure_checkpoint_dir(spark).rstrip('/')}/rejected-{uuid.uuid4().hex}"
    rows.where("reason is not null").write.parquet(rejected)
    return (rows.where("reason is null")
            .select("log", USER, plain_form(F.col(KEY)).alias(KEY), TS).distinct())


def listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training log cut into sessions: the sequences that models of the next
    recording learn from."""
    apply_job_conf(spark)
    return sessions.listening_sessions(read_log(spark, data_dir, "train"))


REPAIR_LISTEN_LOGS_SQL = """
WITH both_logs AS (
  SELECT 'train' AS log, * FROM interactions_train
  WHERE "timestamp" >= '2020-01-01 00:00:00+00'::TIMESTAMPTZ AND "timestamp" < '2022-06-01 00:00:00+00'::TIMESTAMPTZ
  UNION ALL
  SELECT 'test', * FROM interactions_test
  WHERE "timestamp" >= '2022-06-01 00:00:00+00'::TIMESTAMPTZ AND "timestamp" < '2022-09-01 00:00:00+00'::TIMESTAMPTZ)
SELECT DISTINCT log, user_id,
       trim(replace(translate(recording_msid, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                    chr(8209), '-'), ' ') AS recording_msid, "timestamp"
FROM both_logs WHERE user_id IS NOT NULL AND recording_msid IS NOT NULL
"""

LISTENING_SESSIONS_SQL = """
WITH listens AS (
  SELECT DISTINCT user_id, recording_msid, "timestamp" FROM interactions_train
  WHERE user_id IS NOT NULL AND recording_msid IS NOT NULL AND "timestamp" IS NOT NULL),
marked AS (
  SELECT *, CASE WHEN "timestamp" - LAG("timestamp") OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins
  FROM listens WINDOW w AS (PARTITION BY user_id ORDER BY "timestamp", recording_msid)),
numbered AS (
  SELECT *, CAST(SUM(begins) OVER (PARTITION BY user_id ORDER BY "timestamp", recording_msid) AS BIGINT) AS session
  FROM marked)
SELECT user_id, recording_msid, "timestamp", session,
       ROW_NUMBER() OVER (PARTITION BY user_id, session ORDER BY "timestamp", recording_msid) AS position
FROM numbered
"""
