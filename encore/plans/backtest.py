"""The damped-popularity list as it would have run live, month by month."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.operators.encoding import ITEM_ID
from encore.operators.evaluation import mean_metrics, per_user_metrics
from encore.operators.popularity import DEFAULT_BETA, damped_score
from encore.session import apply_job_conf, materialize
from encore.sources.listens import KEY, TS, USER, read_log

FIRST_MONTH = date(2020, 2, 1)
LAST_MONTH = date(2022, 8, 1)
TOP_K = 100


def monthly_top_lists(plays: DataFrame, months: int, k: int = TOP_K,
                      beta: float = DEFAULT_BETA) -> DataFrame:
    """``(month, position, recording_id)``: for each month from 1 to ``months`` the
    ``k`` best recordings by the plays of earlier months alone.

    ``plays`` has one row per ``month, user_id, recording_id`` with ``n_events``.  A
    listener counts from its first month with a recording on.  Sums only change in
    months with plays, so each is carried on to the next such month, and all lists
    come out of one pass over the plays.
    """
    changes = (plays.groupBy(ITEM_ID, USER).agg(F.min("month").alias("month"))
               .select(ITEM_ID, "month", F.lit(0).cast("long").alias("n_events"), F.lit(1).alias("n_new"))
               .unionByName(plays.select(ITEM_ID, "month", "n_events", F.lit(0).alias("n_new")))
               .groupBy(ITEM_ID, "month").agg(F.sum("n_events").alias("n_events"),
                                              F.sum("n_new").alias("n_new")))
    in_order = Window.partitionBy(ITEM_ID).orderBy("month")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    until = F.coalesce(F.lead("month").over(in_order), F.lit(months))
    sums = changes.select(ITEM_ID, "month", until.alias("until"),
                          F.sum("n_events").over(so_far).alias("n_events"),
                          F.sum("n_new").over(so_far).alias("n_listeners")).where("month < until")
    scored = sums.select(ITEM_ID, damped_score(beta).alias("score"),
                         F.explode(F.sequence(F.col("month") + 1, F.col("until"))).alias("month"))
    order = Window.partitionBy("month").orderBy(F.col("score").desc(), F.col(ITEM_ID).asc())
    return (scored.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
            .select("month", "position", ITEM_ID))


def popularity_monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAP and NDCG@10 per month of a popularity top 100 that is rebuilt each month
    from earlier listens only, as ``month, n_users, map, ndcg``.

    Both logs count, where all three fields are there; listens before the first month
    count as history, those after the last one not at all.
    """
    apply_job_conf(spark)
    logs = read_log(spark, data_dir, "train").unionByName(read_log(spark, data_dir, "test"))
    start = FIRST_MONTH.year * 12 + FIRST_MONTH.month
    months = LAST_MONTH.year * 12 + LAST_MONTH.month - start + 1
    number = F.greatest(F.year(TS) * 12 + F.month(TS) - start + 1, F.lit(0))
    # Lists are compared by key; the metrics only need the column's name.
    plays = materialize(logs.dropna().select(number.alias("month"), USER, F.col(KEY).alias(ITEM_ID))
                        .where(F.col("month") <= months)
                        .groupBy("month", USER, ITEM_ID).agg(F.count(F.lit(1)).alias("n_events")))
    truth = plays.where("month > 0").select("month", USER, ITEM_ID)
    per_user = per_user_metrics(monthly_top_lists(plays, months), truth, precision_k=None,
                                truth_keys=("month",))
    day = F.add_months(F.lit(FIRST_MONTH), F.col("month") - 1)
    return mean_metrics(per_user, ("month",)).select(day.alias("month"), "n_users", "map", "ndcg")


POPULARITY_MONTHLY_BACKTEST_SQL = """
WITH listens AS (
  SELECT user_id, recording_msid AS k, "timestamp" AS ts FROM interactions_train
  UNION ALL SELECT user_id, recording_msid, "timestamp" FROM interactions_test),
whole AS (SELECT * FROM listens WHERE user_id IS NOT NULL AND k IS NOT NULL AND ts IS NOT NULL),
months AS (SELECT CAST(m AS DATE) AS month
           FROM range(DATE '2020-02-01', DATE '2022-09-01', INTERVAL 1 MONTH) r(m)),
scored AS (
  SELECT month, k, COUNT(*) / (COUNT(DISTINCT user_id) + 16.0) AS score
  FROM months JOIN whole ON ts < CAST(month AS TIMESTAMPTZ) GROUP BY month, k),
lists AS (
  SELECT month, k, ROW_NUMBER() OVER (PARTITION BY month ORDER BY score DESC, k) AS j
  FROM scored QUALIFY j <= 100),
truth AS (SELECT DISTINCT CAST(date_trunc('month', ts) AS DATE) AS month, user_id, k FROM whole
          WHERE ts >= TIMESTAMPTZ '2020-02-01' AND ts < TIMESTAMPTZ '2022-09-01'),
sizes AS (SELECT month, user_id, COUNT(*) AS n FROM truth GROUP BY month, user_id),
hits AS (
  SELECT month, user_id, j, ROW_NUMBER() OVER (PARTITION BY month, user_id ORDER BY j) AS h
  FROM truth JOIN lists USING (month, k)),
gains AS (
  SELECT month, user_id, SUM(h / j) AS ap, SUM(CASE WHEN j <= 10 THEN 1 / log2(j + 1) ELSE 0 END) AS dcg
  FROM hits GROUP BY month, user_id),
ideal AS (SELECT i AS m, SUM(1 / log2(i + 1)) OVER (ORDER BY i) AS v FROM range(1, 11) r(i))
SELECT month, COUNT(*) AS n_users, AVG(COALESCE(ap, 0) / n) AS map, AVG(COALESCE(dcg, 0) / v) AS ndcg
FROM sizes LEFT JOIN gains USING (month, user_id) JOIN ideal ON m = least(n, 10)
GROUP BY month
"""
