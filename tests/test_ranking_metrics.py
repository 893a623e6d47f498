"""The relational ranking metrics against Spark's RankingEvaluator and
against a brute-force computation, on small lists built here."""

import math

import pytest
from pyspark.ml.evaluation import RankingEvaluator
from pyspark.sql import functions as F

from encore.operators.evaluation import list_rows, mean_metrics, per_user_metrics

CASES = [
    ([1, 2, 3], [1, 2, 3]),
    ([1, 9, 2, 8], [1, 2, 3]),
    ([7, 8], [1, 2]),
    ([2], [1, 2, 3, 4]),
    ([9, 8, 7, 1], [1]),
    ([], [1]),
]


def brute(pred, truth, k):
    hits, ap = 0, 0.0
    for j, item in enumerate(pred, start=1):
        if item in truth:
            hits += 1
            ap += hits / j
    dcg = sum(1 / math.log2(j + 1) for j, item in enumerate(pred[:k], start=1) if item in truth)
    ideal = sum(1 / math.log2(j + 1) for j in range(1, min(k, len(truth)) + 1))
    precision = sum(1 for item in pred[:k] if item in truth) / k
    return ap / len(truth), dcg / ideal, precision


@pytest.fixture(scope="module")
def lists(spark):
    data = [(u, p, t) for u, (p, t) in enumerate(CASES)]
    return spark.createDataFrame(data, "user_id long, predicted array<int>, relevant array<int>")


def test_per_user_matches_brute_force(spark, lists):
    preds = list_rows(lists, "predicted")
    truth = list_rows(lists, "relevant").select("user_id", "recording_id")
    got = {r.user_id: r for r in per_user_metrics(preds, truth, ndcg_k=3, precision_k=3).collect()}
    for user, (pred, rel) in enumerate(CASES):
        ap, ndcg, precision = brute(pred, set(rel), 3)
        assert got[user].ap == pytest.approx(ap)
        assert got[user].ndcg == pytest.approx(ndcg)
        assert got[user].precision == pytest.approx(precision)


@pytest.mark.parametrize("bounded", [True, False])
def test_means_match_ranking_evaluator(spark, lists, bounded):
    preds = list_rows(lists, "predicted")
    truth = list_rows(lists, "relevant").select("user_id", "recording_id")
    means = mean_metrics(per_user_metrics(preds, truth, ndcg_k=3, precision_k=3,
                                          bounded_lists=bounded)).collect()[0]
    as_double = lists.select(F.col("predicted").cast("array<double>").alias("p"),
                             F.col("relevant").cast("array<double>").alias("t"))
    for metric, name, extra in (("meanAveragePrecision", "map", {}),
                                ("ndcgAtK", "ndcg", {"k": 3}),
                                ("precisionAtK", "precision", {"k": 3})):
        evaluator = RankingEvaluator(predictionCol="p", labelCol="t", metricName=metric, **extra)
        assert means[name] == pytest.approx(evaluator.evaluate(as_double)), name


def test_array_expressions_match_brute_force(spark, lists):
    from encore.functions.ranking import average_precision, ndcg_at_k, precision_at_k
    p, t = F.col("predicted"), F.col("relevant")
    got = {r.user_id: r for r in lists.select(
        "user_id", average_precision(p, t).alias("ap"), ndcg_at_k(p, t, 3).alias("ndcg"),
        precision_at_k(p, t, 3).alias("precision")).collect()}
    for user, (pred, rel) in enumerate(CASES):
        ap, ndcg, precision = brute(pred, set(rel), 3)
        assert got[user].ap == pytest.approx(ap)
        assert got[user].ndcg == pytest.approx(ndcg)
        assert got[user].precision == pytest.approx(precision)
