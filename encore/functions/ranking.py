"""Ranking metrics as Column expressions over array columns.

For rows that already carry a ranked ``predicted`` array and a ``relevant``
array (for example the paired lists of ``plans.metrics.pair_rankings``),
these compute the per-row metric inside whole-stage code generation with
higher-order functions; no Python runs per row.  Arrays must be short (a
top-k list); for long or unbounded lists use the relational
``operators.evaluation.per_user_metrics``.

Definitions, with positions from 1 and ``hits(j)`` the relevant items among
the first ``j`` predictions; an empty list scores 0:

* average precision: ``sum(hits(j) / j for P[j] in T) / |T|``
* NDCG@k: ``sum(1/log2(j+1), j <= k, P[j] in T) / sum(1/log2(j+1), j <= min(k, |T|))``
* precision@k: ``hits(k) / k``
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _hit_flags(predicted: Column, relevant: Column) -> Column:
    """1 where a prediction is relevant, else 0, in list order."""
    return F.transform(predicted, lambda p: F.when(F.array_contains(relevant, p), 1).otherwise(0))


def average_precision(predicted: Column, relevant: Column) -> Column:
    hits = _hit_flags(predicted, relevant)
    indexed = F.transform(hits, lambda h, i: F.struct(h.alias("h"), (i + 1).alias("j")))
    # Fold over positions keeping (hits so far, sum of precisions at hits).
    start = F.struct(F.lit(0).alias("n"), F.lit(0.0).alias("s"))
    folded = F.aggregate(
        indexed, start,
        lambda acc, x: F.struct((acc["n"] + x["h"]).alias("n"),
                                (acc["s"] + F.when(x["h"] == 1, (acc["n"] + 1) / x["j"])
                                 .otherwise(0.0)).alias("s")))
    size = F.size(relevant)
    return F.when(size > 0, folded["s"] / size).otherwise(F.lit(0.0))


def ndcg_at_k(predicted: Column, relevant: Column, k: int = 10) -> Column:
    hits = _hit_flags(F.slice(predicted, 1, k), relevant)
    gains = F.transform(hits, lambda h, i: h / F.log2(i + 2))
    dcg = F.aggregate(gains, F.lit(0.0), lambda acc, g: acc + g)
    ideal_n = F.least(F.size(relevant), F.lit(k))
    ideal = F.aggregate(F.transform(F.array_repeat(F.lit(1), ideal_n),
                                    lambda _, i: F.lit(1.0) / F.log2(i + 2)),
                        F.lit(0.0), lambda acc, g: acc + g)
    return F.when(ideal_n > 0, dcg / ideal).otherwise(F.lit(0.0))


def precision_at_k(predicted: Column, relevant: Column, k: int = 100) -> Column:
    hits = _hit_flags(F.slice(predicted, 1, k), relevant)
    return F.aggregate(hits, F.lit(0), lambda acc, h: acc + h) / F.lit(float(k))
