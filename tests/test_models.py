"""Factor models on planted taste groups, built here: users 0-199 like the
items 0-79 that share their residue mod 4; a fixed rule holds some liked
pairs out.  A working model ranks held-out liked items high."""

import pytest
from pyspark.sql import functions as F
from encore.operators.encoding import build_user_map
from encore.operators.evaluation import mean_metrics, per_user_metrics


def planted(spark):
    train, held = [], []
    for u in range(200):
        for i in range(80):
            if u % 4 != i % 4:
                continue
            h = (7 * (u // 4) + 3 * (i // 4)) % 10
            (train if h < 6 else held).append((u, i, 1))
    schema = "user_id long, recording_id int, n_events long"
    return spark.createDataFrame(train, schema), spark.createDataFrame(held, schema)


def unseen_precision(recs, train, held, k=8):
    """Precision@k of each user's best unseen items against held-out pairs."""
    unseen = recs.join(train.select("user_id", "recording_id"), ["user_id", "recording_id"],
                       "left_anti")
    from pyspark.sql import Window
    w = Window.partitionBy("user_id").orderBy("position")
    top = unseen.withColumn("position", F.row_number().over(w)).where(F.col("position") <= k)
    per_user = per_user_metrics(top.select("user_id", "position", "recording_id"),
                                held.select("user_id", "recording_id"), precision_k=k)
    return mean_metrics(per_user).collect()[0]["precision"]


def test_planted_sizes(spark):
    train, held = planted(spark)
    assert (train.count(), held.count()) == (2400, 1600)
