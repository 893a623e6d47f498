"""Small hand-built listen logs for exact checks.

Times are minutes after 2024-01-01 00:00 UTC; keys are single letters.
"""

from datetime import datetime, timedelta

from encore.sources.listens import LISTEN_SCHEMA

START = datetime(2024, 1, 1)


def at(minute):
    return None if minute is None else START + timedelta(minutes=minute)


def rows(spec):
    """``spec``: (user, key, minute) tuples; None stands for NULL."""
    return [(u, k, at(m)) for u, k, m in spec]


# Five listeners covering an exact 70% cut, repeats across the cut, a
# single-listen listener, tied times and one heavy listener.
TRAIN_LOG = [
    (1, "a", 1), (1, "a", 1), (1, "a", 1), (1, "b", 2), (1, "a", 3), (1, "c", 4),
    (1, "b", 5), (1, "d", 6), (1, "a", 7), (1, "e", 8),
    (2, "b", 1), (2, "c", 2), (2, "c", 2), (2, "b", 3),
    (3, "a", 1),
    (4, "c", 1), (4, "d", 2), (4, "b", 2),
    (5, "d", 1), (5, "d", 2), (5, "d", 3), (5, "d", 4), (5, "c", 5),
]

TEST_LOG = [(1, "b", 20), (1, "f", 21), (2, "a", 20), (2, "a", 21), (6, "a", 20)]


def frame(spark, spec):
    return spark.createDataFrame(rows(spec), LISTEN_SCHEMA)


def write_logs(spark, folder, train=TRAIN_LOG, test=TEST_LOG, small=None):
    """Write the fixture logs as the three Parquet tables a job reads."""
    frame(spark, train).coalesce(1).write.parquet(f"{folder}/interactions_train.parquet")
    frame(spark, test).coalesce(1).write.parquet(f"{folder}/interactions_test.parquet")
    frame(spark, small if small is not None else train).coalesce(1).write.parquet(
        f"{folder}/interactions_train_small.parquet")
    return folder
