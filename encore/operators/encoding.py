"""Dense integer ids for recording keys and listeners.

Factor models and compact matrices need ids numbered from 0 without gaps.
Recording ids follow the ascending byte order of the keys over the training
and test logs together, so one map serves every split; listener row ids
follow ascending ``user_id``, so any 64-bit id fits a 32-bit model column.
Both numberings run distributed (see :mod:`encore.operators.positions`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.positions import dense_ids
from encore.sources.listens import KEY, USER

ITEM_ID = "recording_id"
ROW_ID = "row_id"


def item_universe(train: DataFrame, test: DataFrame) -> DataFrame:
    """Distinct non-NULL keys of both logs, with where each occurs."""
    tagged = (train.select(KEY, F.lit(True).alias("in_train"), F.lit(False).alias("in_test"))
              .unionByName(test.select(KEY, F.lit(False).alias("in_train"),
                                       F.lit(True).alias("in_test"))))
    return (tagged.where(F.col(KEY).isNotNull())
            .groupBy(KEY)
            .agg(F.bool_or("in_train").alias("in_train"), F.bool_or("in_test").alias("in_test")))


def build_item_map(*logs: DataFrame) -> DataFrame:
    """``(recording_msid, recording_id int)``: keys of all ``logs`` numbered
    from 0 in ascending byte order.  NULL keys get no id."""
    keys = logs[0].select(KEY)
    for log in logs[1:]:
        keys = keys.unionByName(log.select(KEY))
    return dense_ids(keys, KEY, ITEM_ID)


def encode_items(events: DataFrame, item_map: DataFrame) -> DataFrame:
    """Attach ``recording_id`` to every row; unmapped or NULL keys get NULL.

    The join strategy is left to the optimizer: a small map is broadcast at
    run time, a large one is joined by a shuffle with skewed keys split.
    """
    return events.join(item_map, on=KEY, how="left")


def build_user_map(users: DataFrame) -> DataFrame:
    """``(user_id, row_id int)``: distinct non-NULL users numbered from 0 in
    ascending ``user_id``."""
    return dense_ids(users.select(USER), USER, ROW_ID)


def pair_universe(split_pairs: DataFrame) -> DataFrame:
    """Distinct (user, recording id) pairs over all splits, with the number of
    splits holding each.  ``split_pairs`` has ``split, user_id, recording_id``."""
    return (split_pairs
            .where(F.col(USER).isNotNull() & F.col(ITEM_ID).isNotNull())
            .select("split", USER, ITEM_ID).distinct()
            .groupBy(USER, ITEM_ID)
            .agg(F.count(F.lit(1)).cast("int").alias("n_splits")))
