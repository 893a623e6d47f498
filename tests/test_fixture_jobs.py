"""Exact results on the hand-built fixture logs."""

import tempfile

import pytest
from pyspark.sql import functions as F

from encore.operators.popularity import item_statistics, top_lists_by_beta
from encore.operators.quality import duplicate_total
from encore.operators.split import sequence_listens, sequence_rows
from encore.plans import  prepare
from encore.plans.data import ListenData

from tests.fixtures import TRAIN_LOG, at, frame, write_logs


@pytest.fixture(scope="module")
def fixture_dir(spark):
    return write_logs(spark, tempfile.mkdtemp(prefix="run-") + "/logs")


def test_train_and_validation_parts(spark, fixture_dir):
    data = ListenData(spark, fixture_dir)
    seq = sequence_rows(data.sequenced).collect()
    train = sorted((r.user_id, r.recording_msid, r.timestamp) for r in seq if r.is_train)
    assert len(train) == 14
    by_user = {}
    for r in seq:
        by_user.setdefault(r.user_id, []).append(r.is_train)
    assert [sum(by_user[u]) for u in (1, 2, 3, 4, 5)] == [7, 2, 0, 2, 3]
    # The tied times of listener 4 order by key: b before d.
    user4 = {r.recording_msid: r.is_train for r in seq if r.user_id == 4}
    assert user4 == {"c": True, "b": True, "d": False}


def test_time_split_columns(spark, fixture_dir):
    train = {r.user_id: r.time_split for r in prepare.train_split(spark, fixture_dir).collect()}
    validation = {r.user_id: r.time_split
                  for r in prepare.validation_split(spark, fixture_dir).collect()}
    assert train == {1: at(5), 2: at(2), 4: at(2), 5: at(3)}
    assert validation == {1: at(6), 2: at(2), 3: at(1), 4: at(2), 5: at(4)}


def test_ninety_rows_give_sixty_three_training_rows(spark):
    log = [(9, f"k{i:02d}", i) for i in range(90)]
    seq = sequence_listens(frame(spark, log)).agg(F.sum("n_train_copies")).collect()[0][0]
    assert seq == 63


def test_duplicate_total_and_empty_log(spark):
    total = duplicate_total(frame(spark, TRAIN_LOG)).collect()[0]
    assert (total.total_duplicates, total.n_rows, total.n_distinct) == (3, 23, 20)
    distinct = frame(spark, TRAIN_LOG).distinct()
    again = duplicate_total(distinct).collect()[0]
    assert again.total_duplicates == 0
    empty = duplicate_total(frame(spark, [])).collect()[0]
    assert (empty.total_duplicates, empty.n_rows, empty.n_distinct) == (0, 0, 0)


def test_item_map_and_popularity(spark, fixture_dir):
    data = ListenData(spark, fixture_dir)
    ids = {r.recording_msid: r.recording_id for r in data.item_map.collect()}
    assert ids == {"a": 0, "b": 1, "c": 2, "d": 3, "e": 4, "f": 5}
    lists = top_lists_by_beta(item_statistics(data.train_counts), (2, 8), 10).collect()
    by_beta = {}
    for r in lists:
        by_beta.setdefault(r.beta, []).append((r.recording_id, round(r.score, 6)))
    assert by_beta[2] == [(0, 1.333333), (3, 1.0), (1, 0.8), (2, 0.6)]
    assert by_beta[8] == [(0, 0.444444), (1, 0.363636), (3, 0.333333), (2, 0.272727)]


def test_null_fields_keep_rows_and_map(spark, tmp_path):
    log = TRAIN_LOG + [(None, "a", 1), (7, None, 1), (7, "a", None)]
    folder = write_logs(spark, str(tmp_path / "logs"), train=log)
    data = ListenData(spark, folder)
    ids = {r.recording_msid: r.recording_id for r in data.item_map.collect()}
    assert ids == {"a": 0, "b": 1, "c": 2, "d": 3, "e": 4, "f": 5}
    encoded = prepare.encode_listens(spark, folder).where(F.col("log") == "train")
    assert encoded.count() == 26
    nulls = encoded.where(F.col("recording_id").isNull()).count()
    assert nulls == 1


def test_positions_hold_across_many_partitions(spark):
    from encore.operators.positions import running_positions
    # One heavy group spread over every partition, plus small groups.
    data = [(1, i) for i in range(500)] + [(u, i) for u in range(2, 40) for i in range(3)]
    df = spark.createDataFrame(data, "g long, o long")
    got = running_positions(df, ["g"], ["o"], total="n_group", num_partitions=16).collect()
    for r in got:
        assert r.n_before == r.o
        assert r.n_group == (500 if r.g == 1 else 3)
