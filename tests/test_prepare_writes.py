"""Written split datasets: refusal to overwrite, restarts, and sort order."""

import os

import pytest
from pyspark.sql import functions as F

from encore.plans import prepare
from encore.sources.datasets import committed_attempt, write_once

from tests.fixtures import frame, write_logs


@pytest.fixture(scope="module")
def logs(spark, tmp_path_factory):
    return write_logs(spark, str(tmp_path_factory.mktemp("prep") / "logs"))


def test_preparation_refuses_existing_targets(spark, logs, tmp_path):
    out = str(tmp_path / "splits")
    rows = prepare.prepare_time_splits(spark, logs, out)
    assert rows.groupBy("split").count().orderBy("split").collect()[0]["count"] == 5
    with pytest.raises(Exception):
        prepare.prepare_time_splits(spark, logs, out)


def test_restart_after_a_stopped_write(spark, logs, tmp_path):
    out = str(tmp_path / "splits")
    # A stopped run leaves a partial attempt without a commit record.
    frame(spark, [(1, "a", 1)]).write.parquet(f"{out}/train/attempt-stopped")
    assert committed_attempt(spark, f"{out}/train") is None
    first = {r.dataset: r.n_rows for r in
             prepare.prepare_splits_restart(spark, logs, out).collect()}
    assert first == {"train": 14, "validation": 9, "test": 5, "recording_map": 6}
    committed = {d: committed_attempt(spark, f"{out}/{d}")
                 for d in ("train", "validation", "test", "recording_map")}
    again = {r.dataset: r.n_rows for r in
             prepare.prepare_splits_restart(spark, logs, out).collect()}
    assert again == first
    # A rerun after success keeps the committed folders.
    assert {d: committed_attempt(spark, f"{out}/{d}") for d in committed} == committed


def test_write_once_is_idempotent(spark, tmp_path):
    df = frame(spark, [(1, "a", 1), (2, "b", 2)])
    target = str(tmp_path / "t")
    path = write_once(df, target)
    assert write_once(df, target) == path
    assert spark.read.parquet(path).count() == 2


def test_split_dataset_is_sorted_by_user_and_time(spark, logs, tmp_path):
    out = str(tmp_path / "train")
    prepare.train_split(spark, logs, out)
    files = sorted(f for f in os.listdir(out) if f.endswith(".parquet"))
    seen = []
    for name in files:
        part = spark.read.parquet(os.path.join(out, name)).collect()
        seen.extend((r.user_id, r.timestamp) for r in part)
    assert seen == sorted(seen)
    assert spark.read.parquet(out).where(F.col("time_split").isNull()).count() == 0
