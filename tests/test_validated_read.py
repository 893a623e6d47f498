"""Validated reads: complete rows pass, incomplete rows go to a quarantine
with the names of their missing fields, and bad schemas fail up front."""

import pytest

from encore.sources.listens import SchemaMismatch, read_listens, read_listens_validated
from encore.streaming.listens import listen_stream

from tests.fixtures import frame


def test_quarantine_names_missing_fields(spark, tmp_path):
    train = [(1, "a", 1), (None, "a", 2), (2, None, None), (2, "b ", 3), (2, "b ", 3)]
    test = [(None, None, None), (3, "A", 4)]
    frame(spark, train).write.parquet(str(tmp_path / "train"))
    frame(spark, test).write.parquet(str(tmp_path / "test"))
    out = str(tmp_path / "quarantine")
    clean, _ = read_listens_validated(
        spark, {"train": str(tmp_path / "train"), "test": str(tmp_path / "test")},
        quarantine_path=out)
    assert sorted((r.log, r.user_id, r.recording_msid) for r in clean.collect()) == [
        ("test", 3, "A"), ("train", 1, "a"), ("train", 2, "b "), ("train", 2, "b ")]
    held = sorted((r.log, tuple(r.null_columns)) for r in spark.read.parquet(out).collect())
    assert held == [("test", ("user_id", "recording_msid", "timestamp")),
                    ("train", ("recording_msid", "timestamp")), ("train", ("user_id",))]


@pytest.mark.parametrize("bad_first", [True, False])
def test_one_bad_file_among_good_ones_fails_before_any_output(spark, tmp_path, bad_first):
    log = tmp_path / "log"
    good, bad = frame(spark, [(1, "a", 1)]), frame(spark, [(2, "b", 2)]).drop("timestamp")
    for name, rows in zip("xyz", [bad, good, good] if bad_first else [good, good, bad]):
        rows.coalesce(1).write.parquet(str(log / f"day={name}"))
    with pytest.raises(SchemaMismatch, match="missing column timestamp"):
        read_listens_validated(spark, {"train": str(log)}, str(tmp_path / "quarantine"))
    assert not (tmp_path / "quarantine").exists()
    with pytest.raises(SchemaMismatch):
        listen_stream(spark, str(log))


def test_missing_or_mistyped_columns_fail(spark, tmp_path):
    spark.createDataFrame([(1, "a")], "user_id long, recording_msid string").write.parquet(
        str(tmp_path / "missing"))
    spark.createDataFrame([(1, 2, None)], "user_id long, recording_msid long, "
                          "timestamp timestamp").write.parquet(str(tmp_path / "mistyped"))
    for name in ("missing", "mistyped"):
        with pytest.raises(SchemaMismatch):
            read_listens(spark, str(tmp_path / name))


def test_more_files_start_no_more_jobs(spark, tmp_path):
    started = []
    for files in (2, 60):
        log = str(tmp_path / f"log{files}")
        frame(spark, [(n, "a", n) for n in range(files)]).repartition(files).write.parquet(log)
        spark.sparkContext.setJobGroup(log, log)
        read_listens(spark, log)
        started.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(log)))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert started[1] <= started[0]
