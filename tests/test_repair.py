"""Repaired logs and listening sessions on small made-up logs."""

from datetime import datetime, timedelta, timezone

from encore.operators.sessions import listening_sessions
from encore.plans.repair import repair_listen_logs
from encore.sources.listens import LISTEN_SCHEMA

START = datetime(2021, 3, 1, 12, 10, tzinfo=timezone.utc)


def log(spark, rows):
    return spark.createDataFrame([(user, key, None if s is None else START + timedelta(seconds=s))
                                  for user, key, s in rows], LISTEN_SCHEMA)


def test_sessions_end_after_a_long_pause(spark):
    rows = [(1, "a", 0), (1, "a", 1800), (1, "b", 1800), (1, "c", 3601), (1, "c", 3601), (1, "a", 90_000),
            (2, "a", 5), (None, "a", 5), (2, None, 5), (2, "a", None)]
    got = {(r.user_id, r.recording_msid, (r.timestamp.astimezone(timezone.utc) - START).total_seconds()):
           (r.session, r.position) for r in listening_sessions(log(spark, rows)).collect()}
    assert got == {(1, "a", 0): (1, 1), (1, "a", 1800): (1, 2), (1, "b", 1800): (1, 3), (1, "c", 3601): (2, 1),
                   (1, "a", 90_000): (3, 1), (2, "a", 5): (1, 1)}
    joined = listening_sessions(log(spark, [*rows, (1, "z", 2000)])).where("user_id = 1")
    assert joined.agg({"session": "max"}).first()[0] == 2
    assert listening_sessions(log(spark, [])).count() == 0


def test_rejected_rows_are_kept_with_their_reason(spark, tmp_path):
    year = 365 * 86_400
    log(spark, [(1, " A‑b", 0), (1, "a-b", 0), (1, "a-b", 1), (None, None, 0), (1, "a", 9 * year), (2, "a", None)]
        ).write.parquet(str(tmp_path / "interactions_train.parquet"))
    log(spark, [(1, "a-b", 0), (1, "A-B", 1.3 * year)]).write.parquet(str(tmp_path / "interactions_test.parquet"))
    kept = repair_listen_logs(spark, str(tmp_path), str(tmp_path / "rejected")).collect()
    assert sorted((r.log, r.recording_msid) for r in kept) == [("test", "a-b"), ("train", "a-b"), ("train", "a-b")]
    rejected = spark.read.parquet(str(tmp_path / "rejected")).collect()
    assert sorted((r.log, r.reason) for r in rejected) == [
        ("test", "outside the period"), ("train", "outside the period"), ("train", "timestamp is missing"),
        ("train", "user_id is missing")]
