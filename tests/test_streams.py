"""Streaming jobs: arrival in several files, stops between batches, and the
final results against the batch answer."""

import pytest
from pyspark.sql import functions as F

from encore.plans import streams
from encore.sources.listens import LISTEN_SCHEMA
from encore.streaming.listens import listen_stream

from tests.fixtures import TRAIN_LOG, rows

# Made-up arrival: repeats far apart, a late row, NULL fields.
ARRIVALS = [
    TRAIN_LOG[:8],
    TRAIN_LOG[8:16] + [(1, "a", 1)],
    TRAIN_LOG[16:] + [(None, "a", 3), (8, None, 4), (8, "c", None), (8, "c", None)],
]


def land(spark, folder, parts):
    for n, part in enumerate(parts):
        (spark.createDataFrame(rows(part), LISTEN_SCHEMA).coalesce(1)
         .write.parquet(f"{folder}/interactions_train.parquet/part={n}"))


def all_rows():
    return [r for part in ARRIVALS for r in part]


JOBS = ["ingest_listens_stream", "stream_dedup_listens", "stream_interaction_counts",
        "stream_duplicate_total", "stream_item_popularity", "stream_null_key_count"]


def batch_answer(spark, name):
    df = spark.createDataFrame(rows(all_rows()), LISTEN_SCHEMA)
    both = F.col("user_id").isNotNull() & F.col("recording_msid").isNotNull()
    if name == "ingest_listens_stream":
        return df
    if name == "stream_dedup_listens":
        return df.distinct()
    if name == "stream_interaction_counts":
        return df.where(both).groupBy("user_id", "recording_msid").agg(
            F.count(F.lit(1)).alias("n_events"), F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"))
    if name == "stream_duplicate_total":
        g = df.groupBy("user_id", "recording_msid", "timestamp").count()
        return g.agg((F.sum("count") - F.count(F.lit(1))).alias("total_duplicates"),
                     F.sum("count").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
    if name == "stream_item_popularity":
        g = df.where(both).groupBy("recording_msid").agg(
            F.count(F.lit(1)).alias("n_events"),
            F.count_distinct("user_id").alias("n_listeners"))
        return g.withColumn("score", F.col("n_events") / (F.col("n_listeners") + 16))
    if name == "stream_null_key_count":
        nu, nk, nt = (F.col(c).isNull() for c in ("user_id", "recording_msid", "timestamp"))
        return df.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(nu).alias("n_null_user"),
                      F.count_if(nk).alias("n_null_key"), F.count_if(nt).alias("n_null_time"),
                      F.count_if(nu | nk | nt).alias("n_null_any"))
    raise KeyError(name)


def as_bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("name", JOBS)
def test_restarts_between_arrivals_match_batch(spark, tmp_path, name):
    source = tmp_path / "logs"
    job = getattr(streams, name)
    out = str(tmp_path / "out")
    # The log arrives in three drops; the job is stopped after each and
    # started again with the same progress record.
    for n in range(len(ARRIVALS)):
        land(spark, str(source), [ARRIVALS[n]]) if n == 0 else (
            spark.createDataFrame(rows(ARRIVALS[n]), LISTEN_SCHEMA).coalesce(1)
            .write.parquet(f"{source}/interactions_train.parquet/part={n}"))
        result = job(spark, str(source), out, max_files_per_trigger=1)
    # A rerun with nothing new changes nothing.
    rerun = job(spark, str(source), out, max_files_per_trigger=1)
    want = batch_answer(spark, name)
    assert as_bag(result.select(*want.columns)) == as_bag(want)
    assert as_bag(rerun.select(*want.columns)) == as_bag(want)


def test_stream_rejects_mistyped_columns(spark, tmp_path):
    bad = spark.createDataFrame([(1, "a", "2024-01-01")], "user_id long, recording_msid string, "
                                "timestamp string")
    bad.write.parquet(str(tmp_path / "bad"))
    with pytest.raises(ValueError):
        listen_stream(spark, str(tmp_path / "bad"))
