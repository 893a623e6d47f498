"""The prepared inputs every evaluation job starts from.

:class:`ListenData` reads the training and test logs from one folder and
derives, once per job and on demand:

* the recording id map over both logs;
* the triple-level 70/30 sequencing of the training log;
* how often each listener played each recording in either part, by recording id;
* per-split interaction counts ``(split, user_id, recording_id, n_events)``
  for 'train', 'validation' and 'test', NULL user or key left out.

Derived tables that several branches of a job read are written once, so each
is computed once and a lost executor does not replay the whole lineage.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.encoding import ITEM_ID, build_item_map, encode_items
from encore.operators.feedback import count_pairs, interaction_counts
from encore.operators.split import (group_parts, sequence_by_length, sequence_listens,
                                    split_pair_counts)
from encore.session import apply_job_conf, materialize
from encore.sources.listens import KEY, TS, USER, read_log


class ListenData:
    def __init__(self, spark: SparkSession, data_dir: str):
        apply_job_conf(spark)
        self.spark = spark
        self.data_dir = data_dir

    @cached_property
    def train_log(self) -> DataFrame:
        return read_log(self.spark, self.data_dir, "train")

    @cached_property
    def test_log(self) -> DataFrame:
        return read_log(self.spark, self.data_dir, "test")

    @cached_property
    def small_log(self) -> DataFrame:
        return read_log(self.spark, self.data_dir, "train_small")

    @cached_property
    def item_map(self) -> DataFrame:
        """``(recording_msid, recording_id)`` over both logs."""
        return build_item_map(self.train_log, self.test_log)

    def encoded(self, log: DataFrame) -> DataFrame:
        """``(user_id, timestamp, recording_id)`` of every row of a log."""
        return encode_items(log, self.item_map).select(USER, TS, ITEM_ID)

    @cached_property
    def parts(self) -> DataFrame:
        """``(user_id, recording_id, n_train, n_validation)`` of the training log, rows
        without a user or key included.  Keys are replaced by their ids first, as
        each later step then moves a fraction of the bytes."""
        short, long = sequence_by_length(self.train_log, item=ITEM_ID, encode=self.encoded)
        counts = group_parts(short, ITEM_ID)
        return materialize(counts if long is None else counts.unionByName(group_parts(long, ITEM_ID)))

    @cached_property
    def sequenced(self) -> DataFrame:
        """Triple-level split of the training log (see
        :func:`encore.operators.split.sequence_listens`)."""
        return sequence_listens(self.train_log)

    @cached_property
    def sequenced_in_order(self) -> tuple[DataFrame, DataFrame | None]:
        """``sequenced`` for writing: short histories in the order of the listeners, and
        the long ones."""
        return sequence_by_length(self.train_log, in_order=True)

    @cached_property
    def key_counts(self) -> DataFrame:
        """``(split, user_id, recording_msid, n_events)`` before id encoding."""
        parts = materialize(split_pair_counts(self.sequenced))
        train = parts.where(F.col("n_train") > 0).select(
            F.lit("train").alias("split"), USER, KEY, F.col("n_train").alias("n_events"))
        validation = parts.where(F.col("n_validation") > 0).select(
            F.lit("validation").alias("split"), USER, KEY,
            F.col("n_validation").alias("n_events"))
        test = count_pairs(self.test_log).select(F.lit("test").alias("split"), USER, KEY,
                                                 "n_events")
        return train.unionByName(validation).unionByName(test)

    @cached_property
    def _split_counts(self) -> dict:
        return {}

    def split_counts(self, split: str) -> DataFrame:
        """``(user_id, recording_id, n_events)`` of one split.  Both parts of the
        training log come from one written table, the test log has its own."""
        if split not in self._split_counts:
            if split == "test":
                keyed = count_pairs(self.test_log).withColumn("split", F.lit(split))
                counts = materialize(interaction_counts(keyed, self.item_map)
                                     .select(USER, ITEM_ID, "n_events"))
            else:
                n = F.col("n_train" if split == "train" else "n_validation")
                counts = (self.parts.where(F.col(USER).isNotNull() & F.col(ITEM_ID).isNotNull())
                          .where(n > 0).select(USER, ITEM_ID, n.alias("n_events")))
            self._split_counts[split] = counts
        return self._split_counts[split]

    @property
    def counts(self) -> DataFrame:
        """``(split, user_id, recording_id, n_events)`` over all three splits."""
        frames = [self.split_counts(s).select(F.lit(s).alias("split"), USER, ITEM_ID,
                                              "n_events")
                  for s in ("train", "validation", "test")]
        return frames[0].unionByName(frames[1]).unionByName(frames[2])

    @property
    def train_counts(self) -> DataFrame:
        return self.split_counts("train")

# DuckDB statement prefix that restates the split, the id map and the counts
# over views named after the logs; the SQL restatements of the jobs build on
# it.  It ends inside a WITH list, so a job's query appends ", name AS (...)"
# and a final SELECT.
SPLIT_COUNTS_SQL = """
WITH seq AS (
  SELECT user_id, recording_msid, "timestamp" AS ts,
         ROW_NUMBER() OVER (PARTITION BY user_id
                            ORDER BY "timestamp" NULLS FIRST, recording_msid NULLS FIRST) AS p,
         COUNT(*) OVER (PARTITION BY user_id) AS n
  FROM interactions_train),
splits AS (
  SELECT CASE WHEN 10 * p <= 7 * n THEN 'train' ELSE 'validation' END AS split,
         user_id, recording_msid, ts
  FROM seq
  UNION ALL
  SELECT 'test', user_id, recording_msid, "timestamp" FROM interactions_test),
keys AS (
  SELECT recording_msid FROM interactions_train WHERE recording_msid IS NOT NULL
  UNION
  SELECT recording_msid FROM interactions_test WHERE recording_msid IS NOT NULL),
item_map AS (
  SELECT recording_msid,
         CAST(ROW_NUMBER() OVER (ORDER BY recording_msid) - 1 AS INTEGER) AS recording_id
  FROM keys),
counts AS (
  SELECT s.split, s.user_id, m.recording_id, COUNT(*) AS n_events
  FROM splits s JOIN item_map m ON s.recording_msid = m.recording_msid
  WHERE s.user_id IS NOT NULL
  GROUP BY s.split, s.user_id, m.recording_id),
idcg AS (
  SELECT CAST(i AS INTEGER) AS m, SUM(1.0 / log2(i + 1)) OVER (ORDER BY i) AS v
  FROM range(1, 1001) r(i))
"""
