"""Stored play counts and recording ids that grow with every delivered log.

The state has two tables: ``recordings`` gives every key its id, and ``counts``
holds the plays per listener and id.  A delivery adds to both without the earlier
logs being read again.  Ids never change, so models and tables built on them stay
valid: new keys are numbered after all known ones.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.encoding import ITEM_ID, build_item_map
from encore.operators.feedback import count_pairs
from encore.session import apply_job_conf, ensure_checkpoint_dir, materialize
from encore.sources.listens import KEY, USER, read_log
from encore.sources.versions import Version, current_version, publish


def apply_delivery(spark: SparkSession, target: str, log: DataFrame, name: str) -> Version:
    """Add the listens of ``log`` to the state at ``target``, once per ``name``.

    Both tables change together.  After a stop at any point the delivery is either
    fully in the state or not at all, and running it again completes it; once it is
    in, running it again changes nothing.  The first delivery creates the state.
    """
    state = current_version(spark, target)
    if state and name in state.marks:
        return state
    if not state:
        item_map = materialize(build_item_map(log))
        return publish(spark, target, {"recordings": item_map, "counts": _counts(log, item_map)}, {name: 1})
    known = state.read(spark, "recordings")
    n_known = known.agg(F.coalesce(F.max(ITEM_ID) + 1, F.lit(0))).first()[0]
    fresh = log.where(F.col(KEY).isNotNull()).join(known, KEY, "left_anti")
    added = materialize(build_item_map(fresh).withColumn(ITEM_ID, F.col(ITEM_ID) + F.lit(n_known)))
    counts = (state.read(spark, "counts").unionByName(_counts(log, known.unionByName(added)))
              .groupBy(USER, ITEM_ID).agg(F.sum("n_events").alias("n_events")))
    return publish(spark, target, {"counts": counts}, {name: 1}, grown={"recordings": added})


def _counts(log: DataFrame, item_map: DataFrame) -> DataFrame:
    return count_pairs(log).join(item_map, KEY).select(USER, ITEM_ID, "n_events")


def apply_log_delivery(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Plays per listener and recording after the test-period log has been added to
    the state of the training log, as ``user_id, recording_msid, recording_id,
    n_events``.  The state is kept in ``output_dir``, by default a new folder below
    the checkpoint folder."""
    apply_job_conf(spark)
    target = output_dir or f"{ensure_checkpoint_dir(spark).rstrip('/')}/play-counts-{uuid.uuid4().hex}"
    for log in ("train", "test"):
        state = apply_delivery(spark, target, read_log(spark, data_dir, log), log)
    return (state.read(spark, "counts").join(state.read(spark, "recordings"), ITEM_ID)
            .select(USER, KEY, ITEM_ID, "n_events"))


APPLY_LOG_DELIVERY_SQL = """
WITH old AS (SELECT DISTINCT recording_msid FROM interactions_train WHERE recording_msid IS NOT NULL),
fresh AS (
  SELECT DISTINCT recording_msid FROM interactions_test
  WHERE recording_msid IS NOT NULL AND recording_msid NOT IN (SELECT recording_msid FROM old)),
ids AS (
  SELECT recording_msid,
         CAST(ROW_NUMBER() OVER (ORDER BY is_fresh, recording_msid) - 1 AS INTEGER) AS recording_id
  FROM (SELECT recording_msid, false AS is_fresh FROM old
        UNION ALL SELECT recording_msid, true FROM fresh)),
both_logs AS (
  SELECT user_id, recording_msid FROM interactions_train
  UNION ALL SELECT user_id, recording_msid FROM interactions_test)
SELECT user_id, recording_msid, recording_id, COUNT(*) AS n_events
FROM both_logs JOIN ids USING (recording_msid)
WHERE user_id IS NOT NULL
GROUP BY user_id, recording_msid, recording_id
"""
