"""Writing split datasets.

Splits are written as plain Parquet datasets, range-partitioned and sorted by
(user_id, timestamp) so that a reader scanning one listener touches few
files.  The range shuffle spreads a very active listener over several files; in
the parts of the training log, such listeners follow after all others.

:func:`write_once` gives restartable writes: each attempt writes its data
under a fresh folder, and only after the whole write succeeds does it write a
commit record naming that folder.  Readers follow the commit record, so a
stopped write is never visible, and a restart rewrites only datasets without
a commit record.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from encore.sources.listens import TS, USER

_COMMIT = "_commit"


def in_order(df: DataFrame, sort_cols=(USER, TS)) -> DataFrame:
    """``df`` range-partitioned and sorted by ``sort_cols`` (NULLs first)."""
    keys = [df[c].asc_nulls_first() for c in sort_cols]
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


def write_sorted(df: DataFrame, path: str, mode: str = "errorifexists",
                 sort_cols=(USER, TS)) -> None:
    """Write ``df`` as Parquet ordered by ``sort_cols`` (NULLs first)."""
    in_order(df, sort_cols).write.mode(mode).parquet(path)


def filesystem_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def committed_attempt(spark: SparkSession, target: str) -> str | None:
    """The data folder a completed write of ``target`` committed, if any."""
    fs, hpath = filesystem_path(spark, target)
    if not fs.exists(hpath):
        return None
    jvm = spark.sparkContext._jvm
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith(_COMMIT + "-") and fs.exists(
                jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            record = spark.read.json(status.getPath().toString()).collect()
            if record:
                return f"{target.rstrip('/')}/{record[0]['attempt']}"
    return None


def write_once(df: DataFrame, target: str, sort_cols=(USER, TS)) -> str:
    """Write ``df`` below ``target`` unless a committed write exists; without
    ``sort_cols`` its rows stay as they lie.

    Returns the committed data folder.  A rerun after success writes
    nothing; a rerun after a stop writes a new attempt and commits it.
    Folders of stopped attempts stay in place and are never read.
    """
    spark = df.sparkSession
    existing = committed_attempt(spark, target)
    if existing:
        return existing
    attempt = f"attempt-{uuid.uuid4().hex}"
    data_path = f"{target.rstrip('/')}/{attempt}"
    if sort_cols:
        write_sorted(df, data_path, sort_cols=sort_cols)
    else:
        df.write.mode("errorifexists").parquet(data_path)
    record = spark.createDataFrame([(attempt,)], "attempt string").coalesce(1)
    record.write.mode("errorifexists").json(f"{target.rstrip('/')}/{_COMMIT}-{attempt}")
    return data_path
