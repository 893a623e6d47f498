"""Reading listen logs.

A listen log is a Parquet dataset with three columns: ``user_id`` (bigint),
``recording_msid`` (string, an opaque recording key) and ``timestamp`` (a UTC
instant).  Values are read exactly as stored: keys are never trimmed or case
folded, and clock errors are kept.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

USER = "user_id"
KEY = "recording_msid"
TS = "timestamp"
EVENT_COLUMNS = [USER, KEY, TS]

LISTEN_SCHEMA = T.StructType([
    T.StructField(USER, T.LongType(), True),
    T.StructField(KEY, T.StringType(), True),
    T.StructField(TS, T.TimestampType(), True),
])

FOOTER_READERS = 32

# Table names of the three delivered logs, by the short name used in results.
LOG_TABLES = {
    "train": "interactions_train",
    "train_small": "interactions_train_small",
    "test": "interactions_test",
}


class SchemaMismatch(ValueError):
    """A log lacks a declared column or stores it with another type."""


def log_path(data_dir: str, log: str) -> str:
    """Path of a delivered log inside ``data_dir``."""
    return os.path.join(data_dir, f"{LOG_TABLES[log]}.parquet")


def check_schema(found: T.StructType, declared: T.StructType = LISTEN_SCHEMA,
                 where: str = "") -> None:
    """Raise :class:`SchemaMismatch` unless every declared column is present
    with its declared type."""
    by_name = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in by_name:
            problems.append(f"missing column {field.name}")
        elif by_name[field.name] != field.dataType:
            problems.append(f"column {field.name} is {by_name[field.name].simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{where}: " + "; ".join(problems))


def _layout(spark: SparkSession, file: str) -> str:
    """The columns that a file's own footer states, as text."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    source = jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(
        jvm.org.apache.hadoop.fs.Path(file), conf)
    reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(source)
    try:
        return reader.getFileMetaData().getSchema().toString()
    finally:
        reader.close()


def check_files(spark: SparkSession, path: str) -> DataFrame:
    """Check the footer of every file of a log and return the log, unread.

    A reader takes the schema of one file for that of the whole log and fills
    columns that another file lacks with NULL, so each file is asked for its
    own.  Footers are read many at a time without starting a job; Spark is only
    asked what it makes of one file of each layout, mostly a single one.
    """
    log = spark.read.parquet(path)
    check_schema(log.schema, where=path)
    files = [unquote(f) for f in log.inputFiles()]
    if len(files) > 1:
        with ThreadPoolExecutor(FOOTER_READERS) as pool:
            one_of_each = dict(zip(pool.map(lambda f: _layout(spark, f), files), files))
        for file in one_of_each.values():
            check_schema(spark.read.parquet(file).schema, where=file)
    return log


def read_listens(spark: SparkSession, path: str) -> DataFrame:
    """Scan a listen log, checking all its files against the declared schema.

    Only the three event columns are selected, so the scan reads nothing
    else.  The check runs before any job, on the file footers alone.
    """
    return check_files(spark, path).select(*EVENT_COLUMNS)


def read_log(spark: SparkSession, data_dir: str, log: str) -> DataFrame:
    return read_listens(spark, log_path(data_dir, log))


def null_columns_expr() -> F.Column:
    """Array of the names of the event columns that are NULL in a row."""
    return F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in EVENT_COLUMNS]),
        lambda x: x.isNotNull())


def read_listens_validated(spark: SparkSession, paths: dict[str, str],
                           quarantine_path: str | None = None,
                           mode: str = "errorifexists") -> tuple[DataFrame, DataFrame]:
    """Read several logs, split complete rows from rows missing a field.

    Every path's schema is checked before anything is read.  Returns
    ``(clean, quarantine)``: ``clean`` has ``log`` plus the event columns for
    rows whose three fields are all present; ``quarantine`` has ``log``, the
    event columns and ``null_columns`` for the rest.  If ``quarantine_path``
    is given the quarantine is written there as Parquet.
    """
    frames = []
    for log, path in paths.items():
        frames.append(read_listens(spark, path).withColumn("log", F.lit(log)))
    union = frames[0]
    for frame in frames[1:]:
        union = union.unionByName(frame)
    complete = F.col(USER).isNotNull() & F.col(KEY).isNotNull() & F.col(TS).isNotNull()
    clean = union.where(complete).select("log", *EVENT_COLUMNS)
    quarantine = union.where(~complete).select(
        "log", *EVENT_COLUMNS, null_columns_expr().alias("null_columns"))
    if quarantine_path:
        quarantine.write.mode(mode).parquet(quarantine_path)
    return clean, quarantine
