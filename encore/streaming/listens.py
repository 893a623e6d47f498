"""Structured Streaming jobs over an arriving listen log.

The source is a Parquet file stream read with the declared listen schema;
the files' own schemas are checked against it before the query starts.
Every job runs with a checkpoint folder (its progress record), so a stopped
job restarted with the same folders continues where it stopped: offsets and
operator state come back from the checkpoint and no row is lost or counted
twice.  Jobs here run with the ``availableNow`` trigger: they process what
has arrived, in bounded micro-batches, and stop.

Nothing is ever dropped for lateness: there is no watermark, so operator
state covers the whole history.  On a cluster the RocksDB state store keeps
that state on local disk instead of the JVM heap; it is switched on for a
session that has not chosen a state store.

Running aggregates are written to a *keyed table* that holds one row per key.
Each micro-batch puts the new totals of its keys in place of the old ones and
publishes the result as the table's next version (:mod:`encore.sources.versions`),
so a plain reader of the current version sees every key once.  The version
carries the number of its last batch, and a replayed batch changes nothing.  A
batch rewrites the table, so on a long log let a batch take many files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.session import IntermediateTables, apply_job_conf, ensure_checkpoint_dir
from encore.sources.datasets import filesystem_path
from encore.sources.listens import KEY, LISTEN_SCHEMA, TS, USER, check_files
from encore.sources.versions import current_version, publish

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
BATCH = "batch"
ROWS = "rows"
BETA = 16
FILES_PER_BATCH = 1000


def job_folders(spark: SparkSession, output_dir: str | None, stem: str) -> tuple[str, str]:
    """``(target, checkpoint)`` folders below ``output_dir``; by default a
    fresh folder below the session's checkpoint folder."""
    if output_dir is None:
        base = ensure_checkpoint_dir(spark).rstrip("/")
        output_dir = f"{base}/{stem}-{uuid.uuid4().hex}"
    root = output_dir.rstrip("/")
    return f"{root}/table", f"{root}/progress"


def listen_stream(spark: SparkSession, source: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of listens from the Parquet files at ``source``.

    Rows arrive in file order; the declared schema is enforced: a file that
    lacks a column or stores it with another type fails before the start.  As
    a run takes what has arrived when it starts, this covers all of its files.
    A micro-batch takes ``FILES_PER_BATCH`` files at most unless told otherwise.
    """
    apply_job_conf(spark)
    check_files(spark, source)
    if spark.conf.get(STATE_PROVIDER, None) in (None, ""):
        spark.conf.set(STATE_PROVIDER, ROCKSDB)
    return (spark.readStream.schema(LISTEN_SCHEMA)
            .option("maxFilesPerTrigger", max_files_per_trigger or FILES_PER_BATCH)
            .parquet(_stream_path(spark, source)))


def _stream_path(spark: SparkSession, source: str) -> str:
    """A file stream watches a folder; a single file is watched through a
    glob pattern that matches exactly that file."""
    fs, path = filesystem_path(spark, source)
    if fs.getFileStatus(path).isDirectory():
        return source
    stem, last = source.rstrip("/")[:-1], source.rstrip("/")[-1]
    return f"{stem}[{last}]"


def _run(writer, checkpoint: str) -> None:
    query = (writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest(stream: DataFrame, target: str, checkpoint: str) -> None:
    """Append every arriving row, unchanged, to the Parquet table ``target``.

    The file sink commits each batch's files in its own log, so readers of
    ``target`` see each committed row exactly once across restarts."""
    _run(stream.writeStream.format("parquet").option("path", target).outputMode("append"),
         checkpoint)


def dedup(stream: DataFrame, target: str, checkpoint: str) -> None:
    """Append each distinct (user, key, time) triple once, NULL equal to
    NULL, however far apart its copies arrive."""
    ingest(stream.dropDuplicates([USER, KEY, TS]), target, checkpoint)


def _keyed_writer(target: str, keys: list[str]):
    written: list[IntermediateTables] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        version = current_version(spark, target)
        if version and version.marks[BATCH] >= batch_id:
            return
        rows = batch
        if version:
            values = F.struct(*[c for c in batch.columns if c not in keys])
            both = (version.read(spark, ROWS).select(*keys, values.alias("_values"), F.lit(0).alias("_new"))
                    .unionByName(batch.select(*keys, values.alias("_values"), F.lit(1).alias("_new"))))
            rows = (both.groupBy(*keys).agg(F.max_by("_values", "_new").alias("_values"))
                    .select(*keys, "_values.*"))
        version = publish(spark, target, {ROWS: rows}, {BATCH: batch_id})
        # Readers of the last version can finish; what this run wrote before it can go.
        written.append(IntermediateTables(version.tables[ROWS]))
        if len(written) > 2:
            written.pop(0).release(spark)

    return write


def keyed_aggregate(updates: DataFrame, target: str, checkpoint: str, keys: list[str]) -> None:
    """Run a streaming aggregation in update mode into a keyed table."""
    _run(updates.writeStream.outputMode("update").foreachBatch(_keyed_writer(target, keys)),
         checkpoint)


def read_keyed(spark: SparkSession, target: str, schema: str) -> DataFrame:
    """The keyed table's current rows; none before the first batch."""
    version = current_version(spark, target)
    return version.read(spark, ROWS) if version else spark.createDataFrame([], schema)


def interaction_counts_stream(stream: DataFrame) -> DataFrame:
    """Running listens and first/last times per (user, key), both present."""
    return (stream.where(F.col(USER).isNotNull() & F.col(KEY).isNotNull())
            .groupBy(USER, KEY)
            .agg(F.count(F.lit(1)).alias("n_events"), F.min(TS).alias("first_ts"),
                 F.max(TS).alias("last_ts")))


def copy_counts_stream(stream: DataFrame) -> DataFrame:
    """Running copies per (user, key, time) triple, NULL equal to NULL."""
    return stream.groupBy(USER, KEY, TS).agg(F.count(F.lit(1)).alias("n_copies"))


def listener_plays_stream(stream: DataFrame) -> DataFrame:
    """Running plays per (key, listener), both present: the state a distinct
    listener count per key needs, kept per pair rather than per key."""
    return (stream.where(F.col(USER).isNotNull() & F.col(KEY).isNotNull())
            .groupBy(KEY, USER).agg(F.count(F.lit(1)).alias("n_events")))


def null_counts_stream(stream: DataFrame) -> DataFrame:
    """Running totals of rows and of rows missing each field."""
    user_null, key_null, ts_null = (F.col(c).isNull() for c in (USER, KEY, TS))
    return stream.groupBy(F.lit("all").alias("scope")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(user_null).alias("n_null_user"),
        F.count_if(key_null).alias("n_null_key"),
        F.count_if(ts_null).alias("n_null_time"),
        F.count_if(user_null | key_null | ts_null).alias("n_null_any"))
