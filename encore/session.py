"""Session settings and lineage cuts shared by every job.

The jobs assume adaptive query execution (runtime coalescing of small
shuffle partitions, skew-join splitting, runtime broadcast conversion) and a
UTC session clock, because listen times are UTC instants.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "encore",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_conf(spark)
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Set the runtime SQL options the jobs need on an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, setting it from the session conf.

    On a cluster the folder must be shared storage named by
    ``spark.checkpoint.dir``; a local-mode session without that setting gets a
    fresh temporary folder so that tests and single-machine runs work.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder before running jobs "
                "that cut lineage on a cluster")
        configured = tempfile.mkdtemp(prefix="encore-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


class IntermediateTables:
    """The tables that jobs wrote while a ``table_scope`` was open."""

    def __init__(self, paths: list[str] | None = None) -> None:
        self.paths = list(paths or [])

    def release(self, spark: SparkSession) -> None:
        """Remove the tables.  Results that were derived from them and not
        written elsewhere cannot be read any more."""
        while self.paths:
            path = spark._jvm.org.apache.hadoop.fs.Path(self.paths.pop())
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


_open_scopes: list[IntermediateTables] = []


@contextmanager
def table_scope() -> Iterator[IntermediateTables]:
    """Collect the tables that jobs write inside the ``with`` block, so that
    they can be released together once the jobs' results have been used."""
    tables = IntermediateTables()
    _open_scopes.append(tables)
    try:
        yield tables
    finally:
        _open_scopes.remove(tables)


def materialize(df: DataFrame, tables: IntermediateTables | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table below the checkpoint folder and read
    it back, cutting its lineage.

    Used where a result must not change if recomputed (sampled range
    boundaries, partition-local numbering), where several branches of a job
    read the same table, and where a long lineage would make task retries
    expensive.  A written table, unlike an RDD checkpoint, gives the
    optimizer its real size, and later reads prune columns and push filters.
    ``tables`` collects the table in place of the open ``table_scope``.
    """
    spark = df.sparkSession
    base = ensure_checkpoint_dir(spark).rstrip("/")
    path = f"{base}/tables/{uuid.uuid4().hex}"
    if tables is None and _open_scopes:
        tables = _open_scopes[-1]
    if tables is not None:
        tables.paths.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
