"""Tables that change as a whole: readers see the last version or the next one.

Every version's data goes to new folders below the target.  When all of it has
been written, one small record that names the folders is put in place by a
rename, and only that makes the version current.  A write that stops before it
leaves the last version as it was, and a reader that began with the last version
can finish with it, because its folders stay.

A record also carries marks, in which an update notes what it has applied.  When it
is run again after a stop, it can tell whether it has already taken effect.  One
writer at a time may work on a target.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession

from encore.sources.datasets import filesystem_path

_RECORDS = "_versions"


@dataclass(frozen=True)
class Version:
    """``tables`` maps each table's name to the folders that hold it together."""

    number: int = 0
    tables: dict[str, list[str]] = field(default_factory=dict)
    marks: dict[str, int] = field(default_factory=dict)

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(*self.tables[name])


def current_version(spark: SparkSession, target: str) -> Version | None:
    """The last version whose record is in place, if any."""
    fs, records = filesystem_path(spark, f"{target.rstrip('/')}/{_RECORDS}")
    if not fs.exists(records):
        return None
    names = [status.getPath().getName() for status in fs.listStatus(records)]
    numbers = [int(name) for name in names if name.isdigit()]
    if not numbers:
        return None
    stream = fs.open(filesystem_path(spark, f"{records}/{max(numbers)}")[1])
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return Version(**json.loads(text))


def publish(spark: SparkSession, target: str, tables: dict[str, DataFrame],
            marks: dict[str, int] | None = None, grown: dict[str, DataFrame] | None = None) -> Version:
    """Write ``tables`` as the next version and make it current.

    The rows in ``grown`` are added to those that a table already has, whose files
    stay as they are; tables and marks that are not named carry over.
    """
    target = target.rstrip("/")
    last = current_version(spark, target) or Version()
    folders = dict(last.tables)
    for name, table in [*tables.items(), *(grown or {}).items()]:
        folder = f"{target}/{name}-{uuid.uuid4().hex}"
        table.write.parquet(folder)
        folders[name] = [folder] if name in tables else [*last.tables.get(name, []), folder]
    version = Version(last.number + 1, folders, last.marks | (marks or {}))
    _put_in_place(spark, f"{target}/{_RECORDS}", str(version.number), json.dumps(asdict(version)))
    return version


def _put_in_place(spark: SparkSession, folder: str, name: str, text: str) -> None:
    fs, written = filesystem_path(spark, f"{folder}/.{uuid.uuid4().hex}")
    final = filesystem_path(spark, f"{folder}/{name}")[1]
    stream = fs.create(written)
    stream.write(bytearray(text.encode("utf-8")))
    stream.close()
    if fs.exists(final) or not fs.rename(written, final):
        raise RuntimeError(f"another writer has published {final}")
