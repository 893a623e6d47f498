"""Small helpers for tables whose key columns cannot be relied upon."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.session import materialize

ROW = "_row"


def numbered(df: DataFrame) -> DataFrame:
    """Write ``df`` with a unique ``_row`` number and read it back.

    The number is fixed by the write, so a later retry or re-read gives every
    row the same one, whether or not the table has a usable key of its own.
    """
    return materialize(df.withColumn(ROW, F.monotonically_increasing_id()))


def packed(df: DataFrame) -> DataFrame:
    """``df`` as one struct column ``doc``, so that working columns beside it
    cannot clash with names the table already has."""
    return df.select(F.struct(*[df[f"`{c}`"] for c in df.columns]).alias("doc"))


def smallest_id(id_col: str, row: str = ROW):
    """Aggregate: the row with the smallest id, rows without an id last, the
    earlier row first among equal ids.  Has the fields ``id`` and ``row``."""
    return F.min(F.struct(F.col(id_col).isNull().alias("missing"),
                          F.col(id_col).alias("id"), F.col(row).alias("row")))
