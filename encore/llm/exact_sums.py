"""Exact sums of integer arrays over all partitions of a table.

Each task adds up its own rows and puts out one row per array entry, so what is
shuffled and what reaches the driver depends on the size of the arrays alone.
Integer sums do not depend on the order of the rows, so reruns agree to the bit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Whole numbers up to here are exact in double precision.
EXACT = 1 << 53


def complete(vector: Column) -> Column:
    """Whether a vector is there and holds neither NULL, NaN nor infinite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                               & (F.abs(x) < float("inf"))), F.lit(False))


def fixed_point(vector: Column, scale: int, offset: int = 0) -> Column:
    """The entries as whole numbers: ``floor(scale * x) + offset``."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale) + offset)


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists of integers as rows of a matrix."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def summed_arrays(table: DataFrame, partial: Callable[[Iterator[pa.RecordBatch]], dict],
                  kind: str = "decimal(38,0)") -> dict[int, list | np.ndarray]:
    """Add up what ``partial`` returns for the rows of each partition: arrays by
    integer key, those of one key equally long.

    ``kind`` is the type of the entries: ``decimal(38,0)`` for whole numbers of any
    size, returned as Python integers, or ``long`` or ``double``.
    """
    big = kind not in ("long", "double")
    arrow_type = pa.decimal128(38, 0) if big else pa.int64() if kind == "long" else pa.float64()

    def rows(batches):
        for key, values in partial(batches).items():
            yield pa.RecordBatch.from_pydict({
                "key": pa.array([key] * len(values), pa.int64()),
                "at": pa.array(np.arange(len(values), dtype=np.int64)),
                "value": pa.array([int(v) for v in values] if big else values, arrow_type)})

    sums = (table.mapInArrow(rows, f"key long, at long, value {kind}")
            .groupBy("key", "at").agg(F.sum("value").cast(kind).alias("value"))
            .toPandas().sort_values(["key", "at"]))
    return {int(key): [int(v) for v in own] if big else own.to_numpy()
            for key, own in sums.groupby("key")["value"]}
