"""Running positions inside ordered groups, without one task per group.

A window ``partitionBy(group).orderBy(...)`` sends each group to a single
task, so one listener holding a third of the log, or a global numbering of
every key, would run on one core.  ``running_positions`` computes the same
numbers with a range shuffle instead:

1. range-partition the rows on (group, order) and sort each partition, so a
   large group is spread over consecutive partitions;
2. stream every partition batch by batch, carrying the running sum of the
   current group from one batch to the next, so a task holds one batch
   whatever the size of its partition;
3. only a partition's first and last group can continue in a neighbour, so
   each task ends with at most two summary rows; the offsets between
   partitions follow from them and are broadcast back, one per partition.

A group's total travels the same way: one row per group that holds it is sorted
before the group's own rows, so no join has to bring it to them.

The range boundaries are sampled, so the partition-local result is
written to a table before the summaries are read from it: a recomputation can then not
move a row to a different partition.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.session import materialize

_PID = "_rp_pid"
_LOCAL_BEFORE = "_rp_local_before"
_KIND = "_rp_kind"
_WEIGHT = "_rp_weight"
_SIZE = "_rp_size"
_TOTAL = "_rp_total"

# Kinds of rows a partition emits.
_LATER_GROUP, _FIRST_GROUP, _SUMMARY = 0, 1, 2


def _same_as_previous(cur: pa.Array, prev: pa.Array) -> np.ndarray:
    """True where two aligned values are equal, NULL equal to NULL."""
    equal = pc.fill_null(pc.equal(cur, prev), False)
    both_null = pc.and_(pc.is_null(cur), pc.is_null(prev))
    return pc.or_(equal, both_null).to_numpy(zero_copy_only=False)


def _summary_row(schema: pa.Schema, group_row: dict, pid: int, total: int,
                 size: int) -> pa.RecordBatch:
    """One row holding a group's weight in this partition and, if known here, its
    total over all partitions; other columns are NULL."""
    values = {_PID: pa.array([pid], pa.int32()), _KIND: pa.array([_SUMMARY], pa.int8()),
              _LOCAL_BEFORE: pa.array([total], pa.int64()),
              _TOTAL: pa.array([size], pa.int64()), **group_row}
    return pa.RecordBatch.from_arrays(
        [values[f.name] if f.name in values else pa.nulls(1, f.type) for f in schema],
        schema=schema)


def _local_running(group_cols, batches):
    """Number the rows of one sorted partition, holding one batch at a time."""
    from pyspark import TaskContext

    pid = TaskContext.get().partitionId()
    group, running, size, in_first, schema = None, 0, 0, True, None
    for batch in batches:
        n = batch.num_rows
        if n == 0:
            continue
        columns = {name: batch.column(name) for name in group_cols}
        same = np.ones(n, dtype=bool)
        for name, column in columns.items():
            same[1:] &= _same_as_previous(column.slice(1), column.slice(0, n - 1))
            if group is not None:
                same[0] &= bool(_same_as_previous(column.slice(0, 1), group[name])[0])
        if group is None:
            same[0] = False
        weight = batch.column(_WEIGHT).to_numpy(zero_copy_only=False).astype(np.int64)
        before = np.cumsum(weight) - weight
        starts = np.flatnonzero(~same)
        # Rows ahead of the first start continue the group carried so far.
        owner = np.cumsum(~same)
        base = np.concatenate([[-running], before[starts]])
        local_before = before - base[owner]
        own = np.ones(n, dtype=bool)
        totals = np.zeros(n, dtype=np.int64)
        if _SIZE in batch.schema.names:
            sizes = batch.column(_SIZE)
            own = sizes.is_null().to_numpy(zero_copy_only=False)
            sizes = pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False)
            totals = np.concatenate([[size], sizes[starts]])[owner]
        kind = np.full(n, _LATER_GROUP, dtype=np.int8)
        first_rows = 0
        if in_first:
            own_start = 1 if group is None else 0
            first_rows = int(starts[own_start]) if len(starts) > own_start else n
            kind[:first_rows] = _FIRST_GROUP
        out = pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(np.full(n, pid, dtype=np.int32)),
             pa.array(local_before), pa.array(kind), pa.array(totals)],
            names=[*batch.schema.names, _PID, _LOCAL_BEFORE, _KIND, _TOTAL])
        if _SIZE in batch.schema.names:
            out = out.filter(pa.array(own)).drop_columns([_SIZE])
        schema = out.schema
        yield out
        if in_first and first_rows < n:
            total = (running if first_rows == 0
                     else int(local_before[first_rows - 1] + weight[first_rows - 1]))
            owner_row = group if first_rows == 0 else {
                name: column.slice(first_rows - 1, 1) for name, column in columns.items()}
            yield _summary_row(schema, owner_row, pid, total,
                               size if first_rows == 0 else int(totals[first_rows - 1]))
            in_first = False
        group = {name: column.slice(n - 1, 1) for name, column in columns.items()}
        running, size = int(local_before[-1] + weight[-1]), int(totals[-1])
    if schema is not None:
        yield _summary_row(schema, group, pid, running, size)


def running_positions(df: DataFrame, group_cols: list[str], order_cols: list,
                      weight: str | None = None, before: str = "n_before",
                      total: str | None = None, num_partitions: int | None = None,
                      copies: str | None = None, counted: DataFrame | None = None) -> DataFrame:
    """Add, per row, the weight of the rows of its group that sort before it.

    ``group_cols`` may be empty (one global group, e.g. a dense numbering of
    every key).  Rows order by ``order_cols``: a column name sorts ascending
    with NULLs first, a Column is used as the sort order it states; strings
    order by their UTF-8 bytes.  Rows equal on group and order
    columns get distinct, arbitrary slots, so callers either make the order
    unique or give identical rows one row with a ``weight``.

    Adds ``before`` (``bigint``, 0-based: total weight of earlier rows in the
    group) and, where ``total`` names a column, the group's total weight, which
    costs an aggregation of its own.  ``counted`` is a table with the same groups
    and weights that is cheaper to read for it than ``df``.

    ``copies`` names a column for the number of equal rows; these are then folded into
    one, after the shuffle that orders them, so that folding needs none.  The order
    columns must be names and, with the group columns, all columns of ``df``.
    """
    weighted = df.withColumn(
        _WEIGHT, (F.col(weight) if weight else F.lit(1)).cast("long"))
    keys = [F.col(c).asc_nulls_first() for c in group_cols] + [
        F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order_cols]
    if total is not None:
        source = df if counted is None else counted
        sizes = source.groupBy(*group_cols).agg(F.coalesce(
            F.sum((F.col(weight) if weight else F.lit(1)).cast("long")), F.lit(0)).alias(_SIZE))
        weighted = weighted.unionByName(sizes.withColumn(_WEIGHT, F.lit(0).cast("long")),
                                        allowMissingColumns=True)
        keys.insert(len(group_cols), F.col(_SIZE).asc_nulls_last())
    # Without an explicit count, adaptive execution may merge neighbouring
    # ranges into partitions of its advisory size; merged ranges are still
    # contiguous, so the numbering below holds either way.
    if num_partitions:
        ranged = weighted.repartitionByRange(num_partitions, *keys)
    else:
        ranged = weighted.repartitionByRange(*keys)
    if copies:
        ranged = ranged.groupBy(*[c for c in ranged.columns if c != _WEIGHT]).agg(
            F.sum(_WEIGHT).alias(_WEIGHT))
    ranged = ranged.sortWithinPartitions(*keys)
    out_schema = T.StructType(
        [T.StructField(f.name, f.dataType, True) for f in ranged.schema.fields
         if f.name != _SIZE] + [
            T.StructField(_PID, T.IntegerType()),
            T.StructField(_LOCAL_BEFORE, T.LongType()),
            T.StructField(_KIND, T.ByteType()),
            T.StructField(_TOTAL, T.LongType())])
    local = materialize(ranged.mapInArrow(partial(_local_running, list(group_cols)),
                                          out_schema))

    # Summaries of one group lie in consecutive partitions; the sum of those
    # before a partition is where that partition's first group continues.
    earlier = (Window.partitionBy(*group_cols).orderBy(_PID)
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = (local.where(F.col(_KIND) == _SUMMARY)
               .select(F.col(_PID).alias("_rp_epid"),
                       F.sum(_LOCAL_BEFORE).over(earlier).alias("_rp_offset"),
                       F.max(_TOTAL).over(earlier).alias("_rp_known"))
               .where(F.col("_rp_offset").isNotNull())
               .withColumn("_rp_ekind", F.lit(_FIRST_GROUP).cast("byte")))
    rows = local.where(F.col(_KIND) != _SUMMARY)
    # One offset per partition at most, whatever the data.
    joined = rows.join(
        F.broadcast(offsets),
        (F.col(_PID) == F.col("_rp_epid")) & (F.col(_KIND) == F.col("_rp_ekind")), "left")
    position = F.col(_LOCAL_BEFORE) + F.coalesce(F.col("_rp_offset"), F.lit(0))
    added = [position.alias(before)]
    if total is not None:
        added.append(F.greatest(_TOTAL, "_rp_known").alias(total))
    if copies:
        added.append(F.col(_WEIGHT).alias(copies))
    return joined.select(*[F.col(c) for c in df.columns], *added)


def dense_ids(keys: DataFrame, key: str, id_col: str,
              num_partitions: int | None = None) -> DataFrame:
    """Number the distinct non-NULL values of ``key`` from 0 in ascending order.

    The numbering is global but runs on every partition in parallel; the
    whole key set is never gathered in one task.
    """
    distinct = keys.select(key).where(F.col(key).isNotNull()).distinct()
    numbered = running_positions(distinct, [], [key], before="_dense_before",
                                 num_partitions=num_partitions)
    return numbered.select(key, F.col("_dense_before").cast("int").alias(id_col))
