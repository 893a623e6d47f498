"""Chronological 70/30 split of each listener's history.

Each listener's rows (a NULL ``user_id`` counts as one listener) are ordered
by time, then by key, NULLs first and keys by byte order.  Rows equal on both
are exact copies, so their order cannot matter.  Position ``p`` of ``n`` is
training when ``10 p <= 7 n``, in integer arithmetic: 90 rows give 63 training
rows, one row gives none.

The result holds distinct (user, key, time) triples with a copy count.  A history
of up to ``LONG_HISTORY`` rows is ordered inside one task, so its rows move once and
nothing is written on the way.  The few longer ones get their positions from
:func:`running_positions`, which spreads a very active listener over many tasks.
Recording ids ascend with the keys, so a log that has them in place of keys is
split alike.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.positions import running_positions
from encore.session import materialize
from encore.sources.listens import EVENT_COLUMNS, KEY, TS, USER

TRAIN_NUMERATOR = 7
TRAIN_DENOMINATOR = 10
LONG_HISTORY = 100_000


def sequence_listens(events: DataFrame, num_partitions: int | None = None, item: str = KEY,
                     encode: Callable[[DataFrame], DataFrame] | None = None,
                     long_history: int = LONG_HISTORY) -> DataFrame:
    """Triple-level sequencing of a log, whose recordings are in column ``item``
    once ``encode`` has been applied to its rows.

    One row per distinct triple with ``n_copies``, ``first_position`` (the
    1-based position of its first copy in the listener's order),
    ``n_user_rows``, the number of its copies in each part
    (``n_train_copies`` and ``n_validation_copies``), and the times at which the
    listener's parts meet (see :func:`user_boundaries`).
    """
    short, long = sequence_by_length(events, num_partitions, item, encode, long_history)
    return short if long is None else short.unionByName(long)


def sequence_by_length(events: DataFrame, num_partitions: int | None = None, item: str = KEY,
                       encode: Callable[[DataFrame], DataFrame] | None = None,
                       long_history: int = LONG_HISTORY, in_order: bool = False,
                       ) -> tuple[DataFrame, DataFrame | None]:
    """``sequence_listens`` of the short histories and of the long ones, if there are
    any.  With ``in_order`` the partitions of the short ones ascend by listener; the
    rows in them ascend by listener and time in any case."""
    columns = [item if c == KEY else c for c in EVENT_COLUMNS]
    encode = encode or (lambda rows: rows)
    # At most one listener per ``long_history`` rows of the log.
    long = materialize(events.groupBy(F.col(USER).alias("_long")).agg(F.count(F.lit(1)).alias("_n"))
                       .where(F.col("_n") > long_history).select("_long"))
    if long.isEmpty():
        return _short_histories(encode(events).select(*columns), item, in_order), None
    is_long = events[USER].eqNullSafe(long["_long"])
    short = encode(events.join(F.broadcast(long), is_long, "left_anti"))
    rows = events.join(F.broadcast(long), is_long, "left_semi")
    ranked = running_positions(encode(rows).select(*columns), [USER], [TS, item], before="n_before",
                               total="n_user_rows", num_partitions=num_partitions,
                               copies="n_copies", counted=rows)
    parted = _with_parts(ranked, columns)
    bounds = user_boundaries(parted).select(F.col(USER).alias("_long"), *_boundaries())
    return (_short_histories(short.select(*columns), item, in_order),
            parted.join(F.broadcast(bounds), parted[USER].eqNullSafe(bounds["_long"]), "left").drop("_long"))


def _short_histories(events: DataFrame, item: str, in_order: bool) -> DataFrame:
    dealt = (events.repartitionByRange(F.col(USER).asc_nulls_first()) if in_order
             else events.repartition(USER))
    # All rows of a listener are in one partition, so neither the copies nor the
    # windows need another shuffle.
    copies = dealt.groupBy(*events.columns).agg(F.count(F.lit(1)).alias("n_copies"))
    by_time = Window.partitionBy(USER).orderBy(F.col(TS).asc_nulls_first(), F.col(item).asc_nulls_first())
    everything = by_time.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = copies.select(
        "*", (F.sum("n_copies").over(by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow))
              - F.col("n_copies")).alias("n_before"),
        F.sum("n_copies").over(everything).alias("n_user_rows"))
    parted = _with_parts(ranked, events.columns)
    return parted.select("*", *[column.over(everything).alias(name) for name, column in _boundaries().items()])


def _boundaries() -> dict[str, Column]:
    """The aggregates that tell the times at which a listener's parts meet."""
    return {"last_train_ts": F.max(F.when(F.col("n_train_copies") > 0, F.col(TS))),
            "first_validation_ts": F.min(F.when(F.col("n_validation_copies") > 0, F.col(TS)))}


def _with_parts(ranked: DataFrame, columns: list[str]) -> DataFrame:
    n_train = F.expr(f"(n_user_rows * {TRAIN_NUMERATOR}) div {TRAIN_DENOMINATOR}")
    train_copies = F.greatest(F.lit(0).cast("long"),
                              F.least(F.col("n_copies"), n_train - F.col("n_before")))
    return ranked.select(
        *columns, "n_copies",
        (F.col("n_before") + 1).alias("first_position"),
        "n_user_rows",
        train_copies.alias("n_train_copies"),
        (F.col("n_copies") - train_copies).alias("n_validation_copies"),
    )


def _repeat_rows(df: DataFrame, copies: str, keep: list) -> DataFrame:
    """One output row per copy: expand a copy count back into rows."""
    return (df.where(F.col(copies) > 0)
            .select(*keep, F.explode(F.array_repeat(F.lit(0), F.col(copies).cast("int")))
                    .alias("_copy"))
            .drop("_copy"))


def sequence_rows(sequenced: DataFrame) -> DataFrame:
    """Row-level sequencing: every input row with ``position``,
    ``n_user_rows`` and ``is_train``."""
    exploded = sequenced.select(
        *EVENT_COLUMNS, "first_position", "n_user_rows", "n_train_copies",
        F.posexplode(F.array_repeat(F.lit(0), F.col("n_copies").cast("int"))))
    position = F.col("first_position") + F.col("pos")
    return exploded.select(
        *EVENT_COLUMNS,
        position.cast("int").alias("position"),
        F.col("n_user_rows"),
        (F.col("pos") < F.col("n_train_copies")).alias("is_train"),
    )


def user_boundaries(sequenced: DataFrame) -> DataFrame:
    """Per listener: sizes of both parts and the times at which they meet.

    ``last_train_ts`` is the latest non-NULL time of its training rows and
    ``first_validation_ts`` the earliest non-NULL time of its validation rows.
    """
    return sequenced.groupBy(USER).agg(
        F.sum("n_copies").cast("long").alias("n_rows"),
        F.sum("n_train_copies").cast("long").alias("n_train"),
        F.sum("n_validation_copies").cast("long").alias("n_validation"),
        *[column.alias(name) for name, column in _boundaries().items()],
    )


def _part_rows(sequenced: DataFrame, copies: str, boundary: str) -> DataFrame:
    return _repeat_rows(sequenced.withColumn("time_split", F.col(boundary)), copies,
                        [*EVENT_COLUMNS, "time_split"])


def train_rows(sequenced: DataFrame) -> DataFrame:
    """Training rows, repeats included, with ``time_split`` = the listener's
    last training time."""
    return _part_rows(sequenced, "n_train_copies", "last_train_ts")


def validation_rows(sequenced: DataFrame) -> DataFrame:
    """Validation rows, repeats included, with ``time_split`` = the
    listener's first validation time."""
    return _part_rows(sequenced, "n_validation_copies", "first_validation_ts")


def split_pair_counts(sequenced: DataFrame, item: str = KEY) -> DataFrame:
    """Rows per (user, recording) in each part, NULL user or recording left out.

    Returns ``user_id``, ``item``, ``n_train, n_validation``; a pair with
    no rows in a part has 0 there.
    """
    return group_parts(sequenced.where(F.col(USER).isNotNull() & F.col(item).isNotNull()), item)


def group_parts(sequenced: DataFrame, item: str = KEY) -> DataFrame:
    """``split_pair_counts`` with the rows that miss a user or recording."""
    return (sequenced.groupBy(USER, item)
            .agg(F.sum("n_train_copies").cast("long").alias("n_train"),
                 F.sum("n_validation_copies").cast("long").alias("n_validation")))
