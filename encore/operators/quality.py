"""Audits of a listen log: missing fields, exact repeats and spellings of keys.

Repeats are rows equal on (user, key, time), NULL equal to NULL.  Every
operator here is one aggregation with map-side partial aggregation, so a
group of copies, however large, is reduced before the shuffle.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.sources.listens import EVENT_COLUMNS, KEY, TS, USER


def null_key_count(events: DataFrame) -> DataFrame:
    """One row: all rows and the rows missing user, key, time or any of them."""
    user_null, key_null, ts_null = (F.col(c).isNull() for c in (USER, KEY, TS))
    return events.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(user_null).alias("n_null_user"),
        F.count_if(key_null).alias("n_null_key"),
        F.count_if(ts_null).alias("n_null_time"),
        F.count_if(user_null | key_null | ts_null).alias("n_null_any"),
    )


def copy_counts(events: DataFrame) -> DataFrame:
    """Distinct (user, key, time) triples with ``n_copies``, their row count."""
    return events.groupBy(*EVENT_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))


def duplicate_groups(events: DataFrame) -> DataFrame:
    """Triples that occur more than once, with copies and surplus copies."""
    return (copy_counts(events)
            .where(F.col("n_copies") > 1)
            .select(*EVENT_COLUMNS, "n_copies",
                    (F.col("n_copies") - 1).alias("n_surplus")))


def duplicate_total(events: DataFrame) -> DataFrame:
    """One row: surplus copies (0, never NULL, when nothing repeats), rows and
    distinct triples.  ``n_rows - n_distinct = total_duplicates``."""
    return (copy_counts(events)
            .agg(F.coalesce(F.sum("n_copies"), F.lit(0)).cast("long").alias("n_rows"),
                 F.count(F.lit(1)).alias("n_distinct"))
            .select((F.col("n_rows") - F.col("n_distinct")).alias("total_duplicates"),
                    "n_rows", "n_distinct"))


def dedup_listens(events: DataFrame) -> DataFrame:
    """One row per distinct triple, values unchanged."""
    return events.select(*EVENT_COLUMNS).distinct()


def log_profile(events: DataFrame) -> DataFrame:
    """One row: rows, listeners, keys, listener-key pairs, surplus repeats and
    the time range of a log (exact counts)."""
    triples = copy_counts(events)
    pairs = (triples.where(F.col(USER).isNotNull() & F.col(KEY).isNotNull())
             .select(USER, KEY).distinct().agg(F.count(F.lit(1)).alias("n_pairs")))
    overall = triples.agg(
        F.coalesce(F.sum("n_copies"), F.lit(0)).cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.count_distinct(USER).alias("n_users"),
        F.count_distinct(KEY).alias("n_items"),
        F.min(TS).alias("min_ts"),
        F.max(TS).alias("max_ts"),
    )
    return overall.crossJoin(pairs).select(
        "n_rows", "n_users", "n_items", "n_pairs",
        (F.col("n_rows") - F.col("n_distinct")).alias("n_surplus"),
        "min_ts", "max_ts")


def plain_form(key: Column) -> Column:
    """A key without what separates spellings of it: letters A-Z in lower case,
    U+2011 as a plain hyphen, no blanks at either end."""
    upper = string.ascii_uppercase + "\u2011"
    return F.trim(F.translate(key, upper, string.ascii_lowercase + "-"))


def spelling_groups(events: DataFrame) -> DataFrame:
    """``(plain_form, recording_msid, n_rows, n_users)`` of every key that shares its
    plain form with another one."""
    per_pair = (events.where(F.col(KEY).isNotNull()).groupBy(KEY, USER)
                .agg(F.count(F.lit(1)).alias("_rows")))
    keys = (per_pair.groupBy(KEY).agg(F.sum("_rows").alias("n_rows"), F.count(USER).alias("n_users"))
            .withColumn("plain_form", plain_form(F.col(KEY))))
    several = (keys.groupBy("plain_form").agg(F.count(F.lit(1)).alias("_spellings"))
               .where("_spellings > 1").select("plain_form"))
    return keys.join(several, "plain_form").select("plain_form", KEY, "n_rows", "n_users")
