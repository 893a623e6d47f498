"""Exact duplicate texts by most-significant-digit radix partitioning.

Texts are split into groups by their leading digits and every group is split
again by the next digit, until it holds one text or its texts have ended.  The
first digit is a text's length together with its first bytes; each later
digit is the next run of bytes, eight times as long as the one before, so even
very long texts take a handful of levels.  Only texts that still share all
digits so far are looked at again.

Two texts are equal exactly when they end in the same group: the bytes
themselves are the grouping keys and no digest decides.  Keys are counted
before they are shuffled, so a text repeated in a third of all rows is one
row of each partial count.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.rows import ROW, numbered, smallest_id
from encore.session import materialize

FIRST_DIGIT_BYTES = 64
DIGIT_GROWTH = 8


def one_space(text: Column) -> Column:
    """The text with every run of ASCII white space as one space, NULL as
    empty.  Plain replacements do most of the work; only texts with several
    white space characters in a row need a pattern."""
    spaced = F.coalesce(text, F.lit(""))
    for other in "\t\n\x0b\x0c\r":
        spaced = F.replace(spaced, F.lit(other), F.lit(" "))
    return F.when(F.contains(spaced, F.lit("  ")), F.regexp_replace(spaced, "  +", " ")
                  ).otherwise(spaced)


def _shared(keyed: DataFrame, *digits: str) -> DataFrame:
    """Rows whose digits another row has too, with their new ``group``."""
    groups = (keyed.groupBy(*digits)
              .agg(F.count(F.lit(1)).alias("_n"), F.min(ROW).alias("_next"))
              .where("_n > 1").drop("_n"))
    return (keyed.join(groups, list(digits))
            .drop("group").withColumnRenamed("_next", "group"))


def _equal_groups(texts: DataFrame) -> DataFrame:
    """``(_row, group)`` for every row whose text another row has too."""
    heads = texts.select(ROW, "n_bytes", F.substring("body", 1, FIRST_DIGIT_BYTES).alias("digit"))
    groups = _shared(heads, "n_bytes", "digit").select(ROW, "n_bytes", "group")
    ended = [groups.where(F.col("n_bytes") <= FIRST_DIGIT_BYTES).select(ROW, "group")]
    longer = groups.where(F.col("n_bytes") > FIRST_DIGIT_BYTES)
    active = materialize(longer.join(texts.select(ROW, "body"), ROW))
    start, width = FIRST_DIGIT_BYTES, FIRST_DIGIT_BYTES * DIGIT_GROWTH
    while not active.isEmpty():
        keyed = active.withColumn("digit", F.substring("body", start + 1, width))
        split = materialize(_shared(keyed, "group", "digit").drop("digit"))
        start, width = start + width, width * DIGIT_GROWTH
        ended.append(split.where(F.col("n_bytes") <= start).select(ROW, "group"))
        active = split.where(F.col("n_bytes") > start)
    return reduce(DataFrame.union, ended)


def mark_exact_copies(texts: DataFrame) -> DataFrame:
    """Groups of equal texts over a numbered table of ``id``, ``body`` (the
    normalised text's bytes) and ``n_bytes``: every row with ``keep_id``,
    ``group_size`` and ``kept``."""
    grouped = _equal_groups(texts)
    ids = texts.select(ROW, "id")
    members = materialize(grouped.join(ids, ROW))
    first = members.groupBy("group").agg(F.count(F.lit(1)).alias("group_size"),
                                         smallest_id("id").alias("first"))
    copies = members.join(first, "group").select(ROW, "group_size", "first")
    return (texts.join(copies, ROW, "left")
            .withColumn("keep_id", F.when(F.col("first").isNull(), F.col("id"))
                        .otherwise(F.col("first.id")))
            .withColumn("group_size", F.coalesce("group_size", F.lit(1).cast("long")))
            .withColumn("kept", F.coalesce(F.col("first.row") == F.col(ROW), F.lit(True)))
            .drop("first"))


def exact_duplicate_texts(docs: DataFrame, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """Group texts that are equal up to the amount and kind of white space.

    Returns one row per input row: the id, ``keep_id`` (the smallest id of
    its group), ``group_size``, ``kept`` (true for one row of each group, that
    with the smallest id) and ``text_sha256`` (of the normalised text).

    A NULL text counts as empty, and empty texts are equal.  Rows without an
    id take part and are kept only where their whole group has none; of equal
    rows that repeat an id, one is kept.  An empty table gives an empty
    result; other columns are ignored.
    """
    body = one_space(F.col(text_col)).cast("binary")
    texts = numbered(docs.select(F.col(id_col).alias("id"), body.alias("body"))
                     .withColumn("n_bytes", F.length("body"))
                     .withColumn("sha256", F.unhex(F.sha2("body", 256))))
    return mark_exact_copies(texts).select(
        F.col("id").alias(id_col), "keep_id", "group_size", "kept",
        F.lower(F.hex("sha256")).alias("text_sha256"))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """The documents without further copies of a text, all columns unchanged.

    Of equal texts (see ``exact_duplicate_texts``) the row with the smallest
    id stays.
    """
    kept = numbered(docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc")))
    body = one_space(F.col(f"doc.`{text_col}`")).cast("binary")
    marks = mark_exact_copies(kept.select(ROW, F.col(f"doc.`{id_col}`").alias("id"),
                                          body.alias("body"))
                              .withColumn("n_bytes", F.length("body")))
    return (kept.join(marks.where(~F.col("kept")).select(ROW), ROW, "left_anti")
            .select("doc.*"))
