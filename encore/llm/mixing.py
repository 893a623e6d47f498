"""Mixing sources to target weights.

The documents of every source are put in a hash-random order by a range
shuffle, the words ahead of each document are summed over all partitions, and
the source is cut at its exact budget.  A budget beyond the source's size
repeats the whole source first, so the last pass alone is partial.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.operators.positions import running_positions
from encore.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
SEED = 20_011
MAX_REPEATS = 2.0


def count_words(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(sizes: DataFrame, weights: tuple) -> DataFrame:
    """``(source, weight)``: the weights in turn over the sources in order of
    their UTF-8 bytes, a NULL source last."""
    ranked = running_positions(sizes.select("source"), [], [F.col("source").asc_nulls_last()],
                               before="rank")
    turn = F.array(*[F.lit(float(w)) for w in weights])
    return ranked.select("source", F.get(turn, (F.col("rank") % len(weights)).cast("int"))
                         .alias("weight"))


def budgets(sizes: DataFrame, total: float, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Adds ``target`` to a table of ``source``, ``source_size`` and ``weight``.

    The total is shared by weight; a source stops at ``max_repeats`` times
    its size and the excess is shared again among the others, until none is
    above its limit.  Only the current share per unit of weight reaches the
    driver.
    """
    limit = F.col("source_size") * max_repeats
    share = 0.0
    while True:
        stopped = F.col("weight") * share > limit
        spent, weight = sizes.agg(
            F.coalesce(F.sum(F.when(stopped, limit)), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~stopped, F.col("weight"))), F.lit(0.0))).first()
        grown = max(share, (total - spent) / weight) if weight > 0 else share
        if grown <= share * (1 + 1e-12):
            return sizes.withColumn("target", F.least(limit, F.col("weight") * share))
        share = grown


def mix_sources(docs: DataFrame, weights: tuple, share_of_words: float,
                source_col: str = "source", text_col: str = "text",
                max_repeats: float = MAX_REPEATS, seed: int = SEED,
                keep: list[str] | None = None, id_col: str = "doc_id") -> DataFrame:
    """How many words a weighted mix takes of every document.

    The mix has ``share_of_words`` times the words of all documents, shared
    over the sources by ``weights`` (in turn, see ``cycled_weights`` and
    ``budgets``).  Returns one row per document with its columns (or those in
    ``keep``) in the struct ``doc`` and, beside it, ``size`` (its words), ``source_size`` and
    ``target`` (words of its source, and those the mix should take) and
    ``taken`` (words it takes of this document, repeats counted).  A source's
    taken words sum to its target, rounded down.

    The order is a hash of the text and its source, and the id among copies, so
    reruns agree; only copies that repeat an id may trade places.  A NULL text has no words and is never taken, a
    NULL source is a source of its own, and an empty table gives an empty
    result.
    """
    sized = docs.select(F.struct(*[docs[f"`{c}`"] for c in keep or docs.columns]).alias("doc"),
                        docs[f"`{id_col}`"].alias("id"), docs[f"`{source_col}`"].alias("source"),
                        docs[f"`{text_col}`"].alias("text"))
    sized = sized.select("doc", "id", "source", count_words(F.col("text")).alias("size"),
                         F.xxhash64(F.lit(seed), "text", "source").alias("order"))
    ordered = running_positions(sized, ["source"], ["order", "id"], weight="size", before="ahead")
    return _cut(ordered, weights, share_of_words, max_repeats)


def _cut(ordered: DataFrame, weights: tuple, share_of_words: float,
         max_repeats: float) -> DataFrame:
    sizes = materialize(ordered.groupBy("source").agg(F.sum("size").alias("source_size")))
    total = sizes.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]
    weighted = cycled_weights(sizes, weights).withColumnRenamed("source", "name")
    sizes = materialize(sizes.join(weighted, F.col("source").eqNullSafe(F.col("name"))).drop("name"))
    plan = (budgets(sizes, total * share_of_words, max_repeats)
            .select(F.col("source").alias("name"), "source_size", "target"))
    passes = F.when(F.col("source_size") > 0,
                    F.floor(F.floor("target") / F.col("source_size"))).otherwise(0).cast("long")
    rest = F.floor("target") - passes * F.col("source_size")
    last = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("ahead")))
    return (ordered.join(plan, F.col("source").eqNullSafe(F.col("name")))
            .select("doc", "size", "source_size", "target",
                    (passes * F.col("size") + last).cast("long").alias("taken")))


def first_words(text: Column, n: Column) -> Column:
    """The text up to the end of its ``n``-th word and the white space after it."""
    pieces = F.split(text, r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    lead = F.when(text.rlike(r"^[\x20\x09-\x0D]"), 1).otherwise(0)
    return F.array_join(F.slice(pieces, F.lit(1), (n + lead).cast("int")), "")


def mixed_documents(docs: DataFrame, weights: tuple, share_of_words: float,
                    source_col: str = "source", text_col: str = "text",
                    max_repeats: float = MAX_REPEATS, id_col: str = "doc_id") -> DataFrame:
    """The mix itself, in the columns of ``docs``: a row for each time that a
    document is taken, and the document at a source's budget cut there.

    Documents without words carry nothing into a mix and are left out.
    """
    mixed = mix_sources(docs, weights, share_of_words, source_col, text_col, max_repeats,
                        id_col=id_col)
    times = F.ceil(F.col("taken") / F.col("size")).cast("int")
    copies = (mixed.where("taken > 0")
              .select("doc", "size", "taken", F.explode(F.sequence(F.lit(1), times)).alias("nth")))
    words = F.least(F.col("size"), F.col("taken") - (F.col("nth") - 1) * F.col("size"))
    text = F.col(f"doc.`{text_col}`")
    cut = F.when(words < F.col("size"), first_words(text, words)).otherwise(text)
    return copies.select(*[cut.alias(c) if c == text_col else F.col(f"doc.`{c}`").alias(c)
                           for c in docs.columns])
