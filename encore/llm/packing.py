"""Mixture-controlled packing of documents into training sequences.

Every source is a queue of documents, which it sends in short runs.  The packed
stream is divided into windows of a few sequences, and in each window a source may
send as many tokens as its weight entitles it to: a deficit round-robin, in which
what a source sent beyond or short of its credit counts against the next window.
When a source has sent everything, the others share its place by their weights.

A source's credit grows evenly, so its deficit at any point follows from the
tokens queued ahead of a document, and so does the window in which the
document's turn comes.  Running sums over all partitions therefore carry the
deficits across windows and partitions alike, and no task sees a whole queue.
A second running sum over the windows in order gives every token its place in
the stream, which is cut into sequences without gaps; only the last sequence
is padded.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.rows import ROW, numbered
from encore.llm.tokens import load_tokenizer
from encore.llm.words import text_slices
from encore.operators.positions import running_positions

SEQUENCE_TOKENS = 2048
WINDOW_SEQUENCES = 2
RUN_TOKENS = 512
END_OF_DOCUMENT = 1
SEED = 40_009
_LAST = (1 << 63) - 1


def _tokenize(definition, end_id, batches):
    tokenizer = load_tokenizer(definition)
    for batch in batches:
        for part in text_slices(batch, "text", 2 << 20):
            ids, counts = tokenizer.encode(part.column(2))
            last = np.cumsum(counts + 1) - 1
            with_end = np.full(len(ids) + len(counts), end_id, dtype=tokenizer.id_type)
            own = np.ones(len(with_end), dtype=bool)
            own[last] = False
            with_end[own] = ids
            offsets = np.concatenate([[0], last + 1]) * with_end.itemsize
            tokens = pa.Array.from_buffers(
                pa.binary(), part.num_rows,
                [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(with_end)])
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array(counts + 1),
                 pa.array(np.full(part.num_rows, with_end.itemsize, dtype=np.int8)), tokens],
                names=["id", "source", "n_tokens", "width", "tokens"])


def _cut(batches):
    """Pieces of each document with their ids.  A document's pieces cover it in
    order, so the ids of all pieces lie in the buffer one after another."""
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            width = part.column(2)[0].as_py()
            raw = b"".join(part.column(3).to_pylist())
            ids = np.frombuffer(raw, dtype=f"<u{width}").astype("<u4")
            pieces = part.column(4)
            parent = pa.compute.list_parent_indices(pieces).to_numpy()
            start, length, sequence, offset = (c.to_numpy() for c in pieces.flatten().flatten())
            # Runs that stand side by side in a sequence are one piece.
            follows = ((parent[1:] == parent[:-1]) & (sequence[1:] == sequence[:-1])
                       & (offset[1:] == offset[:-1] + length[:-1]))
            first = np.concatenate([[0], np.flatnonzero(~follows) + 1])
            length = np.add.reduceat(length, first)
            parent, start, sequence, offset = (pa.array(c[first]) for c in (parent, start, sequence, offset))
            ends = np.concatenate([[0], np.cumsum(length)]) * 4
            tokens = pa.Array.from_buffers(
                pa.binary(), len(length), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(parent), start, pa.array(length), tokens,
                 part.column(1).take(parent), sequence, offset, part.column(5).take(parent)],
                names=["id", "start", "length", "tokens", "doc_tokens", "sequence_id", "offset",
                       "source"])


def _credits(tokenized: DataFrame, window: int, weights: dict | None) -> DataFrame:
    """Tokens that each source (``name``) may send per window."""
    sizes = tokenized.groupBy(F.col("source").alias("name")).agg(F.sum("n_tokens").alias("size"))
    if weights is None:
        total = sizes.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
        return sizes.select("name", (F.col("size") / F.lit(float(max(total, 1))) * window).alias("credit"))
    wanted = {name: weight for name, weight in weights.items() if weight > 0}
    total = sum(wanted.values())
    given = tokenized.sparkSession.createDataFrame(
        [(name, weight / total * window) for name, weight in wanted.items()],
        "given string, credit double")
    return sizes.join(F.broadcast(given), F.col("name").eqNullSafe(F.col("given")), "left").select(
        "name", "credit")


def _stream_places(tokenized: DataFrame, sequence: int, window: int,
                   weights: dict | None) -> DataFrame:
    """Short runs of each document, with ``place``, the number of tokens ahead of
    them in the packed stream."""
    run = min(RUN_TOKENS, sequence)
    runs = (tokenized.select(ROW, "source", "n_tokens", F.xxhash64(F.lit(SEED), ROW).alias("order"),
                             F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_tokens") - 1,
                                                  F.lit(run).cast("long"))).alias("start"))
            .withColumn("length", F.least(F.lit(run), F.col("n_tokens") - F.col("start"))))
    queued = running_positions(runs, ["source"], ["order", ROW, "start"], weight="length",
                               before="ahead")
    turns = (queued.join(_credits(tokenized, window, weights), F.col("source").eqNullSafe(F.col("name")))
             # Sources without a weight come after all others.
             .withColumn("window", F.coalesce(F.floor(F.col("ahead") / F.col("credit")), F.lit(_LAST)))
             # Another source begins each window.
             .withColumn("turn", F.xxhash64("window", "source"))
             .select(ROW, "start", "length", "window", "turn", "ahead"))
    return running_positions(turns, [], ["window", "turn", "ahead", ROW], weight="length",
                             before="place")


def pack_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id",
                   text_col: str = "text", source_col: str = "source",
                   sequence_tokens: int = SEQUENCE_TOKENS,
                   window_sequences: int = WINDOW_SEQUENCES,
                   end_id: int = END_OF_DOCUMENT,
                   weights: dict[str | None, float] | None = None) -> DataFrame:
    """Pack the token ids of all documents into sequences.

    ``tokenizer`` is a tokenizer definition (the JSON text of its file).  A
    document is its ids without special tokens, then ``end_id``.  Returns one
    row per piece of a document: the id, ``start`` and ``length`` (in the
    document's ids), ``tokens`` (the ids as little-endian unsigned 32-bit
    numbers), ``doc_tokens``, ``sequence_id``, ``offset`` (in the sequence) and
    ``source``.

    ``weights`` are the target proportions of the sources by name; by default
    each source has its share of the corpus, so that all of them last to the end.
    Sources without a positive weight are packed after all others.

    Every id lies in exactly one piece; the pieces of a sequence leave no gap,
    and all sequences but the last are full.  A NULL or empty text is ``end_id``
    alone, a NULL source is a queue of its own, and rows that repeat an id
    are packed each by itself.  An empty table gives an empty result.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    tokenized = numbered(
        docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
                    F.col(text_col).alias("text"))
        .mapInArrow(partial(_tokenize, tokenizer, end_id),
                    f"id {id_type}, source string, n_tokens long, width byte, tokens binary"))
    placed = _stream_places(tokenized, sequence_tokens, sequence_tokens * window_sequences, weights)

    # A run is no longer than a sequence, so it crosses one boundary at most.
    room = sequence_tokens - F.col("place") % sequence_tokens
    head = F.least("length", room)

    def piece(start, length, place):
        return F.struct(start.alias("start"), length.cast("long").alias("length"),
                        F.floor(place / sequence_tokens).alias("sequence_id"),
                        (place % sequence_tokens).alias("offset"))

    whole = F.array(piece(F.col("start"), head, F.col("place")))
    both = F.concat(whole, F.array(piece(F.col("start") + head, F.col("length") - head,
                                         F.col("place") + head)))
    pieces = (placed.groupBy(ROW)
              .agg(F.sort_array(F.flatten(F.collect_list(
                  F.when(F.col("length") > room, both).otherwise(whole)))).alias("pieces")))
    return (tokenized.join(pieces, ROW)
            .select("id", "n_tokens", "width", "tokens", "pieces", "source")
            .mapInArrow(_cut, f"id {id_type}, start long, length long, tokens binary, "
                        "doc_tokens long, sequence_id long, offset long, source string")
            .withColumnRenamed("id", id_col))


def source_shares(pieces: DataFrame, window_sequences: int = WINDOW_SEQUENCES) -> DataFrame:
    """How well the packed sequences keep to their proportions: one row per window
    and source, as ``window, source, n_tokens, share`` (of the window's tokens)."""
    window = F.floor(F.col("sequence_id") / window_sequences)
    sent = pieces.groupBy(window.alias("window"), "source").agg(F.sum("length").alias("n_tokens"))
    return sent.withColumn(
        "share", F.col("n_tokens") / F.sum("n_tokens").over(Window.partitionBy("window")))
