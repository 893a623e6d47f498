"""Corpus jobs: one function of ``(spark, data_dir)`` per result."""

from __future__ import annotations

import os
from hashlib import sha256
from pathlib import Path
from uuid import uuid4

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.clusters import cluster_vectors
from encore.llm.exact_sums import complete, fixed_point
from encore.llm.exact_texts import exact_duplicate_texts
from encore.llm.languages import identify_languages, learn_languages
from encore.llm.licences import scan_licences
from encore.llm.mixing import mix_sources
from encore.llm.near_texts import near_duplicate_texts
from encore.llm.near_vectors import near_duplicate_vectors
from encore.llm.packing import pack_documents
from encore.llm.text_classifier import classify_texts, learn_classifier
from encore.llm.warc import read_warc, write_warc
from encore.llm.whitening import fit_whitening, whiten_vectors, whitening_error
from encore.session import ensure_checkpoint_dir

SOURCE_WEIGHTS = (3, 1, 2)
CORPUS_SHARE = 1.5


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their five-word
    shingles, as ``doc_id, n_shingles, component_id, kept``."""
    return near_duplicate_texts(_table(spark, data_dir, "documents"))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with equal text up to white space, as ``doc_id,
    keep_id, group_size, kept, text_sha256``."""
    return exact_duplicate_texts(_table(spark, data_dir, "documents"))


def mixed_document_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of 1.5 times the corpus, its sources weighted 3, 1, 2
    in turn, takes of each document, as ``doc_id, size, source_size, target,
    taken``."""
    mixed = mix_sources(_table(spark, data_dir, "documents"), SOURCE_WEIGHTS, CORPUS_SHARE,
                        keep=["doc_id"])
    return mixed.select("doc.doc_id", "size", "source_size", "target", "taken")


def is_held_out(doc_id: Column) -> Column:
    """A quarter of the documents, by the CRC-32 of the id's digits."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of those not
    held out, as ``doc_id, held_out, lang_pred, score`` and the spans."""
    docs = _table(spark, data_dir, "documents")
    model = learn_languages(docs.where(~is_held_out(F.col("doc_id"))))
    return identify_languages(docs, model).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "spans")


def tokenizer_definition(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """The JSON text of a tokenizer file in ``folder`` (default: TOKENIZER_DIR)."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_text(encoding="utf-8")


def packed_document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens: one row per piece,
    as ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``."""
    pieces = pack_documents(_table(spark, data_dir, "documents"), tokenizer_definition())
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of at least 0.93, as
    ``vec_id, n_links, component_id, kept``."""
    return near_duplicate_vectors(_table(spark, data_dir, "embeddings"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named or quoted in each document, as ``doc_id, licence, dice``
    and the matching passages."""
    return scan_licences(_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write all pages to WARC archives in ``output_dir`` (default: a new folder
    below the checkpoint folder) and list the records read back, as ``page_id,
    payload_bytes, payload_digest, record_type, refers_to``."""
    folder = output_dir or f"{ensure_checkpoint_dir(spark).rstrip('/')}/archives/{uuid4().hex}"
    write_warc(_table(spark, data_dir, "pages"), folder)
    return read_warc(spark, folder).select(
        F.col("id").cast("long").alias("page_id"), "payload_bytes", "payload_digest",
        "record_type", F.col("refers_to").cast("long").alias("refers_to"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings, in steps of 1/64, on their 32 leading components: one row
    per vector and component, as ``vec_id, component, n, deviation, whitened,
    explained, identity_error``.

    ``deviation`` is the squared distance of the vector to the mean, times the
    square of ``n``, and exact.
    """
    table = _table(spark, data_dir, "embeddings").where(complete(F.col("embedding")))
    vectors = table.select("vec_id", fixed_point(F.col("embedding"), 64, 1_000_000).alias("vector"))
    model = fit_whitening(vectors)
    white = whiten_vectors(vectors, model)
    n, sums = (model.n, model.sums) if model else (0, ())
    error = whitening_error(vectors, model) if model else 0.0
    shares = [float(v / model.trace) for v in model.variances] if model else []
    total = F.array(*[F.lit(s).cast("long") for s in sums]).cast("array<long>")
    off = F.zip_with("doc.vector", total, lambda x, s: n * x - s)
    return white.select(
        F.col("doc.vec_id").alias("vec_id"),
        F.aggregate(off, F.lit(0).cast("long"), lambda sum_, x: sum_ + x * x).alias("deviation"),
        F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
        "whitened", F.get(F.array(*[F.lit(s) for s in shares]).cast("array<double>"),
                          F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"))


def clustered_embeddings(spark: SparkSession, data_dir: str, k: int = 16,
                         rounds: int = 3) -> DataFrame:
    """All embeddings of 64 numbers, in steps of 1/64, around ``k`` centroids: one
    row per vector, as ``vec_id, cluster, distance, cluster_inertia, inertia,
    centroid_sha256``.  The first centroids are vectors drawn by a hash of their id."""
    table = _table(spark, data_dir, "embeddings").where(
        complete(F.col("embedding")) & (F.size("embedding") == 64))
    vectors = table.select("vec_id", fixed_point(F.col("embedding"), 64).alias("vector"))
    drawn = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    start = np.array([r.vector for r in vectors.orderBy(drawn, "vector").limit(k).collect()],
                     dtype=np.int64).reshape(-1, 64)
    placed, centroids = cluster_vectors(vectors, start, rounds)
    own = dict(placed.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    per_cluster = spark.createDataFrame(
        [(i, own[i], sum(own.values()), digests[i]) for i in own],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return placed.join(F.broadcast(per_cluster), "cluster").select(
        F.col("doc.vec_id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia",
        "centroid_sha256")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic, learned from the labels of those not
    held out, as ``doc_id, held_out, score, predicted``."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = _table(spark, data_dir, "labels").select("doc_id", "toxic")
    model = learn_classifier(docs.where(~held_out), labels, "toxic")
    return classify_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score",
        F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))
