"""Prepares a training corpus: from raw documents to packed token sequences.

Each stage is a function of ``(spark, docs, data_dir)``.  Its result is written
and read again as the next stage's ``docs``; all stages but the last return the
columns of the documents.  The intermediate tables of a stage are removed when
the next one begins, because its result has been written by then.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from encore.llm.exact_texts import drop_exact_copies
from encore.llm.languages import keep_known_languages, learn_languages
from encore.llm.mixing import mixed_documents
from encore.llm.near_texts import drop_near_copies
from encore.llm.packing import pack_documents
from encore.llm.queries import CORPUS_SHARE, SOURCE_WEIGHTS, tokenizer_definition
from encore.session import IntermediateTables, materialize, table_scope

# Documents that share this much of their shingles add little to a training corpus.
NEAR_COPY_PERCENT = 80

_finished: list[IntermediateTables] = []


def _stage(function: Callable) -> Callable:
    """Release the last stage's tables, then collect those of this one."""
    @wraps(function)
    def run_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        while _finished:
            _finished.pop().release(spark)
        with table_scope() as tables:
            result = function(spark, docs, data_dir)
        _finished.append(tables)
        return result

    return run_stage


@_stage
def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without letters and those that fit no learned language."""
    return keep_known_languages(docs, learn_languages(docs))


@_stage
def remove_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of the documents that are equal up to white space."""
    return drop_exact_copies(docs)


@_stage
def remove_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_copies(docs, percent=NEAR_COPY_PERCENT)


@_stage
def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and cut documents until the sources have their target sizes."""
    return mixed_documents(docs, SOURCE_WEIGHTS, CORPUS_SHARE)


@_stage
def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the mix and pack it into training sequences."""
    return pack_documents(docs, tokenizer_definition())


STAGES = [
    ("language", identify_language),
    ("exact_copies", remove_exact_copies),
    ("near_copies", remove_near_copies),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    last = None
    for _, stage in STAGES:
        with table_scope() as written:
            docs = materialize(stage(spark, docs, data_dir))
        if last:
            last.release(spark)
        last = written
    while _finished:
        _finished.pop().release(spark)
    return docs
