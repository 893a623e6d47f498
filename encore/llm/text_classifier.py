"""A linear text classifier over character n-grams, scaled by how much each
n-gram tells the two classes apart.

The n-grams of labelled texts are counted per class.  The naive Bayes log-count
ratio of an n-gram says how much likelier it is in texts of class 1, and
multiplies its frequency before a logistic regression is fitted.

Learning costs the same at any size of the corpus: it uses a bounded number of
labelled texts, drawn by a hash from all of them, and only their ids are
broadcast.  Scoring is one pass over all texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.exact_sums import summed_arrays
from encore.llm.words import text_slices
from encore.session import materialize

GRAM = 5
BITS = 18
# Labelled texts whose n-grams are counted, those of them that the regression is
# fitted to, and the n-grams that take part in it.
COUNTED_TEXTS = 32_768
FITTED_TEXTS = 8_192
FEATURES = 1_024
RIDGE = 0.1
# Frequencies are per 100 characters; in a shorter text than this they would be
# those of a few n-grams.
LEAST_CHARACTERS = 20
_BLOCK = 1 << 21


@dataclass(frozen=True)
class TextClassifier:
    """``weights`` per n-gram bucket, for frequencies per 100 characters."""

    weights: np.ndarray
    bias: float


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Per code point its lower-case letter; anything else counts as a blank."""
    letters = np.full(0x110000, ord(" "), dtype=np.uint32)
    for code in range(0x20000):
        if chr(code).isalpha():
            letters[code] = ord(chr(code).lower()[0])
    letters[0x20000:0x40000] = np.arange(0x20000, 0x40000)
    return letters


def _grams(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bucket of every n-gram and the number of its text, in blocks.

    A text begins with a blank and is followed by ``GRAM - 1`` of them.  What
    begins in the latter belongs to no text and is given the number after the last.
    """
    pad = GRAM - 1
    joined = "".join(f" {t}{' ' * pad}" for t in texts)
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    edges = np.cumsum([0, *[n for t in texts for n in (len(t) + 1, pad)]])
    owners = np.column_stack([np.arange(len(texts)), np.full(len(texts), len(texts))]).ravel()
    for at in range(0, len(codes) - pad, _BLOCK):
        letters = _letters()[codes[at:at + _BLOCK + pad]]
        n = len(letters) - pad
        mixed = np.zeros(n, dtype=np.uint32)
        for k in range(GRAM):
            mixed = (mixed ^ letters[k:k + n]) * np.uint32(0x9E3779B1)
            mixed ^= mixed >> np.uint32(15)
        yield ((mixed * np.uint32(0x85EBCA6B)) >> np.uint32(32 - BITS),
               np.repeat(owners, np.diff(np.clip(edges, at, at + n))))


def _per_100_characters(texts: list[str]) -> np.ndarray:
    return 100 / np.maximum([len(t) for t in texts], LEAST_CHARACTERS)


def _texts(batches) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    for batch in batches:
        for part in text_slices(batch, "text", 4 << 20):
            yield part, [t or "" for t in part.column(0).to_pylist()]


def _count_grams(batches) -> dict:
    counts = {0: np.zeros(1 << BITS, dtype=np.int64), 1: np.zeros(1 << BITS, dtype=np.int64)}
    for part, texts in _texts(batches):
        labels = np.append(part.column(1).to_numpy(), -1)
        for buckets, owner in _grams(texts):
            for label, total in counts.items():
                total += np.bincount(buckets[labels[owner] == label], minlength=1 << BITS)
    return counts if counts[0].any() or counts[1].any() else {}


def _extract(places, batches):
    """Place in the sample, label and the frequencies of the chosen n-grams."""
    for part, texts in _texts(batches):
        counts = np.zeros((len(texts) + 1, FEATURES), dtype=np.float32)
        for buckets, owner in _grams(texts):
            found = places[buckets] < FEATURES
            np.add.at(counts, (owner[found], places[buckets[found]]), 1)
        counts = counts[:-1] * _per_100_characters(texts)[:, None].astype(np.float32)
        used = [np.flatnonzero(row) for row in counts]
        yield pa.RecordBatch.from_pydict({
            "place": part.column(2), "label": part.column(1),
            "at": pa.array([u.astype(np.int32) for u in used], pa.list_(pa.int32())),
            "value": pa.array([row[u] for row, u in zip(counts, used)], pa.list_(pa.float32()))})


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = RIDGE) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression, by damped Newton steps."""
    def loss(w):
        z = x @ w
        return np.logaddexp(0, np.where(y > 0, -z, z)).sum() + ridge / 2 * w @ w

    weights = np.zeros(x.shape[1])
    current = loss(weights)
    for _ in range(50):
        likely = 1 / (1 + np.exp(-np.clip(x @ weights, -500, 500)))
        slope = x.T @ (likely - y) + ridge * weights
        curve = ridge * np.eye(len(weights))
        for at in range(0, len(x), 1024):
            part = x[at:at + 1024]
            curve += (part * (likely * (1 - likely))[at:at + 1024, None]).T @ part
        step = np.linalg.solve(curve, slope)
        size = 1.0
        while loss(weights - size * step) > current and size > 1e-6:
            size /= 2
        weights = weights - size * step
        previous, current = current, loss(weights)
        if previous - current <= 1e-7 * max(1.0, current):
            break
    return weights


def labelled_texts(docs: DataFrame, labels: DataFrame, label_col: str, most: int = COUNTED_TEXTS,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(place, label, text)``: at most ``most`` different texts labelled 0 or 1,
    those with the smallest hashes, which are their ``place``."""
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.withColumn("hash", F.xxhash64("text"))
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("long").alias("label"))
    chosen = (texts.select("id", "hash").join(known.where("label in (0, 1)"), "id")
              .groupBy("hash", "label").agg(F.min("id").alias("id"))
              .orderBy("hash", "label").limit(most))
    # A broadcast of ``most`` rows, so no text is shuffled to find its label.
    return (texts.join(F.broadcast(chosen), ["id", "hash"])
            .select(F.col("hash").alias("place"), "label", "text").dropDuplicates(["place", "label"]))


def learn_classifier(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id",
                     text_col: str = "text") -> TextClassifier:
    """Learn from the texts of ``docs`` that ``labels`` marks 0 or 1 by their id.

    Other labels teach nothing, and copies with one label count as one text.  The
    log-count ratios come from ``COUNTED_TEXTS`` texts at most, and the regression
    from ``FITTED_TEXTS`` of them and the ``FEATURES`` most telling n-grams.  Texts
    are drawn by their hash, so reruns agree.  With no labelled text at all every
    score is 0.
    """
    texts = materialize(labelled_texts(docs, labels, label_col, id_col=id_col, text_col=text_col))
    counts = summed_arrays(texts.select("text", "label"), _count_grams, "long")
    if not counts:
        return TextClassifier(np.zeros(1 << BITS), -np.inf)
    clean, marked = (counts[label] + 1.0 for label in (0, 1))
    ratio = np.log((marked / marked.sum()) / (clean / clean.sum()))
    chosen = np.argsort(-np.abs(ratio) * np.sqrt(marked), kind="stable")[:FEATURES]
    places = np.full(1 << BITS, FEATURES, dtype=np.int32)
    places[chosen] = np.arange(FEATURES)
    last = (texts.select("place").orderBy("place").limit(FITTED_TEXTS)
            .agg(F.max("place")).first()[0])
    sample = (texts.where(F.col("place") <= last).select("text", "label", "place")
              .mapInArrow(partial(_extract, places),
                          "place long, label long, at array<int>, value array<float>")
              .toPandas().sort_values(["place", "label"]))
    x = np.zeros((len(sample), FEATURES + 1))
    for row, at, value in zip(x, sample["at"], sample["value"]):
        row[at] = value * ratio[chosen[at]]
    x[:, FEATURES] = 1
    fitted = fit_logistic(x, sample["label"].to_numpy())
    weights = np.zeros(1 << BITS)
    weights[chosen] = fitted[:FEATURES] * ratio[chosen]
    return TextClassifier(weights, float(fitted[FEATURES]))


def score_texts(texts: list[str], model: TextClassifier) -> np.ndarray:
    """Likelihood of class 1 for each text."""
    total = np.zeros(len(texts) + 1)
    for buckets, owner in _grams(texts):
        total += np.bincount(owner, model.weights[buckets], minlength=len(total))
    raw = total[:-1] * _per_100_characters(texts) + model.bias
    return (1 + np.tanh(raw / 2)) / 2


def _score(model, batches):
    for part, texts in _texts(batches):
        yield pa.RecordBatch.from_arrays([part.column(1), pa.array(score_texts(texts, model))],
                                         names=["id", "score"])


def classify_texts(docs: DataFrame, model: TextClassifier, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``score``, from 0 to 1.

    A NULL text counts as empty; an empty text gets the score of one without any
    telling n-gram.  Ids may repeat or be NULL; an empty table gives an empty result.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(text_col).alias("text"), F.col(id_col).alias("id"))
            .mapInArrow(partial(_score, model), f"id {id_type}, score double")
            .withColumnRenamed("id", id_col))
