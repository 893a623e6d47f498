"""Language identification of whole texts and of the spans inside them.

A language is a table of log-probabilities of letter trigrams, counted over
all labelled texts.  Each word (run of letters) is scored under every
language that is written in the word's script, and a Viterbi pass over the
words, with a penalty for each change of language, labels the spans.

For most texts the pass needs no loop: if no stretch of words prefers another
language to the text's best one by more than half the penalty, the best path
never leaves that language: two stretches that share one change of language
cannot make up for it either.  Only texts that fail this test are walked word
by word.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.words import text_slices

BUCKETS = 1 << 16
SWITCH_PENALTY = 20.0
# A language is a candidate for a script that holds this share of its letters.
SCRIPT_SHARE = 0.001
UNKNOWN = "und"
# Letters that must be in learned languages for a document to be kept.
KNOWN_SHARE = 0.5

# Unicode blocks of each script: first and last code point.
SCRIPTS = {
    "latin": [(0x0041, 0x024F), (0x1E00, 0x1EFF)],
    "greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x0400, 0x052F)],
    "armenian": [(0x0530, 0x058F)],
    "hebrew": [(0x0590, 0x05FF)],
    "arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "devanagari": [(0x0900, 0x097F)],
    "bengali": [(0x0980, 0x09FF)],
    "tamil": [(0x0B80, 0x0BFF)],
    "thai": [(0x0E00, 0x0E7F)],
    "georgian": [(0x10A0, 0x10FF)],
    "hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "kana": [(0x3040, 0x30FF)],
    "han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0x20000, 0x3FFFF)],
}
N_SCRIPTS = len(SCRIPTS) + 1


@dataclass(frozen=True)
class LanguageModel:
    """Learned languages: ``scores`` is (buckets, languages) log-probabilities,
    ``written`` is (scripts, languages) true where a language uses a script."""

    names: tuple[str, ...]
    scores: np.ndarray
    written: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per code point: its lower-case form if it can be part of a word (else 0),
    whether it is a letter by itself and not a mark, and its script.  The last
    entry stands for all code points beyond, none of which is a letter."""
    lower = np.zeros(0x40000, dtype=np.uint32)
    alone = np.zeros(len(lower), dtype=bool)
    for code in range(len(lower)):
        kind = unicodedata.category(chr(code))[0]
        if kind in "LM":
            lower[code] = ord(chr(code).lower()[0])
            alone[code] = kind == "L"
    script = np.zeros(len(lower), dtype=np.uint8)
    for number, blocks in enumerate(SCRIPTS.values(), 1):
        for first, last in blocks:
            script[first:last + 1] = number
    return lower, alone, script


def _scan(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All letters of the texts: position, trigram bucket and script, then
    whether each begins a word, and where each text begins.  Marks without any
    letter, as in some emoji, are no word."""
    lower, alone, script = _letters()
    joined = "".join(t + " " for t in texts)
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    codes = np.minimum(codes, len(lower) - 1)
    low = np.concatenate([[0], lower[codes], [0]]).astype(np.uint32)
    at = np.flatnonzero(low[1:-1])
    is_letter = alone[codes[at]]
    if not is_letter.all():
        word = np.flatnonzero(low[at] == 0)
        at = at[np.repeat(np.logical_or.reduceat(is_letter, word), np.diff(np.append(word, len(at))))]
    before, own, after = low[at], low[at + 1], low[at + 2]
    mixed = before * np.uint32(2654435761) ^ own * np.uint32(2246822519) ^ after * np.uint32(3266489917)
    mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(668265263)
    text_start = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
    return at, mixed >> np.uint32(16), script[codes[at]], before == 0, text_start


def _count_letters(batches):
    """Trigram and script counts per language of one partition."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for part in text_slices(batch, "text", 4 << 20):
            langs = np.array(part.column(1).to_pylist(), dtype=object)
            texts = part.column(0).to_pylist()
            for lang in set(langs):
                _, buckets, scripts, _, _ = _scan([t for t, x in zip(texts, langs) if x == lang])
                own = totals.setdefault(lang, np.zeros(BUCKETS + N_SCRIPTS, dtype=np.int64))
                own[:BUCKETS] += np.bincount(buckets, minlength=BUCKETS)
                own[BUCKETS:] += np.bincount(scripts, minlength=N_SCRIPTS)
    for lang, counts in totals.items():
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({
            "lang": pa.array([lang] * len(used), pa.string()),
            "bucket": pa.array(used.astype(np.int32)), "n": pa.array(counts[used])})


def learn_languages(labelled: DataFrame, lang_col: str = "lang",
                    text_col: str = "text") -> LanguageModel:
    """Count all labelled texts; rows without text or language teach nothing.

    The counts that reach the driver have at most ``BUCKETS`` rows per language.
    """
    texts = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    counts = (texts.where("text is not null and lang is not null")
              .mapInArrow(_count_letters, "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    names = tuple(sorted(counts["lang"].unique()))
    table = np.zeros((BUCKETS + N_SCRIPTS, len(names)))
    table[counts["bucket"], np.searchsorted(names, counts["lang"].to_numpy(dtype=str))
          if names else []] = counts["n"]
    trigrams, scripts = table[:BUCKETS], table[BUCKETS:]
    smoothed = trigrams + 0.5
    return LanguageModel(names, np.log(smoothed / smoothed.sum(axis=0)).astype(np.float32),
                         scripts >= np.maximum(SCRIPT_SHARE * scripts.sum(axis=0), 1))


def best_path(scores: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The language of each word that maximises the summed (words, languages)
    scores less ``penalty`` per change."""
    best = int(scores.sum(axis=0).argmax())
    gains = np.cumsum(scores - scores[:, best:best + 1], axis=0, dtype=np.float64)
    lowest = np.minimum.accumulate(np.vstack([np.zeros((1, gains.shape[1])), gains[:-1]]), axis=0)
    if (gains - lowest).max() <= penalty / 2:
        return np.full(len(scores), best)
    came_from = np.empty(scores.shape, dtype=np.int32)
    stay = np.arange(scores.shape[1])
    value = np.zeros(scores.shape[1])
    for i, own in enumerate(scores):
        top = int(value.argmax())
        changed = value[top] - penalty
        came_from[i] = np.where(value >= changed, stay, top)
        value = np.maximum(value, changed) + own
    path = np.empty(len(scores), dtype=np.int64)
    at = int(value.argmax())
    for i in range(len(scores) - 1, -1, -1):
        path[i] = at
        at = came_from[i, at]
    return path


def _label_words(texts: list[str | None], model: LanguageModel, reject: bool = False):
    """Per text None if it has no letter, else its start, the language of each word
    as a column of ``model.scores``, and the letters, start and end of each word.

    With ``reject``, one more column stands for no language: there, every trigram
    is equally likely.  It takes words that fit no learned language.
    """
    at, buckets, scripts, begins, text_start = _scan([t or "" for t in texts])
    if not len(at) or not model.names:
        return [None] * len(texts)
    word = np.flatnonzero(begins)
    scores = np.add.reduceat(model.scores[buckets], word, axis=0)
    written = model.written[scripts[word]]
    # Far below any real score: another language's script rules a word out.
    scores = np.where(written, scores, scores.min() - 1000.0)
    sizes = np.diff(np.append(word, len(at)))
    if reject:
        scores = np.column_stack([scores, -sizes * np.log(BUCKETS)])
    else:
        scores[~written.any(axis=1)] = 0.0
    starts = at[word]
    ends = at[np.append(word[1:], len(at)) - 1] + 1
    first = np.searchsorted(starts, text_start)
    return [(text_start[i], best_path(scores[own]), sizes[own], starts[own], ends[own])
            if own.start < own.stop else None
            for i, own in enumerate(map(slice, first[:-1], first[1:]))]


def label_texts(texts: list[str | None], model: LanguageModel) -> list[tuple[str, float, list]]:
    """Per text: its language, the share of its letters in spans of that
    language, and the spans as ``(start, end, lang)`` in code points."""
    out = []
    for found in _label_words(texts, model):
        if found is None:
            out.append((UNKNOWN, 0.0, []))
            continue
        text_start, path, sizes, starts, ends = found
        letters = np.bincount(path, weights=sizes, minlength=len(model.names))
        top = int(letters.argmax())
        edge = np.flatnonzero(np.diff(path)) + 1
        firsts, lasts = np.concatenate([[0], edge]), np.concatenate([edge - 1, [len(path) - 1]])
        spans = [{"start": int(s), "end": int(e), "lang": model.names[path[k]]}
                 for s, e, k in zip(starts[firsts] - text_start, ends[lasts] - text_start, firsts)]
        out.append((model.names[top], float(letters[top] / letters.sum()), spans))
    return out


_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())]))


def _label(model, batches):
    for batch in batches:
        for part in text_slices(batch, "text", 2 << 20):
            found = label_texts(part.column(1).to_pylist(), model)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([x[0] for x in found], pa.string()),
                 pa.array([x[1] for x in found], pa.float64()),
                 pa.array([x[2] for x in found], _SPANS)],
                names=["id", "lang_pred", "score", "spans"])


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``lang_pred``, ``score`` (0 to 1, the
    share of its letters in that language) and the labelled ``spans``.

    A text that is NULL, empty or has no letter is ``und`` with score 0, as is
    every text when nothing was learned.  Ids may repeat or be NULL; other
    columns are ignored; an empty table gives an empty result.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    labelled = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        partial(_label, model), f"id {id_type}, lang_pred string, score double, "
        "spans array<struct<start:int,end:int,lang:string>>")
    return labelled.withColumnRenamed("id", id_col)


def known_shares(texts: list[str | None], model: LanguageModel) -> np.ndarray:
    """The share of each text's letters in spans of any learned language; 0 for a
    text without letters."""
    return np.array([0.0 if found is None else
                     found[2][found[1] < len(model.names)].sum() / found[2].sum()
                     for found in _label_words(texts, model, reject=True)])


def _keep_known(model, text_col, least, batches):
    for batch in batches:
        for part in text_slices(batch, text_col, 2 << 20):
            texts = part.column(part.schema.get_field_index(text_col)).to_pylist()
            if model.names:
                kept = known_shares(texts, model) >= least
            else:
                at, _, _, _, text_start = _scan([t or "" for t in texts])
                kept = np.diff(np.searchsorted(at, text_start)) > 0
            yield part.filter(pa.array(kept))


def keep_known_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                         least: float = KNOWN_SHARE) -> DataFrame:
    """The documents, all columns unchanged, with at least this share of their
    letters in spans of learned languages, however many these are.

    Random letters and languages that were not learned go, as do texts that are NULL
    or have no letter.  When nothing was learned, every text with a letter stays.
    """
    return docs.mapInArrow(partial(_keep_known, model, text_col, least), docs.schema)
