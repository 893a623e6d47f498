"""Text operators on small made-up tables with odd rows, against plain Python."""

import json
import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from encore.llm.exact_texts import drop_exact_copies, exact_duplicate_texts
from encore.llm.languages import best_path, identify_languages, keep_known_languages, learn_languages
from encore.llm.licences import (
    ALL_RIGHTS_RESERVED, TEMPLATES, scan_licences, scan_texts)
from encore.llm.mixing import mix_sources, mixed_documents
from encore.llm.near_texts import band_count, drop_near_copies, near_duplicate_texts
from encore.llm.packing import pack_documents, source_shares
from encore.llm.tokens import load_tokenizer

# Made-up documents: copies, white space, long and empty texts, missing values.
BASE = " ".join(f"word{i}" for i in range(200))
NEAR = BASE.replace("word100 ", "other ")
ROWS = [
    (5, BASE, "a"), (3, BASE.replace(" ", " \n\t"), "a"), (7, BASE.upper(), "b"), (2, NEAR, None),
    (9, None, "a"), (8, "", None), (11, "  \n", "b"), (12, "one two", "b"), (12, "one two", "b"),
    (None, "only text", "a"), (20, "z" * 300_000, "b"), (21, "z" * 299_999 + "y", "b"),
    (22, "z" * 300_000, "c"),
]
SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).withColumn("kept", F.lit("as it was")).repartition(3)


def test_exact_copies(spark, docs):
    got = exact_duplicate_texts(docs).collect()
    assert len(got) == len(ROWS)
    by_id = {r.doc_id: r for r in got}
    assert (by_id[5].keep_id, by_id[5].group_size, by_id[5].kept) == (3, 2, False)
    assert by_id[7].keep_id == 7 and by_id[11].group_size == 1
    assert by_id[9].keep_id == by_id[8].keep_id == 8
    assert by_id[22].keep_id == 20 and by_id[21].keep_id == 21
    assert sum(r.kept for r in got if r.doc_id == 12) == 1
    left = drop_exact_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in left.collect()) == [0, 2, 3, 7, 8, 11, 12, 20, 21]
    assert exact_duplicate_texts(docs.limit(0)).count() == 0


def test_near_copies(spark, docs):
    got = near_duplicate_texts(docs).collect()
    by_id = {r.doc_id: r for r in got}
    assert {by_id[i].component_id for i in (2, 3, 5, 7)} == {2}
    assert by_id[5].n_shingles == 196 and by_id[9].n_shingles == 0 and by_id[12].n_shingles == 1
    assert by_id[9].component_id == 9 and by_id[8].component_id == 8
    assert sum(r.kept for r in got if r.doc_id == 12) == 1
    left = drop_near_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in left.collect()) == [0, 2, 8, 9, 11, 12, 20, 21]
    assert near_duplicate_texts(docs.limit(0)).count() == 0


def test_near_copies_match_brute_force(spark):
    rng = np.random.default_rng(3)
    texts = []
    for _ in range(12):
        words = [f"w{i}" for i in rng.integers(0, 9999, 120)]
        for edits in range(6):
            own = list(words)
            for at in rng.integers(0, 120, edits):
                own[at] = "changed"
            texts.append(" ".join(own))
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in (t.split() for t in texts)]
    component = list(range(len(texts)))
    for _ in texts:
        component = [min(component[j] for j, b in enumerate(sets)
                         if 100 * len(a & b) >= 85 * len(a | b)) for a in sets]
    got = near_duplicate_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in got.collect()} == dict(enumerate(component))


def test_corpus_loses_copies_with_several_edits(spark):
    # Made-up text; four changed words leave 176 of 216 shingles (81%), six leave 166 of 226 (73%).
    words = [f"word{i}" for i in range(200)]
    rows = [(1, " ".join(words))]
    for doc_id, edits in ((2, 4), (3, 6)):
        rows.append((doc_id, " ".join(f"new{doc_id}" if i % 20 == 10 and i < 20 * edits else w
                                      for i, w in enumerate(words))))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.remove_near_copies(spark, docs, "")
    assert sorted(r.doc_id for r in left.collect()) == [1, 3]
    assert {r.doc_id for r in drop_near_copies(docs).collect()} == {1, 2, 3}


def test_texts_just_similar_enough_rarely_miss_each_other():
    assert band_count(85) == 20
    for percent in (50, 80, 85, 95, 100):
        assert (1 - (percent / 100) ** 6) ** band_count(percent) < 1e-4


def test_mixing_meets_targets(docs):
    mixed = mix_sources(docs, (3, 1, 2), 1.5).collect()
    words = {}
    taken = {}
    for r in mixed:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", r.doc.text or ""))
        assert r.taken <= 2 * r["size"]
        words[r.doc.source] = words.get(r.doc.source, 0) + r["size"]
        taken.setdefault(r.doc.source, [r.target, 0])[1] += r.taken
    assert all(int(target) == got for target, got in taken.values())
    assert sum(t for t, _ in taken.values()) == pytest.approx(1.5 * sum(words.values()))
    copies = mixed_documents(docs, (3, 1, 2), 1.5)
    assert copies.columns == docs.columns
    n = sum(len((r.text or "").split()) for r in copies.collect())
    assert n == sum(got for _, got in taken.values())
    assert mix_sources(docs.limit(0), (3, 1, 2), 1.5).count() == 0


def test_mixing_takes_the_same_copies_in_any_row_order(spark):
    # Made-up copies of one text; the budget ends inside the group.
    rows = [(i, "one two three", "a") for i in range(40)]
    for order in (rows, rows[::-1]):
        mixed = mix_sources(spark.createDataFrame(order, SCHEMA), (1,), 0.5).collect()
        assert sorted(r.doc.doc_id for r in mixed if r.taken) == list(range(20))


def test_packing_covers_every_token(docs):
    definition = (Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json").read_text()
    from tokenizers import Tokenizer
    plain = Tokenizer.from_str(definition)
    short = docs.where("length(text) < 10000 or text is null")
    pieces = pack_documents(short, definition, sequence_tokens=64, window_sequences=2).collect()
    want = sorted([*plain.encode(t or "", add_special_tokens=False).ids, 1]
                  for i, t, _ in ROWS if t is None or len(t) < 10000)
    sequences, by_doc = {}, {}
    for p in pieces:
        ids = np.frombuffer(p.tokens, "<u4").tolist()
        assert len(ids) == p.length
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
        if p.doc_id != 12:  # repeated id
            by_doc.setdefault(p.doc_id, []).append((p.start, ids))
    got = [sum((ids for _, ids in sorted(parts)), []) for parts in by_doc.values()]
    twice = [*plain.encode("one two", add_special_tokens=False).ids, 1]
    assert sorted([*got, twice, twice]) == want
    lengths = []
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        lengths.append(at)
    assert sorted(lengths)[1:] == [64] * (len(lengths) - 1)


def test_packing_keeps_to_target_weights(spark):
    # Made-up documents of two sources with weights, and of two without.
    definition = (Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json").read_text()
    rows = [(i, "a b c d e f g h i " * (1 + i % 90), "xyz"[i % 3] if i % 50 else None) for i in range(600)]
    docs = spark.createDataFrame(rows, SCHEMA)
    pieces = pack_documents(docs, definition, weights={"x": 3, "y": 1, "z": 0}).cache()
    shares = {}
    for r in source_shares(pieces, 8).collect():
        shares.setdefault(r.window, {})[r.source] = r.share
    x_tokens = pieces.where("source = 'x'").agg(F.sum("length")).first()[0]
    full = x_tokens * 4 // 3 // (8 * 2048)
    assert full >= 3
    for window in range(full):
        assert shares[window] == pytest.approx({"x": 0.75, "y": 0.25}, abs=2 * 512 / (8 * 2048))
    first_without = pieces.where("source is null or source = 'z'").agg(F.min("sequence_id")).first()[0]
    assert first_without >= pieces.where("source in ('x', 'y')").agg(F.max("sequence_id")).first()[0]
    assert pack_documents(docs.limit(0), definition).count() == 0


def test_packing_one_long_document(spark):
    definition = (Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json").read_text()
    docs = spark.createDataFrame([(1, "word " * 100_000, "a")], SCHEMA).withColumn("offset", F.lit("x"))
    pieces = pack_documents(docs, definition).orderBy("start").collect()
    assert [p.start for p in pieces] == list(range(0, 100_001, 2048))
    assert sum(p.length for p in pieces) == pieces[0].doc_tokens == 100_001


def test_tokenizer_that_keeps_case(spark):
    definition = json.loads((Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json").read_text())
    definition["normalizer"] = None
    cached = load_tokenizer(json.dumps(definition))
    texts = ["hello Hello HELLO", "One two"]
    ids, _ = cached.encode(pa.array(texts))
    assert ids.tolist() == sum((cached._tokenizer.encode(t, add_special_tokens=False).ids for t in texts), [])


def test_cached_tokenizer_equals_plain_one():
    definition = (Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json").read_text()
    # Made-up strings with marks, contractions and several scripts.
    texts = ["<|endoftext|> a", "<|ENDOFTEXT|>", "don't. 's 'start it's!! é, İs a1b2 3.14", None, "",
             "“quoted”, –– ...", "ΟΔΟΣ. ΟΔΟΣ", "日本語 テスト word. Word, WORD"]
    cached = load_tokenizer(definition)
    ids, counts = cached.encode(pa.array(texts))
    want = [cached._tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert ids.tolist() == sum(want, []) and counts.tolist() == [len(w) for w in want]


def test_languages(spark):
    # Invented words stand for three languages.
    rng = np.random.default_rng(1)
    parts = {"aa": ["tha", "ing", "ere"], "bb": ["sch", "ung", "ich"], "cc": ["дла", "про", "сти"]}

    def text(lang, n):
        return " ".join("".join(rng.choice(parts[lang], 3)) for _ in range(n))

    known = spark.createDataFrame([(text(x, 60), x) for x in parts for _ in range(20)]
                                  + [(None, "aa"), ("abc", None)], "text string, lang string")
    model = learn_languages(known)
    first, second = text("aa", 40), text("bb", 30)
    docs = spark.createDataFrame([(1, text("aa", 20)), (2, text("bb", 20)), (3, text("cc", 20)),
                                  (4, f"{first} {second}"), (5, None), (6, "12 ..."), (7, "")],
                                 "doc_id long, text string")
    got = {r.doc_id: r for r in identify_languages(docs, model).collect()}
    assert [got[i].lang_pred for i in range(1, 8)] == ["aa", "bb", "cc", "aa", "und", "und", "und"]
    assert [(s.start, s.end, s.lang) for s in got[4].spans] == [
        (0, len(first), "aa"), (len(first) + 1, len(first) + 1 + len(second), "bb")]
    assert {r.doc_id for r in keep_known_languages(docs, model).collect()} == {1, 2, 3, 4}
    several = spark.createDataFrame([(1, " ".join(text(x, 20) for x in parts)), (2, "αβγ δεζ"), (3, "1 2")],
                                    "doc_id long, text string")
    assert {r.doc_id for r in keep_known_languages(several, model).collect()} == {1}
    letters = list("abcdefghijklmnopqrstuvwxyz")  # random ones are no language
    noise = [" ".join("".join(rng.choice(letters, 7)) for _ in range(n)) for n in (5, 40, 400)]
    rows = [(1, noise[0]), (2, noise[1]), (3, noise[2]), (4, f"{text('aa', 40)} {noise[0]}"),
            (5, f"{text('aa', 5)} {noise[2]}"), (6, "ing"), (7, "\u2764\ufe0f 1\ufe0f\u20e3")]
    mixed = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id for r in keep_known_languages(mixed, model).collect()} == {4, 6}
    nothing = learn_languages(known.where("lang is null"))
    assert {r.doc_id for r in keep_known_languages(several, nothing).collect()} == {1, 2}


def test_marks_and_unassigned_characters_are_no_letters(spark):
    known = spark.createDataFrame([("some words here", "aa"), ("\u4e00\u4e8c\u4e09", "bb")], "text string, lang string")
    texts = ["\u2764\ufe0f", "1\ufe0f\u20e3", "\u0301", "\U000e0041", "\U000f0000", "e\u0301", "\u4e00"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.lang_pred for r in identify_languages(docs, learn_languages(known)).collect()}
    assert [got[i] for i in range(7)] == ["und"] * 5 + ["aa", "bb"]


def test_best_path_equals_full_search():
    rng = np.random.default_rng(2)
    from itertools import product
    for _ in range(60):
        scores = rng.normal(0, 3, (6, 3))

        def worth(path):
            return sum(scores[i, k] for i, k in enumerate(path)) - 2.5 * sum(
                a != b for a, b in zip(path, path[1:]))

        best = max(map(worth, product(range(3), repeat=6)))
        assert worth(best_path(scores, 2.5).tolist()) == pytest.approx(best)


def test_best_path_keeps_two_halves_that_pay_only_together():
    scores = np.array([[0.0, -40.0, -15.0], [-40.0, 0.0, -15.0]])
    assert best_path(scores, 20.0).tolist() == [0, 1]


def test_licences(spark):
    rows = [(1, f"some words\n{TEMPLATES['MIT'][2].lower()}\n\nmore"), (2, "Licensed under CC BY-NC 4.0"),
            (3, "a license to drive"), (4, None), (5, ""), (6, "word")]
    got = {r.doc_id: r for r in scan_licences(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i].licence for i in range(1, 7)] == ["MIT", "CC-BY-NC-4.0", None, None, None, None]
    match = got[1].matches[0]
    assert rows[0][1][match.start:match.end].startswith("permission is hereby")


def test_licences_inside_longer_texts():
    # Made-up documents around the text of the licence in its usual three paragraphs.
    mit = TEMPLATES["MIT"][2].replace("conditions: ", "conditions:\n\n").replace(
        "Software. THE", "Software.\n\nTHE").replace("copies of the", "copies\n// of the")
    prose = " ".join(f"word{i} of the software" for i in range(300))
    notice = "Released under the MIT License"
    texts = [f"{prose}\n\n{mit}\n\n{prose}", f"{prose}. {notice}. See {prose}",
             f"{notice}. " * 50, prose, None, "Released under", "the MIT License",
             f"{TEMPLATES['GPL-3.0'][0]} {prose} " * 2]
    found = scan_texts(pa.array(texts))
    assert [[m["licence"] for m in own] for own in found] == [["MIT"]] * 3 + [[]] * 4 + [["GPL-3.0"]]
    passages = [text[own[0]["start"]:own[0]["end"]] for text, own in zip(texts[:3], found)]
    assert passages == [mit.rstrip("."), notice, notice]
    assert all(own[0]["dice"] == 1 for own in found[:3])


def test_full_licence_texts():
    folder = Path(corpus_pipeline.__file__).parent / "encore/llm/licence_texts"
    texts = {f.stem: f"Some project\nAll rights reserved.\n\n{f.read_text()}" for f in folder.iterdir()}
    found = scan_texts(pa.array([*texts.values(), "(c) Somebody. All rights reserved."]))
    assert [own[0]["licence"] for own in found] == [*texts, ALL_RIGHTS_RESERVED]
    assert {"Apache-2.0", "GPL-3.0", "MPL-2.0", "BSD-3-Clause", "Unlicense", "CC0-1.0"} <= set(texts)


def test_short_licence_notices():
    texts = ["MIT License", "# License: MIT\nimport x", "/* SPDX-License-Identifier: MIT */", "x\n\nLicense: GPL-3.0",
             "SPDX-License-Identifier: Apache-2.0", "BSD 3-Clause License\n\nCopyright", "SPDX-License-Identifier: CC-BY-NC-4.0",
             f"MIT License\n\n{TEMPLATES['MIT'][2]}",
             # Prose about a licence, and versions without a template.
             "he read the MIT License twice", "License: MIT or not", "Creative Commons Attribution 3.0 International License",
             "This work is licensed under the GNU General Public License, version 1.", "License: MPL-7.0"]
    found = scan_texts(pa.array(texts))
    assert [own[0]["licence"] if own else None for own in found] == [
        "MIT", "MIT", "MIT", "GPL-3.0", "Apache-2.0", "BSD-3-Clause", "CC-BY-NC-4.0", "MIT"] + [None] * 5
    assert found[7][0]["end"] - found[7][0]["start"] > 900


def test_odd_rows_in_licence_scans(spark):
    # Made-up rows: repeated and missing ids, a long text, clashing column names.
    rows = [(1, "word " * 200_000 + "\nMIT License"), (1, "x"), (None, "License: MIT")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("matches", F.lit(1))
    assert sorted((r.doc_id or 0, r.licence or "") for r in scan_licences(docs).collect()) == [
        (0, "MIT"), (1, ""), (1, "MIT")]
    assert scan_licences(docs.limit(0)).count() == 0


def test_own_licence_templates(spark):
    # A made-up licence.
    own = spark.createDataFrame([("house", "Free for use in this house"), ("none", None), ("x", "one")],
                                "licence string, text string")
    docs = spark.createDataFrame([(1, "It is free for use in this house. MIT License"),
                                  (2, "Released under the MIT License")], "doc_id long, text string")
    got = {r.doc_id: r.licence for r in scan_licences(docs, templates=own).collect()}
    assert got == {1: "house", 2: None}
    assert scan_licences(docs, templates=own.limit(0)).where("licence is not null").count() == 0
