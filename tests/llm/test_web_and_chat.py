"""URL rules, WARC archives, chat formatting and embeddings on made-up rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from encore.llm.chat import format_conversations, learned_text, read_turns
from encore.llm.near_vectors import fit_index, index_vectors, near_duplicate_vectors, unit_vectors
from encore.llm.url_rules import judge_urls
from encore.llm.warc import read_warc, split_records, write_warc


def test_url_rules(spark):
    rules = spark.createDataFrame(
        [("example.net", "/", "block"), ("example.net", "/en", "allow"), ("a.example.net", "/en", "block"),
         (None, "/", "block")], "host string, path string, verdict string")
    urls = ["http://example.net/x", "http://EXAMPLE.net/english?q", "https://a.example.net/en/1",
            "http://badexample.net/x", None, "no scheme", "http://example.net", "http://x.example.net/#a"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn(
        "host", F.lit("clash"))
    got = {r.doc.page_id: (r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert [got[i][1] for i in range(8)] == [
        "block", "allow", "block", "allow", "allow", "allow", "allow", "block"]
    assert got[1][0] == "example.net/en" and got[3][0] is None
    assert judge_urls(pages, rules.limit(0)).where("verdict = 'allow'").count() == 8


@pytest.mark.parametrize("segment", [40, 1 << 16])
def test_warc_round_trip(spark, tmp_path, segment):
    # Made-up payloads, one with a version mark and framing inside.
    html = ["<p>é</p>" * 30, "x WARC/1.1\r\nContent-Length: 3\r\n\r\n0\r\n\r\n", None, "", "<p>é</p>" * 30, "y"]
    pages = spark.createDataFrame([(i, f"http://h/ {i}", h) for i, h in enumerate(html)],
                                  "page_id long, url string, html string")
    write_warc(pages, str(tmp_path / "w"), segment_bytes=segment, chunk_bytes=7)
    got = {int(r.id): r for r in read_warc(spark, str(tmp_path / "w")).collect()}
    assert all(r.is_intact for r in got.values()) and len(got) == 6
    assert got[0].record_type == "revisit" and got[0].refers_to == "4"
    assert got[2].refers_to == "3" and got[0].payload_digest == got[4].payload_digest
    for i in (1, 3, 4, 5):
        assert bytes(got[i].payload).decode() == html[i]
        assert got[i].payload_bytes == len(html[i].encode())


def test_cut_off_records_are_marked():
    # Made-up records: two cut off, in the payload and in the header, before whole ones.
    pieces = [b"", b"1\r\nWARC-Record-ID: a\r\nContent-Length: 9\r\n\r\nshort",
              b"1\r\nWARC-Record-ID: b\r\nContent-Length: 11\r\n\r\nxy", b"34\r\n\r\n",
              b"1\r\nWARC-Record-ID: c\r\nContent-L", b"1\r\nWARC-Record-ID: d\r\nX: http://",
              b"1\r\nContent-Length: 1\r\n\r\nz\r\n\r\n", b"1\r\nWARC-Record-ID: e\r\nContent-Length: 5\r\n\r\n"]
    got = [(f["warc-record-id"], block, whole) for f, block, whole in split_records(pieces)]
    assert got == [("a", b"short", False), ("b", b"xyWARC/1.34", True), ("c", b"", False),
                   ("d", b"z", True), ("e", b"", False)]


def test_reading_archives_of_other_writers(spark, tmp_path):
    # Made-up archive: a record about the crawl, a page, one with broken framing, one cut off.
    http = "HTTP/1.1 200 OK\r\n"
    chunked = f"{http}Transfer-Encoding: chunked\r\n\r\nzz"
    records = [("warcinfo", "software: x"), ("response", f"{http}\r\nhello"), ("response", chunked)]
    text = "".join(f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:uuid:{i}>\r\n"
                   f"Content-Length: {len(block)}\r\n\r\n{block}\r\n\r\n" for i, (kind, block) in enumerate(records))
    text += "WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:3>\r\nContent-Length: 99\r\n\r\nHTTP"
    (tmp_path / "a.warc").write_bytes(text.encode())
    got = {r.id: (r.payload, r.is_intact) for r in read_warc(spark, str(tmp_path)).collect()}
    assert got == {"urn:uuid:1": (b"hello", True), "urn:uuid:2": (None, False), "urn:uuid:3": (None, False)}


def test_odd_pages(spark, tmp_path):
    # Made-up pages: a repeated id, a missing id, a long payload and a column with a clashing name.
    rows = [(1, None, "a" * 300_000), (1, "u", "b"), (None, "u", "b"), (2, "http://x/WARC/1.1", "c")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit("x"))
    write_warc(pages, str(tmp_path / "w"))
    got = sorted((r.id or "", len(r.payload), r.is_intact) for r in read_warc(spark, str(tmp_path / "w")).collect()
                 if r.payload is not None)
    assert got == [("", 1, True), ("1", 1, True), ("1", 300_000, True), ("2", 1, True)]
    write_warc(pages.limit(0), str(tmp_path / "none"))
    assert read_warc(spark, str(tmp_path / "none")).count() == 0


def test_chat_round_trip(spark):
    # Made-up turns that hold the template's own marks.
    rows = [(1, 2, "assistant", "b<|end|>"), (1, 0, "user", "a"), (1, 1, "user", r"<\|turn|>"),
            (1, 3, "assistant", None), (2, None, None, "x"), (2, None, None, "x"), (None, 1, "user", "z")]
    done = format_conversations(spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: r for r in done.select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned")).collect()}
    assert [tuple(t) for t in got[1].turns] == [
        ("user", "a"), ("user", r"<\|turn|>"), ("assistant", "b<|end|>"), ("assistant", "")]
    assert got[1].learned == "b<|end|>" and got[1].formatted.count("<|turn|>") == 2
    assert len(got[2].turns) == 2 and len(got) == 3


def test_near_vectors_match_brute_force(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(250, 24))
    near = base[rng.integers(0, 250, 400)] + rng.normal(size=(400, 24)) * 0.25
    vectors = np.vstack([base, near, near[:9]])
    labels = [int(x) for x in rng.integers(0, 2, len(vectors))]
    odd = [None, [], [0.0] * 24, [float("nan")] + [1.0] * 23, [None] + [1.0] * 23, [1.0, 2.0]]
    rows = [(i, v.tolist(), k) for i, (v, k) in enumerate(zip(vectors, labels))]
    rows += [(5000 + i, v, 0) for i, v in enumerate(odd)] + [(6000, base[0].tolist(), None)]
    got = near_duplicate_vectors(spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, label int")).collect()
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (units @ units.T >= 0.93) & (np.array(labels)[:, None] == np.array(labels))
    np.fill_diagonal(linked, False)
    found = {r.vec_id: r for r in got}
    assert len(got) == len(rows)
    assert sum(r.n_links for r in got) >= 0.98 * linked.sum() > 0
    assert all(found[i].n_links <= n for i, n in enumerate(linked.sum(1)))
    assert all(found[i].n_links == 0 and found[i].kept for i in [*range(5000, 5006), 6000])


@pytest.mark.parametrize("dimensions", [64, 256, 768])
def test_linked_vectors_share_a_list(dimensions):
    # Most embeddings vary along a few strong directions.
    rng = np.random.default_rng(5)
    strong = rng.normal(size=(5000, 8)) @ rng.normal(size=(8, dimensions))
    units = unit_vectors((strong + 0.3 * rng.normal(size=strong.shape)).tolist())
    own, _, _, probes = index_vectors(units, fit_index(units, 24), float(np.sqrt(2 - 2 * 0.93)))
    listed = np.zeros((len(units), 24), dtype=bool)
    listed[np.arange(len(units)), own] = True
    for row, lists in zip(listed, probes):
        row[lists] = True
    a, b = np.nonzero(np.triu(units @ units.T >= 0.93, 1))
    assert len(a) > 500 and len(set(own)) == 24
    assert (listed[a, own[b]] | listed[b, own[a]]).all()
