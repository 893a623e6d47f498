"""Web pages to WARC archives and back.

Pages are written as gzip-compressed WARC 1.1 files.  A payload that several
pages share is stored once, as a response; the other pages get revisit records that
refer to it.  Payloads travel in chunked transfer framing, and a record
longer than a segment is cut into continuation records.

Reading parses every file as a stream, groups the segments of a record by the
identifier of its first one, orders them by number, checks the total length
and removes the framing.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections import deque

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SEGMENT_BYTES = 1 << 16
CHUNK_BYTES = 1 << 14
_VERSION = "WARC/1."
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 of the SHA-1, from its hexadecimal digits ten by ten."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV",
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _joined(parts: Column) -> Column:
    """One binary value from an array of them."""
    return F.array_join(F.transform(parts, lambda p: p.cast("string")), "").cast("binary")


def _slices(value: Column, size: int, frame) -> Column:
    """``frame(bytes, number from 0)`` for each run of ``size`` bytes."""
    last = F.greatest(F.ceil(F.length(value) / size), F.lit(1)) - 1
    return F.transform(F.sequence(F.lit(0).cast("long"), last), lambda i: frame(
        F.substring(value, (i * size + 1).cast("int"), F.lit(size)), i))


def _line(name: str, value: Column) -> Column:
    """A header line, or nothing where the value is NULL."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def write_warc(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
               payload_col: str = "html", min_revisit_bytes: int = 0,
               segment_bytes: int = SEGMENT_BYTES, chunk_bytes: int = CHUNK_BYTES) -> None:
    """Write one WARC record per page below ``path``.

    Of pages with equal payloads of at least ``min_revisit_bytes`` the one with
    the largest id is the response and the others revisit it.  A NULL payload
    is empty.  A page without an id cannot be referred to and is a response.
    Pages that repeat the largest id are all responses.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    keyed = (pages.select(F.col(id_col).cast("string").alias("id"), F.col(id_col).alias("key"),
                          F.col(url_col).cast("string").alias("url"), payload.alias("payload"))
             .withColumn("digest", base32_sha1(F.col("payload")))
             .withColumn("size", F.length("payload")))
    responses = (keyed.where(F.col("size") >= min_revisit_bytes)
                 .groupBy("digest", "size")
                 .agg(F.max("key").alias("response"), F.count(F.lit(1)).alias("n"))
                 .where("n > 1").drop("n"))
    stored = keyed.join(responses, ["digest", "size"], "left")
    revisits = F.coalesce(F.col("key") < F.col("response"), F.lit(False))

    ending = F.lit(b"\r\n")
    chunks = _slices(F.col("payload"), chunk_bytes, lambda part, _: F.concat(
        F.lower(F.hex(F.length(part))).cast("binary"), ending, part, ending))
    http = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n"
    framed = F.concat(F.lit(f"{http}Transfer-Encoding: chunked\r\n\r\n".encode()),
                      F.when(F.col("size") > 0, _joined(chunks)).otherwise(F.lit(b"")),
                      F.lit(b"0\r\n\r\n"))
    head_only = F.concat(F.lit(http), F.lit("Content-Length: "), F.col("size").cast("string"),
                         F.lit("\r\n\r\n")).cast("binary")
    records = stored.select("id", "url", "digest", revisits.alias("revisits"),
                            F.when(revisits, F.col("response").cast("string")).alias("response"),
                            F.when(revisits, head_only).otherwise(framed).alias("block"))
    segments = records.select(
        "id", "url", "digest", "revisits", "response", F.length("block").alias("total"),
        F.posexplode(_slices(F.col("block"), segment_bytes, lambda part, _: part))
        .alias("at", "part"))

    name = F.concat(F.lit("<urn:page:"), F.coalesce("id", F.lit("")))
    is_first = F.col("at") == 0
    in_parts = F.col("total") > segment_bytes
    is_last = (F.col("at") + 1) * segment_bytes >= F.col("total")
    header = F.concat(
        F.lit(f"{_VERSION}1\r\n"),
        _line("WARC-Type", F.when(~is_first, "continuation").when(F.col("revisits"), "revisit")
              .otherwise("response")),
        _line("WARC-Record-ID", F.when(is_first, F.concat(name, F.lit(">")))
              .otherwise(F.concat(name, F.lit(":"), (F.col("at") + 1).cast("string"), F.lit(">")))),
        _line("WARC-Date", F.date_format(F.to_utc_timestamp(
            F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _line("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]", "%20")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        _line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("response"), F.lit(">"))),
        _line("WARC-Profile", F.when(F.col("revisits"), _REVISIT)),
        _line("WARC-Segment-Number", F.when(in_parts, (F.col("at") + 1).cast("string"))),
        _line("WARC-Segment-Origin-ID", F.when(~is_first, F.concat(name, F.lit(">")))),
        _line("WARC-Segment-Total-Length", F.when(in_parts & is_last, F.col("total").cast("string"))),
        F.lit("Content-Type: application/http;msgtype=response\r\n"),
        _line("Content-Length", F.length("part").cast("string")), F.lit("\r\n"))
    # The writer ends each value with the second of a record's two empty lines.
    value = F.concat(header.cast("binary"), F.col("part"), ending).cast("string")
    segments.select(value.alias("value")).write.text(path, compression="gzip", lineSep="\r\n")


def _header(head: bytes) -> dict[str, str]:
    return {k.strip().lower().decode("latin-1"): v.strip().decode("utf-8", "replace")
            for k, _, v in (line.partition(b":") for line in head.split(b"\r\n")[1:])}


def split_records(pieces):
    """Records from the pieces of one archive, cut at every version mark.

    A mark inside a record leaves it short of its stated length, and the next
    pieces continue it.  Where they don't end as a record does, it was cut off, and
    they are records of their own.  Yields the header fields, lower-cased, the block
    and whether all of it is there.
    """
    pieces, waiting, mark = iter(pieces), deque(), _VERSION.encode()
    held, size, end = [], 0, None
    while True:
        piece = waiting.popleft() if waiting else next(pieces, None)
        if piece is not None:
            if not held and not piece.strip():
                continue
            held.append(piece)
            size += len(piece) + len(mark)
            if end is None:
                head, blank, _ = mark.join(held).partition(b"\r\n\r\n")
                if not blank:
                    continue
                fields = _header(head)
                stated = fields.get("content-length", "")
                start = len(head) + len(blank)
                end = start + (int(stated) if stated.isdigit() else 0)
            if size - len(mark) < end:
                continue
            record = mark.join(held)
            # Two ids in a header: the first record was cut off inside its own.
            if not record[end:].strip() and head.lower().count(b"\r\nwarc-record-id:") < 2:
                yield fields, record[start:end], True
                held, size, end = [], 0, None
                continue
        if not held:
            return
        head, _, rest = held[0].partition(b"\r\n\r\n")
        yield _header(head), rest, False
        waiting.extendleft(reversed(held[1:]))
        held, size, end = [], 0, None


def decode_http(block: bytes) -> tuple[bytes, int | None]:
    """The payload of an HTTP response, without chunked framing, and the length
    that its header states.  The payload is None where its framing is broken."""
    head, _, body = block.partition(b"\r\n\r\n")
    stated = re.search(rb"(?im)^content-length:\s*(\d+)", head)
    if not re.search(rb"(?im)^transfer-encoding:\s*chunked", head):
        return body, int(stated[1]) if stated else None
    parts, at = [], 0
    while True:
        line_end = body.find(b"\r\n", at)
        digits = body[at:max(line_end, at)].split(b";")[0].strip()
        if not re.fullmatch(rb"[0-9A-Fa-f]+", digits):
            return None, None
        size = int(digits, 16)
        if size == 0:
            return b"".join(parts), None
        parts.append(body[line_end + 2:line_end + 2 + size])
        at = line_end + 4 + size


_FIELDS = ["warc-type", "warc-record-id", "warc-segment-origin-id", "warc-segment-number",
           "warc-segment-total-length", "warc-payload-digest", "warc-refers-to", "warc-target-uri"]
_PARSED = ("type string, record string, origin string, segment string, total string, "
           "digest string, refers_to string, url string, block binary, whole boolean")


def _parse(batches):
    """Records of the files of a partition, which arrive one after another."""
    def pieces():
        for batch in batches:
            yield from zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())

    def files(rows):
        held = next(rows, None)
        while held is not None:
            name = held[0]

            def own():
                nonlocal held
                while held is not None and held[0] == name:
                    piece, held = held[1], next(rows, None)
                    yield piece

            yield own()

    out, size = [], 0
    names = [f.split()[0] for f in _PARSED.split(", ")]
    types = [pa.string()] * len(_FIELDS) + [pa.binary(), pa.bool_()]

    def batch():
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)

    for file in files(pieces()):
        for fields, block, whole in split_records(file):
            out.append([*(fields.get(f) for f in _FIELDS), block, whole])
            size += len(block)
            if size > 4 << 20:
                yield batch()
                out, size = [], 0
    if out:
        yield batch()


def _decode(batches):
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            rows = []
            for kind, digest, block, whole in zip(*(c.to_pylist() for c in part.columns[3:])):
                payload, stated = decode_http(block) if whole else (None, None)
                if kind == "revisit":
                    rows.append((None, stated, digest, whole))
                    continue
                own = payload is not None and base64.b32encode(hashlib.sha1(payload).digest()).decode()
                rows.append((payload, None if payload is None else len(payload), own or digest,
                             bool(own) and digest in (own, None)))
            payloads, sizes, digests, intact = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [*part.columns[:4], pa.array(payloads, pa.binary()), pa.array(sizes, pa.int64()),
                 pa.array(digests, pa.string()), pa.array(intact, pa.bool_())],
                names=["id", "url", "refers_to", "record_type", "payload", "payload_bytes",
                       "payload_digest", "is_intact"])


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The response and revisit records of the archives below ``path``.

    Columns: ``id``, ``url``, ``refers_to`` (id of the response that a revisit
    stands for), ``record_type``, ``payload`` (NULL for revisits),
    ``payload_bytes``, ``payload_digest`` (base32 SHA-1, computed from the
    payload where there is one) and ``is_intact`` (all segments are there, their
    length is right and the digest, if stated, agrees).  A record that was cut off
    comes back without a payload and is not intact.  Records that repeat an id and
    payload come back as often as they were written.  Archives of other writers
    may hold further kinds of records, which are left out.
    """
    pieces = spark.read.text(path, lineSep=_VERSION).select(
        F.xxhash64("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("piece"))
    parsed = pieces.mapInArrow(_parse, _PARSED)
    columns = ["record", "url", "refers_to", "type", "digest", "block"]
    whole = parsed.where("segment is null").select(*columns, "whole")

    segment = F.struct(F.col("segment").cast("int").alias("number"), "block")
    ordered = F.sort_array(F.collect_set(segment))
    grouped = (parsed.where("segment is not null")
               .groupBy(F.coalesce("origin", "record").alias("record"), "digest")
               .agg(ordered.alias("parts"), F.count_if(F.col("segment") == "1").alias("copies"),
                    F.max("total").cast("long").alias("total"), F.max("url").alias("url"),
                    F.max("refers_to").alias("refers_to"),
                    F.max(F.when(F.col("type") != "continuation", F.col("type"))).alias("type"))
               .withColumn("block", _joined(F.col("parts.block"))))
    numbers = F.sequence(F.lit(1), F.size("parts"))
    is_whole = (F.col("parts.number") == numbers) & (F.length("block") == F.col("total"))
    joined = (grouped.withColumn("whole", F.coalesce(is_whole, F.lit(False)))
              .withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.greatest("copies", F.lit(1)).cast("int"))))
              .select(*columns, "whole"))

    def page(column):
        return F.nullif(F.regexp_extract(column, "^<(?:urn:page:)?(.*)>$", 1), F.lit(""))

    return (whole.union(joined).where("coalesce(type, 'response') in ('response', 'revisit')")
            .select(page("record").alias("id"), "url", page("refers_to").alias("refers_to"),
                    F.col("type").alias("record_type"), F.regexp_replace("digest", "^sha1:", "").alias("digest"),
                    "block", "whole")
            .select("id", "url", "refers_to", "record_type", "digest", "block", "whole")
            .mapInArrow(_decode, "id string, url string, refers_to string, record_type string, "
                        "payload binary, payload_bytes long, payload_digest string, is_intact boolean"))
