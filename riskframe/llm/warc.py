"""Web pages as WARC archives: written with revisits and segments, read back whole.

A page is an HTTP response in chunked transfer coding. A block longer than
``SEGMENT_BYTES`` is split into a first record and continuation records, which
name the first as their origin. Pages with the payload of another page become
revisit records, which refer to it and carry no payload.

Archives are written and read through Spark's own file access, so they can lie in
any store that Spark reaches, and an interrupted write leaves no partial file. Files
are gzip-compressed and bounded in size by their number of records.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.storage import prepare, stored

SEGMENT_BYTES = 16_384
RECORDS_PER_FILE = 8192
#: Shorter payloads are stored again each time.
MIN_REVISIT_BYTES = 1000

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE_ID = re.compile(r"<urn:page:(-?\d+|none):")
_CONTROL = re.compile(r"[\x00-\x20\x7f<>]")

RECORD_FIELDS = [("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()),
                 ("payload_digest", pa.string()), ("refers_to", pa.string()), ("segment", pa.int32()),
                 ("total_length", pa.int64()), ("block", pa.binary())]
RECORD_SCHEMA = ("record_id string, record_type string, target_uri string, payload_digest string, "
                 "refers_to string, segment int, total_length long, block binary")


def _record(headers: dict[str, object], block: bytes) -> bytes:
    """A record without the line end that the file writer adds."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n"


def page_records(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
                 date: str, segment_bytes: int = SEGMENT_BYTES) -> Iterator[bytes]:
    """The records of one page: a revisit, a response, or a response and its continuations."""
    name = "none" if page_id is None else page_id
    headers = {"WARC-Type": "response", "WARC-Record-ID": f"<urn:page:{name}:{digest}>", "WARC-Date": date,
               "WARC-Target-URI": url and _CONTROL.sub(lambda m: f"%{ord(m[0]):02X}", url),
               "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response"}
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if refers_to is not None:
        headers |= {"WARC-Type": "revisit", "WARC-Profile": _PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}:{digest}>"}
        yield _record(headers, http + b"Content-Length: %d\r\n\r\n" % len(payload))
        return
    chunks = [payload[k:k + 4096] for k in range(0, len(payload), 4096)]
    block = b"".join([http, b"Transfer-Encoding: chunked\r\n\r\n", *[b"%x\r\n%b\r\n" % (len(c), c) for c in chunks], b"0\r\n\r\n"])
    if len(block) <= segment_bytes:
        yield _record(headers, block)
        return
    parts = [block[k:k + segment_bytes] for k in range(0, len(block), segment_bytes)]
    yield _record(headers | {"WARC-Segment-Number": 1}, parts[0])
    for number, part in enumerate(parts[1:], 2):
        yield _record({"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:page:{name}:{digest}:{number}>", "WARC-Date": date,
                       "WARC-Segment-Origin-ID": headers["WARC-Record-ID"], "WARC-Segment-Number": number,
                       "WARC-Segment-Total-Length": len(block) if number == len(parts) else None}, part)


def write_archives(pages: DataFrame, path: str, date: str | None = None) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as WARC files below ``path``.

    Of pages with equal payloads of at least ``MIN_REVISIT_BYTES``, the one with
    the largest ``page_id`` is stored and the others revisit it. A NULL page is
    empty. Repeated rows are written as often as they occur.
    """
    prepare(pages.sparkSession)
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    keyed = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    repeated = stored(keyed.where(F.octet_length("payload") >= MIN_REVISIT_BYTES).groupBy("digest")
                      .agg(F.max("page_id").alias("stored_page"), F.count("*").alias("n")).where("n > 1").drop("n"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, size = [], 0
            for row in batch.to_pylist():
                other = row["stored_page"] if row["stored_page"] != row["page_id"] else None
                out += page_records(row["page_id"], row["url"], row["payload"], row["digest"], other, date)
                size += len(row["payload"])
                if size > 1 << 24:
                    yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["record"])
                    out, size = [], 0
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["record"])

    (keyed.join(repeated, "digest", "left").mapInArrow(run, "record binary")
     .select(F.col("record").cast("string").alias("value")).write.option("lineSep", "\r\n")
     .option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], memoryview]]:
    """Header fields, by lower-case name, and the block of each record of a file."""
    view, at = memoryview(data), 0
    while at < len(data):
        end = data.find(b"\r\n\r\n", at)
        if end < 0 or not data.startswith(b"WARC/", at):
            raise ValueError(f"no WARC record at byte {at}")
        lines = data[at:end].decode().split("\r\n")[1:]
        headers = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        length = int(headers["content-length"])
        block = view[end + 4:end + 4 + length]
        if len(block) < length:
            raise ValueError(f"the record at byte {at} is cut off")
        yield headers, block
        at = end + 4 + length + 4


def _unzipped(data: bytes) -> bytes:
    """The contents of a file of one or more gzip members, or of a plain file."""
    if data[:2] != b"\x1f\x8b":
        return data
    parts = []
    while data:
        unzip = zlib.decompressobj(31)
        parts.append(unzip.decompress(data))
        data = unzip.unused_data
    return b"".join(parts)


def http_payload(block: bytes) -> bytes:
    """The body of an HTTP response, out of its chunks if it has that coding."""
    head, _, body = block.partition(b"\r\n\r\n")
    if b"transfer-encoding: chunked" not in head.lower():
        return body
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[end + 2:end + 2 + size])
        at = end + 4 + size


def read_records(spark: SparkSession, path: str, segmented: bool) -> DataFrame:
    """Records of the archives below ``path``: the whole ones, or those that are segments."""
    prepare(spark)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(RECORD_FIELDS)
        for batch in batches:
            for file in batch.column(0):
                rows, size = [], 0
                for h, block in parse_records(_unzipped(file.as_py())):
                    number = h.get("warc-segment-number")
                    if segmented != (number is not None):
                        continue
                    rows.append({"record_id": h.get("warc-segment-origin-id", h.get("warc-record-id")),
                                 "record_type": h["warc-type"], "target_uri": h.get("warc-target-uri"),
                                 "payload_digest": h.get("warc-payload-digest", "").removeprefix("sha1:") or None,
                                 "refers_to": h.get("warc-refers-to"), "segment": number and int(number),
                                 "total_length": int(h.get("warc-segment-total-length", len(block))), "block": bytes(block)})
                    size += len(block)
                    if size > 1 << 24:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInArrow(run, RECORD_SCHEMA)


def _pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join segments in order, check their total length and take the payload out of the response."""
    schema = pa.schema([("page_id", pa.int64()), *RECORD_FIELDS[1:4], ("refers_to", pa.int64()),
                        ("payload_bytes", pa.int64()), ("payload", pa.binary())])

    def number(name: str | None) -> int | None:
        found = name and _PAGE_ID.match(name)
        return int(found[1]) if found and found[1] != "none" else None

    for batch in batches:
        rows = []
        for r in batch.to_pylist():
            block, payload = b"".join(p["block"] for p in r["parts"]), None
            if r["record_type"] == "revisit":
                size = re.search(rb"(?i)\r\ncontent-length: *(\d+)", block)
                size = int(size[1]) if size else None
            else:
                whole = len(block) == r["total_length"] and r["n_parts"] == len(r["parts"])
                payload = http_payload(block) if whole else None
                size = None if payload is None else len(payload)
            rows += [{"page_id": number(r["record_id"]), "record_type": r["record_type"], "target_uri": r["target_uri"],
                      "payload_digest": r["payload_digest"], "refers_to": number(r["refers_to"]), "payload_bytes": size,
                      "payload": payload}] * r["copies"]
        yield pa.RecordBatch.from_pylist(rows, schema)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Pages of the archives below ``path``, with segments joined and chunks decoded.

    Returns ``page_id, record_type, target_uri, payload_digest, refers_to``
    (the page a revisit refers to), ``payload_bytes`` and ``payload`` (NULL for
    revisits). When a page's segments are incomplete or do not add up to their
    stated length, its payload and size are NULL.
    """
    fields = ["record_type", "target_uri", "payload_digest", "refers_to"]
    whole = read_records(spark, path, False).select(
        "record_id", *fields, "total_length", F.lit(1).alias("n_parts"), F.lit(1).alias("copies"),
        F.array(F.struct("segment", "block")).alias("parts"))
    segments = read_records(spark, path, True)
    first = F.when(F.col("segment") == 1, F.struct(*fields))
    joined = (segments.groupBy("record_id").agg(
        F.max(first).alias("h"), F.max(F.when(F.col("record_type") == "continuation", F.col("total_length"))).alias("total_length"),
        F.max("segment").alias("n_parts"), F.sum((F.col("segment") == 1).cast("int")).cast("int").alias("copies"),
        F.array_sort(F.collect_set(F.struct("segment", "block"))).alias("parts")).where("copies > 0")
        .select("record_id", *[f"h.{f}" for f in fields], "total_length", "n_parts", "copies", "parts"))
    return whole.union(joined).mapInArrow(_pages, (
        "page_id long, record_type string, target_uri string, payload_digest string, refers_to long, "
        "payload_bytes long, payload binary"))
