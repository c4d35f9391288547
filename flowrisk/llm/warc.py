"""Write web pages as WARC archives and read archives back, also damaged ones.

Archives are written with Spark's text writer, whose line separator is the
blank lines that end a record, so they land on any file system through Spark's
commit.  The reader takes plain archives and archives of gzip members.  Where a
record fails a check it looks for the next valid member or version line, goes
on from there, and reports the bytes in between.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowrisk.operators.joins import join_on_keys

RECORD_END = b"\r\n\r\n"
VERSION = re.compile(rb"WARC/1\.[01]\r\n")
MEMBER = b"\x1f\x8b\x08"
MEMBER_PART = 1 << 16
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = (
    "file string, at bigint, bytes bigint, type string, record_id string, target_uri string, refers_to string, "
    "payload_bytes bigint, payload_digest string"
)


def write_archives(pages: DataFrame, path: str, revisit_bytes: int = 1000, records_per_file: int = 1000) -> None:
    """Write one record for each row of ``pages`` (page_id, url, html) below ``path``.

    Of rows with equal html of at least ``revisit_bytes`` bytes, the one with
    the largest page_id becomes a response and the others revisits that refer
    to it; all other rows are responses.  Null html is an empty payload.  Rows
    that repeat the largest page_id are all responses, as are rows of a group
    without any page_id; beside others, a row without page_id is a revisit.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"))
    groups = pages.where(F.octet_length("html") >= revisit_bytes).groupBy("digest")
    groups = groups.agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
    # Few repeated digests go to every task, so that the html needn't be shuffled; many are joined with a shuffle.
    pages = join_on_keys(pages, groups, ["digest"], "left")
    revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    urn = lambda column: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
        line("Content-Length", F.octet_length("html").cast("string")),
        F.lit("\r\n"),
    )
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("html")))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", urn("page_id")),
        line("WARC-Date", F.lit(datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"))),
        line("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("")), r"\s+", "%20")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, F.concat(line("WARC-Refers-To", urn("original")), line("WARC-Profile", F.lit(IDENTICAL_PAYLOAD)))).otherwise(""),
        F.lit("Content-Type: application/http;msgtype=response\r\n"),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
        block,
    )
    writer = pages.select(record.alias("value")).write.option("maxRecordsPerFile", records_per_file)
    writer.option("lineSep", RECORD_END.decode()).text(path)


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _record(data: bytes, at: int) -> tuple[int, dict, bytes] | None:
    """End, header fields and payload of the record at ``at``; None if any check fails."""
    if not VERSION.match(data, at) or (head_end := data.find(RECORD_END, at)) < 0:
        return None
    fields = _fields(data[at:head_end])
    length = fields.get("content-length", "")
    stop = head_end + 4 + int(length) if length.isdigit() else len(data)
    if data[stop : stop + 4] != RECORD_END:
        return None
    payload = data[head_end + 4 : stop]
    if "application/http" in fields.get("content-type", ""):
        http, _, payload = payload.partition(RECORD_END)
        fields["payload-length"] = _fields(http).get("content-length", str(len(payload)))
    kind, _, digest = fields.get("warc-payload-digest", "").partition(":")
    if kind == "sha1":
        # Archives write the digest in base 16 or, more often, in base 32.
        try:
            fields["digest"] = digest if len(digest) == 40 else base64.b32decode(digest.upper()).hex()
        except binascii.Error:
            return None
        if fields.get("warc-type") == "response" and hashlib.sha1(payload).hexdigest() != fields["digest"]:
            return None
    return stop + 4, fields, payload


def _member(data: bytes, at: int) -> tuple[bytes, int | None]:
    """Content of the gzip member at ``at`` as far as it can be read, and its end; None if it is damaged or cut short."""
    inflater, parts, size = zlib.decompressobj(31), [], MEMBER_PART
    while not inflater.eof and at < len(data):
        before = inflater.copy()
        try:
            parts.append(inflater.decompress(data[at : at + size]))
        except zlib.error:
            if size == 1:
                break
            # Byte by byte, everything before the damage comes out.
            inflater, size = before, 1
            continue
        at = min(at + size, len(data))
    return b"".join(parts), at - len(inflater.unused_data) if inflater.eof else None


def _packed_end(data: bytes, at: int, size: int) -> int:
    """Where the first ``size`` bytes of the content of the gzip member at ``at`` end in ``data``."""
    inflater = zlib.decompressobj(31)
    inflater.decompress(memoryview(data)[at:], size)
    return len(data) - len(inflater.unconsumed_tail or inflater.unused_data)


def salvage(data: bytes, packed: bool = True) -> Iterator[tuple[int, int, dict | None, bytes]]:
    """(start, stop, header fields, payload) of each record, and (start, stop, None, b"") of each gap between.

    What stands in a gzip member has the place of the member.  Of a member that
    is damaged or cut short, that is the part up to its last whole record.
    Without ``packed``, gzip members are not looked for.
    """
    at = gap = 0
    while at < len(data):
        stop, found = None, iter(())
        if packed and data.startswith(MEMBER, at):
            content, stop = _member(data, at)
            if stop is None:
                size = max((end for _, end, fields, _ in salvage(content, False) if fields is not None), default=0)
                content, stop = content[:size], _packed_end(data, at, size) if size else None
            # A member without any record is a gap like other damage.
            found = (row[2:] for row in salvage(content, False) if row[2] is not None or row[1] - row[0] < len(content))
        elif record := _record(data, at):
            stop, found = record[0], iter([record[1:]])
        if first := next(found, None):
            if gap < at:
                yield gap, at, None, b""
            yield at, stop, *first
            yield from ((at, stop, *row) for row in found)
            gap = stop
        if stop is None:
            version = VERSION.search(data, at + 1)
            nexts = [p for p in (version.start() if version else -1, data.find(MEMBER, at + 1) if packed else -1) if p >= 0]
            stop = min(nexts, default=len(data))
        at = stop
    if gap < len(data):
        yield gap, len(data), None, b""


def read_archives(spark: SparkSession, path: str, with_payload: bool = False) -> DataFrame:
    """Every record of the archives below ``path``, and every gap as a row of type "quarantined".

    ``at`` and ``bytes`` say where a row stands in its file; all rows from one
    gzip member have the member's place.  Size and digest
    are those of the whole payload, also for revisits, which don't repeat it.
    Each file is read by one task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows = []
                for start, stop, fields, payload in salvage(content.as_buffer().to_pybytes()):
                    row = {"file": path.as_py(), "at": start, "bytes": stop - start, "type": "quarantined"}
                    if fields is not None:
                        row |= {
                            "type": fields.get("warc-type"),
                            "record_id": fields.get("warc-record-id"),
                            "target_uri": fields.get("warc-target-uri"),
                            "refers_to": fields.get("warc-refers-to"),
                            "payload_bytes": int(fields.get("payload-length", len(payload))),
                            "payload_digest": fields.get("digest") or hashlib.sha1(payload).hexdigest(),
                            "payload": payload,
                        }
                    rows.append(row)
                    if len(rows) == 1000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    kinds = {"string": pa.string(), "bigint": pa.int64()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in RECORD.split(", "))])
    if with_payload:
        schema = schema.append(pa.field("payload", pa.binary()))
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(run, RECORD + ", payload binary" * with_payload)
