"""Write web pages as WARC archives and read them back.

Bodies are framed as HTTP chunks.  A record longer than a segment continues in
further records, which reading puts together again: they are grouped by the
identifier of their first record, ordered by segment number, and checked
against the total length before the chunks are decoded.  A page whose payload
another page also has is a revisit record without a body.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_CHUNK = 8192
#: Records per archive, so that archives stay small enough to be read whole.
_RECORDS_PER_FILE = 2000
_GAP = b"\r\n\r\n"
_DATE = "1970-01-01T00:00:00Z"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def frame_chunks(payload: bytes) -> bytes:
    """``payload`` in HTTP/1.1 chunked transfer coding."""
    parts = [payload[i:i + _CHUNK] for i in range(0, len(payload), _CHUNK)]
    return b"".join(b"%x\r\n%b\r\n" % (len(x), x) for x in parts) + b"0" + _GAP


def decode_chunks(body: bytes) -> bytes:
    """The payload of a chunked body; chunk extensions and trailers are ignored."""
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[line + 2:line + 2 + size])
        at = line + 4 + size


def _header(first: str, fields: dict) -> bytes:
    lines = (f"{k}: {' '.join(str(v).split())}" for k, v in fields.items() if v is not None)
    return "\r\n".join([first, *lines]).encode() + _GAP


def _records(page: dict, number: str, segment_bytes: int) -> Iterator[bytes]:
    """The WARC records of one page, each without the gap that follows it."""
    payload, revisit = (page["html"] or "").encode(), page["refers_to"] is not None
    http = {"Content-Type": "text/html; charset=utf-8"}
    if revisit:
        block = _header("HTTP/1.1 200 OK", http | {"Content-Length": len(payload)})
    else:
        block = _header("HTTP/1.1 200 OK", http | {"Transfer-Encoding": "chunked"}) + frame_chunks(payload)
    name, parts = f"<urn:record:{number}:1>", range(0, len(block), segment_bytes)
    for i, at in enumerate(parts, 1):
        part, several = block[at:at + segment_bytes], len(parts) > 1
        fields = {"WARC-Type": "continuation" if i > 1 else "revisit" if revisit else "response",
                  "WARC-Record-ID": f"<urn:record:{number}:{i}>", "WARC-Date": _DATE,
                  "WARC-Segment-Number": i if several else None, "WARC-Segment-Origin-ID": name if i > 1 else None,
                  "WARC-Segment-Total-Length": len(block) if several and i == len(parts) else None}
        if i == 1:
            fields |= {"WARC-Target-URI": page["url"], "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
                       "WARC-Refers-To": f"<urn:page:{page['refers_to']}>" if revisit else None,
                       "Page-ID": page["page_id"], "Content-Type": "application/http; msgtype=response"}
        yield _header("WARC/1.1", fields | {"Content-Length": len(part)}) + part


def write_archives(pages: DataFrame, folder: str, segment_bytes: int = 32768, revisit_bytes: int = 0) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) to gzipped archives in ``folder``.

    Of pages with equal payloads of at least ``revisit_bytes`` bytes, the one
    with the largest page_id is written in full and the others refer to it.  A
    null html is an empty payload.  Rows without a page_id, and further rows
    with the largest page_id, are written in full.  Other columns are ignored.
    """
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, row = TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                found = []
                for page in batch.slice(at, 256).to_pylist():
                    found += _records(page, f"{part}-{row}", segment_bytes)
                    row += 1
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["record"])

    pages = pages.select(F.col("page_id").cast("long"), "url", "html", F.sha1(F.coalesce("html", F.lit(""))).alias("sum"))
    long_enough = F.octet_length(F.coalesce("html", F.lit(""))) >= revisit_bytes
    shown = pages.where(long_enough).groupBy("sum").agg(F.max("page_id").alias("shown"), F.min("page_id").alias("least")) \
        .where("least < shown").select("sum", "shown")
    pages = pages.join(shown, "sum", "left").withColumn("refers_to", F.when(F.col("page_id") < F.col("shown"), F.col("shown")))
    (pages.select("page_id", "url", "html", "refers_to").mapInArrow(records, "record binary")
     .select(F.col("record").cast("string")).write.option("lineSep", _GAP.decode())
     .option("maxRecordsPerFile", _RECORDS_PER_FILE).option("compression", "gzip").text(folder))


_RECORD = ("origin string, segment long, total_length long, page_id long, url string, record_type string, "
           "refers_to long, payload_digest string, block binary")


def _page(name: str | None) -> int | None:
    return None if name is None else int(name.rsplit(":", 1)[1].rstrip(">"))


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [x.split()[0] for x in _RECORD.split(", ")]
    kinds = [{"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[x.split()[1]] for x in _RECORD.split(", ")]
    for batch in batches:
        for content in batch.column("content"):
            data, at, rows = zlib.decompress(content.as_buffer(), wbits=31), 0, []
            while at < len(data):
                head = data.index(_GAP, at)
                fields = dict(x.split(": ", 1) for x in data[at:head].decode().split("\r\n")[1:] if ": " in x)
                size = int(fields["Content-Length"])
                number, total, page = (None if fields.get(k) is None else int(fields[k])
                                       for k in ("WARC-Segment-Number", "WARC-Segment-Total-Length", "Page-ID"))
                rows.append((fields.get("WARC-Segment-Origin-ID", fields["WARC-Record-ID"]), number, total, page,
                             fields.get("WARC-Target-URI"), fields["WARC-Type"], _page(fields.get("WARC-Refers-To")),
                             fields.get("WARC-Payload-Digest", "").removeprefix("sha1:"), data[head + 4:head + 4 + size]))
                at = head + 4 + size + len(_GAP)
                if len(rows) == 256 or at >= len(data):
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                    rows = []


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        payloads, sizes, digests = [], [], []
        for block, kind, digest in zip(*(batch.column(c).to_pylist() for c in ("block", "record_type", "payload_digest"))):
            payload, size = None, None
            if block is not None:
                head, _, body = block.partition(_GAP)
                fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
                if kind == "revisit":
                    size = int(fields["Content-Length"])
                else:
                    payload = decode_chunks(body) if fields.get("Transfer-Encoding") == "chunked" else body
                    size, digest = len(payload), payload_digest(payload)
            payloads.append(payload)
            sizes.append(size)
            digests.append(digest)
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(sizes, pa.int64()), pa.array(digests, pa.string()),
             batch.column("record_type"), batch.column("refers_to"), pa.array(payloads, pa.binary())],
            ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"])


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Pages of WARC archives: page_id, url, payload_bytes, payload_digest, record_type, refers_to, payload.

    Size and digest of a response are those of its decoded payload.  A revisit
    has those of the page it refers to, and no payload.  Where segments are
    missing or their lengths don't add up, payload and size are null.
    """
    records = spark.read.format("binaryFile").load(folder).select("content").mapInArrow(_parse, _RECORD)
    one = lambda c: F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c)
    parts = records.where("segment is not null").groupBy("origin").agg(
        *(one(c) for c in ("page_id", "url", "record_type", "refers_to", "payload_digest")),
        F.max("total_length").alias("total_length"), F.max("segment").alias("last"), F.count("*").alias("parts"),
        F.array_sort(F.collect_list(F.struct("segment", "block"))).alias("found"))
    block = F.aggregate("found", F.lit(b""), lambda so_far, x: F.concat(so_far, x["block"]))
    whole = parts.withColumn("block", block).withColumn("block", F.when(
        (F.octet_length("block") == F.col("total_length")) & (F.col("last") == F.col("parts")), F.col("block")))
    columns = ["page_id", "url", "record_type", "refers_to", "payload_digest", "block"]
    return records.where("segment is null").select(columns).unionByName(whole.select(columns)).mapInArrow(
        _decode, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
                 "refers_to long, payload binary")
