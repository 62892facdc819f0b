"""Web archives (WARC 1.1) written and read back, long records in segments.

A record longer than a segment goes on in continuation records, which may be far apart.
Reading groups them by the identifier of their origin, puts them in order, checks the total
length and undoes the chunked transfer coding.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeworks.session import scratch_path

#: Bytes of a record's block that go into one record.
SEGMENT = 1 << 15
#: Bytes of a chunk of the transfer coding.
CHUNK = 1 << 13
#: Records of one archive file, which is read in one piece.
FILE_RECORDS = 2000
#: Ends a record.
RECORD_END = "\r\n\r\n"

_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_RECORD = "type string, id string, origin string, segment int, total long, refers_to string, digest string, block binary"


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes) -> bytes:
    """A payload in the chunked transfer coding."""
    parts = [payload[i:i + CHUNK] for i in range(0, len(payload), CHUNK)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in [*parts, b""])


def unchunked(body: bytes) -> bytes | None:
    """The payload of a chunked body; null if its framing is broken."""
    out, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        try:
            size = int(body[at:end].split(b";")[0], 16)
        except ValueError:
            return None
        if size == 0:
            return b"".join(out)
        out.append(body[end + 2:end + 2 + size])
        at = end + 2 + size + 2
        if size < 0 or body[at - 2:at] != b"\r\n":
            return None
    return None


def records_of(page_id: int, url: str | None, html: bytes | None, refers_to: int | None) -> Iterator[bytes]:
    """A page's records without their ends; a revisit has no payload of its own."""
    name = f"<urn:page:{page_id}>"
    fields = {"WARC-Target-URI": "".join((url or "about:blank").split()), "WARC-Payload-Digest": f"sha1:{digest(html or b'')}"}
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    block = _HTTP + (chunked(html or b"") if refers_to is None else b"")
    parts = [block[i:i + SEGMENT] for i in range(0, len(block), SEGMENT)]
    for number, part in enumerate(parts, 1):
        own = {"WARC-Type": "revisit" if refers_to is not None else "response", "WARC-Record-ID": name} | fields
        if number > 1:
            own = {"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:page:{page_id}:{number}>", "WARC-Segment-Origin-ID": name}
        if len(parts) > 1:
            own["WARC-Segment-Number"] = str(number)
        if number == len(parts) > 1:
            own["WARC-Segment-Total-Length"] = str(len(block))
        own |= {"WARC-Date": "2024-01-01T00:00:00Z", "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(part))}
        yield "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in own.items()), "\r\n"]).encode() + part


def parse(archive: bytes) -> Iterator[dict]:
    """The records of an archive, in order."""
    at = 0
    while (end := archive.find(b"\r\n\r\n", at)) >= 0:
        fields = dict(line.split(": ", 1) for line in archive[at:end].decode().split("\r\n")[1:])
        size = int(fields["Content-Length"])
        total = fields.get("WARC-Segment-Total-Length")
        yield {"type": fields["WARC-Type"], "id": fields["WARC-Record-ID"],
               "origin": fields.get("WARC-Segment-Origin-ID", fields["WARC-Record-ID"]), "segment": int(fields.get("WARC-Segment-Number", 1)),
               "total": None if total is None else int(total), "refers_to": fields.get("WARC-Refers-To"),
               "digest": fields.get("WARC-Payload-Digest"), "block": archive[end + 4:end + 4 + size]}
        at = end + 4 + size + len(RECORD_END)


def revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``page_id`` and ``refers_to`` of pages whose payload a page with a larger number has too."""
    hashed = pages.where(F.coalesce(F.octet_length("html"), F.lit(0)) >= least_bytes).select("page_id", F.sha1(F.coalesce("html", F.lit("")).cast("binary")).alias("hash"))
    last = hashed.groupBy("hash").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return hashed.join(last, "hash").where("page_id != refers_to").select("page_id", "refers_to")


def write(spark: SparkSession, pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write a record for each page (``page_id``, ``url``, ``html``) to gzipped archives in ``path``.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the largest number
    is a response and the others revisit it. Null payloads count as empty. Rows with a null
    ``page_id`` are left out, and of rows with the same one, one stays.
    """
    pages = pages.selectExpr("cast(page_id as long) page_id", "url", "html").where("page_id is not null")
    if not pages.groupBy("page_id").count().where("count > 1").isEmpty():
        pages = pages.dropDuplicates(["page_id"])
    again = scratch_path(spark, "revisits")
    revisits(pages, least_bytes).write.parquet(again)  # once written, its size decides how it is joined

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (batch.column("page_id"), batch.column("url"), batch.column("html").cast(pa.binary()), batch.column("refers_to"))
            out = [r for row in zip(*(c.to_pylist() for c in columns), strict=True) for r in records_of(*row)]
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["value"])

    rows = pages.join(spark.read.parquet(again), "page_id", "left").select("page_id", "url", "html", "refers_to")
    rows.mapInArrow(records, "value binary").select(F.col("value").cast("string")).write.option("lineSep", RECORD_END).option("maxRecordsPerFile", FILE_RECORDS).option("compression", "gzip").text(path)


def read(spark: SparkSession, path: str) -> DataFrame:
    """``id``, ``type``, ``refers_to``, ``digest`` and ``payload`` of all records in archives.

    Segments are put together; if one is missing or repeated, the framing is broken or the
    digest is another, the payload is null. A revisit's payload is empty.
    """

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string(), pa.string(), pa.string(), pa.int32(), pa.int64(), pa.string(), pa.string(), pa.binary()]
        names = [c.split()[0] for c in _RECORD.split(", ")]
        for batch in batches:
            for archive in batch.column("content"):
                packed = archive.as_py()
                found = list(parse(gzip.decompress(packed) if packed[:2] == b"\x1f\x8b" else packed))
                yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in found], k) for n, k in zip(names, kinds, strict=True)], names)

    def payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for kind, named, block in zip(*(batch.column(c).to_pylist() for c in ("type", "digest", "block")), strict=True):
                head, _, body = (block or b"").partition(b"\r\n\r\n")
                coded = b"transfer-encoding: chunked" in head.lower()
                payload = None if block is None else b"" if kind == "revisit" else unchunked(body) if coded else body
                right = payload is None or kind == "revisit" or named in (None, f"sha1:{digest(payload)}")
                out.append(payload if right else None)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(out, pa.binary())], [*batch.schema.names[:-1], "payload"])

    parts = spark.read.format("binaryFile").load(path).select("content").mapInArrow(records, _RECORD)
    first = lambda c: F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c)
    whole = parts.groupBy("origin").agg(
        first("type"), first("refers_to"), first("digest"), F.max("total").alias("total"), F.max("segment").alias("last"),
        F.sort_array(F.collect_list(F.struct("segment", "block"))).alias("parts"))
    joined = F.expr("array_join(transform(parts, p -> hex(p.block)), '')")
    block = F.when(F.size("parts") == 1, F.col("parts")[0]["block"]).otherwise(F.unhex(joined))
    right = (F.size("parts") == F.col("last")) & ((F.size("parts") == 1) & F.col("total").isNull() | (F.octet_length("block") == F.col("total")))
    return whole.withColumn("block", block).select(
        F.col("origin").alias("id"), "type", "refers_to", "digest", F.when(right, F.col("block")).alias("block")).mapInArrow(
        payloads, "id string, type string, refers_to string, digest string, payload binary")
