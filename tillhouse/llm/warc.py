"""Web pages in WARC archives: written in segments, reassembled when read.

Payloads are stored as HTTP responses in chunked transfer framing. A record longer
than ``SEGMENT`` continues in further records, which name the first one, their number
and, in the last, the total length. Of pages with equal payloads one is a response,
and the others are revisits that refer to it.

Spark's text source writes and reads the archives, with a record for a line: records
end in two line breaks and begin with the version line. Chunks are cut within any
version line that a payload holds, so that it separates records only.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.session import new_run_root

VERSION = b"WARC/1.1"
END = b"\r\n\r\n"
SEGMENT = 1 << 20
CHUNK = 1 << 16
ID = "urn:page:"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes) -> bytes:
    """The payload in chunked transfer framing; no chunk holds the archive's version line."""
    out, at = [], 0
    cuts = [m.start() + 4 for m in re.finditer(re.escape(VERSION), payload)]
    for cut in [*cuts, len(payload)]:
        while at < cut:
            chunk = payload[at : min(cut, at + CHUNK)]
            out.append(b"%x\r\n%b\r\n" % (len(chunk), chunk))
            at += len(chunk)
    return b"".join([*out, b"0\r\n\r\n"])


def unchunked(body: bytes) -> bytes:
    """The payload within chunked transfer framing. Raises ValueError if the framing is broken."""
    out, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(out)
        at = line + 2 + size
        if body[at : at + 2] != b"\r\n":
            raise ValueError("a chunk has another length than it says")
        out.append(body[line + 2 : at])
        at += 2


def _record(kind: str, fields: dict[str, object], block: bytes) -> bytes:
    head = {"WARC-Type": kind, **fields, "Content-Length": len(block)}
    lines = [f"{k}: {v}".replace("\r", " ").replace("\n", " ") for k, v in head.items() if v is not None]
    return VERSION + b"\r\n" + "\r\n".join(lines).encode() + END + block


def page_records(
    page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, segment: int, date: str
) -> Iterator[bytes]:
    """The records of one page, each without the two line breaks that end it.

    A page without a page_id is named by its payload.
    """
    page_id = f"?{payload_digest(payload)}" if page_id is None else page_id
    name = f"<{ID}{page_id}>"
    url = url and url.replace(VERSION.decode(), "WARC%2F1.1")
    fields = {"WARC-Record-ID": name, "WARC-Date": date, "WARC-Target-URI": url, "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}"}
    http = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if refers_to is not None:
        fields["WARC-Refers-To"] = f"<{ID}{refers_to}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        yield _record("revisit", fields, f"{http}Content-Length: {len(payload)}\r\n\r\n".encode())
        return
    block = f"{http}Transfer-Encoding: chunked\r\n\r\n".encode() + chunked(payload)
    if len(block) <= segment:
        yield _record("response", fields, block)
        return
    yield _record("response", fields | {"WARC-Segment-Number": 1}, block[:segment])
    starts = range(segment, len(block), segment)
    for number, start in enumerate(starts, 2):
        more = {"WARC-Record-ID": f"<{ID}{page_id}:{number}>", "WARC-Date": date, "WARC-Segment-Origin-ID": name, "WARC-Segment-Number": number}
        if start == starts[-1]:
            more["WARC-Segment-Total-Length"] = len(block)
        yield _record("continuation", more, block[start : start + segment])


def revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """page_id and refers_to of every page whose payload a page with a larger page_id has too.

    Payloads below ``least_bytes`` are never revisits.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    each = pages.where(F.octet_length(payload) >= least_bytes).select("page_id", F.sha1(payload).alias("sha1"))
    last = each.groupBy("sha1").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return each.join(last, "sha1").where("page_id <> refers_to").select("page_id", "refers_to").distinct()


def write_archives(
    pages: DataFrame, folder: str, least_bytes: int = 0, segment: int = SEGMENT, at: dt.datetime | None = None
) -> None:
    """Writes a record for every page (page_id, url, html) as gzipped WARC files, dated ``at`` (now).

    The payload is the html in UTF-8; NULL is the empty payload. Other columns are ignored.
    Repeated rows give repeated records; longer ones than a segment are read back once.
    """
    date = (at or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                payload = (row["html"] or "").encode()
                found = [*page_records(row["page_id"], row["url"], payload, row["refers_to"], segment, date)]
                yield pa.record_batch([pa.array(found, pa.binary())], ["record"])

    pages = pages.select("page_id", "url", "html")
    records = pages.join(revisits(pages, least_bytes), "page_id", "left").mapInArrow(of, "record binary")
    lines = records.select(F.col("record").cast("string"))
    lines.write.option("lineSep", END.decode()).option("compression", "gzip").text(folder)


RECORD = (
    "type string, id string, origin string, number int, total long, refers_to string, digest string, block binary"
)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """The records of archives: their fields and blocks, checked against their stated lengths."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for record in batch.column("record").to_pylist():
                head, _, rest = record.partition(END)
                fields = {}
                for line in head.decode().split("\r\n"):
                    key, _, value = line.partition(":")
                    fields[key.lower()] = value.strip()
                size = int(fields["content-length"])
                if rest[size:] != END:
                    raise ValueError(f"record {fields.get('warc-record-id')} has another length than it says")
                number, total = (fields.get(f"warc-segment-{k}") for k in ("number", "total-length"))
                rows.append(
                    {
                        "type": fields["warc-type"],
                        "id": fields["warc-record-id"],
                        "origin": fields.get("warc-segment-origin-id", fields["warc-record-id"]),
                        "number": int(number) if number else None,
                        "total": int(total) if total else None,
                        "refers_to": fields.get("warc-refers-to"),
                        "digest": fields.get("warc-payload-digest"),
                        "block": rest[:size],
                    }
                )
            yield pa.RecordBatch.from_pylist(rows, schema)

    kinds = {"string": pa.string(), "int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in RECORD.split(", "))])
    lines = spark.read.option("lineSep", VERSION.decode() + "\r\n").text(folder).where("value <> ''")
    return lines.select(F.col("value").cast("binary").alias("record")).mapInArrow(of, RECORD)


def reassembled(records: DataFrame) -> DataFrame:
    """Whole records: the segments of each origin in the order of their numbers.

    Raises an error if a segment is missing or the total length is another than stated.
    """
    whole = records.where("number is null").drop("number", "total", "origin")
    first = F.col("number") == 1
    parts = (
        records.where("number is not null")
        .groupBy("origin")
        .agg(
            *[F.max(F.when(first, F.col(c))).alias(c) for c in ("type", "refers_to", "digest")],
            F.max("total").alias("total"),
            F.max("number").alias("last"),
            F.sort_array(F.collect_set(F.struct("number", "block"))).alias("segments"),
        )
    )
    size = F.aggregate("segments", F.lit(0).cast("long"), lambda n, s: n + F.octet_length(s["block"]))
    complete = (size == F.col("total")) & (F.size("segments") == F.col("last"))
    joined = F.unhex(F.array_join(F.transform("segments", lambda s: F.hex(s["block"])), ""))
    wrong = F.raise_error(F.concat(F.lit("segments are missing of record "), "origin")).cast("binary")
    block = F.when(F.coalesce(complete, F.lit(False)), joined).otherwise(wrong)
    return whole.unionByName(
        parts.select("type", F.col("origin").alias("id"), "refers_to", "digest", block.alias("block"))
    )


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """page_id, record_type, refers_to, payload_bytes, payload_digest and payload of every page.

    The payload of a revisit is NULL: it is that of the page it refers to. That of a
    response is decoded from its framing and must have the digest that its record states.
    """

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = lambda name: None if not name or ID + "?" in name else int(name.strip("<>").removeprefix(ID))
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                head, _, body = r["block"].partition(END)
                digest = r["digest"].removeprefix("sha1:")
                if r["type"] == "revisit":
                    payload, size = None, int(re.search(rb"(?i)content-length:\s*(\d+)", head)[1])
                else:
                    payload = unchunked(body) if re.search(rb"(?i)transfer-encoding:\s*chunked", head) else body
                    size = len(payload)
                    if payload_digest(payload) != digest:
                        raise ValueError(f"the payload of record {r['id']} has another digest than stated")
                rows.append((number(r["id"]), r["type"], number(r["refers_to"]), size, digest, payload))
            columns = zip(*rows, strict=True) if rows else [[]] * 6
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    text, long = pa.string(), pa.int64()
    schema = pa.schema(
        [("page_id", long), ("record_type", text), ("refers_to", long), ("payload_bytes", long), ("payload_digest", text), ("payload", pa.binary())]
    )
    kinds = "page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
    return reassembled(read_records(spark, folder)).mapInArrow(of, kinds)


def warc_job(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to archives and reads back what each record holds."""
    target = new_run_root(spark, "warc")
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), target)
    found = read_pages(spark, target)
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
