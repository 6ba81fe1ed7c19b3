"""Web archives: pages written as WARC records, and read back as captures.

A capture is three records: the request, the response (or a revisit of an
earlier response with the same payload) and metadata.  The first and the last
name the response in ``WARC-Concurrent-To``; reading joins them on it.

Archives are written by Spark as gzip files of WARC 1.1 records.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placestat.llm.tables import table
from placestat.session import new_work_dir

VERSION = "WARC/1.1\r\n"
LINE = "\r\n"
#: Digits of base 32 as Spark writes them, and as digests have them.
BASE_32 = ("0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: Column) -> Column:
    """Base 32 SHA-1, five hexadecimal digits giving four at a time."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), *BASE_32)


def _record_id(kind: str, *of: Column) -> Column:
    """A record's identifier, the same whenever the same capture is written."""
    digest = F.md5(F.concat_ws("|", F.lit(kind), *(F.coalesce(c.cast("string"), F.lit("")) for c in of)))
    parts = [F.substring(digest, start, length) for start, length in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _record(block: Column, **headers: Column | str | None) -> Column:
    """A record without the blank lines after it; headers that are null are left out."""
    lines = [F.concat(F.lit(name.replace("_", "-") + ": "), F.lit(v) if isinstance(v, str) else v) for name, v in headers.items()]
    length = F.concat(F.lit("Content-Length: "), F.octet_length(block))
    return F.concat(F.lit(VERSION), F.concat_ws(LINE, *lines, length), F.lit(LINE * 2), block)


def write_archives(
    pages: DataFrame,
    path: str,
    page_id: str = "page_id",
    url: str = "url",
    payload: str = "html",
    least_revisit: int = 0,
    date: datetime | None = None,
) -> None:
    """Write a capture of every page to a new folder of ``.gz`` archives.

    Of pages with equal payloads of ``least_revisit`` bytes or more, that with
    the smallest id is stored in full and the others revisit it; rows that tie
    for the smallest id are all stored.  A null payload is an empty one, a null
    id comes after all others, line breaks in a url are dropped.
    """
    found = pages.select(
        F.col(page_id).alias("page_id"),
        F.regexp_replace(F.col(url), r"[\r\n]", "").alias("url"),
        F.coalesce(F.col(payload), F.lit("")).alias("payload"),
    ).withColumn("digest", payload_digest(F.col("payload")))
    shared = found.filter(F.octet_length("payload") >= least_revisit).groupBy("digest")
    shared = shared.agg(F.min("page_id").alias("original"), F.count("*").alias("n")).filter("n > 1 and original is not null")
    found = found.join(shared.select("digest", "original"), "digest", "left")
    revisit = F.col("original").isNotNull() & ~F.col("original").eqNullSafe(F.col("page_id"))

    name, original = _record_id("response", F.col("page_id"), F.col("digest")), _record_id("response", F.col("original"), F.col("digest"))
    common = {"WARC_Date": f"{date or datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}", "WARC_Target_URI": F.col("url")}
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "), F.octet_length("payload"), F.lit(LINE * 2))
    request = F.concat(F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(f" HTTP/1.1{LINE * 2}"))
    fields = F.concat_ws(LINE, F.concat(F.lit("page-id: "), "page_id"), F.when(revisit, F.concat(F.lit("refers-to-page: "), "original")), F.lit(""))
    records = F.array(
        _record(request, WARC_Type="request", WARC_Record_ID=_record_id("request", F.col("page_id"), F.col("digest")), WARC_Concurrent_To=name, **common, Content_Type="application/http;msgtype=request"),
        _record(
            F.when(revisit, http).otherwise(F.concat(http, "payload")),
            WARC_Type=F.when(revisit, "revisit").otherwise("response"),
            WARC_Record_ID=name,
            WARC_Refers_To=F.when(revisit, original),
            WARC_Profile=F.when(revisit, SAME_PAYLOAD),
            WARC_Payload_Digest=F.concat(F.lit("sha1:"), "digest"),
            **common,
            Content_Type="application/http;msgtype=response",
        ),
        _record(fields, WARC_Type="metadata", WARC_Record_ID=_record_id("metadata", F.col("page_id"), F.col("digest")), WARC_Concurrent_To=name, **common, Content_Type="application/warc-fields"),
    )
    found.select(F.explode(records)).write.option("lineSep", LINE * 2).option("compression", "gzip").text(path)


RECORD = "type string, id string, concurrent_to string, refers_to string, uri string, date string, digest string, payload_bytes long, payload string, fields map<string,string>"


def _named_lines(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(b":") for line in lines.split(b"\r\n") if line)
    return {name.decode().lower(): value.strip().decode() for name, _, value in pairs}


def _parse(head: dict[str, str], block: bytes) -> tuple:
    """The columns of one record; a stored payload is measured and hashed anew."""
    kind, payload, fields = head["warc-type"], None, {}
    digest, size = head.get("warc-payload-digest", "").removeprefix("sha1:") or None, None
    if kind in ("response", "revisit"):
        http, _, body = block.partition(b"\r\n\r\n")
        size = int(_named_lines(http.partition(b"\r\n")[2])["content-length"])
        if kind == "response":
            payload, size, digest = body.decode(), len(body), base64.b32encode(hashlib.sha1(body).digest()).decode()
    elif kind == "metadata":
        fields = _named_lines(block)
    names = ("warc-record-id", "warc-concurrent-to", "warc-refers-to", "warc-target-uri", "warc-date")
    return (kind, *(head.get(name) for name in names), digest, size, payload, list(fields.items()))


def read_records(spark: SparkSession, path: str, kinds: tuple[str, ...]) -> DataFrame:
    """The records of these types in a folder of archives, one by one.

    Files are cut where a record begins; a payload that holds such a line itself
    is put together again by its length.
    """
    types = [pa.string()] * 7 + [pa.int64(), pa.string(), pa.map_(pa.string(), pa.string())]
    names = [column.split()[0] for column in RECORD.split(", ")]

    def rows(parts: Iterator[bytes]) -> Iterator[tuple]:
        begun = b""
        for part in parts:
            begun = begun + VERSION.encode() + part if begun else part
            lines, _, rest = begun.partition(b"\r\n\r\n")
            if not begun:
                continue
            head = _named_lines(lines)
            if len(rest) >= int(head["content-length"]):
                if head["warc-type"] in kinds:
                    yield _parse(head, rest[: int(head["content-length"])])
                begun = b""
        if begun:
            raise ValueError(f"an archive ends within a record: {begun[:200]!r}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, size = [], 0
        for row in rows(part.as_buffer().to_pybytes() for batch in batches for part in batch.column(0)):
            done.append(row)
            size += 1000 + (row[7] or 0)
            if size > 4 << 20:
                yield batch_of(done)
                done, size = [], 0
        yield batch_of(done)

    def batch_of(done: list[tuple]) -> pa.RecordBatch:
        columns = zip(*done, strict=True) if done else [()] * len(types)
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    parts = spark.read.option("lineSep", VERSION).text(path).select(F.col("value").cast("binary"))
    return parts.mapInArrow(run, RECORD)


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """One nested row per capture: ``response``, ``request`` and ``metadata``.

    A response without one of the others has null there.
    """
    whole = read_records(spark, path, ("response", "revisit"))
    response = [F.col(c) for c in ("type", "id", "refers_to", "uri", "date", "digest", "payload_bytes", "payload")]
    asked = read_records(spark, path, ("request",)).select(F.col("concurrent_to").alias("for_request"), F.struct("id", "uri", "date").alias("request"))
    about = read_records(spark, path, ("metadata",)).select(F.col("concurrent_to").alias("for_metadata"), F.struct("id", "fields").alias("metadata"))
    whole = whole.join(asked.dropDuplicates(["for_request"]), F.col("id") == F.col("for_request"), "left")
    whole = whole.join(about.dropDuplicates(["for_metadata"]), F.col("id") == F.col("for_metadata"), "left")
    return whole.select(F.struct(*response).alias("response"), "request", "metadata")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives, and tell per page how its payload is stored."""
    path = new_work_dir(spark, "archives")
    write_archives(table(spark, data_dir, "pages"), path)
    fields = F.col("metadata.fields")
    return read_captures(spark, path).select(
        fields["page-id"].cast("long").alias("page_id"),
        F.col("response.payload_bytes").alias("payload_bytes"),
        F.col("response.digest").alias("payload_digest"),
        F.col("response.type").alias("record_type"),
        fields["refers-to-page"].cast("long").alias("refers_to"),
    )
