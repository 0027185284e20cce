"""Web archives (WARC 1.1) in which repeated payloads are stored once.

Headers, not payloads, are shuffled by payload digest. The first page with a
payload keeps it as a ``response`` record, and the others become ``revisit``
records that name that response. The archives are written through Spark's text
writer, so they can lie in any storage Spark writes to, and a failed task
leaves nothing behind. They are compressed with gzip.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aforo.sources.storage import new_work_dir
from aforo.sources.tables import read_table

# A record is its header block, an empty line, its content and this end.
RECORD_END = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "urn:page:"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
RECORDS_SCHEMA = (
    "file string, offset long, record_id string, record_type string, target_uri string,"
    " payload_digest string, payload_bytes long, refers_to string, payload binary"
)


def base32_sha1(payload: Column) -> Column:
    """SHA-1 of a text's UTF-8 bytes in base32: five bytes make eight digits."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def resolve_revisits(headers: DataFrame, min_payload: int = 0) -> DataFrame:
    """Which records repeat an earlier payload.

    ``headers`` has page_id, uri, payload_digest and payload_bytes. Of records
    with equal digests and at least ``min_payload`` bytes, the smallest page_id
    is the original. Returns one row (page_id, payload_digest, original_id,
    original_uri) for each record that repeats it. Records without a page_id neither repeat others nor are repeated.
    """
    originals = (
        headers.where((F.col("payload_bytes") >= min_payload) & F.col("page_id").isNotNull())
        .groupBy("payload_digest")
        .agg(F.min(F.struct("page_id", "uri")).alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    return (
        headers.join(originals, "payload_digest")
        .where(F.col("page_id") > F.col("original.page_id"))
        .select(
            "page_id",
            "payload_digest",
            F.col("original.page_id").alias("original_id"),
            F.col("original.uri").alias("original_uri"),
        )
        # Dealt anew, so that the join may split a payload that a large share of all pages have.
        .repartition("page_id", "payload_digest")
        .distinct()
    )


def _header(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))


def write_archives(
    pages: DataFrame, path: str, min_payload: int = 0, fetched: datetime | None = None, records_per_file: int = 5000
) -> None:
    """Write a WARC record for each row (page_id, url, html) of ``pages`` to files in ``path``.

    A null html is an empty payload, and a row without a page_id is a response with
    an empty id. A null url becomes the record's own id, and control characters and
    spaces in a url are escaped. Without rows, the folder holds no record.
    """
    fetched = fetched or datetime.now(timezone.utc)
    date = F.lit(fetched.strftime("%Y-%m-%dT%H:%M:%SZ"))
    record_id = F.concat(F.lit(f"<{RECORD_ID}"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))
    payload = F.coalesce("html", F.lit(""))
    uri = F.coalesce(F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20"), F.translate(record_id, "<>", ""))
    records = pages.select(
        "page_id",
        uri.alias("uri"),
        payload.alias("payload"),
        base32_sha1(payload).alias("payload_digest"),
        F.octet_length(payload).cast("long").alias("payload_bytes"),
    )
    revisits = resolve_revisits(records.drop("payload"), min_payload)
    resolved = records.join(revisits, ["page_id", "payload_digest"], "left")
    repeated = F.col("original_id").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
        _header("Content-Length", F.col("payload_bytes").cast("string")),
        F.lit("\r\n"),
    )
    stored = F.when(repeated, F.lit("")).otherwise(F.col("payload"))
    refers = F.concat(
        _header("WARC-Profile", F.lit(REVISIT_PROFILE)),
        _header("WARC-Refers-To", F.concat(F.lit(f"<{RECORD_ID}"), F.col("original_id").cast("string"), F.lit(">"))),
        _header("WARC-Refers-To-Target-URI", F.col("original_uri")),
        _header("WARC-Refers-To-Date", date),
    )
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        _header("WARC-Type", F.when(repeated, F.lit("revisit")).otherwise(F.lit("response"))),
        _header("WARC-Record-ID", record_id),
        _header("WARC-Date", date),
        _header("WARC-Target-URI", F.col("uri")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        F.when(repeated, refers).otherwise(F.lit("")),
        _header("Content-Type", F.lit("application/http;msgtype=response")),
        _header("Content-Length", (F.octet_length(http) + F.octet_length(stored)).cast("string")),
        F.lit("\r\n"),
        http,
        stored,
    )
    writer = resolved.select(record.alias("value")).write.option("lineSep", RECORD_END)
    writer.option("maxRecordsPerFile", records_per_file).text(path, compression="gzip")


def _fields(block: bytes) -> dict[str, str]:
    lines = block.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def parse_archive(content: bytes, with_payload: bool = False) -> Iterator[dict]:
    """The records of one archive, once uncompressed, found by their Content-Length.

    The digest of a stored payload is computed from its bytes. A revisit record
    gives the digest and the length of the payload it stands for.
    """
    at = 0
    while at < len(content):
        body = content.index(b"\r\n\r\n", at) + 4
        header = _fields(content[at:body])
        end = body + int(header["content-length"])
        start = content.index(b"\r\n\r\n", body, end) + 4
        revisit = header["warc-type"] == "revisit"
        payload = content[start:end]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield {
            "offset": at,
            "record_id": header["warc-record-id"].strip("<>"),
            "record_type": header["warc-type"],
            "target_uri": header["warc-target-uri"],
            "payload_digest": header["warc-payload-digest"].removeprefix("sha1:") if revisit else digest,
            "payload_bytes": int(_fields(content[body:start])["content-length"]) if revisit else len(payload),
            "refers_to": header["warc-refers-to"].strip("<>") if revisit else None,
            "payload": payload if with_payload and not revisit else None,
        }
        at = end + len(RECORD_END)


def read_archives(spark: SparkSession, path: str, with_payload: bool = False) -> DataFrame:
    """Every record of the archives in ``path``: file, offset (in the uncompressed archive), record_id, record_type, target_uri,
    payload_digest, payload_bytes, refers_to and payload (null unless asked for, and for revisits)."""
    schema = pa.schema(
        [
            ("file", pa.string()),
            ("offset", pa.int64()),
            ("record_id", pa.string()),
            ("record_type", pa.string()),
            ("target_uri", pa.string()),
            ("payload_digest", pa.string()),
            ("payload_bytes", pa.int64()),
            ("refers_to", pa.string()),
            ("payload", pa.binary()),
        ]
    )

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows = [{"file": file} | record for record in parse_archive(gzip.decompress(content.as_py()), with_payload)]
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("path", "content").mapInArrow(parse, RECORDS_SCHEMA)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages of ``folder`` and list what the archives hold.

    Returns page_id, payload_bytes, payload_digest, record_type, refers_to (the
    page_id of the response that holds a revisit's payload), target_uri, file and offset.
    """
    path = new_work_dir(spark, "warc")
    write_archives(read_table(spark, folder, "pages"), path)

    def page(column: str) -> Column:
        return F.substring_index(column, ":", -1).try_cast("long")

    return read_archives(spark, path).select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
        "target_uri",
        "file",
        "offset",
    )
