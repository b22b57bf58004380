"""Write pages to WARC 1.1 files and read individual records by byte range."""

import base64
import hashlib
import json
import string
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from funnelspark.llm.batches import BATCH_BYTES, rebatch_by_bytes
from funnelspark.llm.storage import MemberReader, MemberWriter
from funnelspark.operators.joins import broadcast_if_fits, lookup
from funnelspark.session import materialize
from funnelspark.sources.folder import Folder

FILE_BYTES = 2**30
# Records in the same file range of this size are read sequentially by a single task.
READ_RANGE_BYTES = 2**20

CAPTURE_SCHEMA = "page_id long, url string, file string, offset long, length long"
RECORD_SCHEMA = (
    "page_id long, url string, record_type string, payload_bytes long, payload_digest string,"
    " refers_to long, refers_to_url string, payload binary"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_END_OF_HEADERS = b"\r\n\r\n"


def write_records(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write one WARC record per (`page_id`, `url`, `html`) row and return the record locations.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the highest
    id is stored as a response, and the rest as revisits that refer to it. Each record is a separate
    gzip member. Every task attempt writes new files, and only locations from the attempt that Spark
    accepts are returned.

    Null html is written as an empty payload. Null ids sort lowest, and rows tied for the highest id
    are all stored as responses. Ids and URLs, including null or malformed ones, are preserved
    exactly in an extension header. Empty input writes no files. Other columns are ignored.
    """
    folder = Folder(pages.sparkSession, folder).path
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select(
        F.col("page_id").cast("long"),
        "url",
        F.coalesce("html", F.lit("")).alias("text"),
    ).withColumn("content", F.sha2("text", 256))
    originals = materialize(
        pages.where(F.octet_length("text") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(F.struct("page_id", "url")).alias("last"), F.count("*").alias("pages")
        )
        .where("pages > 1 AND last.page_id IS NOT NULL")
        .selectExpr(
            "content", "last.page_id AS original_id", "last.url AS original_url"
        )
    )
    schema = to_arrow_schema(StructType.fromDDL(CAPTURE_SCHEMA))

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with MemberWriter(folder, "warc.gz", file_bytes) as writer:
            for batch in rebatch_by_bytes(batches, BATCH_BYTES):
                payloads = batch["text"].cast(pa.large_binary()).to_pylist()
                pages = zip(
                    batch.drop_columns("text").to_pylist(), payloads, strict=True
                )
                locations = [
                    writer.write(_record(page, payload, date))
                    for page, payload in pages
                ]
                columns = [
                    batch["page_id"],
                    batch["url"],
                    *zip(*locations, strict=True),
                ]
                yield pa.record_batch(columns, schema=schema)

    resolved = lookup(pages, broadcast_if_fits(originals), ["content"])
    return materialize(
        resolved.drop("content").mapInArrow(write_partition, CAPTURE_SCHEMA)
    )


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """Read the record at each (`file`, `offset`, `length`) location into `RECORD_SCHEMA`.

    Revisit records have a null `payload` but keep the size and base32 SHA-1 digest of the original.
    The job fails if a response payload doesn't match its digest.
    """
    folder = Folder(captures.sparkSession, folder).path
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        with MemberReader(folder) as reader:
            for batch in batches:
                for location in batch.to_pylist():
                    record = reader.read(**location)
                    records.append(parse_record(record))
                    if (buffered_bytes := buffered_bytes + len(record)) >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(records, schema)
                        records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, schema)

    # Without an explicit count, Spark sizes partitions by index entries, not the far larger records.
    num_partitions = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        captures.select("file", "offset", "length")
        .repartition(
            num_partitions, "file", F.floor(F.col("offset") / READ_RANGE_BYTES)
        )
        .sortWithinPartitions("file", "offset")
        .mapInArrow(read_partition, RECORD_SCHEMA)
    )


def parse_record(record: bytes) -> dict:
    """Parse an uncompressed WARC record into a dict of fields."""
    warc_head, _, body = record.partition(_END_OF_HEADERS)
    headers = _parse_headers(warc_head)
    http_head, _, payload = body[: int(headers["Content-Length"])].partition(
        _END_OF_HEADERS
    )
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = headers["WARC-Type"] == "response"
    if is_response and _digest(payload) != digest:
        raise ValueError(
            f"the payload of {headers['WARC-Record-ID']} doesn't match its digest"
        )
    page_id, url = json.loads(headers["Page"])
    refers_to, refers_to_url = json.loads(headers.get("Refers-To-Page", "[null, null]"))
    return {
        "page_id": page_id,
        "url": url,
        "record_type": headers["WARC-Type"],
        "payload_bytes": int(_parse_headers(http_head)["Content-Length"]),
        "payload_digest": digest,
        "refers_to": refers_to,
        "refers_to_url": refers_to_url,
        "payload": payload if is_response else None,
    }


def _record(page: dict, payload: bytes, date: str) -> bytes:
    is_response = page["original_id"] in (None, page["page_id"])
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _encode_headers("HTTP/1.1 200 OK", http_headers) + (
        payload if is_response else b""
    )
    headers = {
        "WARC-Type": "response" if is_response else "revisit",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Date": date,
        "WARC-Target-URI": _as_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "Page": json.dumps([page["page_id"], page["url"]]),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if not is_response:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To-Target-URI": _as_uri(page["original_url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page": json.dumps([page["original_id"], page["original_url"]]),
        }
    return _encode_headers("WARC/1.1", headers) + block + _END_OF_HEADERS


def _encode_headers(start_line: str, fields: dict) -> bytes:
    lines = [start_line, *(f"{name}: {value}" for name, value in fields.items())]
    return "\r\n".join(lines).encode() + _END_OF_HEADERS


def _parse_headers(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def _as_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=string.punctuation)


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()
