"""A web archive with a two-level capture index.

    records/    WARC files
    blocks/     one line per capture, sorted by reversed-host URL key, in separately gzipped blocks
    directory/  Parquet with one row per block: its first and last key and its byte range

A lookup binary-searches the directory, reads and binary-searches the matching blocks, then reads
the records' byte ranges. No other data is read. Tasks access the folder through pyarrow.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import batched, groupby

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelspark.errors import TableError
from funnelspark.llm.storage import MemberReader, MemberWriter, file_system
from funnelspark.llm.urls import reversed_host, url_key
from funnelspark.llm.warc import CAPTURE_SCHEMA, FILE_BYTES, read_records, write_records
from funnelspark.operators.joins import lookup
from funnelspark.session import materialize
from funnelspark.sources.folder import Folder

BLOCK_LINES = 1000

_LOCATION_COLUMNS = ["file", "offset", "length"]
_LOCATION_SCHEMA = "file string, offset long, length long"


class WebArchive:
    """An indexed WARC archive. Its path must be accessible to all executors."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self.path = self._folder.path

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = 0,
        block_lines: int = BLOCK_LINES,
        file_bytes: int = FILE_BYTES,
    ) -> None:
        """Write the pages with `write_records` and build the index.

        The directory is committed last and marks the archive as complete, after which writes are
        rejected. Captures of a hot key can span any number of blocks and tasks.
        """
        if self._is_complete():
            raise TableError(f"{self.path} already holds an archive")
        captured_at = captured_at or datetime.now(UTC)
        captures = write_records(
            pages, f"{self.path}/records", captured_at, min_revisit_bytes, file_bytes
        )
        index_lines = captures.select(
            url_key(F.col("url")).alias("key"),
            F.to_json(F.struct("*")).alias("capture"),
        )
        directory = index_lines.orderBy("key", "capture").mapInArrow(
            partial(_write_blocks, f"{self.path}/blocks", block_lines, file_bytes),
            f"first_key string, last_key string, {_LOCATION_SCHEMA}",
        )
        directory.write.parquet(f"{self.path}/directory")

    def captures_of(self, urls: DataFrame) -> DataFrame:
        """Return the distinct index entries that match the key of any `url`."""
        key = url_key(F.col("url"))
        return self._search(urls, key, key)

    def captures_under(self, domains: DataFrame) -> DataFrame:
        """Return the distinct index entries for any `domain` or its subdomains on default ports."""
        host = reversed_host(F.col("domain"))
        # The host is followed by ')', or ',' for a subdomain. '-' sorts next, so it ends the range.
        matches = self._search(
            domains, F.concat(host, F.lit(")")), F.concat(host, F.lit("-"))
        )
        return matches.distinct()

    def records(self, captures: DataFrame) -> DataFrame:
        """Read the WARC records for the given index entries. See `read_records`."""
        return read_records(captures, f"{self.path}/records")

    def pages(self, captures: DataFrame) -> DataFrame:
        """Return `page_id`, `url` and `html` per index entry, resolving revisits to responses."""
        records = materialize(self.records(captures))
        revisits = records.where("record_type = 'revisit'").drop("payload")
        originals = revisits.selectExpr("refers_to AS page_id", "refers_to_url AS url")
        responses = self.records(
            self.captures_of(originals).join(originals, "page_id", "semi")
        )
        payloads = responses.where("record_type = 'response'").selectExpr(
            "page_id AS refers_to", "payload_digest", "payload"
        )
        resolved = lookup(
            revisits, payloads.distinct(), ["refers_to", "payload_digest"]
        )
        all_records = records.where("record_type = 'response'").unionByName(resolved)
        return all_records.select(
            "page_id", "url", F.col("payload").cast("string").alias("html")
        )

    def _search(self, requests: DataFrame, low: Column, high: Column) -> DataFrame:
        """Look up key ranges, sorted so that each batch reads only a small directory range."""
        if not self._is_complete():
            raise TableError(f"{self.path} holds no complete archive")
        ranges = (
            requests.select(low.alias("low"), high.alias("high"))
            .distinct()
            .orderBy("low")
        )
        search_directory = partial(_find_blocks, f"{self.path}/directory")
        blocks = ranges.mapInArrow(
            search_directory, f"{_LOCATION_SCHEMA}, low string, high string"
        )
        matches = (
            blocks.repartition("file", "offset")
            .sortWithinPartitions("file", "offset")
            .mapInArrow(
                partial(_search_blocks, f"{self.path}/blocks"), "capture string"
            )
        )
        return matches.select(
            F.from_json("capture", CAPTURE_SCHEMA).alias("entry")
        ).select("entry.*")

    def _is_complete(self) -> bool:
        return bool(self._folder.names("directory/_SUCCESS"))


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _to_record_batch(rows: Iterable[tuple], names: list[str]) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(column) for column in zip(*rows, strict=True)], names
    )


def _write_blocks(
    folder: str, block_lines: int, file_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    with MemberWriter(folder, "cdx.gz", file_bytes) as writer:
        for block in batched(_rows(batches), block_lines):
            location = writer.write(
                "".join(f"{key} {capture}\n" for key, capture in block).encode()
            )
            yield _to_record_batch(
                [(block[0][0], block[-1][0], *location)],
                ["first_key", "last_key", *_LOCATION_COLUMNS],
            )


def _find_blocks(
    directory: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, path = file_system(directory)
    for ranges in batched(_rows(batches), 10 * BLOCK_LINES):
        filters = [
            ("last_key", ">=", ranges[0][0]),
            ("first_key", "<=", max(h for _, h in ranges)),
        ]
        table = pq.read_table(path, filesystem=fs, filters=filters, use_threads=False)
        entries = sorted(_rows(table.to_batches()))
        first_keys, last_keys = [entry[0] for entry in entries], [
            entry[1] for entry in entries
        ]
        block_requests = (
            (*entry[2:], low, high)
            for low, high in ranges
            for entry in entries[
                bisect_left(last_keys, low) : bisect_right(first_keys, high)
            ]
        )
        for rows in batched(block_requests, 10 * BLOCK_LINES):
            yield _to_record_batch(rows, [*_LOCATION_COLUMNS, "low", "high"])


def _search_blocks(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    with MemberReader(folder) as reader:
        for location, requests in groupby(_rows(batches), lambda row: row[:3]):
            lines = reader.read(*location).decode().split("\n")[:-1]
            keys, captures = zip(*(line.split(" ", 1) for line in lines), strict=True)
            matches = [
                capture
                for *_, low, high in requests
                for capture in captures[
                    bisect_left(keys, low) : bisect_right(keys, high)
                ]
            ]
            yield pa.record_batch([pa.array(matches, pa.string())], ["capture"])
