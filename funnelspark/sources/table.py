"""Parquet tables with atomic commits.

Spark can't overwrite Parquet files that it is reading, and a plain overwrite that fails halfway
loses the table. So Spark writes each change to a new folder, and a small manifest then lists the
folders that make up the table. File listing and pruning are left to Spark.

    <table>/data/_write=<number>/_attempt=<id>/[<column>=<value>/]
    <table>/versions/0000000001.json

A job that fails before its manifest is published leaves the table unchanged. Files are never
modified or deleted. A table supports only one writer at a time.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnelspark.errors import TableError
from funnelspark.operators.joins import lookup
from funnelspark.session import default_settings, new_scratch_path, tune_session
from funnelspark.sources.folder import Folder
from funnelspark.sources.raw import create_literal_df
from funnelspark.sources.schemas import INT, TEXT, build_schema

log = logging.getLogger(__name__)

_WRITE_METADATA_SCHEMA = build_schema(_write=INT, _attempt=TEXT)
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Writing many small partitions is slow regardless of data size, so spread them across tasks.
_SMALL_PARTITION_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"
}


@dataclass(frozen=True)
class TableSnapshot:
    """A table's data folders, oldest first. Partition values are strings, or None for null.

    When `keys` is set, each write supersedes all earlier rows with the same keys (merge-on-read),
    so a merge only needs to write its own batch.
    """

    spark: SparkSession
    root: str
    schema: StructType
    partition_by: str | None = None
    keys: tuple[str, ...] = ()
    folders: tuple[str, ...] = ()

    def read(self) -> DataFrame:
        """Return the current rows. The first write, usually the largest, is never aggregated."""
        df, writes = self._scan(), self.writes()
        if self.keys and len(writes) > 1:
            updates = replace(self, folders=self.folders[len(writes[0].folders) :])
            latest_df = (
                updates._scan().groupBy(*self.keys).agg(F.max("_write").alias("_last"))
            )
            is_superseded = F.col("_write") < F.col("_last")
            df = lookup(
                df, latest_df, self.keys, "anti", nulls_match=True, where=is_superseded
            )
        return df.selectExpr(*(f"`{name}`" for name in self.schema.names))

    def every_row(self) -> DataFrame:
        """Return all rows, including superseded ones, which avoids a join."""
        return replace(self, keys=()).read()

    def last_write(self) -> int:
        """Return the latest write ID, or 0 if there are no writes."""
        return _parse_write_id(self.folders[-1]) if self.folders else 0

    def plus(self, rows: DataFrame, write_id: int | None = None) -> TableSnapshot:
        """Write `rows` to new folders, which stay invisible to readers until `Table.commit`."""
        folder = f"data/_write={write_id or self.last_write() + 1}/_attempt={uuid.uuid4().hex}"
        if not self.partition_by:
            rows.write.parquet(f"{self.root}/{folder}")
            return replace(self, folders=(*self.folders, folder))
        # Rebalance so that small partitions get one file and large ones are split across tasks.
        with default_settings(rows.sparkSession, _SMALL_PARTITION_SETTINGS):
            writer = rows.hint("rebalance", self.partition_by).write.partitionBy(
                self.partition_by
            )
            writer.parquet(f"{self.root}/{folder}")
        new_folders = Folder(self.spark, self.root).names(f"{folder}/*=*")
        return replace(self, folders=(*self.folders, *new_folders))

    def writes(self) -> list[TableSnapshot]:
        """Return one snapshot per write, containing that write's remaining folders."""
        folders_by_write: dict[int, list[str]] = {}
        for folder in self.folders:
            folders_by_write.setdefault(_parse_write_id(folder), []).append(folder)
        return [
            replace(self, folders=tuple(folders))
            for folders in folders_by_write.values()
        ]

    def partitions(self) -> set[str | None]:
        """Return the partition values without scanning any data."""
        return {_parse_partition_value(folder) for folder in self.folders}

    def in_partitions(self, predicate: Callable[[str | None], bool]) -> TableSnapshot:
        """Return a snapshot pruned to the partitions that satisfy `predicate`."""
        return replace(
            self,
            folders=tuple(
                f for f in self.folders if predicate(_parse_partition_value(f))
            ),
        )

    def rewritten(self, rows: DataFrame) -> TableSnapshot:
        """Write a snapshot that contains only `rows`, with the same partitioning and keys."""
        return replace(self, schema=rows.schema.toNullable(), folders=()).plus(rows)

    def _scan(self) -> DataFrame:
        schema = StructType([*self.schema, *_WRITE_METADATA_SCHEMA])
        if not self.folders:
            return create_literal_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", f"{self.root}/data")
        return reader.parquet(*(f"{self.root}/{folder}" for folder in self.folders))


def _parse_write_id(folder: str) -> int:
    return int(folder.split("/")[1].partition("=")[2])


def _parse_partition_value(folder: str) -> str | None:
    value = folder.split("/")[3].partition("=")[2]
    return None if value == _NULL_PARTITION else unquote(value)


class Table:
    """A handle to a versioned table, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = tune_session(spark)
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        self._version, self._record = 0, {}

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._latest())

    def content(self) -> TableSnapshot:
        """Return the current snapshot, which stays readable after later commits."""
        if not (manifest := self._latest()):
            raise TableError(f"there is no table at {self.path}")
        empty = self.empty(
            StructType.fromJson(manifest["schema"]), manifest["partition_by"]
        )
        return replace(
            empty, keys=tuple(manifest["keys"]), folders=tuple(manifest["folders"])
        )

    def empty(
        self,
        schema: StructType,
        partition_by: str | None = None,
        keys: Sequence[str] = (),
    ) -> TableSnapshot:
        """Return an empty snapshot for initializing the table."""
        return TableSnapshot(
            self.spark, self.path, schema.toNullable(), partition_by, tuple(keys)
        )

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        return self.content().read()

    def progress(self) -> dict:
        """Return the progress metadata committed by loads, such as the last `batch`."""
        return self._latest().get("progress", {})

    def last_batch(self) -> int | None:
        """Return the ID of the last committed load or streaming batch."""
        return self.progress().get("batch")

    def has_batch(self, batch_id: int | None) -> bool:
        """Return whether the given batch has already been committed."""
        last_batch_id = None if batch_id is None else self.last_batch()
        return last_batch_id is not None and batch_id <= last_batch_id

    def commit(self, snapshot: TableSnapshot, **progress) -> None:
        """Atomically commit `snapshot` and update the progress metadata."""
        progress_updates = {
            name: value for name, value in progress.items() if value is not None
        }
        self._publish(snapshot, self.progress() | progress_updates)

    def replace(
        self, rows: DataFrame, partition_by: str | None = None, **progress
    ) -> DataFrame:
        """Overwrite the table with `rows` and `progress`, and return the stored rows."""
        snapshot = self.empty(rows.schema, partition_by).plus(rows)
        self._publish(snapshot, progress)
        return snapshot.read()

    def obsolete_folders(self) -> list[str]:
        """List the folders used only by earlier versions or interrupted jobs."""
        snapshot = self.content()
        writes = {"/".join(folder.split("/")[:3]) for folder in snapshot.folders}
        unused = set(self._folder.names("data/*/*")) - writes
        for write in writes if snapshot.partition_by else ():
            unused |= set(self._folder.names(f"{write}/*=*")) - set(snapshot.folders)
        return sorted(f"{self.path}/{folder}" for folder in unused)

    def _latest(self) -> dict:
        """Return the latest manifest. Versions are contiguous, so probe instead of listing them."""
        cached_version, step = self._version, 1
        while step:
            if self._folder.has(_version_file_path(self._version + step)):
                self._version, step = self._version + step, step * 2
            else:
                step //= 2
        if self._version > cached_version:
            self._record = json.loads(
                self._folder.read_text(_version_file_path(self._version))
            )
        return self._record

    def _publish(self, snapshot: TableSnapshot, progress: dict) -> None:
        self._latest()
        manifest = {
            "schema": snapshot.schema.jsonValue(),
            "partition_by": snapshot.partition_by,
            "keys": snapshot.keys,
            "folders": snapshot.folders,
            "progress": progress,
        }
        self._folder.publish_text(
            _version_file_path(self._version + 1), json.dumps(manifest)
        )
        self._version, self._record = self._version + 1, manifest


def _version_file_path(version: int) -> str:
    return f"versions/{version:010d}.json"


class Warehouse:
    """A folder of tables. Defaults to a new folder in shared storage if no path is given."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = tune_session(spark)
        self.path = path or new_scratch_path(spark, "warehouse")
        if not path:
            log.info("no warehouse was given, so tables go to %s", self.path)

    def schema(self, name: str) -> Warehouse:
        """Return a namespace in a subfolder, to avoid table name collisions."""
        return Warehouse(self.spark, f"{self.path}/{name}")

    def table(self, name: str) -> Table:
        """Return a handle to the named table."""
        return Table(self.spark, f"{self.path}/{name}")

    def read(self, name: str) -> DataFrame:
        """Return the current rows of the named table."""
        return self.table(name).read()

    def store(self, name: str, rows: DataFrame) -> DataFrame:
        """Create or replace a table and return its stored rows."""
        return self.table(name).replace(rows)
