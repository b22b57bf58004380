"""Incremental load strategies for stored tables.

Each function writes only the rows passed to it and updates the table in a single commit, which also
records the given `progress`. Writes are idempotent: a call is a no-op if its progress names a
`batch` that is already committed, so a restarted job neither loses nor duplicates rows.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from funnelspark.errors import LoadModifiedError
from funnelspark.operators.changes import ChangeFeed, Load, latest_per_key
from funnelspark.operators.joins import lookup
from funnelspark.operators.quality import require_unique
from funnelspark.operators.schema_changes import (
    SchemaPolicy,
    conform_to_schema,
    evolve_schema,
)
from funnelspark.session import materialize
from funnelspark.sources.table import TableSnapshot, Table


def get_pending_loads(feed: ChangeFeed, table: Table) -> list[Load]:
    """Return the feed's loads that the table has not ingested yet, oldest first.

    Raises `LoadModifiedError` if a load has grown since ingestion, as the added rows would be lost.
    For a new table and an empty feed, returns one empty load so that the table is still created.
    """
    progress = table.progress()
    last_batch = progress.get("batch")
    ingested_sizes = progress.get("load_sizes", {})
    loads = feed.loads(after=last_batch)
    ingested = [
        load for load in loads if last_batch is not None and load.number <= last_batch
    ]
    current_sizes = ingested[-1].sizes if ingested and ingested_sizes else {}
    if modified := [
        load_no
        for load_no, size in current_sizes.items()
        if size > ingested_sizes.get(load_no, 0)
    ]:
        raise LoadModifiedError(modified, table.path)
    pending = loads[len(ingested) :]
    return pending if pending or table.exists() else [Load(feed)]


def watermark_condition(table: Table, column: str) -> Column | None:
    """Return a predicate for values of `column` strictly greater than the table's watermark.

    Returns None if the table doesn't exist or has no value yet. Values are compared in the stored
    column's type, so a timestamp exceeds a stored date only from the next day onwards.
    """
    if (watermark := _get_watermark(table, column)) is None:
        return None
    dtype = table.content().schema[column].dataType
    return F.col(column).cast(dtype) > F.lit(watermark).cast(dtype)


def filter_after_watermark(rows: DataFrame, table: Table, column: str) -> DataFrame:
    """Return the rows strictly after the table's watermark, or all rows if it has none.

    Late-arriving rows, rows equal to the watermark and nulls are skipped; a full refresh recovers
    them.
    """
    is_new = watermark_condition(table, column)
    return rows if is_new is None else rows.where(is_new)


def exclude_existing_rows(rows: DataFrame, table: Table) -> DataFrame:
    """Return the rows not already in the table, reading only their target partitions."""
    if not table.exists():
        return rows
    rows = materialize(rows)
    snapshot = table.content()
    if snapshot.partition_by:
        partitions_df = rows.select(
            F.col(snapshot.partition_by).cast("string")
        ).distinct()
        affected_partitions = {value for (value,) in partitions_df.collect()}
        snapshot = snapshot.in_partitions(lambda value: value in affected_partitions)
    existing_df = lookup(snapshot.read(), rows, rows.columns, "semi", nulls_match=True)
    return lookup(rows, existing_df, rows.columns, "anti", nulls_match=True)


def append(table: Table, rows: DataFrame, **options) -> None:
    """Append rows, leaving existing rows unchanged. Accepts the options of `delete_insert`."""
    delete_insert(table, rows, [], **options)


def delete_insert(
    table: Table,
    rows: DataFrame,
    keys: Sequence[str],
    *,
    partition_by: str | None = None,
    on_schema_change: SchemaPolicy | str = SchemaPolicy.IGNORE,
    mark_on: str | None = None,
    **progress,
) -> None:
    """Delete existing rows whose keys appear in `rows` (null-safe), then insert all of `rows`.

    If `rows` lie after the table's watermark on a column, pass that column as `mark_on`. The new
    watermark is then computed during the write and recorded, which saves the next load a scan.
    """
    if table.has_batch(progress.get("batch")):
        return
    target = _prepare_target(table, rows, keys, partition_by, on_schema_change)
    rows = conform_to_schema(rows, target.schema)
    observation = Observation()
    if mark_on:
        # Use strings so timestamps round-trip through Python without a time zone conversion.
        prev_watermark = F.lit(_get_watermark(table, mark_on)).cast(
            target.schema[mark_on].dataType
        )
        rows = rows.observe(
            observation,
            F.greatest(F.max(mark_on), prev_watermark).cast("string").alias(mark_on),
        )
    table.commit(
        target.plus(rows), marks=observation.get if mark_on else {}, **progress
    )


def merge(
    table: Table,
    rows: DataFrame,
    keys: Sequence[str],
    *,
    keys_are_unique: bool = False,
    **options,
) -> None:
    """Upsert one row per key (null-safe), raising an error if `rows` has duplicate keys.

    Existing columns missing from `rows` keep their values. `keys_are_unique` skips the duplicate
    check for rows already grouped by their keys. Other options are passed to `delete_insert`.
    """
    if table.has_batch(options.get("batch")):
        return
    if not keys_are_unique:
        rows = materialize(rows)
        require_unique(rows, keys, f"the batch for {table.path}")
    if table.exists():
        policy = options.get("on_schema_change", SchemaPolicy.IGNORE)
        schema = evolve_schema(table.content().schema, rows.schema, policy)
        if missing_cols := [name for name in schema.names if name not in rows.columns]:
            rows = lookup(
                rows, table.read().select(*keys, *missing_cols), keys, nulls_match=True
            )
    delete_insert(table, rows, keys, **options)


def apply_changes(
    table: Table, changes: DataFrame, keys: Sequence[str], sequence_col: str, **progress
) -> None:
    """Upsert the change with the highest `sequence_col` per key, regardless of arrival order.

    Deletes are stored as tombstones, so a late-arriving older change can't restore a deleted key.
    Only keys and sequence numbers are read from the table, and only those of keys in the batch are
    shuffled.
    """
    latest_df = latest_per_key(changes, keys, [sequence_col])
    if table.exists():
        applied_df = (
            table.content()
            .every_row()
            .select(*keys, F.col(sequence_col).alias("_applied"))
        )
        applied_df = lookup(
            applied_df, changes.select(*keys).distinct(), keys, "semi", nulls_match=True
        )
        is_stale = F.col(sequence_col) <= F.col("_applied")
        latest_df = lookup(
            latest_df, applied_df, keys, "anti", nulls_match=True, where=is_stale
        )
    merge(table, latest_df, keys, keys_are_unique=True, **progress)


def add_counts(
    table: Table, counts_df: DataFrame, keys: Sequence[str], batch: int | None = None
) -> None:
    """Add `counts_df` to the stored counts by key. Every non-key column is treated as a count."""
    if table.has_batch(batch):
        return
    if table.exists():
        sum_exprs = (
            F.sum(name).alias(name) for name in counts_df.columns if name not in keys
        )
        counts_df = counts_df.unionByName(table.read()).groupBy(*keys).agg(*sum_exprs)
    table.replace(counts_df, batch=batch)


def _get_watermark(table: Table, column: str) -> str | None:
    """Return the recorded watermark, scanning the table only if the last write recorded none."""
    watermarks = table.progress().get("marks", {})
    if column in watermarks or not table.exists():
        return watermarks.get(column)
    return table.read().agg(F.max(column).cast("string")).first()[0]


def _prepare_target(
    table: Table,
    rows: DataFrame,
    keys: Sequence[str],
    partition_by: str | None,
    policy: SchemaPolicy | str,
) -> TableSnapshot:
    """Return the table's snapshot with the schema and keys it will have once `rows` is written."""
    if not table.exists():
        return table.empty(rows.schema, partition_by, keys)
    snapshot = table.content()
    schema = evolve_schema(snapshot.schema, rows.schema, policy)
    target = replace(snapshot, schema=schema, keys=tuple(keys))
    # Columns missing from a Parquet file are read as null, so adding columns needs no rewrite.
    is_additive = set(snapshot.schema) <= set(schema)
    if is_additive and (target.keys == snapshot.keys or len(snapshot.writes()) < 2):
        return target
    return target.rewritten(conform_to_schema(snapshot.read(), schema))
