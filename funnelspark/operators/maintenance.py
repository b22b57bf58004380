"""Table maintenance: retention, compaction, backup and restore."""

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelspark.errors import TableError
from funnelspark.functions.dates import wall_clock
from funnelspark.sources.table import Table

BACKUP_SUFFIX = "_backup"
BATCHES_PER_FOLD = 16


def apply_retention(
    table: Table, column: str, days_to_keep: int, now: datetime
) -> None:
    """Delete rows where `column` is more than `days_to_keep` days before `now`. Nulls are kept."""
    if days_to_keep < 0:
        raise ValueError("days_to_keep must not be negative")
    delete_where(table, F.col(column) < wall_clock(now - timedelta(days=days_to_keep)))


def delete_where(table: Table, condition: Column) -> None:
    """Delete rows matching `condition` by rewriting the remaining rows. A no-op if none match.

    For append-only tables (those without keys), only partitions with matching rows are rewritten.
    """
    snapshot = affected = table.content()
    to_delete_df = snapshot.read().where(condition)
    if to_delete_df.isEmpty():
        return
    unaffected = replace(snapshot, folders=())
    if snapshot.partition_by and not snapshot.keys:
        partitions_df = to_delete_df.select(
            F.col(snapshot.partition_by).cast("string")
        ).distinct()
        affected_partitions = {value for (value,) in partitions_df.collect()}
        affected = snapshot.in_partitions(lambda value: value in affected_partitions)
        unaffected = snapshot.in_partitions(
            lambda value: value not in affected_partitions
        )
    table.commit(
        unaffected.plus(affected.read().where(~condition.eqNullSafe(True))), marks={}
    )


def compact(table: Table) -> None:
    """Rewrite a table into evenly sized files, dropping superseded rows and keeping its progress."""
    snapshot = table.content()
    df = snapshot.read() if snapshot.partition_by else snapshot.read().hint("rebalance")
    table.commit(snapshot.rewritten(df))


def compact_recent_batches(table: Table) -> None:
    """Compact the latest batches of a continuously loaded table. Call this after each batch.

    Compaction is tiered: every 16th batch compacts the last 16, every 256th the last 256, and so
    on. The number of folders to list and the write amplification therefore grow logarithmically
    with the number of batches. The first write, which holds the backlog, is not rewritten.
    """
    snapshot, tier_size = table.content(), 1
    last_write = snapshot.last_write()
    while last_write > 1 and (last_write - 1) % (tier_size * BATCHES_PER_FOLD) == 0:
        tier_size *= BATCHES_PER_FOLD
    recent_writes = [
        write
        for write in snapshot.writes()
        if write.last_write() > last_write - tier_size
    ]
    if len(recent_writes) > 1:
        split_index = snapshot.folders.index(recent_writes[0].folders[0])
        df = replace(snapshot, folders=snapshot.folders[split_index:]).read()
        table.commit(
            replace(snapshot, folders=snapshot.folders[:split_index]).plus(
                df, last_write
            )
        )


def back_up(table: Table, suffix: str = BACKUP_SUFFIX) -> Table:
    """Copy a table to its path plus `suffix`, raising `TableError` if that backup exists."""
    backup = Table(table.spark, table.path + suffix)
    if backup.exists():
        raise TableError(f"a backup already exists at {backup.path}")
    copy_table(table, backup)
    return backup


def restore(table: Table, suffix: str = BACKUP_SUFFIX) -> None:
    """Restore a table from its backup. Loads ingested since the backup become pending again."""
    copy_table(Table(table.spark, table.path + suffix), table)


def copy_table(source: Table, target: Table) -> None:
    """Overwrite `target` with a copy of `source`, including its partitioning and progress."""
    target.replace(source.read(), source.content().partition_by, **source.progress())
