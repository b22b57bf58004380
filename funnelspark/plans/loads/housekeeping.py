"""Table maintenance jobs: retention, compaction, backup, restore and schema comparison."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from funnelspark.operators.maintenance import (
    BACKUP_SUFFIX,
    apply_retention,
    back_up,
    compact,
    restore,
)
from funnelspark.operators.monitors import detect_schema_drift
from funnelspark.plans.models import utc_now
from funnelspark.sources.raw import create_literal_df
from funnelspark.sources.schemas import TEXT, build_schema
from funnelspark.sources.table import Table


def read_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return a table's current rows for inspection or export as plain Parquet."""
    return Table(spark, table_dir).read()


def clean_table(
    spark: SparkSession,
    table_dir: str,
    *,
    column: str = "updated_at",
    days_to_keep: int = 90,
    now: datetime | None = None,
) -> DataFrame:
    """Delete rows older than the retention period and return the remaining rows.

    A row expires if its `column` is more than `days_to_keep` days before `now`, which defaults to
    the current UTC time. Rows with a null timestamp are retained.

    Deletion is logical: the data remains in storage because no job removes files. To erase it
    physically, delete the directories reported by `list_obsolete_folders` after this job.
    """
    table = Table(spark, table_dir)
    apply_retention(table, column, days_to_keep, now or utc_now())
    return table.read()


def compact_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rewrite a table to merge small files and drop superseded rows, then return it.

    Loads write only their own batch, and superseded rows are filtered out on read. Run this when
    the batches written since the last compaction make up a significant share of the table.
    """
    table = Table(spark, table_dir)
    compact(table)
    return table.read()


def list_obsolete_folders(spark: SparkSession, table_dir: str) -> DataFrame:
    """List the directories a table no longer references, such as those holding expired rows.

    Jobs never delete a table's files, so that readers of an earlier version can finish. The listed
    directories are safe to delete once no job is reading or writing the table.
    """
    paths = Table(spark, table_dir).obsolete_folders()
    return create_literal_df(spark, ([path] for path in paths), build_schema(path=TEXT))


def back_up_table(
    spark: SparkSession, table_dir: str, *, suffix: str = BACKUP_SUFFIX
) -> DataFrame:
    """Back up a table under its name plus `suffix` before a risky load, and return the backup.

    The backup is a deep copy that shares no files with the table. Fails if it already exists.
    """
    return back_up(Table(spark, table_dir), suffix).read()


def restore_table(
    spark: SparkSession, table_dir: str, *, suffix: str = BACKUP_SUFFIX
) -> DataFrame:
    """Roll a table back to its backup and return it.

    Loads applied since the backup become pending again, so the next load run reprocesses them.
    """
    table = Table(spark, table_dir)
    restore(table, suffix)
    return table.read()


def compare_schemas(spark: SparkSession, old_dir: str, new_dir: str) -> DataFrame:
    """Report added, removed and retyped columns between two Parquet extracts of a source.

    Returns one row per column in either extract, with its type and non-null count in each to show
    how much data a change affects. Both schemas are inferred from the files.
    """
    return detect_schema_drift(spark.read.parquet(old_dir), spark.read.parquet(new_dir))
