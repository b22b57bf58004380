"""Load a table in event-time microbatches, with one partition per batch."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelspark.errors import SettingsError
from funnelspark.functions.columns import any_of
from funnelspark.functions.dates import to_day, wall_clock
from funnelspark.operators.schema_changes import conform_to_schema
from funnelspark.sources.table import Table

BATCH_START = "batch_start"

# A (start, end) time range, inclusive at both ends.
Period = tuple[datetime, datetime]

_ONE_MICROSECOND = timedelta(microseconds=1)


class BatchSize(StrEnum):
    """The calendar period covered by one batch."""

    HOUR = "hour"
    DAY = "day"
    MONTH = "month"
    YEAR = "year"

    def start_of(self, time_col: str) -> Column:
        """Truncate `time_col` to the start of its batch."""
        if self in (BatchSize.MONTH, BatchSize.YEAR):
            return F.trunc(to_day(time_col), self.value).cast("timestamp_ntz")
        hours = F.hour(time_col) if self is BatchSize.HOUR else F.lit(0)
        return to_day(time_col).cast("timestamp_ntz") + F.make_dt_interval(hours=hours)

    def shifted(self, timestamp: datetime, offset: int = 0) -> datetime:
        """Return the start of the batch `offset` batches after the one containing `timestamp`.

        The result is clamped to the range of `datetime`.
        """
        try:
            if self in (BatchSize.MONTH, BatchSize.YEAR):
                step = 12 if self is BatchSize.YEAR else 1
                months = (
                    (timestamp.year * 12 + timestamp.month - 1) // step + offset
                ) * step
                return datetime(months // 12, months % 12 + 1, 1)
            step = timedelta(**{f"{self}s": 1})
            return datetime.min + ((timestamp - datetime.min) // step + offset) * step
        except (OverflowError, ValueError):
            return datetime.max if offset > 0 else datetime.min


def with_batch_start(df: DataFrame, time_col: str, batch_size: BatchSize) -> DataFrame:
    """Add the `BATCH_START` column. Rows with a null event time have no batch and are dropped."""
    return df.dropna(subset=time_col).withColumn(
        BATCH_START, batch_size.start_of(time_col)
    )


def load_missing_batches(
    table: Table,
    df: DataFrame,
    time_col: str,
    batch_size: BatchSize,
    lookback: int,
    now: datetime,
) -> None:
    """Load the batches missing from the table and reload those that may have been incomplete.

    The reload covers the latest stored batch that had started by `now`, the `lookback` periods
    before it and all later batches. One Spark job writes them all, reading only those time ranges.
    """
    stored_batches = _list_stored_batches(table)
    started = [start for start in stored_batches if start <= now]
    reload_from = (
        _subtract_lookback(started[-1], batch_size, lookback)
        if started
        else datetime.min
    )
    periods, gap_start = [], datetime.min
    for start in (start for start in stored_batches if start < reload_from):
        if gap_start < start:
            periods.append((gap_start, start - _ONE_MICROSECOND))
        gap_start = batch_size.shifted(start, 1)
    _replace_batches(
        table, df, time_col, batch_size, [*periods, (gap_start, datetime.max)]
    )


def backfill(
    table: Table, df: DataFrame, time_col: str, batch_size: BatchSize, period: Period
) -> None:
    """Overwrite the batches that overlap `period` with data from `df`, leaving others unchanged."""
    start, end = period
    if start > end:
        raise ValueError(f"a backfill can't run from {start} back to {end}")
    aligned_period = (
        batch_size.shifted(start),
        batch_size.shifted(end, 1) - _ONE_MICROSECOND,
    )
    _replace_batches(table, df, time_col, batch_size, [aligned_period])


def get_lookback_start(
    table: Table, batch_size: BatchSize, lookback: int
) -> datetime | None:
    """Return the latest non-empty batch's start minus `lookback` periods, or None if none exists."""
    for start in reversed(_list_stored_batches(table)):
        if not table.read().where(F.col(BATCH_START) == wall_clock(start)).isEmpty():
            return _subtract_lookback(start, batch_size, lookback)
    return None


def require_batch_size(table: Table, batch_size: BatchSize) -> None:
    """Raise `SettingsError` if the table was loaded with a different batch size."""
    if (stored_size := table.progress().get("batch_size", batch_size)) != batch_size:
        raise SettingsError(
            f"{table.path} has batches of one {stored_size}; do a full refresh"
        )


def _subtract_lookback(
    start: datetime, batch_size: BatchSize, lookback: int
) -> datetime:
    if lookback < 0:
        raise ValueError("lookback must not be negative")
    return batch_size.shifted(start, -lookback)


def _list_stored_batches(table: Table) -> list[datetime]:
    batch_starts = table.content().partitions() if table.exists() else ()
    return sorted(map(datetime.fromisoformat, batch_starts))


def _replace_batches(
    table: Table,
    df: DataFrame,
    time_col: str,
    batch_size: BatchSize,
    periods: Sequence[Period],
) -> None:
    def is_outside_periods(partition: str) -> bool:
        return not any(
            start <= datetime.fromisoformat(partition) <= end for start, end in periods
        )

    require_batch_size(table, batch_size)
    # Filter on the raw event-time column so the predicate is pushed down to the Parquet scan.
    in_periods = any_of(
        [F.col(time_col).between(*map(wall_clock, period)) for period in periods]
    )
    batched_df = with_batch_start(df.where(in_periods), time_col, batch_size)
    snapshot = (
        table.content()
        if table.exists()
        else table.empty(batched_df.schema, BATCH_START)
    )
    unaffected = snapshot.in_partitions(is_outside_periods)
    table.commit(
        unaffected.plus(conform_to_schema(batched_df, snapshot.schema)),
        batch_size=batch_size,
    )
