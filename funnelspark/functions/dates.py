"""Date and time expressions. Timestamps are naive, so the session time zone has no effect."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelspark.functions.columns import ColumnOrName, all_of, as_column

# Single-character Japanese weekday names, Monday to Sunday.
WEEKDAY_NAMES = ("月", "火", "水", "木", "金", "土", "日")


def wall_clock(moment: date | datetime) -> Column:
    """Build a `timestamp_ntz` literal. A date is interpreted as midnight."""
    return F.lit(moment.isoformat()).cast("timestamp_ntz")


def to_day(moment: ColumnOrName) -> Column:
    """Cast a column to a date."""
    return as_column(moment).cast("date")


def month_start(moment: ColumnOrName) -> Column:
    """Truncate to the first day of the month, which is cheaper to group by than a month label."""
    return F.trunc(to_day(moment), "month")


def format_day(moment: ColumnOrName, pattern: str = "yyyy-MM-dd") -> Column:
    """Format the date with a Spark datetime pattern."""
    return F.date_format(to_day(moment), pattern)


def month_label(moment: ColumnOrName) -> Column:
    """Format the date as year and month, e.g. '2024-03'."""
    return format_day(moment, "yyyy-MM")


def quarter_label(moment: ColumnOrName) -> Column:
    """Format the date as year and quarter, e.g. '2024-Q1'."""
    return format_day(moment, "yyyy-'Q'Q")


def date_key(moment: ColumnOrName) -> Column:
    """Return the yyyyMMdd integer key that joins fact tables to the date dimension."""
    day = to_day(moment)
    return F.year(day).cast("bigint") * 10000 + F.month(day) * 100 + F.dayofmonth(day)


def weekday_name(moment: ColumnOrName) -> Column:
    """Look up the date's weekday name in `WEEKDAY_NAMES`."""
    return F.get(F.lit(list(WEEKDAY_NAMES)), F.weekday(to_day(moment)))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from `start` to `end`, truncating fractional seconds."""
    return (as_column(end) - as_column(start)).cast("interval second").cast("bigint")


def within_days(
    moment: ColumnOrName, start_date: date | None, end_date: date | None
) -> Column:
    """Check whether a timestamp is in an inclusive date range; None leaves that end unbounded.

    The column is compared without a cast, so the predicate is pushed down to the Parquet scan.
    """
    bounds = []
    if start_date is not None:
        bounds.append(as_column(moment) >= wall_clock(start_date))
    if end_date is not None and end_date < date.max:
        bounds.append(as_column(moment) < wall_clock(end_date + timedelta(days=1)))
    return all_of(bounds)
