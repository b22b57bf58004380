"""Microbatch loading of sales events by event time."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelspark.functions.dates import to_day
from funnelspark.functions.measures import total
from funnelspark.operators.microbatch import (
    BATCH_START,
    BatchSize,
    backfill,
    load_missing_batches,
    with_batch_start,
)
from funnelspark.plans.models import utc_now
from funnelspark.plans.sales.staging import staged
from funnelspark.sources.raw import Sources
from funnelspark.sources.table import Warehouse

EVENT_TIME = "event_timestamp"


def load_event_batches(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    batch_size: BatchSize = BatchSize.DAY,
    lookback: int = 1,
    full_refresh: bool = False,
) -> DataFrame:
    """Load missing event batches, reprocess the latest, and return one summary row per batch.

    The `events_by_<size>` table is partitioned by hour, day, month or year of event time; rows with
    a null timestamp are skipped. The latest stored batch that isn't in the future is reloaded along
    with the preceding `lookback` periods. Use `backfill_events` for late data outside that window.
    """
    size = BatchSize(batch_size)
    events = staged(Sources(spark, source_dir), "opportunity_events")
    table = Warehouse(spark, warehouse_dir).table(f"events_by_{size}")
    if full_refresh:
        table.replace(with_batch_start(events, EVENT_TIME, size), BATCH_START)
    else:
        load_missing_batches(table, events, EVENT_TIME, size, lookback, utc_now())
    return _summarize_batches(table.read())


def backfill_events(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    *,
    first_day: date = date.min,
    last_day: date = date.max,
    batch_size: BatchSize = BatchSize.DAY,
) -> DataFrame:
    """Reload event batches from `first_day` to `last_day` and return one summary row per batch.

    Batches outside the range are unchanged. Fails if `last_day` is before `first_day`.
    """
    size = BatchSize(batch_size)
    events = staged(Sources(spark, source_dir), "opportunity_events")
    table = Warehouse(spark, warehouse_dir).table(f"events_by_{size}")
    time_range = datetime.combine(first_day, time.min), datetime.combine(
        last_day, time.max
    )
    backfill(table, events, EVENT_TIME, size, time_range)
    return _summarize_batches(table.read())


def events_daily_microbatch(
    spark: SparkSession,
    source_dir: str,
    *,
    first_day: date = date(2024, 6, 1),
    last_day: date = date(2024, 6, 30),
) -> DataFrame:
    """Run a daily load and then a backfill in a temporary warehouse; return one row per day.

    Demonstrates that the backfill neither duplicates nor drops rows. For a persistent warehouse,
    use `load_event_batches` and `backfill_events`.
    """
    temp_dir = Warehouse(spark).path
    load_event_batches(spark, source_dir, temp_dir)
    summary = backfill_events(
        spark, source_dir, temp_dir, first_day=first_day, last_day=last_day
    )
    return summary.select(to_day(BATCH_START).alias("batch_date"), *summary.columns[1:])


def _summarize_batches(events: DataFrame) -> DataFrame:
    return events.groupBy(BATCH_START).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("event_id").alias("event_count"),
        total("expected_amount").alias("expected_amount"),
        total("contract_amount").alias("contract_amount"),
    )
