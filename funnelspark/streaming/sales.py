"""Streaming jobs for sales events: the fact table, daily counts and the funnel mart."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelspark.functions.dates import to_day
from funnelspark.functions.measures import total
from funnelspark.operators.incremental import (
    add_counts,
    append,
    merge,
    exclude_existing_rows,
)
from funnelspark.operators.maintenance import compact_recent_batches
from funnelspark.plans.sales.facts import (
    DIMENSIONS,
    prepare_dimension_keys,
    build_event_fact,
)
from funnelspark.plans.sales.marts import (
    FIRST_YEAR,
    FUNNEL_KEY,
    count_funnel,
    get_funnel_entries,
)
from funnelspark.plans.sales.staging import STAGING_SOURCES, staged
from funnelspark.plans.sales.star import build_tables
from funnelspark.sources.raw import Sources
from funnelspark.sources.table import Warehouse
from funnelspark.streaming.runner import run_stream


def stream_fact_events(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Stage sales events, look up dimension keys and append to the fact table exactly once.

    Returns the stored fact table, which matches the batch build. The stream builds its own
    dimensions on the first run and reuses them, since rebuilding would change the surrogate keys
    that existing rows reference. An ID added to the master data later gets a null key.
    """
    sources = Sources(spark, source_dir)
    star_schema = Warehouse(spark, warehouse_dir).schema("streamed_star")
    if missing_dimensions := [
        name for name in DIMENSIONS if not star_schema.table(name).exists()
    ]:
        build_tables(sources, star_schema, *missing_dimensions)
    dimension_keys = prepare_dimension_keys(
        *(star_schema.read(name) for name in DIMENSIONS)
    )
    fact = star_schema.table("fact_opportunity_events")

    def process_batch(events_df: DataFrame, batch_id: int | None) -> None:
        append(fact, build_event_fact(events_df, dimension_keys), batch=batch_id)

    return run_stream(
        _read_event_stream(sources, files_per_batch), fact, process_batch, every_seconds
    )


def stream_daily_stage_counts(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Maintain running counts and contract totals by event date and stage.

    Returns one row per day and stage ID, including unknown IDs. Duplicates are counted, and rows
    with a null timestamp are excluded. State is one row per day and stage, regardless of volume.
    """
    events_df = _read_event_stream(Sources(spark, source_dir), files_per_batch)
    counts_df = (
        events_df.dropna(subset="event_timestamp")
        .groupBy(to_day("event_timestamp").alias("day"), "stage_id")
        .agg(
            F.count("*").alias("row_count"),
            total("contract_amount").alias("contract_amount"),
        )
        .select(
            F.col("day").cast("timestamp_ntz").alias("window_start"),
            F.date_add("day", 1).cast("timestamp_ntz").alias("window_end"),
            "stage_id",
            "row_count",
            "contract_amount",
        )
    )
    table = Warehouse(spark, warehouse_dir).table("streamed_daily_stage_counts")

    # Merge replayed batches too: the merge is idempotent, and a skipped batch wouldn't save state.
    def process_batch(updates_df: DataFrame, _batch_id: int | None) -> None:
        merge(table, updates_df, ["window_start", "stage_id"], keys_are_unique=True)

    return run_stream(counts_df, table, process_batch, every_seconds)


def stream_funnel(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    first_year: int = FIRST_YEAR,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Maintain the funnel mart, deduplicating events no matter how late they are redelivered.

    Returns the stored mart, one row per month and stage, which matches the batch mart. Counted
    event IDs must never expire, so they are kept in a table instead of the state store. That table
    is partitioned by month, and each batch reads only the months in which it has events.
    """
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    stages_df = staged(sources, "stages")
    mart = warehouse.table("streamed_funnel")
    counted = warehouse.schema("streamed_funnel").table("counted_events")

    def process_batch(events_df: DataFrame, batch_id: int | None) -> None:
        entries_df = get_funnel_entries(events_df, stages_df, "stage_id", first_year)
        snapshot = (
            counted.content()
            if counted.exists()
            else counted.empty(entries_df.schema, "month")
        )
        next_snapshot = snapshot.plus(exclude_existing_rows(entries_df, counted))
        new_entries = replace(
            next_snapshot, folders=next_snapshot.folders[len(snapshot.folders) :]
        )
        # Commit the mart first. After a failure between the commits, it skips the replayed batch.
        add_counts(mart, count_funnel(new_entries.read()), FUNNEL_KEY, batch_id)
        counted.commit(next_snapshot, batch=batch_id)
        compact_recent_batches(counted)

    return run_stream(
        _read_event_stream(sources, files_per_batch), mart, process_batch, every_seconds
    )


def _read_event_stream(sources: Sources, files_per_batch: int | None) -> DataFrame:
    staging = STAGING_SOURCES["opportunity_events"]
    return staging.apply(sources.stream(staging.source, files_per_batch))
