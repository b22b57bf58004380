"""Incremental order loads using the merge, append, delete+insert and microbatch strategies."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelspark.errors import LoadModifiedError
from funnelspark.functions.dates import to_day, wall_clock
from funnelspark.functions.measures import total
from funnelspark.operators.changes import Load
from funnelspark.operators.incremental import (
    append,
    watermark_condition,
    delete_insert,
    merge,
    filter_after_watermark,
    get_pending_loads,
)
from funnelspark.operators.microbatch import (
    BATCH_START,
    BatchSize,
    require_batch_size,
    get_lookback_start,
    with_batch_start,
)
from funnelspark.operators.schema_changes import SchemaPolicy
from funnelspark.plans.shop.feeds import ORDER_COLUMNS, order_feed
from funnelspark.sources.raw import Sources
from funnelspark.sources.table import Table, Warehouse

MERGED_TABLE = "orders_merged"
MERGED_COLUMNS = ("customer_id", "order_date", "total_amount", "updated_at")


def orders_incremental_merge(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    full_refresh: bool = False,
    on_schema_change: SchemaPolicy = SchemaPolicy.IGNORE,
) -> DataFrame:
    """Upsert orders updated after the table's watermark, or rebuild the table.

    Returns one row per order, with the load that last wrote it as `merged_in_load`. The watermark
    is the maximum stored `updated_at`. It keeps each run small, but misses late-arriving rows and
    rows whose timestamp is null or equal to it. `full_refresh` ignores the stored data and so
    includes those rows; the old table stays readable until the new one is complete.
    """
    feed = order_feed(Sources(spark, source_dir))
    table = Warehouse(spark, warehouse_dir).table(MERGED_TABLE)
    if full_refresh:
        last_load = feed.last_load()
        return table.replace(
            _with_load_number(feed.current(*MERGED_COLUMNS), last_load),
            **last_load.progress(),
        )
    for load in get_pending_loads(feed, table):
        merge(
            table,
            _with_load_number(
                _get_orders_after_watermark(load, table, "updated_at"), load
            ),
            ["order_id"],
            keys_are_unique=True,
            on_schema_change=on_schema_change,
            mark_on="updated_at",
            **load.progress(),
        )
    return table.read()


def orders_full_refresh(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the merged order table and flag the rows that incremental loads missed.

    Returns one row per order. `repair` is 'added' if the order was missing, 'changed' if its values
    differed, and 'same' otherwise. The repair rate indicates how often a full refresh is needed.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    merged, rebuilt = run_incremental_and_full_refresh(
        orders_incremental_merge, source_dir, warehouse
    )
    values = F.struct(*MERGED_COLUMNS)
    before = F.col("before")
    repair = (
        F.when(before.isNull(), "added")
        .when(before != values, "changed")
        .otherwise("same")
    )
    joined = rebuilt.join(
        merged.select("order_id", values.alias("before")), "order_id", "left"
    )
    return joined.select("order_id", *MERGED_COLUMNS, repair.alias("repair"))


def orders_incremental_append(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    full_refresh: bool = False,
) -> DataFrame:
    """Append the order versions in each load that were updated after the table's watermark.

    Returns the full table. This is the cheapest strategy, as stored rows are never replaced. There
    is no unique key, so duplicates and all versions of an order are retained. Late-arriving rows
    are missed until a `full_refresh`, which loads every row of the feed.
    """
    feed = order_feed(Sources(spark, source_dir))
    table = Warehouse(spark, warehouse_dir).table("orders_appended")
    if full_refresh:
        return table.replace(feed.rows, **feed.last_load().progress())
    for load in get_pending_loads(feed, table):
        new_rows = filter_after_watermark(load.rows(), table, "updated_at")
        append(table, new_rows, mark_on="updated_at", **load.progress())
    return table.read()


def orders_delete_insert(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    full_refresh: bool = False,
) -> DataFrame:
    """Delete the stored rows matching each load's order IDs, then insert all of the load's rows.

    Returns the full table. This suits sources that resend all rows for a key: the last load
    containing an order takes precedence, even with an older version, and its duplicates are
    retained. A `full_refresh` treats all loads as a single batch.
    """
    feed = order_feed(Sources(spark, source_dir))
    table = Warehouse(spark, warehouse_dir).table("orders_redelivered")
    if full_refresh:
        return table.replace(feed.rows, **feed.last_load().progress())
    for load in get_pending_loads(feed, table):
        delete_insert(table, load.rows(), ["order_id"], **load.progress())
    return table.read()


def daily_customer_orders_incremental(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    full_refresh: bool = False,
) -> DataFrame:
    """Incrementally load daily order counts and sales per customer into a date-partitioned table.

    Returns one row per date and customer; either key may be null. Each run processes only dates
    after the latest stored date, so it writes only new partitions. The trade-off is that only a
    `full_refresh` corrects an existing partition, even if it was incomplete.
    """
    feed = order_feed(Sources(spark, source_dir))
    table = Warehouse(spark, warehouse_dir).table("daily_customer_orders")
    if full_refresh:
        last_load = feed.last_load()
        daily_totals = _with_load_number(
            _aggregate_daily_customer_orders(feed.current(*MERGED_COLUMNS)), last_load
        )
        return table.replace(daily_totals, "order_date", **last_load.progress())
    for load in get_pending_loads(feed, table):
        merge(
            table,
            _with_load_number(
                _aggregate_daily_customer_orders(
                    _get_orders_after_watermark(load, table, "order_date")
                ),
                load,
            ),
            ["order_date", "customer_id"],
            keys_are_unique=True,
            partition_by="order_date",
            mark_on="order_date",
            **load.progress(),
        )
    return table.read()


def orders_microbatch_merge(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    time_column: str = "order_date",
    batch_size: BatchSize = BatchSize.MONTH,
    lookback: int = 1,
    full_refresh: bool = False,
) -> DataFrame:
    """Upsert each load's recent orders into a table partitioned by event-time batch.

    Returns one row per order, with its batch's start time as `batch_start`. Each run processes the
    latest stored batch, the preceding `lookback` periods and all later batches. An order that moves
    into one of these is removed from its old partition. Changes in older batches are missed until a
    `full_refresh`, and orders with a null event time are never loaded.
    """
    feed = order_feed(Sources(spark, source_dir))
    size = BatchSize(batch_size)
    table = Warehouse(spark, warehouse_dir).table("orders_by_batch")

    def get_batched_orders(load: Load, since: datetime | None) -> DataFrame:
        changes = feed.through(load.number)
        if since is not None:
            changes = changes.of_keys_with(F.col(time_column) >= wall_clock(since))
        orders = with_batch_start(
            changes.current("change_seq", *ORDER_COLUMNS), time_column, size
        )
        recent_orders = orders.where(
            F.col(BATCH_START) >= wall_clock(since or datetime.min)
        )
        return recent_orders.select(
            "order_id", BATCH_START, "change_seq", *ORDER_COLUMNS
        )

    if full_refresh:
        last_load = feed.last_load()
        return table.replace(
            get_batched_orders(last_load, None),
            BATCH_START,
            batch_size=size,
            **last_load.progress(),
        )
    require_batch_size(table, size)
    for load in get_pending_loads(feed, table):
        merge(
            table,
            get_batched_orders(load, get_lookback_start(table, size, lookback)),
            ["order_id"],
            keys_are_unique=True,
            partition_by=BATCH_START,
            batch_size=size,
            **load.progress(),
        )
    return table.read()


def run_incremental_and_full_refresh(
    job: Callable[..., DataFrame], source_dir: str, warehouse: Warehouse
) -> tuple[DataFrame, DataFrame]:
    """Run a job incrementally as far as possible, then as a full refresh; return both results."""
    spark = warehouse.spark
    try:
        before = job(spark, source_dir, warehouse.path)
    except LoadModifiedError as error:
        before = Table(spark, error.path).read()
    return before, job(spark, source_dir, warehouse.path, full_refresh=True)


def _aggregate_daily_customer_orders(orders: DataFrame) -> DataFrame:
    return orders.groupBy(to_day("order_date").alias("order_date"), "customer_id").agg(
        F.count("*").alias("order_count"),
        total("total_amount").alias("total_sales"),
        F.max("updated_at").alias("last_updated"),
    )


def _get_orders_after_watermark(
    load: Load, table: Table, watermark_column: str
) -> DataFrame:
    """Return the current orders as of `load` that are newer than the table's watermark.

    Orders unchanged by this load were already evaluated by the previous run.
    """
    is_new = watermark_condition(table, watermark_column)
    if is_new is None:
        return load.feed.through(load.number).current(*MERGED_COLUMNS)
    return load.newly_current(*MERGED_COLUMNS).where(is_new)


def _with_load_number(rows: DataFrame, load: Load) -> DataFrame:
    return rows.withColumn("merged_in_load", F.lit(load.number).cast("int"))
