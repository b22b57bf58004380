"""Streaming jobs for the shop's change feeds: current orders and the full product history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelspark.operators.history import versions_from_changes
from funnelspark.operators.incremental import append, apply_changes, delete_insert
from funnelspark.operators.joins import lookup
from funnelspark.operators.maintenance import compact_recent_batches
from funnelspark.plans.loads.masters import TRACKED_PRODUCT_COLUMNS
from funnelspark.plans.shop.feeds import ORDER_COLUMNS
from funnelspark.sources.raw import Sources
from funnelspark.sources.table import Warehouse
from funnelspark.streaming.runner import run_stream


def stream_orders_upsert(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Upsert the order feed into a table of current orders, handling out-of-order changes.

    Returns the stored table, one row per order. A change replaces the stored row only if its
    `change_seq` is greater. Unlike a high-water mark load, this never misses late-arriving rows.
    """
    changes_df = Sources(spark, source_dir).stream("shop_orders", files_per_batch)
    table = Warehouse(spark, warehouse_dir).table("streamed_orders")

    def process_batch(batch_df: DataFrame, batch_id: int | None) -> None:
        orders_df = batch_df.select("order_id", "change_seq", *ORDER_COLUMNS)
        apply_changes(table, orders_df, ["order_id"], "change_seq", batch=batch_id)

    return run_stream(changes_df, table, process_batch, every_seconds)


def stream_product_history(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Maintain an SCD Type 2 product history, correcting it when changes arrive late.

    Returns the stored history, one row per change of name, price or category, including those a
    per-load snapshot would miss. A no-op change may matter once an older one arrives, so all
    changes are logged. Each batch rebuilds only the products it contains, using their stored
    versions and the change log from the batch's minimum `change_seq` onward.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    history = warehouse.table("streamed_product_history")
    change_log = warehouse.schema("streamed_product_history").table("changes")
    changes_df = (
        Sources(spark, source_dir)
        .stream("shop_products", files_per_batch)
        .select("product_id", "change_seq", *TRACKED_PRODUCT_COLUMNS, "updated_at")
        .dropna(subset="updated_at")
    )

    def process_batch(batch_df: DataFrame, batch_id: int | None) -> None:
        append(change_log, batch_df, batch=batch_id)
        compact_recent_batches(change_log)
        (min_change_seq,) = batch_df.agg(F.min("change_seq")).first()
        replay_df = change_log.read().where(F.col("change_seq") >= min_change_seq)
        if history.exists():
            stored_versions_df = history.read().withColumnRenamed(
                "valid_from", "updated_at"
            )
            replay_df = replay_df.unionByName(stored_versions_df.drop("valid_to"))
        affected_df = lookup(
            replay_df, batch_df.select("product_id").distinct(), ["product_id"], "semi"
        )
        versions_df = versions_from_changes(
            affected_df,
            "product_id",
            "change_seq",
            TRACKED_PRODUCT_COLUMNS,
            "updated_at",
        )
        delete_insert(history, versions_df, ["product_id"], batch=batch_id)

    return run_stream(changes_df, history, process_batch, every_seconds)
