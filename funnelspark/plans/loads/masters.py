"""Shop customer and product master data: a CDC replica, SCD Type 2 histories and their queries.

Each history snapshots its source once per load, like a nightly snapshot, so a change reverted
within one load creates no version. Changes with a null `updated_at` have no effective date and are
ignored. `version_no` starts at 1 for each key, and `scd_id` is a version's stable surrogate key.

`full_refresh` rebuilds a table from the loads still available in the feed. Jobs that query the
product history first bring it up to date.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelspark.operators.changes import ChangeFeed, is_delete, latest_per_key
from funnelspark.operators.history import (
    IS_CURRENT,
    current_versions,
    replay_snapshots,
    snapshot,
    versions_as_of,
    join_version_as_of,
)
from funnelspark.operators.incremental import apply_changes, get_pending_loads
from funnelspark.operators.maintenance import copy_table
from funnelspark.plans.exports.layouts import LINES, order_export
from funnelspark.plans.shop.feeds import (
    CUSTOMER_COLUMNS,
    PRODUCT_COLUMNS,
    customer_feed,
    product_feed,
)
from funnelspark.sources.raw import Sources
from funnelspark.sources.table import Table, Warehouse

# A change in any of these columns creates a new version.
TRACKED_CUSTOMER_COLUMNS = ("email", "city")
TRACKED_PRODUCT_COLUMNS = ("product_name", "price", "category_id")

PRODUCT_HISTORY = "product_history"


def customer_replica_sync(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    full_refresh: bool = False,
) -> DataFrame:
    """Replicate the shop's customers by applying each load's CDC inserts, updates and deletes.

    Returns one row per non-deleted customer. The change with the highest `change_seq` takes
    precedence, regardless of load order. The stored replica retains deletes as tombstones, so a
    late-arriving older change can't reinsert a deleted customer.
    """
    feed = customer_feed(Sources(spark, source_dir))
    replica = Warehouse(spark, warehouse_dir).table("customer_replica")
    columns = ["customer_id", "change_seq", "change_type", *CUSTOMER_COLUMNS]
    if full_refresh:
        latest_changes = latest_per_key(
            feed.rows.select(*columns), ["customer_id"], ["change_seq"]
        )
        replica.replace(latest_changes, **feed.last_load().progress())
    for load in get_pending_loads(feed, replica):
        changes = load.rows().select(*columns)
        apply_changes(
            replica, changes, ["customer_id"], "change_seq", **load.progress()
        )
    return replica.read().where(~is_delete()).drop("change_type")


def customer_snapshot_check(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    full_refresh: bool = False,
) -> DataFrame:
    """Maintain an SCD Type 2 customer history, adding a version when email or city changes.

    Returns one row per version. Comparing values detects changes even if the application didn't
    advance `updated_at`. A deleted customer's last version stays open.
    """
    history = Warehouse(spark, warehouse_dir).table("customer_history_by_check")
    feed = customer_feed(Sources(spark, source_dir))
    return _snapshot_pending_loads(
        history, feed, CUSTOMER_COLUMNS, TRACKED_CUSTOMER_COLUMNS, full_refresh
    )


def customer_snapshot_timestamp(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    full_refresh: bool = False,
) -> DataFrame:
    """Maintain an SCD Type 2 customer history, adding a version when `updated_at` advances.

    Returns one row per version. This relies on application timestamps: it captures a change in any
    column, but only if the timestamp is newer. A deleted customer's last version stays open.
    """
    history = Warehouse(spark, warehouse_dir).table("customer_history_by_timestamp")
    feed = customer_feed(Sources(spark, source_dir))
    return _snapshot_pending_loads(history, feed, CUSTOMER_COLUMNS, None, full_refresh)


def product_snapshot_check(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    full_refresh: bool = False,
) -> DataFrame:
    """Maintain an SCD Type 2 product history that tracks changes to name, price and category.

    Returns one row per version. Reverting to an earlier price also creates a new version.
    """
    history = Warehouse(spark, warehouse_dir).table(PRODUCT_HISTORY)
    feed = product_feed(Sources(spark, source_dir))
    return _snapshot_pending_loads(
        history, feed, PRODUCT_COLUMNS, TRACKED_PRODUCT_COLUMNS, full_refresh
    )


def dim_products_current(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Read each product's current name, price and category from the stored product history."""
    history = _build_product_history(Sources(spark, source_dir), warehouse_dir)
    return current_versions(history).select("product_id", *TRACKED_PRODUCT_COLUMNS)


def products_as_of(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    moment: datetime = datetime(2024, 1, 1),
) -> DataFrame:
    """Read the product versions valid at a point in time from the stored product history.

    Products whose history starts after `moment` are excluded. Out-of-order timestamps can produce
    overlapping validity intervals, in which case all matching versions are returned.
    """
    history = _build_product_history(Sources(spark, source_dir), warehouse_dir)
    return versions_as_of(history, moment).drop("created_at", "scd_id", IS_CURRENT)


def order_lines_list_price(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare each order line's price with the list price as of the start of its order date.

    Returns one row per order line; a negative `price_gap` is a discount. Lines with no product
    version at that time are kept, with nulls. List prices come from the stored product history.
    """
    sources = Sources(spark, source_dir)
    history = _build_product_history(sources, warehouse_dir)
    lines = order_export(sources).entries(
        LINES, "product_id", "order_date", "unit_price"
    )
    ordered_at = F.col("order_date").cast("timestamp_ntz")
    return (
        join_version_as_of(lines, history, "product_id", ordered_at, ["price"])
        .withColumnRenamed("price", "list_price")
        .withColumn("price_gap", F.col("unit_price") - F.col("list_price"))
    )


def _snapshot_pending_loads(
    history: Table,
    feed: ChangeFeed,
    columns: Sequence[str],
    check_columns: Sequence[str] | None,
    full_refresh: bool = False,
) -> DataFrame:
    """Apply one snapshot per pending load to the history and return the stored versions."""
    target = Warehouse(history.spark).table("rebuilt") if full_refresh else history
    timestamped_feed = feed.where(F.col("updated_at").isNotNull())
    for load in get_pending_loads(feed, target):
        snapshot(
            target,
            replace(load, feed=timestamped_feed).newly_current(*columns),
            feed.key,
            check_columns=check_columns,
            keys_are_unique=True,
            keys_among=load.rows(),
            **load.progress(),
        )
    if full_refresh:
        copy_table(target, history)
    return history.read().drop(IS_CURRENT)


def _build_product_history(sources: Sources, warehouse_dir: str | None) -> DataFrame:
    history = Warehouse(sources.spark, warehouse_dir).table(PRODUCT_HISTORY)
    feed = product_feed(sources)
    if history.exists():
        _snapshot_pending_loads(history, feed, PRODUCT_COLUMNS, TRACKED_PRODUCT_COLUMNS)
        return history.read()
    value_columns = [name for name in PRODUCT_COLUMNS if name != "updated_at"]
    versions = replay_snapshots(feed, value_columns, TRACKED_PRODUCT_COLUMNS)
    return history.replace(versions, **feed.last_load().progress())
