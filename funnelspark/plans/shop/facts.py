"""Fact tables for the shop's order lines, order fulfilment and daily membership."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelspark.functions.dates import date_key, to_day, within_days
from funnelspark.functions.measures import TOTAL_TYPE, line_total
from funnelspark.operators.changes import ChangeFeed, is_delete
from funnelspark.operators.packed import PackedTable
from funnelspark.operators.periods import day_range, milestone_date_aggregates
from funnelspark.plans.exports.layouts import LINES

# Maps each order milestone to the status that indicates it was reached.
MILESTONE_STATUSES = {"ship": "shipped", "delivery": "delivered", "arrival": "arrived"}


def build_order_line_fact(order_export: PackedTable) -> DataFrame:
    """Build a transaction fact at order line grain, with the amount as quantity times price."""
    columns = ["order_detail_id", "customer_id", "product_id", "order_date", "status"]
    return order_export.entries(LINES, *columns, "quantity", "unit_price").select(
        "order_id",
        "line_no",
        F.col("order_detail_id").alias("order_item_id"),
        "customer_id",
        "product_id",
        date_key("order_date").alias("order_date_key"),
        "quantity",
        "unit_price",
        line_total().cast(TOTAL_TYPE).alias("total_amount"),
        "status",
    )


def build_order_process_fact(orders: ChangeFeed) -> DataFrame:
    """Build an accumulating snapshot of each order's milestone dates and lead times in days."""
    milestone_conditions = {
        name: F.col("status") == status for name, status in MILESTONE_STATUSES.items()
    }
    milestone_dates = orders.rows.groupBy("order_id").agg(
        to_day(F.max_by("order_date", "change_seq")).alias("order"),
        *milestone_date_aggregates("updated_at", milestone_conditions),
    )
    return milestone_dates.select(
        "order_id",
        *(
            date_key(name).alias(f"{name}_date_key")
            for name in ("order", *milestone_conditions)
        ),
        *(
            F.datediff(name, "order").alias(f"days_to_{name}")
            for name in milestone_conditions
        ),
    )


def build_member_count_fact(
    customers: ChangeFeed, start_date: date, end_date: date
) -> DataFrame:
    """Build a periodic snapshot of end-of-day member counts and daily joiners and leavers.

    Changes before the period are bucketed into the day before `start_date`, so the period length
    bounds the size of both the per-customer window and the unpartitioned running total window.
    """
    baseline_date = start_date - timedelta(days=1)
    daily_status = (
        customers.rows.where(within_days("updated_at", None, end_date))
        .groupBy(
            "customer_id",
            F.greatest(to_day("updated_at"), F.lit(baseline_date)).alias("day"),
        )
        .agg(
            F.max("change_seq").alias("change_seq"),
            F.max_by(~is_delete(), "change_seq").alias("is_member"),
        )
    )
    customer_window = Window.partitionBy("customer_id").orderBy("day")
    is_member = F.col("is_member")
    was_member = F.col("was_member")
    daily_changes = (
        daily_status.withColumn(
            "is_member", F.max_by(is_member, "change_seq").over(customer_window)
        )
        .withColumn("was_member", F.lag(is_member, default=False).over(customer_window))
        .groupBy("day")
        .agg(
            F.count_if(is_member & ~was_member).alias("joined_count"),
            F.count_if(was_member & ~is_member).alias("left_count"),
        )
    )
    daily_counts = (
        day_range(daily_changes.sparkSession, baseline_date, end_date)
        .join(daily_changes, "day", "left")
        .fillna(0)
    )
    member_count = F.sum(F.col("joined_count") - F.col("left_count")).over(
        Window.orderBy("day")
    )
    return (
        daily_counts.withColumn("member_count", member_count)
        .where(F.col("day") >= F.lit(start_date))
        .select(
            date_key("day").alias("snapshot_date_key"),
            "member_count",
            "joined_count",
            "left_count",
        )
    )
