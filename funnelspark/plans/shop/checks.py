"""Data quality checks and anomaly monitors for the shop sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelspark.functions.dates import to_day
from funnelspark.operators.data_tests import ColumnRule, profile_columns
from funnelspark.operators.monitors import (
    detect_freshness_anomalies,
    detect_volume_anomalies,
)
from funnelspark.operators.quality import diff_tables
from funnelspark.plans.date_dimension import date_dimension
from funnelspark.plans.exports.layouts import (
    ATTEMPTS,
    ENTRIES,
    LINES,
    order_export,
    shipment_export,
)
from funnelspark.plans.shop.feeds import customer_feed, order_feed, product_feed
from funnelspark.sources.raw import Sources

CONFORMED_KEYS = (
    ColumnRule("order_lines", "customer_id", refers_to="customer"),
    ColumnRule("order_lines", "product_id", refers_to="product"),
    ColumnRule("order_lines", "date_value", refers_to="date"),
    ColumnRule("payments", "customer_id", refers_to="customer"),
    ColumnRule("payments", "date_value", refers_to="date"),
    ColumnRule("shipment_entries", "product_id", refers_to="product"),
)


def conformed_dimension_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check the referential integrity of order lines, payments and shipment entries.

    Facts can be compared only through conformed dimensions that cover them all. Returns one row per
    fact and dimension, counting rows with a null key and orphan rows whose key matches no current
    member, product or calendar date. Raises an error if a fact's key column and its dimension's key
    have different data types.
    """
    sources = Sources(spark, source_dir)
    orders = order_export(sources)
    lines = orders.entries(LINES, "customer_id", "product_id", "order_date")
    payments = orders.entries(ATTEMPTS, "customer_id", "payment_date")
    tables = {
        "order_lines": lines.withColumnRenamed("order_date", "date_value"),
        "payments": payments.withColumnRenamed("payment_date", "date_value"),
        "shipment_entries": shipment_export(sources).entries(ENTRIES, "product_id"),
        "customer": customer_feed(sources).current(),
        "product": product_feed(sources).rows,
        "date": date_dimension(spark),
    }
    return profile_columns(tables, CONFORMED_KEYS).select(
        F.col("model").alias("fact"),
        F.col("refers_to").alias("dimension"),
        F.col("row_count").alias("fact_rows"),
        "null_rows",
        "orphan_rows",
        F.col("orphan_values").alias("orphan_keys"),
        (F.col("orphan_rows") == 0).alias("conformed"),
    )


def default_address_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find members with more than one default shipping address.

    Multiple defaults make the shipping address ambiguous at checkout. Only each member's current
    address list is checked, and having no default is allowed.
    """
    members = customer_feed(Sources(spark, source_dir)).current("addresses")
    default_addresses = F.filter("addresses", lambda address: address["is_default"])
    return members.select(
        "customer_id",
        F.size("addresses").alias("address_count"),
        F.size(default_addresses).alias("default_count"),
    ).where(F.col("default_count") > 1)


def orders_table_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile the change feed's current orders against the order export and return mismatches.

    The export is the source of truth. `difference` is 'missing' if the feed lacks the order,
    'unexpected' if only the feed has it, and 'changed' if the customer, date, status or total
    differs, in which case `changed_columns` lists the differing columns.
    """
    sources = Sources(spark, source_dir)
    columns = ["customer_id", "order_date", "status", "total_amount"]
    actual = (
        order_feed(sources)
        .current(*columns)
        .withColumn("order_date", to_day("order_date"))
    )
    return diff_tables(
        order_export(sources).records(*columns), actual, ["order_id"], columns
    )


def order_volume_anomalies(
    spark: SparkSession,
    source_dir: str,
    *,
    sensitivity: float = 0.3,
    baseline_days: int = 30
) -> DataFrame:
    """Flag days whose order count is anomalous relative to a trailing baseline.

    One row per day from the first order to the last, so an outage appears as a day with 0 orders. A
    day is flagged if its count is more than 1/`sensitivity` standard deviations from the mean of
    the preceding `baseline_days`.
    """
    orders = order_feed(Sources(spark, source_dir)).current("order_date")
    daily_volume = detect_volume_anomalies(
        orders, "order_date", sensitivity, baseline_days
    )
    return daily_volume.withColumnsRenamed(
        {"day": "order_date", "row_count": "order_count"}
    )


def order_freshness_anomalies(
    spark: SparkSession,
    source_dir: str,
    *,
    tolerance: float = 3.0,
    baseline_days: int = 7
) -> DataFrame:
    """Flag days with an unusually long gap between updates to the order source.

    One row per day with updates. `max_gap_seconds` is the longest gap that ended on that day. A day
    is flagged if this exceeds `tolerance` times the mean of the preceding `baseline_days`.
    """
    changes = order_feed(Sources(spark, source_dir)).rows
    daily_freshness = detect_freshness_anomalies(
        changes, "updated_at", tolerance, baseline_days
    )
    return daily_freshness.withColumnRenamed("day", "update_date")
