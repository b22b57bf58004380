"""Order, payment, shipment and inventory reports built directly from the exports."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelspark.functions.dates import date_key, month_label, month_start
from funnelspark.functions.measures import (
    TOTAL_TYPE,
    array_sum,
    line_total,
    coalesce_zero,
    sum_or_zero,
)
from funnelspark.operators.joins import lookup
from funnelspark.operators.periods import compute_daily_balances
from funnelspark.plans.exports.layouts import (
    ATTEMPTS,
    ENTRIES,
    LINES,
    order_export,
    shipment_export,
)
from funnelspark.plans.exports.shipment_entities import ENTRY_RECENCY
from funnelspark.sources.raw import Sources
from funnelspark.sources.table import Warehouse

# Payment attempt statuses, plus the order status for which no payment is due.
PAID = "paid"
FAILED = "failed"
REFUNDED = "refunded"
CANCELLED = "cancelled"

PURCHASE_DETAILS = {
    "who": ("customer_id", "customer_name"),
    "what": ("product_id", "product_name"),
    "when": ("order_date",),
    "where": ("address_id", "prefecture_name", "warehouse_id"),
    "how many": ("quantity", "unit_price"),
    "how": ("payment_method", "carrier"),
}


def order_event_table(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write each purchase as a business event: who bought what, when, where, how many and how.

    Returns one row per order line, with names as of the order. Business users can read the table
    without knowing the data model and use it to agree on star schema requirements.
    `payment_method` comes from the order's first successful payment, or is null if there is none.
    """
    detail_cols = [name for names in PURCHASE_DETAILS.values() for name in names]
    export = order_export(Sources(spark, source_dir))
    lines = export.entries(LINES, *detail_cols, "payment_status")
    method = F.try_element_at("payment_method", _first_paid_attempt())
    events = lines.withColumns(
        {"payment_method": method, "amount": line_total().cast(TOTAL_TYPE)}
    )
    return Warehouse(spark, warehouse_dir).store(
        "order_events", events.drop("payment_status")
    )


def payment_attempt_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize each order's payment attempt counts, latest attempt and first successful attempt.

    Returns one row per order, including orders with no attempts. Attempts are ordered by their
    position in the export's lists, which is more reliable than their dates.
    """
    export = order_export(Sources(spark, source_dir))
    orders = export.records(
        "payment_status", "payment_method", "payment_date", "payment_amount"
    )
    return orders.withColumn("first_paid_attempt", _first_paid_attempt()).select(
        "order_id",
        F.size("payment_status").alias("attempt_count"),
        F.size(F.filter("payment_status", lambda status: status == FAILED)).alias(
            "failed_count"
        ),
        F.try_element_at("payment_status", F.lit(-1)).alias("latest_status"),
        F.try_element_at("payment_method", F.lit(-1)).alias("latest_method"),
        "first_paid_attempt",
        F.try_element_at("payment_date", "first_paid_attempt").alias("first_paid_date"),
        F.try_element_at("payment_amount", "first_paid_attempt").alias(
            "first_paid_amount"
        ),
    )


def order_payment_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile order totals against payments to find underpayments and duplicate charges.

    Returns one row per order. `net_paid` is the sum of its payments and refunds, and the amount due
    is zero for a cancelled order. `standing` is 'settled', 'underpaid' or 'overpaid', or 'unknown'
    if a required amount is null.
    """
    export = order_export(Sources(spark, source_dir))
    orders = export.records(
        "status", "total_amount", "payment_status", "payment_amount"
    )
    cash_flows = F.zip_with(
        "payment_status",
        "payment_amount",
        lambda status, amount: F.when(status.isin(PAID, REFUNDED), amount).otherwise(0),
    )
    amount_due = F.when(F.col("status") == CANCELLED, 0).otherwise(
        F.col("total_amount")
    )
    balance = F.col("net_paid") - F.col("amount_due")
    balance_status = (
        F.when(balance == 0, "settled")
        .when(balance < 0, "underpaid")
        .when(balance > 0, "overpaid")
        .otherwise("unknown")
    )
    balances = orders.select(
        "order_id",
        "status",
        amount_due.alias("amount_due"),
        array_sum(cash_flows).alias("net_paid"),
    )
    return balances.withColumn("standing", balance_status)


def payment_fees_by_method(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate successful payments and their fees by month and payment method.

    Every 'paid' attempt, including duplicate charges, is counted in the month of its payment date.
    The fee defaults to zero if a method has none listed; if it has several, the highest applies.
    """
    sources = Sources(spark, source_dir)
    attempts = order_export(sources).entries(
        ATTEMPTS, "payment_method", "payment_status", "payment_amount", "payment_date"
    )
    monthly_totals = (
        attempts.where(F.col("payment_status") == PAID)
        .groupBy(month_start("payment_date").alias("month"), "payment_method")
        .agg(
            F.count("*").alias("payment_count"),
            sum_or_zero("payment_amount").alias("paid"),
        )
    )
    methods = sources.code_list("payment_method").groupBy(
        F.col("code_id").alias("payment_method")
    )
    fee_amount = (coalesce_zero("fee") * F.col("payment_count")).cast(TOTAL_TYPE)
    return lookup(
        monthly_totals, methods.agg(F.max("fee").alias("fee")), ["payment_method"]
    ).select(
        month_label("month").alias("year_month"),
        "payment_method",
        "payment_count",
        F.col("paid").alias("paid_amount"),
        fee_amount.alias("fee_amount"),
        (F.col("paid") + fee_amount).alias("total_with_fee"),
    )


def split_shipments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find orders that were split across multiple shipments.

    Returns one row per split order, with counts of shipments, inventory units, carriers and
    warehouses, and the first and last shipment dates.
    """
    entries = shipment_export(Sources(spark, source_dir)).entries(
        ENTRIES, "order_id", "shipment_date", "carrier", "warehouse_id", keep_empty=True
    )
    by_order = entries.dropna(subset="order_id").groupBy("order_id")
    orders = by_order.agg(
        F.count_if(coalesce_zero("entry_no") <= 1).alias("shipment_count"),
        F.count("entry_no").alias("entry_count"),
        F.count_distinct("carrier").alias("carrier_count"),
        F.count_distinct("warehouse_id").alias("warehouse_count"),
        F.min("shipment_date").alias("first_shipment_date"),
        F.max("shipment_date").alias("last_shipment_date"),
    )
    return orders.where(F.col("shipment_count") > 1)


def prefecture_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the orders, addresses, customers and warehouses in each prefecture.

    Returns one row per raw prefecture name, so a misspelled name appears as a separate row. Use it
    to compare the geographic distribution of demand and inventory.
    """
    export = order_export(Sources(spark, source_dir))
    destinations = (
        export.records("prefecture_name", "address_id", "customer_id")
        .dropna(subset="prefecture_name")
        .groupBy("prefecture_name")
        .agg(
            F.count("*").alias("order_count"),
            F.count_distinct("address_id").alias("address_count"),
            F.count_distinct("customer_id").alias("customer_count"),
        )
    )
    origins = (
        export.with_copies()
        .entries(LINES, "warehouse_prefecture", "warehouse_id")
        .dropna(subset="warehouse_prefecture")
        .groupBy(F.col("warehouse_prefecture").alias("prefecture_name"))
        .agg(F.count_distinct("warehouse_id").alias("warehouse_count"))
    )
    return destinations.join(origins, "prefecture_name", "full").fillna(0)


def ordered_vs_shipped(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare orders with shipments by month and product.

    Order lines are counted by order month and inventory units by ship month; a side with no rows
    reports 0. The two facts are unioned and then aggregated to avoid join fan-out.
    """
    sources = Sources(spark, source_dir)
    orders = order_export(sources)
    lines = orders.entries(LINES, "order_date", "product_id", "quantity", "unit_price")
    entries = shipment_export(sources).entries(ENTRIES, "shipped_date", "product_id")
    unioned = lines.withColumnRenamed("order_date", "day").unionByName(
        entries.withColumnRenamed("shipped_date", "day"), allowMissingColumns=True
    )
    return (
        unioned.dropna(subset=["day", "product_id"])
        .groupBy(month_start("day").alias("year_month"), "product_id")
        .agg(
            F.count("line_no").alias("ordered_lines"),
            sum_or_zero(line_total()).alias("ordered_amount"),
            F.count("entry_no").alias("shipped_entries"),
        )
        .withColumn("year_month", month_label("year_month"))
    )


def inventory_daily_snapshot(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    first_day: date = date(2024, 1, 1),
    last_day: date = date(2024, 12, 31),
) -> DataFrame:
    """Write a daily snapshot of on-hand inventory by product and warehouse.

    Returns one row per day in the period on which a warehouse held the product. A unit is on hand
    from its received date through the day before it is first shipped. Each unit contributes just
    two movements to the balance, inbound and outbound, regardless of how long it is in stock.
    """
    unit_cols = ["product_id", "warehouse_id", "received_date"]
    export = shipment_export(Sources(spark, source_dir)).with_copies()
    entries = export.entries(
        ENTRIES, "inventory_id", *unit_cols, "last_updated_date", "shipped_date"
    )
    on_hand_intervals = (
        entries.dropna(subset="inventory_id")
        .groupBy("inventory_id")
        .agg(
            F.max_by(F.struct(*unit_cols), F.struct(*ENTRY_RECENCY)).alias("unit"),
            F.min("shipped_date").alias("left_date"),
        )
        .select("unit.*", "left_date")
        .where(
            F.col("left_date").isNull() | (F.col("left_date") > F.col("received_date"))
        )
    )
    group_cols = ["product_id", "warehouse_id"]
    stock_deltas = F.stack(F.lit(2), "received_date", F.lit(1), "left_date", F.lit(-1))
    movements = on_hand_intervals.select(
        *group_cols, stock_deltas.alias("day", "change")
    )
    snapshot = (
        compute_daily_balances(movements, group_cols, first_day, last_day)
        .where(F.col("balance") > 0)
        .select(
            date_key("day").alias("snapshot_date_key"),
            *group_cols,
            F.col("balance").alias("quantity_on_hand"),
        )
    )
    return Warehouse(spark, warehouse_dir).store("inventory_daily_snapshot", snapshot)


def _first_paid_attempt() -> Column:
    return F.nullif(F.array_position("payment_status", PAID), F.lit(0)).cast("int")
