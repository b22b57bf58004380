"""Data marts built from the shop's current orders or its star schema."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelspark.functions.dates import (
    to_day,
    month_label,
    month_start,
    quarter_label,
    within_days,
)
from funnelspark.functions.measures import assign_segment, total
from funnelspark.operators.filters import exclude_prefix, apply_optional_filter
from funnelspark.operators.joins import lookup

TEST_ACCOUNT_PREFIX = "TEST"

# Minimum order amount for each segment. All other orders get the default segment.
SEGMENT_BOUNDS = {"premium": 10000, "regular": 1000}
DEFAULT_SEGMENT = "light"


@dataclass(frozen=True)
class OrderSelection:
    """Row and column filters for the orders a run publishes. Filters set to None are skipped."""

    start_date: date | None = None
    end_date: date | None = None
    min_order_amount: Decimal | None = None
    target_customer_id: str | None = None
    include_test_orders: bool = False
    exclude_columns: Sequence[str] = ()

    def apply(self, orders: DataFrame) -> DataFrame:
        """Apply the filters to `orders`. Excluding test accounts also excludes guest orders."""
        orders = orders.where(within_days("order_date", self.start_date, self.end_date))
        orders = apply_optional_filter(
            orders, "total_amount", self.min_order_amount, ">="
        )
        orders = apply_optional_filter(orders, "customer_id", self.target_customer_id)
        prefix = None if self.include_test_orders else TEST_ACCOUNT_PREFIX
        return exclude_prefix(orders, "customer_id", prefix).drop(*self.exclude_columns)


def daily_sales(orders: DataFrame) -> DataFrame:
    """Aggregate order count and sales by calendar day. Null dates are grouped into one row."""
    return orders.groupBy(to_day("order_date").alias("order_date")).agg(
        F.count("*").alias("order_count"), total("total_amount").alias("total_sales")
    )


def compute_period_sales(orders: DataFrame) -> DataFrame:
    """Roll up daily order counts and sales by month and by quarter."""
    period_by_grain = F.create_map(
        F.lit("month"),
        month_label("order_date"),
        F.lit("quarter"),
        quarter_label("order_date"),
    )
    return (
        daily_sales(orders.dropna(subset="order_date"))
        .select("*", F.explode(period_by_grain).alias("grain", "period"))
        .groupBy("grain", "period")
        .agg(
            F.sum("order_count").alias("order_count"),
            total("total_sales").alias("total_sales"),
        )
    )


def compute_segment_sales(orders: DataFrame) -> DataFrame:
    """Aggregate sales by month and segment, assigning each order a segment based on its amount."""
    order_segment = assign_segment("total_amount", SEGMENT_BOUNDS, DEFAULT_SEGMENT)
    return (
        orders.groupBy(
            month_start("order_date").alias("year_month"),
            order_segment.alias("segment"),
        )
        .agg(
            F.count("*").alias("order_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            total("total_amount").alias("total_sales"),
        )
        .withColumn("year_month", month_label("year_month"))
    )


def monthly_category_sales(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate order line sales by month and each product's current category."""
    categories = products.select("product_id", "category_id", "category_name")
    month_key = F.expr("order_date_key div 100")
    label = F.format_string(
        "%04d-%02d", F.expr("year_month div 100"), F.col("year_month") % 100
    )
    return (
        lookup(lines.dropna(subset="order_date_key"), categories, ["product_id"])
        .groupBy(month_key.alias("year_month"), "category_id", "category_name")
        .agg(
            F.count_distinct("order_id").alias("order_count"),
            F.sum("quantity").alias("quantity"),
            total("total_amount").alias("total_sales"),
        )
        .withColumn("year_month", label)
    )


def wide_order_lines(
    lines: DataFrame, customers: DataFrame, products: DataFrame, dates: DataFrame
) -> DataFrame:
    """Denormalize order lines by left joining the customer, product and date dimensions."""
    customers = customers.withColumnRenamed("name", "customer_name")
    products = products.withColumnRenamed("name", "product_name")
    dates = dates.withColumnsRenamed(
        {"date_key": "order_date_key", "date_value": "order_date"}
    )
    enriched_lines = lookup(lines, customers, ["customer_id"])
    enriched_lines = lookup(enriched_lines, products, ["product_id"])
    return lookup(enriched_lines, dates, ["order_date_key"]).select(
        "order_id",
        "line_no",
        "order_date",
        "year",
        "quarter",
        "month",
        "day_of_week",
        "customer_id",
        "customer_name",
        "is_new_customer",
        "product_id",
        "product_name",
        "category_name",
        "quantity",
        "unit_price",
        "total_amount",
        "status",
    )
