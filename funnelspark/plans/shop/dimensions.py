"""Dimension tables for the shop's star schema, using source IDs as natural keys."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelspark.functions.dates import to_day
from funnelspark.operators.changes import ChangeFeed
from funnelspark.operators.joins import lookup

NEW_CUSTOMER_START = date(2025, 1, 1)


def build_customer_dimension(
    customers: ChangeFeed, orders: DataFrame, period_start: date = NEW_CUSTOMER_START
) -> DataFrame:
    """Build the customer dimension, excluding deleted customers.

    A customer is flagged as new if their first order is on or after `period_start`.
    """
    first_orders = orders.groupBy("customer_id").agg(
        to_day(F.min("order_date")).alias("first_order_date")
    )
    current_customers = customers.current("full_name", "email", "created_at")
    is_new = F.col("first_order_date") >= F.lit(period_start)
    return lookup(current_customers, first_orders, ["customer_id"]).select(
        "customer_id",
        F.col("full_name").alias("name"),
        "email",
        to_day("created_at").alias("registered_date"),
        "first_order_date",
        is_new.eqNullSafe(True).alias("is_new_customer"),
    )


def build_product_dimension(
    products: ChangeFeed, category_codes: DataFrame
) -> DataFrame:
    """Build the product dimension with each product's category and parent category.

    Categories are deduplicated before the join so that duplicate codes cannot fan out product rows.
    """
    min_attributes = F.min(F.struct("code_name", "parent_id")).alias("listed")
    categories = (
        category_codes.groupBy("code_id")
        .agg(min_attributes)
        .select("code_id", "listed.*")
    )
    category_lookup = categories.toDF(
        "category_id", "category_name", "parent_category_id"
    )
    parent_lookup = categories.drop("parent_id").toDF(
        "parent_category_id", "parent_category_name"
    )
    current_products = products.current("product_name", "category_id")
    current_products = lookup(
        current_products.withColumnRenamed("product_name", "name"),
        category_lookup,
        ["category_id"],
    )
    return lookup(current_products, parent_lookup, ["parent_category_id"])
