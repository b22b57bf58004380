"""Dimension tables of the sales star schema, built from staged master tables.

Surrogate keys are row numbers ordered by business key, with the other columns as tie-breakers, so
the same input always yields the same keys. Keys can change when a master table grows, so the fact
table is rebuilt together with its dimensions. A duplicate lookup code duplicates the rows that
reference it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelspark.operators.joins import lookup
from funnelspark.operators.numbering import add_dense_key, add_row_number


def sales_person_dimension(sales_persons: DataFrame) -> DataFrame:
    """Build the sales person dimension with the surrogate key `sales_person_key`."""
    return add_row_number(sales_persons, "sales_person_key", sales_persons.columns)


def customer_dimension(customers: DataFrame, channels: DataFrame) -> DataFrame:
    """Build the customer dimension with `customer_key` and the channel key and name."""
    with_channel_key = add_dense_key(customers, "channel_key", "channel_id")
    members = lookup(with_channel_key, channels, ["channel_id"]).select(
        "customer_id",
        "customer_name",
        "account_name",
        "phone_number",
        "email",
        "representative_name",
        "channel_key",
        "channel_name",
        "manager_name",
    )
    return add_row_number(members, "customer_key", members.columns)


def branch_dimension(branches: DataFrame, regions: DataFrame) -> DataFrame:
    """Build the branch dimension with `branch_key` and the region key and name."""
    with_region_key = add_dense_key(branches, "region_key", "region_id")
    members = lookup(with_region_key, regions, ["region_id"]).drop("region_id")
    return add_row_number(members, "branch_key", members.columns)


def product_dimension(
    products: DataFrame, categories: DataFrame, services: DataFrame
) -> DataFrame:
    """Build the product dimension with `product_key`, reusing category and service ids as keys."""
    joined = lookup(
        lookup(products, categories, ["category_id"]), services, ["service_id"]
    )
    members = joined.select(
        "product_id",
        "product_name",
        F.col("category_id").alias("category_key"),
        "category_name",
        F.col("service_id").alias("service_key"),
        "service_name",
    )
    return add_row_number(members, "product_key", members.columns)


def stage_dimension(stages: DataFrame) -> DataFrame:
    """Build the stage dimension with `stage_key` assigned in funnel order."""
    return add_row_number(
        stages, "stage_key", ["stage_order", "stage_id", "stage_name"]
    )
