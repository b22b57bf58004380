"""Analyses of the shop's customers, orders and products."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelspark.functions.dates import month_label, month_start
from funnelspark.functions.keys import hash_key, concat_key
from funnelspark.functions.measures import (
    TOTAL_TYPE,
    line_total,
    mean,
    coalesce_zero,
    total,
)
from funnelspark.operators.hierarchy import roll_up
from funnelspark.operators.joins import lookup
from funnelspark.operators.numbering import add_rank, filter_top_ranked
from funnelspark.plans.exports.layouts import LINES, order_export
from funnelspark.plans.shop.feeds import customer_feed, order_feed
from funnelspark.session import materialize
from funnelspark.sources.raw import Sources


def orders_hash_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Give each current order a key hashed from its id and date, the same in every load.

    `order_key` is the SHA-256 of `key_text`, the id and the order time to the second. Unlike a row
    number it doesn't shift when other orders come or go, so incremental tables can keep it.
    """
    columns = ["order_date", "customer_id", "total_amount"]
    to_the_second = F.substring_index(F.col("order_date").cast("string"), ".", 1)
    orders = order_feed(Sources(spark, source_dir)).current(*columns)
    return orders.select(
        hash_key("order_id", to_the_second).alias("order_key"),
        concat_key("order_id", to_the_second).alias("key_text"),
        *orders.columns,
    )


def orders_with_customer_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the current orders of present members with the member's name, for order enquiries.

    One row per order. Orders of guests and of unknown or deleted customers are left out.
    """
    sources = Sources(spark, source_dir)
    orders = order_feed(sources).current("customer_id", "order_date", "total_amount")
    named = lookup(
        orders, customer_feed(sources).current("full_name"), ["customer_id"], "inner"
    )
    return named.withColumnRenamed("full_name", "customer_name")


def customer_behavior(
    spark: SparkSession, source_dir: str, *, min_orders: int = 5
) -> DataFrame:
    """Rank the members who have more than `min_orders` orders by what they have spent.

    One row per such member, with their number of orders and their total and mean order value.
    Members who spent the same share a `spend_rank`.
    """
    sources = Sources(spark, source_dir)
    spending = (
        order_feed(sources)
        .current("customer_id", "total_amount")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("order_count"),
            total("total_amount").alias("total_spent"),
            mean(F.sum("total_amount"), F.count("total_amount")).alias(
                "avg_order_value"
            ),
        )
        .where(F.col("order_count") > min_orders)
    )
    members = customer_feed(sources).current("full_name").join(spending, "customer_id")
    return add_rank(members, "spend_rank", "total_spent")


def new_vs_existing_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare monthly purchases of customers in their first month with those of all others.

    One row per month and `customer_type`, 'new' or 'existing', which shows whether growth comes
    from winning customers or from keeping them. Guests and undated orders are left out.
    """
    orders = order_feed(Sources(spark, source_dir)).current(
        "customer_id", "order_date", "total_amount"
    )
    customer_months = (
        orders.dropna(subset=["customer_id", "order_date"])
        .groupBy("customer_id", month_start("order_date").alias("year_month"))
        .agg(
            F.count("*").alias("orders"),
            F.count("total_amount").alias("priced_orders"),
            F.sum("total_amount").alias("sales"),
        )
    )
    is_first = (
        F.row_number().over(Window.partitionBy("customer_id").orderBy("year_month"))
        == 1
    )
    return (
        customer_months.withColumn(
            "customer_type", F.when(is_first, "new").otherwise("existing")
        )
        .groupBy("year_month", "customer_type")
        .agg(
            F.count("*").alias("customer_count"),
            F.sum("orders").alias("order_count"),
            total("sales").alias("total_sales"),
            mean(F.sum("sales"), F.sum("priced_orders")).alias("avg_order_value"),
        )
        .withColumn("year_month", month_label("year_month"))
    )


def product_sales_ranking(
    spark: SparkSession, source_dir: str, *, top: int = 100
) -> DataFrame:
    """Rank the best-selling products; products tied at the limit all stay.

    Sales are quantity times unit price over all order lines that have both, returns counting
    negative. Products that sold the same share a `sales_rank`.
    """
    export = order_export(Sources(spark, source_dir))
    products = (
        export.entries(LINES, "product_id", "quantity", "unit_price")
        .dropna()
        .groupBy("product_id")
        .agg(
            F.count_distinct("order_id").alias("order_count"),
            F.sum("quantity").alias("quantity"),
            total(line_total()).alias("total_sales"),
        )
    )
    return filter_top_ranked(products, "sales_rank", "total_sales", top)


def category_tree_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll sales up the category hierarchy, so that each category includes all below it.

    One row per listed category, with its own sales and those of its subtree. A line counts under
    the category that the export gives it, and once per subtree even where categories have several
    parents or form a cycle.
    """
    sources = Sources(spark, source_dir)
    own = materialize(
        order_export(sources)
        .entries(LINES, "category_id", "quantity", "unit_price")
        .groupBy(F.col("category_id").alias("code_id"))
        .agg(F.count("*").alias("lines"), F.sum(line_total()).alias("sales"))
    )
    subtrees = roll_up(sources.code_list("shop_category"), "code_id", "parent_id", own)
    return lookup(
        subtrees, own.select("code_id", F.col("sales").alias("own")), ["code_id"]
    ).select(
        F.col("code_id").alias("category_id"),
        F.col("members").alias("subtree_size"),
        F.col("lines").alias("line_count"),
        coalesce_zero("own").cast(TOTAL_TYPE).alias("own_sales"),
        F.col("sales").cast(TOTAL_TYPE).alias("subtree_sales"),
    )
