"""Jobs that build the shop's star schema and marts, in full or one table at a time."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from funnelspark.plans.date_dimension import date_dimension
from funnelspark.plans.exports.layouts import order_export
from funnelspark.plans.models import (
    Model,
    build_models,
    count_model_rows,
    select_with_upstream,
)
from funnelspark.plans.shop import dimensions, facts, marts
from funnelspark.plans.shop.dimensions import NEW_CUSTOMER_START
from funnelspark.plans.shop.feeds import (
    ORDER_COLUMNS,
    customer_feed,
    order_feed,
    product_feed,
)
from funnelspark.sources.raw import Sources
from funnelspark.sources.table import Warehouse


def build_shop_models(
    sources: Sources, period_start: date = NEW_CUSTOMER_START
) -> list[Model]:
    """Return the seven models of the shop's star schema in dependency order."""

    def build_customers() -> DataFrame:
        orders = order_feed(sources).current("customer_id", "order_date")
        return dimensions.build_customer_dimension(
            customer_feed(sources), orders, period_start
        )

    def build_products() -> DataFrame:
        categories = sources.code_list("shop_category")
        return dimensions.build_product_dimension(product_feed(sources), categories)

    def build_order_lines() -> DataFrame:
        return facts.build_order_line_fact(order_export(sources))

    def build_segment_sales() -> DataFrame:
        orders = order_feed(sources).current(
            "customer_id", "order_date", "total_amount"
        )
        return marts.compute_segment_sales(orders)

    return [
        Model("dim_date", partial(date_dimension, sources.spark), layer="dimension"),
        Model("dim_shop_customers", build_customers, layer="dimension"),
        Model("dim_shop_products", build_products, layer="dimension"),
        Model("fact_order_lines", build_order_lines, layer="fact"),
        Model(
            "mart_orders_wide",
            marts.wide_order_lines,
            ["fact_order_lines", "dim_shop_customers", "dim_shop_products", "dim_date"],
        ),
        Model(
            "mart_monthly_category_sales",
            marts.monthly_category_sales,
            ["fact_order_lines", "dim_shop_products"],
        ),
        Model("mart_customer_segment_sales", build_segment_sales),
    ]


def shop_star_build(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    period_start: date = NEW_CUSTOMER_START,
) -> DataFrame:
    """Build the shop's dimensions, fact table and marts, and return each table's row count.

    Overwrites the date, customer and product dimensions, the order line fact table, and the wide,
    category and segment marts. Rerun the job to complete a failed or interrupted build.
    """
    models = build_shop_models(Sources(spark, source_dir), period_start)
    model_dfs = build_models(Warehouse(spark, warehouse_dir), models)
    return count_model_rows(models, model_dfs).drop("materialized")


def dim_shop_customers(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    period_start: date = NEW_CUSTOMER_START,
) -> DataFrame:
    """Write the customer dimension with a new-customer flag.

    One row per member, with their registration and first order dates. A member is new if their
    first order is on or after `period_start`. Members with no orders are not flagged as new.
    """
    return _build_table(
        spark, source_dir, warehouse_dir, "dim_shop_customers", period_start
    )


def dim_shop_products(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the product dimension, with each product's category and parent category.

    One row per product, in its current state. If the category or parent is missing from the lookup
    table, the product is kept and the corresponding name is null.
    """
    return _build_table(spark, source_dir, warehouse_dir, "dim_shop_products")


def fact_order_lines(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the transaction fact table, one row per order line.

    Lines come from the order export, regardless of order status. `total_amount` is computed from
    quantity and unit price, since the exported subtotals can be wrong. Foreign keys are not
    validated here; see `conformed_dimension_coverage`.
    """
    return _build_table(spark, source_dir, warehouse_dir, "fact_order_lines")


def mart_orders_wide(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the star schema as a denormalized table of order lines, for analysis without joins.

    One row per order line, with its customer, product and date attributes. Lines with no matching
    dimension row are kept with null attributes, so totals reconcile with the fact table.
    """
    return _build_table(spark, source_dir, warehouse_dir, "mart_orders_wide")


def mart_monthly_category_sales(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write sales aggregated by month and product category.

    Lines are attributed to the product's current category, so months stay comparable when products
    are recategorized. Unknown products are grouped under a null category; lines without a date are
    excluded.
    """
    return _build_table(spark, source_dir, warehouse_dir, "mart_monthly_category_sales")


def mart_customer_segment_sales(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write monthly sales for the premium, regular and light order segments.

    One row per month and segment. An order is premium if its total is at least 10,000, regular if
    at least 1,000 and light otherwise, so a customer can appear in multiple segments.
    """
    return _build_table(spark, source_dir, warehouse_dir, "mart_customer_segment_sales")


def mart_daily_sales(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write order counts and sales aggregated by calendar day.

    Covers all current orders, including guest and test account orders. Orders without a date are
    grouped into one row with a null date.
    """
    orders = order_feed(Sources(spark, source_dir)).current(
        "order_date", "total_amount"
    )
    return Warehouse(spark, warehouse_dir).store(
        "mart_daily_sales", marts.daily_sales(orders)
    )


def mart_period_sales(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write order counts and sales aggregated by month and by quarter.

    `grain` identifies the aggregation level, and `period` is formatted like '2024-03' or '2024-Q1'.
    Orders without a date are excluded.
    """
    orders = order_feed(Sources(spark, source_dir)).current(
        "order_date", "total_amount"
    )
    return Warehouse(spark, warehouse_dir).store(
        "mart_period_sales", marts.compute_period_sales(orders)
    )


def mart_orders_filtered(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    start_date: date | None = date(2024, 1, 1),
    end_date: date | None = date(2024, 12, 31),
    min_order_amount: Decimal | None = Decimal(1000),
    target_customer_id: str | None = None,
    include_test_orders: bool = False,
    exclude_columns: Sequence[str] = ("change_seq", "load_no"),
) -> DataFrame:
    """Write the current orders that match the given filters; None disables a filter.

    The date bounds and minimum amount are inclusive. Orders with a null in a filtered column are
    dropped, so excluding test accounts also excludes guests. Filters apply only to the latest
    version of each order.
    """
    selection = marts.OrderSelection(
        start_date,
        end_date,
        min_order_amount,
        target_customer_id,
        include_test_orders,
        exclude_columns,
    )
    orders = order_feed(Sources(spark, source_dir)).current(
        *ORDER_COLUMNS, "change_seq", "load_no"
    )
    return Warehouse(spark, warehouse_dir).store(
        "mart_orders_filtered", selection.apply(orders)
    )


def fact_order_process(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write an accumulating snapshot of order milestones and lead times in days.

    One row per order, with its order, ship, delivery and arrival dates. A milestone is the first
    date on which the order had that status, or null if the status was skipped or not yet reached.
    """
    fact = facts.build_order_process_fact(order_feed(Sources(spark, source_dir)))
    return Warehouse(spark, warehouse_dir).store("fact_order_process", fact)


def member_count_snapshot(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    first_day: date = date(2024, 1, 1),
    last_day: date = date(2024, 12, 31),
) -> DataFrame:
    """Write a daily snapshot of end-of-day member counts, with how many joined and left.

    One row per day in the period, including days with no activity. A customer's state comes from
    their latest change dated on or before that day, including late-arriving changes.
    """
    fact = facts.build_member_count_fact(
        customer_feed(Sources(spark, source_dir)), first_day, last_day
    )
    return Warehouse(spark, warehouse_dir).store("member_count_snapshot", fact)


def _build_table(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None,
    name: str,
    period_start: date = NEW_CUSTOMER_START,
) -> DataFrame:
    """Write only the named table. Shop keys are stable, so upstream models can be views."""
    *upstream, target = select_with_upstream(
        build_shop_models(Sources(spark, source_dir), period_start), name
    )
    views = [replace(model, materialized="view") for model in upstream]
    return build_models(Warehouse(spark, warehouse_dir), [*views, target])[name]
