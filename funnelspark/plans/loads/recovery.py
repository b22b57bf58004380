"""Full refresh of incremental order tables, with a reconciliation report of the differences."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelspark.functions.dates import month_label
from funnelspark.functions.measures import sum_or_zero
from funnelspark.plans.loads import orders
from funnelspark.plans.models import Model, build_models
from funnelspark.sources.table import Warehouse

# Maps each model name to its job and amount column.
REFRESHABLE_JOBS = {
    "orders_incremental_append": (orders.orders_incremental_append, "total_amount"),
    "orders_delete_insert": (orders.orders_delete_insert, "total_amount"),
    "daily_customer_orders_incremental": (
        orders.daily_customer_orders_incremental,
        "total_sales",
    ),
    "orders_incremental_merge": (orders.orders_incremental_merge, "total_amount"),
    "orders_microbatch_merge": (orders.orders_microbatch_merge, "total_amount"),
}


def incremental_models_refresh(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    models: Sequence[str] = tuple(REFRESHABLE_JOBS)[:3],
) -> DataFrame:
    """Rebuild order tables from the full feed and report the differences by model and month.

    Pending loads are applied first, so the report shows only what incremental runs can't correct.
    Entire rows are compared, and each extra duplicate counts as added or removed. The old table
    stays readable until the new one is complete, and later loads continue from the new one.
    """
    if not models or not set(models) <= set(REFRESHABLE_JOBS):
        raise ValueError(f"models must be some of {', '.join(REFRESHABLE_JOBS)}")
    warehouse = Warehouse(spark, warehouse_dir)

    def refresh(name: str) -> DataFrame:
        job, amount_column = REFRESHABLE_JOBS[name]
        before, after = orders.run_incremental_and_full_refresh(
            job, source_dir, warehouse
        )
        return _compute_monthly_changes(before, after, amount_column).select(
            F.lit(name).alias("model"), "*"
        )

    reports = [
        Model(name, partial(refresh, name), materialized="view") for name in set(models)
    ]
    return reduce(DataFrame.unionByName, build_models(warehouse, reports).values())


def _compute_monthly_changes(
    before: DataFrame, after: DataFrame, amount: str
) -> DataFrame:
    is_new = F.col("_is_new")
    count_delta = F.col("rows_after") - F.col("rows_before")
    combined = before.withColumn("_is_new", F.lit(False)).unionByName(
        after.withColumn("_is_new", F.lit(True))
    )
    row_counts = combined.groupBy(*after.drop("merged_in_load").columns).agg(
        F.count_if(~is_new).alias("rows_before"), F.count_if(is_new).alias("rows_after")
    )
    return row_counts.groupBy(month_label("order_date").alias("year_month")).agg(
        F.sum("rows_before").alias("rows_before"),
        F.sum("rows_after").alias("rows_after"),
        F.sum(F.greatest(count_delta, F.lit(0))).alias("rows_added"),
        F.sum(F.greatest(-count_delta, F.lit(0))).alias("rows_removed"),
        sum_or_zero(F.col(amount) * F.col("rows_before")).alias("amount_before"),
        sum_or_zero(F.col(amount) * F.col("rows_after")).alias("amount_after"),
    )
