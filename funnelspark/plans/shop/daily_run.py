"""Scheduled daily pipeline for the shop."""

from pyspark.sql import DataFrame, SparkSession

from funnelspark.operators.quality import require_rows, require_same_count
from funnelspark.plans.audit import AuditedRun
from funnelspark.plans.models import Model, require_built, run_models
from funnelspark.plans.shop.feeds import ORDER_COLUMNS, order_feed
from funnelspark.plans.shop.marts import OrderSelection, daily_sales
from funnelspark.session import materialize
from funnelspark.sources.raw import Sources
from funnelspark.sources.table import Warehouse


def daily_models(sources: Sources, guarded: bool = False) -> list[Model]:
    """Define the order staging model and the two daily marts.

    If `guarded` is set, the staging model fails when the source is empty.
    """

    def stage_orders() -> DataFrame:
        feed = order_feed(sources)
        if guarded:
            require_rows(feed.rows, "the order source")
        # Materialize so the feed is deduplicated only once for the marts, row counts and checks.
        orders = materialize(feed.current(*ORDER_COLUMNS))
        orders.createOrReplaceTempView("stg_orders")
        return orders

    return [
        Model("stg_orders", stage_orders, layer="staging", materialized="view"),
        Model("mart_orders", OrderSelection().apply, ["stg_orders"]),
        Model("mart_daily_sales", daily_sales, ["stg_orders"]),
    ]


def shop_daily_run(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build, audit and validate the daily order models, and return this run's audit entries.

    Builds `stg_orders` (a view of current orders), `mart_orders` (excluding guests and test
    accounts) and `mart_daily_sales`. Each run appends the models' start and end events, row counts
    and durations to the `audit_log` table.

    An empty source fails the run before any mart is written. Failed runs are also logged. The run
    fails as well if the staging row count differs from the number of distinct source orders.
    """
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    audit = AuditedRun(warehouse.table("audit_log"))
    models = [audit.announcing(model) for model in daily_models(sources, guarded=True)]
    model_runs = run_models(warehouse, models)
    audit_entries = audit.finish(model_runs)
    source_order_ids = order_feed(sources).rows.select("order_id").distinct()
    require_same_count(
        require_built(model_runs)["stg_orders"], source_order_ids, "stg_orders"
    )
    return audit_entries
