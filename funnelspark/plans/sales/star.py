"""Jobs that build the sales star schema, in full or one table at a time.

A dimension's surrogate keys shift when rows are added to its master table. If the warehouse already
contains the fact table, any job that writes a dimension therefore rebuilds the fact table too.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from funnelspark.plans.date_dimension import load_calendar
from funnelspark.plans.models import (
    Model,
    build_models,
    count_model_rows,
    select_with_upstream,
)
from funnelspark.plans.sales import dimensions, facts, marts
from funnelspark.plans.sales.staging import STAGING_SOURCES, staged, staged_with_view
from funnelspark.sources.raw import Sources
from funnelspark.sources.table import Warehouse

FACT_TABLE = "fact_opportunity_events"


def sales_models(
    sources: Sources,
    *,
    create_views: bool = False,
    calendar_file: str | None = None,
    first_year: int = marts.FIRST_YEAR,
) -> list[Model]:
    """Return the nineteen sales warehouse models in dependency order."""
    load_staged = staged_with_view if create_views else staged
    view = partial(Model, layer="staging", materialized="view")
    table = partial(Model, layer="intermediate")

    def build_funnel(fact: DataFrame, stages: DataFrame) -> DataFrame:
        return marts.count_funnel(
            marts.get_funnel_entries(fact, stages, "stage_key", first_year)
        )

    return [
        *(
            view(f"stg_{name}", partial(load_staged, sources, name))
            for name in STAGING_SOURCES
        ),
        table("dim_date", partial(load_calendar, sources.spark, calendar_file)),
        table(
            "dim_sales_person", dimensions.sales_person_dimension, ["stg_sales_persons"]
        ),
        table(
            "dim_customer",
            dimensions.customer_dimension,
            ["stg_customers", "stg_channels"],
        ),
        table(
            "dim_branch", dimensions.branch_dimension, ["stg_branches", "stg_regions"]
        ),
        table(
            "dim_product",
            dimensions.product_dimension,
            ["stg_products", "stg_categories", "stg_services"],
        ),
        table("dim_stage", dimensions.stage_dimension, ["stg_stages"]),
        table(
            FACT_TABLE, facts.event_fact, ["stg_opportunity_events", *facts.DIMENSIONS]
        ),
        Model("mart_funnel_long", build_funnel, [FACT_TABLE, "dim_stage"]),
        Model(
            "mart_yoy_comparison",
            partial(marts.year_over_year, first_report_year=first_year + 1),
            [FACT_TABLE],
        ),
    ]


def build_tables(
    sources: Sources, warehouse: Warehouse, *table_names: str
) -> dict[str, DataFrame]:
    """Write the given tables and their upstream tables, and return all DataFrames by name."""
    return build_models(
        warehouse, select_with_upstream(sales_models(sources), *table_names)
    )


def star_schema_build(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    calendar_file: str | None = None,
    first_year: int = marts.FIRST_YEAR,
) -> DataFrame:
    """Build the full sales warehouse and report each model's row count.

    Creates ten staging views, then overwrites six dimensions, the event fact table and the funnel
    and year-over-year marts. Invalid rows never fail the build; `star_data_tests` reports them. If
    a model fails, its downstream models are skipped, the rest are built, and the job then fails.
    Rerunning the job completes a failed or interrupted build.

    `calendar_file` is a CSV file for the date dimension, which defaults to the years 2020 to 2030.
    The marts use events from `first_year` onward.
    """
    sources = Sources(spark, source_dir)
    models = sales_models(
        sources, create_views=True, calendar_file=calendar_file, first_year=first_year
    )
    return count_model_rows(
        models, build_models(Warehouse(spark, warehouse_dir), models)
    )


def dim_sales_person(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the sales person dimension.

    One row per master record, with the surrogate key `sales_person_key` numbered from 1 in id
    order. `manager_id` remains the manager's business key and isn't validated.
    """
    return _build_table(spark, source_dir, warehouse_dir, "dim_sales_person")


def dim_customer(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the customer dimension, with channel attributes.

    One row per master record, with the surrogate key `customer_key` numbered from 1 in id order.
    `channel_key` is assigned to every channel id that customers reference, even if it is missing
    from the code list, in which case `channel_name` is null.
    """
    return _build_table(spark, source_dir, warehouse_dir, "dim_customer")


def dim_branch(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the branch dimension, with region attributes.

    One row per branch and matching region record, with the surrogate key `branch_key` numbered from
    1 in id order. `region_key` is assigned to every region id that branches reference, even if it
    is missing from the code list.
    """
    return _build_table(spark, source_dir, warehouse_dir, "dim_branch")


def dim_product(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the product dimension, with category and service attributes.

    One row per product, with the surrogate key `product_key` numbered from 1 in id order. A
    category or service missing from the code list keeps its id as the key and has a null name.
    """
    return _build_table(spark, source_dir, warehouse_dir, "dim_product")


def dim_stage(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the stage dimension, keyed in funnel order.

    One row per source row, with the surrogate key `stage_key` numbered from 1 by `stage_order`,
    nulls first.
    """
    return _build_table(spark, source_dir, warehouse_dir, "dim_stage")


def fact_opportunity_events(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the event fact table and the five dimensions it references.

    One row each time a deal entered a stage, with its amounts and the date as `date_key`. No event
    is dropped: a null, unknown or malformed id yields a null foreign key. A duplicate id in a
    master table fans out its events; `source_key_duplicates` detects such ids beforehand.
    """
    return _build_table(spark, source_dir, warehouse_dir, FACT_TABLE)


def mart_funnel_long(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    first_year: int = marts.FIRST_YEAR,
    japanese_labels: bool = False,
) -> DataFrame:
    """Write the sales funnel mart: distinct event counts per month and stage.

    The output is in long format for funnel charts, with one row per month, stage name and stage
    order. Events without a timestamp or a known stage are excluded, and stages without events have
    no row. Run standalone, the job reads the staged events and doesn't need the fact table.
    `japanese_labels` renames the returned columns to the report headings.
    """
    sources = Sources(spark, source_dir)
    events = staged(sources, "opportunity_events")
    stages = staged(sources, "stages")
    funnel = marts.count_funnel(
        marts.get_funnel_entries(events, stages, "stage_id", first_year)
    )
    stored = Warehouse(spark, warehouse_dir).store("mart_funnel_long", funnel)
    return marts.with_japanese_labels(stored) if japanese_labels else stored


def mart_yoy_comparison(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    first_report_year: int = marts.FIRST_REPORT_YEAR,
    japanese_labels: bool = False,
) -> DataFrame:
    """Write the monthly year-over-year sales comparison mart.

    One row per month with events. `deals` counts distinct events of any stage, `contracts` counts
    those with a positive contract amount, and `expected` and `amount` sum the expected and contract
    amounts. Each measure has `_cur`, `_prev` and `_yoy` (percent change) columns. Run standalone,
    the job doesn't need the fact table: it weights each staged event by its join fan-out, the
    number of fact rows it would produce. `japanese_labels` renames the returned columns to the
    report headings.
    """
    sources = Sources(spark, source_dir)
    events = staged(sources, "opportunity_events")
    yoy = marts.year_over_year(
        events, first_report_year, facts.get_events_with_fanout(sources)
    )
    stored = Warehouse(spark, warehouse_dir).store("mart_yoy_comparison", yoy)
    return marts.with_japanese_labels(stored) if japanese_labels else stored


def opportunity_events_wide(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the sales star schema as one denormalized event table, for analysis without joins.

    One row per fact row, with sales person, customer, product, branch and stage names in place of
    foreign keys. An unmatched id leaves the corresponding names null.
    """
    wide_events = facts.build_wide_events(Sources(spark, source_dir))
    return Warehouse(spark, warehouse_dir).store("opportunity_events_wide", wide_events)


def yoy_by_dimension(
    spark: SparkSession,
    source_dir: str,
    *,
    first_report_year: int = marts.FIRST_REPORT_YEAR,
) -> DataFrame:
    """Compute monthly year-over-year results by region, branch, channel and service.

    One row per dimension, `member` name and month with events, with measures defined as in
    `mart_yoy_comparison`. Events with a null name in a dimension are grouped under a null member.
    The breakdown shows what drives a change in the totals.
    """
    name_columns = [f"{dimension}_name" for dimension in marts.YOY_DIMENSIONS]
    wide_events = facts.build_wide_events(Sources(spark, source_dir), name_columns)
    return marts.year_over_year_by_dimension(wide_events, first_report_year)


def _build_table(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None, name: str
) -> DataFrame:
    warehouse = Warehouse(spark, warehouse_dir)
    table_names = [name, FACT_TABLE] if warehouse.table(FACT_TABLE).exists() else [name]
    return build_tables(Sources(spark, source_dir), warehouse, *table_names)[name]
