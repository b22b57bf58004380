"""Data quality checks for the sales sources and the warehouse built from them."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelspark.functions.columns import matching_names
from funnelspark.functions.dates import month_label, within_days
from funnelspark.functions.measures import coalesce_zero
from funnelspark.operators.cleaning import trim_text
from funnelspark.operators.data_tests import (
    ColumnRule,
    find_failing_values,
    primary_key_rule,
    run_data_tests,
)
from funnelspark.operators.joins import lookup
from funnelspark.operators.quality import profile_nulls, find_duplicate_keys
from funnelspark.plans.date_dimension import FIRST_DAY, LAST_DAY
from funnelspark.plans.models import Model, build_models
from funnelspark.plans.sales.facts import DIMENSION_SOURCES, with_dimensions
from funnelspark.plans.sales.marts import FUNNEL_KEY, compute_monthly_totals
from funnelspark.plans.sales.staging import staged
from funnelspark.plans.sales.star import FACT_TABLE, build_tables, sales_models
from funnelspark.session import materialize
from funnelspark.sources.raw import Sources
from funnelspark.sources.table import Warehouse

_KEYED_DIMENSIONS = ("date", *DIMENSION_SOURCES)

STAR_RULES = (
    *(primary_key_rule(f"dim_{name}", f"{name}_key") for name in _KEYED_DIMENSIONS),
    primary_key_rule(FACT_TABLE, "event_id"),
    *(
        ColumnRule(FACT_TABLE, f"{name}_key", not_null=True, refers_to=f"dim_{name}")
        for name in _KEYED_DIMENSIONS
    ),
    ColumnRule(FACT_TABLE, "event_timestamp", not_null=True),
    ColumnRule("mart_yoy_comparison", "year_month", not_null=True),
    *(ColumnRule("mart_funnel_long", column, not_null=True) for column in FUNNEL_KEY),
)
TESTED_TABLES = sorted({rule.model for rule in STAR_RULES})

LARGE_SOURCES = ("opportunity_events", "crm_customers", "sales_persons")
KEYED_SOURCES = (*LARGE_SOURCES, "branches", "stages")


def star_data_tests(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the data tests on an existing sales warehouse, or on a fresh build if none is given.

    Returns one row per test, also stored as `data_test_results`. Primary keys must be unique and
    non-null, the fact table's foreign keys must be non-null and exist in their dimensions, and the
    marts' grouping columns must be non-null. All tests run even if some fail; on the command line,
    any failure results in exit code 1.
    """
    warehouse = _prepare_warehouse_for_tests(Sources(spark, source_dir), warehouse_dir)
    tables = {name: warehouse.read(name) for name in TESTED_TABLES}
    return warehouse.store("data_test_results", run_data_tests(tables, STAR_RULES))


def star_test_failures(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List the values that fail the sales warehouse's data tests so they can be fixed.

    Returns one row per test and failing value, such as a duplicate event id or a date key missing
    from the date dimension, with its row count. Uses a fresh build if no warehouse is given.
    """
    warehouse = _prepare_warehouse_for_tests(Sources(spark, source_dir), warehouse_dir)
    return find_failing_values(
        {name: warehouse.read(name) for name in TESTED_TABLES}, STAR_RULES
    )


def warehouse_reconciliation(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reconcile monthly row counts and contract amounts across the source, fact and funnel tables.

    Returns one row per source month, plus one for any events with a null timestamp. A mismatch
    occurs when duplicate master rows cause join fan-out or the source has changed since the build.
    If no warehouse is given, the fact table and funnel mart are first built in a temporary folder.
    """
    sources = Sources(spark, source_dir)
    events = staged(sources, "opportunity_events")
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse_dir:
        build_tables(sources, warehouse, "mart_funnel_long")
    fact = warehouse.read(FACT_TABLE)
    funnel = warehouse.read("mart_funnel_long")
    monthly_totals = _compute_reconciliation_totals(events, "source")
    for target_totals in (
        _compute_reconciliation_totals(fact, "fact"),
        funnel.groupBy("year_month").agg(F.sum("event_count").alias("funnel_events")),
    ):
        monthly_totals = lookup(
            monthly_totals, target_totals, ["year_month"], nulls_match=True
        )
    monthly_totals = monthly_totals.withColumns(
        {name: coalesce_zero(name) for name in ("fact_rows", "fact_amount")}
    )
    row_counts_match = F.col("source_rows") == F.col("fact_rows")
    amounts_match = F.col("source_amount") == F.col("fact_amount")
    return monthly_totals.select(
        "year_month",
        "source_rows",
        "fact_rows",
        "source_amount",
        "fact_amount",
        "funnel_events",
        (row_counts_match & amounts_match).alias("matches"),
    )


def source_key_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """List duplicate business keys in the sales sources before they cause duplicate fact rows.

    Returns one row per source and duplicate key, compared after trimming. A `variant_count` of 1
    means exact duplicates; a higher count means the key has conflicting rows.
    """
    sources = Sources(spark, source_dir)

    def find_source_duplicates(table_name: str) -> DataFrame:
        trimmed = trim_text(sources.read(table_name))
        keyed = trimmed.withColumnRenamed(trimmed.columns[0], "business_id")
        return find_duplicate_keys(keyed, "business_id").select(
            F.lit(table_name).alias("table_name"), "*"
        )

    return reduce(DataFrame.unionByName, map(find_source_duplicates, KEYED_SOURCES))


def source_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count nulls, blanks and padded values in each column of the large sales sources.

    Returns one row per source and column, profiled before any cleaning. It shows how much cleanup
    staging has to do, and a spike between two runs suggests a change in the source system.
    """
    sources = Sources(spark, source_dir)
    profiles = (
        profile_nulls(sources.read(name)).select(F.lit(name).alias("table_name"), "*")
        for name in LARGE_SOURCES
    )
    return reduce(DataFrame.unionByName, profiles)


def event_quarantine(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Split the sales events into clean and quarantine tables, and list each row's failed checks.

    A valid event has an id, a known sales person, customer, product, branch and stage, and a
    timestamp within the date dimension's range. Every source row is written, with trimmed ids, to
    either `events_clean` or `events_quarantine`. Returns the quarantined rows, where
    `failed_columns` lists the columns that failed validation.
    """
    validated = materialize(_with_failed_columns(Sources(spark, source_dir)))
    is_valid = F.col("failed_columns") == ""
    models = [
        Model("events_clean", lambda: validated.where(is_valid).drop("failed_columns")),
        Model("events_quarantine", lambda: validated.where(~is_valid)),
    ]
    tables = build_models(Warehouse(spark, warehouse_dir), models)
    return tables["events_quarantine"].drop("expected_amount", "contract_amount")


def _with_failed_columns(sources: Sources) -> DataFrame:
    events = trim_text(sources.read("opportunity_events"))
    checks = {
        "event_id": F.col("event_id").isNotNull(),
        "event_timestamp": within_days("event_timestamp", FIRST_DAY, LAST_DAY),
    }
    id_lookups = {}
    for dimension, (master_table, *_) in DIMENSION_SOURCES.items():
        ids = staged(sources, master_table).select(f"{dimension}_id").distinct()
        id_lookups[dimension] = ids.withColumn(f"{dimension}_known", F.lit(True))
        checks[f"{dimension}_id"] = F.col(f"{dimension}_known")
    failure_conditions = {
        name: ~checks[name].eqNullSafe(True)
        for name in events.columns
        if name in checks
    }
    joined = with_dimensions(events, id_lookups)
    return joined.select(
        *events.columns, matching_names(failure_conditions).alias("failed_columns")
    )


def _prepare_warehouse_for_tests(
    sources: Sources, warehouse_dir: str | None
) -> Warehouse:
    warehouse = Warehouse(sources.spark, warehouse_dir)
    if not warehouse_dir:
        build_models(warehouse, sales_models(sources))
    return warehouse


def _compute_reconciliation_totals(events: DataFrame, prefix: str) -> DataFrame:
    return compute_monthly_totals(events).select(
        month_label("month").alias("year_month"),
        F.col("rows").alias(f"{prefix}_rows"),
        F.col("amount").alias(f"{prefix}_amount"),
    )
