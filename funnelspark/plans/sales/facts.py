"""The sales transaction fact table, plus two views of its data that need no surrogate keys.

Events with unmatched ids are kept. Duplicate ids in a master table fan out the matching events.
"""

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from operator import mul

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelspark.functions.dates import date_key, to_day
from funnelspark.functions.keys import product_number
from funnelspark.operators.joins import broadcast_small_tables, lookup
from funnelspark.plans.sales.staging import staged
from funnelspark.session import checkpoint
from funnelspark.sources.raw import Sources

MEASURES = ("event_timestamp", "expected_amount", "contract_amount")

# Staged source tables and their join keys for each dimension. Growing dimensions come first so
# that event rows are still narrow if those joins require a shuffle.
DIMENSION_SOURCES: Mapping[str, Mapping[str, str]] = {
    "sales_person": {"sales_persons": "sales_person_id"},
    "customer": {"customers": "customer_id", "channels": "channel_id"},
    "product": {
        "products": "product_id",
        "categories": "category_id",
        "services": "service_id",
    },
    "branch": {"branches": "branch_id", "regions": "region_id"},
    "stage": {"stages": "stage_id"},
}
DIMENSIONS: Sequence[str] = tuple(f"dim_{name}" for name in DIMENSION_SOURCES)

WIDE_NAME_COLUMNS = (
    "sales_person_name",
    "customer_name",
    "account_name",
    "product_name",
    "service_name",
    "stage_name",
    "region_name",
    "branch_name",
    "channel_name",
)


def with_dimensions(events: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Left-join each dimension's table to the events on that dimension's business key."""
    return _join_dimension_tables(events, broadcast_small_tables(tables))


def event_fact(events: DataFrame, *dimensions: DataFrame) -> DataFrame:
    """Replace staged events' business keys with surrogate keys; pass dimensions in `DIMENSIONS` order."""
    return build_event_fact(events, prepare_dimension_keys(*dimensions))


def prepare_dimension_keys(*dimensions: DataFrame) -> dict[str, DataFrame]:
    """Build surrogate key lookups for `DIMENSIONS`, checking broadcast size once for all batches."""
    key_lookups = {
        name: dimension.select(f"{name}_id", f"{name}_key")
        for name, dimension in zip(DIMENSION_SOURCES, dimensions, strict=True)
    }
    return broadcast_small_tables(key_lookups)


def build_event_fact(
    events: DataFrame, key_lookups: Mapping[str, DataFrame]
) -> DataFrame:
    """Build fact rows from staged events using the lookups from `prepare_dimension_keys`."""
    return _join_dimension_tables(events, key_lookups).select(
        "event_id",
        *(f"{name}_key" for name in DIMENSION_SOURCES),
        date_key("event_timestamp").alias("date_key"),
        *MEASURES,
    )


def build_wide_events(
    sources: Sources, name_columns: Sequence[str] = WIDE_NAME_COLUMNS
) -> DataFrame:
    """Build denormalized fact rows with the dimensions' `name_columns` in place of surrogate keys.

    Joining on business keys gives the same result as joining the fact table to its dimensions, but
    skips surrogate key generation and needs one join per dimension instead of two.
    """
    name_lookups = {}
    for dimension in DIMENSION_SOURCES:
        members = _build_dimension_members(sources, dimension)
        selected_columns = (name for name in name_columns if name in members.columns)
        name_lookups[dimension] = members.select(f"{dimension}_id", *selected_columns)
    return with_dimensions(staged(sources, "opportunity_events"), name_lookups).select(
        "event_id",
        "event_timestamp",
        *name_columns,
        "expected_amount",
        "contract_amount",
        F.year(to_day("event_timestamp")).alias("year"),
        F.month(to_day("event_timestamp")).alias("month"),
    )


def get_events_with_fanout(sources: Sources) -> DataFrame:
    """Return each staged event once, with the number of fact rows it produces in `copies`.

    Only duplicate dimension ids cause fan-out. There are usually few enough to broadcast, which
    avoids shuffling the events.
    """
    duplicates_per_dimension = (
        _find_duplicate_ids(sources, name) for name in DIMENSION_SOURCES
    )
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    duplicate_ids = checkpoint(reduce(union_by_name, duplicates_per_dimension))
    duplicate_counts = {
        name: duplicate_ids.select(f"{name}_id", f"{name}_rows").dropna()
        for name in DIMENSION_SOURCES
    }
    fanout = reduce(
        mul, (F.coalesce(f"{name}_rows", F.lit(1)) for name in DIMENSION_SOURCES)
    )
    events = with_dimensions(staged(sources, "opportunity_events"), duplicate_counts)
    return events.select("event_id", *MEASURES, fanout.alias("copies"))


def _join_dimension_tables(
    events: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    product_code = F.col("product_id")
    joined = events.withColumns(
        {"_code": product_code, "product_id": product_number(product_code)}
    )
    for name, table in tables.items():
        joined = lookup(joined, table, [f"{name}_id"])
    return joined.withColumn("product_id", F.col("_code")).drop("_code")


def _build_dimension_members(sources: Sources, dimension: str) -> DataFrame:
    """Join a dimension's master table to its code lists, without assigning surrogate keys."""
    (master_table, _), *code_lists = DIMENSION_SOURCES[dimension].items()
    members = staged(sources, master_table)
    for code_list, join_key in code_lists:
        members = lookup(members, staged(sources, code_list), [join_key])
    return members


def _find_duplicate_ids(sources: Sources, dimension: str) -> DataFrame:
    counts = (
        _build_dimension_members(sources, dimension).groupBy(f"{dimension}_id").count()
    )
    return counts.where(F.col("count") > 1).withColumnRenamed(
        "count", f"{dimension}_rows"
    )
