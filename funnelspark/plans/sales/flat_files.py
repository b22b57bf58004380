"""Export flat event files (one line per event, names instead of ids) and build a star schema from them."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelspark.functions.dates import date_key
from funnelspark.operators.joins import broadcast_small_tables, lookup
from funnelspark.operators.numbering import add_row_number
from funnelspark.plans.models import Model, build_models
from funnelspark.plans.sales.facts import MEASURES
from funnelspark.session import materialize
from funnelspark.sources.delimited import read_flat_files, write_flat_files
from funnelspark.sources.schemas import INT, MONEY, TEXT, TIME, build_schema
from funnelspark.sources.table import Warehouse

FLAT_EVENT_SCHEMA = build_schema(
    event_timestamp=TIME,
    sales_person_name=TEXT,
    customer_name=TEXT,
    account_name=TEXT,
    product_name=TEXT,
    service_name=TEXT,
    stage_name=TEXT,
    region_name=TEXT,
    branch_name=TEXT,
    channel_name=TEXT,
    expected_amount=MONEY,
    contract_amount=MONEY,
    year=INT,
    month=INT,
)

# Japanese column headers for the flat files, in schema order.
JAPANESE_HEADER = """
event_timestamp 営業担当者 顧客名 アカウント名 商品名 サービス名 ステージ 地域 支店 チャネル
予想契約金額 契約金額 年 月
""".split()

FLAT_DIMENSIONS = {
    "sales_person": ("sales_person_name",),
    "customer": ("customer_name", "account_name", "channel_name"),
    "product": ("product_name", "service_name"),
    "branch": ("branch_name", "region_name"),
    "stage": ("stage_name",),
}


def export_flat_events(wide_events: DataFrame, path: str) -> None:
    """Write wide events as tab-separated files to a new folder."""
    write_flat_files(wide_events.select(*FLAT_EVENT_SCHEMA.names), path)


def star_from_flat_files(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    japanese_header: bool = False,
    escaped: bool = False,
) -> DataFrame:
    """Build five dimensions and a fact table from flat event files, and return the fact table.

    Intended for tab-separated event lists, such as spreadsheet exports, that have names but no ids.
    A dimension's members are the distinct combinations of its name columns, including nulls, so
    every line becomes a fact row with all five keys. The files are parsed once, and the dimensions
    then share one scan and one sort. Backslashes are read literally unless `escaped` is set, as it
    should be for files written by `export_flat_events`.
    """
    header = JAPANESE_HEADER if japanese_header else None
    events = materialize(
        read_flat_files(spark, source_dir, FLAT_EVENT_SCHEMA, header, escaped)
    )
    members = _number_dimension_members(events)
    offsets = dict(members.groupBy("dimension").agg(F.min("number") - 1).collect())
    dimension_models = [
        Model(
            f"flat_dim_{name}",
            partial(_build_dimension, members, name, offsets.get(name, 0)),
        )
        for name in FLAT_DIMENSIONS
    ]
    fact_model = Model(
        "flat_fact_events",
        partial(_build_fact, events),
        [model.name for model in dimension_models],
    )
    return build_models(
        Warehouse(spark, warehouse_dir), [*dimension_models, fact_model]
    )[fact_model.name]


def _number_dimension_members(events: DataFrame) -> DataFrame:
    """Return the members of all dimensions with a global row `number`, ordered by `dimension` first."""
    grouping_sets = list(FLAT_DIMENSIONS.values())
    name_columns = [column for columns in grouping_sets for column in columns]
    # Names may be null, so only `grouping` can tell which dimension a row belongs to.
    labels = (
        F.when(F.grouping(first_column) == 0, name)
        for name, (first_column, *_) in FLAT_DIMENSIONS.items()
    )
    members = events.groupingSets(grouping_sets, *name_columns).agg(
        F.coalesce(*labels).alias("dimension")
    )
    return add_row_number(members, "number", ["dimension", *name_columns])


def _build_dimension(members: DataFrame, name: str, offset: int) -> DataFrame:
    surrogate_key = (F.col("number") - offset).alias(f"{name}_key")
    return members.where(F.col("dimension") == name).select(
        surrogate_key, *FLAT_DIMENSIONS[name]
    )


def _build_fact(events: DataFrame, *dimensions: DataFrame) -> DataFrame:
    tables = broadcast_small_tables(dict(zip(FLAT_DIMENSIONS, dimensions, strict=True)))
    # Join in reverse order so small dimensions replace names with keys before a large join can shuffle.
    for name in reversed(FLAT_DIMENSIONS):
        events = lookup(events, tables[name], FLAT_DIMENSIONS[name], nulls_match=True)
    key_columns = (f"{name}_key" for name in FLAT_DIMENSIONS)
    return events.select(
        *key_columns, date_key("event_timestamp").alias("date_key"), *MEASURES
    )
