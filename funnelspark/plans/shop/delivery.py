"""Delivery star schema, which shares the product and date dimensions with the order star schema."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelspark.functions.dates import date_key
from funnelspark.operators.joins import lookup
from funnelspark.operators.numbering import add_row_number
from funnelspark.operators.packed import PackedTable
from funnelspark.plans.exports import order_entities
from funnelspark.plans.exports.layouts import ENTRIES, order_export, shipment_export
from funnelspark.plans.models import Model, build_models, select_with_upstream
from funnelspark.plans.shop.star import build_shop_models
from funnelspark.sources.raw import Sources
from funnelspark.sources.table import Warehouse

DATE_KEYS = {
    f"{name}_key": name for name in ("order_date", "created_date", "shipped_date")
}


def delivery_star_build(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the delivery star schema and return its fact table with dimension attributes.

    Writes `dim_carrier`, `dim_address` and its parent `dim_prefecture`, the conformed dimensions
    `dim_shop_products` and `dim_date`, and then `fact_deliveries`. The fact table has one row per
    shipment entry, shipped or not, and is returned with category, location and carrier joined on.
    Unmatched orders, products or addresses produce nulls. Rerunning the job completes a failed or
    interrupted build.
    """
    sources = Sources(spark, source_dir)
    orders = order_export(sources)
    shipments = shipment_export(sources)
    models = [
        *select_with_upstream(
            build_shop_models(sources), "dim_date", "dim_shop_products"
        ),
        Model("dim_prefecture", partial(order_entities.prefectures, orders)),
        Model(
            "dim_address", partial(order_entities.addresses, orders), ["dim_prefecture"]
        ),
        Model("dim_carrier", partial(carrier_dimension, shipments)),
        Model(
            "fact_deliveries",
            lambda carriers, _: build_delivery_fact(shipments, orders, carriers),
            ["dim_carrier", "dim_address"],
        ),
    ]
    model_dfs = build_models(Warehouse(spark, warehouse_dir), models)
    deliveries = lookup(
        model_dfs["fact_deliveries"], model_dfs["dim_shop_products"], ["product_id"]
    )
    deliveries = lookup(deliveries, model_dfs["dim_address"], ["address_id"])
    return lookup(deliveries, model_dfs["dim_carrier"], ["carrier_key"]).select(
        *("shipment_id", "entry_no", "order_id", "product_id", "category_name"),
        *("address_id", "prefecture_id", "city", "carrier_key", "carrier"),
        *DATE_KEYS,
        "days_to_ship",
    )


def carrier_dimension(shipments: PackedTable) -> DataFrame:
    """Return the distinct non-null carriers in `shipments` with a surrogate `carrier_key`."""
    carriers = (
        shipments.with_copies().records("carrier").select("carrier").dropna().distinct()
    )
    return add_row_number(carriers, "carrier_key", ["carrier"])


def build_delivery_fact(
    shipments: PackedTable, orders: PackedTable, carriers: DataFrame
) -> DataFrame:
    """Return one row per shipment entry with its keys and calendar days from order to shipment."""
    entries = shipments.entries(
        ENTRIES, "order_id", "product_id", "carrier", "created_date", "shipped_date"
    )
    entries_with_orders = lookup(
        entries, orders.records("address_id", "order_date"), ["order_id"]
    )
    return lookup(entries_with_orders, carriers, ["carrier"]).select(
        *(
            "shipment_id",
            "entry_no",
            "order_id",
            "product_id",
            "address_id",
            "carrier_key",
        ),
        *(date_key(date_col).alias(key_col) for key_col, date_col in DATE_KEYS.items()),
        F.datediff("shipped_date", "order_date").alias("days_to_ship"),
    )
