"""Third-normal-form tables derived from the shipment export, using the latest record per id."""

from pyspark.sql import DataFrame

from funnelspark.operators.joins import lookup
from funnelspark.operators.normalization import extract_entity
from funnelspark.operators.numbering import add_sequential_id
from funnelspark.operators.packed import PackedTable
from funnelspark.plans.exports.layouts import ENTRIES

ENTRY_RECENCY = ("last_updated_date", "shipment_id", "entry_no")

SHIPMENT_COLUMNS = (
    "shipment_date",
    "carrier",
    "tracking_number",
    "status",
    "created_date",
)


def shipments(export: PackedTable) -> DataFrame:
    """Return one row per shipment."""
    return export.records("order_id", *SHIPMENT_COLUMNS)


def shipment_details(export: PackedTable) -> DataFrame:
    """Return one row per entry, linking an inventory unit to the order line it fulfills."""
    return export.entries(
        ENTRIES, "shipment_detail_id", "order_detail_id", "inventory_id", "shipped_date"
    )


def inventory(export: PackedTable) -> DataFrame:
    """Return one row per inventory unit."""
    attributes = {
        "product_id": "product_id",
        "warehouse_id": "warehouse_id",
        "status": "inventory_status",
        "received_date": "received_date",
        "last_updated_date": "last_updated_date",
    }
    return _extract_from_entries(export, "inventory_id", attributes)


def products(export: PackedTable) -> DataFrame:
    """Return one row per product."""
    attributes = {
        "category_id": "category_id",
        "name": "product_name",
        "sku": "product_sku",
    }
    return _extract_from_entries(export, "product_id", attributes)


def categories(export: PackedTable) -> DataFrame:
    """Return one row per category."""
    return _extract_from_entries(export, "category_id", {"name": "category_name"})


def prefectures(export: PackedTable) -> DataFrame:
    """Return one row per distinct warehouse prefecture name, with surrogate key `prefecture_id`."""
    entries = export.with_copies().entries(ENTRIES, "warehouse_prefecture")
    names = entries.select("warehouse_prefecture").toDF("name").dropna().distinct()
    return add_sequential_id(names, "prefecture_id", "PREF", ["name"])


def warehouses(export: PackedTable, prefecture_table: DataFrame) -> DataFrame:
    """Return one row per warehouse, with foreign key `prefecture_id`."""
    attributes = {"name": "warehouse_name", "prefecture": "warehouse_prefecture"}
    ids = prefecture_table.withColumnRenamed("name", "prefecture")
    joined = lookup(
        _extract_from_entries(export, "warehouse_id", attributes), ids, ["prefecture"]
    )
    return joined.select("warehouse_id", "prefecture_id", "name")


def _extract_from_entries(
    export: PackedTable, key: str, attributes: dict[str, str]
) -> DataFrame:
    columns = dict.fromkeys([key, "last_updated_date", *attributes.values()])
    entries = export.with_copies().entries(ENTRIES, *columns)
    return extract_entity(entries, key, attributes, ENTRY_RECENCY)
