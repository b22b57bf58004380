"""Third-normal-form tables derived from the order export.

Conflicting values for an id are resolved using its latest record. Names are stored only in their
own entity's table. Subtotals and totals can be derived, so they are not stored.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelspark.operators.joins import lookup
from funnelspark.operators.normalization import extract_entity
from funnelspark.operators.numbering import add_sequential_id
from funnelspark.operators.packed import PackedTable
from funnelspark.plans.exports.layouts import ATTEMPTS, LINES

ORDER_RECENCY = ("order_date", "order_id")
LINE_RECENCY = (*ORDER_RECENCY, "line_no")

# Map each entity column to its source column in the export.
CUSTOMER_ATTRIBUTES = {name: f"customer_{name}" for name in ("name", "email", "phone")}
STREET_ATTRIBUTES = {name: name for name in ("postal_code", "city", "street_address")}
PRODUCT_ATTRIBUTES = {
    "category_id": "category_id",
    "name": "product_name",
    "sku": "product_sku",
}


def order_headers(export: PackedTable) -> DataFrame:
    """Return one row per order."""
    return export.records("customer_id", "address_id", "order_date", "status")


def order_details(export: PackedTable) -> DataFrame:
    """Return one row per order line."""
    return export.entries(
        LINES, "order_detail_id", "product_id", "quantity", "unit_price"
    )


def payments(export: PackedTable) -> DataFrame:
    """Return one row per payment attempt, with surrogate key `payment_id`."""
    attempts = export.entries(ATTEMPTS, *ATTEMPTS.lists)
    with_ids = add_sequential_id(
        attempts, "payment_id", "PAY", ["order_id", "attempt_no"]
    )
    return with_ids.withColumnRenamed("payment_amount", "amount")


def shipments(export: PackedTable) -> DataFrame:
    """Return one row per order that has a shipment date, with surrogate key `shipment_id`."""
    orders = export.records("shipment_date", "carrier", "tracking_number")
    return add_sequential_id(
        orders.dropna(subset="shipment_date"), "shipment_id", "SHIP", ["order_id"]
    )


def customers(export: PackedTable) -> DataFrame:
    """Return one row per customer."""
    return _extract_from_orders(export, "customer_id", CUSTOMER_ATTRIBUTES)


def prefectures(export: PackedTable) -> DataFrame:
    """Return one row per prefecture code, with surrogate key `prefecture_id`."""
    latest_names = _extract_from_orders(
        export, "prefecture_code", {"name": "prefecture_name"}
    )
    with_ids = add_sequential_id(
        latest_names, "prefecture_id", "PREF", ["prefecture_code"]
    )
    return with_ids.withColumnRenamed("prefecture_code", "code")


def coded_addresses(export: PackedTable) -> DataFrame:
    """Return one row per shipping address, with the prefecture's natural key `code`."""
    attributes = {
        "customer_id": "customer_id",
        "code": "prefecture_code",
        **STREET_ATTRIBUTES,
    }
    return _extract_from_orders(export, "address_id", attributes)


def addresses(export: PackedTable, prefecture_table: DataFrame) -> DataFrame:
    """Return one row per shipping address, with foreign key `prefecture_id`."""
    joined = lookup(coded_addresses(export), prefecture_table, ["code"])
    return joined.select(
        "address_id", "customer_id", "prefecture_id", *STREET_ATTRIBUTES
    )


def products(export: PackedTable) -> DataFrame:
    """Return one row per product, with the price from its latest order line."""
    return _extract_from_lines(
        export, "product_id", {**PRODUCT_ATTRIBUTES, "price": "unit_price"}
    )


def categories(export: PackedTable) -> DataFrame:
    """Return one row per category."""
    return _extract_from_lines(export, "category_id", {"name": "category_name"})


def warehouses(export: PackedTable, prefecture_table: DataFrame) -> DataFrame:
    """Return one row per warehouse, with foreign key `prefecture_id`.

    The export identifies a warehouse's prefecture only by name. The id is looked up using the
    lowest code paired with that name in any order, regardless of the code's current name. It is
    null if no code matches.
    """
    attributes = {"name": "warehouse_name", "prefecture": "warehouse_prefecture"}
    code_name_pairs = export.with_copies().records("prefecture_code", "prefecture_name")
    by_name = code_name_pairs.groupBy(F.col("prefecture_name").alias("prefecture"))
    codes = by_name.agg(F.min("prefecture_code").alias("code"))
    ids = lookup(codes, prefecture_table.drop("name"), ["code"])
    joined = lookup(
        _extract_from_lines(export, "warehouse_id", attributes), ids, ["prefecture"]
    )
    return joined.select("warehouse_id", "prefecture_id", "name")


def _extract_from_orders(
    export: PackedTable, key: str, attributes: dict[str, str]
) -> DataFrame:
    orders = export.with_copies().records(key, "order_date", *attributes.values())
    return extract_entity(orders, key, attributes, ORDER_RECENCY)


def _extract_from_lines(
    export: PackedTable, key: str, attributes: dict[str, str]
) -> DataFrame:
    lines = export.with_copies().entries(LINES, key, "order_date", *attributes.values())
    return extract_entity(lines, key, attributes, LINE_RECENCY)
