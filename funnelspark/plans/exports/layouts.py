"""Layouts and readers for the order and shipment exports."""

from funnelspark.functions.decoding import decode_amount, decode_date, decode_quantity
from funnelspark.operators.packed import ExportLayout, ListGroup, PackedTable
from funnelspark.sources.raw import Sources

_PRODUCT_LISTS = {
    "product_id": "product_ids",
    "product_name": "product_names",
    "product_sku": "product_skus",
    "category_id": "category_ids",
    "category_name": "category_names",
}
_WAREHOUSE_LISTS = {
    "warehouse_id": "warehouse_ids",
    "warehouse_name": "warehouse_names",
    "warehouse_prefecture": "warehouse_prefectures",
}

LINES = ListGroup(
    "line_no",
    {
        "order_detail_id": "order_detail_ids",
        **_PRODUCT_LISTS,
        "quantity": "quantities",
        "unit_price": "unit_prices",
        "subtotal": "subtotals",
        **_WAREHOUSE_LISTS,
    },
)
ATTEMPTS = ListGroup(
    "attempt_no",
    {
        "payment_method": "payment_methods",
        "payment_status": "payment_statuses",
        "payment_amount": "payment_amounts",
        "payment_date": "payment_dates",
        "transaction_id": "transaction_ids",
    },
)
ENTRIES = ListGroup(
    "entry_no",
    {
        "order_detail_id": "order_detail_ids",
        "shipment_detail_id": "shipment_detail_ids",
        "inventory_id": "inventory_ids",
        **_PRODUCT_LISTS,
        **_WAREHOUSE_LISTS,
        "inventory_status": "inventory_statuses",
        "received_date": "received_dates",
        "last_updated_date": "last_updated_dates",
        "shipped_date": "shipped_dates",
    },
)

ORDER_LAYOUT = ExportLayout(
    "order_id",
    (LINES, ATTEMPTS),
    {
        "quantity": decode_quantity,
        "unit_price": decode_amount,
        "subtotal": decode_amount,
        "payment_amount": decode_amount,
        "total_amount": decode_amount,
        "payment_date": decode_date,
        "shipment_date": decode_date,
        "order_date": decode_date,
    },
)
SHIPMENT_LAYOUT = ExportLayout(
    "shipment_id",
    (ENTRIES,),
    {
        "shipment_date": decode_date,
        "created_date": decode_date,
        "received_date": decode_date,
        "last_updated_date": decode_date,
        "shipped_date": decode_date,
    },
)


def order_export(sources: Sources) -> PackedTable:
    """Read the order export: one row per order, with packed order lines and payment attempts."""
    return PackedTable(sources.read("packed_orders"), ORDER_LAYOUT)


def shipment_export(sources: Sources) -> PackedTable:
    """Read the shipment export: one row per shipment, with one packed entry per inventory unit."""
    return PackedTable(sources.read("packed_shipments"), SHIPMENT_LAYOUT)
