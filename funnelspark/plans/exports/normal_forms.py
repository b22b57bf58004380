"""Jobs that normalize the packed exports to first (1NF) and third (3NF) normal form."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelspark.operators.data_tests import (
    ColumnRule,
    primary_key_rule,
    require_passed,
    run_data_tests,
)
from funnelspark.operators.packed import PackedTable, pack_lists
from funnelspark.plans.exports import order_entities, shipment_entities
from funnelspark.plans.exports.layouts import (
    ENTRIES,
    LINES,
    order_export,
    shipment_export,
)
from funnelspark.plans.models import (
    Model,
    build_models,
    count_model_rows,
    select_with_upstream,
)
from funnelspark.sources.raw import Sources
from funnelspark.sources.table import Warehouse

ORDER_RULES = (
    primary_key_rule("order_header", "order_id"),
    primary_key_rule("order_detail", "line_no", within="order_id"),
    primary_key_rule("payment", "payment_id"),
    primary_key_rule("shipment", "shipment_id"),
    primary_key_rule("customer", "customer_id"),
    primary_key_rule("shipping_address", "address_id"),
    primary_key_rule("prefecture", "prefecture_id"),
    primary_key_rule("product", "product_id"),
    primary_key_rule("category", "category_id"),
    primary_key_rule("warehouse", "warehouse_id"),
    ColumnRule("order_header", "customer_id", refers_to="customer"),
    ColumnRule("order_header", "address_id", refers_to="shipping_address"),
    ColumnRule("order_detail", "order_id", not_null=True, refers_to="order_header"),
    ColumnRule("order_detail", "product_id", refers_to="product"),
    ColumnRule("payment", "order_id", not_null=True, refers_to="order_header"),
    ColumnRule("shipment", "order_id", not_null=True, refers_to="order_header"),
    ColumnRule("shipping_address", "customer_id", refers_to="customer"),
    ColumnRule("shipping_address", "prefecture_id", refers_to="prefecture"),
    ColumnRule("product", "category_id", refers_to="category"),
    ColumnRule("warehouse", "prefecture_id", refers_to="prefecture"),
)
SHIPMENT_RULES = (
    primary_key_rule("shipment", "shipment_id"),
    primary_key_rule("shipment_detail", "entry_no", within="shipment_id"),
    primary_key_rule("inventory", "inventory_id"),
    primary_key_rule("product", "product_id"),
    primary_key_rule("category", "category_id"),
    primary_key_rule("warehouse", "warehouse_id"),
    primary_key_rule("prefecture", "prefecture_id"),
    ColumnRule("shipment_detail", "shipment_id", not_null=True, refers_to="shipment"),
    ColumnRule("shipment_detail", "inventory_id", refers_to="inventory"),
    ColumnRule("inventory", "product_id", refers_to="product"),
    ColumnRule("inventory", "warehouse_id", refers_to="warehouse"),
    ColumnRule("product", "category_id", refers_to="category"),
    ColumnRule("warehouse", "prefecture_id", refers_to="prefecture"),
)


def order_models(export: PackedTable) -> list[Model]:
    """Return the models for the ten 3NF tables derived from the order export."""
    return [
        Model("order_header", partial(order_entities.order_headers, export)),
        Model("order_detail", partial(order_entities.order_details, export)),
        Model("payment", partial(order_entities.payments, export)),
        Model("shipment", partial(order_entities.shipments, export)),
        Model("customer", partial(order_entities.customers, export)),
        Model("prefecture", partial(order_entities.prefectures, export)),
        Model(
            "shipping_address",
            partial(order_entities.addresses, export),
            ["prefecture"],
        ),
        Model("product", partial(order_entities.products, export)),
        Model("category", partial(order_entities.categories, export)),
        Model("warehouse", partial(order_entities.warehouses, export), ["prefecture"]),
    ]


def shipment_models(export: PackedTable) -> list[Model]:
    """Return the models for the seven 3NF tables derived from the shipment export."""
    return [
        Model("shipment", partial(shipment_entities.shipments, export)),
        Model("shipment_detail", partial(shipment_entities.shipment_details, export)),
        Model("inventory", partial(shipment_entities.inventory, export)),
        Model("product", partial(shipment_entities.products, export)),
        Model("category", partial(shipment_entities.categories, export)),
        Model("prefecture", partial(shipment_entities.prefectures, export)),
        Model(
            "warehouse", partial(shipment_entities.warehouses, export), ["prefecture"]
        ),
    ]


def orders_normalize(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Normalize the order export into ten validated 3NF tables and return their row counts.

    Orders, order lines, payments, shipments, customers, addresses, prefectures, products,
    categories and warehouses are written to separate tables under `order_export` to remove
    redundancy. Rows with mismatched list lengths are written to `quarantine` unchanged. The job
    fails if the written tables contain duplicate primary keys or orphaned foreign keys.
    """
    export = order_export(Sources(spark, source_dir)).checked()
    export = export.decoding_once(LINES, "order_date", *LINES.lists)
    models = [Model("quarantine", export.ragged_rows), *order_models(export)]
    return _build_and_check(
        _get_order_warehouse(spark, warehouse_dir), models, ORDER_RULES
    )


def shipments_normalize(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Normalize the shipment export into seven validated 3NF tables and return their row counts.

    Shipments, shipment entries, inventory units, products, categories, warehouses and prefectures
    are written to separate tables under `shipment_export`. Rows with mismatched list lengths are
    written to `quarantine` unchanged. The job fails if the written tables contain duplicate primary
    keys or orphaned foreign keys.
    """
    export = shipment_export(Sources(spark, source_dir)).checked()
    export = export.decoding_once(ENTRIES, *ENTRIES.lists)
    models = [Model("quarantine", export.ragged_rows), *shipment_models(export)]
    return _build_and_check(
        _get_shipment_warehouse(spark, warehouse_dir), models, SHIPMENT_RULES
    )


def orders_first_normal_form(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Explode each order into the cross product of its lines and payment attempts.

    Every value becomes a typed scalar. Lines and attempts are independent, so an order has one row
    per combination of `line_no` and `attempt_no`; do not sum amounts over these rows. Orders with
    no lines or no attempts are retained, with nulls in those columns. Rows with mismatched list
    lengths are quarantined.
    """
    export = order_export(Sources(spark, source_dir))
    _get_order_warehouse(spark, warehouse_dir).store("quarantine", export.ragged_rows())
    return export.first_normal_form(without=["subtotal"])


def shipments_first_normal_form(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Explode each shipment into one row per entry.

    A shipment's lists are parallel, so they are zipped by position (`entry_no`). A shipment with no
    entries is retained as one row with null entry columns. Rows with mismatched list lengths are
    quarantined.
    """
    export = shipment_export(Sources(spark, source_dir))
    _get_shipment_warehouse(spark, warehouse_dir).store(
        "quarantine", export.ragged_rows()
    )
    return export.first_normal_form()


def normalized_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract each customer as of their latest order and count their distinct attribute variants.

    Returns one row per customer id. A `variant_count` above 1 means that the customer's orders have
    conflicting values for name, email or phone.
    """
    attributes = order_entities.CUSTOMER_ATTRIBUTES
    export = order_export(Sources(spark, source_dir)).with_copies()
    variants = (
        export.records("customer_id", "order_date", *attributes.values())
        .dropna(subset="customer_id")
        .groupBy(
            "customer_id",
            *(F.col(source).alias(name) for name, source in attributes.items())
        )
        .agg(F.max(F.struct(*order_entities.ORDER_RECENCY)).alias("last_seen"))
    )
    customers = variants.groupBy("customer_id").agg(
        F.max_by(F.struct(*attributes), "last_seen").alias("latest"),
        F.count("*").alias("variant_count"),
    )
    return customers.select("customer_id", "latest.*", "variant_count")


def normalized_products(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the product and category tables from the order lines and return the products.

    Returns one row per product id, with the name, SKU, category and price from its latest order
    line. The category name is a transitive dependency, so it moves to its own table.
    """
    return _store_order_entities(
        spark, source_dir, warehouse_dir, "product", "category"
    )


def normalized_addresses(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the shipping address and prefecture tables and return the addresses.

    Returns one row per address id, as of its latest order. Prefecture codes and names move to a
    lookup table with surrogate keys like 'PREF001', assigned in code order. A new code shifts those
    keys, so the `warehouse` table is also rebuilt if it exists.
    """
    return _store_order_entities(spark, source_dir, warehouse_dir, "shipping_address")


def normalized_warehouses(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the warehouse and prefecture tables from the order export and return the warehouses.

    Returns one row per warehouse id, as of its latest order line. `prefecture_id` is null if no
    order was shipped to a prefecture of that name, since only addresses include prefecture codes.
    A new code shifts the surrogate keys, so `shipping_address` is also rebuilt if it exists.
    """
    return _store_order_entities(spark, source_dir, warehouse_dir, "warehouse")


def normalized_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract payment attempts from the order export and assign sequential ids.

    Returns one row per attempt, including failed attempts. Ids like 'PAY001' are ordered by order
    id and attempt number.
    """
    return order_entities.payments(order_export(Sources(spark, source_dir)))


def normalized_order_shipments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract each order's first shipment from the order export and assign a sequential id.

    Returns one row per order that has a shipment date. Ids like 'SHIP001' are ordered by order id.
    """
    return order_entities.shipments(order_export(Sources(spark, source_dir)))


def normalized_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract each inventory unit as of its latest entry in the shipment export.

    Returns one row per inventory id, with its product, warehouse, status and dates. The latest
    entry is the one with the greatest `last_updated_date`.
    """
    return shipment_entities.inventory(shipment_export(Sources(spark, source_dir)))


def pack_order_lists(spark: SparkSession, source_dir: str) -> DataFrame:
    """Denormalize line items into one row of parallel lists per order.

    Intended for downstream consumers that expect the packed layout. To keep positions aligned, all
    lists share the same sort order (line number first) and nulls are encoded as 'NULL'.
    """
    lines = Sources(spark, source_dir).read("lineitem")
    entries = lines.select(
        F.col("l_orderkey").alias("order_key"),
        F.col("l_linenumber").alias("line_numbers"),
        F.col("l_partkey").alias("part_keys"),
        F.col("l_suppkey").alias("supplier_keys"),
        F.col("l_returnflag").alias("return_flags"),
        F.col("l_shipdate").cast("date").alias("ship_dates"),
    )
    packed = pack_lists(entries, "order_key", entries.columns[1:])
    return packed.withColumnRenamed("entry_count", "line_count")


def _get_order_warehouse(spark: SparkSession, warehouse_dir: str | None) -> Warehouse:
    return Warehouse(spark, warehouse_dir).schema("order_export")


def _get_shipment_warehouse(
    spark: SparkSession, warehouse_dir: str | None
) -> Warehouse:
    return Warehouse(spark, warehouse_dir).schema("shipment_export")


def _store_order_entities(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None,
    returned: str,
    *others: str
) -> DataFrame:
    """Build the given tables, their upstream dependencies and any existing downstream tables."""
    warehouse = _get_order_warehouse(spark, warehouse_dir)
    models = order_models(order_export(Sources(spark, source_dir)))
    to_rebuild = {
        model.name for model in select_with_upstream(models, returned, *others)
    }
    for model in models:
        if to_rebuild & set(model.reads) and warehouse.table(model.name).exists():
            to_rebuild.add(model.name)
    return build_models(warehouse, select_with_upstream(models, *to_rebuild))[returned]


def _build_and_check(
    warehouse: Warehouse, models: Sequence[Model], rules: Sequence[ColumnRule]
) -> DataFrame:
    tables = build_models(warehouse, models)
    require_passed(run_data_tests(tables, rules))
    return count_model_rows(models, tables).select(
        F.col("model").alias("table_name"), "row_count"
    )
