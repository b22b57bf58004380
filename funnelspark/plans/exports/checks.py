"""Data quality checks for the assumptions behind normalizing the exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelspark.functions.columns import matching_names
from funnelspark.functions.measures import array_sum, line_total
from funnelspark.operators.joins import lookup
from funnelspark.operators.normalization import (
    count_rejoin_mismatches,
    find_dependency_violations,
)
from funnelspark.plans.exports import order_entities
from funnelspark.plans.exports.layouts import (
    ENTRIES,
    LINES,
    order_export,
    shipment_export,
)
from funnelspark.sources.raw import Sources

ORDER_DEPENDENCIES = (
    ("customer_id", "customer_name"),
    ("customer_id", "customer_email"),
    ("customer_id", "customer_phone"),
    ("address_id", "prefecture_code"),
    ("prefecture_code", "prefecture_name"),
)
LINE_DEPENDENCIES = (
    ("product_id", "product_name"),
    ("product_id", "product_sku"),
    ("product_id", "category_id"),
    ("category_id", "category_name"),
)

# Per entity: the join key, the extraction function and the export columns it must reproduce.
REJOINED_ENTITIES = (
    ("customer_id", order_entities.customers, order_entities.CUSTOMER_ATTRIBUTES),
    ("address_id", order_entities.coded_addresses, order_entities.STREET_ATTRIBUTES),
    ("product_id", order_entities.products, order_entities.PRODUCT_ATTRIBUTES),
)

SHIPPED = "shipped"


def dependency_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find functional dependency violations in the order export.

    Normalization keeps one value per ID, which is safe only if the ID always maps to the same
    value. Returns one row per dependency and violating ID, with the number of distinct values and
    affected rows. Null counts as a distinct value.
    """
    export = order_export(Sources(spark, source_dir))
    orders = export.records(
        *sorted({name for pair in ORDER_DEPENDENCIES for name in pair})
    )
    lines = export.entries(
        LINES, *sorted({name for pair in LINE_DEPENDENCIES for name in pair})
    )
    order_violations = find_dependency_violations(orders, ORDER_DEPENDENCIES)
    return order_violations.unionByName(
        find_dependency_violations(lines, LINE_DEPENDENCIES)
    )


def lossless_rejoin_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the order lines from the normalized tables and count the lost values per column.

    Returns one row per column that normalization moves or drops. Older entity versions are lost by
    design, as are incorrect subtotals and each line's warehouse, which no normalized table links to
    the line. The counts show what would be lost by discarding the export.
    """
    export = order_export(Sources(spark, source_dir))
    keys = [key for key, _, _ in REJOINED_ENTITIES]
    source_cols = [
        name for _, _, attributes in REJOINED_ENTITIES for name in attributes.values()
    ]
    source_cols += ["subtotal", "warehouse_id"]
    columns = [*keys, *source_cols, "quantity", "unit_price"]
    export = export.checked("order_date", "prefecture_code", *columns)
    export = export.decoding_once(LINES, "order_date", *columns)
    lines = export.entries(LINES, *columns).withColumns(
        {"rebuilt_subtotal": line_total(), "rebuilt_warehouse_id": F.lit(None)}
    )
    for key, extract, attributes in REJOINED_ENTITIES:
        rebuilt = (
            F.col(name).alias(f"rebuilt_{source}")
            for name, source in attributes.items()
        )
        lines = lookup(lines, extract(export).select(key, *rebuilt), [key])
    mismatches = count_rejoin_mismatches(
        lines, {name: f"rebuilt_{name}" for name in source_cols}
    )
    return mismatches.withColumnRenamed("row_count", "line_count")


def order_totals_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile each order's stored subtotals and total with amounts recomputed from its lines.

    Returns one row per order. `verdict` is 'ok', 'mismatch', or 'unknown' if the stored total or
    any line's quantity or price is null. `wrong_subtotals` counts lines with a mismatched subtotal.
    """
    export = order_export(Sources(spark, source_dir))
    orders = export.records("quantity", "unit_price", "subtotal", "total_amount")
    mismatch_flags = F.zip_with(
        "amounts", "subtotal", lambda computed, stored: computed != stored
    )
    computed = F.col("computed_total")
    stored = F.col("stored_total")
    verdict = F.when(computed == stored, "ok").when(computed != stored, "mismatch")
    return (
        orders.withColumn("amounts", F.zip_with("quantity", "unit_price", line_total))
        .select(
            "order_id",
            F.size("amounts").alias("line_count"),
            array_sum("amounts").alias("computed_total"),
            F.col("total_amount").alias("stored_total"),
            F.size(F.filter(mismatch_flags, lambda flag: flag)).alias(
                "wrong_subtotals"
            ),
        )
        .withColumn("verdict", verdict.otherwise("unknown"))
    )


def inventory_shipped_twice(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find inventory units that appear in more than one shipment entry.

    A unit is one physical item and can ship only once. Returns one row per unit duplicated within
    or across shipments, with the first and last shipment ID involved.
    """
    entries = shipment_export(Sources(spark, source_dir)).entries(
        ENTRIES, "inventory_id"
    )
    by_unit = entries.dropna(subset="inventory_id").groupBy("inventory_id")
    unit_stats = by_unit.agg(
        F.count("*").alias("entry_count"),
        F.count_distinct("shipment_id").alias("shipment_count"),
        F.min("shipment_id").alias("first_shipment_id"),
        F.max("shipment_id").alias("last_shipment_id"),
    )
    return unit_stats.where(F.col("entry_count") > 1)


def inventory_status_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find shipment entries whose inventory status and dates are inconsistent.

    These make inventory figures depend on whether a report uses the status or the dates. Returns
    one row per inconsistent entry; `conflicts` lists the failed checks.
    """
    entries = shipment_export(Sources(spark, source_dir)).entries(
        ENTRIES, "inventory_id", "inventory_status", "received_date", "shipped_date"
    )
    is_shipped = F.col("inventory_status").eqNullSafe(SHIPPED)
    shipped_date = F.col("shipped_date")
    conflicts = {
        "shipped_without_date": is_shipped & shipped_date.isNull(),
        "dated_but_not_shipped": ~is_shipped & shipped_date.isNotNull(),
        "shipped_before_received": shipped_date < F.col("received_date"),
    }
    return entries.withColumn("conflicts", matching_names(conflicts)).where(
        F.col("conflicts") != ""
    )
