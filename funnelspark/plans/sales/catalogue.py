"""Build the product master from categories and services and load it into a destination."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from funnelspark.operators.joins import lookup
from funnelspark.operators.numbering import add_row_number
from funnelspark.operators.schema_changes import conform_to_schema
from funnelspark.sources.destinations import (
    Destination,
    FolderDestination,
    destination_from_settings,
    has_destination_settings,
)
from funnelspark.sources.raw import Sources
from funnelspark.sources.schemas import BIGINT, TEXT
from funnelspark.sources.table import Warehouse

log = logging.getLogger(__name__)

# Product name templates, formatted with the category name followed by the service name.
NAME_TEMPLATES = ("%s - %s", "%sソリューション - %s", "%sパッケージ - %s")


def _master_schema(entity: str, *foreign_keys: str) -> StructType:
    base_fields = [
        StructField(f"{entity}_id", BIGINT, False),
        StructField(f"{entity}_name", TEXT, False),
    ]
    return StructType(
        [*base_fields, *(StructField(name, BIGINT) for name in foreign_keys)]
    )


# Spark schema and SQL warehouse column types for each table, in load order.
TABLES = {
    "categories": (
        _master_schema("category"),
        "category_id BIGINT, category_name VARCHAR(100)",
    ),
    "services": (
        _master_schema("service"),
        "service_id BIGINT, service_name VARCHAR(200)",
    ),
    "products": (
        _master_schema("product", "category_id", "service_id"),
        "product_id BIGINT, product_name VARCHAR(200), category_id BIGINT, service_id BIGINT",
    ),
}


def expand_catalogue(
    categories: DataFrame, services: DataFrame, seed: int = 0
) -> DataFrame:
    """Generate one to three products per category and service, with ids assigned in that order.

    The number of variants comes from a hash of both ids and `seed`, so the result is deterministic.
    """
    max_variant_index = F.pmod(
        F.hash("category_id", "service_id", F.lit(seed)), len(NAME_TEMPLATES)
    )
    names = (
        F.format_string(template, "category_name", "service_name")
        for template in NAME_TEMPLATES
    )
    variant_names = F.slice(F.array(*names), 1, max_variant_index + 1)
    variants = categories.crossJoin(services).select(
        "category_id",
        "service_id",
        F.posexplode(variant_names).alias("variant", "product_name"),
    )
    products = add_row_number(
        variants, "product_id", ["category_id", "service_id", "variant"]
    )
    return products.select("product_id", "product_name", "category_id", "service_id")


def load_catalogue(
    sources: Sources, destination: Destination, seed: int = 0
) -> dict[str, int]:
    """Overwrite categories, services and products, and return the row count per table."""
    categories = _read_code_names(sources, "category")
    services = _read_code_names(sources, "service")
    tables = {
        "categories": categories,
        "services": services,
        "products": expand_catalogue(categories, services, seed),
    }
    row_counts = {}
    for name, (schema, column_types) in TABLES.items():
        row_counts[name] = destination.overwrite(
            name, conform_to_schema(tables[name], schema), column_types
        )
        log.info("loaded %d rows into %s", row_counts[name], name)
    return row_counts


def product_master_load(
    spark: SparkSession, source_dir: str, *, seed: int = 0
) -> DataFrame:
    """Load the product master into its destination and list the products per category and service.

    Each combination of category and service yields one to three products. The `categories`,
    `services` and `products` tables are overwritten, and the result is read back from them.

    Configure either `spark.funnelspark.destination.folder` or, for a SQL warehouse, all of `.url`,
    `.schema`, `.user` and `.password`. The command fails before reading any data if a setting is
    missing. When called from Python with none of them set, it does a dry run in a temporary folder.
    """
    if has_destination_settings(spark):
        destination = destination_from_settings(spark)
    else:
        destination = FolderDestination(Warehouse(spark))
    load_catalogue(Sources(spark, source_dir), destination, seed)
    return _count_products_per_pair(destination)


def _read_code_names(sources: Sources, entity: str) -> DataFrame:
    codes = sources.code_list(entity).dropna(subset=["code_no", "code_name"])
    codes_by_id = codes.groupBy(F.col("code_no").alias(f"{entity}_id"))
    return codes_by_id.agg(F.min("code_name").alias(f"{entity}_name"))


def _count_products_per_pair(destination: Destination) -> DataFrame:
    sorted_products = F.sort_array(
        F.collect_list(F.struct("product_id", "product_name"))
    )
    pairs = destination.read("products").groupBy("category_id", "service_id")
    pairs = pairs.agg(sorted_products.alias("products"))
    pairs = lookup(pairs, destination.read("categories"), ["category_id"])
    return lookup(pairs, destination.read("services"), ["service_id"]).select(
        "category_id",
        "service_id",
        "category_name",
        "service_name",
        F.col("products.product_id").alias("product_ids"),
        F.col("products.product_name").alias("product_names"),
    )
