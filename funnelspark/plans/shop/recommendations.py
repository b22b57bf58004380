"""Product recommendations using collaborative filtering on purchase history.

Customers and products are co-clustered. Each product's learned features are its cluster
(`taste_group`) and its buyer count. Unlike dense latent factors, these allow exact top-N retrieval
without scoring every customer-product pair. Training needs no pairwise product comparisons, only
joins and aggregations over the purchases.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelspark.operators.joins import lookup
from funnelspark.operators.numbering import add_row_number, explode_range
from funnelspark.plans.exports.layouts import LINES, order_export
from funnelspark.plans.shop.feeds import product_feed
from funnelspark.session import materialize
from funnelspark.sources.raw import Sources
from funnelspark.sources.table import Warehouse

log = logging.getLogger(__name__)

TOLERANCE = 0.01
MAX_ITERATIONS = 20


def product_recommendations(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    per_customer: int = 10,
    tolerance: float = TOLERANCE,
    max_passes: int = MAX_ITERATIONS,
) -> DataFrame:
    """Recommend the top-scoring catalogue products that each customer has not yet purchased.

    Returns up to `per_customer` rows for each customer with an order, where `rank` 1 is the best.
    Learned features for catalogue products are written to the `product_features` table. Products
    with no purchases have no features and are not recommended.

    Clustering converges when the fraction of products reassigned in an iteration is at most
    `tolerance`. If it does not converge within `max_passes` iterations, the job logs a warning and
    continues with the latest clusters.
    """
    sources = Sources(spark, source_dir)
    lines = order_export(sources).entries(
        LINES, "customer_id", "product_id", keep_empty=True
    )
    purchases = count_purchases(lines)
    catalogue = product_feed(sources).current("product_name")
    product_clusters = cluster_products(purchases, tolerance, max_passes)
    catalogue_features = lookup(product_clusters, catalogue, ["product_id"], "inner")
    features = Warehouse(spark, warehouse_dir).store(
        "product_features", catalogue_features
    )
    recommendations = recommend(purchases, features.drop("product_name"), per_customer)
    return lookup(recommendations, features, ["product_id"]).select(
        "customer_id", "rank", "product_id", "product_name", "score"
    )


def count_purchases(lines: DataFrame) -> DataFrame:
    """Count order lines per customer and product.

    Rows with a null product are retained only so that their customers appear in the result.
    """
    grouped_lines = lines.dropna(subset="customer_id").groupBy(
        "customer_id", "product_id"
    )
    return materialize(grouped_lines.agg(F.count("*").alias("lines")))


def cluster_products(
    purchases: DataFrame, tolerance: float = TOLERANCE, max_passes: int = MAX_ITERATIONS
) -> DataFrame:
    """Return each purchased product with its cluster (`taste_group`) and buyer count (`buyers`).

    Uses label propagation, starting with one cluster per product. Each iteration assigns customers
    to the cluster they buy from most, down-weighting popular clusters, then reassigns each product
    to the cluster whose customers account for the most of its order lines.
    """
    purchases = purchases.dropna(subset="product_id")
    customer_count = purchases.select("customer_id").distinct().count()
    products = purchases.groupBy("product_id").agg(F.count("*").alias("buyers"))
    products = products.withColumn("taste_group", F.col("product_id"))
    reassigned_fraction = 1.0
    for _ in range(max_passes):
        previous_clusters = products.select(
            "product_id", F.col("taste_group").alias("before")
        )
        customer_clusters = _assign_customer_clusters(
            purchases, products, customer_count
        )
        products = materialize(
            lookup(purchases, customer_clusters, ["customer_id"], "inner")
            .groupBy("product_id", "taste_group")
            .agg(F.sum("lines").alias("lines"), F.count("*").alias("buyers"))
            .groupBy("product_id")
            .agg(_top_cluster_by(F.col("lines")), F.sum("buyers").alias("buyers"))
        )
        is_reassigned = (F.col("taste_group") != F.col("before")).cast("int")
        reassigned_fraction = (
            products.join(previous_clusters, "product_id")
            .agg(F.avg(is_reassigned))
            .first()[0]
            or 0
        )
        if reassigned_fraction <= tolerance:
            return products
    log.warning(
        "taste groups haven't settled: the last pass moved %.1f%% of products",
        100 * reassigned_fraction,
    )
    return products


def recommend(
    purchases: DataFrame, products: DataFrame, per_customer: int
) -> DataFrame:
    """Return each customer's top unpurchased `products`, with `rank` and `score`.

    Each product is ranked by popularity in its own cluster and in a global cluster of all products
    (null `taste_group`). In each, its score is the customer's affinity for the cluster times the
    product's share of the cluster's total buyer count, and the higher score is kept. Affinity is
    the fraction of the customer's order lines in the cluster, or 1 for the global cluster.

    A cluster's ranking is the same for every customer, so candidates can be limited to its top N
    products, where N is `per_customer` plus the number the customer has already bought from it.
    """
    global_cluster_id = F.lit(None).cast(products.schema["taste_group"].dataType)
    memberships = products.withColumn(
        "taste_group", F.explode(F.array("taste_group", global_cluster_id))
    )
    ranked_products = add_row_number(
        memberships, "place", ["taste_group", F.desc("buyers"), "product_id"]
    )
    cluster_stats = ranked_products.groupBy("taste_group").agg(
        F.min("place").alias("first_place"),
        F.max("place").alias("last_place"),
        F.sum("buyers").alias("shelf_buyers"),
    )
    affinities = _compute_cluster_affinity(purchases, products)
    rank_cutoff = F.col("first_place") + F.col("bought") + (per_customer - 1)
    candidate_ranges = lookup(
        affinities, cluster_stats, ["taste_group"], "inner", nulls_match=True
    ).select(
        "customer_id",
        (F.col("interest") / F.col("shelf_buyers")).alias("weight"),
        "first_place",
        F.least(rank_cutoff, "last_place").alias("last_place"),
    )
    candidate_ranks = explode_range(
        candidate_ranges, "place", "first_place", "last_place"
    )
    candidates = lookup(candidate_ranks, ranked_products, ["place"], "inner")
    rank_window = Window.partitionBy("customer_id").orderBy(
        F.desc("score"), "product_id"
    )
    return (
        lookup(candidates, purchases, ["customer_id", "product_id"], "anti")
        .groupBy("customer_id", "product_id")
        .agg(F.max(F.col("weight") * F.col("buyers")).alias("score"))
        .withColumn("rank", F.row_number().over(rank_window))
        .where(F.col("rank") <= per_customer)
    )


def _assign_customer_clusters(
    purchases: DataFrame, products: DataFrame, customer_count: int
) -> DataFrame:
    idf_weight = F.log1p(customer_count / F.sum("buyers")).alias("rarity")
    cluster_weights = products.groupBy("taste_group").agg(idf_weight)
    cluster_purchases = lookup(
        _aggregate_cluster_purchases(purchases, products),
        cluster_weights,
        ["taste_group"],
    )
    return cluster_purchases.groupBy("customer_id").agg(
        _top_cluster_by(F.col("lines") * F.col("rarity"))
    )


def _aggregate_cluster_purchases(
    purchases: DataFrame, products: DataFrame
) -> DataFrame:
    """Count order lines (`lines`) and distinct products (`bought`) per customer and cluster."""
    purchases_with_clusters = lookup(purchases, products, ["product_id"], "inner")
    return purchases_with_clusters.groupBy("customer_id", "taste_group").agg(
        F.sum("lines").alias("lines"), F.count("*").alias("bought")
    )


def _compute_cluster_affinity(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each customer's affinity (`interest`) for the clusters they have purchased from.

    Each customer also gets a row for the global cluster (null `taste_group`) with an affinity of 1.
    """
    customer_totals = purchases.groupBy("customer_id").agg(
        F.sum("lines").alias("all_lines"), F.count("product_id").alias("bought")
    )
    cluster_purchases = lookup(
        _aggregate_cluster_purchases(purchases, products),
        customer_totals.drop("bought"),
        ["customer_id"],
    )
    return cluster_purchases.withColumn(
        "interest", F.col("lines") / F.col("all_lines")
    ).unionByName(
        customer_totals.withColumn("interest", F.lit(1.0)), allowMissingColumns=True
    )


def _top_cluster_by(weight: Column) -> Column:
    return F.max_by("taste_group", F.struct(weight, "taste_group")).alias("taste_group")
