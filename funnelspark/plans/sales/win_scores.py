"""Win probability scoring for newly opened deals."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelspark.functions.dates import wall_clock
from funnelspark.functions.keys import product_number
from funnelspark.operators.joins import lookup
from funnelspark.operators.scoring import MAX_EXAMPLES, predict_probability
from funnelspark.plans.sales.deals import DEAL_KEY, classify_deal_events
from funnelspark.plans.sales.staging import staged
from funnelspark.session import materialize
from funnelspark.sources.raw import Sources

NUMERIC_FEATURES = ("log_amount", "lacks_amount")
CATEGORICAL_FEATURES = ("channel_id", "category_id", "service_id", "branch_id")


def deal_win_scores(
    spark: SparkSession,
    source_dir: str,
    *,
    cutoff: date = date(2025, 1, 1),
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Score deals opened on or after `cutoff` with a model trained on deals closed before it.

    Returns one row per new deal with its `win_probability`, to help sales people prioritize.
    Features are limited to what was known when the deal was opened: its branch and expected amount,
    its customer's channel and its product's category and service. The training set is capped at
    approximately `max_examples` closed deals.
    """
    sources = Sources(spark, source_dir)
    deals = materialize(_with_features(_build_labeled_deals(sources, cutoff), sources))
    train_df = deals.dropna(subset="label")
    new_deals = deals.where(F.col("started_at") >= wall_clock(cutoff))
    scored = predict_probability(
        train_df,
        new_deals,
        "win_probability",
        NUMERIC_FEATURES,
        CATEGORICAL_FEATURES,
        max_examples,
    )
    return scored.select(*DEAL_KEY, "started_at", "win_probability")


def _build_labeled_deals(sources: Sources, cutoff: date) -> DataFrame:
    """Return each deal's first event and won/lost `label`, null unless closed before the cutoff."""
    before_cutoff = F.col("event_timestamp") < wall_clock(cutoff)
    outcome = F.when(
        before_cutoff & (F.col("is_won") | F.col("is_lost")), F.col("is_won")
    )
    event = F.struct(
        F.col("event_timestamp").alias("started_at"), "branch_id", "expected_amount"
    )
    deals = classify_deal_events(sources).groupBy(*DEAL_KEY)
    deals = deals.agg(F.min(event).alias("opening"), F.bool_or(outcome).alias("label"))
    return deals.select(*DEAL_KEY, "opening.*", "label")


def _with_features(deals: DataFrame, sources: Sources) -> DataFrame:
    customers = staged(sources, "customers").groupBy("customer_id")
    deals = lookup(
        deals, customers.agg(F.min("channel_id").alias("channel_id")), ["customer_id"]
    )
    products = staged(sources, "products").withColumnRenamed(
        "product_id", "product_number"
    )
    deals = deals.withColumn("product_number", product_number("product_id"))
    amount = F.col("expected_amount")
    return lookup(deals, products, ["product_number"]).select(
        *DEAL_KEY,
        "started_at",
        "label",
        *CATEGORICAL_FEATURES,
        F.log(F.greatest(amount, F.lit(1))).alias("log_amount"),
        (amount <= 0).cast("double").alias("lacks_amount"),
    )
