"""Customer churn probability scoring."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelspark.functions.dates import to_day, within_days
from funnelspark.operators.scoring import MAX_EXAMPLES, predict_probability
from funnelspark.plans.shop.feeds import order_feed
from funnelspark.session import checkpoint
from funnelspark.sources.raw import Sources

# Number and spacing of training snapshots. The latest is one full horizon before the cutoff.
NUM_TRAINING_SNAPSHOTS = 4
SNAPSHOT_INTERVAL_DAYS = 45

RECENT_DAYS = 90


def customer_churn_scores(
    spark: SparkSession,
    source_dir: str,
    *,
    cutoff: date = date(2025, 1, 1),
    horizon_days: int = 180,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Predict each customer's probability of placing no order in the `horizon_days` from `cutoff`.

    Returns one row per customer who ordered before the cutoff, so at-risk customers can be targeted
    for retention. The model is trained on recency and frequency features from historical snapshots
    whose horizon has fully elapsed. Orders on or after the cutoff are excluded. The training set is
    capped at approximately `max_examples` customer snapshots.
    """
    orders = order_feed(Sources(spark, source_dir)).current("customer_id", "order_date")
    history = orders.dropna().where(
        within_days("order_date", None, cutoff - timedelta(days=1))
    )
    recency = F.col("days_since_last_order")
    tenure = F.col("days_since_first_order")
    order_count = F.col("order_count")
    features = {
        "recency": F.log(recency),
        "idle_horizons": recency / horizon_days,
        "frequency": F.log(order_count),
        "recent_frequency": F.log1p("recent_orders"),
        "tenure": F.log(tenure),
        "missed_orders": F.log1p(
            recency * order_count / (tenure - recency + RECENT_DAYS)
        ),
    }
    snapshots = checkpoint(
        _build_customer_snapshots(history, cutoff, horizon_days)
    ).withColumns(features)
    is_current = F.col("days_back") == 0
    train_df = snapshots.where(~is_current)
    current_df = snapshots.where(is_current)
    scored = predict_probability(
        train_df,
        current_df,
        "churn_probability",
        list(features),
        max_examples=max_examples,
    )
    return scored.select(
        "customer_id", "order_count", "days_since_last_order", "churn_probability"
    )


def _build_customer_snapshots(
    orders: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Build customer snapshots as of `days_back` days before the cutoff, with a churn `label`."""
    offsets = [
        0,
        *(
            horizon_days + n * SNAPSHOT_INTERVAL_DAYS
            for n in range(NUM_TRAINING_SNAPSHOTS)
        ),
    ]
    order_age = F.datediff(F.lit(cutoff), to_day("order_date")) - F.col("days_back")
    return (
        orders.withColumn("days_back", F.explode(F.lit(offsets)))
        .groupBy("customer_id", "days_back")
        .agg(
            F.count_if(order_age > 0).alias("order_count"),
            F.count_if(order_age.between(1, RECENT_DAYS)).alias("recent_orders"),
            F.min(F.when(order_age > 0, order_age)).alias("days_since_last_order"),
            F.max(order_age).alias("days_since_first_order"),
            (F.count_if(order_age.between(1 - horizon_days, 0)) == 0).alias("label"),
        )
        .where(F.col("order_count") > 0)
    )
