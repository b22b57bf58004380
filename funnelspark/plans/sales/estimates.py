"""Approximate dashboard metrics from mergeable sketches, which shuffle a few kilobytes per group."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelspark.functions.dates import month_label, month_start
from funnelspark.plans.sales.staging import staged
from funnelspark.sources.raw import Sources

# 2**13 HyperLogLog registers give a standard error of about 1.2%.
SKETCH_PRECISION = 13

# The inverse of the maximum relative rank error.
PERCENTILE_ACCURACY = 1000
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_customer_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the distinct customers per month and branch; null marks a subtotal.

    `row_count` is exact, and `approx_customers` is typically within 2%. Events with a null
    timestamp, branch or customer are excluded. Subtotals merge the sketches built at the month and
    branch grain, so each event is processed once.
    """
    events = staged(Sources(spark, source_dir), "opportunity_events")
    # Hash the ids so that empty strings, which the sketch would skip, are counted too.
    customer_sketch = F.hll_sketch_agg(F.xxhash64("customer_id"), SKETCH_PRECISION)
    monthly_branch_sketches = (
        events.dropna(subset=["event_timestamp", "branch_id", "customer_id"])
        .groupBy(month_start("event_timestamp").alias("year_month"), "branch_id")
        .agg(F.count("*").alias("row_count"), customer_sketch.alias("customers"))
        .withColumn("year_month", month_label("year_month"))
    )
    return monthly_branch_sketches.cube("year_month", "branch_id").agg(
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("approx_customers"),
    )


def approx_contract_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of the contract amount per month.

    Outliers distort the mean, whereas percentiles show both the typical amount and the tail. Each
    estimate is an actual contract amount from that month, with a rank error of at most 0.1%.
    """
    events = Sources(spark, source_dir).read("opportunity_events")
    percentiles = F.percentile_approx(
        "contract_amount", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        events.where(
            (F.col("contract_amount") > 0) & F.col("event_timestamp").isNotNull()
        )
        .groupBy(month_start("event_timestamp").alias("month"))
        .agg(F.count("*").alias("contract_count"), percentiles.alias("sizes"))
        .select(
            month_label("month").alias("year_month"),
            "contract_count",
            *(
                F.col("sizes")[index].alias(name)
                for index, name in enumerate(PERCENTILES)
            ),
        )
    )
