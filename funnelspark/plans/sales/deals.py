"""Track deals through the sales funnel.

The sales system has no deal id, so a deal is identified by the composite key of customer, product
code and sales person. Events with a null key column or timestamp are excluded. An event with a
contract amount above 0 marks a deal as won, and an event in a lost stage marks it as lost.
"""

from calendar import monthrange
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelspark.functions.dates import (
    month_label,
    month_start,
    seconds_between,
    within_days,
)
from funnelspark.functions.measures import total
from funnelspark.operators.joins import lookup
from funnelspark.operators.neighbours import with_previous_row
from funnelspark.operators.periods import forward_fill, milestone_date_aggregates
from funnelspark.plans.sales.staging import staged
from funnelspark.sources.raw import Sources
from funnelspark.sources.table import Warehouse

DEAL_KEY = ("customer_id", "product_id", "sales_person_id")

# The values of stage_order that mark a proposal and a lost deal.
PROPOSAL_STAGE_ORDER = 3
LOST_STAGE_ORDER = 99


def classify_deal_events(sources: Sources) -> DataFrame:
    """Return the staged events that belong to a deal, with status flags and the funnel step.

    `is_won`, `is_lost` and `is_proposal` are never null. `step` is the highest `stage_order` for
    the event's stage id, excluding the lost stage.
    """
    stages = staged(sources, "stages")
    stage_order = F.col("stage_order")
    stage_attributes = stages.groupBy("stage_id").agg(
        F.bool_or(stage_order == PROPOSAL_STAGE_ORDER).alias("is_proposal"),
        F.bool_or(stage_order == LOST_STAGE_ORDER).alias("is_lost"),
        F.max(F.when(stage_order != LOST_STAGE_ORDER, stage_order)).alias("step"),
    )
    events = _read_deal_events(sources).withColumn(
        "is_won", F.col("contract_amount") > 0
    )
    return lookup(events, stage_attributes, ["stage_id"]).fillna(
        False, ["is_proposal", "is_lost"]
    )


def fact_deal_process(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store one row per deal with its start, proposal, contract and loss dates.

    This accumulating snapshot shows how long deals take. Each milestone holds the date it was first
    reached, or null. `outcome` is 'won', 'lost' or 'open', with 'won' taking precedence over 'lost'.
    """
    milestones = {
        "start_date": F.lit(True),
        "proposal_date": F.col("is_proposal"),
        "contract_date": F.col("is_won"),
        "lost_date": F.col("is_lost"),
    }
    events = classify_deal_events(Sources(spark, source_dir))
    outcome = (
        F.when(F.col("contract_date").isNotNull(), "won")
        .when(F.col("lost_date").isNotNull(), "lost")
        .otherwise("open")
    )
    deals = events.groupBy(*DEAL_KEY).agg(
        *milestone_date_aggregates("event_timestamp", milestones)
    )
    fact = deals.select(
        "*",
        F.datediff("proposal_date", "start_date").alias("days_to_proposal"),
        F.datediff("contract_date", "start_date").alias("days_to_contract"),
        outcome.alias("outcome"),
    )
    return Warehouse(spark, warehouse_dir).store("fact_deal_process", fact)


def funnel_cohort_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the deals in each monthly cohort that reached or passed each funnel step.

    Returns one row per start month and funnel step. Unlike the funnel mart, which counts a month's
    events, this tracks the same deals over time. A deal that skipped a step counts as having
    passed it, so `conversion_rate` never increases along the funnel.
    """
    sources = Sources(spark, source_dir)
    events = classify_deal_events(sources)
    deals = events.groupBy(*DEAL_KEY).agg(
        month_start(F.min("event_timestamp")).alias("cohort"),
        F.max("step").alias("furthest"),
    )
    steps = staged(sources, "stages").select("stage_order").distinct()
    # The cross join is intentional: the report needs every combination of cohort month and step.
    cohort_steps = deals.groupBy("cohort", "furthest").count()
    cohort_steps = cohort_steps.crossJoin(
        steps.where(F.col("stage_order") != LOST_STAGE_ORDER)
    )
    reached_count = F.when(
        F.col("furthest") >= F.col("stage_order"), F.col("count")
    ).otherwise(0)
    cohorts = cohort_steps.groupBy(
        month_label("cohort").alias("cohort_month"), "stage_order"
    ).agg(
        F.sum("count").alias("cohort_size"), F.sum(reached_count).alias("reached_count")
    )
    return cohorts.withColumn(
        "conversion_rate", F.col("reached_count") / F.col("cohort_size")
    )


def stage_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count deal stage transitions and measure their duration to show where deals stall.

    Returns one row per pair of consecutive stage ids within a deal, including backward and
    same-stage transitions, with the mean and maximum duration in seconds. Events are deduplicated,
    and timestamp ties are broken by stage id.
    """
    order_by = ["event_timestamp", "stage_id"]
    events = (
        _read_deal_events(Sources(spark, source_dir))
        .select(*DEAL_KEY, *order_by)
        .dropna()
        .distinct()
    )
    transitions = with_previous_row(events, DEAL_KEY, order_by, order_by).where(
        F.col("previous").isNotNull()
    )
    duration_seconds = seconds_between("previous.event_timestamp", "event_timestamp")
    return transitions.groupBy(
        F.col("previous.stage_id").alias("from_stage_id"),
        F.col("stage_id").alias("to_stage_id"),
    ).agg(
        F.count("*").alias("transition_count"),
        F.avg(duration_seconds).alias("avg_seconds"),
        F.max(duration_seconds).alias("max_seconds"),
    )


def open_deals_month_end(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    first_month: date = date(2024, 1, 1),
    last_month: date = date(2024, 12, 1),
) -> DataFrame:
    """Store a month-end snapshot of open deal counts and expected amounts per stage.

    Returns one row per month and stage id. A deal is open until it is won or lost. It is counted
    once per month, using the stage and amount of its latest event as of month end.

    Each deal is first aggregated to one state per month with events, and events before the period
    are assigned to the first month. This caps the rows per deal at the number of months in the
    period, which limits skew from deals with many events.
    """
    start_month = first_month.replace(day=1)
    end_month = last_month.replace(day=1)
    end_date = end_month.replace(day=monthrange(end_month.year, end_month.month)[1])
    events = classify_deal_events(Sources(spark, source_dir))
    cumulative_window = Window.partitionBy(*DEAL_KEY).orderBy("month")
    monthly_states = (
        events.where(within_days("event_timestamp", None, end_date))
        .groupBy(
            *DEAL_KEY,
            F.greatest(month_start("event_timestamp"), F.lit(start_month)).alias(
                "month"
            ),
        )
        .agg(
            F.max(F.struct("event_timestamp", "stage_id", "expected_amount")).alias(
                "latest"
            ),
            F.bool_or(F.col("is_won") | F.col("is_lost")).alias("closes"),
        )
        .withColumn("is_closed", F.bool_or("closes").over(cumulative_window))
    )
    snapshot = (
        forward_fill(monthly_states, DEAL_KEY, "month", end_month, unit="month")
        .where(~F.col("is_closed"))
        .groupBy(F.col("month").alias("year_month"), "latest.stage_id")
        .agg(
            F.count("*").alias("open_deals"),
            total("latest.expected_amount").alias("expected_amount"),
        )
        .withColumn("year_month", month_label("year_month"))
    )
    return Warehouse(spark, warehouse_dir).store("open_deals_month_end", snapshot)


def _read_deal_events(sources: Sources) -> DataFrame:
    return staged(sources, "opportunity_events").dropna(
        subset=[*DEAL_KEY, "event_timestamp"]
    )
