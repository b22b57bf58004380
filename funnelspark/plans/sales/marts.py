"""The funnel and year-over-year marts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelspark.functions.dates import month_label, month_start, within_days
from funnelspark.functions.measures import (
    coalesce_zero,
    percent_change,
    rounded_ratio,
    total,
)
from funnelspark.operators.joins import lookup
from funnelspark.operators.periods import with_previous_year

# The first year in the funnel mart, and the first year with a year-over-year comparison.
FIRST_YEAR = 2023
FIRST_REPORT_YEAR = 2024

FUNNEL_KEY = ("year_month", "stage_name", "stage_order")
YOY_DIMENSIONS = ("region", "branch", "channel", "service")

# Japanese labels for the mart columns, as shown in reports.
JAPANESE_LABELS = {
    "year_month": "年月",
    "stage_name": "ファネルステージ",
    "stage_order": "ステージ順序",
    "event_count": "件数",
    "cur_year": "当年",
    "prev_year": "前年",
    "deals_cur": "商談獲得数_当年",
    "deals_prev": "商談獲得数_前年",
    "deals_yoy": "商談獲得数_前年比",
    "expected_cur": "予想契約金額_当年",
    "expected_prev": "予想契約金額_前年",
    "expected_yoy": "予想契約金額_前年比",
    "contracts_cur": "契約獲得数_当年",
    "contracts_prev": "契約獲得数_前年",
    "contracts_yoy": "契約獲得数_前年比",
    "amount_cur": "契約金額_当年",
    "amount_prev": "契約金額_前年",
    "amount_yoy": "契約金額_前年比",
    "per_contract_cur": "契約当たり売上_当年",
    "per_contract_prev": "契約当たり売上_前年",
}


def with_japanese_labels(mart: DataFrame) -> DataFrame:
    """Rename a mart's columns to their Japanese labels."""
    return mart.withColumnsRenamed(JAPANESE_LABELS)


def get_funnel_entries(
    events: DataFrame, stages: DataFrame, join_key: str, first_year: int = FIRST_YEAR
) -> DataFrame:
    """Return the distinct event ids per month and funnel stage, joining `stages` on `join_key`."""
    stage_lookup = stages.select(join_key, "stage_name", "stage_order")
    return (
        lookup(_filter_from_year(events, first_year), stage_lookup, [join_key], "inner")
        .select(
            month_start("event_timestamp").alias("month"),
            "stage_name",
            "stage_order",
            "event_id",
        )
        .distinct()
    )


def count_funnel(entries: DataFrame) -> DataFrame:
    """Count the non-null event ids from `get_funnel_entries` per month and stage."""
    grouped = entries.groupBy("month", "stage_name", "stage_order")
    return grouped.agg(F.count("event_id").alias("event_count")).select(
        month_label("month").alias("year_month"),
        "stage_name",
        "stage_order",
        "event_count",
    )


def compute_monthly_totals(events: DataFrame) -> DataFrame:
    """Compute the monthly row count (`rows`) and the `expected` and contract `amount` totals.

    If `events` has a `copies` column, each row is weighted by it.
    """
    if "copies" not in events.columns:
        events = events.withColumn("copies", F.lit(1))
    weight = F.col("copies")
    return (
        events.groupBy(month_start("event_timestamp").alias("month"), weight)
        .agg(
            (F.count("*") * weight).alias("rows"),
            (F.sum("expected_amount") * weight).alias("expected"),
            (F.sum("contract_amount") * weight).alias("amount"),
        )
        .groupBy("month")
        .agg(
            F.sum("rows").alias("rows"),
            *(total(name).alias(name) for name in ("expected", "amount")),
        )
    )


def compute_monthly_counts(events: DataFrame) -> DataFrame:
    """Count distinct events (`deals`) and those with a positive contract amount (`contracts`) per month.

    Grouping by event first yields both counts from one shuffle of little more than the event ids.
    """
    per_event = events.groupBy(
        month_start("event_timestamp").alias("month"), "event_id"
    )
    return per_event.agg(_is_contract()).groupBy("month").agg(*_event_counts())


def year_over_year(
    events: DataFrame,
    first_report_year: int = FIRST_REPORT_YEAR,
    weighted: DataFrame | None = None,
) -> DataFrame:
    """Compare monthly counts and totals with the previous year, including the percent change.

    If `weighted` (the same events with a `copies` column) is given, totals are computed from it.
    """
    counts = compute_monthly_counts(_filter_from_year(events, first_report_year - 1))
    events_for_totals = _filter_from_year(
        events if weighted is None else weighted, first_report_year - 1
    )
    monthly_metrics = counts.join(compute_monthly_totals(events_for_totals), "month")
    measures = ("deals", "expected", "contracts", "amount")
    return _compare_with_previous_year(
        monthly_metrics, [], measures, first_report_year
    ).select(
        "year_month",
        F.year("month").alias("cur_year"),
        (F.year("month") - 1).alias("prev_year"),
        *(f"{name}_{suffix}" for name in measures for suffix in ("cur", "prev", "yoy")),
        rounded_ratio("amount_cur", "contracts_cur").alias("per_contract_cur"),
        rounded_ratio("amount_prev", "contracts_prev").alias("per_contract_prev"),
    )


def year_over_year_by_dimension(
    wide_events: DataFrame, first_report_year: int = FIRST_REPORT_YEAR
) -> DataFrame:
    """Compare deals, contracts and contract amount with the previous year per dimension member."""
    monthly_metrics = _aggregate_monthly_by_member(
        _filter_from_year(wide_events, first_report_year - 1)
    )
    keys = ("dimension", "member")
    measures = ("deals", "contracts", "amount")
    return _compare_with_previous_year(
        monthly_metrics, keys, measures, first_report_year
    ).select(
        *keys,
        "year_month",
        *(f"{name}_{suffix}" for name in measures for suffix in ("cur", "prev")),
        "amount_yoy",
    )


def _aggregate_monthly_by_member(wide_events: DataFrame) -> DataFrame:
    """Compute monthly distinct counts and totals for all dimensions without a shuffle per dimension.

    Nearly every event id has a single combination of dimension members, so its counts are additive.
    Only ids that span several combinations stay in the grouping key, so that each is counted once.
    """
    month = month_start("event_timestamp").alias("month")
    total_amount = total("amount").alias("amount")
    # Pre-aggregating limits the window to one row per combination, even for heavily duplicated ids.
    has_multiple_combinations = (
        F.count("*").over(Window.partitionBy("event_id", "month")) > 1
    )
    combinations = (
        wide_events.groupBy(
            month,
            "event_id",
            *(F.col(f"{dim}_name").alias(dim) for dim in YOY_DIMENSIONS),
        )
        .agg(_is_contract(), F.sum("contract_amount").alias("amount"))
        .withColumn("split_id", F.when(has_multiple_combinations, F.col("event_id")))
    )
    distinct_counts = {
        name: F.when(F.col("split_id").isNull(), F.col(name)).otherwise(
            F.least(name, F.lit(1))
        )
        for name in ("deals", "contracts")
    }
    id_columns = ["month", "split_id", "event_id", "is_contract", "amount"]
    return (
        combinations.unpivot(id_columns, list(YOY_DIMENSIONS), "dimension", "member")
        .groupBy("dimension", "member", "month", "split_id")
        .agg(*_event_counts(), total_amount)
        .groupBy("dimension", "member", "month")
        .agg(
            *(F.sum(count).alias(name) for name, count in distinct_counts.items()),
            total_amount,
        )
    )


def _compare_with_previous_year(
    monthly_metrics: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    first_report_year: int,
) -> DataFrame:
    """Add year-over-year columns; a previous-year month with no events has null counts and zero sums."""
    prev_sum_columns = [
        f"{name}_prev" for name in ("expected", "amount") if name in measures
    ]
    yoy_changes = {
        f"{name}_yoy": percent_change(f"{name}_cur", f"{name}_prev")
        for name in measures
    }
    return (
        with_previous_year(monthly_metrics, keys, "month", measures)
        .where(F.year("month") >= first_report_year)
        .withColumns({name: coalesce_zero(name) for name in prev_sum_columns})
        .withColumns({"year_month": month_label("month"), **yoy_changes})
    )


def _is_contract() -> Column:
    return F.bool_or(F.col("contract_amount") > 0).alias("is_contract")


def _event_counts() -> list[Column]:
    contract_event_id = F.when(F.col("is_contract"), F.col("event_id"))
    return [
        F.count("event_id").alias("deals"),
        F.count(contract_event_id).alias("contracts"),
    ]


def _filter_from_year(events: DataFrame, year: int) -> DataFrame:
    return events.where(within_days("event_timestamp", date(year, 1, 1), None))
