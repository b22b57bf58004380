"""Source monitors for volume anomalies, freshness anomalies and schema drift."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelspark.functions.dates import to_day, seconds_between
from funnelspark.functions.measures import coalesce_zero
from funnelspark.operators.neighbours import with_previous_row
from funnelspark.operators.numbering import explode_range
from funnelspark.operators.periods import with_trailing_statistics
from funnelspark.session import materialize


def detect_volume_anomalies(
    df: DataFrame, time_col: str, sensitivity: float, baseline_days: int
) -> DataFrame:
    """Compare the row count of every day in the data's range with the preceding `baseline_days`.

    A day is an anomaly if its absolute deviation from the baseline mean, times `sensitivity`,
    exceeds the baseline standard deviation. Days without a complete baseline are never flagged.
    """
    counts_df = df.select(to_day(time_col).alias("day")).dropna().groupBy("day").count()
    date_range_df = counts_df.agg(
        F.unix_date(F.min("day")), F.unix_date(F.max("day"))
    ).toDF("first", "last")
    daily_df = (
        explode_range(date_range_df, "day", "first", "last")
        .select(F.date_from_unix_date("day").alias("day"))
        .join(counts_df, "day", "left")
        .select("day", coalesce_zero("count").alias("row_count"))
    )
    has_full_baseline = F.col("trailing_count") == baseline_days
    baseline_df = with_trailing_statistics(
        daily_df, "day", "row_count", baseline_days
    ).select(
        "day",
        "row_count",
        F.when(has_full_baseline, F.col("trailing_mean")).alias("baseline_mean"),
        F.when(has_full_baseline, F.col("trailing_stddev")).alias("baseline_stddev"),
    )
    deviation = F.abs(F.col("row_count") - F.col("baseline_mean"))
    is_anomaly = deviation * sensitivity > F.col("baseline_stddev")
    return baseline_df.withColumn("is_anomaly", is_anomaly.eqNullSafe(True))


def detect_freshness_anomalies(
    df: DataFrame, time_col: str, tolerance: float, baseline_days: int
) -> DataFrame:
    """Compare each day's longest gap between updates with the preceding `baseline_days`.

    A day is an anomaly if that gap exceeds `tolerance` times the mean of the baseline's daily
    maximums. Days without updates are omitted.

    Gaps are measured in whole seconds, so only the first and last update of each second matter.
    This bounds the size of each day's window partition. Gaps across days are computed from the last
    update of the previous day with data.
    """
    updates_df = df.select(
        F.col(time_col).alias("at"), to_day(time_col).alias("day")
    ).dropna()
    by_second = updates_df.groupBy(
        "day", seconds_between(F.col("day").cast("timestamp_ntz"), "at")
    )
    second_bounds_df = by_second.agg(
        F.min("at").alias("first"), F.max("at").alias("last")
    )
    prev_update = F.lag("last").over(Window.partitionBy("day").orderBy("first"))
    gap = F.coalesce(
        seconds_between(prev_update, "first"), F.when(F.col("first") < F.col("last"), 0)
    )
    day_stats_df = materialize(
        second_bounds_df.withColumn("gap", gap)
        .groupBy("day")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.max("gap").alias("gap"),
        )
    )
    daily_df = with_previous_row(day_stats_df, [], ["day"], ["last"]).select(
        "day",
        F.col("last").alias("last_update"),
        F.greatest("gap", seconds_between("previous.last", "first")).alias(
            "max_gap_seconds"
        ),
    )
    is_anomaly = F.col("max_gap_seconds") > F.col("trailing_mean") * tolerance
    return with_trailing_statistics(
        daily_df, "day", "max_gap_seconds", baseline_days
    ).select(
        *daily_df.columns,
        F.col("trailing_mean").alias("baseline_seconds"),
        is_anomaly.eqNullSafe(True).alias("is_anomaly"),
    )


def detect_schema_drift(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the change, old and new types, and non-null counts for each column in either input.

    `change` is 'added', 'removed', 'type_changed' or 'same'. Order and nullability are ignored.
    """
    change_type = (
        F.when(F.col("old_type").isNull(), "added")
        .when(F.col("new_type").isNull(), "removed")
        .when(F.col("old_type") != F.col("new_type"), "type_changed")
        .otherwise("same")
    )
    profiles_df = _profile_columns(old_df, "old").join(
        _profile_columns(new_df, "new"), "column_name", "full"
    )
    return profiles_df.select(
        "column_name",
        change_type.alias("change"),
        "old_type",
        "new_type",
        "old_filled",
        "new_filled",
    )


def _profile_columns(df: DataFrame, prefix: str) -> DataFrame:
    column_stats = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(dtype).alias(f"{prefix}_type"),
            F.count(name).alias(f"{prefix}_filled"),
        )
        for name, dtype in df.dtypes
    )
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))
