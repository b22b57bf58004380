"""Date ranges, snapshots and period-over-period comparisons."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelspark.functions.dates import to_day


def day_range(
    spark: SparkSession, start: date, end: date, output_col: str = "day"
) -> DataFrame:
    """Return one row per day from `start` to `end` inclusive."""
    offsets = spark.range(0, (end - start).days + 1, numPartitions=1)
    return offsets.select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias(output_col)
    )


def forward_fill(
    df: DataFrame, keys: Sequence[str], date_col: str, end: date, unit: str = "day"
) -> DataFrame:
    """Forward-fill each row by day or month until its key's next row, or else through `end`.

    `df` must have at most one row per key and period, which bounds each window partition's size.
    """
    step = F.make_interval(**{f"{unit}s": F.lit(1)})
    next_date = F.lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    spans = df.withColumn(
        "_until", F.coalesce((next_date - step).cast("date"), F.lit(end))
    )
    return spans.withColumn(
        date_col, F.explode(F.sequence(date_col, "_until", step))
    ).drop("_until")


def compute_daily_balances(
    movements: DataFrame, keys: Sequence[str], start: date, end: date
) -> DataFrame:
    """Build a periodic snapshot of the daily closing `balance` from `day` and `change` columns.

    Movements before `start` are rolled into the first day. Each key has a row for every day from
    its first movement onward.
    """
    net_changes = (
        movements.where(F.col("day") <= F.lit(end))
        .groupBy(*keys, F.greatest("day", F.lit(start)).alias("day"))
        .agg(F.sum("change").alias("change"))
    )
    balance = F.sum("change").over(Window.partitionBy(*keys).orderBy("day"))
    return forward_fill(
        net_changes.select(*keys, "day", balance.alias("balance")), keys, "day", end
    )


def milestone_date_aggregates(
    timestamp_col: str, milestones: Mapping[str, Column]
) -> list[Column]:
    """Return accumulating snapshot aggregates for the first date each milestone was reached."""
    return [
        to_day(F.min(F.when(condition, F.col(timestamp_col)))).alias(name)
        for name, condition in milestones.items()
    ]


def with_previous_year(
    monthly: DataFrame, keys: Sequence[str], month_col: str, measures: Sequence[str]
) -> DataFrame:
    """Return each measure as `<measure>_cur`, with its prior-year value as `<measure>_prev`.

    A window partitioned by calendar month scans `monthly` once; a self-join would scan it twice.
    """
    month_window = Window.partitionBy(*keys, F.month(month_col)).orderBy(
        F.year(month_col)
    )
    prior_year_window = month_window.rangeBetween(-1, -1)
    return monthly.select(
        *keys,
        month_col,
        *(F.col(name).alias(f"{name}_cur") for name in measures),
        *(
            F.first(name).over(prior_year_window).alias(f"{name}_prev")
            for name in measures
        ),
    )


def with_trailing_statistics(
    daily: DataFrame, date_col: str, value_col: str, days: int
) -> DataFrame:
    """Add `trailing_count`, `trailing_mean` and `trailing_stddev` over the preceding `days` days.

    Each value is exploded onto the following dates and aggregated, which avoids a global sort.
    """
    exploded = daily.withColumn("_age", F.explode(F.sequence(F.lit(0), F.lit(days))))
    prior_value = F.when(F.col("_age") > 0, F.col(value_col))
    statistics = exploded.groupBy(F.date_add(date_col, "_age")).agg(
        F.max(F.when(F.col("_age") == 0, F.struct(*daily.columns))).alias("_own"),
        F.count(prior_value).alias("trailing_count"),
        F.avg(prior_value).alias("trailing_mean"),
        F.stddev_samp(prior_value).alias("trailing_stddev"),
    )
    return statistics.where(F.col("_own").isNotNull()).select(
        "_own.*", "trailing_count", "trailing_mean", "trailing_stddev"
    )
