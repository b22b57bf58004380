"""The date dimension shared by the sales warehouse and the shop."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelspark.functions.dates import date_key, weekday_name
from funnelspark.operators.periods import day_range
from funnelspark.session import new_scratch_path
from funnelspark.sources.delimited import read_seed, write_seed
from funnelspark.sources.schemas import BIGINT, DATE, INT, TEXT, build_schema

FIRST_DAY = date(2020, 1, 1)
LAST_DAY = date(2030, 12, 31)

CALENDAR_SCHEMA = build_schema(
    date_key=BIGINT,
    date_value=DATE,
    year=INT,
    month=INT,
    day=INT,
    quarter=INT,
    day_of_week=TEXT,
)


def date_dimension(
    spark: SparkSession, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Return one row per day with its date key and calendar attributes."""
    return day_range(spark, first, last, "date_value").select(
        date_key("date_value").alias("date_key"),
        "date_value",
        F.year("date_value").alias("year"),
        F.month("date_value").alias("month"),
        F.dayofmonth("date_value").alias("day"),
        F.quarter("date_value").alias("quarter"),
        weekday_name("date_value").alias("day_of_week"),
    )


def load_calendar(spark: SparkSession, calendar_file: str | None = None) -> DataFrame:
    """Load the date dimension from a CSV seed, generating the default seed if no file is given."""
    if calendar_file is None:
        calendar_file = new_scratch_path(spark, "calendar")
        write_seed(date_dimension(spark), calendar_file)
    return read_seed(spark, calendar_file, CALENDAR_SCHEMA)
