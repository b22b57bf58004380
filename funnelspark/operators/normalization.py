"""Normalize wide tables into entities and validate the decomposition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelspark.operators.changes import latest_per_key


def extract_entity(
    df: DataFrame, key: str, attributes: Mapping[str, str], order_by: Sequence[str]
) -> DataFrame:
    """Return one row per non-null key, taking all attributes from its latest record.

    `attributes` maps each entity column to its source column in `df`.
    """
    required_cols = dict.fromkeys([key, *attributes.values(), *order_by])
    latest = latest_per_key(
        df.select(*required_cols).dropna(subset=key), [key], order_by
    )
    return latest.select(
        key, *(F.col(source).alias(name) for name, source in attributes.items())
    )


def find_dependency_violations(
    df: DataFrame, dependencies: Sequence[tuple[str, str]]
) -> DataFrame:
    """Find non-null determinant values that map to more than one dependent value.

    Checks all functional dependencies in one scan. A null dependent counts as a distinct value.
    """
    pairs = (
        F.struct(
            F.lit(determinant).alias("determinant"),
            F.lit(dependent).alias("dependent"),
            F.col(determinant).cast("string").alias("determinant_value"),
            F.col(dependent).cast("string").alias("dependent_value"),
        )
        for determinant, dependent in dependencies
    )
    unpivoted = df.select(F.inline(F.array(*pairs))).dropna(subset="determinant_value")
    return (
        unpivoted.groupBy(*unpivoted.columns)
        .count()
        .groupBy("determinant", "dependent", "determinant_value")
        .agg(F.count("*").alias("value_count"), F.sum("count").alias("row_count"))
        .where(F.col("value_count") > 1)
    )


def count_rejoin_mismatches(
    rejoined: DataFrame, column_mapping: Mapping[str, str]
) -> DataFrame:
    """For each original column, count the rows that differ after rejoining the normalized tables."""
    mismatch_counts = (
        F.struct(
            F.lit(original).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(~F.col(original).eqNullSafe(F.col(rebuilt))).alias("lost_count"),
        )
        for original, rebuilt in column_mapping.items()
    )
    summary = rejoined.agg(F.array(*mismatch_counts).alias("losses")).select(
        F.inline("losses")
    )
    return summary.withColumn("lossless", F.col("lost_count") == 0)
