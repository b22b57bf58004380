"""Filters driven by run parameters. A filter is skipped when its parameter is None."""

import operator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPARISONS = {
    "=": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}


def apply_optional_filter(
    df: DataFrame, column: str, value: object, comparison: str = "="
) -> DataFrame:
    """Filter rows by comparing `column` to `value`. Nulls in `column` never match."""
    if comparison not in COMPARISONS:
        raise ValueError(
            f"comparison must be one of {' '.join(COMPARISONS)}, not {comparison!r}"
        )
    if value is None:
        return df
    return df.where(COMPARISONS[comparison](F.col(column), F.lit(value)))


def exclude_prefix(df: DataFrame, column: str, prefix: str | None) -> DataFrame:
    """Drop rows where `column` starts with `prefix` or is null."""
    return df if prefix is None else df.where(~F.col(column).startswith(prefix))
