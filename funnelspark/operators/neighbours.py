"""Skew-safe ordered operations on groups that may be too large for one task.

A window partitioned by a key sorts all of a hot key's rows in one task. To avoid this, groups are
counted first. Those larger than `ROWS_PER_SLICE` are numbered with a distributed sort and then
processed by row number. The threshold affects only how work is distributed, never the result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelspark.functions.columns import ColumnOrName
from funnelspark.operators.joins import lookup
from funnelspark.operators.numbering import add_row_number
from funnelspark.session import materialize

ROWS_PER_SLICE = 100_000


def split_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    rows_per_slice: int = ROWS_PER_SLICE,
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into small and large groups, adding a global row `_number` to the large ones."""
    hot_keys = materialize(
        df.groupBy(*keys).count().where(F.col("count") > rows_per_slice)
    )
    small, large = (
        lookup(df, hot_keys, keys, how, nulls_match=True) for how in ("anti", "semi")
    )
    return small, add_row_number(large, "_number", [*keys, *order_by])


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    columns: Sequence[str],
    output_col: str = "previous",
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Add a struct of `columns` from the previous row in each group, or null for the first row.

    `order_by` must have no ties within a group. If `keys` is empty, the whole table is one group.
    """

    def lag_by_join(numbered: DataFrame) -> DataFrame:
        next_number = (F.col("_number") + 1).alias("_number")
        lagged = numbered.select(
            next_number, *keys, F.struct(*columns).alias(output_col)
        )
        return lookup(numbered, lagged, ["_number", *keys], nulls_match=True).drop(
            "_number"
        )

    if not keys:
        return lag_by_join(add_row_number(df, "_number", order_by))
    small, large = split_by_group_size(materialize(df), keys, order_by, rows_per_slice)
    # Sort by a hash first to avoid most comparisons of full keys, which often share a prefix.
    window = Window.partitionBy(F.xxhash64(*keys), *keys).orderBy(*order_by)
    return small.withColumn(output_col, F.lag(F.struct(*columns)).over(window)).union(
        lag_by_join(large)
    )
