"""Consecutive row numbers and global ranks without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelspark.functions.columns import ColumnOrName, array_literal, as_column
from funnelspark.functions.keys import sequential_id
from funnelspark.operators.joins import lookup
from funnelspark.session import materialize

RANGE_BLOCK_SIZE = 10_000


def add_row_number(
    df: DataFrame, output_col: str, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add a 1-based row number, ordered by `order_by`, as the first column.

    Rows are range-partitioned, sorted and numbered within each partition; only partition statistics
    are collected, to compute the offsets. The sort is materialized because recomputing it could
    change the partition boundaries. Ties are broken by input partition, so even duplicate rows can
    be spread across partitions.
    """
    sorted_df = df.withColumn("_origin", F.spark_partition_id()).orderBy(
        *order_by, "_origin"
    )
    indexed = materialize(
        sorted_df.select(
            F.spark_partition_id().alias("_range"),
            F.monotonically_increasing_id().alias("_place"),
            *df.columns,
        )
    )
    offset = F.get(
        array_literal(_compute_partition_offsets(indexed), "bigint"), "_range"
    )
    return indexed.select((F.col("_place") + offset).alias(output_col), *df.columns)


def add_sequential_id(
    df: DataFrame, id_col: str, prefix: str, order_by: Sequence[str]
) -> DataFrame:
    """Add sequential IDs such as 'PAY001', 'PAY002', ordered by `order_by`, as the first column."""
    return add_row_number(df, id_col, order_by).withColumn(
        id_col, sequential_id(prefix, id_col)
    )


def add_dense_key(df: DataFrame, output_col: str, column: str) -> DataFrame:
    """Add a surrogate key equal to the 1-based dense rank of `column`.

    If nulls are present, they use up rank 1 but get a null key.
    """
    return lookup(
        df, add_row_number(df.select(column).distinct(), output_col, [column]), [column]
    )


def add_rank(df: DataFrame, output_col: str, column: str) -> DataFrame:
    """Add the rank by `column` descending, with nulls last and gaps after ties."""
    numbered = add_row_number(df, "_number", [F.desc(column)])
    ranks = numbered.groupBy(column).agg(F.min("_number").alias(output_col))
    return lookup(numbered.drop("_number"), ranks, [column], nulls_match=True)


def filter_top_ranked(
    df: DataFrame, output_col: str, column: str, limit: int
) -> DataFrame:
    """Keep the top `limit` rows by non-null `column`, including ties, and prepend their rank.

    These ranks depend only on the top `limit` values, so only those are sorted and broadcast.
    """
    top_n = df.select(column).dropna().orderBy(F.desc(column)).limit(limit)
    positions = top_n.agg(
        F.sort_array(F.collect_list(column), asc=False).alias("_values")
    ).select(F.posexplode("_values").alias("_place", column))
    ranks = positions.groupBy(column).agg(
        (F.min("_place") + 1).cast("bigint").alias(output_col)
    )
    return df.join(F.broadcast(ranks), column).select(output_col, *df.columns)


def explode_range(
    df: DataFrame,
    output_col: str,
    first: ColumnOrName,
    last: ColumnOrName,
    block_size: int = RANGE_BLOCK_SIZE,
) -> DataFrame:
    """Explode each row into one row per integer from `first` to `last` inclusive, if any.

    Long ranges are split into blocks and repartitioned so no single task has to expand them.
    """
    first = as_column(first)
    last = as_column(last)
    block_start = F.col(output_col)
    block_starts = F.explode(
        F.sequence(first, F.greatest(first, last), F.lit(block_size))
    )
    blocks = df.where(first <= last).withColumn(output_col, block_starts)
    values = F.explode(
        F.sequence(block_start, F.least(block_start + (block_size - 1), last))
    )
    return blocks.repartition(*blocks.columns).withColumn(output_col, values)


def _compute_partition_offsets(indexed: DataFrame) -> list[int]:
    """Return each partition's ID-to-row-number offset.

    A single partition's IDs start at 0, so it needs no count.
    """
    if len(indexed.inputFiles()) == 1:
        return [1]
    partition_stats = sorted(
        indexed.groupBy("_range").agg(F.min("_place"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    next_number = 1
    for partition_id, min_id, row_count in partition_stats:
        offsets[partition_id] = next_number - min_id
        next_number += row_count
    return offsets
