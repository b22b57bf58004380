"""Equi-joins that handle skewed join keys."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from funnelspark.functions.columns import all_of
from funnelspark.session import materialize

# Memory limit per broadcast table, and the hash table's overhead on top of the string data.
MAX_BROADCAST_BYTES = 160 * 2**20
_BYTES_PER_ROW = 80
_BYTES_PER_VALUE = 12


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
    where: Column | None = None,
) -> DataFrame:
    """Join `rows` to `lookup_df` on `keys` and the optional `where` condition.

    `how` is 'left', 'inner', 'semi' or 'anti'. Spark broadcasts `lookup_df` if it is small, and
    otherwise shuffles both sides and splits skewed partitions across tasks. That skew handling
    applies only if both sides come directly from a shuffle, which is not the case for a table just
    aggregated by the join key. Re-deriving that side's join key forces the shuffle.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    derived_keys = {
        alias: F.when(F.col(key).isNotNull(), F.col(key))
        for key, alias in key_aliases.items()
    }
    conditions = [
        (
            F.col(key).eqNullSafe(F.col(alias))
            if nulls_match
            else F.col(key) == F.col(alias)
        )
        for key, alias in key_aliases.items()
    ]
    if where is not None:
        conditions.append(where)
    joined_df = rows.join(
        lookup_df.withColumns(derived_keys).drop(*keys), all_of(conditions), how
    )
    return joined_df.drop(*key_aliases.values())


def broadcast_small_tables(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Estimate lookup table sizes in one job and add a broadcast hint to those that fit.

    Spark estimates from file sizes and broadcasts conservatively, so it may shuffle a large table
    just to join a medium one. The estimate here assumes string and numeric columns. Tables over
    `MAX_BROADCAST_BYTES` are returned unchanged, as are all tables if the session sets its own
    broadcast threshold.
    """
    spark = next(iter(tables.values())).sparkSession
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold", None) is not None:
        return dict(tables)
    row_size_dfs = (
        df.select(F.lit(name), _estimate_row_bytes(df)) for name, df in tables.items()
    )
    sizes_df = (
        reduce(DataFrame.union, row_size_dfs)
        .toDF("name", "bytes")
        .groupBy("name")
        .sum()
    )
    oversized = {
        name for name, size in sizes_df.collect() if size > MAX_BROADCAST_BYTES
    }
    return {
        name: df if name in oversized else F.broadcast(df)
        for name, df in tables.items()
    }


def broadcast_if_fits(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored table of strings and numbers if its estimated size fits.

    Intended for joins whose other side contains full documents, where avoiding a shuffle is
    worthwhile regardless of the session's broadcast threshold.
    """
    size_bytes = df.agg(F.sum(_estimate_row_bytes(df))).first()[0] or 0
    return F.broadcast(df) if size_bytes <= MAX_BROADCAST_BYTES else df


def materialize_for_broadcast(rows: DataFrame) -> DataFrame | None:
    """Materialize rows of strings and numbers with a broadcast hint; return None if too large."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, F.sum(_estimate_row_bytes(rows)).alias("bytes"))
    )
    return (
        F.broadcast(materialized_df)
        if (observation.get["bytes"] or 0) <= MAX_BROADCAST_BYTES
        else None
    )


def _estimate_row_bytes(rows: DataFrame) -> Column:
    string_data = F.concat_ws(
        "", *(name for name, dtype in rows.dtypes if dtype == "string")
    )
    return F.octet_length(string_data) + (
        _BYTES_PER_ROW + _BYTES_PER_VALUE * len(rows.columns)
    )
