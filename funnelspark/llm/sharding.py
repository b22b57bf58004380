"""Sharding by consistent hashing with virtual nodes and bounded loads."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelspark.functions.columns import ColumnOrName, array_literal
from funnelspark.operators.numbering import add_row_number

RING_SIZE = 2**48
VIRTUAL_NODES = 512


def assign_shards(
    df: DataFrame,
    key: str,
    num_shards: int,
    virtual_nodes: int = VIRTUAL_NODES,
    slack: float = 0.0,
) -> DataFrame:
    """Assign each row a 0-based `shard` and a contiguous, 0-based `slot` within that shard.

    Keys and virtual nodes are hashed onto a ring. In ring order, each row is assigned to the next
    node clockwise whose shard has spare capacity. Total capacity is `1 + slack` times the row
    count, split evenly across shards. With no slack, shard sizes differ by at most one row. More
    slack reduces overflow, so fewer rows move when a shard is added.

    All rows between two adjacent nodes probe the same nodes, so assignment only needs their counts.
    The collected and broadcast tables have about `num_shards * virtual_nodes` rows at any scale.

    Null keys are hashed like any other. Rows with duplicate keys are adjacent on the ring, get
    separate slots and can overflow to other shards. Empty input gives an empty result. Existing
    `shard` and `slot` columns are replaced, and all others are preserved.
    """
    if num_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "shards and virtual_nodes must be positive, and slack not negative"
        )
    ring = ring_nodes(df.sparkSession, num_shards, virtual_nodes)
    hashed_df = df.select(
        F.struct("*").alias("row"), ring_position(key).alias("position")
    )
    numbered_df = add_row_number(hashed_df, "place", ["position", F.col("row")[key]])

    arc_starts = [0, *(position + 1 for position, _ in ring)]
    arcs = [(start, arc) for arc, start in enumerate(arc_starts)]
    arcs_df = _join_ranges(
        numbered_df.select("position"), "position", arcs, ["arc"], RING_SIZE
    )
    arc_sizes = dict(arcs_df.groupBy("arc").count().collect())

    num_rows = sum(arc_sizes.values())
    base_capacity, remainder = divmod(
        num_rows + math.ceil(num_rows * slack), num_shards
    )
    capacities = [base_capacity + (shard < remainder) for shard in range(num_shards)]
    ranges = _fill_clockwise([shard for _, shard in ring], arc_sizes, capacities)
    assigned_df = _join_ranges(
        numbered_df, "place", ranges, ["shard", "shift"], num_rows + 1
    )
    return assigned_df.select(
        *(F.col("row")[name].alias(name) for name in df.drop("shard", "slot").columns),
        F.col("shard").cast("int"),
        (F.col("place") + F.col("shift")).alias("slot"),
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write rows to a new Parquet directory, partitioned by `shard` and sorted by `slot`."""
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def ring_position(*cols: ColumnOrName) -> Column:
    """Hash the given columns to a position on the ring."""
    return F.pmod(F.xxhash64(*cols), F.lit(RING_SIZE))


def ring_nodes(
    spark: SparkSession, num_shards: int, virtual_nodes: int
) -> list[tuple[int, int]]:
    """Return (position, shard) per node in ring order. Positions are independent of shard count."""
    replicas = F.explode(F.sequence(F.lit(1), F.lit(virtual_nodes)))
    nodes = spark.range(num_shards, numPartitions=1).withColumn("replica", replicas)
    return sorted(
        map(tuple, nodes.select(ring_position("id", "replica"), "id").collect())
    )


def _fill_clockwise(
    node_shards: Sequence[int], arc_sizes: Mapping[int, int], capacities: Sequence[int]
) -> list[tuple[int, int, int]]:
    """Assign row ranges to shards as (first row number, shard, offset from row number to slot)."""
    loads = [0] * len(capacities)
    ranges = []
    row_number = 1
    for node, remaining in sorted(arc_sizes.items()):
        while remaining:
            shard = node_shards[node % len(node_shards)]
            if num_assigned := min(remaining, capacities[shard] - loads[shard]):
                ranges.append((row_number, shard, loads[shard] - row_number))
                loads[shard] += num_assigned
                row_number += num_assigned
                remaining -= num_assigned
            node += 1
    return ranges


def _join_ranges(
    df: DataFrame,
    column: str,
    ranges: Sequence[Sequence[int]],
    value_cols: Sequence[str],
    end: int,
) -> DataFrame:
    """Range-join on `column`, adding the matching range's values as `value_cols`.

    Each range is `(start, *values)` and extends to the next range or to `end`. The join key is a
    fixed-width bin. With about one bin per range, each row is compared with about two ranges.
    """
    bin_size = end // (len(ranges) + 1) + 1
    stops = [*(start for start, *_ in ranges), end][1:]
    range_rows = [
        [stop, *entry]
        for entry, stop in zip(ranges, stops, strict=True)
        if entry[0] < stop
    ]
    ranges_df = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(array_literal(range_rows, "array<bigint>")).alias("entry")
    )
    bins_df = ranges_df.select(
        *(
            F.col("entry")[i].alias(name)
            for i, name in enumerate(["stop", "start", *value_cols])
        )
    ).withColumn(
        "cell",
        F.explode(F.expr(f"sequence(start div {bin_size}, (stop - 1) div {bin_size})")),
    )
    join_condition = F.expr(
        f"{column} div {bin_size} = cell AND start <= {column} AND {column} < stop"
    )
    return df.join(F.broadcast(bins_df), join_condition).select(
        *df.columns, *value_cols
    )
