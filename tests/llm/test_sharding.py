"""Tests that shard assignment matches sequential insertion into a consistent hash ring."""

import bisect
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from funnelspark.llm.sharding import (
    assign_shards,
    ring_nodes,
    ring_position,
    write_shards,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import to_multiset, get_executed_plan


def reference_shard_assignments(keys, ring, num_shards, slack):
    base_capacity, remainder = divmod(
        len(keys) + math.ceil(len(keys) * slack), num_shards
    )
    loads, assignments = Counter(), []
    for position, key in sorted(keys):
        node_index = bisect.bisect_left(ring, (position, -1))
        while loads[shard := ring[node_index % len(ring)][1]] >= base_capacity + (
            shard < remainder
        ):
            node_index += 1
        assignments.append((key, shard, loads[shard]))
        loads[shard] += 1
    return assignments


def assert_shards_balanced_and_contiguous(rows, num_shards):
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert sum(map(len, slots_by_shard)) == len(rows)
    assert max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1


@pytest.mark.parametrize("slack", [0.0, 0.1])
def test_assignments_match_sequential_insertion(spark, set_conf, slack):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(1003)
    keys = [tuple(row) for row in df.select(ring_position("id"), "id").collect()]
    expected = reference_shard_assignments(keys, ring_nodes(spark, 7, 4), 7, slack)
    assert to_multiset(
        assign_shards(df, "id", 7, virtual_nodes=4, slack=slack)
    ) == to_multiset(expected)


def test_adding_shard_reassigns_few_rows(spark):
    before, after = (
        assign_shards(spark.range(20_000), "id", n).collect() for n in (24, 25)
    )
    assert_shards_balanced_and_contiguous(after, 25)
    unchanged = {(row.id, row.shard) for row in before} & {
        (row.id, row.shard) for row in after
    }
    assert len(unchanged) > 0.85 * 20_000


def test_shards_stay_balanced_with_null_and_hot_keys(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, "no id")] * 20,
        *[(7, "long " * 20_000)] * 30,
    ]
    sharded_rows = assign_shards(make_documents_df(spark, rows), "doc_id", 5).collect()
    assert_shards_balanced_and_contiguous(sharded_rows, 5)
    assert to_multiset(row[:2] for row in sharded_rows) == to_multiset(rows)


def test_extra_columns_pass_through_without_python_udfs(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [(1, "a")]), "row", "place", "_range", "Shard"
    )
    sharded_df = assign_shards(docs_df, "doc_id", 3)
    assert sharded_df.columns == [
        "doc_id",
        "text",
        "row",
        "place",
        "_range",
        "shard",
        "slot",
    ]
    assert to_multiset(sharded_df) == to_multiset(
        [(1, "a", "mine", "mine", "mine", 0, 0)]
    )
    assert "Python" not in get_executed_plan(sharded_df)


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(make_documents_df(spark, []), "doc_id", 3).collect() == []


def test_write_partitions_output_by_shard(spark, tmp_path):
    sharded_df = assign_shards(spark.range(50), "id", 4)
    write_shards(sharded_df, str(tmp_path / "shards"))
    partition_df = spark.read.parquet(str(tmp_path / "shards" / "shard=2"))
    assert to_multiset(partition_df) == to_multiset(
        sharded_df.where(F.col("shard") == 2).drop("shard")
    )
