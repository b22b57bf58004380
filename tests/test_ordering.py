"""Tests that row numbering, ranking and lag results are independent of partitioning."""

import random
from collections import Counter
from itertools import groupby

import pytest

from funnelspark.operators import numbering
from funnelspark.operators.neighbours import split_by_group_size, with_previous_row
from funnelspark.operators.packed import pack_lists
from tests.support import to_multiset, make_df


def nulls_first(row):
    return [(value is not None, value) for value in row]


@pytest.fixture(autouse=True)
def many_partitions(set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture(scope="module")
def skewed_rows():
    """Return (key, place, value) rows, about half with key 'hot' and a quarter with a null key."""
    choice = random.Random(2).choice
    keys = ["hot"] * 8 + [None] * 4 + ["", "ｚ", "😀", "a"]
    return [
        (choice(keys), position, choice([None, 1, 2, 3]))
        for position in range(-200, 1000)
    ]


def test_row_numbers_are_gapless_and_in_code_point_order(spark, skewed_rows):
    rows = [(key, value) for key, _, value in skewed_rows]
    df = make_df(spark, "key string, value int", rows)

    numbered_df = numbering.add_row_number(df, "number", ["key", "value"])
    expected = enumerate(sorted(rows, key=nulls_first), 1)
    assert to_multiset(numbered_df) == to_multiset(
        (number, *row) for number, row in expected
    )


def test_null_takes_first_dense_rank_but_gets_no_key(spark):
    df = make_df(spark, "id string", [("b",), (None,), ("a",), ("b",)])
    keyed_df = numbering.add_dense_key(df, "key", "id")
    assert to_multiset(keyed_df) == to_multiset(
        [(None, None), ("a", 2), ("b", 3), ("b", 3)]
    )


def test_ties_share_rank_and_are_included_in_top_n(spark):
    df = make_df(spark, "value int", [(5,), (None,), (9,), (5,), (5,), (-1,), (None,)])

    ranks = [(9, 1), *[(5, 2)] * 3, (-1, 5), *[(None, 6)] * 2]
    assert to_multiset(numbering.add_rank(df, "rank", "value")) == to_multiset(ranks)
    assert to_multiset(
        numbering.filter_top_ranked(df, "rank", "value", 2)
    ) == to_multiset([(1, 9), *[(2, 5)] * 3])


def test_explode_range_emits_all_values_across_blocks(spark):
    ranges = [(1, 10), (4, 4), (5, 4), (0, 5)]
    df = make_df(spark, "low bigint, high bigint", [*ranges, (None, 3)])

    exploded_df = numbering.explode_range(df, "n", "low", "high", block_size=3)
    assert to_multiset(exploded_df) == to_multiset(
        (a, b, n) for a, b in ranges for n in range(a, b + 1)
    )


@pytest.mark.parametrize("keys", [["key"], []], ids=["per key", "whole table"])
@pytest.mark.parametrize("rows_per_slice", [1, 25, 100_000])
def test_previous_row_is_found_across_slices(spark, skewed_rows, keys, rows_per_slice):
    df = make_df(spark, "key string, place int, value int", reversed(skewed_rows))
    previous_by_group, expected = {}, []
    for key, position, value in skewed_rows:
        group = key if keys else None
        expected.append((key, position, value, previous_by_group.get(group)))
        previous_by_group[group] = (value,)

    result_df = with_previous_row(
        df, keys, ["place"], ["value"], rows_per_slice=rows_per_slice
    )
    assert to_multiset(result_df) == to_multiset(expected)


def test_only_skewed_groups_are_split_across_tasks(spark, skewed_rows):
    df = make_df(spark, "key string, place int, value int", skewed_rows)
    small_df, large_df = split_by_group_size(df, ["key"], ["place"], rows_per_slice=150)
    assert max(Counter(row.key for row in small_df.collect()).values()) <= 150
    assert {row.key for row in large_df.collect()} == {"hot", None}
    assert len(large_df.inputFiles()) == 8


@pytest.mark.parametrize("rows_per_slice", [25, 100_000])
def test_pack_lists_preserves_order_across_slices(spark, skewed_rows, rows_per_slice):
    rows = [(key, value, position % 50) for key, position, value in skewed_rows]
    expected = []
    for key, group in groupby(sorted(rows, key=nulls_first), lambda row: row[0]):
        _, *lists = zip(*group, strict=True)
        packed = (
            ",".join("NULL" if v is None else str(v) for v in values)
            for values in lists
        )
        expected.append((key, len(lists[0]), *packed))

    df = make_df(spark, "key string, a int, b int", rows)
    assert to_multiset(
        pack_lists(df, "key", ["a", "b"], rows_per_slice)
    ) == to_multiset(expected)
