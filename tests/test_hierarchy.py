"""Hierarchy rollups match a BFS reference and avoid ancestor-descendant pairs on linear chains."""

import random

import pytest

from funnelspark.operators import hierarchy
from tests.support import to_multiset, make_df


def reference_hierarchy_rollup(links, amounts):
    nodes = {node for node, _ in links} - {None}
    for root in nodes:
        visited, frontier, depth = set(), {root}, -1
        while frontier:
            visited, depth = visited | frontier, depth + 1
            frontier = {
                node for node, parent in links if parent in frontier
            } & nodes - visited
        yield root, depth, len(visited), sum(amounts.get(node, 0) for node in visited)


def make_forest_with_cycles():
    randrange = random.Random(4).randrange
    base_links = [(n, (n + 1) % 8) for n in range(8)] * 2 + [
        (8, 9),
        (9, 8),
        (10, 10),
        (11, 999),
    ]
    return (
        base_links
        + [(n, randrange(n)) for n in range(12, 80)]
        + [(n, n - 1) for n in range(80, 95)]
    )


def make_random_graph():
    choice = random.Random(3).choice
    ids = [None, *range(60)]
    return [(choice(ids), choice(ids)) for _ in range(75)]


@pytest.mark.parametrize(
    "links", [make_forest_with_cycles(), make_random_graph()], ids=["cycles", "forks"]
)
def test_rollup_counts_each_node_once_by_shortest_path(spark, links):
    amounts = {n: n * n for n in range(0, 200, 2)}
    measures_df = make_df(spark, "id int, amount int", amounts.items())
    rollup_df = hierarchy.roll_up(
        make_df(spark, "id int, boss int", links), "id", "boss", measures_df
    )
    assert to_multiset(rollup_df) == to_multiset(
        reference_hierarchy_rollup(links, amounts)
    )


def test_deep_chain_materializes_one_row_per_node(spark, monkeypatch):
    materialized_dfs = []
    original_materialize = hierarchy.materialize

    def spy_materialize(df):
        materialized_dfs.append(original_materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(hierarchy, "materialize", spy_materialize)
    chain_df = spark.range(20_000).selectExpr("id", "id + 1 AS boss")
    rollup_df = hierarchy.roll_up(
        chain_df, "id", "boss", chain_df.selectExpr("id", "2 AS amount")
    )

    assert to_multiset(rollup_df) == to_multiset(
        (n, n, n + 1, 2 * n + 2) for n in range(20_000)
    )
    assert max(df.count() for df in materialized_dfs) == 20_000
