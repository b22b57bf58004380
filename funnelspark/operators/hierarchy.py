"""Roll up measures over hierarchies of any depth, including multiple parents and cycles.

Tree nodes are aggregated by pointer jumping, which keeps one row per node. The transitive closure
is built only for non-tree nodes: nodes on a cycle, and multi-parent nodes together with all their
ancestors. Each iteration doubles the depth covered and is checkpointed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelspark.functions.measures import coalesce_zero
from funnelspark.operators.joins import lookup
from funnelspark.session import materialize


def roll_up(
    edges_df: DataFrame, node: str, parent: str, measures_df: DataFrame
) -> DataFrame:
    """Sum the measures of each node in `edges_df` and its descendants, counting each one once.

    `measures_df` must have at most one row per `node`. The result also includes `members`, the
    number of nodes summed, and `depth`, the maximum shortest-path distance to any of them. Parents
    that don't appear in the `node` column are ignored.
    """
    edges_df = (
        edges_df.select(node, parent).toDF("node", "parent").dropna(subset="node")
    )
    known_df = edges_df.select(
        F.col("node").alias("parent"), F.lit(True).alias("listed")
    ).distinct()
    valid_parent = F.when(
        F.col("listed") & (F.col("parent") != F.col("node")), F.col("parent")
    )
    nodes_df = materialize(
        lookup(edges_df, known_df, ["parent"])
        .groupBy("node")
        .agg(F.collect_set(valid_parent).alias("parents"))
    )
    sum_cols = ["members", *measures_df.drop(node).columns]
    base_df = lookup(nodes_df, measures_df.withColumnRenamed(node, "node"), ["node"])
    base_df = lookup(base_df, _find_non_tree_nodes(nodes_df), ["node"]).withColumn(
        "members", F.lit(1)
    )

    # Tree nodes roll up through their parent; non-tree nodes through the transitive closure.
    tree_parent = F.when(F.col("tangled").isNull(), F.get("parents", 0))
    base_df = materialize(base_df.withColumn("target", tree_parent))
    subtrees_df = _aggregate_subtrees(
        base_df.select(
            "node", "target", *(coalesce_zero(c).alias(c) for c in sum_cols)
        ),
        sum_cols,
    )
    closure_df = _find_ancestors(
        base_df.where("tangled").select("node", F.explode("parents").alias("ancestor"))
    )
    propagated_df = lookup(closure_df, subtrees_df, ["node"]).select(
        "ancestor", (F.col("depth") + F.col("distance")).alias("depth"), *sum_cols
    )
    return (
        subtrees_df.select(F.col("node").alias(node), "depth", *sum_cols)
        .union(propagated_df)
        .groupBy(node)
        .agg(*_rollup_aggregates(sum_cols))
    )


def _find_non_tree_nodes(nodes_df: DataFrame) -> DataFrame:
    """Return multi-parent nodes, their ancestors, and nodes on a cycle."""
    multi_parent_df = nodes_df.where(F.size("parents") > 1)
    seeds_df = multi_parent_df.select(
        F.explode(F.array_append("parents", F.col("node"))).alias("node")
    )
    flagged_df = lookup(
        nodes_df, seeds_df.distinct().withColumn("forks", F.lit(1.0)), ["node"]
    )
    single_parent = F.when(F.size("parents") == 1, F.get("parents", 0)).alias("target")
    subtrees_df = _aggregate_subtrees(
        flagged_df.select("node", single_parent, "forks"), ["forks"]
    )
    cycle_nodes_df = subtrees_df.select("target").dropna()
    non_tree_df = (
        subtrees_df.where(F.col("forks") > 0).select("node").union(cycle_nodes_df)
    )
    return non_tree_df.distinct().withColumn("tangled", F.lit(True))


def _aggregate_subtrees(nodes_df: DataFrame, sum_cols: Sequence[str]) -> DataFrame:
    """Sum `sum_cols` and compute `depth` per subtree, given one parent (`target`) per node.

    At the start of each iteration, a node's sums cover the descendants fewer than `hops` edges
    away, and its target is the ancestor `hops` edges up. The set of targets shrinks until only
    nodes on cycles remain. The sums of those nodes are not meaningful.
    """
    nodes_df = materialize(nodes_df.withColumn("depth", F.lit(0)))
    hops = 1
    prev_count = None
    while (
        target_count := nodes_df.select("target").dropna().distinct().count()
    ) not in (0, prev_count):
        pointers_df = nodes_df.select(
            F.col("node").alias("target"), F.col("target").alias("next")
        )
        current_df = lookup(nodes_df, pointers_df, ["target"]).select(
            "node", "next", "depth", *sum_cols
        )
        propagated_df = nodes_df.dropna(subset="target").select(
            "target", F.lit(None), F.col("depth") + hops, *sum_cols
        )
        by_node = current_df.union(propagated_df).groupBy("node")
        nodes_df = materialize(
            by_node.agg(F.max("next").alias("target"), *_rollup_aggregates(sum_cols))
        )
        hops, prev_count = hops * 2, target_count
    return nodes_df


def _find_ancestors(edges_df: DataFrame) -> DataFrame:
    """Return all (`node`, `ancestor`) pairs with their shortest `distance`, except self-pairs."""
    closure_df = materialize(edges_df.withColumn("distance", F.lit(1)))
    hops = 1
    while not (frontier_df := closure_df.where(F.col("distance") == hops)).isEmpty():
        prefixes_df = frontier_df.select("node", F.col("ancestor").alias("via"))
        extended_df = lookup(
            prefixes_df, closure_df.withColumnRenamed("node", "via"), ["via"], "inner"
        )
        new_paths_df = extended_df.select("node", "ancestor", F.col("distance") + hops)
        by_pair = (
            closure_df.union(new_paths_df)
            .where("node != ancestor")
            .groupBy("node", "ancestor")
        )
        closure_df = materialize(by_pair.agg(F.min("distance").alias("distance")))
        hops = hops * 2
    return closure_df


def _rollup_aggregates(sum_cols: Sequence[str]) -> list[Column]:
    return [
        F.max("depth").alias("depth"),
        *(F.sum(name).alias(name) for name in sum_cols),
    ]
