"""Connected components using union-find within partitions and graph contraction across them."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelspark.operators.joins import lookup
from funnelspark.session import materialize

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges_df: DataFrame, links_per_task: int = EDGES_PER_TASK, seed: int = 0
) -> DataFrame:
    """Label each vertex `id` with the minimum ID of its `component`. Edges are non-null long pairs.

    Each task runs union-find on a bounded partition of the edges. To connect trees across
    partitions, every vertex merges into its neighbour with the smallest hash, and the contracted
    graph is solved recursively. The expected number of rounds is logarithmic even for one long
    chain, and each round is materialized to shared storage.
    """
    edges_df = materialize(edges_df.toDF("id", "component"))
    num_tasks = max(1, math.ceil(edges_df.count() / links_per_task))
    trees_df = materialize(
        edges_df.repartition(num_tasks).mapInArrow(
            _union_find, "id long, component long"
        )
    )
    if num_tasks == 1:
        return trees_df

    neighbours_df = trees_df.union(trees_df.select("component", "id"))
    anchor = F.min_by("component", F.xxhash64("component", F.lit(seed))).alias("anchor")
    with_self_loops_df = neighbours_df.union(trees_df.select("id", "id"))
    anchors_df = materialize(with_self_loops_df.groupBy("id").agg(anchor))
    endpoints_df = lookup(
        lookup(trees_df, anchors_df, ["id"]),
        anchors_df.toDF("component", "other"),
        ["component"],
    )
    contracted_df = (
        endpoints_df.select("anchor", "other").where("anchor != other").distinct()
    )
    merged_df = connected_components(contracted_df, links_per_task, seed + 1).toDF(
        "anchor", "label"
    )

    labels_df = lookup(anchors_df, merged_df, ["anchor"]).withColumn(
        "label", F.coalesce("label", "anchor")
    )
    min_ids_df = labels_df.groupBy("label").agg(F.min("id").alias("component"))
    return materialize(
        lookup(labels_df, min_ids_df, ["label"]).select("id", "component")
    )


def _union_find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not endpoints:
        return
    ids, nodes = np.unique(np.hstack(endpoints), return_inverse=True)
    parent = np.arange(len(ids))
    roots = nodes.reshape(2, -1)
    while (roots := roots[:, roots[0] != roots[1]]).size:
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots = parent[roots]
    yield pa.record_batch([ids, ids[parent]], ["id", "component"])
