"""Near-duplicate detection using SuperMinHash, LSH banding, exact verification and union-find.

1. Documents with identical shingle sets are deduplicated, with the minimum id as representative.
2. Representatives whose signatures match on an entire band share an LSH bucket.
3. Each is verified against one candidate: its most frequent bucket leader. This connects most of a
   near-duplicate group in linear time, regardless of the group's size.
4. Only buckets that still contain multiple components need further work. Their signatures are
   compared in tiles of bounded size, and potential matches are merged into candidate clusters.
5. Candidate clusters are tiled again, this time with their texts, and verified.

Each tile emits only spanning edges, so no step emits all pairs in a group, and bucket sizes are
never capped.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelspark.llm.arrays import lengths_to_offsets, row_sums, slice_by_size
from funnelspark.llm.batches import add_text_features, rebatch_by_bytes
from funnelspark.llm.components import connected_components
from funnelspark.llm.superminhash import ShingleSets, shingle_sets, compute_signatures
from funnelspark.operators.joins import broadcast_if_fits, lookup
from funnelspark.session import materialize

SKETCH_BATCH_BYTES = 2**20
BLOCK_BYTES = 2**18

_EDGE_SCHEMA = "id long, other long"
# Takes a row index and candidate row indices, and returns the candidates that match the row.
_CandidateFilter = Callable[[int, np.ndarray], np.ndarray]
# The initial union-find label of each row, and the filter used to find its matches.
_Comparison = tuple[np.ndarray, _CandidateFilter]


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH parameters for near-duplicate detection.

    With the defaults, the false negative rate is about 1 in 200,000 for pairs at the threshold and
    1 in 20 million at 80% similarity. A lower threshold needs more or narrower bands.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 32
    band_slots: int = 4

    @property
    def slots(self) -> int:
        return self.bands * self.band_slots

    @property
    def min_agreeing_slots(self) -> float:
        """The expected number of matching slots at the threshold, minus six standard deviations."""
        threshold = self.min_percent / 100
        return self.slots * threshold - 6 * math.sqrt(
            self.slots * threshold * (1 - threshold)
        )

    def holds(self, sets: ShingleSets, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return a mask of the candidates whose Jaccard similarity to `row` meets the threshold."""
        if not len(sets[row]):
            return np.zeros(len(candidates), bool)
        intersection, union = sets.overlap(row, candidates)
        return 100 * intersection >= self.min_percent * union


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the group's minimum id) and `kept` per row.

    Words are split on ASCII whitespace, with A-Z lower-cased. Two documents share an edge if the
    Jaccard similarity of their full shingle sets meets the threshold.

    Null or blank texts have no shingles and no edges. A text shorter than a shingle is one shingle;
    long texts are not truncated. Rows sharing an id are treated as one document, which matches if
    any of its texts does. A row with a null id has no edges, gets a null component, and is kept.
    Empty input produces empty output. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    sketches = materialize(_compute_sketches(docs, similarity))
    valid_sketches = sketches.where("n_shingles > 0 AND id IS NOT NULL")
    sketch_groups = valid_sketches.groupBy("digest", "signature")
    distinct_sketches = materialize(
        sketch_groups.agg(F.min("id").alias("id"), F.count("*").alias("n"))
    )
    representatives = distinct_sketches.where("n > 1").select(
        "digest", F.col("id").alias("other")
    )
    exact_edges = lookup(
        valid_sketches.select("id", "digest"), representatives, ["digest"], "inner"
    ).drop("digest")

    fuzzy_edges = _find_duplicate_edges(
        docs, distinct_sketches.select("id", "signature"), similarity, block_bytes
    )
    groups = lookup(
        sketches, connected_components(fuzzy_edges.union(exact_edges)), ["id"]
    )
    component = F.coalesce("component", "id")
    return groups.select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one document per group from `find_near_duplicate_groups`, preserving all columns.

    If several rows share the retained id, the maximum by struct ordering is kept. Rows with a null
    id are always kept.
    """
    duplicate_ids = materialize(
        find_near_duplicate_groups(docs, similarity)
        .groupBy("doc_id", "kept")
        .count()
        .where("doc_id IS NOT NULL AND (NOT kept OR count > 1)")
    )
    keyed_docs = docs.select("doc_id", F.struct("*").alias("row"))
    deduplicated = lookup(
        keyed_docs,
        broadcast_if_fits(duplicate_ids.select("doc_id")),
        ["doc_id"],
        "anti",
    )
    multi_row_ids = duplicate_ids.where("kept").select("doc_id")
    if not multi_row_ids.isEmpty():
        versions = lookup(
            keyed_docs, broadcast_if_fits(multi_row_ids), ["doc_id"], "semi"
        )
        deduplicated = deduplicated.union(versions.groupBy("doc_id").agg(F.max("row")))
    return deduplicated.select("row.*")


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batch(texts: pa.Array) -> list:
        sets = shingle_sets(texts, similarity.shingle_words)
        digests = [xxhash.xxh3_128_digest(sets[row]) for row in range(len(texts))]
        signatures = [
            row.tobytes() for row in compute_signatures(sets, similarity.slots)
        ]
        return [np.diff(sets.offsets), digests, signatures]

    fields = "n_shingles long, digest binary, signature binary"
    return add_text_features(
        docs, fields, sketch_batch, keep_text=False, batch_bytes=SKETCH_BATCH_BYTES
    )


def _find_duplicate_edges(
    docs: DataFrame,
    signatures: DataFrame,
    similarity: SimilarityConfig,
    block_bytes: int,
) -> DataFrame:
    """Return edges that yield the same components as verifying every pair in every bucket."""
    members = materialize(_find_candidate_buckets(signatures, similarity))
    candidate_ids = broadcast_if_fits(materialize(members.select("id").distinct()))
    texts = materialize(lookup(docs, candidate_ids, ["id"], "semi").distinct())
    signatures = signatures.join(candidate_ids, "id", "semi")

    pairs = lookup(_most_frequent_leaders(members), texts, ["id"], "inner")
    pairs = lookup(pairs, texts.toDF("other", "other_text"), ["other"], "inner")
    components = connected_components(
        pairs.mapInArrow(partial(_verify_pairs, similarity), _EDGE_SCHEMA)
    )

    buckets = members.select("id", F.col("bucket").alias("group"))
    tiles = _build_tiles(buckets, components, signatures, block_bytes)
    candidate_edges = _search_tiles(
        tiles, partial(_prepare_signature_comparison, similarity)
    )
    tiles = _build_tiles(
        connected_components(candidate_edges).toDF("id", "group"),
        components,
        texts,
        block_bytes,
    )
    return components.union(
        _search_tiles(tiles, partial(_prepare_exact_comparison, similarity))
    )


def _find_candidate_buckets(
    signatures: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return `id`, `bucket` and `leader` (minimum id) for LSH buckets with multiple documents."""
    band_bytes = 2 * similarity.band_slots
    bands = signatures.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(similarity.bands - 1)))
    )
    bucket = F.xxhash64(
        "band", F.substring("signature", F.col("band") * band_bytes + 1, band_bytes)
    )
    members = bands.select("id", bucket.alias("bucket"))
    id_ranges = members.groupBy("bucket").agg(
        F.min("id").alias("leader"), F.max("id").alias("last")
    )
    candidate_buckets = materialize(id_ranges.where("leader < last").drop("last"))
    return lookup(members, broadcast_if_fits(candidate_buckets), ["bucket"], "inner")


def _most_frequent_leaders(members: DataFrame) -> DataFrame:
    """Pair each `id` with its most frequent leader (`other`), if they share multiple buckets."""
    leader_counts = (
        members.where("id != leader").groupBy("id", "leader").count().where("count > 1")
    )
    top_leader = F.min(F.struct(-F.col("count"), "leader"))["leader"]
    return leader_counts.groupBy("id").agg(top_leader.alias("other"))


def _verify_pairs(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, SKETCH_BATCH_BYTES):
        n_pairs = len(batch)
        texts = pa.concat_arrays([batch["text"], batch["other_text"]])
        sets = shingle_sets(texts, similarity.shingle_words)
        is_match = [
            similarity.holds(sets, i, np.array([n_pairs + i])).item()
            for i in range(n_pairs)
        ]
        yield batch.select(["id", "other"]).filter(is_match)


def _build_tiles(
    members: DataFrame, components: DataFrame, payloads: DataFrame, block_bytes: int
) -> DataFrame:
    """Build tiles of `members` covering every pair in a `group` that is not already connected.

    `payloads` maps each `id` to its signature or text. Each group is hash-partitioned into blocks
    of about `block_bytes`, and a tile is a pair of blocks. Members outside the group's largest
    component go to the first few blocks, and only tiles containing one of those blocks are built.
    """
    payload_col = payloads.columns[1]
    sizes = payloads.select("id", (F.octet_length(payload_col) + 64).alias("bytes"))
    members = lookup(members, components, ["id"]).withColumn(
        "component", F.coalesce("component", "id")
    )
    members = materialize(members.join(sizes, "id"))
    component_sizes = members.groupBy("group", "component").agg(
        F.sum("bytes").alias("bytes")
    )
    layouts = (
        component_sizes.groupBy("group")
        .agg(
            F.max(F.struct("bytes", "component"))["component"].alias("largest"),
            F.ceil(F.sum("bytes") / block_bytes).alias("blocks"),
            F.ceil((F.sum("bytes") - F.max("bytes")) / block_bytes).alias("first_few"),
        )
        .where("first_few > 0")
    )
    enriched_members = lookup(members, layouts, ["group"], "inner").join(payloads, "id")
    block = F.expr("pmod(xxhash64(id), if(component = largest, blocks, first_few))")
    paired_blocks = F.expr("sequence(0L, if(block < first_few, blocks, first_few) - 1)")
    return (
        enriched_members.withColumn("block", block)
        .withColumn("partner", F.explode(paired_blocks))
        .groupBy("group", F.least("block", "partner"), F.greatest("block", "partner"))
        .agg(
            F.collect_list(F.struct("id", "component", "bytes", payload_col)).alias(
                "members"
            )
        )
        .select("members")
    )


def _search_tiles(
    tiles: DataFrame, prepare: Callable[[pa.StructArray], _Comparison]
) -> DataFrame:
    """Return the spanning edges of each tile, using the comparison built by `prepare`."""

    def find_edges(tiles: pa.ListArray) -> pa.RecordBatch:
        members = tiles.flatten()
        offsets = lengths_to_offsets(tiles.value_lengths().to_numpy())
        labels, candidate_filter = prepare(members)
        edges = [
            edge
            for start, stop in pairwise(offsets.tolist())
            for edge in _spanning_edges(labels[start:stop], start, candidate_filter)
        ]
        ids = members.field("id").to_numpy()[np.array(edges, int).reshape(-1, 2).T]
        return pa.record_batch(list(ids), ["id", "other"])

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (tiles,) in (batch.columns for batch in batches):
            sizes = tiles.flatten().field("bytes").fill_null(0).to_numpy()
            tile_bytes = row_sums(
                sizes, lengths_to_offsets(tiles.value_lengths().to_numpy())
            )
            for tile_slice in slice_by_size(tile_bytes, SKETCH_BATCH_BYTES):
                yield find_edges(tiles[tile_slice])

    return tiles.mapInArrow(search_partition, _EDGE_SCHEMA)


def _prepare_signature_comparison(
    similarity: SimilarityConfig, members: pa.StructArray
) -> _Comparison:
    """Give each row its own initial label, since any member of a component may be the true match."""
    signatures = np.frombuffer(b"".join(members.field("signature").to_pylist()), "<u2")
    return np.arange(len(members)), _build_candidate_filter(
        similarity, members, signatures
    )


def _prepare_exact_comparison(
    similarity: SimilarityConfig, members: pa.StructArray
) -> _Comparison:
    sets = shingle_sets(members.field("text"), similarity.shingle_words)
    prefilter = _build_candidate_filter(
        similarity, members, compute_signatures(sets, similarity.slots)
    )

    def verify_candidates(row: int, candidates: np.ndarray) -> np.ndarray:
        candidates = prefilter(row, candidates)
        return (
            candidates[similarity.holds(sets, row, candidates)]
            if len(candidates)
            else candidates
        )

    return members.field("component").to_numpy().copy(), verify_candidates


def _build_candidate_filter(
    similarity: SimilarityConfig, members: pa.StructArray, signatures: np.ndarray
) -> _CandidateFilter:
    """Build a filter that keeps rows in other components with enough matching signature slots."""
    components, signatures = members.field("component").to_numpy(), signatures.reshape(
        len(members), -1
    )
    min_slots = similarity.min_agreeing_slots

    def filter_candidates(row: int, candidates: np.ndarray) -> np.ndarray:
        candidates = candidates[components[candidates] != components[row]]
        return candidates[
            (signatures[candidates] == signatures[row]).sum(axis=1) >= min_slots
        ]

    return filter_candidates


def _spanning_edges(
    labels: np.ndarray, start: int, candidate_filter: _CandidateFilter
) -> Iterator[tuple]:
    """Yield spanning edges by union-find over rows from `start`, skipping already connected pairs."""
    for i in range(len(labels) - 1):
        candidates = np.flatnonzero(labels[i + 1 :] != labels[i]) + (start + i + 1)
        if len(candidates) and len(matches := candidate_filter(start + i, candidates)):
            matched_labels, first_idx = np.unique(
                labels[matches - start], return_index=True
            )
            labels[np.isin(labels, matched_labels)] = labels[i]
            yield from ((start + i, other) for other in matches[first_idx].tolist())
