"""Exact BM25 top-k search for seed documents over the unused documents in all shards."""

import math
import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelspark.llm.arrays import (
    count_pairs,
    lengths_to_offsets,
    offsets_to_row_ids,
    find_sorted_indices,
    concat_ranges,
    run_start_mask,
)
from funnelspark.llm.batches import release_memory
from funnelspark.llm.bm25 import K1, B, most_frequent_terms
from funnelspark.llm.query_weights import Cursors
from funnelspark.llm.seed_weights import SeedWeights
from funnelspark.llm.words import Words
from funnelspark.session import default_settings

SEEDS_PER_BLOCK = 1024
DOCUMENTS_PER_BLOCK = 256
SEEDS_PER_MERGE = 256
# Groups of at least this many documents with the same most frequent term get dedicated blocks.
MIN_GROUP_SIZE = 48
# A match is packed into one integer: the score in the high bits and `_MAX_DOC_ID` minus the
# document index in the low bits. Matches sort by score, with earlier documents higher on ties.
_MAX_DOC_ID = 2**32 - 1
_NO_MATCH = 0


def narrowed(numbers: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest dtype that holds them."""
    return numbers.astype(np.min_scalar_type(numbers.max(initial=0)))


def term_keys(words: Words) -> np.ndarray:
    """Return a hash key per term that is consistent across shards without a vocabulary lookup."""
    return words.hashes().view("i8")


@dataclass(frozen=True)
class ShardIndex:
    """A shard's postings in a compact storage format, with similar documents stored contiguously.

    Document `docs[i]` has `favourites[i]` as its most frequent term, and its postings are the next
    `sizes[i]` entries of `places` and `counts`. Term ids index into the sorted keys in `terms`.
    """

    terms: np.ndarray
    docs: np.ndarray
    favourites: np.ndarray
    sizes: np.ndarray
    places: np.ndarray
    counts: np.ndarray
    damping: np.ndarray

    @classmethod
    def of(cls, words: Words, avg_doc_length: float) -> Self:
        """Build an index from tokenized texts and the corpus-wide average document length."""
        keys, term_ids = np.unique(term_keys(words), return_inverse=True)
        docs, term_ids, term_freqs = count_pairs(
            offsets_to_row_ids(words.offsets), term_ids[words.ids]
        )
        lengths = words.lengths()
        sizes = np.bincount(docs, minlength=len(lengths))
        top_terms = most_frequent_terms(docs, term_ids, term_freqs, len(lengths))
        order = _order_by_top_term(top_terms, lengths)
        posting_order = concat_ranges(lengths_to_offsets(sizes)[order], sizes[order])
        doc_fields = map(narrowed, (order, top_terms[order], sizes[order]))
        length_norms = K1 * (1 - B + B * lengths[order] / avg_doc_length)
        postings = (
            narrowed(term_ids)[posting_order],
            narrowed(term_freqs)[posting_order],
        )
        return cls(keys, *doc_fields, *postings, length_norms.astype("f4"))

    def only(self, doc_mask: np.ndarray) -> Self:
        """Return the index filtered by a boolean mask over the shard's documents."""
        row_mask = doc_mask[self.docs]
        posting_mask = row_mask.repeat(self.sizes)
        doc_fields = (
            self.docs[row_mask],
            self.favourites[row_mask],
            self.sizes[row_mask],
        )
        postings = self.places[posting_mask], self.counts[posting_mask]
        return ShardIndex(self.terms, *doc_fields, *postings, self.damping[row_mask])

    def blocks(self) -> Iterator["DocumentBlock"]:
        """Yield blocks of about `DOCUMENTS_PER_BLOCK`, keeping potential duplicates together."""
        group_starts = np.flatnonzero(
            run_start_mask(self.favourites) | run_start_mask(self.damping)
        )
        split_points = _block_starts(self.favourites, DOCUMENTS_PER_BLOCK)
        starts = np.unique(
            group_starts[np.searchsorted(group_starts, split_points, "right") - 1]
        )
        offsets = lengths_to_offsets(self.sizes)
        for start, stop in pairwise([*starts, len(self.docs)]):
            posting_slice = slice(offsets[start], offsets[stop])
            rows = offsets_to_row_ids(offsets[start : stop + 1])
            term_freqs = self.counts[posting_slice].astype("f4")
            impacts = (
                term_freqs * (K1 + 1) / (term_freqs + self.damping[start:stop][rows])
            )
            yield DocumentBlock(
                self.docs[start:stop],
                rows,
                self.places[posting_slice].astype(int),
                impacts,
            )


@dataclass(frozen=True)
class DocumentBlock:
    """A block of a shard's `docs`, with the row index, term id and BM25 impact of each posting."""

    docs: np.ndarray
    rows: np.ndarray
    places: np.ndarray
    impacts: np.ndarray

    def scores(
        self, weights: SeedWeights, query_term_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of documents with their document-by-seed score matrices.

        `query_term_ids` maps the shard's term ids to those of the seed queries.
        """
        terms = query_term_ids.take(self.places)
        for rows, scores in weights.times(
            terms, self.impacts, self.rows, len(self.docs)
        ):
            yield self.docs[rows], scores


class TopKMatches:
    """Accumulates the top k matches per seed. Scores below a seed's k-th best are never sorted."""

    def __init__(self, seeds: int, k: int):
        self._k = k
        self._room = max(k, DOCUMENTS_PER_BLOCK)
        self._matches = np.full((seeds, k + self._room), _NO_MATCH)
        self._filled = np.zeros(seeds, int)
        self._floors = np.zeros(seeds, "f4")

    def offer(self, docs: np.ndarray, scores: np.ndarray) -> None:
        """Add candidates, given their document indices and a document-by-seed score matrix."""
        for start in range(0, len(docs), self._room):
            batch_scores = scores[start : start + self._room]
            flat_indices = np.flatnonzero(batch_scores >= self._floors)
            rows = flat_indices // len(self._floors)
            seeds = flat_indices - rows * len(self._floors)
            matches = np.left_shift(
                batch_scores.view("i4").take(flat_indices), 32, dtype="i8"
            )
            matches |= _MAX_DOC_ID - docs.take(start + rows)
            counts = np.bincount(seeds, minlength=len(self._floors))
            capacity = self._k + self._room
            self._prune(np.flatnonzero(self._filled + counts > capacity))
            slots = concat_ranges(
                np.arange(len(counts)) * capacity + self._filled, counts
            )
            self._matches.ravel()[slots] = matches[
                np.argsort(narrowed(seeds), kind="stable")
            ]
            self._filled += counts

    def highest(self) -> np.ndarray:
        """Return one row per seed with its top k matches, unsorted and padded with `_NO_MATCH`."""
        self._prune(np.flatnonzero(self._filled > self._k))
        return self._matches[:, : self._k].copy()

    def _prune(self, seeds: np.ndarray) -> None:
        for start in range(0, len(seeds), SEEDS_PER_MERGE):
            seed_batch = seeds[start : start + SEEDS_PER_MERGE]
            top_k = _highest([self._matches[seed_batch]], self._k)
            (
                self._matches[seed_batch, : self._k],
                self._matches[seed_batch, self._k :],
            ) = (top_k, _NO_MATCH)
            self._filled[seed_batch] = self._k
            self._floors[seed_batch] = (top_k.min(axis=1) >> 32).astype("i4").view("f4")


def find_unused_neighbours(
    shards: DataFrame,
    vocabulary: DataFrame,
    doc_ranges: dict[int, slice],
    seeds: np.ndarray,
    unused_mask: np.ndarray,
    k: int,
) -> np.ndarray:
    """Return one row per seed with its top k unused documents, in descending score order.

    `seeds` must be sorted in ascending order. `shards` holds the pickled `index` fields of each
    `shard`, and `doc_ranges` maps each shard to its document indices. `vocabulary` holds the
    `weight` of each `term`. A seed may match itself. Ties, including zero scores, are broken by
    the lower document index.
    """
    if len(unused_mask) > _MAX_DOC_ID:
        raise ValueError(f"at most {_MAX_DOC_ID} documents can be searched")
    sc, k = shards.sparkSession.sparkContext, min(k, int(unused_mask.sum()))
    order, cursors, bounds = _build_seed_blocks(shards, vocabulary, doc_ranges, seeds)
    search_broadcast = sc.broadcast((unused_mask, cursors, bounds))
    release_memory()

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        top_k = _search(_load_indexes(batches, doc_ranges), *search_broadcast.value, k)
        for start in range(0, len(top_k), SEEDS_PER_MERGE):
            matches = pickle.dumps(top_k[start : start + SEEDS_PER_MERGE])
            yield pa.record_batch({"first": [start], "matches": [matches]})

    def merge_matches(group: pa.Table) -> pa.Table:
        top_k = _highest(
            [pickle.loads(pickled.as_buffer()) for pickled in group["matches"]], k
        )
        docs = narrowed(_MAX_DOC_ID - (np.sort(top_k)[:, ::-1] & _MAX_DOC_ID))
        return pa.table({"first": group["first"][:1], "docs": [pickle.dumps(docs)]})

    settings = {
        # Tasks that read many shards merge most matches before the shuffle. These settings create
        # one task per core, with roughly equal input sizes.
        "spark.sql.files.maxPartitionNum": str(sc.defaultParallelism),
        "spark.sql.files.openCostInBytes": "0",
        # A corpus requires many searches, so shuffle files would otherwise accumulate.
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    }
    shard_ids = [
        shard_id
        for shard_id, doc_range in doc_ranges.items()
        if unused_mask[doc_range].any()
    ]
    with default_settings(shards.sparkSession, settings):
        partial_matches = _select_shards(shards, shard_ids).mapInArrow(
            search_partition, "first long, matches binary"
        )
        merged = (
            partial_matches.groupBy("first")
            .applyInArrow(merge_matches, "first long, docs binary")
            .collect()
        )
    search_broadcast.destroy()
    return np.concatenate([pickle.loads(docs) for _, docs in sorted(merged)])[
        np.argsort(order)
    ]


def _search(
    indexes: Iterable[tuple[slice, ShardIndex]],
    unused_mask: np.ndarray,
    cursors: Cursors,
    bounds: np.ndarray,
    k: int,
) -> np.ndarray:
    """Return each seed's top k matches among the unused documents in the given shards."""
    weights = SeedWeights(cursors, bounds)
    top_k = TopKMatches(bounds[-1], k)
    for doc_range, index in indexes:
        query_term_ids = find_sorted_indices(cursors.terms, index.terms).astype("i4")
        for block in index.only(unused_mask[doc_range]).blocks():
            for docs, scores in block.scores(weights, query_term_ids):
                top_k.offer(doc_range.start + docs.astype(int), scores)
    return top_k.highest()


def _build_seed_blocks(
    shards: DataFrame,
    vocabulary: DataFrame,
    doc_ranges: dict[int, slice],
    seeds: np.ndarray,
) -> tuple[np.ndarray, Cursors, np.ndarray]:
    """Return the seed order, queries built from the seeds' full texts, and block boundaries.

    Grouping similar seeds into a block makes it cheap to score against dissimilar documents.
    """

    def extract_seed_postings(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for doc_range, index in _load_indexes(batches, doc_ranges):
            seed_index = index.only(
                np.isin(np.arange(doc_range.start, doc_range.stop), seeds)
            )
            term_mask = (
                np.bincount(seed_index.places, minlength=len(seed_index.terms) + 1) > 0
            )
            term_id_map = narrowed(lengths_to_offsets(term_mask))
            fields = vars(seed_index) | {
                "terms": seed_index.terms[term_mask[:-1]],
                "docs": doc_range.start + seed_index.docs.astype(int),
                "favourites": np.append(seed_index.terms, 0)[seed_index.favourites],
                "places": term_id_map[seed_index.places],
            }
            yield pa.record_batch(
                {"first": [doc_range.start], "seeds": [pickle.dumps(fields)]}
            )

    shard_positions = np.searchsorted(
        [doc_range.stop for doc_range in doc_ranges.values()], seeds, "right"
    )
    shard_ids = np.array(list(doc_ranges))[np.unique(shard_positions)].tolist()
    rows = (
        _select_shards(shards, shard_ids)
        .mapInArrow(extract_seed_postings, "first long, seeds binary")
        .collect()
    )
    parts = [pickle.loads(pickled) for _, pickled in sorted(rows)]
    docs, top_terms, sizes, term_freqs = (
        np.concatenate([part[name] for part in parts])
        for name in ("docs", "favourites", "sizes", "counts")
    )
    terms = np.sort(np.concatenate([part["terms"] for part in parts]))
    terms = terms[run_start_mask(terms)]
    term_ids = np.concatenate(
        [np.searchsorted(terms, part["terms"])[part["places"]] for part in parts]
    )
    weights = _weights(vocabulary, terms)[term_ids] * term_freqs.astype("f4")

    order = _order_by_top_term(top_terms, sizes)
    offsets = lengths_to_offsets(np.bincount(term_ids, minlength=len(terms)))
    # Packing positions into the low bits and sorting is several times faster than `np.argsort`.
    term_ids <<= 32
    term_ids |= np.arange(len(term_ids), dtype="u4")
    term_ids.sort()
    posting_order = term_ids.astype("u4")
    query_ids = narrowed(np.argsort(order)).repeat(sizes)
    cursors = Cursors(terms, offsets, query_ids[posting_order], weights[posting_order])
    bounds = np.array([*_block_starts(top_terms[order], SEEDS_PER_BLOCK), len(order)])
    return np.searchsorted(seeds, docs[order]), cursors, bounds


def _order_by_top_term(favourites: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return indices that group texts by top term, largest groups and longest texts first."""
    _, group_ids, group_sizes = np.unique(
        favourites, return_inverse=True, return_counts=True
    )
    return np.lexsort((-lengths.astype(int), group_ids, -group_sizes[group_ids]))


def _block_starts(favourites: np.ndarray, max_size: int) -> list[int]:
    """Return start offsets for blocks of up to `max_size` texts. Only small groups share a block."""
    bounds = np.append(np.flatnonzero(run_start_mask(favourites)), len(favourites))
    large_groups = np.flatnonzero(np.diff(bounds) >= MIN_GROUP_SIZE)
    starts = []
    for start, stop in pairwise(
        np.unique(bounds[[0, *large_groups, *(large_groups + 1), -1]]).tolist()
    ):
        num_blocks = math.ceil((stop - start) / max_size)
        starts += [
            start + block * (stop - start) // num_blocks for block in range(num_blocks)
        ]
    return starts


def _weights(vocabulary: DataFrame, terms: np.ndarray) -> np.ndarray:
    """Look up the weights of the sorted `terms`. Each task filters its own vocabulary partition."""
    terms_broadcast = vocabulary.sparkSession.sparkContext.broadcast(terms)

    def filter_query_terms(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(
                find_sorted_indices(terms_broadcast.value, batch["term"].to_numpy())
                >= 0
            )

    term_weights = vocabulary.mapInArrow(
        filter_query_terms, vocabulary.schema
    ).toArrow()
    terms_broadcast.destroy()
    return term_weights["weight"].to_numpy()[
        np.argsort(term_weights["term"].to_numpy())
    ]


def _select_shards(shards: DataFrame, shard_ids: list[int]) -> DataFrame:
    return shards.where(F.col("shard").isin(shard_ids)).select("shard", "index")


def _load_indexes(
    batches: Iterable[pa.RecordBatch], doc_ranges: dict[int, slice]
) -> Iterator[tuple[slice, ShardIndex]]:
    for batch in batches:
        for shard_id, index in zip(*batch.columns, strict=True):
            yield doc_ranges[shard_id.as_py()], ShardIndex(
                **pickle.loads(index.as_buffer())
            )


def _highest(parts: list[np.ndarray], k: int) -> np.ndarray:
    """Return the top k matches per row across `parts`, unsorted."""
    matches = np.hstack(parts)
    if matches.shape[1] > k:
        matches.partition(-k)
    return matches[:, -k:].copy()
