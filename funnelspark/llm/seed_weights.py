"""Seed term weights stored for vectorised scoring of documents against all seeds in a search."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from funnelspark.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_ids,
    concat_ranges,
    row_sums,
    slice_by_size,
)
from funnelspark.llm.query_weights import Cursors

MAX_COMMON_TERMS = 8192
MAX_BLOCK_ROWS = 1280
# A common term gets a row in a block's matrix if it occurs in over this fraction of its seeds.
ROW_SHARE = 1 / 32
# Cost of accumulating one posting, measured in multiplications within a dense matrix product.
ENTRY_COST = 400
# These limits bound scoring memory regardless of the number of input documents.
PRODUCTS_PER_BATCH = 320
NUMBERS_AT_ONCE = 2**21
# Posting lists are padded to whole chunks, as numpy fetches a chunk almost as fast as one value.
_CHUNK_SIZE = 8


class SeedWeights:
    """Seed weights as per-term posting lists, plus a dense common-term matrix per seed block.

    Terms are identified by their index in the cursors; -1 means the term occurs in no seed. Each
    common term also has a residual posting list for seeds whose block has no matrix row for it.
    Posting lists span all blocks, so a document's terms are looked up only once.
    """

    def __init__(self, cursors: Cursors, bounds: np.ndarray):
        """Index the weights, with block `i` covering seeds `bounds[i]:bounds[i + 1]`."""
        sizes = np.diff(cursors.offsets)
        common_terms = np.flatnonzero(_top_k_mask(sizes, MAX_COMMON_TERMS))
        self._seeds, self._terms = bounds[-1], len(sizes)
        self._line = np.full(len(sizes) + 1, len(common_terms), "i2")
        self._line[common_terms] = np.arange(len(common_terms))
        residual = self._fill_matrices(cursors, common_terms, bounds)

        sizes = np.concatenate([sizes, np.diff(residual.offsets), [0]])
        chunk_counts = (sizes + _CHUNK_SIZE - 1) // _CHUNK_SIZE
        starts = lengths_to_offsets(chunk_counts)
        self._lists = np.column_stack([starts[:-1], chunk_counts]).astype("i4")
        valid_mask = np.ones((starts[-1], _CHUNK_SIZE), bool)
        padded_lists = np.flatnonzero(sizes % _CHUNK_SIZE)
        valid_mask[starts[padded_lists + 1] - 1] = (
            np.arange(_CHUNK_SIZE) < sizes[padded_lists, None] % _CHUNK_SIZE
        )
        # Spread zero-weight padding across seeds, as additions to the same seed run serially.
        padding = (np.arange(_CHUNK_SIZE) % self._seeds).astype(
            np.min_scalar_type(self._seeds)
        )
        self._listed_seeds = np.tile(padding, (starts[-1], 1))
        self._listed_seeds[valid_mask] = np.append(cursors.queries, residual.queries)
        self._listed_weights = np.zeros(valid_mask.shape, "f4")
        self._listed_weights[valid_mask] = np.append(cursors.weights, residual.weights)

    def times(
        self,
        terms: np.ndarray,
        values: np.ndarray,
        doc_indices: np.ndarray,
        num_docs: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Compute the dot product of each document's term values with each seed's term weights.

        `doc_indices` must be sorted and below `num_docs`. Yields (document indices, scores) batches.
        """
        common_ids = self._line.take(terms).astype(int)
        doc_freqs = np.bincount(common_ids, minlength=len(self._askers) + 1)[:-1]
        use_dense = np.append(
            ENTRY_COST * doc_freqs * self._askers > num_docs * self._cells, False
        )
        columns = lengths_to_offsets(use_dense)
        dense_idx = np.flatnonzero(use_dense.take(common_ids))
        common_ids = common_ids.take(dense_idx)
        width = max(columns[-1], 1)
        dense = np.zeros((num_docs, width), "f4")
        dense.ravel()[
            doc_indices.take(dense_idx) * width + columns.take(common_ids)
        ] = values.take(dense_idx)
        # Deduplicate rows: matmul can round identical rows differently, so duplicates wouldn't tie.
        dense, inverse = np.unique(
            dense.view(f"V{4 * width}").ravel(), return_inverse=True
        )
        dense = dense.view("f4").reshape(-1, width)

        list_ids = terms.astype(int)
        list_ids[dense_idx] = self._terms + common_ids
        starts, chunk_counts = self._lists.take(list_ids, axis=0).T.astype(
            int, order="C"
        )
        # `np.add.at` is many times slower with an unpickled dtype.
        values = values.astype(np.float32)
        padded_sizes = chunk_counts * _CHUNK_SIZE
        offsets = np.searchsorted(doc_indices, np.arange(num_docs + 1))
        lengths = np.diff(offsets)
        chunks_per_doc = row_sums(chunk_counts, offsets)
        for start in range(0, len(dense), PRODUCTS_PER_BATCH):
            dense_scores = self._products(
                dense[start : start + PRODUCTS_PER_BATCH], use_dense, columns
            )
            ready_docs = np.flatnonzero(
                (inverse >= start) & (inverse < start + PRODUCTS_PER_BATCH)
            )
            for batch in slice_by_size(
                chunks_per_doc[ready_docs] * _CHUNK_SIZE + 2 * self._seeds,
                NUMBERS_AT_ONCE,
            ):
                batch_docs = ready_docs[batch]
                entry_idx = concat_ranges(offsets[batch_docs], lengths[batch_docs])
                chunk_ids = concat_ranges(
                    starts.take(entry_idx), chunk_counts.take(entry_idx)
                )
                chunk_offsets = lengths_to_offsets(chunks_per_doc[batch_docs])
                scores = np.empty((len(batch_docs), self._seeds), "f4")
                for row, doc in enumerate(batch_docs):
                    entry_idx = slice(offsets[doc], offsets[doc + 1])
                    factors = values[entry_idx].repeat(padded_sizes[entry_idx])
                    sparse_scores = self._sum_of_runs(
                        chunk_ids[chunk_offsets[row] : chunk_offsets[row + 1]], factors
                    )
                    np.add(
                        sparse_scores,
                        dense_scores[inverse[doc] - start],
                        out=scores[row],
                    )
                yield batch_docs, scores

    def _fill_matrices(
        self, cursors: Cursors, common_terms: np.ndarray, bounds: np.ndarray
    ) -> Cursors:
        """Build each block's matrix and return the `common_terms` postings not stored in any."""
        sizes = np.diff(cursors.offsets)
        selector = (self._line[:-1] < len(common_terms)).repeat(sizes)
        seeds = cursors.queries[selector]
        weights = cursors.weights[selector]
        common_ids = self._line[common_terms].repeat(sizes[common_terms])
        block_ids = offsets_to_row_ids(bounds).astype(seeds.dtype)[seeds]
        self._matrices, is_residual = [], np.ones(len(seeds), bool)
        self._askers, self._cells = np.zeros((2, len(common_terms)), int)
        for block_id, (start, stop) in enumerate(pairwise(bounds)):
            selector = np.flatnonzero(block_ids == block_id)
            width = stop - start
            seed_counts = np.bincount(common_ids[selector], minlength=len(common_terms))
            has_row = _top_k_mask(seed_counts, MAX_BLOCK_ROWS) & (
                seed_counts > ROW_SHARE * width
            )
            selector = selector[has_row[common_ids[selector]]]
            matrix = np.zeros((has_row.sum(), width), "f4")
            matrix[
                lengths_to_offsets(has_row)[common_ids[selector]],
                seeds[selector] - start,
            ] = weights[selector]
            self._matrices.append((slice(start, stop), np.flatnonzero(has_row), matrix))
            self._askers += seed_counts * has_row
            self._cells += width * has_row
            is_residual[selector] = False
        sizes = np.bincount(common_ids[is_residual], minlength=len(common_terms))
        return Cursors(
            common_terms,
            lengths_to_offsets(sizes),
            seeds[is_residual],
            weights[is_residual],
        )

    def _products(
        self, dense: np.ndarray, use_dense: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        """Score the common terms selected by `use_dense`, which `columns` maps into `dense`."""
        scores = np.empty((len(dense), self._seeds), "f4")
        for seed_slice, common_ids, matrix in self._matrices:
            row_mask = use_dense[common_ids]
            np.matmul(
                dense.take(columns[common_ids[row_mask]], 1),
                matrix[row_mask],
                out=scores[:, seed_slice],
            )
        return scores

    def _sum_of_runs(self, chunk_ids: np.ndarray, factors: np.ndarray) -> np.ndarray:
        """Sum posting chunks per seed for a single document, so the sums stay in the CPU cache."""
        scores = np.zeros(self._seeds, "f4")
        term_scores = self._listed_weights.take(chunk_ids, axis=0).ravel()
        term_scores *= factors
        np.add.at(
            scores,
            self._listed_seeds.take(chunk_ids, axis=0).ravel().astype(int),
            term_scores,
        )
        return scores


def _top_k_mask(counts: np.ndarray, limit: int) -> np.ndarray:
    """Return a boolean mask selecting at most `limit` of the largest positive counts."""
    return counts > np.sort(counts)[:-limit].max(initial=0)
