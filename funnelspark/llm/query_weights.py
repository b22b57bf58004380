"""Query term weights stored for vectorised scoring of a document block against many queries."""

from dataclasses import dataclass
from typing import Self

import numpy as np

from funnelspark.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_ids,
    concat_ranges,
    slice_by_size,
)

# Dense matrix multiplication is cheaper than sparse accumulation once a term matches this fraction
# of all query-document pairs.
MATRIX_SHARE = 1 / 160
MAX_MATRIX_ROWS = 1024
# Posting lists are padded to whole chunks, as numpy fetches a chunk almost as fast as one value.
_CHUNK_SIZE = 8
_CHUNKS_PER_BATCH = 2**12


@dataclass(frozen=True)
class Cursors:
    """Query posting lists: the `queries` and `weights` for `terms[i]` start at `offsets[i]`.

    Terms missing from the index are -1.
    """

    terms: np.ndarray
    offsets: np.ndarray
    queries: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, lengths: np.ndarray, terms: np.ndarray, weights: np.ndarray) -> Self:
        """Invert per-query terms into term-sorted postings. Query `i` has `lengths[i]` terms."""
        term_order = np.argsort(terms)
        unique_terms, sizes = np.unique(terms, return_counts=True)
        queries = offsets_to_row_ids(lengths_to_offsets(lengths)).astype(
            np.min_scalar_type(len(lengths))
        )
        return cls(
            unique_terms,
            lengths_to_offsets(sizes),
            queries[term_order],
            weights[term_order],
        )


class QueryWeights:
    """Query weights as per-term posting lists, plus a dense `matrix` for common terms.

    Terms are identified by their index in the cursors; -1 means the term occurs in no query. The
    matrix has one row per term in `common`: the `eligible` terms with the highest query counts
    (`askers`), in descending order. `row` maps each term to its matrix row, or to one past the last
    row if the term is not in the matrix.
    """

    def __init__(
        self, cursors: Cursors, num_queries: int, eligible: np.ndarray | bool = True
    ):
        sizes = np.diff(cursors.offsets)
        common_terms = np.flatnonzero(eligible & (sizes > MATRIX_SHARE * num_queries))
        self.common = common_terms[
            np.argsort(-sizes[common_terms], kind="stable")[:MAX_MATRIX_ROWS]
        ]
        self.askers = sizes[self.common]
        self.row = np.full(len(sizes) + 1, len(self.common), "i2")
        self.row[self.common] = np.arange(len(self.common))
        entry_idx = concat_ranges(cursors.offsets[self.common], self.askers)
        flat_idx = (
            offsets_to_row_ids(lengths_to_offsets(self.askers)) * num_queries
            + cursors.queries[entry_idx]
        )
        self.matrix = np.zeros((len(self.common), num_queries), cursors.weights.dtype)
        self.matrix.ravel()[flat_idx] = cursors.weights[entry_idx]

        chunk_counts = (sizes + _CHUNK_SIZE - 1) // _CHUNK_SIZE
        starts = lengths_to_offsets(chunk_counts)
        self._lists = np.column_stack([starts, np.append(chunk_counts, 0)]).astype("i4")
        padded_idx = concat_ranges(starts[:-1] * _CHUNK_SIZE, sizes)
        # Spread zero-weight padding across queries, as additions to the same query run serially.
        padding = (np.arange(_CHUNK_SIZE) % num_queries).astype(
            np.min_scalar_type(num_queries)
        )
        self._queries = np.tile(padding, (starts[-1], 1))
        self._weights = np.zeros((starts[-1], _CHUNK_SIZE), cursors.weights.dtype)
        self._queries.ravel()[padded_idx] = cursors.queries.astype(padding.dtype)
        self._weights.ravel()[padded_idx] = cursors.weights

    def savings(self, doc_freqs: np.ndarray, num_docs: int) -> np.ndarray:
        """Estimate the cost each matrix row saves over its posting list for a document block."""
        return doc_freqs * self.askers - MATRIX_SHARE * num_docs * self.matrix.shape[1]

    def times(
        self,
        terms: np.ndarray,
        values: np.ndarray,
        doc_indices: np.ndarray,
        num_docs: int,
    ) -> np.ndarray:
        """Return the dot product of each document's term values with each query's term weights."""
        # `np.add.at` is many times slower with an unpickled dtype.
        num_queries = self.matrix.shape[1]
        dtype = self.matrix.dtype.type
        scores = np.zeros(num_docs * num_queries, dtype)
        values = values.astype(dtype)
        chunk_ranges = self._lists.take(terms, axis=0)
        chunk_counts = chunk_ranges[:, 1].astype(np.intp)
        chunk_ids = concat_ranges(chunk_ranges[:, 0], chunk_counts)
        offsets = lengths_to_offsets(chunk_counts)
        row_starts = doc_indices.astype(np.intp) * num_queries
        padded_sizes = chunk_counts * _CHUNK_SIZE
        for batch in slice_by_size(chunk_counts, _CHUNKS_PER_BATCH):
            batch_chunks = chunk_ids[offsets[batch.start] : offsets[batch.stop]]
            flat_idx = row_starts[batch].repeat(padded_sizes[batch])
            term_scores = values[batch].repeat(padded_sizes[batch])
            flat_idx += self._queries.take(batch_chunks, axis=0).ravel()
            term_scores *= self._weights.take(batch_chunks, axis=0).ravel()
            np.add.at(scores, flat_idx, term_scores)
        return scores.reshape(num_docs, num_queries)
