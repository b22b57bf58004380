"""Block-max WAND search over one shard, vectorized across queries.

Each query scans the documents in order and tracks a threshold, its k-th best score so far. Posting
lists are split at the same document boundaries, and each block stores its maximum impact per term.

1. A query skips a block if the sum of its lists' block maxima is below its threshold.
2. Otherwise, a document is a pivot if its score from the sparse (short) lists plus the block maxima
   of the dense (long) lists reaches the threshold. This is the weak AND.
3. Only queries with a pivot read the block's dense lists, first in single precision. Scores that
   may reach the threshold are then computed exactly and used to raise it.

To amortize NumPy's per-call overhead, cursors advance by block rather than by document, for all
queries at once. If any query needs a block, its sparse lists are read once for all of them. A dense
list is treated as sparse when few of the queries and of the block's documents contain its term.
"""

from dataclasses import dataclass

import numpy as np

from funnelspark.llm.arrays import offsets_to_row_ids, run_start_mask
from funnelspark.llm.bm25 import InvertedIndex
from funnelspark.llm.query_weights import Cursors, QueryWeights

BLOCK_DOCS = 64
# Scores are rounded to this many decimals, so that ties don't depend on summation order.
SCORE_DECIMALS = 6

_ROUNDING_MARGIN = 2 * 10.0**-SCORE_DECIMALS
# Exceeds the worst-case error of summing all dense lists in single precision.
_SINGLE_PRECISION_MARGIN = 1.001
# Summing the sparse lists' maxima costs almost as much as reading them, and only pays off if every
# query skips the block. Once this many queries need one block, later blocks bypass that check.
_MANY_STOPS = 16
_NO_MORE_DOCS = np.iinfo(np.int64).max


@dataclass(frozen=True)
class _Block:
    """A contiguous range of documents, with its postings and maximum impact per term."""

    docs: slice
    terms: np.ndarray
    maxima: np.ndarray
    posting_terms: np.ndarray
    posting_docs: np.ndarray
    impacts: np.ndarray


class BlockMaxWand:
    """Top-k searcher over an inverted index.

    `blocks_scored` counts the blocks that queries could not skip, and `long_lists_read` counts the
    dense lists they read in those blocks.
    """

    def __init__(
        self, index: InvertedIndex, doc_ids: np.ndarray, block_size: int = BLOCK_DOCS
    ):
        self._index = index
        self._doc_ids = doc_ids
        self._block_docs = block_size
        self._blocks = []
        self.blocks_scored = self.long_lists_read = 0
        starts = np.arange(0, index.size, block_size)
        self._rough_lists = index.long_lists.astype(np.float32)
        self._long_maxima = np.maximum.reduceat(self._rough_lists, starts, axis=1).T
        self._long_sizes = np.add.reduceat(
            index.long_lists > 0, starts, axis=1, dtype="i4"
        ).T

        block_ids = (index.docs // block_size).astype(np.min_scalar_type(len(starts)))
        order = np.argsort(block_ids, kind="stable")
        sparse_terms = offsets_to_row_ids(index.offsets)
        ends = np.bincount(block_ids, minlength=len(starts)).cumsum()
        dense_terms = np.flatnonzero(index.long_row >= 0)
        for start, postings in zip(starts, np.split(order, ends[:-1]), strict=True):
            span = slice(start, start + block_size)
            rows, columns = np.nonzero(index.long_lists[:, span] > 0)
            terms = np.append(sparse_terms[postings], dense_terms[rows])
            docs = np.append(index.docs[postings] - start, columns)
            impacts = np.append(
                index.impacts[postings], index.long_lists[rows, start + columns]
            )
            run_starts = np.flatnonzero(run_start_mask(terms))
            maxima = np.maximum.reduceat(impacts, run_starts)
            self._blocks.append(
                _Block(span, terms[run_starts], maxima, terms, docs, impacts)
            )

    def top(
        self, cursors: Cursors, min_scores: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return query index, document ID and score of each query's top k at or above its minimum.

        Each entry of `min_scores` is a score that k documents elsewhere are known to reach, or 0.
        """
        dense_rows = np.append(self._index.long_row, -1)[cursors.terms]
        weights = QueryWeights(cursors, len(min_scores), dense_rows >= 0)
        list_ids = dense_rows[weights.common]
        approx_weights = weights.matrix.astype("f4")
        savings = weights.savings(self._long_sizes[:, list_ids], self._block_docs)
        dense_counts = np.pad(savings, ((0, 0), (1, 0))).cumsum(axis=1).argmax(axis=1)
        maxima = self._long_maxima[:, list_ids] * (
            np.arange(len(list_ids)) < dense_counts[:, None]
        )
        dense_bounds = maxima @ approx_weights * _SINGLE_PRECISION_MARGIN
        # Terms missing from the index map to a trailing sentinel slot, which is never read.
        term_to_cursor = np.full(len(self._index.long_row) + 1, -1, "i4")
        term_to_cursor[cursors.terms] = np.arange(len(cursors.terms))
        dense_terms = cursors.terms[weights.common]
        cutoffs = np.maximum(min_scores, 10.0**-SCORE_DECIMALS)
        top_scores = np.repeat(cutoffs[:, None], k, axis=1)
        top_ids = np.full((len(min_scores), k), _NO_MORE_DOCS)

        def score_sparse(
            terms: np.ndarray, values: np.ndarray, docs: np.ndarray, num_docs: int
        ) -> np.ndarray:
            cursor_ids = term_to_cursor.take(terms)
            hits = np.flatnonzero(cursor_ids >= 0)
            return weights.times(
                cursor_ids.take(hits), values.take(hits), docs.take(hits), num_docs
            )

        num_unpruned = 0
        for block, num_dense, dense_bound in zip(
            self._blocks, dense_counts, dense_bounds, strict=True
        ):
            term_to_cursor[dense_terms] = weights.common
            term_to_cursor[dense_terms[:num_dense]] = -1
            thresholds = np.maximum(
                top_scores[:, -1] - _ROUNDING_MARGIN, np.finfo(float).tiny
            )
            if num_unpruned < _MANY_STOPS and np.all(dense_bound < thresholds):
                sparse_bound = score_sparse(
                    block.terms, block.maxima, np.zeros_like(block.terms), 1
                )
                num_unpruned = np.count_nonzero(
                    sparse_bound + dense_bound >= thresholds
                )
                if not num_unpruned:
                    continue

            ids, dense_idx = self._doc_ids[block.docs], (
                list_ids[:num_dense],
                block.docs,
            )
            sparse = score_sparse(
                block.posting_terms, block.impacts, block.posting_docs, len(ids)
            )
            has_pivot = sparse.max(axis=0) + dense_bound >= thresholds
            pivot_queries = np.flatnonzero(has_pivot)
            self.blocks_scored += len(pivot_queries)
            self.long_lists_read += len(pivot_queries) * num_dense
            # Selecting a large subset of queries is slower than multiplying for all of them.
            subset = (
                pivot_queries
                if 3 * len(pivot_queries) < len(min_scores)
                else slice(None)
            )
            approx = (
                self._rough_lists[dense_idx].T @ approx_weights[:num_dense, subset]
                + sparse[:, subset]
            )
            has_pivot[subset] &= (
                approx.max(axis=0) * _SINGLE_PRECISION_MARGIN >= thresholds[subset]
            )
            rows = np.flatnonzero(has_pivot)

            exact = (
                weights.matrix[:num_dense, rows].T @ self._index.long_lists[dense_idx]
                + sparse.T[rows]
            )
            scores = np.hstack([top_scores[rows], exact.round(SCORE_DECIMALS)])
            ids = np.hstack([top_ids[rows], np.broadcast_to(ids, exact.shape)])
            top_k = np.lexsort((ids, -scores))[:, :k]
            top_scores[rows], top_ids[rows] = (
                np.take_along_axis(x, top_k, 1) for x in (scores, ids)
            )
        found = top_ids != _NO_MORE_DOCS
        return np.nonzero(found)[0], top_ids[found], top_scores[found]
