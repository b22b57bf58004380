"""BM25 weighting and the inverted index that each task builds over one shard of documents."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelspark.llm.arrays import (
    count_pairs,
    lengths_to_offsets,
    offsets_to_row_ids,
    concat_ranges,
)
from funnelspark.llm.words import (
    NON_ALPHANUMERIC,
    WordBoundaries,
    Words,
    find_word_boundaries,
    encode_words,
)

K1 = 1.2
B = 0.75
# A posting list covering this fraction of a shard's documents is cheaper to use as a dense row.
DENSE_POSTINGS_RATIO = 1 / 32
MAX_DENSE_ROWS = 2048


def split_terms(texts: pa.Array) -> Words:
    """Tokenize texts into lowercase runs of ASCII letters, digits and non-ASCII characters."""
    return encode_words(texts, cut_terms)


def cut_terms(texts: pa.Array) -> WordBoundaries:
    """Find the term boundaries used by `split_terms`, without assigning term IDs."""
    return find_word_boundaries(pc.utf8_lower(texts), NON_ALPHANUMERIC)


def inverse_document_frequency(doc_freq: Column, num_docs: int) -> Column:
    """Return the IDF of a term found in `doc_freq` of `num_docs` documents. Always positive."""
    return F.log1p((num_docs - doc_freq + 0.5) / (doc_freq + 0.5))


def most_frequent_terms(
    texts: np.ndarray, terms: np.ndarray, counts: np.ndarray, num_texts: int
) -> np.ndarray:
    """Return each text's most frequent term, or 0. Texts that share it tend to be similar."""
    packed_max = np.zeros(num_texts, np.int64)
    np.maximum.at(packed_max, texts, counts << 32 | terms)
    return packed_max & 0xFFFFFFFF


@dataclass(frozen=True)
class Queries:
    """Queries in CSR layout: `offsets` delimits each query's distinct `terms` and `weights`."""

    offsets: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, rows: slice) -> "Queries":
        offsets = self.offsets[rows.start : rows.stop + 1]
        span = slice(offsets[0], offsets[-1])
        return Queries(offsets - offsets[0], self.terms[span], self.weights[span])


class InvertedIndex:
    """Maps each term to the documents that contain it and its impact score in each.

    A document's score is the sum of weight times impact over the query's terms. Short posting lists
    are sparse: term `t` spans `offsets[t]` to `offsets[t + 1]` in `docs` and `impacts`, sorted by
    document. Long lists are dense: row `long_row[t]` of `long_lists`, with one column per document.
    """

    def __init__(
        self,
        words: Words,
        mean_length: float,
        doc_indices: np.ndarray | None = None,
        dtype: str = "f8",
    ):
        """Index texts under `doc_indices`, which default to their input positions."""
        self.size = len(words.offsets) - 1
        doc_indices = np.arange(self.size) if doc_indices is None else doc_indices
        length_norm = np.empty(self.size)
        length_norm[doc_indices] = K1 * (1 - B + B * words.lengths() / mean_length)
        terms, docs, term_freqs = count_pairs(
            words.ids, np.repeat(doc_indices, words.lengths())
        )
        impacts = term_freqs * (K1 + 1) / (term_freqs + length_norm[docs])

        doc_freqs = np.bincount(terms, minlength=len(words.vocabulary))
        sparse_cutoff = np.sort(doc_freqs)[:-MAX_DENSE_ROWS].max(initial=2)
        is_dense = doc_freqs > max(self.size * DENSE_POSTINGS_RATIO, sparse_cutoff)
        dense_mask = np.repeat(is_dense, doc_freqs)
        self.long_row = np.where(is_dense, np.cumsum(is_dense) - 1, -1)
        self.long_lists = np.zeros((is_dense.sum(), self.size), dtype)
        self.long_lists[self.long_row[terms[dense_mask]], docs[dense_mask]] = impacts[
            dense_mask
        ]
        self.offsets = lengths_to_offsets(doc_freqs * ~is_dense)
        self.docs = docs[~dense_mask]
        self.impacts = impacts[~dense_mask]

    def long_weights(self, queries: Queries) -> np.ndarray:
        """Return each query's weight for each row of `long_lists`."""
        rows = self.long_row[queries.terms]
        weights = np.zeros((len(queries), len(self.long_lists)), self.long_lists.dtype)
        weights[offsets_to_row_ids(queries.offsets)[rows >= 0], rows[rows >= 0]] = (
            queries.weights[rows >= 0]
        )
        return weights

    def short_scores(self, query: Queries) -> np.ndarray:
        """Return each document's partial score from the sparse posting lists for one query."""
        starts = self.offsets[query.terms]
        sizes = self.offsets[query.terms + 1] - starts
        postings = concat_ranges(starts, sizes)
        term_scores = self.impacts[postings] * np.repeat(query.weights, sizes)
        return np.bincount(self.docs[postings], term_scores, self.size)
