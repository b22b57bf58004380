"""Detect and remove benchmark contamination using one FM-index per corpus shard."""

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelspark.llm.arrays import count_pairs, lengths_to_offsets, concat_ranges
from funnelspark.llm.batches import add_text_features
from funnelspark.llm.expressions import substrings
from funnelspark.llm.fm_index import FMIndex
from funnelspark.llm.storage import read_blocks, share
from funnelspark.llm.words import NON_ALPHANUMERIC, Words, split_words

WINDOW_WORDS = 10
SHARD_BYTES = 4 * 2**20
ITEMS_PER_BLOCK = 4096

_WORD_PATTERN = re.compile(f"[^{re.escape(NON_ALPHANUMERIC.decode())}]+")
# Each indexed document ends with a sentinel symbol, so matches cannot cross document boundaries.
_END_OF_DOCUMENT, _FIRST_WORD = 1, 2


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Annotate each document with its n-gram matches against `benchmark` (`item_id`, `text`).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. An
    n-gram is `window` consecutive words of an item, or the whole item if it is shorter. Adds:

    - `n_words` and `n_hit`: the total word count and the number of words covered by a match;
    - `item_ids`: the distinct ids of the matching items, as sorted strings;
    - `removal_spans`: maximal runs of matched words (`start`, exclusive `end`, in code points).

    Requires no shuffle or broadcast. Each task indexes `shard_bytes` of its documents at a time and
    streams the benchmark from shared storage; use larger shards for a larger benchmark.

    Null and empty texts have no words, and items without words produce no n-grams. A text larger
    than `shard_bytes` gets its own shard. Items with a null id still match but are omitted from
    `item_ids`. Rows are processed independently, so duplicates are preserved. An empty benchmark
    produces no matches. Other columns pass through unless they share a name with an added column.
    """
    if window < 1:
        raise ValueError("window must be positive")
    shared_benchmark = share(benchmark.select(F.col("item_id").cast("string"), "text"))

    def search_shard(texts: pa.Array) -> list:
        shard = _Shard(texts)
        for block in read_blocks(shared_benchmark, ITEMS_PER_BLOCK):
            shard.mark(block, window)
        return shard.findings()

    fields = (
        "n_words long, n_hit long, item_ids array<string>,"
        " removal_spans array<struct<start: int, end: int>>"
    )
    return add_text_features(docs, fields, search_shard, batch_bytes=shard_bytes)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents flagged by `find_contamination` and return the rest unchanged."""
    other_cols = F.struct(
        *(docs[f"`{name}`"] for name in docs.columns if name != "text")
    )
    annotated = find_contamination(
        docs.select("text", other_cols.alias("others")), benchmark, window
    )
    clean_docs = annotated.where(F.size("removal_spans") == 0).select(
        "text", "others.*"
    )
    return clean_docs.select(*(f"`{name}`" for name in docs.columns))


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove `removal_spans` from the text, for when dropping documents would lose too much data."""
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["start"], F.array(F.length(text)))
    clean_spans = F.zip_with(
        starts, ends, lambda a, b: F.struct(a.alias("start"), b.alias("end"))
    )
    return F.when(
        F.size(spans) > 0, F.array_join(substrings(text, clean_spans), "")
    ).otherwise(text)


def _words(texts: pa.Array) -> Words:
    return split_words(pc.ascii_lower(texts), NON_ALPHANUMERIC)


class _Shard:
    """A batch of documents with its FM-index and accumulated benchmark matches."""

    def __init__(self, texts: pa.Array):
        self._texts, self._words = texts, _words(texts)
        word_ids = self._words.ids
        offsets = self._words.offsets
        self._index = FMIndex(
            np.insert(word_ids + _FIRST_WORD, offsets[1:], _END_OF_DOCUMENT)
        )
        self._starts = offsets + np.arange(len(offsets))
        # Difference array: matches starting at each position minus matches ending there.
        self._coverage_steps = np.zeros(self._starts[-1] + 1, np.int64)
        self._item_ids = [set() for _ in range(len(texts))]

    def mark(self, items: pa.RecordBatch, window: int) -> None:
        """Record all occurrences of the benchmark items' n-grams."""
        words = _words(items["text"])
        word_ids = self._words.find(words.vocabulary)[words.ids]
        ngram_sizes = np.minimum(words.lengths(), window)
        counts = np.where(ngram_sizes > 0, words.lengths() - ngram_sizes + 1, 0)
        item_idx = np.repeat(np.arange(len(items)), counts)
        starts = concat_ranges(words.offsets[:-1], counts)
        oov_prefix_sums = lengths_to_offsets(word_ids < 0)
        in_vocabulary = (
            oov_prefix_sums[starts + ngram_sizes[item_idx]] == oov_prefix_sums[starts]
        )
        item_idx = item_idx[in_vocabulary]
        starts = starts[in_vocabulary]

        first_rows, occurrences = self._index.search(
            word_ids + _FIRST_WORD, starts, ngram_sizes[item_idx]
        )
        has_match = occurrences > 0
        # Identical n-grams share a suffix array range and length; deduplicate to locate each once.
        matches = np.stack([first_rows, occurrences, ngram_sizes[item_idx]], axis=1)[
            has_match
        ]
        ngrams, match_to_ngram = np.unique(matches, axis=0, return_inverse=True)
        first_rows, occurrences, lengths = ngrams.T
        ngram_ids = np.repeat(np.arange(len(ngrams)), occurrences)
        positions = self._index.locate(concat_ranges(first_rows, occurrences))
        np.add.at(self._coverage_steps, positions, 1)
        np.add.at(self._coverage_steps, positions + lengths[ngram_ids], -1)

        item_ids = items["item_id"].take(item_idx[has_match]).to_pylist()
        items_by_ngram = defaultdict(set)
        for ngram_id, item_id in zip(
            match_to_ngram.ravel().tolist(), item_ids, strict=True
        ):
            items_by_ngram[ngram_id].add(item_id)
        docs, doc_ngram_ids, _ = count_pairs(self._document_at(positions), ngram_ids)
        for doc, ngram_id in zip(docs.tolist(), doc_ngram_ids.tolist(), strict=True):
            self._item_ids[doc] |= items_by_ngram[ngram_id]

    def findings(self) -> list:
        """Return each document's word count, matched word count, item ids and merged spans."""
        hit_mask = np.cumsum(self._coverage_steps) > 0
        runs = np.flatnonzero(np.diff(hit_mask, prepend=False)).reshape(-1, 2)
        run_offsets = np.searchsorted(runs[:, 0], self._starts)
        spans = [[] for _ in self._item_ids]
        n_hit = np.zeros(len(self._texts), np.int64)
        for doc in np.flatnonzero(np.diff(run_offsets)):
            word_spans = [
                word.span() for word in _WORD_PATTERN.finditer(self._texts[doc].as_py())
            ]
            for start, stop in (
                runs[run_offsets[doc] : run_offsets[doc + 1]] - self._starts[doc]
            ):
                spans[doc].append(
                    {"start": word_spans[start][0], "end": word_spans[stop - 1][1]}
                )
                n_hit[doc] += stop - start
        item_ids = [sorted(ids - {None}) for ids in self._item_ids]
        return [self._words.lengths(), n_hit, item_ids, spans]

    def _document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._starts, positions, "right") - 1
