"""Exact BM25 top-k search using per-shard block-max WAND and corpus-wide statistics."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelspark.llm.arrays import find_sorted_indices
from funnelspark.llm.batches import (
    BATCH_BYTES,
    rebatch_by_bytes,
    configure_arrow_batch_size,
)
from funnelspark.llm.block_max_wand import BlockMaxWand
from funnelspark.llm.bm25 import (
    InvertedIndex,
    inverse_document_frequency,
    most_frequent_terms,
    split_terms,
)
from funnelspark.llm.query_weights import Cursors
from funnelspark.llm.storage import read_blocks, share
from funnelspark.llm.words import Words
from funnelspark.operators.joins import lookup
from funnelspark.session import materialize

SHARD_BYTES = 8 * 2**20
QUERIES_PER_BLOCK = 2048
TERMS_PER_BLOCK = 2**20
# Each wave (search pass) grows the cumulative number of documents searched by this factor.
WAVE_GROWTH = 8
BYTES_PER_WORD = 6

_QUERY_BLOCK_SCHEMA = (
    "ids array<long>, floors array<double>, terms array<long>, offsets array<long>,"
    " queries array<int>, weights array<double>"
)


def bm25_top_k(
    docs: DataFrame, queries: DataFrame, k: int = 10, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return the top-k documents for each query in `queries` (integer `query_id`, `text`).

    The output columns are `query_id`, 1-based `rank`, `doc_id` and `score`. Scores use corpus-wide
    document frequencies and mean length, are weighted by query term frequency, and are rounded to
    six decimals. Ties are broken by ascending `doc_id`. A match needs at least one query term.

    Each task indexes `shard_bytes` of documents at a time and streams blocks of similar queries
    from shared storage. The corpus is split by hash into waves of increasing size. Each query's
    current k-th score is its pruning threshold for the next wave, so a wave yields about `7 * k`
    candidates per query regardless of shard count. The last wave, 7/8 of the documents, is not
    shuffled. Long queries gain little from pruning, so their cost is O(queries * documents).

    Null or empty text has no terms but counts as a document. Rows with a null ID are ignored.
    Duplicate document rows are counted and ranked separately. Query rows with the same ID are
    merged using each term's maximum frequency. A text larger than a shard gets its own shard. The
    result is empty if either input is empty. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be positive")
    docs = configure_arrow_batch_size(docs.dropna(subset="doc_id"))
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    queries = queries.select(F.col("query_id").cast("long"), "text").dropna(
        subset=["query_id"]
    )
    weights, query_vocab_path, total_words, mean_length = _compute_query_weights(
        docs, queries
    )
    num_shards = total_words * BYTES_PER_WORD / shard_bytes
    num_blocks = max(math.ceil(weights.count() / QUERIES_PER_BLOCK), 1)

    top_k_df = None
    wave_queries = weights.withColumn("floor", F.lit(0.0))
    for wave in _split_into_waves(docs, num_shards):
        matches = _search(
            wave,
            _store_queries(wave_queries, num_blocks),
            query_vocab_path,
            mean_length,
            k,
            shard_bytes,
        )
        top_k_df = materialize(
            _rank_top_k(
                matches if top_k_df is None else matches.union(top_k_df.drop("rank")), k
            )
        )
        thresholds = top_k_df.where(F.col("rank") == k).select(
            "query_id", F.col("score").alias("floor")
        )
        wave_queries = weights.join(thresholds, "query_id", "left").fillna(
            0.0, ["floor"]
        )
    return top_k_df


def _split_into_waves(docs: DataFrame, num_shards: float) -> list[DataFrame]:
    """Split documents by hash into disjoint, growing waves, starting with only a few shards."""
    waves, doc_hash, divisor = [], F.xxhash64("doc_id"), 1

    def repartition_wave(wave: DataFrame) -> DataFrame:
        return (
            wave.repartition(math.ceil(num_shards / divisor)) if divisor > 1 else wave
        )

    while num_shards / divisor >= WAVE_GROWTH / 2:
        in_earlier_wave = doc_hash % (divisor * WAVE_GROWTH) == 0
        waves.append(repartition_wave(docs.where(~in_earlier_wave)))
        docs, divisor = docs.where(in_earlier_wave), divisor * WAVE_GROWTH
    return [repartition_wave(docs), *reversed(waves)]


def _compute_query_weights(
    docs: DataFrame, queries: DataFrame
) -> tuple[DataFrame, str, int, float]:
    """Return query weights, the query vocabulary path, and the total and mean document length.

    Each query has its term IDs and weights in `terms`, and its most frequent term in `favourite`.
    The vocabulary is written to shared storage and maps each query `term` to its ID (`number`).
    """
    partial_counts = docs.select("text").mapInArrow(
        _count_terms, "term string, docs long, uses long"
    )
    term_counts = partial_counts.groupBy("term").agg(
        F.sum("docs").alias("docs"), F.sum("uses").alias("uses")
    )
    vocabulary = materialize(
        term_counts.withColumn("number", F.monotonically_increasing_id())
    )
    num_docs = docs.count()
    total_words = vocabulary.agg(F.sum("uses")).first()[0]

    terms = queries.mapInArrow(
        _extract_query_terms, "query_id long, term string, repeats long"
    )
    terms = terms.groupBy("query_id", "term").agg(F.max("repeats").alias("repeats"))
    weight = F.col("repeats") * inverse_document_frequency(F.col("docs"), num_docs)
    weights = materialize(
        lookup(terms, vocabulary.drop("uses"), ["term"], "inner")
        .groupBy("query_id")
        .agg(
            F.collect_list(F.struct("number", weight.alias("weight"))).alias("terms"),
            F.max_by("number", "repeats").alias("favourite"),
        )
    )
    term_ids = weights.select(F.explode("terms.number").alias("number")).distinct()
    query_vocab_path = share(
        vocabulary.select("term", "number").join(term_ids, "number", "semi")
    )
    return (
        weights,
        query_vocab_path,
        total_words or 0,
        total_words / num_docs if total_words else 1.0,
    )


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, 4 * BATCH_BYTES):
        words = split_terms(batch["text"])
        doc_freqs = np.bincount(words.counts()[1])
        term_counts = np.bincount(words.ids)
        terms = words.vocabulary.cast(batch["text"].type)
        yield pa.record_batch([terms, doc_freqs, term_counts], ["term", "docs", "uses"])


def _extract_query_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, BATCH_BYTES):
        words = split_terms(batch["text"])
        rows, term_ids, term_freqs = words.counts()
        terms = words.vocabulary.take(term_ids).cast(batch["text"].type)
        columns = [batch["query_id"].take(rows), terms, term_freqs]
        yield pa.record_batch(columns, ["query_id", "term", "repeats"])


def _store_queries(queries: DataFrame, num_blocks: int) -> str:
    """Write query blocks, clustered by top term and length, to shared storage. Return the path."""
    clustered_df = queries.repartitionByRange(
        num_blocks, "favourite", F.size("terms"), "query_id"
    )
    return share(clustered_df.mapInArrow(_build_query_blocks, _QUERY_BLOCK_SCHEMA))


def _search(
    docs: DataFrame,
    queries_path: str,
    query_vocab_path: str,
    mean_length: float,
    k: int,
    shard_bytes: int,
) -> DataFrame:
    """Return the top-k matches per shard and query that score at least the query's `floor`."""

    def search_shard(shard: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words = split_terms(shard["text"])
        order = _order_by_top_term(words)
        index = InvertedIndex(words, mean_length, np.argsort(order))
        wand = BlockMaxWand(index, shard["doc_id"].to_numpy()[order])
        global_ids, local_ids = _match_query_terms(words, query_vocab_path)
        for block in read_blocks(queries_path, 1):
            query_ids, thresholds, terms, *posting_arrays = (
                column.flatten() for column in block.columns
            )
            terms = local_ids[find_sorted_indices(global_ids, terms.to_numpy())]
            cursors = Cursors(terms, *(values.to_numpy() for values in posting_arrays))
            rows, doc_ids, scores = wand.top(cursors, thresholds.to_numpy(), k)
            columns = [query_ids.take(rows), doc_ids, scores]
            yield pa.record_batch(columns, ["query_id", "doc_id", "score"])

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in rebatch_by_bytes(batches, shard_bytes):
            yield from search_shard(shard)

    return docs.mapInArrow(search_partition, "query_id long, doc_id long, score double")


def _match_query_terms(
    words: Words, query_vocab_path: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted global IDs of a shard's query terms, and their local IDs followed by -1."""
    global_ids = np.full(len(words.vocabulary), -1)
    for block in read_blocks(query_vocab_path, TERMS_PER_BLOCK):
        vocab_idx = words.find(block["term"])
        global_ids[vocab_idx[vocab_idx >= 0]] = block["number"].to_numpy()[
            vocab_idx >= 0
        ]
    local_ids = np.argsort(global_ids)[np.count_nonzero(global_ids < 0) :]
    return global_ids[local_ids], np.append(local_ids, -1)


def _order_by_top_term(words: Words) -> np.ndarray:
    """Argsort texts by most frequent term, then descending length, to keep block maxima low."""
    lengths = words.lengths()
    return np.lexsort((-lengths, most_frequent_terms(*words.counts(), len(lengths))))


def _build_query_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row per query block, with posting lists built once for all shards to reuse."""
    for block in _coalesce_query_batches(batches):
        term_ids, weights = (
            field.to_numpy() for field in block["terms"].flatten().flatten()
        )
        cursors = Cursors.of(
            block["terms"].value_lengths().to_numpy(), term_ids, weights
        )
        columns = {
            "ids": block["query_id"],
            "floors": block["floor"],
            "terms": cursors.terms,
            "offsets": cursors.offsets,
            "queries": cursors.queries.astype(np.int32),
            "weights": cursors.weights,
        }
        yield pa.record_batch(
            {
                name: pa.ListArray.from_arrays([0, len(values)], values)
                for name, values in columns.items()
            }
        )


def _coalesce_query_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge batches until a query or term limit is reached, as each block adds per-shard cost."""
    buffer, num_queries, num_terms = [], 0, 0
    for batch in batches:
        for start in range(0, len(batch), QUERIES_PER_BLOCK):
            buffer.append(chunk := batch.slice(start, QUERIES_PER_BLOCK))
            num_queries = num_queries + len(chunk)
            num_terms = num_terms + len(chunk["terms"].flatten())
            if num_queries >= QUERIES_PER_BLOCK or num_terms >= TERMS_PER_BLOCK:
                yield pa.concat_batches(buffer)
                buffer, num_queries, num_terms = [], 0, 0
    if buffer:
        yield pa.concat_batches(buffer)


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    """Keep the top-k matches per query. Spark also applies the limit per task before shuffling."""
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    rank = F.row_number().over(rank_window).alias("rank")
    return matches.select("query_id", rank, "doc_id", "score").where(F.col("rank") <= k)
