"""Pack documents into training sequences alongside their lexical neighbours."""

import math
import os
import pickle
from array import array
from collections.abc import Iterable, Iterator
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelspark.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_ids,
    concat_ranges,
    slice_by_size,
)
from funnelspark.llm.batches import (
    BATCH_BYTES,
    rebatch_by_bytes,
    configure_arrow_batch_size,
)
from funnelspark.llm.bm25 import inverse_document_frequency, split_terms
from funnelspark.llm.neighbours import (
    ShardIndex,
    find_unused_neighbours,
    narrowed,
    term_keys,
)
from funnelspark.llm.tokens import BatchTokenizer
from funnelspark.session import materialize, write_scratch

SEQUENCE_TOKENS = 1024
DEFAULT_TOKENIZER = "byte_bpe_50k.json"
SHARD_BYTES = 8 * 2**20
SHARD_DOCUMENTS = 4096
TOKENS_PER_OUTPUT_BATCH = 2**18
# Coalesce partitions until they average this many words, as tiny shards are slow to search.
MIN_TASK_WORDS = 250_000
# These limits bound memory per search. A seed that needs more matches is retried in a later search.
SEEDS_PER_SEARCH = 8192
SEED_TOKENS_PER_SEARCH = 2**23
MATCHES_PER_SEARCH = 2**20

PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,"
    " token_ids binary"
)
_SHARD_SCHEMA = "shard long, doc_ids binary, sizes binary, ids binary, index binary"


def pack_by_retrieval(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    sequence_tokens: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenize documents, append `eos_id` to each, and split them into pieces of packed sequences.

    Each sequence starts with a seed document and is filled with the seed's top unused BM25
    neighbours from the whole corpus. A document that overflows continues through as many sequences
    as it can fill completely; its remainder stays available as a later seed or neighbour. Only the
    final sequence therefore needs padding. Seeds are processed in input order, but a seed whose
    matches are exhausted is deferred to the next search.

    The corpus is indexed once, in shards of at most `shard_bytes` and `SHARD_DOCUMENTS`, and every
    seed is scored against all shards in single precision. The cost is quadratic in corpus size.
    No text is shuffled; the driver collects a few numbers per document to assign neighbours.
    Terms are identified by a 64-bit hash of their full text.

    Each piece has `doc_id`, `start` (token offset in the document), `length`, `doc_tokens`,
    `sequence_id` (zero-based), `offset` in the sequence, and `token_ids` as little-endian
    uint32 values. The tokenizer defaults to `DEFAULT_TOKENIZER` in `$TOKENIZER_DIR`.

    A null or empty text yields only `eos_id`. Every row is packed, including duplicates and rows
    with a null id. Ties between neighbours are broken by input order. A text that exceeds the shard
    size gets its own shard. Empty input produces empty output. Other columns are ignored.
    """
    if sequence_tokens < 1:
        raise ValueError("sequence_tokens must be positive")
    tokenizer_path = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    docs = configure_arrow_batch_size(docs).select(F.col("doc_id").cast("long"), "text")
    vocabulary, total_words, avg_doc_length = _compute_corpus_stats(docs)
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        SimpleNamespace(json=tokenizer_path.read_text("utf-8"), tokenizer=None)
    )

    def index_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse the broadcast across tasks, which preserves the tokenizer's word cache.
        cache = tokenizer_broadcast.value
        cache.tokenizer = cache.tokenizer or BatchTokenizer(cache.json)
        for i, shard in enumerate(_split_into_shards(batches, shard_bytes)):
            shard_key = {"shard": [(shard["partition"][0].as_py() << 32) + i]}
            yield pa.record_batch(
                shard_key
                | _serialise_shard(shard, cache.tokenizer, eos_id, avg_doc_length)
            )

    coalesced = docs.coalesce(max(1, math.ceil(total_words / MIN_TASK_WORDS)))
    with_partition_id = coalesced.withColumn("partition", F.spark_partition_id())
    # One file per shard lets a search prune unneeded shards and balance the rest across tasks.
    shards_path = write_scratch(
        with_partition_id.mapInArrow(index_partition, _SHARD_SCHEMA), "shard"
    )
    shards = docs.sparkSession.read.schema(_SHARD_SCHEMA).parquet(shards_path)
    doc_ranges, token_counts = _number_documents(shards)
    runs = _plan_packing(shards, vocabulary, doc_ranges, token_counts, sequence_tokens)
    return _split_into_pieces(shards, doc_ranges, runs, sequence_tokens)


def assemble_sequences(
    pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with padded `token_ids` and its pieces' `doc_ids` and `lengths`.

    The pieces are materialized to shared storage first. Otherwise, after an executor failure, the
    shuffle could mix two different packings, dropping some tokens and duplicating others.
    """
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "token_ids"))
    )
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(pad_id.to_bytes(4, "little"))
    return (
        materialize(pieces)
        .groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.rpad(token_ids, 4 * sequence_tokens, padding).alias("token_ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def _compute_corpus_stats(docs: DataFrame) -> tuple[DataFrame, int, float]:
    """Return the IDF `weight` per `term`, the total word count and the average document length."""
    num_docs = docs.count()
    partial_counts = docs.select("text").mapInArrow(
        _count_terms, "term long, docs long, uses long"
    )
    vocabulary = materialize(
        partial_counts.groupBy("term").agg(
            inverse_document_frequency(F.sum("docs"), num_docs)
            .cast("float")
            .alias("weight"),
            F.sum("uses").alias("uses"),
        )
    )
    total_words = vocabulary.agg(F.sum("uses")).first()[0] or 0
    return (
        vocabulary.drop("uses"),
        total_words,
        total_words / num_docs if total_words else 1.0,
    )


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, SHARD_BYTES):
        words = split_terms(batch["text"])
        doc_freqs = np.bincount(words.counts()[1])
        term_freqs = np.bincount(words.ids)
        yield pa.record_batch(
            [term_keys(words), doc_freqs, term_freqs], ["term", "docs", "uses"]
        )


def _serialise_shard(
    shard: pa.RecordBatch, tokenizer: BatchTokenizer, eos_id: int, avg_doc_length: float
) -> dict[str, list[bytes]]:
    """Index and tokenize a shard, returning the pickled columns of its row."""
    index = ShardIndex.of(split_terms(shard["text"]), avg_doc_length)
    token_ids, token_counts = [], []
    # Tokenization needs many times the text's size in memory, so process the shard in batches.
    for batch in rebatch_by_bytes([shard], BATCH_BYTES):
        batch_tokens, offsets = tokenizer.encode(batch["text"])
        token_ids.append(narrowed(np.insert(batch_tokens, offsets[1:], eos_id)))
        token_counts.append(np.diff(offsets) + 1)
    columns = {
        "doc_ids": shard["doc_id"].to_pylist(),
        "sizes": np.concatenate(token_counts),
        "ids": np.concatenate(token_ids),
        "index": vars(index),
    }
    return {name: [pickle.dumps(value)] for name, value in columns.items()}


def _split_into_shards(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, shard_bytes):
        for start in range(0, len(batch), SHARD_DOCUMENTS):
            yield batch.slice(start, SHARD_DOCUMENTS)


def _number_documents(shards: DataFrame) -> tuple[dict[int, slice], np.ndarray]:
    """Return each shard's range of global document indices and each document's token count."""
    doc_ranges, token_counts = {}, array("q")
    for shard_id, pickled in sorted(shards.select("shard", "sizes").collect()):
        start = len(token_counts)
        token_counts.extend(pickle.loads(pickled).tolist())
        doc_ranges[shard_id] = slice(start, len(token_counts))
    return doc_ranges, np.asarray(token_counts)


def _plan_packing(
    shards: DataFrame,
    vocabulary: DataFrame,
    doc_ranges: dict[int, slice],
    token_counts: np.ndarray,
    seq_len: int,
) -> np.ndarray:
    """Return token runs in packing order, as rows of (document index, start, length)."""
    remaining = token_counts.copy()
    runs = array("q")
    max_seeds = SEEDS_PER_SEARCH
    while len(unused_docs := np.flatnonzero(remaining)):
        seeds = unused_docs[
            next(
                slice_by_size(
                    token_counts[unused_docs[:max_seeds]], SEED_TOKENS_PER_SEARCH
                )
            )
        ]
        # A single-seed search gets enough matches to fill a sequence, so the loop always terminates.
        k = math.ceil(max(MATCHES_PER_SEARCH, seq_len) / len(seeds))
        neighbours = find_unused_neighbours(
            shards, vocabulary, doc_ranges, seeds, remaining > 0, k
        )
        num_deferred = 0
        for seed, matches in zip(seeds, neighbours, strict=True):
            if not remaining[seed]:
                continue
            docs = np.append(
                seed, matches[(remaining[matches] > 0) & (matches != seed)]
            )
            ends = np.cumsum(remaining[docs])
            last = np.searchsorted(ends, ends[0] + -ends[0] % seq_len)
            if last == len(docs) and k < len(unused_docs):
                num_deferred += 1
                continue
            overflow = ends[last] % seq_len if last < len(docs) else 0
            docs = docs[: last + 1]
            lengths = remaining[docs]
            lengths[-1] -= overflow
            runs.frombytes(
                np.column_stack(
                    [docs, token_counts[docs] - remaining[docs], lengths]
                ).tobytes()
            )
            remaining[docs] -= lengths
        # When seeds compete for the same neighbours, shrink the batch so each gets more matches.
        if num_deferred > len(seeds) / 3:
            max_seeds = max(len(seeds) // 2, 1)
        elif num_deferred < len(seeds) / 10:
            max_seeds = min(max_seeds * 2, SEEDS_PER_SEARCH)
    return np.asarray(runs).reshape(-1, 3)


def _split_into_pieces(
    shards: DataFrame, doc_ranges: dict[int, slice], runs: np.ndarray, seq_len: int
) -> DataFrame:
    """Split each shard's documents locally at run and sequence boundaries."""
    runs_with_offsets = np.column_stack([runs, lengths_to_offsets(runs[:, 2])[:-1]])
    runs_broadcast = shards.sparkSession.sparkContext.broadcast(
        np.ascontiguousarray(runs_with_offsets[np.argsort(runs[:, 0], kind="stable")].T)
    )

    def split_shard(
        doc_range: slice,
        doc_ids: list,
        token_counts: np.ndarray,
        shard_tokens: np.ndarray,
    ) -> Iterator[pa.RecordBatch]:
        run_slice = slice(
            *np.searchsorted(runs_broadcast.value[0], [doc_range.start, doc_range.stop])
        )
        docs, starts, lengths, run_offsets = runs_broadcast.value[:, run_slice]
        piece_counts = (
            (run_offsets + lengths - 1) // seq_len - run_offsets // seq_len + 1
        )
        run_ids = offsets_to_row_ids(lengths_to_offsets(piece_counts))
        sequence_ids = concat_ranges(run_offsets // seq_len, piece_counts)
        piece_offsets = np.maximum(run_offsets[run_ids], sequence_ids * seq_len)
        lengths = (
            np.minimum((run_offsets + lengths)[run_ids], (sequence_ids + 1) * seq_len)
            - piece_offsets
        )
        docs = docs[run_ids] - doc_range.start
        token_offsets = lengths_to_offsets(lengths)
        pieces = pa.record_batch(
            {
                "doc_id": pa.array(doc_ids, pa.int64()).take(docs),
                "start": starts[run_ids] + piece_offsets - run_offsets[run_ids],
                "length": lengths,
                "doc_tokens": token_counts[docs],
                "sequence_id": sequence_ids,
                "offset": piece_offsets % seq_len,
            }
        )
        for batch_slice in slice_by_size(lengths, TOKENS_PER_OUTPUT_BATCH):
            batch_tokens = shard_tokens[
                token_offsets[batch_slice.start] : token_offsets[batch_slice.stop]
            ].astype("<u4")
            byte_offsets = (4 * lengths_to_offsets(lengths[batch_slice])).astype(
                np.int32
            )
            buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(batch_tokens)]
            token_ids = pa.Array.from_buffers(
                pa.binary(), len(byte_offsets) - 1, buffers
            )
            yield pieces[batch_slice].append_column("token_ids", token_ids)

    def split_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard_id, *pickled_fields in zip(*batch.columns, strict=True):
                fields = (
                    pickle.loads(pickled.as_buffer()) for pickled in pickled_fields
                )
                yield from split_shard(doc_ranges[shard_id.as_py()], *fields)

    return shards.select("shard", "doc_ids", "sizes", "ids").mapInArrow(
        split_partition, PIECE_SCHEMA
    )
