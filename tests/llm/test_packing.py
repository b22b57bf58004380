"""Tests that packing includes each token exactly once and groups related documents together."""

import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from funnelspark.llm import neighbours
from funnelspark.llm.arrays import find_sorted_indices
from funnelspark.llm.bm25 import split_terms
from funnelspark.llm.packing import assemble_sequences, pack_by_retrieval
from funnelspark.llm.tokens import BatchTokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


def read_tokenizer_definition(name="byte_bpe_50k.json"):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")


def reference_token_ids(texts, name="byte_bpe_50k.json"):
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def unpack_token_ids(row):
    return np.frombuffer(row.token_ids, "<u4").tolist()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_batch_tokenizer_matches_reference(name):
    rng = random.Random(1)
    fragments = [
        *"    \n\t\r\x1c\x85\u00a0\u2003\u3000aé😀1.'",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(3000)),
    ]
    tokenizer = BatchTokenizer(read_tokenizer_definition(name))
    for batch in (texts[:2000], texts[1000:], texts[:2], texts[:50]):
        token_ids, offsets = tokenizer.encode(pa.array(batch))
        assert [
            ids.tolist() for ids in np.split(token_ids, offsets[1:-1])
        ] == reference_token_ids(batch, name)


@pytest.mark.parametrize("shard_bytes", [2**20, 4000])
def test_pieces_reconstruct_documents_and_fill_sequences(spark, shard_bytes):
    rng = random.Random(2)
    texts = [*EDGE_CASE_TEXTS, generate_text(rng, 9000), *[generate_text(rng, 9)] * 5]
    texts += [generate_text(rng, rng.randint(1, 90)) for _ in range(150)]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, enumerate(texts)), "start", "sequence_id"
    )
    pieces = pack_by_retrieval(
        docs_df, sequence_tokens=64, shard_bytes=shard_bytes
    ).collect()

    tokens_by_doc = defaultdict(list)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.length) == (
            len(tokens_by_doc[piece.doc_id]),
            len(unpack_token_ids(piece)),
        )
        tokens_by_doc[piece.doc_id] += unpack_token_ids(piece)
    assert tokens_by_doc == {
        doc_id: [*ids, 0] for doc_id, ids in enumerate(reference_token_ids(texts))
    }
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        assert piece.doc_tokens == len(tokens_by_doc[piece.doc_id])
        sequence_lengths[piece.sequence_id] += piece.length
    assert set(sorted(sequence_lengths.values())[1:]) == {64}


def test_packs_same_topic_documents_together(spark):
    rng = random.Random(3)
    rows = [
        (n, generate_text(rng, 12, 30).replace("w", "abcdefgh"[n % 8]))
        for n in range(800)
    ]
    pieces_df = pack_by_retrieval(make_documents_df(spark, rows), sequence_tokens=128)
    sequences = assemble_sequences(pieces_df, 128, pad_id=7).collect()
    is_single_topic = [
        len({doc_id % 8 for doc_id in row.doc_ids}) == 1 for row in sequences
    ]
    assert sum(is_single_topic) > 0.9 * len(is_single_topic)
    for row in sequences:
        assert unpack_token_ids(row)[sum(row.lengths) :] == [7] * (
            128 - sum(row.lengths)
        )


def reference_bm25_scores(texts):
    """Return the pairwise BM25 score matrix, with queries as rows and documents as columns."""
    term_counts = [Counter(text.split()) for text in texts]
    vocabulary = sorted(set().union(*term_counts))
    term_freqs = np.array(
        [[counts[term] for term in vocabulary] for counts in term_counts]
    )
    doc_freqs = (term_freqs > 0).sum(0)
    doc_lengths = term_freqs.sum(1, keepdims=True)
    idf = np.log1p((len(texts) - doc_freqs + 0.5) / (doc_freqs + 0.5))
    impacts = (
        term_freqs
        * 2.2
        / (term_freqs + 1.2 * (0.25 + 0.75 * doc_lengths / doc_lengths.mean()))
    )
    return (term_freqs * idf) @ impacts.T


@pytest.mark.parametrize("matches", [2**20, 600])
def test_packs_seeds_with_best_unused_neighbours_across_shards(
    spark, monkeypatch, matches
):
    monkeypatch.setattr(
        "funnelspark.llm.packing.MATCHES_PER_SEARCH", matches, raising=False
    )
    monkeypatch.setattr("funnelspark.llm.packing.MIN_TASK_WORDS", 1000)
    rng = random.Random(4)
    texts = [generate_text(rng, rng.randint(1, 25)) for _ in range(100)]
    texts += ["", generate_text(rng, 200), *[generate_text(rng, 6)] * 20]
    rng.shuffle(texts)
    docs_df = make_documents_df(spark, enumerate(texts))
    pieces = pack_by_retrieval(docs_df, sequence_tokens=64, shard_bytes=2500).collect()

    scores = reference_bm25_scores(texts)
    unused_mask = np.ones(len(texts), bool)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        if piece.offset == 0:
            seed_scores = scores[piece.doc_id]
        else:
            assert seed_scores[piece.doc_id] == pytest.approx(
                seed_scores[unused_mask].max(), rel=1e-5
            )
        unused_mask[piece.doc_id] = piece.start + piece.length < piece.doc_tokens
    assert not unused_mask.any()


def test_top_k_prunes_scores_before_sorting(monkeypatch):
    def highest_spy(parts, k):
        sort_sizes.append(sum(part.size for part in parts))
        return original_highest(parts, k)

    sort_sizes = []
    original_highest = neighbours._highest
    monkeypatch.setattr(neighbours, "_highest", highest_spy)
    rng = np.random.default_rng(1)
    scores = rng.integers(0, 3000, (20_000, 6)).astype("f4")
    top_k = neighbours.TopKMatches(6, 10)
    for doc_indices in np.array_split(rng.permutation(len(scores)), 30):
        top_k.offer(doc_indices, scores[doc_indices])
    top_indices = ~np.sort(top_k.highest())[:, ::-1] & 0xFFFFFFFF
    assert top_indices.tolist() == np.argsort(-scores.T, kind="stable")[:, :10].tolist()
    assert sum(sort_sizes) < scores.size / 10


def test_packing_is_independent_of_block_size_and_keeps_duplicates_in_order(
    spark, monkeypatch
):
    rng = random.Random(6)
    texts = [
        *(generate_text(rng, rng.randint(20, 90)) for _ in range(200)),
        *[generate_text(rng, 80)] * 37,
    ]
    docs_df = make_documents_df(spark, enumerate(texts))
    baseline = sorted(pack_by_retrieval(docs_df).collect())
    monkeypatch.setattr(neighbours, "SEEDS_PER_BLOCK", 50)
    monkeypatch.setattr(neighbours, "DOCUMENTS_PER_BLOCK", 16, raising=False)
    monkeypatch.setattr("funnelspark.llm.query_weights.MATRIX_SHARE", 0.1)
    assert sorted(pack_by_retrieval(docs_df).collect()) == baseline
    duplicate_positions = [
        (piece.sequence_id, piece.offset) for piece in baseline if piece.start == 0
    ][200:]
    assert duplicate_positions == sorted(duplicate_positions)


def test_groups_documents_into_blocks_by_vocabulary():
    rng = random.Random(7)
    texts = [
        ("w " * 30 + generate_text(rng, n % 20)).replace("w", "abc"[n % 3])
        for n in range(540)
    ]
    blocks = list(neighbours.ShardIndex.of(split_terms(pa.array(texts)), 40.0).blocks())
    docs_by_block = sorted(sorted(block.docs.tolist()) for block in blocks)
    assert docs_by_block == [list(range(start, 540, 3)) for start in range(3)]


def test_scores_document_block_against_all_seed_blocks_in_one_pass(monkeypatch):
    monkeypatch.setattr("funnelspark.llm.seed_weights.NUMBERS_AT_ONCE", 50_000)
    rng = np.random.default_rng(8)
    term_rates = np.array([rng.permutation(8 / np.arange(1, 1501)) for _ in range(3)])
    seeds = rng.poisson(term_rates.repeat([200, 99, 1], axis=0)).astype("f4")
    docs = (
        rng.poisson(term_rates[np.arange(700) % 3]) * rng.random((700, 1500))
    ).astype("f4")
    docs[5], docs[300:] = 0, np.where(np.arange(400)[:, None] % 2, docs[0], docs[300:])
    cursors = neighbours.Cursors.of(
        (seeds > 0).sum(1), seeds.nonzero()[1], seeds[seeds > 0]
    )
    weights = neighbours.SeedWeights(cursors, np.array([0, 200, 299, 300]))
    block = neighbours.DocumentBlock(np.arange(700), *docs.nonzero(), docs[docs > 0])
    batches = list(
        block.scores(weights, find_sorted_indices(cursors.terms, np.arange(1500)))
    )

    assert max(scores.size for _, scores in batches) <= 50_000
    doc_indices, scores = map(np.concatenate, zip(*batches, strict=True))
    assert sorted(doc_indices) == list(range(700))
    scores = scores[np.argsort(doc_indices)]
    np.testing.assert_allclose(scores, docs.astype("f8") @ seeds.T, rtol=1e-5)
    assert (scores[301::2] == scores[0]).all()


def test_rare_term_keeps_weight_when_common_term_shares_prefix_and_suffix(spark):
    rare_term = "aaaaaaaaxbbbbbbbb"
    common_term = "aaaaaaaaybbbbbbbb"
    texts = [f"{rare_term} middling", *["middling"] * 3, rare_term, *[common_term] * 20]
    pieces_df = pack_by_retrieval(make_documents_df(spark, enumerate(texts))).orderBy(
        "sequence_id", "offset"
    )
    assert [piece.doc_id for piece in pieces_df.take(2)] == [0, 4]


def test_indexes_shards_without_reading_stored_vocabulary(spark, monkeypatch):
    def fail_on_read(path):
        raise AssertionError(f"a task reads all of {path}")

    monkeypatch.setattr("funnelspark.llm.storage.file_system", fail_on_read)
    docs_df = make_documents_df(
        spark, enumerate(["rare common", "common", "common", "rare"])
    )
    pieces_df = pack_by_retrieval(docs_df, shard_bytes=1).orderBy("offset")
    assert [piece.doc_id for piece in pieces_df.collect()] == [0, 3, 1, 2]


def test_tokenizes_shard_in_bounded_batches(spark, monkeypatch):
    class SmallBatchTokenizer(BatchTokenizer):
        def encode(self, texts):
            assert sum(map(len, texts.to_pylist())) <= 1000
            return BatchTokenizer.encode(self, texts)

    monkeypatch.setattr("funnelspark.llm.packing.BatchTokenizer", SmallBatchTokenizer)
    monkeypatch.setattr("funnelspark.llm.packing.BATCH_BYTES", 1000, raising=False)
    rng = random.Random(5)
    texts = [generate_text(rng, 60) for _ in range(20)]
    pieces_df = pack_by_retrieval(
        make_documents_df(spark, enumerate(texts)), sequence_tokens=2**14
    )
    packed_ids = [unpack_token_ids(piece) for piece in sorted(pieces_df.collect())]
    assert packed_ids == [[*ids, 0] for ids in reference_token_ids(texts)]


def test_sequence_ids_are_unique_across_tasks(spark, monkeypatch):
    monkeypatch.setattr("funnelspark.llm.packing.MIN_TASK_WORDS", 1)
    pieces_df = pack_by_retrieval(
        make_documents_df(spark, enumerate("abcd")).repartition(2)
    ).coalesce(1)
    assert (
        len({(piece.sequence_id, piece.offset) for piece in pieces_df.collect()}) == 4
    )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    pieces = pack_by_retrieval(
        make_documents_df(spark, [(1, "a"), (1, "a"), (None, None)])
    ).collect()
    assert sorted((piece.length, piece.doc_id) for piece in pieces) == [
        (1, None),
        (2, 1),
        (2, 1),
    ]
    assert pack_by_retrieval(make_documents_df(spark, [])).count() == 0
