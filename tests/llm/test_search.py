"""Tests that pruned, sharded BM25 search returns the same results as exhaustive scoring."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from funnelspark.llm.block_max_wand import BlockMaxWand, Cursors
from funnelspark.llm.bm25 import InvertedIndex, Queries, split_terms
from funnelspark.llm.queries import bm25_search
from funnelspark.llm.search import bm25_top_k
from funnelspark.llm.storage import share
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset, make_df


def terms(text):
    return Counter(re.findall(r"[a-z0-9\x80-\U0010ffff]+", (text or "").lower()))


def reference_top_k(docs, queries, k):
    docs = [(doc_id, terms(text)) for doc_id, text in docs if doc_id is not None]
    doc_freqs = Counter(term for _, term_freqs in docs for term in term_freqs)
    avg_doc_length = sum(term_freqs.total() for _, term_freqs in docs) / len(docs)
    results = []
    for query_id, text in queries:
        query_terms, candidates = terms(text), []
        for doc_id, term_freqs in docs:
            length_norm = 1.2 * (0.25 + 0.75 * term_freqs.total() / avg_doc_length)
            score = sum(
                query_terms[term]
                * math.log(
                    1 + (len(docs) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
                )
                * (2.2 * term_freqs[term] / (term_freqs[term] + length_norm))
                for term in query_terms.keys() & term_freqs.keys()
            )
            if score:
                candidates.append((-round(score, 6), doc_id))
        top_k = enumerate(sorted(candidates)[:k], 1)
        results += [(query_id, rank, doc_id, -score) for rank, (score, doc_id) in top_k]
    return results


def make_queries_df(spark, rows):
    return make_df(spark, "query_id long, text string", rows)


@pytest.mark.parametrize(("k", "shard_bytes"), [(5, 2**20), (1, 20_000)])
def test_top_k_matches_exhaustive_scoring(spark, k, shard_bytes):
    rng = random.Random(k)
    texts = [generate_text(rng, rng.randint(1, 120)) for _ in range(900)]
    texts += [*EDGE_CASE_TEXTS, generate_text(rng, 20_000), *[texts[0]] * 300]
    rows = [*enumerate(texts), (None, texts[1]), (2, texts[2])]
    rng.shuffle(rows)
    queries = list(
        enumerate(
            [*texts[:15], *EDGE_CASE_TEXTS, "W1", "w1 w900", "unheard", texts[906]]
        )
    )
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows).coalesce(2), "score", "query_id", "term"
    )
    queries_df = make_queries_df(spark, [*queries, queries[3], (None, "w1")])
    assert to_multiset(bm25_top_k(docs_df, queries_df, k, shard_bytes)) == to_multiset(
        reference_top_k(rows, queries, k)
    )


def test_sample_corpus_search_matches_exhaustive_scoring(spark, sample_dir):
    docs = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    queries = [row for row in docs if row[0] % 50 == 0]
    assert to_multiset(bm25_search(spark, sample_dir)) == to_multiset(
        reference_top_k(docs, queries, 10)
    )


def test_selective_query_skips_most_blocks():
    rng = random.Random(1)
    texts = [generate_text(rng, 50) + " needle" * (n % 500 == 0) for n in range(6400)]
    doc_terms = split_terms(pa.array(texts))
    index = InvertedIndex(doc_terms, 50.0)
    wand = BlockMaxWand(index, np.arange(6400))
    query = Queries(
        np.array([0, 2]),
        doc_terms.find(pa.array(["w1", "needle"])),
        np.array([0.1, 6.0]),
    )
    cursors = Cursors(query.terms, np.arange(3), np.zeros(2, int), query.weights)
    _, top_docs, _ = wand.top(cursors, np.zeros(1), 1)
    all_scores = index.long_weights(query) @ index.long_lists + index.short_scores(
        query
    )
    assert top_docs.tolist() == [all_scores.argmax()]
    assert wand.blocks_scored <= 13


def test_reads_long_posting_lists_only_for_query_terms():
    rng = random.Random(2)
    doc_terms = split_terms(pa.array([generate_text(rng, 50) for _ in range(640)]))
    index = InvertedIndex(doc_terms, 50.0)
    wand = BlockMaxWand(index, np.arange(640))
    term = doc_terms.find(pa.array(["w1"]))
    cursors = Cursors(term, np.arange(2), np.zeros(1, int), np.ones(1))
    _, top_docs, _ = wand.top(cursors, np.zeros(1), 1)
    assert top_docs.tolist() == [index.long_lists[index.long_row[term]].argmax()]
    assert len(index.long_lists) > 100
    assert wand.long_lists_read == wand.blocks_scored


def test_merges_small_query_batches_into_one_block(spark, set_conf, monkeypatch):
    def share_spy(df):
        shared_paths.append(share(df))
        return shared_paths[-1]

    shared_paths, rng = [], random.Random(3)
    monkeypatch.setattr("funnelspark.llm.search.share", share_spy)
    set_conf("spark.sql.execution.arrow.maxBytesPerBatch", "1000")
    rows = [(n, generate_text(rng, 40)) for n in range(60)]
    result_df = bm25_top_k(
        make_documents_df(spark, rows), make_queries_df(spark, rows), 3
    )
    assert to_multiset(result_df) == to_multiset(reference_top_k(rows, rows, 3))
    assert spark.read.parquet(shared_paths[-1]).count() == 1


def test_handles_queries_and_terms_spanning_multiple_blocks(spark, monkeypatch):
    monkeypatch.setattr("funnelspark.llm.search.QUERIES_PER_BLOCK", 16)
    monkeypatch.setattr("funnelspark.llm.search.TERMS_PER_BLOCK", 100, raising=False)
    rng = random.Random(4)
    rows = [
        (n, generate_text(rng, rng.randint(1, 40)).replace("w", "abc"[n % 3]))
        for n in range(90)
    ]
    result_df = bm25_top_k(
        make_documents_df(spark, rows).coalesce(2), make_queries_df(spark, rows), 3
    )
    assert to_multiset(result_df) == to_multiset(reference_top_k(rows, rows, 3))


def test_empty_documents_or_queries_return_no_rows(spark):
    assert (
        bm25_top_k(
            make_documents_df(spark, []), make_queries_df(spark, [(1, "a")])
        ).count()
        == 0
    )
    assert (
        bm25_top_k(
            make_documents_df(spark, [(1, "a"), (2, None)]), make_queries_df(spark, [])
        ).count()
        == 0
    )
