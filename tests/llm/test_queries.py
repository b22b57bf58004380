"""Tests that the digests each query derives from its operator's output match reference implementations."""

import base64
import hashlib
import zlib

import numpy as np
import pytest

from funnelspark.llm import queries
from tests.llm.support import read_sample_rows
from tests.llm.test_decontamination import reference_contamination_scan
from tests.llm.test_packing import reference_token_ids
from tests.llm.test_pii import REFERENCE_DETECTORS, reference_pii_spans
from tests.llm.test_sharding import assert_shards_balanced_and_contiguous
from tests.support import to_multiset, make_df


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(sample_dir):
    return dict(read_sample_rows(sample_dir, "documents", "doc_id", "text"))


def test_shard_manifest_matches_reference(spark, sample_dir, texts):
    rows = queries.ring_shards(spark, sample_dir).collect()
    assert_shards_balanced_and_contiguous(rows, 24)
    assert to_multiset(row[:4] for row in rows) == to_multiset(
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "rows")
        for doc_id, text in texts.items()
    )


def test_pii_report_matches_reference(spark, sample_dir, texts):
    def compute_expected(text):
        spans = reference_pii_spans(text)
        counts = (
            sum(span[0] == kind for span in spans) for kind in REFERENCE_DETECTORS
        )
        return *counts, sha256(",".join(":".join(map(str, span)) for span in spans))

    report_df = queries.personal_data(spark, sample_dir).drop("spans")
    assert to_multiset(report_df) == to_multiset(
        (doc_id, *compute_expected(text)) for doc_id, text in texts.items()
    )


def test_packed_piece_checksums_match_reference(spark, sample_dir, texts):
    tokens_by_doc = {
        doc_id: [*ids, 0]
        for doc_id, ids in zip(texts, reference_token_ids(texts.values()), strict=True)
    }
    pieces = queries.retrieval_packing(spark, sample_dir).collect()
    assert sum(piece.length for piece in pieces) == sum(
        map(len, tokens_by_doc.values())
    )
    for piece in pieces:
        expected_ids = tokens_by_doc[piece.doc_id][
            piece.start : piece.start + piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(np.array(expected_ids, "<u4"))
        assert piece.offset + piece.length <= 1024


def test_benchmark_overlap_report_matches_reference(spark, sample_dir, texts):
    benchmark_items = read_sample_rows(sample_dir, "benchmark", "item_id", "text")

    def compute_expected(text):
        word_count, hit_count, item_ids, _ = reference_contamination_scan(
            text, benchmark_items, 10
        )
        return (
            word_count,
            hit_count,
            len(item_ids),
            sha256(",".join(item_ids)),
            hit_count > 0,
        )

    rows = queries.benchmark_overlap(spark, sample_dir).drop("removal_spans").collect()
    assert to_multiset(rows) == to_multiset(
        (doc_id, *compute_expected(text)) for doc_id, text in texts.items()
    )
    assert any(row.contaminated for row in rows)


def test_warc_round_trip_report_matches_reference(spark, sample_dir):
    def compute_expected(payload):
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        return len(payload), digest, "response", None

    pages = read_sample_rows(sample_dir, "pages", "page_id", "html")
    report_df = queries.warc_round_trip(spark, sample_dir)
    assert to_multiset(report_df) == to_multiset(
        (page_id, *compute_expected(html.encode())) for page_id, html in pages
    )


@pytest.mark.parametrize("conv_id", [7, None])
def test_long_conversation_round_trips_in_chunks(spark, monkeypatch, conv_id):
    # The conversation turns are synthetic.
    turns = [
        (conv_id, n, ("user", "assistant")[n % 2], f"é {n}") for n in range(-5, 995)
    ]
    turns.insert(0, (conv_id, None, "assistant", "</s>"))
    turns_df = make_df(
        spark, "conv_id long, turn long, role string, text string", turns[::-1]
    )
    format_conversations = queries.format_conversations
    formatted_dfs = []

    def format_spy(*args, **kwargs):
        formatted_dfs.append(format_conversations(*args, **kwargs))
        return formatted_dfs[-1]

    monkeypatch.setattr(queries, "format_conversations", format_spy)
    (result,) = queries.chat_round_trip(turns_df).collect()
    assert (
        max(row.formatted.count("<s>") for row in formatted_dfs[0].collect())
        < len(turns) / 10
    )

    transcript = "".join(f"{role}\n{text}\n" for _, _, role, text in turns)
    assistant_text = "".join(text for _, _, role, text in turns if role == "assistant")
    formatted_text = format_conversations(turns_df).first().formatted
    assert result[:3] == (conv_id, len(turns), sha256(transcript))
    assert result[3:] == (
        len(assistant_text),
        sha256(assistant_text),
        len(formatted_text),
        1,
    )
