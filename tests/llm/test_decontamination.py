"""Test FM-index decontamination against a brute-force n-gram scan."""

import random
import re
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from funnelspark.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_spans,
)
from funnelspark.llm.fm_index import FMIndex, suffix_array
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, make_df

WORD_PATTERN = re.compile(r"[A-Za-z0-9\x80-\U0010ffff]+")


def make_benchmark_df(spark, rows):
    return make_df(spark, "item_id long, text string", rows)


def tokenize_lowercase(text):
    return [word.encode().lower() for word in WORD_PATTERN.findall(text or "")]


def reference_contamination_scan(text, items, window):
    words = tokenize_lowercase(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in items:
        item = tokenize_lowercase(item)
        size = min(window, len(item))
        ngrams = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} - {()}
        for i in range(len(words)):
            if tuple(words[i : i + size]) in ngrams:
                hit_positions.update(range(i, i + size))
                item_ids.add(item_id)
    runs = groupby(
        enumerate(WORD_PATTERN.finditer(text or "")), lambda x: x[0] in hit_positions
    )
    runs = [[match for _, match in run] for is_hit, run in runs if is_hit]
    spans = [(run[0].start(), run[-1].end()) for run in runs]
    return len(words), len(hit_positions), sorted(map(str, item_ids - {None})), spans


@pytest.mark.parametrize("alphabet", [1, 2, 5, 3000])
@pytest.mark.parametrize("length", [1, 63, 64, 500])
def test_fm_index_locates_all_occurrences(alphabet, length):
    rng = np.random.default_rng(length)
    text = rng.integers(1, alphabet + 1, length)
    terminated_text = [*text.tolist(), 0]
    assert suffix_array(np.array(terminated_text)).tolist() == sorted(
        range(length + 1), key=lambda i: terminated_text[i:]
    )
    index = FMIndex(text)
    starts = rng.integers(0, length, 20)
    lengths = np.minimum(rng.integers(1, 6, 20), length - starts)
    for start, size, first, count in zip(
        starts, lengths, *index.search(text, starts, lengths)
    ):
        pattern = terminated_text[start : start + size]
        expected = [
            i for i in range(length) if terminated_text[i : i + size] == pattern
        ]
        assert sorted(index.locate(np.arange(first, first + count))) == expected


@pytest.mark.parametrize(("window", "shard_bytes"), [(10, 2**20), (3, 3000)])
def test_contamination_matches_reference_scan(spark, window, shard_bytes):
    rng = random.Random(window)
    items = [
        (item_id, generate_text(rng, rng.randint(2, 30), 50)) for item_id in range(12)
    ]
    items += [(100, items[3][1]), items[4], (None, "ONE")]
    items += [(101, None), (102, "..."), (103, "çödé 😀")]
    texts = [*EDGE_CASE_TEXTS, generate_text(rng, 30_000, 50), "w1 " * 3000]
    for _ in range(80):
        leaked_words = rng.choice(items[:12])[1].upper().split()[rng.randint(0, 3) :]
        texts.append(
            f"é {generate_text(rng, rng.randint(0, 40), 50)} {', '.join(leaked_words)}"
        )
    rows = [*enumerate(texts), (None, texts[-1]), (9, texts[9])]
    result = find_contamination(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, items),
        window,
        shard_bytes,
    )
    result = result.collect()
    assert to_multiset(row[:2] for row in result) == to_multiset(rows)
    assert [row[2:] for row in result] == [
        reference_contamination_scan(row.text, items, window) for row in result
    ]


def test_matches_do_not_cross_document_boundaries(spark):
    docs_df = make_documents_df(spark, [(1, "a b"), (2, "c d")]).coalesce(1)
    assert (
        drop_contaminated(docs_df, make_benchmark_df(spark, [(1, "b c")])).count() == 2
    )


def test_removes_contaminated_spans(spark):
    docs_df = make_documents_df(
        spark, [(1, "😀 a B, c! keep a b"), (2, "clean"), (3, None)]
    )
    result_df = find_contamination(
        docs_df, make_benchmark_df(spark, [(1, "a b c")]), window=2
    )
    cleaned_df = result_df.select(
        "doc_id", remove_spans(F.col("text"), F.col("removal_spans"))
    )
    assert to_multiset(cleaned_df) == to_multiset(
        [(1, "😀 ! keep "), (2, "clean"), (3, None)]
    )


def test_drop_contaminated_preserves_conflicting_columns(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [(1, "a b"), (2, "b a")]), "n_hit", "others"
    )
    cleaned_df = drop_contaminated(docs_df, make_benchmark_df(spark, [(1, "a b")]))
    assert cleaned_df.columns == docs_df.columns
    assert to_multiset(cleaned_df) == to_multiset([(2, "b a", "mine", "mine")])


def test_empty_tables(spark):
    assert (
        drop_contaminated(
            make_documents_df(spark, [(1, "a")]), make_benchmark_df(spark, [])
        ).count()
        == 1
    )
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a")])
        ).count()
        == 0
    )
