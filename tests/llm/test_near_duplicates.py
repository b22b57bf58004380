"""Test near-duplicate detection against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from funnelspark.llm.arrays import splitmix64
from funnelspark.llm.components import connected_components
from funnelspark.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from funnelspark.llm.superminhash import ShingleSets, compute_signatures
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset, make_df


def get_shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def reference_near_duplicates(rows):
    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    candidates = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if shingles and doc_id is not None
    ]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(candidates, 2)
        if 175 * len(x & y) >= 75 * (len(x) + len(y))
    ]
    group_ids = reference_connected_components({doc_id for doc_id, _ in rows}, edges)
    return [
        (doc_id, len(shingles), group_ids[doc_id], group_ids[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    ]


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"x{rng.random()}"
    return " ".join(words)


def test_signatures_match_reference_without_early_stopping():
    hashes = splitmix64(np.arange(140, dtype=np.uint64))
    num_slots = 16
    shingle_sets = ShingleSets(hashes, np.array([0, 1, 4, 20, 140]))
    for row, signature in enumerate(compute_signatures(shingle_sets, num_slots)):
        min_hashes = [2**64] * num_slots
        for seed in shingle_sets[row].reshape(-1, 1):
            order = list(range(num_slots))
            for rank in range(num_slots):
                draw = int((seed := splitmix64(seed))[0])
                swap_index = rank + ((draw >> 32) * (num_slots - rank) >> 32)
                order[rank], order[swap_index] = order[swap_index], order[rank]
                min_hashes[order[rank]] = min(
                    min_hashes[order[rank]], rank << 32 | draw % 2**32
                )
        assert signature.tolist() == [value % 2**16 for value in min_hashes]


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    elements = splitmix64(np.arange(2000 * 40, dtype=np.uint64)).reshape(2000, 40)
    signatures_a, signatures_b = (
        compute_signatures(ShingleSets(subset.ravel(), np.arange(2001) * 35), 128)
        for subset in (elements[:, :35], elements[:, 5:])
    )
    estimates = (signatures_a == signatures_b).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.75, abs=0.003)
    assert estimates.var() < 0.65 * (0.75 * 0.25 / 128)


def test_finds_connected_components_across_tasks(spark):
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(300)] + [(2000, n) for n in range(1000, 1150)]
    edges += [(rng.randrange(400, 700), rng.randrange(400, 700)) for _ in range(150)]
    result_df = connected_components(
        make_df(spark, "a long, b long", edges), links_per_task=150
    )
    assert to_multiset(result_df) == to_multiset(
        reference_connected_components(
            {n for edge in edges for n in edge}, edges
        ).items()
    )


def test_groups_match_pairwise_reference_with_small_blocks(spark, sample_dir):
    rng = random.Random(2)
    base_text = generate_text(rng, 100)
    shared_prefix = generate_text(rng, 60)
    long_text = generate_text(rng, 30_000)
    chain_words = generate_text(rng, 400).split()
    threshold_words = [f"e{n}" for n in range(13)]
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "a b c", "A\tb  c", "É", "é"]
    texts += [long_text, apply_random_edits(rng, long_text, 9)]
    texts += [apply_random_edits(rng, base_text, rng.randint(1, 4)) for _ in range(150)]
    texts += [
        f"{shared_prefix} {generate_text(rng, rng.randint(5, 30))}" for _ in range(100)
    ]
    texts += [" ".join(chain_words[i : i + 100]) for i in range(0, 300, 12)]
    texts += [" ".join(threshold_words[:length]) for length in (7, 8, 13)] + [
        generate_text(rng, 20)
    ] * 100
    texts += [text for (text,) in read_sample_rows(sample_dir, "documents", "text")]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts),
        (None, base_text),
        (5, texts[5]),
        (6, texts[7]),
        (8, None),
    ]
    result_df = find_near_duplicate_groups(
        make_documents_df(spark, rows), block_bytes=8000
    )
    assert to_multiset(result_df) == to_multiset(reference_near_duplicates(rows))


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (3, "a b"),
        (2, "A B"),
        (2, "A B"),
        (4, None),
        (5, None),
        (None, "a b"),
        (6, "c"),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "kept", "row", "id"
    )
    expected = [(2, "A B"), (4, None), (5, None), (None, "a b"), (6, "c")]
    assert to_multiset(drop_near_duplicates(docs_df)) == to_multiset(
        (*row, "mine", "mine", "mine") for row in expected
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).count() == 0
