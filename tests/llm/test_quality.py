"""Tests that the label model recovers labeller accuracies and the scorer agrees with held-out labels."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from funnelspark.llm.quality import fit_quality_model, score_quality
from funnelspark.llm.queries import read_corpus_table
from funnelspark.llm.weak_labels import (
    SparseFeatures,
    estimate_accuracies,
    fit_linear_scorer,
    sigmoid,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import compute_roc_auc


@pytest.fixture(scope="module")
def corpus(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.01")
    labels_df = read_corpus_table(spark, corpus_dir, "labels")
    return read_corpus_table(spark, corpus_dir, "documents").join(
        labels_df, "doc_id", "left"
    )


@pytest.fixture(scope="module")
def model(corpus):
    return fit_quality_model(corpus.where(F.col("quality").isNull()))


def test_estimates_accuracies_without_ground_truth():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.8])
    true_labels = rng.choice([-1, 1], (50_000, 1), p=[0.2, 0.8])
    votes = np.where(rng.random((50_000, 5)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.6
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    estimated = estimate_accuracies(patterns, counts, np.full(5, 0.75))
    assert estimated == pytest.approx(accuracies, abs=0.015)


def test_linear_scorer_fits_soft_targets():
    features = SparseFeatures(np.array([0, 1, 3]), np.array([0, 0, 1]), np.ones(3))
    weights = fit_linear_scorer(
        features, 2, np.array([0.1, 0.8]), np.array([1e9, 500]), 0.01
    )
    assert sigmoid(features.margins(weights)) == pytest.approx([0.1, 0.8], abs=0.01)


def test_scores_agree_with_held_out_labels(corpus, model):
    scored_rows = score_quality(corpus.dropna(subset=["quality"]), model).collect()
    assert (
        compute_roc_auc((row.quality_score, row.quality == 1) for row in scored_rows)
        > 0.85
    )
    assert np.mean([row.keep == (row.quality == 1) for row in scored_rows]) > 0.93


def test_handles_edge_case_rows(spark, corpus, model):
    high_quality_text = (
        corpus.where("quality = 1 AND n_chars > 2000").orderBy("doc_id").first().text
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, high_quality_text),
        (None, high_quality_text),
        (9, f"{high_quality_text} " * 300),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows), "keep", "votes")
    scored_rows = score_quality(docs_df, model).collect()
    assert list(scored_rows[0].asDict()) == [
        "doc_id",
        "text",
        "votes",
        "quality_score",
        "keep",
    ]
    assert [row[-2:] for row in scored_rows[:3]] == [(0.0, False)] * 3
    assert scored_rows[-3] == scored_rows[-2]
    assert scored_rows[-1].quality_score == pytest.approx(
        scored_rows[-2].quality_score, abs=0.01
    )


def test_handles_empty_corpus(spark):
    untrained_model = fit_quality_model(make_documents_df(spark, []))
    assert not untrained_model.weights.any()
    assert score_quality(make_documents_df(spark, []), untrained_model).count() == 0
