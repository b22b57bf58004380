"""Tests for the ML models, evaluated on holdout data from after the training cutoff."""

from collections import Counter, defaultdict
from datetime import date, datetime

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from funnelspark.operators.scoring import predict_probability
from funnelspark.plans.exports.layouts import LINES, order_export
from funnelspark.plans.exports.sql import ORDER_LINES
from funnelspark.plans.sales.sql import DEAL_MILESTONES
from funnelspark.plans.sales.win_scores import deal_win_scores
from funnelspark.plans.shop import recommendations
from funnelspark.plans.shop.churn import customer_churn_scores
from funnelspark.plans.shop.sql import CUSTOMER_FEATURES_AT_NEW_YEAR
from funnelspark.sources.raw import Sources
from tests.odd_sources import generate_edge_case_tables
from tests.support import compute_roc_auc, to_multiset, make_df, run_sql, write_sources

CUTOFF = date(2025, 1, 1)


def test_win_scores_separate_won_and_lost_deals(spark, data_dir):
    source_dir = str(data_dir / "sf0.01")
    deals = run_sql(source_dir, DEAL_MILESTONES)[1]
    outcomes = {deal[:3]: deal[-1] for deal in deals if deal[3] >= CUTOFF}
    scores = deal_win_scores(spark, source_dir).collect()

    assert to_multiset(row[:3] for row in scores) == to_multiset(outcomes)
    closed_deals = [row for row in scores if outcomes[row[:3]] != "open"]
    assert (
        compute_roc_auc(
            (r.win_probability, outcomes[r[:3]] == "won") for r in closed_deals
        )
        > 0.7
    )


def test_churn_scores_separate_churned_and_retained_customers(spark, data_dir):
    source_dir = str(data_dir / "sf0.01")
    churn_labels = {
        row[:3]: row[3] for row in run_sql(source_dir, CUSTOMER_FEATURES_AT_NEW_YEAR)[1]
    }
    scores = customer_churn_scores(spark, source_dir).collect()

    assert to_multiset(row[:3] for row in scores) == to_multiset(churn_labels)
    assert (
        compute_roc_auc(
            (row.churn_probability, churn_labels[row[:3]]) for row in scores
        )
        > 0.8
    )


@pytest.mark.parametrize("job", [deal_win_scores, customer_churn_scores])
def test_post_cutoff_data_does_not_leak_into_scores(spark, odd_dir, tmp_path, job):
    tables = generate_edge_case_tables(seed=1)
    future_ts = datetime(2032, 1, 1)
    tables["opportunity_events"] += [
        (*event[:5], future_ts, event[6], 1, 1)
        for event in tables["opportunity_events"]
        if event[5]
    ]
    tables["shop_orders"] += [
        (1000 + n, 5, f"later{n}", f"M{n}", datetime(2025, 1, 1), None, 1, future_ts)
        for n in range(20)
    ]
    before = {row[:-1]: row[-1] for row in job(spark, odd_dir).collect()}
    after = {
        row[:-1]: row[-1]
        for row in job(spark, write_sources(tmp_path, **tables)).collect()
    }

    assert before and all(0 <= score <= 1 for score in before.values())
    assert after == pytest.approx(before)


@pytest.mark.parametrize(
    "job",
    [deal_win_scores, customer_churn_scores, recommendations.product_recommendations],
)
def test_empty_sources_produce_no_scores(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_single_class_training_data_predicts_smoothed_prior(spark):
    train_df = make_df(spark, "label boolean, x double", [(True, 0.0), (True, 1.0)])
    scored_df = predict_probability(train_df, train_df.select("x"), "p", ["x"])
    assert to_multiset(scored_df) == to_multiset([(0.0, 0.75), (1.0, 0.75)])


def test_scoring_works_after_observation_in_same_session(spark):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    rows = [(n < 9, "good") for n in range(10)] + [(n < 2, "poor") for n in range(10)]
    train_df = make_df(spark, "label boolean, kind string", rows * 500)

    scored_df = predict_probability(
        train_df, train_df.select("kind").distinct(), "p", [], ["kind"]
    )
    assert dict(scored_df.collect()) == pytest.approx(
        {"good": 0.9, "poor": 0.2}, abs=0.02
    )


@pytest.mark.parametrize("max_examples", [300, 10_000])
def test_model_learns_from_small_scale_numeric_feature(spark, max_examples):
    train_df = spark.range(2000).selectExpr(
        "id % 2 = 0 label", "id % 2 / 1000 x", "'a' kind"
    )
    features_df = train_df.drop("label").distinct()
    scored_df = predict_probability(
        train_df, features_df, "p", ["x"], ["kind"], max_examples
    )
    assert {row.x: row.p for row in scored_df.collect()} == pytest.approx(
        {0: 1, 0.001: 0}, abs=0.15
    )


def test_clustering_stops_on_convergence_and_warns_otherwise(spark, caplog):
    rows = [(f"c{n}", f"{'xy'[n % 2]}{item}", 1) for n in range(6) for item in range(3)]
    purchases_df = make_df(
        spark, "customer_id string, product_id string, lines bigint", rows
    )
    clusters_df = recommendations.cluster_products(purchases_df, tolerance=0)
    assert to_multiset(clusters_df.select("taste_group")) == to_multiset(
        [("x2",), ("y2",)] * 3
    )
    assert "settled" not in caplog.text
    recommendations.cluster_products(purchases_df, tolerance=0, max_passes=1)
    assert "haven't settled" in caplog.text


def test_recommendations_beat_popularity_baseline_on_holdout_purchases(spark, data_dir):
    export = order_export(Sources(spark, str(data_dir / "sf0.1")))
    lines_df = export.entries(LINES, "customer_id", "product_id", "order_date").dropna()
    history, holdout = defaultdict(set), set()
    for line in lines_df.collect():
        if line.order_date < CUTOFF:
            history[line.customer_id].add(line.product_id)
        else:
            holdout.add((line.customer_id, line.product_id))
    popular = [
        p
        for p, _ in Counter(
            p for purchased in history.values() for p in purchased
        ).most_common()
    ]
    baseline = {
        (customer, product)
        for customer, purchased in history.items()
        for product in [
            p for p in popular[: len(purchased) + 10] if p not in purchased
        ][:10]
    }

    purchases_df = recommendations.count_purchases(
        lines_df.where(lines_df.order_date < CUTOFF)
    )
    products_df = recommendations.cluster_products(purchases_df)
    recommended = {
        row[:2]
        for row in recommendations.recommend(purchases_df, products_df, 10).collect()
    }
    assert len(recommended) == len(baseline)
    assert len(recommended & holdout) > 1.15 * len(baseline & holdout)


def test_candidate_pruning_matches_exhaustive_scoring(spark):
    products = [(f"p{n:02}", f"g{n % 4}", 1 + n * 7 % 11) for n in range(30)]
    history = {
        "everything": {product: 1 for product, _, _ in products},
        "nearly everything": {product: 2 for product, _, _ in products[2:]},
        "one group": {"p01": 5, "p05": 1, "p25": 1},
        "mixed": {"p03": 3, "p14": 1, "withdrawn": 4},
        "nothing known": {None: 1},
    }
    cluster_buyers = Counter()
    for _, cluster, buyers in products:
        cluster_buyers[cluster] += buyers
    expected = []
    for customer, purchased in history.items():
        affinity = Counter()
        for product, cluster, _ in products:
            affinity[cluster] += purchased.get(product, 0) / sum(purchased.values())
        scores = {
            product: buyers
            * max(
                affinity[cluster] / cluster_buyers[cluster], 1 / cluster_buyers.total()
            )
            for product, cluster, buyers in products
            if product not in purchased
        }
        top_products = sorted(scores, key=lambda product: (-scores[product], product))[
            :3
        ]
        expected += [
            (customer, p, scores[p], rank) for rank, p in enumerate(top_products, 1)
        ]

    purchases = [
        (customer, *item)
        for customer, purchased in history.items()
        for item in purchased.items()
    ]
    result_df = recommendations.recommend(
        make_df(
            spark, "customer_id string, product_id string, lines bigint", purchases
        ),
        make_df(
            spark, "product_id string, taste_group string, buyers bigint", products
        ),
        per_customer=3,
    )
    assert to_multiset(result_df) == to_multiset(expected)


def test_recommends_only_catalog_products_not_yet_purchased(spark, odd_dir):
    rows = recommendations.product_recommendations(
        spark, odd_dir, per_customer=2
    ).collect()
    purchased = run_sql(
        odd_dir, f"SELECT customer_id, product_id FROM ({ORDER_LINES})"
    )[1]
    catalog = run_sql(odd_dir, "SELECT product_id FROM shop_products")[1]

    assert {row.rank for row in rows} == {1, 2}
    assert len({(row.customer_id, row.rank) for row in rows}) == len(rows)
    for row in rows:
        assert (row.customer_id, row.product_id) not in purchased and (
            row.product_id,
        ) in catalog
