"""Accuracy of sketch-based approximate aggregates against exact results."""

from bisect import bisect_left, bisect_right

import pytest

from funnelspark.plans.sales import estimates
from funnelspark.plans.sales.sql import CONTRACT_SIZES, EXACT_CUSTOMER_REACH
from tests.support import run_sql


@pytest.fixture(params=["sample", "odd"])
def sources(request, data_dir, odd_dir):
    return odd_dir if request.param == "odd" else str(data_dir / "sf0.1")


def test_customer_reach_is_within_five_percent(spark, sources):
    exact = {row[:2]: row[2:] for row in run_sql(sources, EXACT_CUSTOMER_REACH)[1]}
    estimated = estimates.approx_customer_reach(spark, sources).collect()

    assert len(estimated) == len(exact)
    for month, branch, row_count, customer_count in estimated:
        assert row_count == exact[month, branch][0]
        assert customer_count == pytest.approx(exact[month, branch][1], rel=0.05)


def test_percentiles_are_observed_values_within_rank_tolerance(spark, sources):
    amounts_by_month = dict(run_sql(sources, CONTRACT_SIZES)[1])
    estimated = estimates.approx_contract_percentiles(spark, sources).collect()

    assert len(estimated) == len(amounts_by_month)
    for row in estimated:
        amounts = amounts_by_month[row.year_month]
        assert row.contract_count == len(amounts)
        for name, quantile in estimates.PERCENTILES.items():
            assert row[name] in amounts
            assert (
                bisect_left(amounts, row[name]) <= (quantile + 0.001) * len(amounts) + 1
            )
            assert (
                bisect_right(amounts, row[name])
                >= (quantile - 0.001) * len(amounts) - 1
            )
