"""Tests for query plan properties that affect performance at scale."""

import pytest
from pyspark.sql import functions as F

from funnelspark.operators import joins
from funnelspark.operators.incremental import append
from funnelspark.operators.joins import lookup
from funnelspark.plans.exports.normal_forms import orders_first_normal_form
from funnelspark.plans.exports.sql import ORDERS_IN_FIRST_NORMAL_FORM
from funnelspark.plans.sales import marts
from funnelspark.plans.sales.checks import KEYED_SOURCES, source_key_duplicates
from funnelspark.plans.sales.facts import build_wide_events
from funnelspark.plans.sales.sql import WIDE_EVENTS
from funnelspark.plans.sales.staging import staged
from funnelspark.plans.shop.feeds import order_feed
from funnelspark.sources.raw import Sources
from funnelspark.streaming.runner import run_stream
from tests.support import assert_matches_sql, get_executed_plan


@pytest.fixture
def nothing_is_small(set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_skew_join_applies_when_lookup_table_is_grouped_by_join_key(
    spark, set_conf, how, nulls_match
):
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    skewed_df = spark.range(0, 6000, numPartitions=6).selectExpr(
        "if(id % 2 = 0, 0, id) key", "id"
    )
    lookup_df = spark.range(3000).groupBy((F.col("id") % 1000).alias("key")).count()

    assert "skew=true" in get_executed_plan(
        lookup(skewed_df, lookup_df, ["key"], how, nulls_match=nulls_match)
    )


def is_marked_for_broadcast(df):
    return "strategy=broadcast" in df._jdf.queryExecution().analyzed().toString()


def test_broadcast_hints_are_based_on_measured_size(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 5000)
    tables = {
        "empty": spark.range(0),
        "small": spark.range(10).selectExpr("id", "string(null) AS text"),
        "many rows": spark.range(100),
        "long text": spark.range(1).selectExpr("repeat('x', 5000) AS text"),
    }
    hinted = joins.broadcast_small_tables(tables)
    assert [name for name in tables if is_marked_for_broadcast(hinted[name])] == [
        "empty",
        "small",
    ]


@pytest.mark.usefixtures("nothing_is_small")
def test_wide_events_match_reference_sql_with_broadcast_disabled(spark, odd_dir):
    wide_df = build_wide_events(Sources(spark, odd_dir))
    assert "Broadcast" not in get_executed_plan(wide_df)
    assert_matches_sql(wide_df, odd_dir, WIDE_EVENTS)


def test_deduplicates_when_keys_exceed_broadcast_limit(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    normalized_df = orders_first_normal_form(spark, odd_dir)
    assert "Broadcast" not in get_executed_plan(normalized_df)
    assert_matches_sql(normalized_df, odd_dir, ORDERS_IN_FIRST_NORMAL_FORM)


def test_year_over_year_pushes_down_date_filter_and_prunes_columns(
    spark, sample_dir, set_conf
):
    set_conf("spark.sql.maxMetadataStringLength", "1000")
    events_df = staged(Sources(spark, sample_dir), "opportunity_events")
    plan = get_executed_plan(marts.year_over_year(events_df))

    assert (
        plan.count("FileScan") == 2
    ), "one scan for the distinct counts and one for the sums"
    assert plan.count("GreaterThanOrEqual(event_timestamp,2023-01-01") == 2
    assert "customer_id" not in plan and "SinglePartition" not in plan


def test_year_over_year_by_dimension_minimizes_shuffled_data(spark, sample_dir):
    wide_df = build_wide_events(Sources(spark, sample_dir))
    plan = get_executed_plan(marts.year_over_year_by_dimension(wide_df))
    _, *shuffles = plan.split("Exchange hashpartitioning")
    (window_stage,) = (stage for stage in shuffles if "Window" in stage)

    assert (
        "Expand" in window_stage
    ), "events are added up per member where split ids are marked"
    assert (
        "xxhash64" not in plan
    ), "a hash would travel with every row and doesn't compress"
    assert "partial_sum" in shuffles[-1], "a hot id shrinks before its first shuffle"


def test_duplicate_key_check_does_not_shuffle_full_rows(spark, sample_dir):
    plan = get_executed_plan(source_key_duplicates(spark, sample_dir))
    shuffles = "".join(line for line in plan.splitlines() if "Exchange" in line)

    assert "business_id" in shuffles
    assert not any(
        column in shuffles for column in ("event_timestamp", "amount", "email")
    )
    assert plan.count("FileScan") == len(KEYED_SOURCES) and "Broadcast" not in plan


def test_stateless_stream_batches_use_adaptive_execution(spark, sample_dir, table):
    plans = []

    def process_batch(batch_df, batch_id):
        plans.append(get_executed_plan(batch_df.groupBy("status").count()))
        append(table, batch_df, batch=batch_id)

    run_stream(Sources(spark, sample_dir).stream("shop_orders"), table, process_batch)
    assert plans and all("AdaptiveSparkPlan" in plan for plan in plans)


@pytest.mark.parametrize("column", ["total_amount", "status"])
def test_current_rows_use_partial_aggregation_before_shuffle(spark, sample_dir, column):
    plan = get_executed_plan(order_feed(Sources(spark, sample_dir)).current(column))
    assert plan.count("Exchange") == 1
    assert "partial_max_by" in plan.partition("Exchange")[2]
