"""Interrupted and incremental loads and streams produce the same results as a single full run."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from funnelspark.plans.loads import masters, orders
from funnelspark.plans.loads import sql as loads_sql
from funnelspark.plans.sales import sql as sales_sql
from funnelspark.sources.table import Warehouse
from funnelspark.streaming import sales, shop
from funnelspark.streaming import sql as streaming_sql
from tests.odd_sources import generate_edge_case_tables
from tests.support import assert_matches_sql, append_source_file, write_sources

TABLES = generate_edge_case_tables(seed=2)
CHANGE_FEEDS = ("shop_orders", "shop_customers", "shop_products")
STREAMING_SOURCES = ("opportunity_events", "shop_orders", "shop_products")

LOADS = {
    "orders_merged": (orders.orders_incremental_merge, loads_sql.MERGED_ORDERS),
    "orders_appended": (orders.orders_incremental_append, loads_sql.APPENDED_ORDERS),
    "orders_redelivered": (orders.orders_delete_insert, loads_sql.REDELIVERED_ORDERS),
    "daily_customer_orders": (
        orders.daily_customer_orders_incremental,
        loads_sql.DAILY_CUSTOMER_ORDERS,
    ),
    "customer_replica": (masters.customer_replica_sync, loads_sql.CUSTOMER_REPLICA),
    "customer_history_by_check": (
        masters.customer_snapshot_check,
        loads_sql.CUSTOMER_HISTORY_BY_CHECK,
    ),
}

STREAMS = {
    "streamed_orders": (shop.stream_orders_upsert, streaming_sql.UPSERTED_ORDERS),
    "changes": (shop.stream_product_history, streaming_sql.COMPLETE_PRODUCT_HISTORY),
    "fact_opportunity_events": (sales.stream_fact_events, sales_sql.EVENT_FACT),
    "streamed_daily_stage_counts": (
        sales.stream_daily_stage_counts,
        streaming_sql.DAILY_STAGE_COUNTS,
    ),
    "streamed_funnel": (sales.stream_funnel, sales_sql.FUNNEL),
    "counted_events": (sales.stream_funnel, sales_sql.FUNNEL),
}


def get_feed_rows(*load_numbers):
    return {
        name: [row for row in TABLES[name] if row[1] in load_numbers]
        for name in CHANGE_FEEDS
    }


@pytest.mark.parametrize("table_name", LOADS)
def test_interrupted_load_resumes_from_last_commit(
    spark, tmp_path, warehouse_dir, stop_at_commit, table_name
):
    job, expected_sql = LOADS[table_name]
    table = Warehouse(spark, warehouse_dir).table(table_name)
    source_dir = write_sources(tmp_path, **get_feed_rows(1, 2))

    stop_at_commit(table_name, 2)
    with pytest.raises(InterruptedError):
        job(spark, source_dir, warehouse_dir)
    assert table.last_batch() == 1

    for name, rows in get_feed_rows(5).items():
        append_source_file(tmp_path, name, rows)
    assert_matches_sql(job(spark, source_dir, warehouse_dir), source_dir, expected_sql)

    content_before_rerun = table.content()
    job(spark, source_dir, warehouse_dir)
    assert table.content() == content_before_rerun


def test_incremental_snapshot_extends_history_built_in_one_pass(
    spark, tmp_path, warehouse_dir
):
    source_dir = write_sources(tmp_path, **get_feed_rows(1, 2))
    masters.dim_products_current(spark, source_dir, warehouse_dir)
    append_source_file(tmp_path, "shop_products", get_feed_rows(5)["shop_products"])

    history_df = masters.product_snapshot_check(spark, source_dir, warehouse_dir)
    assert_matches_sql(history_df, source_dir, loads_sql.PRODUCT_HISTORY)


@pytest.mark.parametrize("table_name", STREAMS)
def test_stream_recovers_from_failure_between_commit_and_checkpoint(
    spark, tmp_path, warehouse_dir, stop_at_commit, table_name
):
    job, expected_sql = STREAMS[table_name]
    source_dir = write_sources(
        tmp_path, **TABLES | {name: TABLES[name][::3] for name in STREAMING_SOURCES}
    )

    def append_source_slice(offset):
        for name in STREAMING_SOURCES:
            append_source_file(tmp_path, name, TABLES[name][offset::3])

    append_source_slice(1)
    stop_at_commit(table_name, 2, committed=True)
    with pytest.raises(Exception, match="stopped by the test"):
        job(spark, source_dir, warehouse_dir, files_per_batch=1)

    append_source_slice(2)
    assert_matches_sql(
        job(spark, source_dir, warehouse_dir, files_per_batch=1),
        source_dir,
        expected_sql,
    )


def test_running_stream_ingests_new_files(spark, tmp_path, warehouse_dir):
    source_dir = write_sources(tmp_path, **get_feed_rows(1))
    table = Warehouse(spark, warehouse_dir).table("streamed_orders")

    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 120
        while not table.has_batch(batch_id):
            assert time.monotonic() < deadline and not stream_future.done()
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        job = shop.stream_orders_upsert
        stream_future = pool.submit(
            job, spark, source_dir, warehouse_dir, every_seconds=1
        )
        try:
            wait_for_batch(0)
            append_source_file(
                tmp_path, "shop_orders", get_feed_rows(2, 5)["shop_orders"]
            )
            wait_for_batch(1)
            spark.streams.active[0].processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_matches_sql(
        stream_future.result(), source_dir, streaming_sql.UPSERTED_ORDERS
    )
