"""Tests that small incremental loads into large tables have low write amplification."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from funnelspark.plans.loads import masters, orders
from funnelspark.streaming import shop
from tests.support import append_source_file, write_sources

KEY_COLUMNS = {
    "shop_orders": "order_id",
    "shop_customers": "customer_id",
    "shop_products": "product_id",
}

# Expected rows written per changed key for each job. SCD Type 2 jobs also close the previous
# version, and the streaming one additionally writes a change log row.
JOBS = {
    orders.orders_incremental_merge: 1,
    orders.orders_delete_insert: 1,
    masters.customer_replica_sync: 1,
    masters.customer_snapshot_check: 2,
    masters.customer_snapshot_timestamp: 2,
    shop.stream_orders_upsert: 1,
    shop.stream_product_history: 3,
}


def make_change_records(key_column, load_no, ids):
    values = {
        "city": f"city {load_no}",
        "price": load_no,
        "updated_at": datetime(2024, load_no, 1),
    }
    return [
        {key_column: f"K{n}", "change_seq": load_no * 10**6 + n, "load_no": load_no}
        | values
        for n in ids
    ]


def count_stored_rows(directory):
    return sum(
        pq.read_metadata(file).num_rows
        for file in Path(directory).rglob("part-*.parquet")
    )


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_sparse_updates_do_not_rewrite_unchanged_rows(
    spark, tmp_path, warehouse_dir, job
):
    initial_load = {
        name: make_change_records(key, 1, range(10_000))
        for name, key in KEY_COLUMNS.items()
    }
    source_dir = write_sources(tmp_path, **initial_load)
    job(spark, source_dir, warehouse_dir)
    initial_row_count = count_stored_rows(warehouse_dir)

    for name, key in KEY_COLUMNS.items():
        append_source_file(
            tmp_path, name, make_change_records(key, 2, range(0, 10_000, 200))
        )
    result_df = job(spark, source_dir, warehouse_dir)
    assert count_stored_rows(warehouse_dir) - initial_row_count == 50 * JOBS[job]
    assert result_df.count() == (10_050 if "valid_to" in result_df.columns else 10_000)
