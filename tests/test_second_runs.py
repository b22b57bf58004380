"""Tests for jobs that run against existing warehouse, source or session state."""

from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from funnelspark.errors import DataQualityError
from funnelspark.plans.exports import normal_forms
from funnelspark.plans.exports.layouts import LINES
from funnelspark.plans.loads import masters, orders
from funnelspark.plans.models import Model, build_models
from funnelspark.plans.sales import access, staging
from funnelspark.plans.shop import daily_run
from funnelspark.plans.shop.monitoring import Monitor, run_monitors
from funnelspark.sources.table import Warehouse
from tests.support import (
    to_multiset,
    append_source_file,
    make_df,
    make_packed_columns,
    write_sources,
)


def make_order_with_destination(order_id, code, name):
    lines = make_packed_columns(
        LINES, 1, warehouse_ids="W", warehouse_prefectures="Tokyo"
    )
    address = {"address_id": order_id, "prefecture_code": code, "prefecture_name": name}
    return {"order_id": order_id, **address, **lines}


def test_warehouse_keeps_prefecture_after_rename_and_key_reassignment(
    spark, tmp_path, warehouse_dir
):
    export_schema = Warehouse(spark, warehouse_dir).schema("order_export")

    def get_warehouse_prefectures():
        warehouses_df = export_schema.read("warehouse").drop("name")
        joined_df = warehouses_df.join(
            export_schema.read("prefecture"), "prefecture_id"
        )
        return to_multiset(joined_df.select("prefecture_id", "code", "name"))

    order_rows = [
        make_order_with_destination("1", "13", "Tokyo"),
        make_order_with_destination("2", "13", "Tokio"),
    ]
    source_dir = write_sources(tmp_path, packed_orders=order_rows)
    normal_forms.normalized_warehouses(spark, source_dir, warehouse_dir)
    assert get_warehouse_prefectures() == to_multiset([("PREF001", "13", "Tokio")])

    append_source_file(
        tmp_path, "packed_orders", [make_order_with_destination("3", "01", "Hokkaido")]
    )
    normal_forms.normalized_addresses(spark, source_dir, warehouse_dir)
    assert get_warehouse_prefectures() == to_multiset([("PREF002", "13", "Tokio")])


def test_current_product_dimension_reflects_new_load(spark, tmp_path, warehouse_dir):
    def make_product_rows(load_no):
        change = {
            "change_seq": load_no,
            "load_no": load_no,
            "updated_at": datetime(2024, load_no, 1),
        }
        return [{"product_id": "p", "price": load_no, **change}]

    source_dir = write_sources(tmp_path, shop_products=make_product_rows(1))
    assert (
        masters.dim_products_current(spark, source_dir, warehouse_dir).first().price
        == 1
    )
    append_source_file(tmp_path, "shop_products", make_product_rows(2))
    assert (
        masters.dim_products_current(spark, source_dir, warehouse_dir).first().price
        == 2
    )


@pytest.mark.parametrize(
    "job", [masters.customer_replica_sync, masters.customer_snapshot_check]
)
def test_late_rows_in_committed_load_require_full_refresh(
    spark, tmp_path, warehouse_dir, job
):
    def make_customer_rows(change_seq):
        change = {
            "change_seq": change_seq,
            "load_no": 1,
            "updated_at": datetime(2024, 1, 1),
        }
        return [{"customer_id": f"c{change_seq}", **change}]

    source_dir = write_sources(tmp_path, shop_customers=make_customer_rows(1))
    job(spark, source_dir, warehouse_dir)
    append_source_file(tmp_path, "shop_customers", make_customer_rows(2))
    with pytest.raises(DataQualityError, match="load 1 has grown"):
        job(spark, source_dir, warehouse_dir)
    job(spark, source_dir, warehouse_dir, full_refresh=True)
    assert job(spark, source_dir, warehouse_dir).count() == 2


def test_full_refresh_ingests_late_rows_in_committed_load(
    spark, tmp_path, warehouse_dir
):
    initial_rows, late_rows = (
        [{"change_seq": n, "load_no": 1, "order_id": str(n)}] for n in (1, 2)
    )
    source_dir = write_sources(tmp_path, shop_orders=initial_rows)
    orders.orders_incremental_merge(spark, source_dir, warehouse_dir)
    append_source_file(tmp_path, "shop_orders", late_rows)
    repairs_df = orders.orders_full_refresh(spark, source_dir, warehouse_dir).select(
        "order_id", "repair"
    )
    assert to_multiset(repairs_df) == to_multiset([("1", "same"), ("2", "added")])


def test_killed_run_leaves_start_event_in_audit_log(
    spark, odd_dir, warehouse_dir, monkeypatch
):
    def raise_system_exit(*_):
        raise SystemExit

    monkeypatch.setattr(daily_run, "require_rows", raise_system_exit)
    with pytest.raises(SystemExit):
        daily_run.shop_daily_run(spark, odd_dir, warehouse_dir)
    audit_df = Warehouse(spark, warehouse_dir).read("audit_log")
    assert to_multiset(audit_df.select("model", "action")) == to_multiset(
        [("stg_orders", "start")]
    )


def test_join_settings_apply_to_all_models_in_unconfigured_session(
    spark, warehouse_dir
):
    session = spark.newSession()
    conf_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    observed_values = []
    assert session.conf.get(conf_key) == "false"

    def build(*_):
        observed_values.append(session.conf.get(conf_key))
        return session.range(1)

    build_models(
        Warehouse(session, warehouse_dir), [Model("a", build), Model("b", build, ["a"])]
    )
    assert observed_values == ["true", "true"]


def test_views_use_declared_schema_and_include_new_files(spark, tmp_path):
    source_path = tmp_path / "crm_customers.parquet"
    source_path.mkdir()
    pq.write_table(
        pa.table({"customer_id": [" c1 "], "undeclared": [1]}),
        source_path / "0.parquet",
    )
    staged_df = staging.stg_customers(spark, str(tmp_path))
    assert to_multiset(staged_df) == to_multiset([("c1", *[None] * 7)])
    assert {dtype for _, dtype in staged_df.dtypes} == {"string"}
    access.customers_masked_view(spark, str(tmp_path))

    # The email address is synthetic.
    append_source_file(
        tmp_path, "crm_customers", [{"customer_id": "c2", "email": "Jo@Mail.example"}]
    )
    expected_emails = {
        "stg_customers": "jo@mail.example",
        "customers_masked": "***@Mail.example",
    }
    for view, email in expected_emails.items():
        view_df = spark.table(view).select("customer_id", "email")
        assert to_multiset(view_df) == to_multiset([("c1", None), ("c2", email)])


def test_schema_monitor_detects_drift_from_previous_run(spark, table):
    def run_schema_monitor(schema):
        results_df = run_monitors(
            table, {"mart": make_df(spark, schema, [])}, [Monitor("mart", "schema")]
        )
        return tuple(results_df.select("observed", "is_anomaly").first())

    assert run_schema_monitor("same int, gone int, retyped int") == (0, False)
    assert run_schema_monitor("retyped string, same int, new int") == (3, True)
    assert run_schema_monitor("same int, retyped string, new int") == (0, False)
    assert table.read().count() == 3
