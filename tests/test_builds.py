"""Multi-table builds: warehouse state after successful and failed runs."""

from collections import Counter

import pytest

from funnelspark.errors import BuildError
from funnelspark.plans.exports import normal_forms
from funnelspark.plans.exports import sql as exports_sql
from funnelspark.plans.models import Model, run_models
from funnelspark.plans.sales import access, checks, staging, star
from funnelspark.plans.sales import sql as sales_sql
from funnelspark.plans.shop import sql as shop_sql
from funnelspark.plans.shop.daily_run import shop_daily_run
from funnelspark.sources.table import Warehouse
from tests.support import (
    assert_matches_sql,
    to_multiset,
    append_source_file,
    run_sql,
    write_sources,
)


def test_failed_model_skips_only_downstream_models(spark, warehouse_dir):
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.store("child", spark.range(7, 8))
    models = [
        Model("broken", lambda: spark.range(1).select("no_such_column")),
        Model("child", lambda df: df, ["broken"]),
        Model("grandchild", lambda df: df, ["child"]),
        Model("sound", lambda: spark.range(1)),
    ]
    broken, child, grandchild, independent = run_models(warehouse, models)

    assert broken.error and not independent.error
    assert child.started_at is None and grandchild.started_at is None
    assert to_multiset(warehouse.read("child")) == to_multiset([(7,)])
    assert to_multiset(warehouse.read("sound")) == to_multiset([(0,)])


def test_rerun_completes_interrupted_star_build(
    spark, odd_dir, warehouse_dir, stop_at_commit
):
    warehouse = Warehouse(spark, warehouse_dir)
    stop_at_commit("dim_customer", 1)
    with pytest.raises(BuildError, match="dim_customer failed"):
        star.star_schema_build(spark, odd_dir, warehouse_dir)
    assert warehouse.table("dim_stage").exists()
    assert not warehouse.table(star.FACT_TABLE).exists()

    star.star_schema_build(spark, odd_dir, warehouse_dir)
    assert_matches_sql(warehouse.read(star.FACT_TABLE), odd_dir, sales_sql.EVENT_FACT)
    assert_matches_sql(warehouse.read("mart_funnel_long"), odd_dir, sales_sql.FUNNEL)
    assert_matches_sql(
        warehouse.read("mart_yoy_comparison"), odd_dir, sales_sql.YEAR_OVER_YEAR
    )
    reconciled_df = checks.warehouse_reconciliation(spark, odd_dir, warehouse_dir)
    assert_matches_sql(reconciled_df, odd_dir, sales_sql.MONTHLY_RECONCILIATION)

    # Data tests run against the stored tables, so they detect corruption after the build.
    warehouse.store("dim_stage", warehouse.read("dim_stage").limit(0))
    results_df = checks.star_data_tests(spark, odd_dir, warehouse_dir)
    fk_result = results_df.where(
        "column_name = 'stage_key' AND test = 'relationships'"
    ).first()
    assert (
        fk_result.failures
        == warehouse.read(star.FACT_TABLE).dropna(subset="stage_key").count()
        > 0
    )


def test_dimension_rebuild_updates_fact_foreign_keys(spark, tmp_path, warehouse_dir):
    rows = [{"branch_id": "west"}]
    sources = write_sources(tmp_path, branches=rows, opportunity_events=rows)
    assert (
        star.fact_opportunity_events(spark, sources, warehouse_dir).first().branch_key
        == 1
    )

    append_source_file(tmp_path, "branches", [{"branch_id": "east"}])
    star.dim_branch(spark, sources, warehouse_dir)
    assert Warehouse(spark, warehouse_dir).read(star.FACT_TABLE).first().branch_key == 2


def test_staging_view_includes_late_arriving_files(spark, tmp_path):
    sources = write_sources(tmp_path, opportunity_events=[{"event_id": " early "}])
    staging.stg_opportunity_events(spark, sources)
    append_source_file(tmp_path, "opportunity_events", [{"event_id": "late\t "}])

    view_df = spark.sql("SELECT event_id, contract_amount FROM stg_opportunity_events")
    assert to_multiset(view_df) == to_multiset([("early", 0), ("late\t", 0)])


def test_union_of_clean_and_quarantined_events_matches_source(
    spark, sample_dir, warehouse_dir
):
    checks.event_quarantine(spark, sample_dir, warehouse_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    clean_df = warehouse.read("events_clean")
    quarantined_df = warehouse.read("events_quarantine")

    assert clean_df.count() > quarantined_df.count() > 0
    combined_df = clean_df.unionByName(quarantined_df.drop("failed_columns"))
    staged_df = staging.STAGING_SOURCES["opportunity_events"].apply(combined_df)
    assert_matches_sql(staged_df, sample_dir, sales_sql.STAGED_EVENTS)


@pytest.mark.parametrize(
    ("viewer", "seen"), [("top", "ab"), ("mid", "bc"), ("ghost", "")]
)
def test_row_level_access_is_limited_to_self_and_direct_reports(
    spark, tmp_path, viewer, seen
):
    managers = {"top": "ghost", "mid": "top", "low": "mid"}
    owners = {"a": "top", "b": "mid", "c": "low", "d": "ghost"}
    sources = write_sources(
        tmp_path,
        sales_persons=[
            {"sales_person_id": p, "manager_id": m} for p, m in managers.items()
        ],
        opportunity_events=[
            {"event_id": e, "sales_person_id": p} for e, p in owners.items()
        ],
    )
    visible_df = access.events_row_level_access(spark, sources, viewer_id=viewer)
    assert sorted(row.event_id for row in visible_df.collect()) == list(seen)


def test_daily_run_writes_audit_log_and_preserves_marts_on_empty_source(
    spark, odd_dir, empty_dir, warehouse_dir
):
    warehouse = Warehouse(spark, warehouse_dir)
    entries = shop_daily_run(spark, odd_dir, warehouse_dir).collect()
    audit_log = {(entry.model, entry.action): entry for entry in entries}
    queries = {
        "stg_orders": shop_sql.CURRENT_ORDERS,
        "mart_orders": f"FROM ({shop_sql.CURRENT_ORDERS}) WHERE customer_id NOT LIKE 'TEST%'",
        "mart_daily_sales": shop_sql.DAILY_SALES,
    }
    assert len(entries) == 7
    for model, query in queries.items():
        start = audit_log[model, "start"]
        end = audit_log[model, "end"]
        assert end.record_count == len(run_sql(odd_dir, query)[1])
        assert start.record_count is start.seconds is None and end.seconds >= 0
        assert (
            start.logged_at <= end.logged_at <= audit_log["run", "completed"].logged_at
        )

    with pytest.raises(BuildError, match="source is empty"):
        shop_daily_run(spark, empty_dir, warehouse_dir)
    assert_matches_sql(
        warehouse.read("mart_daily_sales"), odd_dir, shop_sql.DAILY_SALES
    )
    action_counts = Counter(
        entry.action for entry in warehouse.read("audit_log").collect()
    )
    assert action_counts == {
        "start": 4,
        "end": 3,
        "completed": 1,
        "failed": 2,
        "skipped": 2,
    }


def test_normalized_order_tables_join_back_to_order_lines(
    spark, odd_dir, warehouse_dir
):
    normal_forms.orders_normalize(spark, odd_dir, warehouse_dir)
    tables = Warehouse(spark, warehouse_dir).schema("order_export")

    lines_df = tables.read("order_detail").join(tables.read("order_header"), "order_id")
    assert not {"subtotal", "total_amount", "customer_name", "product_name"} & set(
        lines_df.columns
    )
    query = f"SELECT {', '.join(lines_df.columns)} FROM ({exports_sql.ORDER_LINES})"
    assert_matches_sql(lines_df, odd_dir, query)
    malformed_orders_query = f"""
        SELECT DISTINCT * FROM packed_orders
        ANTI JOIN ({exports_sql.EXPORTED_ORDERS}) USING (order_id)
    """
    assert_matches_sql(tables.read("quarantine"), odd_dir, malformed_orders_query)


def test_normalized_shipment_tables_join_back_to_entries(spark, odd_dir, warehouse_dir):
    normal_forms.shipments_normalize(spark, odd_dir, warehouse_dir)
    tables = Warehouse(spark, warehouse_dir).schema("shipment_export")

    entries_df = tables.read("shipment_detail").join(
        tables.read("shipment"), "shipment_id"
    )
    entries_sql = (
        f"({exports_sql.SHIPMENTS_IN_FIRST_NORMAL_FORM}) WHERE entry_no IS NOT NULL"
    )
    assert_matches_sql(
        entries_df,
        odd_dir,
        f"SELECT {', '.join(entries_df.columns)} FROM {entries_sql}",
    )

    prefectures_df = tables.read("prefecture").withColumnRenamed("name", "prefecture")
    warehouses_df = tables.read("warehouse").join(
        prefectures_df, "prefecture_id", "left"
    )
    latest_warehouses_query = f"""
        SELECT DISTINCT ON (warehouse_id)
            warehouse_id, warehouse_name AS name, warehouse_prefecture AS prefecture
        FROM {entries_sql} AND warehouse_id IS NOT NULL
        ORDER BY last_updated_date DESC NULLS LAST, shipment_id DESC, entry_no DESC
    """
    assert_matches_sql(
        warehouses_df.drop("prefecture_id"), odd_dir, latest_warehouses_query
    )
