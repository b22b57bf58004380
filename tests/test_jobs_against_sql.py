"""Compare jobs with exact results to their reference SQL on sample, edge-case and empty sources."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from funnelspark.plans.exports import checks as exports_checks
from funnelspark.plans.exports import normal_forms
from funnelspark.plans.exports import reports as exports_reports
from funnelspark.plans.exports import sql as exports_sql
from funnelspark.plans.loads import events, masters, orders, recovery
from funnelspark.plans.loads import sql as loads_sql
from funnelspark.plans.sales import access, deals, staging, teams
from funnelspark.plans.sales import checks as sales_checks
from funnelspark.plans.sales import sql as sales_sql
from funnelspark.plans.sales import star as sales_star
from funnelspark.plans.shop import checks as shop_checks
from funnelspark.plans.shop import delivery, monitoring
from funnelspark.plans.shop import reports as shop_reports
from funnelspark.plans.shop import sql as shop_sql
from funnelspark.plans.shop import star as shop_star
from funnelspark.streaming import sales as sales_streams
from funnelspark.streaming import shop as shop_streams
from funnelspark.streaming import sql as streaming_sql
from tests.support import to_multiset, run_sql

REFERENCE_SQL_BY_JOB = {
    sales_star.star_schema_build: sales_sql.MODEL_ROW_COUNTS,
    staging.stg_opportunity_events: sales_sql.STAGED_EVENTS,
    staging.stg_customers: sales_sql.STAGED_CUSTOMERS,
    staging.stg_sales_persons: sales_sql.STAGED_SALES_PERSONS,
    sales_star.dim_sales_person: sales_sql.SALES_PERSON_DIMENSION,
    sales_star.dim_customer: sales_sql.CUSTOMER_DIMENSION,
    sales_star.dim_branch: sales_sql.BRANCH_DIMENSION,
    sales_star.dim_product: sales_sql.PRODUCT_DIMENSION,
    sales_star.dim_stage: sales_sql.STAGE_DIMENSION,
    sales_star.fact_opportunity_events: sales_sql.EVENT_FACT,
    sales_star.mart_funnel_long: sales_sql.FUNNEL,
    sales_star.mart_yoy_comparison: sales_sql.YEAR_OVER_YEAR,
    sales_star.opportunity_events_wide: sales_sql.WIDE_EVENTS,
    sales_star.yoy_by_dimension: sales_sql.YEAR_OVER_YEAR_BY_DIMENSION,
    deals.fact_deal_process: sales_sql.DEAL_MILESTONES,
    deals.funnel_cohort_conversion: sales_sql.COHORT_CONVERSION,
    deals.stage_transitions: sales_sql.STAGE_TRANSITIONS,
    deals.open_deals_month_end: sales_sql.OPEN_DEALS_PER_MONTH,
    teams.sales_hierarchy_rollup: sales_sql.TEAM_RESULTS,
    access.customers_masked_view: sales_sql.MASKED_CUSTOMERS,
    access.events_row_level_access: sales_sql.VISIBLE_EVENTS,
    sales_checks.star_data_tests: sales_sql.DATA_TEST_FAILURES,
    sales_checks.star_test_failures: sales_sql.FAILING_VALUES,
    sales_checks.warehouse_reconciliation: sales_sql.MONTHLY_RECONCILIATION,
    sales_checks.source_key_duplicates: sales_sql.DUPLICATE_BUSINESS_IDS,
    sales_checks.source_null_profile: sales_sql.NULL_PROFILE,
    sales_checks.event_quarantine: sales_sql.QUARANTINED_EVENTS,
    orders.orders_incremental_merge: loads_sql.MERGED_ORDERS,
    orders.orders_full_refresh: loads_sql.REFRESHED_ORDERS,
    orders.orders_incremental_append: loads_sql.APPENDED_ORDERS,
    orders.orders_delete_insert: loads_sql.REDELIVERED_ORDERS,
    orders.daily_customer_orders_incremental: loads_sql.DAILY_CUSTOMER_ORDERS,
    orders.orders_microbatch_merge: loads_sql.ORDERS_IN_MONTHLY_BATCHES,
    recovery.incremental_models_refresh: loads_sql.CHANGES_BY_REFRESH,
    events.events_daily_microbatch: loads_sql.EVENTS_PER_DAY,
    masters.customer_replica_sync: loads_sql.CUSTOMER_REPLICA,
    masters.customer_snapshot_check: loads_sql.CUSTOMER_HISTORY_BY_CHECK,
    masters.customer_snapshot_timestamp: loads_sql.CUSTOMER_HISTORY_BY_TIMESTAMP,
    masters.product_snapshot_check: loads_sql.PRODUCT_HISTORY,
    masters.dim_products_current: loads_sql.CURRENT_PRODUCT_VERSIONS,
    masters.products_as_of: loads_sql.PRODUCT_VERSIONS_AT_NEW_YEAR,
    masters.order_lines_list_price: loads_sql.LINES_WITH_LIST_PRICE,
    normal_forms.orders_normalize: exports_sql.ORDER_TABLE_ROW_COUNTS,
    normal_forms.shipments_normalize: exports_sql.SHIPMENT_TABLE_ROW_COUNTS,
    normal_forms.orders_first_normal_form: exports_sql.ORDERS_IN_FIRST_NORMAL_FORM,
    normal_forms.shipments_first_normal_form: exports_sql.SHIPMENTS_IN_FIRST_NORMAL_FORM,
    normal_forms.normalized_customers: exports_sql.CUSTOMER_ENTITY,
    normal_forms.normalized_products: exports_sql.PRODUCT_ENTITY,
    normal_forms.normalized_addresses: exports_sql.ADDRESS_ENTITY,
    normal_forms.normalized_warehouses: exports_sql.WAREHOUSE_ENTITY,
    normal_forms.normalized_payments: exports_sql.PAYMENT_ENTITY,
    normal_forms.normalized_order_shipments: exports_sql.FIRST_SHIPMENT_ENTITY,
    normal_forms.normalized_inventory: exports_sql.INVENTORY_ENTITY,
    normal_forms.pack_order_lists: exports_sql.PACKED_LINE_ITEMS,
    exports_checks.dependency_violations: exports_sql.VIOLATED_DEPENDENCIES,
    exports_checks.lossless_rejoin_check: exports_sql.REJOIN_MISMATCHES,
    exports_checks.order_totals_check: exports_sql.ORDER_TOTAL_RECONCILIATION,
    exports_checks.inventory_shipped_twice: exports_sql.DUPLICATE_SHIPMENT_UNITS,
    exports_checks.inventory_status_conflicts: exports_sql.INCONSISTENT_SHIPMENT_ENTRIES,
    exports_reports.order_event_table: exports_sql.PURCHASE_EVENTS,
    exports_reports.order_payment_balance: exports_sql.PAYMENT_BALANCES,
    exports_reports.payment_attempt_summary: exports_sql.PAYMENT_ATTEMPTS_PER_ORDER,
    exports_reports.payment_fees_by_method: exports_sql.PAYMENTS_WITH_FEES,
    exports_reports.split_shipments: exports_sql.SPLIT_SHIPMENT_ORDERS,
    exports_reports.prefecture_counts: exports_sql.COUNTS_PER_PREFECTURE,
    exports_reports.ordered_vs_shipped: exports_sql.ORDERED_AND_SHIPPED,
    exports_reports.inventory_daily_snapshot: exports_sql.DAILY_STOCK_ON_HAND,
    shop_star.shop_star_build: shop_sql.TABLE_ROW_COUNTS,
    monitoring.shop_monitoring_run: shop_sql.FIRST_RUN_MONITOR_FINDINGS,
    delivery.delivery_star_build: shop_sql.DELIVERY_FACT,
    shop_star.dim_shop_customers: shop_sql.CUSTOMER_DIMENSION,
    shop_star.dim_shop_products: shop_sql.PRODUCT_DIMENSION,
    shop_star.fact_order_lines: shop_sql.ORDER_LINE_FACT,
    shop_star.fact_order_process: shop_sql.ORDER_MILESTONES,
    shop_star.member_count_snapshot: shop_sql.DAILY_MEMBER_COUNTS,
    shop_star.mart_orders_wide: shop_sql.WIDE_ORDER_LINES,
    shop_star.mart_orders_filtered: shop_sql.SELECTED_ORDERS,
    shop_star.mart_daily_sales: shop_sql.DAILY_SALES,
    shop_star.mart_period_sales: shop_sql.PERIOD_SALES,
    shop_star.mart_monthly_category_sales: shop_sql.MONTHLY_CATEGORY_SALES,
    shop_star.mart_customer_segment_sales: shop_sql.SEGMENT_SALES,
    shop_reports.orders_hash_keys: shop_sql.HASHED_ORDER_KEYS,
    shop_reports.orders_with_customer_names: shop_sql.ORDERS_WITH_NAMES,
    shop_reports.customer_behavior: shop_sql.FREQUENT_CUSTOMERS,
    shop_reports.new_vs_existing_sales: shop_sql.NEW_AND_EXISTING_SALES,
    shop_reports.product_sales_ranking: shop_sql.BEST_SELLING_PRODUCTS,
    shop_reports.category_tree_sales: shop_sql.CATEGORY_SUBTREE_SALES,
    shop_checks.conformed_dimension_coverage: shop_sql.DIMENSION_COVERAGE,
    shop_checks.default_address_violations: shop_sql.MEMBERS_WITH_SEVERAL_DEFAULTS,
    shop_checks.orders_table_diff: shop_sql.ORDER_DIFFERENCES,
    shop_checks.order_volume_anomalies: shop_sql.DAILY_ORDER_VOLUME,
    shop_checks.order_freshness_anomalies: shop_sql.DAILY_UPDATE_GAPS,
    shop_streams.stream_orders_upsert: streaming_sql.UPSERTED_ORDERS,
    shop_streams.stream_product_history: streaming_sql.COMPLETE_PRODUCT_HISTORY,
    sales_streams.stream_fact_events: sales_sql.EVENT_FACT,
    sales_streams.stream_daily_stage_counts: streaming_sql.DAILY_STAGE_COUNTS,
    sales_streams.stream_funnel: sales_sql.FUNNEL,
}


@pytest.fixture(scope="module")
def results(request, spark, sample_dir, odd_dir, empty_dir):
    """Run the selected cases concurrently, since jobs on small inputs are mostly idle."""
    source_dirs = {"sample": sample_dir, "odd": odd_dir, "empty": empty_dir}

    def run_case(job, sources):
        result_df = job(spark, source_dirs[sources])
        columns, rows = run_sql(source_dirs[sources], REFERENCE_SQL_BY_JOB[job])
        return (result_df.columns, to_multiset(result_df)), (columns, to_multiset(rows))

    selected = (item for item in request.session.items if item.module is request.module)
    cases = [item.callspec.params for item in selected]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["job"], case["sources"]): pool.submit(run_case, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("sources", ["sample", "odd", "empty"])
@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(results, job, sources):
    (columns, rows), (expected_columns, expected_rows) = results[job, sources].result()
    assert columns == expected_columns
    assert rows == expected_rows
    if sources == "odd":
        assert rows, "the odd sources should give every job something to report"
