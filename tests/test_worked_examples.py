"""Check hand-calculated results to catch bugs shared by a job and its reference SQL."""

from datetime import date, datetime

from funnelspark.plans.exports import checks, normal_forms, reports
from funnelspark.plans.exports.layouts import ATTEMPTS, ENTRIES, LINES
from funnelspark.plans.sales import deals, star
from funnelspark.plans.shop import marts
from tests.support import to_multiset, make_df, make_packed_columns, write_sources
from tests.worked_example import make_sales_tables


def test_monthly_funnel_counts_for_one_quarter(spark, tmp_path):
    source_dir = write_sources(tmp_path, **make_sales_tables())
    funnel_df = star.mart_funnel_long(spark, source_dir, japanese_labels=True)

    assert funnel_df.columns == ["年月", "ファネルステージ", "ステージ順序", "件数"]
    expected = {
        "2024-01": {1: 2, 2: 1},
        "2024-02": {1: 2, 2: 3, 3: 2, 4: 1},
        "2024-03": {1: 3, 2: 1, 3: 1, 5: 1, 99: 1},
    }
    assert to_multiset(funnel_df.drop("ファネルステージ")) == to_multiset(
        (month, *stage_count)
        for month, counts in expected.items()
        for stage_count in counts.items()
    )


def test_year_over_year_with_and_without_prior_year_data(spark, tmp_path):
    tables = make_sales_tables()
    prior_year_fields = {
        "event_timestamp": datetime(2023, 3, 31),
        "expected_amount": 12_000_000,
    }
    tables["opportunity_events"] += [
        {"event_id": f"old{n}", "contract_amount": n * 1_000_001, **prior_year_fields}
        for n in range(3)
    ]
    yoy_df = star.mart_yoy_comparison(spark, write_sources(tmp_path, **tables))
    january, february, march = sorted(yoy_df.collect())

    assert january[:9] == ("2024-01", 2024, 2023, 3, None, None, 13_000_000, 0, None)
    assert february[:9] == ("2024-02", 2024, 2023, 8, None, None, 41_000_000, 0, None)
    assert january[9:] == february[9:] == (0, None, None, 0, 0, None, None, None)
    assert march[:9] == (
        "2024-03",
        2024,
        2023,
        7,
        3,
        133.3,
        32_000_000,
        36_000_000,
        -11.1,
    )
    assert march[9:] == (1, 2, -50.0, 4_800_000, 3_000_003, 60.0, 4_800_000, 1_500_002)


def test_cohort_conversion_counts_skipped_stages_as_reached(spark, tmp_path):
    cohorts_df = deals.funnel_cohort_conversion(
        spark, write_sources(tmp_path, **make_sales_tables())
    )
    rates = {}
    for row in sorted(cohorts_df.collect()):
        rates.setdefault((row.cohort_month, row.cohort_size), []).append(
            row.conversion_rate
        )

    assert rates == {
        ("2024-01", 2): [1, 1, 1, 0.5, 0.5],
        ("2024-02", 2): [1, 1, 0.5, 0, 0],
        ("2024-03", 4): [1, 0.25, 0, 0, 0],
    }


def test_daily_and_segment_sales(spark):
    jan_1 = datetime(2024, 1, 1, 10, 30)
    jan_2 = datetime(2024, 1, 2)
    orders_df = make_df(
        spark,
        "customer_id int, order_date timestamp_ntz, total_amount decimal(15,2)",
        [
            (100, jan_1, 50000),
            (101, jan_1, 5000),
            (101, jan_2, 1500),
            (102, jan_2, 500),
        ],
    )
    assert to_multiset(marts.daily_sales(orders_df)) == to_multiset(
        [(date(2024, 1, 1), 2, 55000), (date(2024, 1, 2), 2, 2000)]
    )
    assert to_multiset(marts.compute_segment_sales(orders_df)) == to_multiset(
        [
            ("2024-01", "premium", 1, 1, 50000),
            ("2024-01", "regular", 2, 1, 6500),
            ("2024-01", "light", 1, 1, 500),
        ]
    )


def test_first_normal_form_explodes_orders_by_line_and_payment_attempt(spark, tmp_path):
    sizes = {"a": (2, 2), "b": (1, 1), "c": (3, 2)}
    orders = [
        {"order_id": order_id}
        | make_packed_columns(LINES, num_lines)
        | make_packed_columns(ATTEMPTS, num_attempts)
        for order_id, (num_lines, num_attempts) in sizes.items()
    ]
    malformed_order = {"order_id": "d"} | make_packed_columns(
        LINES, 1, product_names="nuts, salted"
    )
    source_dir = write_sources(
        tmp_path, packed_orders=[*orders, orders[0], malformed_order]
    )

    normalized_df = normal_forms.orders_first_normal_form(spark, source_dir)
    assert to_multiset(normalized_df.select("order_id")) == {
        ("a",): 4,
        ("b",): 1,
        ("c",): 6,
    }


def test_payments_are_reconciled_against_amount_due(spark, tmp_path):
    cases = {
        "retried": ("shipped", "failed,paid", "oops,100", "settled"),
        "refunded": ("cancelled", "paid,refunded", "100,-100", "settled"),
        "charged twice": ("shipped", "paid,paid", "100,100", "overpaid"),
        "never paid": ("pending", "failed,failed", "100,100", "underpaid"),
        "unreadable": ("shipped", "paid,paid", "100,oops", "unknown"),
    }
    orders = [
        {"order_id": order_id, "status": status, "total_amount": "100"}
        | make_packed_columns(
            ATTEMPTS, 2, payment_statuses=statuses, payment_amounts=amounts
        )
        for order_id, (status, statuses, amounts, _) in cases.items()
    ]
    balances_df = reports.order_payment_balance(
        spark, write_sources(tmp_path, packed_orders=orders)
    )
    balance_statuses = dict(balances_df.select("order_id", "standing").collect())
    assert balance_statuses == {order_id: case[-1] for order_id, case in cases.items()}


def test_on_hand_inventory_excludes_units_from_ship_date(spark, tmp_path):
    entries = make_packed_columns(
        ENTRIES,
        3,
        inventory_ids="early,brief,backwards",
        inventory_statuses="reserved,shipped,shipped",
        received_dates="2023-06-01,2024-01-02,2024-01-03",
        shipped_dates="NULL,2024-01-04,2024-01-01",
    )
    source_dir = write_sources(
        tmp_path, packed_shipments=[{"shipment_id": "s"} | entries]
    )

    inventory_df = reports.inventory_daily_snapshot(
        spark, source_dir, last_day=date(2024, 1, 5)
    )
    assert [row.quantity_on_hand for row in sorted(inventory_df.collect())] == [
        1,
        2,
        2,
        1,
        1,
    ]
    conflicts_df = checks.inventory_status_conflicts(spark, source_dir)
    assert to_multiset(conflicts_df.select("entry_no", "conflicts")) == to_multiset(
        [(3, "shipped_before_received")]
    )
