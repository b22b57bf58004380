"""Hand-computed expected rows and schemas for jobs with subtle business rules."""

from datetime import date, datetime

from pyspark.sql.types import StructType

from funnelspark.plans.exports.checks import lossless_rejoin_check
from funnelspark.plans.exports.layouts import ENTRIES, LINES
from funnelspark.plans.loads import orders, recovery
from funnelspark.plans.sales import deals, star
from funnelspark.plans.shop.delivery import delivery_star_build
from funnelspark.plans.shop.star import member_count_snapshot
from funnelspark.streaming.shop import stream_product_history
from tests.support import (
    to_multiset,
    append_source_file,
    make_packed_columns,
    write_sources,
)

JAN, FEB, MAR, APR, MAY = (datetime(2024, month, 1) for month in range(1, 6))
MONEY = "decimal(15,2)"
TOTAL = "decimal(38,2)"
TIME = "timestamp_ntz"


def assert_schema_and_rows(result_df, expected_schema, expected_rows):
    assert result_df.schema.toNullable() == StructType.fromDDL(expected_schema)
    assert to_multiset(result_df) == to_multiset(expected_rows)


def make_event(customer, ts, stage, expected_amount=None, contract_amount=None):
    return (
        None,
        "person",
        customer,
        "1",
        None,
        ts,
        stage,
        expected_amount,
        contract_amount,
    )


def make_order_change(change_seq, load_no, order_id, order_date, amount, updated_at):
    return change_seq, load_no, order_id, "c", order_date, None, amount, updated_at


def test_year_over_year_per_dimension_member(spark, tmp_path):
    events = [
        {
            "event_id": event_id,
            "branch_id": branch,
            "event_timestamp": ts,
            "contract_amount": amount,
        }
        for event_id, branch, ts, amount in (
            ("old", "b", datetime(2023, 1, 31), 80),
            ("new", "b", JAN, 50),
            ("new", " b ", JAN, 51),
            ("other", None, JAN, None),
        )
    ]
    sources = write_sources(
        tmp_path, opportunity_events=events, branches=[("b", "West", None)]
    )
    null_dimensions = ("region", "channel", "service")
    assert_schema_and_rows(
        star.yoy_by_dimension(spark, sources),
        "dimension string, member string, year_month string, deals_cur long, deals_prev long,"
        f" contracts_cur long, contracts_prev long, amount_cur {TOTAL}, amount_prev {TOTAL},"
        " amount_yoy double",
        [
            ("branch", "West", "2024-01", 1, 1, 1, 1, 101, 80, 26.3),
            ("branch", None, "2024-01", 1, None, 0, None, 0, 0, None),
            *((d, None, "2024-01", 2, 1, 1, 1, 101, 80, 26.3) for d in null_dimensions),
        ],
    )


def test_counts_distinct_event_ids_per_member_and_month(spark, tmp_path):
    events = [
        {
            "event_id": event_id,
            "branch_id": branch,
            "event_timestamp": ts,
            "contract_amount": amount,
        }
        for event_id, branch, ts, amount in (
            *[("split", "w", JAN, 10)] * 2,
            ("split", "e", JAN, -1),
            ("split", None, JAN, 2),
            ("split", "w", FEB, None),
            ("", "w", JAN, 0),
            (None, "w", JAN, 100),
            (None, "e", JAN, 200),
            (None, "e", FEB, 7),
            ("timeless", "w", None, 1),
        )
    ]
    branches = [("w", "West", None), ("e", "East", None), ("e", "", None)]
    sources = write_sources(tmp_path, opportunity_events=events, branches=branches)
    current_df = star.yoy_by_dimension(spark, sources).select(
        "dimension", "member", "year_month", "deals_cur", "contracts_cur", "amount_cur"
    )
    null_dimensions = ("region", "channel", "service")
    assert to_multiset(current_df) == to_multiset(
        [
            ("branch", "West", "2024-01", 2, 1, 120),
            ("branch", "West", "2024-02", 1, 0, 0),
            ("branch", None, "2024-01", 1, 1, 2),
            *(("branch", name, "2024-01", 1, 0, 199) for name in ("East", "")),
            *(("branch", name, "2024-02", 0, 0, 7) for name in ("East", "")),
            *((d, None, "2024-01", 2, 1, 520) for d in null_dimensions),
            *((d, None, "2024-02", 1, 0, 14) for d in null_dimensions),
        ]
    )


def test_deals_stay_open_until_won_or_lost(spark, tmp_path):
    events = [
        make_event("won", datetime(2023, 6, 1), "lead", 10),
        make_event("won", MAR, "win", 10, 9),
        make_event("lost", JAN, "lead", 5),
        make_event("lost", FEB, "gone"),
        make_event("lost", MAR, "lead", 5),
        make_event("tied", FEB, "lead", 7),
        make_event("tied", FEB, "offer"),
    ]
    sources = write_sources(
        tmp_path, opportunity_events=events, stages=[("gone", "Lost", 99)]
    )
    assert_schema_and_rows(
        deals.open_deals_month_end(spark, sources, last_month=date(2024, 3, 1)),
        f"year_month string, stage_id string, open_deals long, expected_amount {TOTAL}",
        [
            ("2024-01", "lead", 2, 15),
            ("2024-02", "lead", 1, 10),
            ("2024-02", "offer", 1, 0),
            ("2024-03", "offer", 1, 0),
        ],
    )


def test_stage_transitions_between_consecutive_events(spark, tmp_path):
    stage_history = [
        ("x", 0, "a"),
        ("x", 0, "a"),
        ("x", 9, "c"),
        ("x", 9, "b"),
        ("x", 20, None),
    ]
    stage_history += [("x", 30, "a"), ("y", 1, "a"), ("y", 3, "b")]
    events = [
        make_event(deal, JAN.replace(second=second), stage)
        for deal, second, stage in stage_history
    ]
    assert_schema_and_rows(
        deals.stage_transitions(
            spark, write_sources(tmp_path, opportunity_events=events)
        ),
        "from_stage_id string, to_stage_id string, transition_count long, avg_seconds double,"
        " max_seconds long",
        [("a", "b", 2, 5.5, 9), ("b", "c", 1, 0.0, 0), ("c", "a", 1, 21.0, 21)],
    )


def test_member_count_snapshot_handles_deletes_and_reinserts(spark, tmp_path):
    changes = [("a", "I", 1), ("a", "D", 3), ("a", "I", 4), ("b", "I", 3)]
    changes += [("c", "U", 4), ("c", "D", 2)]
    rows = [
        {
            "change_seq": n,
            "customer_id": key,
            "change_type": op,
            "updated_at": JAN.replace(day=d),
        }
        for n, (key, op, d) in enumerate(changes)
    ]
    snapshot_df = member_count_snapshot(
        spark, write_sources(tmp_path, shop_customers=rows)
    )
    assert_schema_and_rows(
        snapshot_df.where("snapshot_date_key BETWEEN 20240102 AND 20240105"),
        "snapshot_date_key long, member_count long, joined_count long, left_count long",
        [
            (20240102, 1, 0, 0),
            (20240103, 1, 1, 1),
            (20240104, 2, 1, 0),
            (20240105, 2, 0, 0),
        ],
    )


def test_full_refresh_repairs_rows_missed_by_incremental_loads(
    spark, tmp_path, warehouse_dir
):
    changes = [
        make_order_change(1, 1, "edited", JAN, 10, FEB),
        make_order_change(2, 2, "edited", JAN, 11, FEB),
        make_order_change(3, 2, "late", JAN, 5, JAN),
        make_order_change(4, 2, "fresh", MAR, 7, MAR),
    ]
    sources = write_sources(tmp_path, shop_orders=changes)
    assert_schema_and_rows(
        orders.orders_full_refresh(spark, sources),
        f"order_id string, customer_id string, order_date {TIME}, total_amount {MONEY},"
        f" updated_at {TIME}, repair string",
        [
            ("edited", "c", JAN, 11, FEB, "changed"),
            ("late", "c", JAN, 5, JAN, "added"),
            ("fresh", "c", MAR, 7, MAR, "same"),
        ],
    )
    assert_schema_and_rows(
        orders.daily_customer_orders_incremental(spark, sources, warehouse_dir),
        f"order_date date, customer_id string, order_count long, total_sales {TOTAL},"
        f" last_updated {TIME}, merged_in_load int",
        [(JAN.date(), "c", 1, 10, FEB, 1), (MAR.date(), "c", 1, 7, MAR, 2)],
    )
    model = "daily_customer_orders_incremental"
    assert_schema_and_rows(
        recovery.incremental_models_refresh(
            spark, sources, warehouse_dir, models=[model]
        ),
        "model string, year_month string, rows_before long, rows_after long, rows_added long,"
        f" rows_removed long, amount_before {TOTAL}, amount_after {TOTAL}",
        [(model, "2024-01", 1, 1, 1, 1, 10, 16), (model, "2024-03", 1, 1, 0, 0, 7, 7)],
    )
    new_changes = [
        make_order_change(5, 3, "next", APR, 1, APR),
        make_order_change(6, 3, "old", FEB, 1, APR),
    ]
    append_source_file(tmp_path, "shop_orders", new_changes)
    incremental_df = orders.daily_customer_orders_incremental(
        spark, sources, warehouse_dir
    )
    assert sorted(row.total_sales for row in incremental_df.collect()) == [1, 7, 16]


def test_backdating_latest_order_shifts_lookback_window(spark, tmp_path):
    changes = [
        make_order_change(1, 1, "missed", JAN, 1, None),
        make_order_change(2, 1, "moved", MAY, 1, None),
        make_order_change(3, 2, "moved", APR, 2, None),
        make_order_change(4, 2, "too old at first", MAR, 2, None),
        make_order_change(5, 3, "missed", JAN, 3, None),
        make_order_change(6, 3, "undated", None, 3, None),
    ]
    assert_schema_and_rows(
        orders.orders_microbatch_merge(
            spark, write_sources(tmp_path, shop_orders=changes)
        ),
        f"order_id string, batch_start {TIME}, change_seq long, customer_id string,"
        f" order_date {TIME}, status string, total_amount {MONEY}, updated_at {TIME}",
        [
            ("missed", JAN, 1, "c", JAN, None, 1, None),
            ("moved", APR, 3, "c", APR, None, 2, None),
            ("too old at first", MAR, 4, "c", MAR, None, 2, None),
        ],
    )


def test_rejoin_check_counts_values_lost_in_normalization(spark, tmp_path):
    old_lines = make_packed_columns(
        LINES, 2, product_ids="p,NULL", product_names="Pen,Ink", warehouse_ids="w,NULL"
    )
    new_lines = make_packed_columns(
        LINES, 1, product_ids="p", product_names="Biro", quantities="2", unit_prices="3"
    )
    exported_orders = [
        {
            "order_id": "1",
            "customer_id": "c",
            "customer_name": "Old",
            "city": "Nara",
            **old_lines,
        },
        {
            "order_id": "2",
            "customer_id": "c",
            "customer_name": "New",
            **new_lines,
            "subtotals": "7",
        },
    ]
    lost_counts = {
        "customer_name": 2,
        "city": 2,
        "product_name": 2,
        "subtotal": 1,
        "warehouse_id": 1,
    }
    lossless_columns = "customer_email customer_phone postal_code street_address product_sku category_id"
    assert_schema_and_rows(
        lossless_rejoin_check(
            spark, write_sources(tmp_path, packed_orders=exported_orders * 2)
        ),
        "column_name string, line_count long, lost_count long, lossless boolean",
        [
            (name, 3, n, n == 0)
            for name, n in (
                dict.fromkeys(lossless_columns.split(), 0) | lost_counts
            ).items()
        ],
    )


def test_late_arriving_change_turns_noop_update_into_new_version(
    spark, tmp_path, warehouse_dir
):
    def make_price_change(change_seq, price, ts):
        return {
            "change_seq": change_seq,
            "product_id": "p",
            "price": price,
            "updated_at": ts,
        }

    initial_changes = [
        make_price_change(1, 5, JAN),
        make_price_change(3, 5, MAR),
        make_price_change(5, 8, MAY),
    ]
    sources = write_sources(tmp_path, shop_products=initial_changes)
    assert stream_product_history(spark, sources, warehouse_dir).count() == 2
    append_source_file(
        tmp_path,
        "shop_products",
        [
            make_price_change(2, 6, FEB),
            make_price_change(4, 8, APR),
            make_price_change(6, 9, None),
        ],
    )
    assert_schema_and_rows(
        stream_product_history(spark, sources, warehouse_dir),
        f"product_id string, change_seq long, product_name string, price {MONEY},"
        f" category_id string, valid_from {TIME}, valid_to {TIME}",
        [
            ("p", 1, None, 5, None, JAN, FEB),
            ("p", 2, None, 6, None, FEB, MAR),
            ("p", 3, None, 5, None, MAR, APR),
            ("p", 4, None, 8, None, APR, None),
        ],
    )


def test_deliveries_with_and_without_matching_order(spark, tmp_path):
    entries = make_packed_columns(
        ENTRIES, 2, product_ids="p,q", shipped_dates="2024-03-01,NULL"
    )
    empty_entry = make_packed_columns(ENTRIES, 1)
    order = {
        "address_id": "a",
        "prefecture_code": "29",
        "city": "Nara",
        "order_date": "2024-02-28",
    }
    sources = write_sources(
        tmp_path,
        packed_orders=[{"order_id": "o", **order}],
        packed_shipments=[
            {"shipment_id": "1", "order_id": "o", "carrier": "Van", **entries},
            {
                "shipment_id": "2",
                "order_id": "x",
                "created_date": "2024-01-05",
                **empty_entry,
            },
        ],
        shop_products=[{"change_seq": 1, "product_id": "p", "category_id": "k"}],
        master_codes=[
            {"list_name": "shop_category", "code_id": "k", "code_name": "Pens"}
        ],
    )
    shared_values = ("a", "PREF001", "Nara", 1, "Van", 20240228, None)
    assert_schema_and_rows(
        delivery_star_build(spark, sources),
        "shipment_id string, entry_no int, order_id string, product_id string,"
        " category_name string, address_id string, prefecture_id string, city string,"
        " carrier_key long, carrier string, order_date_key long, created_date_key long,"
        " shipped_date_key long, days_to_ship int",
        [
            ("1", 1, "o", "p", "Pens", *shared_values, 20240301, 2),
            ("1", 2, "o", "q", None, *shared_values, None, None),
            ("2", 1, "x", *[None] * 8, 20240105, None, None),
        ],
    )
