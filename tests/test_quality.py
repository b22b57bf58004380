"""Tests for data quality checks, validations, filters and monitors on handcrafted datasets."""

from datetime import UTC, datetime, timedelta
from decimal import Decimal
from itertools import product

import pytest

from funnelspark.errors import DataQualityError, SchemaError
from funnelspark.operators import data_tests, monitors, quality
from funnelspark.operators.data_tests import ColumnRule, primary_key_rule
from funnelspark.operators.filters import apply_optional_filter
from tests.support import to_multiset, make_df

RULES = [
    primary_key_rule("parent", "id"),
    ColumnRule("child", "id", not_null=True, refers_to="parent"),
]


@pytest.fixture
def tables(spark):
    return {
        "parent": make_df(spark, "id int", [(1,), (1,), (1,), (2,)]),
        "child": make_df(spark, "id int", [(1,), (9,), (9,), (None,)]),
    }


def test_failures_are_reported_per_data_test(tables):
    results_df = data_tests.run_data_tests(tables, RULES)
    assert to_multiset(results_df) == to_multiset(
        [
            ("parent", "id", "unique", 1, False),
            ("parent", "id", "not_null", 0, True),
            ("child", "id", "not_null", 1, False),
            ("child", "id", "relationships", 2, False),
        ]
    )
    with pytest.raises(
        DataQualityError, match="relationships of child.id, unique of parent.id"
    ):
        data_tests.require_passed(results_df)


def test_parent_table_is_scanned_once_for_multiple_foreign_keys(spark):
    tables = {
        "owner": spark.range(3),
        "near": spark.range(1, 5),
        "far": spark.range(7, 8),
    }
    rules = [
        data_tests.ColumnRule(name, "id", refers_to="owner") for name in ("near", "far")
    ]
    profile_df = data_tests.profile_columns(
        tables, [*rules, data_tests.primary_key_rule("owner", "id")]
    )

    assert (
        profile_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("Range (0, 3,")
        == 1
    )
    assert to_multiset(
        profile_df.select("model", "row_count", "orphan_rows", "orphan_values")
    ) == to_multiset([("owner", 3, 0, 0), ("near", 4, 2, 2), ("far", 1, 1, 1)])


def test_failing_values_are_listed_with_row_counts(tables):
    assert to_multiset(data_tests.find_failing_values(tables, RULES)) == to_multiset(
        [
            ("parent", "id", "unique", "1", 3),
            ("child", "id", "not_null", None, 1),
            ("child", "id", "relationships", "9", 2),
        ]
    )


def test_line_number_uniqueness_is_scoped_to_order(spark):
    lines_df = make_df(
        spark, "order_id string, line_no int", [("a", 1), ("b", 1), ("b", 1), ("b", 2)]
    )
    rule = primary_key_rule("lines", "line_no", within="order_id")
    failures_df = data_tests.find_failing_values({"lines": lines_df}, [rule])
    assert to_multiset(failures_df) == to_multiset(
        [("lines", "line_no", "unique", "b/1", 2)]
    )


def test_foreign_key_type_mismatch_raises(spark, tables):
    tables["child"] = make_df(spark, "id string", [("1",)])
    with pytest.raises(SchemaError, match="string in child but int in parent"):
        data_tests.run_data_tests(tables, RULES)


def test_find_duplicate_keys_distinguishes_exact_duplicates_from_variants(spark):
    strings = [None, "", "-", "a", "A", "a-", "-a", "0:", "1:a", "null"]
    timestamps = [
        None,
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 3, 10, 2, 30, 0, 1),
    ]
    variants = list(
        product(strings, strings, timestamps, [None, Decimal(0), Decimal("-0.01")])
    )
    rows = [
        *(("varied", *values) for values in variants * 2),
        *(
            (key, None, None, None, None)
            for key in ("", "", "once", "ONCE", None, None)
        ),
    ]
    df = make_df(
        spark, "id string, a string, b string, at timestamp_ntz, n decimal(15,2)", rows
    )
    assert to_multiset(quality.find_duplicate_keys(df, "id")) == to_multiset(
        [("varied", 1800, 900), ("", 2, 1)]
    )
    assert quality.find_duplicate_keys(df.limit(0), "id").isEmpty()


@pytest.mark.parametrize(
    ("kind", "values", "variants"),
    [
        ("double", [0.0, -0.0], 1),
        ("array<string>", [["a", "b"], ["a, b"]], 2),
        (
            "timestamp",
            [datetime(2024, 11, 3, hour, 30, tzinfo=UTC) for hour in (5, 6)],
            2,
        ),
    ],
)
def test_variants_are_compared_by_value_not_string_representation(
    spark, kind, values, variants
):
    df = make_df(spark, f"id int, value {kind}", [(1, value) for value in values])
    assert to_multiset(quality.find_duplicate_keys(df, "id")) == to_multiset(
        [(1, 2, variants)]
    )


def test_strings_differing_only_in_invalid_utf8_are_distinct(spark):
    # The invalid UTF-8 is synthetic test data.
    binary_df = make_df(spark, "id int, text binary", [(1, b"\xfe"), (1, b"\xff")])
    df = binary_df.withColumn("text", binary_df.text.cast("string"))
    assert to_multiset(quality.find_duplicate_keys(df, "id")) == to_multiset(
        [(1, 2, 2)]
    )


def test_row_count_mismatch_raises(spark):
    quality.require_same_count(spark.range(2), spark.range(5, 7), "staging")
    with pytest.raises(DataQualityError, match="staging has 2 rows where 3"):
        quality.require_same_count(spark.range(2), spark.range(3), "staging")


def test_optional_filter_is_skipped_only_when_value_is_none(spark):
    df = make_df(spark, "n int", [(-1,), (0,), (None,)])
    assert apply_optional_filter(df, "n", None, ">=") is df
    assert to_multiset(apply_optional_filter(df, "n", 0, ">=")) == to_multiset([(0,)])
    with pytest.raises(ValueError, match="comparison must be"):
        apply_optional_filter(df, "n", 0, "like")


@pytest.fixture
def hourly_updates_with_an_outage(spark):
    timestamps = (datetime(2024, 1, 1) + timedelta(hours=n) for n in range(24 * 12))
    return make_df(
        spark, "at timestamp_ntz", [(ts,) for ts in timestamps if ts.day != 9]
    )


def test_day_without_rows_is_volume_anomaly(hourly_updates_with_an_outage):
    daily_stats = monitors.detect_volume_anomalies(
        hourly_updates_with_an_outage, "at", 0.3, 5
    ).collect()
    assert len(daily_stats) == 12
    assert [(row.day.day, row.row_count) for row in daily_stats if row.is_anomaly] == [
        (9, 0)
    ]


def test_first_day_after_outage_is_freshness_anomaly(hourly_updates_with_an_outage):
    daily_stats = monitors.detect_freshness_anomalies(
        hourly_updates_with_an_outage, "at", 3, 7
    ).collect()
    anomalies = [
        (row.day.day, row.max_gap_seconds) for row in daily_stats if row.is_anomaly
    ]
    assert anomalies == [(10, 25 * 3600)]
