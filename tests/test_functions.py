"""Edge cases and boundary values for column expressions."""

import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from pyspark.sql import functions as F

from funnelspark.functions import dates, decoding, keys, masking, measures
from tests.support import make_df


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each key of `cases` to its value."""

    def assert_cases(column_fn, input_type, cases):
        df = make_df(spark, f"given {input_type}", [[value] for value in cases])
        assert dict(df.select("given", column_fn(F.col("given"))).collect()) == cases

    return assert_cases


def test_decode_date_accepts_only_valid_full_iso_dates(check):
    valid = {
        "2024-02-29": date(2024, 2, 29),
        "0001-01-01": date.min,
        "9999-12-31": date.max,
    }
    invalid = [
        "2023-02-29",
        "0000-01-01",
        "2024-1-5",
        "2024-01",
        " 2024-01-05",
        "2024-01-05\n",
        None,
    ]
    check(decoding.decode_date, "string", valid | dict.fromkeys(invalid))


def test_decode_quantity_accepts_only_plain_ascii_integers(check):
    invalid = ["+1", "1.0", "1000000000", "２", " 1", "-", "", "NULL"]
    check(
        decoding.decode_quantity,
        "string",
        {"007": 7, "-3": -3} | dict.fromkeys(invalid),
    )


def test_decode_amount_rejects_invalid_values_without_rounding(check):
    valid = {"12": Decimal(12), "-0.5": Decimal("-0.5")}
    check(
        decoding.decode_amount,
        "string",
        valid | dict.fromkeys(["1.234", "1e3", ".5", "1" * 14]),
    )


def test_decode_text_nullifies_only_empty_string_and_null_literal(check):
    check(
        decoding.decode_text,
        "string",
        {"": None, "NULL": None, "null": "null", " ": " "},
    )


def test_product_number_parses_only_valid_codes(check):
    invalid = ["prod1", "PROD", "", "PROD-1", "PROD1\n", "9" * 19, "ABC", None]
    check(
        keys.product_number,
        "string",
        {"PROD0042": 42, "42": 42} | dict.fromkeys(invalid),
    )


def test_sequential_id_pads_without_truncating(check):
    check(
        lambda n: keys.sequential_id("PAY", n),
        "bigint",
        {7: "PAY007", 12345: "PAY12345"},
    )


def test_concat_key_preserves_null_position(check):
    check(
        lambda part: keys.concat_key(F.lit("a"), part, F.lit(1)),
        "int",
        {None: "a--1", 5: "a-5-1"},
    )


def test_masks_phone_email_and_name(check):
    # The contact details are synthetic test data.
    phones = {
        "000-1234-5678": "***-****-5678",
        "123": "123",
        "1😀234": "*😀234",
        None: None,
    }
    check(lambda _: F.expr(masking.mask_phone("given")), "string", phones)
    emails = {"a@b@C.example": "***@C.example", "nobody": "***", "": "***", None: None}
    check(lambda _: F.expr(masking.mask_email("given")), "string", emails)
    names = {"😀x": "😀***", "": "***", None: None}
    check(lambda _: F.expr(masking.mask_name("given")), "string", names)


def test_calendar_attributes_ignore_session_time_zone(check):
    dst_gap = datetime(2024, 3, 10, 2, 30)
    year_end = datetime(2024, 12, 31, 23, 59, 59)
    check(
        dates.date_key,
        "timestamp_ntz",
        {dst_gap: 20240310, year_end: 20241231, None: None},
    )
    check(dates.month_label, "timestamp_ntz", {dst_gap: "2024-03", year_end: "2024-12"})
    check(
        dates.quarter_label, "timestamp_ntz", {dst_gap: "2024-Q1", year_end: "2024-Q4"}
    )


def test_seconds_between_truncates_and_ignores_dst(check):
    start = dates.wall_clock(datetime(2024, 3, 10, 0, 0, 0, 500_000))
    cases = {datetime(2024, 3, 10, 0, 0, 1): 0, datetime(2024, 3, 11, 0, 0, 1): 86400}
    check(lambda end: dates.seconds_between(start, end), "timestamp_ntz", cases)


def test_within_days_includes_full_start_and_end_days(check):
    cases = {
        datetime(2023, 12, 31, 23, 59, 59, 999_999): False,
        datetime(2024, 1, 1): True,
        datetime(2024, 1, 31, 23, 59, 59, 999_999): True,
        datetime(2024, 2, 1): False,
        None: None,
    }
    january = date(2024, 1, 1), date(2024, 1, 31)
    check(lambda ts: dates.within_days(ts, *january), "timestamp_ntz", cases)


def test_segment_lower_bounds_are_inclusive(check):
    cases = {
        10000: "high",
        9999: "middle",
        1000: "middle",
        999: "low",
        -1: "low",
        None: "low",
    }
    check(
        lambda n: measures.assign_segment(n, {"middle": 1000, "high": 10000}, "low"),
        "int",
        cases,
    )


def test_percent_change_matches_exact_arithmetic(spark):
    randrange = random.Random(1).randrange
    pairs = [
        (Decimal(randrange(-9999, 9999)) / 100, Decimal(randrange(-5, 40) * 2))
        for _ in range(500)
    ]
    below_rounding_midpoint = Decimal("10004999999999999.99"), Decimal(10**16)
    df = make_df(
        spark,
        "cur decimal(38,2), prev decimal(38,2)",
        [*pairs, below_rounding_midpoint],
    )

    for cur, prev, actual in df.select(
        "*", measures.percent_change("cur", "prev")
    ).collect():
        if prev <= 0:
            assert actual is None
        else:
            exact = Context(prec=60).divide((cur - prev) * 100, prev)
            assert actual == float(exact.quantize(Decimal("0.1"), ROUND_HALF_UP))
