"""SCD Type 2 history: change detection, validity intervals and point-in-time lookups."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from funnelspark.errors import DataQualityError
from funnelspark.operators import history
from tests.support import to_multiset, make_df

JAN, FEB, MAR = (datetime(2024, month, 1) for month in (1, 2, 3))


@pytest.fixture
def take(spark, table):
    """Return a helper that snapshots (id, city, note, updated_at) rows.

    The helper returns all stored versions as a multiset, without the `note` column.
    """

    def run_snapshot(rows, check_columns=("city",)):
        source_df = make_df(
            spark, "id string, city string, note string, updated_at timestamp_ntz", rows
        )
        history.snapshot(table, source_df, "id", check_columns=check_columns)
        return to_multiset(
            table.read().select("id", "version_no", "city", "valid_from", "valid_to")
        )

    return run_snapshot


def test_any_change_to_check_column_creates_version(take):
    take([("same", None, "a", JAN), ("back", "x", "a", JAN), ("gone", "x", "a", JAN)])
    take(
        [
            ("same", None, "b", FEB),
            ("back", None, "a", FEB),
            ("undated", "x", "a", None),
        ]
    )
    versions = take(
        [("back", "x", "a", MAR), ("new", "y", "a", MAR), (None, "x", "a", MAR)]
    )

    assert versions == to_multiset(
        [
            ("same", 1, None, JAN, None),
            ("gone", 1, "x", JAN, None),
            ("back", 1, "x", JAN, FEB),
            ("back", 2, None, FEB, MAR),
            ("back", 3, "x", MAR, None),
            ("new", 1, "y", MAR, None),
        ]
    )


def test_without_check_columns_only_newer_timestamp_creates_version(take):
    take(
        [
            ("touched", "x", "a", FEB),
            ("silent", "x", "a", FEB),
            ("older", "x", "a", FEB),
        ],
        None,
    )
    rows = [
        ("touched", "x", "a", MAR),
        ("silent", "y", "a", FEB),
        ("older", "y", "a", JAN),
    ]

    assert take(rows, None) == to_multiset(
        [
            ("touched", 1, "x", FEB, MAR),
            ("touched", 2, "x", MAR, None),
            ("silent", 1, "x", FEB, None),
            ("older", 1, "x", FEB, None),
        ]
    )


def test_later_snapshots_preserve_scd_ids_and_never_rewrite_closed_versions(
    take, table
):
    take([("a", "x", None, JAN)])
    versions = take([("a", "y", None, FEB)])
    version_ids = set(table.read().select("version_no", "scd_id").collect())
    content_before = table.content()

    assert take([("a", "y", None, FEB)]) == versions
    take([("a", "z", None, MAR)])
    assert version_ids < set(table.read().select("version_no", "scd_id").collect())
    assert set(content_before.folders) < set(table.content().folders)
    assert to_multiset(
        table.content().writes()[-1].read().select("version_no")
    ) == to_multiset([(2,), (3,)])


def test_rejects_source_with_duplicate_keys(take, table):
    with pytest.raises(DataQualityError):
        take([("a", "x", None, JAN), ("a", "y", None, FEB)])
    assert not table.exists()


def test_valid_from_is_inclusive_and_valid_to_is_exclusive(take, table):
    take([("a", "x", None, JAN)])
    take([("a", "y", None, FEB), ("b", "z", None, MAR)])

    assert to_multiset(
        history.versions_as_of(table.read(), FEB).select("city")
    ) == to_multiset([("y",)])
    assert to_multiset(
        history.current_versions(table.read()).select("city")
    ) == to_multiset([("y",), ("z",)])


def test_as_of_join_does_not_fan_out_on_overlapping_versions(spark, take, table):
    for city, updated_at in (("x", JAN), ("y", MAR), ("z", FEB)):
        take([("a", city, None, updated_at)])
    lookups = [
        ("a", JAN),
        ("a", FEB),
        ("a", datetime(2020, 1, 1)),
        ("a", None),
        (None, FEB),
    ]
    lookups_df = make_df(spark, "id string, at timestamp_ntz", lookups)

    joined_df = history.join_version_as_of(
        lookups_df, table.read(), "id", F.col("at"), ["city"]
    )
    unmatched = [(*row, None, None) for row in lookups[2:]]
    assert to_multiset(joined_df) == to_multiset(
        [("a", JAN, 1, "x"), ("a", FEB, 3, "z"), *unmatched]
    )
