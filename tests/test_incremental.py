"""Tests for the incremental load strategies: writes, validation and schema evolution."""

from datetime import date, datetime

import pytest

from funnelspark.errors import DataQualityError, SchemaError
from funnelspark.operators import incremental
from funnelspark.operators.incremental import (
    append,
    apply_changes,
    delete_insert,
    merge,
)
from funnelspark.sources.table import TableSnapshot
from tests.support import to_multiset, make_df

ID_VALUE_SCHEMA = "id int, value string"


def test_merge_upserts_with_null_safe_keys(spark, table):
    merge(
        table,
        make_df(spark, ID_VALUE_SCHEMA, [(1, "a"), (2, "b"), (None, "c")]),
        ["id"],
    )
    merge(
        table,
        make_df(spark, ID_VALUE_SCHEMA, [(2, None), (3, "d"), (None, "e")]),
        ["id"],
    )
    assert to_multiset(table.read()) == to_multiset(
        [(1, "a"), (2, None), (3, "d"), (None, "e")]
    )


def test_merge_rejects_duplicate_keys_and_leaves_table_unchanged(spark, table):
    merge(table, make_df(spark, ID_VALUE_SCHEMA, [(1, "a")]), ["id"])
    with pytest.raises(DataQualityError, match="repeats values of id"):
        merge(
            table,
            make_df(spark, ID_VALUE_SCHEMA, [(1, "b"), (2, "c"), (2, "d")]),
            ["id"],
        )
    assert to_multiset(table.read()) == to_multiset([(1, "a")])


def test_merge_can_move_row_to_another_partition(spark, table):
    schema = "day date, id int"
    monday = date(2024, 1, 1)
    merge(
        table,
        make_df(spark, schema, [(monday, 1), (None, 2)]),
        ["id"],
        partition_by="day",
    )
    merge(table, make_df(spark, schema, [(None, 1)]), ["id"])
    assert to_multiset(table.read()) == to_multiset([(None, 1), (None, 2)])
    assert table.read().where("day IS NOT NULL").count() == 0


def test_append_and_merge_can_be_interleaved(spark, table):
    for value in "ab":
        append(table, make_df(spark, ID_VALUE_SCHEMA, [(1, value), (2, value)]))
    merge(table, make_df(spark, ID_VALUE_SCHEMA, [(2, "c")]), ["id"])
    append(table, make_df(spark, ID_VALUE_SCHEMA, [(2, "d")]))
    assert to_multiset(table.read()) == to_multiset(
        [(1, "a"), (1, "b"), (2, "c"), (2, "d")]
    )


def test_stored_watermark_avoids_scan_and_is_never_stale(spark, table, monkeypatch):
    for df in (spark.range(3), spark.range(0)):
        append(table, df, mark_on="id")
    with monkeypatch.context() as patched:
        patched.delattr(TableSnapshot, "read")
        assert to_multiset(
            incremental.filter_after_watermark(spark.range(5), table, "id")
        ) == to_multiset([(3,), (4,)])
    append(table, spark.range(3, 4))
    assert to_multiset(
        incremental.filter_after_watermark(spark.range(5), table, "id")
    ) == to_multiset([(4,)])


def test_delete_insert_preserves_duplicate_rows(spark, table):
    delete_insert(
        table,
        make_df(spark, ID_VALUE_SCHEMA, [(1, "a"), (1, "b"), (2, "c"), (2, "c")]),
        ["id"],
    )
    delete_insert(table, make_df(spark, ID_VALUE_SCHEMA, [(1, "d"), (1, "d")]), ["id"])
    assert to_multiset(table.read()) == to_multiset(
        [(1, "d"), (1, "d"), (2, "c"), (2, "c")]
    )


def test_append_is_idempotent_per_batch_id(spark, table):
    for batch_id in (0, 0, 1, 0):
        append(
            table, make_df(spark, ID_VALUE_SCHEMA, [(batch_id, "a")]), batch=batch_id
        )
    assert to_multiset(table.read()) == to_multiset([(0, "a"), (1, "a")])


def test_apply_changes_ignores_stale_updates(spark, table):
    for changes in (
        [(1, 5, "new"), (1, 4, "old"), (2, 1, "old")],
        [(1, 3, "late"), (2, 6, None)],
    ):
        apply_changes(
            table,
            make_df(spark, "id int, seq int, value string", changes),
            ["id"],
            "seq",
        )
    assert to_multiset(table.read()) == to_multiset([(1, 5, "new"), (2, 6, None)])


def test_watermark_filter_is_exclusive_and_keeps_all_rows_without_watermark(
    spark, table
):
    watermark = datetime(2024, 3, 10, 2, 30, 0, 5)
    rows = [
        (None,),
        (datetime(2024, 1, 1),),
        (watermark,),
        (watermark.replace(microsecond=6),),
    ]
    source_df = make_df(spark, "at timestamp_ntz", rows)

    assert to_multiset(
        incremental.filter_after_watermark(source_df, table, "at")
    ) == to_multiset(rows)
    append(table, make_df(spark, "at timestamp_ntz", [(None,)]))
    assert to_multiset(
        incremental.filter_after_watermark(source_df, table, "at")
    ) == to_multiset(rows)
    append(table, make_df(spark, "at timestamp_ntz", [(watermark,)]))
    assert to_multiset(
        incremental.filter_after_watermark(source_df, table, "at")
    ) == to_multiset(rows[-1:])


@pytest.mark.parametrize(
    ("policy", "columns", "rows"),
    [
        ("ignore", "id:int old:string n:int", [(1, "a", 1), (2, "b", 5), (3, None, 6)]),
        (
            "append_new_columns",
            "id:int old:string n:int new:string",
            [(1, "a", 1, None), (2, "b", 5, "x"), (3, None, 6, "y")],
        ),
        (
            "sync_all_columns",
            "id:int n:bigint new:string",
            [(1, 1, None), (2, 5, "x"), (3, 6, "y")],
        ),
    ],
)
def test_schema_change_policies(spark, table, policy, columns, rows):
    table.replace(
        make_df(spark, "id int, old string, n int", [(1, "a", 1), (2, "b", 2)])
    )
    batch_df = make_df(
        spark, "new string, n bigint, id int", [("x", 5, 2), ("y", 6, 3)]
    )

    merge(table, batch_df, ["id"], on_schema_change=policy)
    assert [field.simpleString() for field in table.read().schema] == columns.split()
    assert to_multiset(table.read()) == to_multiset(rows)


def test_fail_policy_rejects_type_change_before_writing_but_allows_reordered_columns(
    spark, table
):
    table.replace(make_df(spark, ID_VALUE_SCHEMA, [(1, "a")]))
    with pytest.raises(SchemaError, match="value:int"):
        merge(
            table,
            make_df(spark, "id int, value int", [(1, 1)]),
            ["id"],
            on_schema_change="fail",
        )
    assert table.obsolete_folders() == []

    append(
        table,
        make_df(spark, "value string, id int", [("b", 2)]),
        on_schema_change="fail",
    )
    assert to_multiset(table.read()) == to_multiset([(1, "a"), (2, "b")])


def test_dropped_and_readded_column_is_null_for_existing_rows(spark, table):
    for schema, row in (
        (ID_VALUE_SCHEMA, (1, "a")),
        ("id int", (2,)),
        (ID_VALUE_SCHEMA, (3, "c")),
    ):
        append(
            table, make_df(spark, schema, [row]), on_schema_change="sync_all_columns"
        )
    assert to_multiset(table.read()) == to_multiset([(1, None), (2, None), (3, "c")])
