"""Table writes are atomic, and maintenance operations do not lose data."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from funnelspark.errors import TableError
from funnelspark.operators.incremental import merge
from funnelspark.plans.loads import housekeeping, rehearsals
from funnelspark.sources.table import Table, Warehouse
from tests.support import to_multiset, make_df


def test_reading_missing_table_raises(table):
    assert not table.exists()
    with pytest.raises(TableError, match="no table"):
        table.read()


def test_self_overwrite_preserves_snapshot_isolation(spark, table):
    original_df = table.replace(spark.range(2))
    table.replace(table.read().withColumn("id", F.col("id") + 10))

    assert to_multiset(original_df) == to_multiset([(0,), (1,)])
    assert to_multiset(housekeeping.read_table(spark, table.path)) == to_multiset(
        [(10,), (11,)]
    )


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(spark.range(1), batch=1)
    with pytest.raises(Exception, match="broken row"):
        table.replace(
            spark.range(9).where("assert_true(id < 8, 'broken row') IS NULL"), batch=2
        )

    assert to_multiset(table.read()) == to_multiset([(0,)])
    assert table.last_batch() == 1


def test_partition_listing_and_pruning_handle_special_characters_and_nulls(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path / "a,b c=%20"))
    values = ["plain", "a/b", "x=1, y=2", "100%", "[*]", None]
    stored_df = table.replace(
        make_df(spark, "part string, n int", [(v, 1) for v in values]), "part"
    )

    assert to_multiset(stored_df) == to_multiset((value, 1) for value in values)
    assert table.content().partitions() == set(values)
    pruned_content = table.content().in_partitions(
        lambda value: value in ("100%", "a/b")
    )
    assert to_multiset(pruned_content.read()) == to_multiset([("100%", 1), ("a/b", 1)])


def test_commit_log_tracks_folders_and_new_reader_sees_latest_commit(spark, table):
    table.replace(spark.range(40, numPartitions=40))
    for batch_id in range(12):
        table.commit(table.content(), batch=batch_id)
        assert Table(spark, table.path).last_batch() == batch_id
    assert len(table.content().folders) == 1


def test_obsolete_folders_include_superseded_and_uncommitted_data(spark, table):
    table.replace(spark.range(1))
    superseded_folder, uncommitted_folder = table.content().plus(spark.range(2)).folders
    table.replace(spark.range(3))

    expected = [
        (f"{table.path}/{name}",) for name in (superseded_folder, uncommitted_folder)
    ]
    assert to_multiset(
        housekeeping.list_obsolete_folders(spark, table.path)
    ) == to_multiset(expected)


def test_compaction_preserves_rows_and_last_batch(spark, table):
    for batch_id in range(3):
        batch_df = spark.range(batch_id, 4, numPartitions=4).withColumn(
            "n", F.lit(batch_id)
        )
        merge(table, batch_df, ["id"], batch=batch_id)

    compacted_df = housekeeping.compact_table(spark, table.path)
    assert to_multiset(compacted_df) == to_multiset([(0, 0), (1, 1), (2, 2), (3, 2)])
    assert len(table.read().inputFiles()) == 1
    assert table.last_batch() == 2


def test_retention_preserves_cutoff_rows_nulls_and_unaffected_partitions(spark, table):
    now = datetime(2025, 7, 1)
    future = datetime(2030, 1, 1)
    cutoff = datetime(2025, 4, 2)
    expired = datetime(2025, 4, 1, 23, 59, 59, 999_999)
    retained_rows = [
        (cutoff, "mixed"),
        (cutoff, "mixed"),
        (None, "mixed"),
        (future, "recent"),
    ]
    df = make_df(
        spark,
        "updated_at timestamp_ntz, part string",
        [*retained_rows, (expired, "mixed")],
    )
    table.replace(df, "part")
    mixed_folder, recent_folder = table.content().folders

    assert to_multiset(
        housekeeping.clean_table(spark, table.path, days_to_keep=90, now=now)
    ) == to_multiset(retained_rows)
    cleaned_content = table.content()
    assert recent_folder in cleaned_content.folders
    assert table.obsolete_folders() == [f"{table.path}/{mixed_folder}"]

    housekeeping.clean_table(spark, table.path, days_to_keep=90, now=now)
    assert table.content() == cleaned_content


def test_retention_does_not_restore_superseded_rows(spark, table):
    for year in (2030, 2000):
        batch_df = make_df(
            spark, "id int, updated_at timestamp_ntz", [(1, datetime(year, 1, 1))]
        )
        merge(table, batch_df, ["id"])
    assert (
        housekeeping.clean_table(spark, table.path, now=datetime(2025, 7, 1)).count()
        == 0
    )


def test_backup_restores_rows_partitioning_and_last_batch_after_overwrite(spark, table):
    rows = [(date(2024, 1, 1), 1), (None, 2)]
    table.replace(make_df(spark, "day date, n int", rows), "day", batch=3)
    housekeeping.back_up_table(spark, table.path)
    table.replace(spark.range(5), batch=4)

    with pytest.raises(TableError, match="already exists"):
        housekeeping.back_up_table(spark, table.path)
    assert to_multiset(Table(spark, table.path + "_backup").read()) == to_multiset(rows)
    assert to_multiset(housekeeping.restore_table(spark, table.path)) == to_multiset(
        rows
    )
    assert (table.content().partition_by, table.last_batch()) == ("day", 3)


def test_restore_without_backup_raises_and_leaves_table_unchanged(spark, table):
    table.replace(spark.range(1))
    with pytest.raises(TableError):
        housekeeping.restore_table(spark, table.path)
    assert to_multiset(table.read()) == to_multiset([(0,)])


def test_rollback_simulation_leaves_table_unchanged(spark, table):
    schema = "order_id string, change_seq int, total_amount decimal(15,2), updated_at timestamp_ntz"
    old_ts = datetime(2024, 1, 1)
    new_ts = datetime(2024, 2, 1)
    table.replace(make_df(spark, schema, [("a", 1, 10, old_ts)]))
    changes_df = make_df(spark, schema, [("a", 2, 30, new_ts), ("b", 3, None, None)])

    expected = [
        ("updated", 2, 30, new_ts),
        ("backup", 1, 10, old_ts),
        ("restored", 1, 10, old_ts),
    ]
    assert to_multiset(rehearsals.simulate_rollback(table, changes_df)) == to_multiset(
        expected
    )
    assert to_multiset(table.read()) == to_multiset([("a", 1, 10, old_ts)])


def test_compare_schema_policies_returns_result_per_policy(spark):
    target_df = make_df(spark, "id int, old int", [(1, 5)])
    batch_df = make_df(spark, "id int, new int", [(1, 6)])

    assert to_multiset(
        rehearsals.compare_schema_policies(
            Warehouse(spark), target_df, batch_df, ["id"]
        )
    ) == to_multiset(
        [
            ("ignore", 1, 5, None, "id,old"),
            ("fail", 1, 5, None, "id,old"),
            ("append_new_columns", 1, 5, 6, "id,new,old"),
            ("sync_all_columns", 1, None, 6, "id,new"),
        ]
    )


def test_compare_schemas_matches_columns_by_name(spark, tmp_path):
    old_path = str(tmp_path / "old")
    new_path = str(tmp_path / "new")
    make_df(
        spark, "id int, gone string, n int", [(1, "a", 1), (2, None, 2)]
    ).write.parquet(old_path)
    make_df(spark, "n bigint, fresh date, id int", [(1, None, 3)]).write.parquet(
        new_path
    )

    assert to_multiset(
        housekeeping.compare_schemas(spark, old_path, new_path)
    ) == to_multiset(
        [
            ("id", "same", "int", "int", 2, 1),
            ("gone", "removed", "string", None, 1, None),
            ("n", "type_changed", "int", "bigint", 2, 1),
            ("fresh", "added", None, "date", None, 0),
        ]
    )
