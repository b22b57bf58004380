"""Tests that compaction in long-running streams limits the folder count and preserves rows."""

import random

import pytest

from funnelspark.operators import maintenance
from funnelspark.operators.incremental import append, delete_insert
from funnelspark.operators.maintenance import compact_recent_batches
from tests.support import (
    assert_matches_sql,
    to_multiset,
    append_source_file,
    make_df,
    write_sources,
)
from tests.test_load_costs import count_stored_rows
from tests.test_restarts import STREAMING_SOURCES, STREAMS, TABLES


@pytest.fixture(autouse=True)
def fold_pairs(monkeypatch):
    monkeypatch.setattr(maintenance, "BATCHES_PER_FOLD", 2)


def test_folder_count_and_write_amplification_grow_logarithmically(
    spark, table, warehouse_dir
):
    append(table, spark.range(-1000, 0))
    initial_folder = table.content().folders[0]
    for batch_id in range(1, 9):
        append(table, spark.range(batch_id, batch_id + 1), batch=batch_id)
        compact_recent_batches(table)
        compact_recent_batches(table)
        assert len(table.content().folders) == 1 + batch_id.bit_count()

    assert (table.content().folders[0], table.last_batch()) == (initial_folder, 8)
    assert to_multiset(table.read()) == to_multiset((n,) for n in range(-1000, 9) if n)
    assert count_stored_rows(warehouse_dir) == 1000 + 8 + (2 + 4 + 2 + 8)


@pytest.mark.parametrize("partition_by", [None, "part"])
def test_compaction_does_not_restore_replaced_rows(spark, table, partition_by):
    rng, expected = random.Random(1), []
    for batch_id in range(7):
        rows = [
            (rng.choice([None, 1, 2, 3]), batch_id, rng.choice("ab"))
            for _ in range(6 - batch_id)
        ]
        batch_df = make_df(spark, "key int, batch int, part string", rows)
        delete_insert(table, batch_df, ["key"], partition_by=partition_by)
        compact_recent_batches(table)
        expected = [
            old for old in expected if old[0] not in {new[0] for new in rows}
        ] + rows
        assert to_multiset(table.read()) == to_multiset(expected)


@pytest.mark.parametrize("table_name", STREAMS)
def test_stream_recovers_from_failure_during_compaction(
    spark, tmp_path, warehouse_dir, stop_at_commit, table_name
):
    job, reference_sql = STREAMS[table_name]
    source_dir = write_sources(
        tmp_path, **TABLES | {name: TABLES[name][::4] for name in STREAMING_SOURCES}
    )
    for name in STREAMING_SOURCES:
        for offset in (1, 2, 3):
            append_source_file(tmp_path, name, TABLES[name][offset::4])

    stop_at_commit(table_name, 4)
    with pytest.raises(Exception, match="stopped by the test"):
        job(spark, source_dir, warehouse_dir, files_per_batch=1)
    assert_matches_sql(
        job(spark, source_dir, warehouse_dir, files_per_batch=1),
        source_dir,
        reference_sql,
    )
