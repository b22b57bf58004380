"""Tests for event-time microbatches: batch selection, lookback, backfills and scan pruning."""

from datetime import date, datetime

import pytest

from funnelspark.operators import microbatch
from funnelspark.operators.microbatch import BatchSize, backfill, load_missing_batches
from funnelspark.plans.loads.events import backfill_events, load_event_batches
from funnelspark.sources.table import TableSnapshot
from tests.support import (
    to_multiset,
    append_source_file,
    get_executed_plan,
    make_df,
    write_sources,
)

NOW = datetime(2024, 7, 1)


def make_events_df(spark, *days):
    rows = [(datetime(2024, 6, day, 23, 59, 59),) for day in days]
    return make_df(
        spark, "at timestamp_ntz", [*rows, (None,), (datetime(9999, 12, 31),)]
    )


def get_stored_days(table):
    return sorted(row.batch_start.day for row in table.read().collect())


def test_days_before_lookback_are_loaded_once_and_replaced_only_by_backfill(
    spark, table
):
    load_missing_batches(
        table, make_events_df(spark, 1, 3, 5, 6), "at", BatchSize.DAY, 1, NOW
    )
    load_missing_batches(
        table,
        make_events_df(spark, 1, 1, 2, 5, 5, 6, 6, 7),
        "at",
        BatchSize.DAY,
        1,
        NOW,
    )
    assert get_stored_days(table) == [1, 2, 3, 5, 5, 6, 6, 7, 31]

    old_snapshot = table.content()
    period = (datetime(2024, 6, 2, 12), datetime(2024, 6, 3))
    backfill(table, make_events_df(spark, 1, 1, 2, 2, 4), "at", BatchSize.DAY, period)
    assert get_stored_days(table) == [1, 2, 2, 5, 5, 6, 6, 7, 31]
    assert len(set(old_snapshot.folders) - set(table.content().folders)) == 2


def test_partial_day_is_reloaded_with_predicate_pushdown(
    spark, tmp_path, warehouse_dir, set_conf, monkeypatch
):
    def make_event(day, hour):
        return {"event_timestamp": datetime(2024, 6, day, hour)}

    source_dir = write_sources(
        tmp_path,
        opportunity_events=[make_event(1, 9), make_event(2, 9), make_event(3, 9)],
    )
    load_event_batches(spark, source_dir, warehouse_dir, lookback=0)
    append_source_file(
        tmp_path, "opportunity_events", [make_event(3, 18), make_event(1, 18)]
    )
    plans, original_plus = [], TableSnapshot.plus

    def capture_plan(snapshot, df):
        plans.append(get_executed_plan(df))
        return original_plus(snapshot, df)

    set_conf("spark.sql.maxMetadataStringLength", "1000")
    monkeypatch.setattr(TableSnapshot, "plus", capture_plan)
    daily_df = load_event_batches(spark, source_dir, warehouse_dir, lookback=0)
    assert [row.row_count for row in sorted(daily_df.collect())] == [1, 1, 2]
    assert "GreaterThanOrEqual(event_timestamp,2024-06-03" in plans[0]

    daily_df = load_event_batches(spark, source_dir, warehouse_dir, full_refresh=True)
    assert [row.row_count for row in sorted(daily_df.collect())] == [2, 1, 2]


def test_backfill_rejects_reversed_date_range(spark, empty_dir, warehouse_dir):
    with pytest.raises(ValueError, match="back to"):
        date_range = {"first_day": date(2025, 3, 1), "last_day": date(2024, 6, 30)}
        backfill_events(spark, empty_dir, warehouse_dir, **date_range)


@pytest.mark.parametrize(
    ("size", "start", "following"),
    [
        (BatchSize.HOUR, datetime(2024, 3, 10, 2), datetime(2024, 3, 10, 3)),
        (BatchSize.DAY, datetime(2024, 3, 10), datetime(2024, 3, 11)),
        (BatchSize.MONTH, datetime(2024, 3, 1), datetime(2024, 4, 1)),
        (BatchSize.YEAR, datetime(2024, 1, 1), datetime(2025, 1, 1)),
    ],
)
def test_batch_boundaries_ignore_session_timezone(spark, table, size, start, following):
    dst_gap_ts = datetime(2024, 3, 10, 2, 30)
    df = make_df(spark, "at timestamp_ntz", [(dst_gap_ts,)])
    load_missing_batches(table, df, "at", size, 0, NOW)
    assert to_multiset(table.read()) == to_multiset([(dst_gap_ts, start)])
    assert microbatch.get_lookback_start(table, size, 0) == start
    assert size.shifted(dst_gap_ts, 1) == following
    assert size.shifted(datetime.max, 1) == datetime.max
