"""Delimited files: lossless round trips and rejection of malformed input."""

from datetime import date, datetime
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import DataFrameWriter

from funnelspark.plans.date_dimension import CALENDAR_SCHEMA, load_calendar
from funnelspark.plans.sales import flat_files
from funnelspark.sources.delimited import read_flat_files, write_flat_files
from funnelspark.sources.raw import create_literal_df
from funnelspark.sources.schemas import TEXT, build_schema
from funnelspark.sources.table import Warehouse
from tests.support import to_multiset, make_df

CALENDAR_HEADER = ",".join(CALENDAR_SCHEMA.names)


def test_flat_file_round_trip_preserves_values(spark, tmp_path):
    chars = ["", *'\\nNs"\t\n\r\0 #😀', "\N{BYTE ORDER MARK}"]
    texts = [None, *sorted({"".join(parts) for parts in product(chars, repeat=3)})]
    timestamps = [None, datetime(2024, 3, 10, 2, 30), datetime(1, 1, 1, 0, 0, 0, 1)]
    amounts = [None, Decimal("-9999999999999.99")]
    rows = [
        (text, timestamps[n % 3], amounts[n % 2], text) for n, text in enumerate(texts)
    ]
    source_df = make_df(
        spark, "a string, at timestamp_ntz, amount decimal(15,2), z string", rows
    )

    write_flat_files(source_df, str(tmp_path / "flat"))
    result_df = read_flat_files(
        spark, str(tmp_path / "flat"), source_df.schema, escaped=True
    )
    assert to_multiset(result_df) == to_multiset(rows)


def test_preserves_backslashes_in_external_files(spark, tmp_path):
    (tmp_path / "teams.tsv").write_text("team\nSales\\north\n")
    teams_df = read_flat_files(spark, str(tmp_path), build_schema(team=TEXT))
    assert to_multiset(teams_df) == to_multiset([(r"Sales\north",)])


def test_star_from_flat_files_assigns_surrogate_key_to_null_member(
    spark, tmp_path, warehouse_dir
):
    ts, amount = datetime(2024, 5, 6, 7), Decimal(5)
    events = [
        (ts, "b", "c", *[None] * 7, amount, None, 2024, 5),
        (ts, "b", "c", *[None] * 7, amount, None, 2024, 5),
        (None, "", "c", "group", *[None] * 10),
        (None,) * 14,
    ]
    export_dir = str(tmp_path / "flat")
    events_df = create_literal_df(spark, events, flat_files.FLAT_EVENT_SCHEMA)
    flat_files.export_flat_events(events_df, export_dir)

    assert to_multiset(
        flat_files.star_from_flat_files(spark, export_dir, warehouse_dir)
    ) == to_multiset(
        [
            *[(3, 2, 1, 1, 1, 20240506, ts, amount, None)] * 2,
            (2, 3, 1, 1, 1, None, None, None, None),
            (1, 1, 1, 1, 1, None, None, None, None),
        ]
    )
    sales_persons_df = Warehouse(spark, warehouse_dir).read("flat_dim_sales_person")
    assert to_multiset(sales_persons_df) == to_multiset([(1, None), (2, ""), (3, "b")])


def export_events(spark, tmp_path, events):
    """Write event dicts to flat files and return the directory. Missing columns are null."""
    schema = flat_files.FLAT_EVENT_SCHEMA
    export_dir = str(tmp_path / "flat")
    rows = ([event.get(column) for column in schema.names] for event in events)
    flat_files.export_flat_events(create_literal_df(spark, rows, schema), export_dir)
    return export_dir


def test_members_do_not_leak_between_flat_dimensions(spark, tmp_path, warehouse_dir):
    events = [
        *[{"sales_person_name": "x", "stage_name": "x", "service_name": "x"}] * 2,
        {
            "sales_person_name": "",
            "stage_name": "x",
            "product_name": "x",
            "region_name": "",
        },
    ]
    fact_df = flat_files.star_from_flat_files(
        spark, export_events(spark, tmp_path, events), warehouse_dir
    )

    assert to_multiset(row[:5] for row in fact_df.collect()) == {
        (2, 1, 1, 1, 1): 2,
        (1, 1, 2, 2, 1): 1,
    }
    for name, members in {
        "sales_person": [(1, ""), (2, "x")],
        "customer": [(1, None, None, None)],
        "product": [(1, None, "x"), (2, "x", None)],
        "branch": [(1, None, None), (2, None, "")],
        "stage": [(1, "x")],
    }.items():
        dimension_df = Warehouse(spark, warehouse_dir).read(f"flat_dim_{name}")
        assert dimension_df.columns == [
            f"{name}_key",
            *flat_files.FLAT_DIMENSIONS[name],
        ]
        assert to_multiset(dimension_df) == to_multiset(members)


def test_flat_dimensions_share_single_event_scan(
    spark, tmp_path, monkeypatch, set_conf
):
    set_conf("spark.sql.maxMetadataStringLength", "1000")
    export_dir = export_events(spark, tmp_path, [{"stage_name": "lead"}])
    plans = {}
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path, **options):
        plans[path] = writer._df._jdf.queryExecution().sparkPlan().toString()
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    flat_files.star_from_flat_files(spark, export_dir)

    (parsed_events_path,) = (
        path for path, plan in plans.items() if "FileScan csv" in plan
    )
    scan_count = sum(plan.count(parsed_events_path) for plan in plans.values())
    assert scan_count == 2, "one scan for the dimensions and one for the fact"


def test_reads_file_with_japanese_header_and_empty_fields(spark, tmp_path):
    fields = ["2024-01-15 10:30:00", *"abcdefghi", "500", "", "2024", "1"]
    lines = ("\t".join(line) + "\r\n" for line in (flat_files.JAPANESE_HEADER, fields))
    (tmp_path / "events.tsv").write_text("".join(lines), encoding="utf-8")

    fact_df = flat_files.star_from_flat_files(
        spark, str(tmp_path), japanese_header=True
    )
    assert to_multiset(fact_df) == to_multiset(
        [(1, 1, 1, 1, 1, 20240115, datetime(2024, 1, 15, 10, 30), 500, None)]
    )


def test_default_calendar_covers_2020_through_2030(spark):
    days = sorted(load_calendar(spark).collect())
    assert len(days) == 4018
    assert days[0] == (20200101, date(2020, 1, 1), 2020, 1, 1, 1, "水")
    assert days[-1] == (20301231, date(2030, 12, 31), 2030, 12, 31, 4, "火")


@pytest.mark.parametrize(
    "content",
    [
        f"{CALENDAR_HEADER}\n20240101,2024-01-01,next year,1,1,1,月\n",
        f"{CALENDAR_HEADER.replace('month,day', 'day,month')}\n20240102,2024-01-02,2024,2,1,1,火\n",
    ],
    ids=["malformed value", "swapped columns"],
)
def test_rejects_calendar_file_with_schema_mismatch(spark, tmp_path, content):
    (tmp_path / "calendar.csv").write_text(content, encoding="utf-8")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        load_calendar(spark, str(tmp_path / "calendar.csv")).collect()
