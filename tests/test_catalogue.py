"""Product catalogue generation and loading into folder and JDBC destinations."""

from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter

from funnelspark import cli
from funnelspark.errors import SettingsError
from funnelspark.operators.schema_changes import conform_to_schema
from funnelspark.plans.sales import catalogue
from funnelspark.sources.destinations import SETTINGS_PREFIX, destination_from_settings
from funnelspark.sources.raw import Sources
from funnelspark.sources.table import Warehouse
from tests.support import make_df, write_sources

# Dummy URL and credentials; the tests never open a connection.
JDBC_SETTINGS = {
    "url": "jdbc:none:",
    "schema": "staging",
    "user": "loader",
    "password": "made-up",
}


@pytest.fixture
def sources(tmp_path):
    codes = [
        ("category", 10, "z"),
        ("category", 10, "b"),
        ("category", 2, " a%s "),
        ("category", 3, None),
        ("service", None, "x"),
        *(("service", code_no, f"s{code_no}") for code_no in range(6)),
        ("region", 1, "elsewhere"),
    ]
    columns = ("list_name", "code_no", "code_name")
    return write_sources(
        tmp_path, master_codes=[dict(zip(columns, c, strict=True)) for c in codes]
    )


def make_stub_session(**settings):
    return SimpleNamespace(
        conf={f"{SETTINGS_PREFIX}.{name}": v for name, v in settings.items()}
    )


def test_load_generates_products_per_category_service_pair_and_is_idempotent(
    spark, sources, warehouse_dir, set_conf
):
    set_conf(f"{SETTINGS_PREFIX}.folder", warehouse_dir)
    pairs = sorted(catalogue.product_master_load(spark, sources).collect())

    categories = {2: " a%s ", 10: "b"}
    expected = [
        (c, s, name, f"s{s}") for c, name in categories.items() for s in range(6)
    ]
    assert [pair[:4] for pair in pairs] == expected
    ids = [product_id for pair in pairs for product_id in pair.product_ids]
    assert ids == list(range(1, len(ids) + 1))
    assert {len(pair.product_ids) for pair in pairs} == {1, 2, 3}
    for pair in pairs:
        names = [template % pair[2:4] for template in catalogue.NAME_TEMPLATES]
        assert pair.product_names == names[: len(pair.product_ids)]

    assert sorted(catalogue.product_master_load(spark, sources).collect()) == pairs
    assert Warehouse(spark, warehouse_dir).read("products").count() == len(ids)


def test_cli_requires_destination(spark, sources, caplog):
    assert cli.main(["product_master_load", sources]) == 1
    assert "set either" in caplog.messages[-1]


def test_jdbc_destination_writes_typed_tables_in_order(spark, sources, monkeypatch):
    calls = []

    def fake_option(writer, name, value):
        calls.append((name, value))
        return writer

    def fake_jdbc(writer, url, table, mode, properties):
        calls.append((url, table, mode, properties["user"]))
        writer.save(format="noop", mode=mode)

    monkeypatch.setattr(DataFrameWriter, "option", fake_option)
    monkeypatch.setattr(DataFrameWriter, "jdbc", fake_jdbc)
    destination = destination_from_settings(make_stub_session(**JDBC_SETTINGS))
    row_counts = catalogue.load_catalogue(Sources(spark, sources), destination)

    assert calls[1::2] == [
        ("jdbc:none:", f"staging.{name}", "overwrite", "loader")
        for name in ("categories", "services", "products")
    ]
    assert calls[0] == (
        "createTableColumnTypes",
        "category_id BIGINT, category_name VARCHAR(100)",
    )
    assert (row_counts["categories"], row_counts["services"]) == (2, 6)
    assert 12 < row_counts["products"] < 36
    assert JDBC_SETTINGS["password"] not in repr(destination)


@pytest.mark.parametrize(
    ("settings", "message"),
    [
        ({"user": "loader"}, "either"),
        (JDBC_SETTINGS | {"folder": "somewhere"}, "either"),
        (JDBC_SETTINGS | {"schema": ""}, "missing settings: .*schema"),
    ],
)
def test_invalid_destination_settings_fail_before_reading(settings, message):
    with pytest.raises(SettingsError, match=message):
        catalogue.product_master_load(make_stub_session(**settings), "never read")


def test_null_in_required_column_fails_load(spark):
    schema, _ = catalogue.TABLES["categories"]
    df = conform_to_schema(
        make_df(spark, "category_id int, category_name string", [(1, None)]), schema
    )
    assert df.schema == schema
    with pytest.raises(Exception, match="category_name must not be null"):
        df.collect()
