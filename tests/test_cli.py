"""CLI argument parsing and exit codes."""

import inspect
from pathlib import Path

import pytest

from funnelspark import cli
from funnelspark.plans.shop.sql import CURRENT_ORDERS
from tests.support import assert_matches_sql, append_source_file, write_sources
from tests.worked_example import make_sales_tables

pytestmark = pytest.mark.usefixtures("spark")


def test_every_job_has_unique_name_and_help_text(capsys):
    jobs, parser = cli.find_jobs(), cli.build_parser()
    assert len({job.__name__ for job in jobs}) == len(jobs)
    for job in jobs:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([job.__name__, "--help"])
        assert inspect.getdoc(job) in capsys.readouterr().out


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [
        job.__name__ for job in cli.find_jobs() if f"`{job.__name__}`" not in readme
    ] == []


def test_options_are_parsed_into_typed_job_arguments(spark, odd_dir, tmp_path):
    output_dir = str(tmp_path / "result")
    options = """
        --start-date 2024-06-01 --end-date none --min-order-amount 0.01 --include-test-orders
        --target-customer-id TEST1 --exclude-columns status change_seq load_no
    """
    assert (
        cli.main(
            ["mart_orders_filtered", odd_dir, *options.split(), "--output", output_dir]
        )
        == 0
    )

    query = f"""
        SELECT * EXCLUDE (status, change_seq, load_no) FROM ({CURRENT_ORDERS})
        WHERE order_date >= '2024-06-01' AND total_amount >= 0.01 AND customer_id = 'TEST1'
    """
    assert spark.read.parquet(output_dir).count() > 0
    assert_matches_sql(spark.read.parquet(output_dir), odd_dir, query)


@pytest.mark.parametrize(
    "option", ["--min-order-amount=much", "--start-date=2024-13-01"]
)
def test_malformed_option_exits_with_usage_error(option):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["mart_orders_filtered", "never read", option])


def test_failed_build_exits_with_code_1(tmp_path, empty_dir):
    assert cli.main(["star_schema_build", str(tmp_path / "no sources")]) == 1
    assert cli.main(["shop_daily_run", empty_dir]) == 1


def test_duplicate_rows_fail_data_tests_but_not_build(tmp_path, warehouse_dir, caplog):
    dir_args = [write_sources(tmp_path, **make_sales_tables()), warehouse_dir]
    assert cli.main(["star_schema_build", *dir_args]) == 0
    assert cli.main(["star_data_tests", *dir_args]) == 0

    append_source_file(
        tmp_path, "opportunity_events", make_sales_tables()["opportunity_events"][:1]
    )
    assert cli.main(["star_schema_build", *dir_args]) == 0
    assert cli.main(["star_data_tests", *dir_args]) == 1
    assert caplog.messages[-1].endswith(
        "tests: unique of fact_opportunity_events.event_id"
    )
