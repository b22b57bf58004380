"""Helpers for building small inputs and comparing results."""

import uuid
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from funnelspark.operators.packed import ListGroup
from funnelspark.sources.raw import create_literal_df
from funnelspark.sources.schemas import SOURCE_SCHEMAS


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from a DDL schema string and rows."""
    return create_literal_df(spark, rows, StructType.fromDDL(schema))


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset of tuples, rounding floats to 11 significant digits."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(
            float(f"{value:.11g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def make_packed_columns(
    group: ListGroup, size: int, **overrides: str
) -> dict[str, str]:
    """Build a group's packed list columns, filling any not in `overrides` with `size` NULL entries."""
    return dict.fromkeys(group.lists.values(), ",".join(["NULL"] * size)) | overrides


def append_source_file(
    folder: Path, table_name: str, rows: Iterable[Sequence | Mapping]
) -> None:
    """Append a Parquet file to a source table. Each row is a tuple of all columns or a mapping of a subset."""
    schema = SOURCE_SCHEMAS[table_name]
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    # Spark ignores file names that start with '_', so a running stream never reads a partial file.
    pq.write_table(table, table_dir / "_arriving")
    (table_dir / "_arriving").rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def write_sources(folder: Path, **tables: Iterable[Sequence | Mapping]) -> str:
    """Write all source tables to `folder` and return its path. Omitted tables are written empty."""
    for table_name in SOURCE_SCHEMAS:
        append_source_file(folder, table_name, tables.get(table_name, []))
    return str(folder)


def run_sql(source_dir: str | Path, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the tables in `source_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table_name in SOURCE_SCHEMAS:
            path = Path(source_dir) / f"{table_name}.parquet"
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).create_view(table_name)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(actual_df: DataFrame, source_dir: str | Path, sql: str) -> None:
    """Assert that `actual_df` has the same columns and rows as the SQL result, ignoring row order."""
    expected_columns, expected_rows = run_sql(source_dir, sql)
    assert actual_df.columns == expected_columns
    assert to_multiset(actual_df) == to_multiset(expected_rows)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def compute_roc_auc(scores_and_labels: Iterable[tuple[float, bool]]) -> float:
    """Compute ROC AUC: the probability that a positive outscores a negative, counting ties as half."""
    samples = pd.DataFrame(scores_and_labels, columns=["score", "positive"])
    num_positives = samples.positive.sum()
    num_negatives = (~samples.positive).sum()
    rank_sum = samples.score.rank()[samples.positive].sum()
    return (rank_sum - num_positives * (num_positives + 1) / 2) / (
        num_positives * num_negatives
    )
