"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "?!",
    "one",
    "Ünï çödé 😀 text\u00a0with\u2028odd \x00 spaces ",
]


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) pairs."""
    return make_df(spark, "doc_id long, text string", rows)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with those an operator uses internally."""
    return df.withColumns({name: F.lit("mine") for name in names})


def generate_text(rng: random.Random, length: int, vocab_size: int = 2000) -> str:
    """Generate a text of numbered words, with frequencies heavily skewed toward low numbers."""
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(length))


def read_sample_rows(folder: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as tuples."""
    rows = pq.read_table(f"{folder}/{table}.parquet", columns=list(columns)).to_pylist()
    return [tuple(row[name] for name in columns) for row in rows]
