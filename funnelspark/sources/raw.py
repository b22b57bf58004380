"""Batch and streaming readers for the raw sources."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from funnelspark.session import tune_session
from funnelspark.sources.schemas import SOURCE_SCHEMAS


@dataclass(frozen=True)
class Sources:
    """A directory of raw sources, each stored as a `<name>.parquet` file or subdirectory."""

    spark: SparkSession
    folder: str

    def __post_init__(self):
        tune_session(self.spark)

    def path(self, name: str) -> str:
        """Return the path of a source."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a source with its declared schema."""
        return self.spark.read.schema(SOURCE_SCHEMAS[name]).parquet(self.path(name))

    def as_sql(self, name: str) -> str:
        """Return SQL that reads a source with its declared schema, for use in view definitions.

        A DataFrame caches its initial file listing, whereas this query lists files on every use.
        SQL can't declare a schema for a path, so each column is cast to its type. A column missing
        from all files resolves to the NULL lateral column alias defined earlier in the SELECT.
        """
        schema = SOURCE_SCHEMAS[name]
        path = self.path(name).replace("`", "``")
        null_aliases = ", ".join(f"NULL AS {column}" for column in schema.names)
        types = {field.name: field.dataType.simpleString() for field in schema}
        casts = ", ".join(
            f"CAST({column} AS {dtype}) _{column}" for column, dtype in types.items()
        )
        projection = ", ".join(f"_{column} AS {column}" for column in schema.names)
        relation = f"parquet.`{path}` WITH ('mergeSchema' = 'true')"
        return (
            f"SELECT {projection} FROM (SELECT {null_aliases}, {casts} FROM {relation})"
        )

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """Read a source as a file stream with its declared schema."""
        reader = self.spark.readStream.schema(SOURCE_SCHEMAS[name])
        if max_files_per_trigger is not None:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        # A literal stream path must be a directory, so use a glob to also match a single file.
        return reader.parquet(f"{self.folder}/{{{name}}}.parquet")

    def code_list(self, list_name: str) -> DataFrame:
        """Read one lookup list from the shared `master_codes` source."""
        return self.read("master_codes").where(F.col("list_name") == list_name)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from literal rows, using Arrow so reads need no Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
