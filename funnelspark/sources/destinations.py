"""Destinations for table loads: a SQL warehouse or a directory."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from funnelspark.errors import SettingsError
from funnelspark.sources.table import Warehouse

SETTINGS_PREFIX = "spark.funnelspark.destination"
JDBC_SETTINGS = ("url", "schema", "user", "password")


class Destination(Protocol):
    """Interface for overwriting and reading tables by name."""

    def overwrite(self, name: str, df: DataFrame, column_types: str) -> int:
        """Overwrite a table and return the number of rows written."""

    def read(self, name: str) -> DataFrame:
        """Read a table as a DataFrame."""


@dataclass(frozen=True)
class FolderDestination:
    """Tables stored in a directory. Parquet has no string lengths, so `column_types` is ignored."""

    warehouse: Warehouse

    def overwrite(self, name: str, df: DataFrame, column_types: str) -> int:
        """Overwrite a table and return the number of rows written."""
        return self.warehouse.store(name, df).count()

    def read(self, name: str) -> DataFrame:
        """Read a table as a DataFrame."""
        return self.warehouse.read(name)


@dataclass(frozen=True)
class JdbcDestination:
    """A schema in a SQL warehouse, accessed over JDBC."""

    spark: SparkSession = field(repr=False)
    url: str = field(repr=False)
    schema: str
    credentials: Mapping[str, str] = field(repr=False)

    def overwrite(self, name: str, df: DataFrame, column_types: str) -> int:
        """Recreate a table with the given SQL column types, counting rows as they are written."""
        observation = Observation()
        observed_df = df.observe(observation, F.count("*").alias("rows"))
        writer = observed_df.write.option("createTableColumnTypes", column_types)
        writer.jdbc(
            self.url, f"{self.schema}.{name}", "overwrite", dict(self.credentials)
        )
        return observation.get["rows"]

    def read(self, name: str) -> DataFrame:
        """Read a table as a DataFrame."""
        table = f"{self.schema}.{name}"
        return self.spark.read.jdbc(self.url, table, properties=dict(self.credentials))


def has_destination_settings(spark: SparkSession) -> bool:
    """Return whether the session has any destination settings."""
    return any(
        spark.conf.get(f"{SETTINGS_PREFIX}.{n}", None)
        for n in ("folder", *JDBC_SETTINGS)
    )


def destination_from_settings(spark: SparkSession) -> Destination:
    """Create the destination configured under `spark.funnelspark.destination`.

    Requires either `folder`, or all of `url`, `schema`, `user` and `password`.
    """
    folder = spark.conf.get(f"{SETTINGS_PREFIX}.folder", None)
    jdbc_conf = {
        name: spark.conf.get(f"{SETTINGS_PREFIX}.{name}", None)
        for name in JDBC_SETTINGS
    }
    if bool(folder) == bool(jdbc_conf["url"]):
        raise SettingsError(
            f"set either {SETTINGS_PREFIX}.folder or {SETTINGS_PREFIX}.url"
        )
    if folder:
        return FolderDestination(Warehouse(spark, folder))
    missing_keys = [
        f"{SETTINGS_PREFIX}.{name}" for name, value in jdbc_conf.items() if not value
    ]
    if missing_keys:
        raise SettingsError(f"missing settings: {', '.join(missing_keys)}")
    credentials = {"user": jdbc_conf["user"], "password": jdbc_conf["password"]}
    return JdbcDestination(spark, jdbc_conf["url"], jdbc_conf["schema"], credentials)
