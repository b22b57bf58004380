"""Staging layer: clean each sales source without dropping rows.

Strings are trimmed, email addresses are lowercased and null amounts default to 0. The rules are SQL
strings because only a view defined in SQL re-lists its source files on every query.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from funnelspark.sources.raw import Sources
from funnelspark.sources.schemas import MONEY, SOURCE_SCHEMAS, TEXT


@dataclass(frozen=True)
class StagingSource:
    """Staging config for a source. For a `master_codes` list, `columns` maps names to aliases."""

    source: str
    code_list: str | None = None
    columns: Mapping[str, str] | None = None

    def expressions(self) -> list[str]:
        """Return the SQL select expressions for the cleaned columns."""
        schema = SOURCE_SCHEMAS[self.source]
        expressions = []
        for column, alias in (
            self.columns or {name: name for name in schema.names}
        ).items():
            data_type = schema[column].dataType
            expr = column
            if data_type == TEXT:
                expr = f"lower(trim({expr}))" if alias == "email" else f"trim({expr})"
            elif data_type == MONEY:
                expr = f"coalesce({expr}, 0)"
            expressions.append(f"{expr} AS {alias}")
        return expressions

    def condition(self) -> str:
        """Return the SQL predicate that filters the source rows."""
        return f"list_name = '{self.code_list}'" if self.code_list else "true"

    def as_sql(self, sources: Sources) -> str:
        """Return a staging query that reads the source files present at execution time."""
        raw_sql = sources.as_sql(self.source)
        return f"SELECT {', '.join(self.expressions())} FROM ({raw_sql}) WHERE {self.condition()}"

    def apply(self, raw_df: DataFrame) -> DataFrame:
        """Apply the staging rules to a batch or streaming DataFrame."""
        return raw_df.where(self.condition()).selectExpr(*self.expressions())


def _code_list_source(name: str, id_column: str) -> StagingSource:
    return StagingSource(
        "master_codes", name, {id_column: f"{name}_id", "code_name": f"{name}_name"}
    )


STAGING_SOURCES = {
    "opportunity_events": StagingSource("opportunity_events"),
    "customers": StagingSource("crm_customers"),
    "sales_persons": StagingSource("sales_persons"),
    "branches": StagingSource("branches"),
    "stages": StagingSource("stages"),
    "products": StagingSource("products"),
    "channels": _code_list_source("channel", "code_id"),
    "regions": _code_list_source("region", "code_id"),
    "categories": _code_list_source("category", "code_no"),
    "services": _code_list_source("service", "code_no"),
}


def staged(sources: Sources, name: str) -> DataFrame:
    """Read and clean the files currently present for one entry of `STAGING_SOURCES`."""
    return STAGING_SOURCES[name].apply(sources.read(STAGING_SOURCES[name].source))


def staged_with_view(sources: Sources, name: str) -> DataFrame:
    """Create the view `stg_<name>` and return the `staged` DataFrame for downstream models."""
    _create_temp_view(
        sources.spark, f"stg_{name}", STAGING_SOURCES[name].as_sql(sources)
    )
    return staged(sources, name)


def create_view(sources: Sources, name: str, query: str) -> DataFrame:
    """Create a temp view and return its current rows. Querying it by name re-lists the files."""
    _create_temp_view(sources.spark, name, query)
    return sources.spark.sql(query)


def stg_opportunity_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create the sales event staging view, with trimmed ids and null amounts set to 0.

    The view `stg_opportunity_events` has one row per source row, including duplicates, and picks up
    files that arrive later. Only ASCII spaces are trimmed, and case is preserved.
    """
    return _create_staging_view(Sources(spark, source_dir), "opportunity_events")


def stg_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create the customer staging view, with trimmed strings and lowercase email addresses.

    The view `stg_customers` has one row per source row, including duplicates and null ids.
    """
    return _create_staging_view(Sources(spark, source_dir), "customers")


def stg_sales_persons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create the sales person staging view, with trimmed strings and lowercase email addresses.

    The view `stg_sales_persons` has one row per source row, including duplicates and null ids.
    """
    return _create_staging_view(Sources(spark, source_dir), "sales_persons")


def _create_staging_view(sources: Sources, name: str) -> DataFrame:
    return create_view(sources, f"stg_{name}", STAGING_SOURCES[name].as_sql(sources))


def _create_temp_view(spark: SparkSession, name: str, query: str) -> None:
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {query}")
