"""Schema enforcement and schema evolution policies."""

from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from funnelspark.errors import SchemaError


class SchemaPolicy(StrEnum):
    """How to handle a batch whose schema differs from the target table's."""

    IGNORE = "ignore"
    FAIL = "fail"
    APPEND_NEW_COLUMNS = "append_new_columns"
    SYNC_ALL_COLUMNS = "sync_all_columns"


def evolve_schema(
    target: StructType, batch: StructType, policy: SchemaPolicy | str
) -> StructType:
    """Return the table schema after loading a batch. Only `SYNC_ALL_COLUMNS` changes types."""
    batch = batch.toNullable()
    new_fields = [field for field in batch if field.name not in target.names]
    match SchemaPolicy(policy):
        case SchemaPolicy.APPEND_NEW_COLUMNS:
            return StructType([*target, *new_fields])
        case SchemaPolicy.SYNC_ALL_COLUMNS:
            common_fields = [
                batch[name] for name in target.names if name in batch.names
            ]
            return StructType([*common_fields, *new_fields])
        case SchemaPolicy.FAIL:
            _require_same_columns(target, batch)
    return target


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match `schema`, filling missing columns with nulls.

    A null in a non-nullable column fails the job.
    """
    if df.dtypes == [(field.name, field.dataType.simpleString()) for field in schema]:
        if all(field.nullable for field in schema):
            return df
    existing_cols = set(df.columns)
    return df.select(
        *(_conform_column(field, field.name in existing_cols) for field in schema)
    )


def _require_same_columns(target: StructType, batch: StructType) -> None:
    old, new = (
        {field.simpleString() for field in schema} for schema in (target, batch)
    )
    if old != new:
        raise SchemaError(
            f"the batch adds {sorted(new - old)} and lacks {sorted(old - new)}"
        )


def _conform_column(field: StructField, is_present: bool) -> Column:
    value = (F.col(field.name) if is_present else F.lit(None)).cast(field.dataType)
    if not field.nullable:
        # The final coalesce argument is unreachable; it lets Spark infer a non-nullable column.
        null_error = F.raise_error(f"{field.name} must not be null")
        value = F.coalesce(value, null_error, F.lit(0).cast(field.dataType))
    return value.alias(field.name)
