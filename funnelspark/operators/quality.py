"""Finding the rows that break a rule, and guards that stop a job because of them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelspark.errors import DataQualityError
from funnelspark.functions.columns import names_where

# Types whose values are equal just when their texts are, unlike floats, zoned times and lists.
_COMPARABLE_AS_TEXT = (
    "string",
    "boolean",
    "int",
    "bigint",
    "decimal",
    "date",
    "timestamp_ntz",
)


def repeated_keys(rows: DataFrame, key: str) -> DataFrame:
    """The non-null keys with several rows: `row_count` of them, `variant_count` distinct ones.

    A row travels as its key and a digest of its other columns. Grouping by both first spreads a hot
    key's variants over all tasks.
    """
    narrow = _digested(rows, key)
    variants = narrow.where(F.col(key).isNotNull()).groupBy(*narrow.columns).count()
    counts = variants.groupBy(key).agg(
        F.sum("count").alias("row_count"), F.count("*").alias("variant_count")
    )
    return counts.where(F.col("row_count") > 1)


def null_profile(rows: DataFrame) -> DataFrame:
    """Per column, in one scan: rows, nulls, blank texts and other texts padded with spaces."""
    profiles = []
    for name, kind in rows.dtypes:
        value = F.col(name)
        blank = padded = F.lit(False)
        if kind == "string":
            blank = F.trim(value) == ""
            padded = ~blank & (value.startswith(" ") | value.endswith(" "))
        profiles.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.count("*").alias("row_count"),
                F.count_if(value.isNull()).alias("null_count"),
                F.count_if(blank).alias("blank_count"),
                F.count_if(padded).alias("padded_count"),
            )
        )
    return rows.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


def table_diff(
    expected: DataFrame, actual: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """One row per key on which two tables disagree in the listed columns, null equalling null.

    `difference` is 'missing', 'unexpected' or 'changed'; for the last, `changed_columns` names the
    columns. The keys must be unique and not null in both tables.
    """
    pairs = expected.select(*keys, F.struct(*columns).alias("_expected")).join(
        actual.select(*keys, F.struct(*columns).alias("_actual")), list(keys), "full"
    )
    wanted = F.col("_expected")
    found = F.col("_actual")
    changed = names_where(
        {name: ~wanted[name].eqNullSafe(found[name]) for name in columns}
    )
    difference = (
        F.when(found.isNull(), "missing")
        .when(wanted.isNull(), "unexpected")
        .when(changed != "", "changed")
    )
    return pairs.select(
        *keys,
        difference.alias("difference"),
        F.when(wanted.isNotNull() & found.isNotNull(), changed).alias(
            "changed_columns"
        ),
    ).where(F.col("difference").isNotNull())


def require_rows(rows: DataFrame, label: str) -> DataFrame:
    """Return `rows`, or fail if there are none."""
    if rows.isEmpty():
        raise DataQualityError(f"{label} is empty")
    return rows


def require_unique(rows: DataFrame, keys: Sequence[str], label: str) -> None:
    """Fail if two rows have the same keys, null equalling null."""
    repeated = (
        rows.groupBy(*keys).agg(F.count("*").alias("_rows")).where(F.col("_rows") > 1)
    )
    if not repeated.isEmpty():
        raise DataQualityError(f"{label} repeats values of {', '.join(keys)}")


def require_same_count(rows: DataFrame, other: DataFrame, label: str) -> None:
    """Fail unless both tables have equally many rows."""
    found, expected = rows.count(), other.count()
    if found != expected:
        raise DataQualityError(
            f"{label} has {found} rows where {expected} are expected"
        )


def _digested(rows: DataFrame, key: str) -> DataFrame:
    """Beside the key, replace all columns that compare as text by 128 bits of their SHA-256."""
    # In hex, no text can be mistaken for the separator or for a null.
    texts = {
        name: F.hex(name) if kind == "string" else F.col(name).cast("string")
        for name, kind in rows.drop(key).dtypes
        if kind.partition("(")[0] in _COMPARABLE_AS_TEXT
    }
    line = F.concat_ws(
        ",", *(F.coalesce(text, F.lit("null")) for text in texts.values())
    )
    digest = F.unhex(F.substring(F.sha2(line, 256), 1, 32))
    return rows.withColumn("_digest", digest).drop(*texts)
