"""Keys and IDs derived from a row's column values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelspark.functions.columns import ColumnOrName, as_column

# Product ID format in the sales system: an optional prefix followed by digits.
PRODUCT_CODE_PATTERN = r"\A(?:PROD)?([0-9]{1,18})\z"


def concat_key(*columns: ColumnOrName) -> Column:
    """Build a '-'-separated composite key, treating nulls as empty strings."""
    parts = (
        F.coalesce(as_column(column).cast("string"), F.lit("")) for column in columns
    )
    return F.concat_ws("-", *parts)


def hash_key(*columns: ColumnOrName) -> Column:
    """Build a surrogate key that needs no shuffle and, unlike a row number, is deterministic."""
    return F.sha2(concat_key(*columns), 256)


def sequential_id(prefix: str, number: ColumnOrName) -> Column:
    """Format an ID like 'PAY007'. The number is zero-padded to three digits and never truncated."""
    return F.concat(F.lit(prefix), F.format_string("%03d", number))


def product_number(code: ColumnOrName) -> Column:
    """Extract the product ID from a code like 'PROD0042' or '42'; null for any other format."""
    return F.regexp_extract(code, PRODUCT_CODE_PATTERN, 1).try_cast("bigint")
