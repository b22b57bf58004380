"""Parse exported strings into typed values. Malformed input yields null instead of an error.

Spark's casts alone are too lenient: they accept padding, exponents and partial dates.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_TEXT = "NULL"

DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
QUANTITY_PATTERN = r"\A-?[0-9]{1,9}\z"
AMOUNT_PATTERN = r"\A-?[0-9]{1,13}(?:\.[0-9]{1,2})?\z"


def decode_text(text: Column) -> Column:
    """Return the string unchanged, or null if it is empty or exactly 'NULL'."""
    return F.when(~text.isin("", NULL_TEXT), text)


def decode_date(text: Column) -> Column:
    """Parse a valid date in yyyy-MM-dd format."""
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def decode_quantity(text: Column) -> Column:
    """Parse an integer of up to nine digits."""
    return F.when(text.rlike(QUANTITY_PATTERN), text.try_cast("int"))


def decode_amount(text: Column) -> Column:
    """Parse an amount with up to thirteen integer digits and two decimal places."""
    return F.when(text.rlike(AMOUNT_PATTERN), text.try_cast("decimal(15,2)"))


def encode_value(value: Column) -> Column:
    """Serialize a value in the export format: a plain string, or 'NULL' for null."""
    return F.coalesce(value.cast("string"), F.lit(NULL_TEXT))
