"""Table-level data cleaning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def trim_text(df: DataFrame) -> DataFrame:
    """Trim leading and trailing spaces (U+0020 only) from all string columns."""
    return df.withColumns(
        {name: F.trim(name) for name, dtype in df.dtypes if dtype == "string"}
    )
