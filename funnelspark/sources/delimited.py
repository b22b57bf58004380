"""Read and write delimited files with a header row: CSV seeds and TSV flat files."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

# Fail if the header doesn't match the schema or a value can't be parsed as its declared type.
_STRICT_CSV_OPTIONS = {"header": "true", "enforceSchema": "false", "mode": "FAILFAST"}

_FLAT_FILE_OPTIONS = {
    "sep": "\t",
    "encoding": "UTF-8",
    "escape": '"',
    "nullValue": r"\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}

# Escape sequences used in flat files. The backslash itself is handled separately.
_ESCAPES = {"\n": r"\n", "\r": r"\r", "\t": r"\t", "\0": r"\0"}


def write_seed(df: DataFrame, path: str) -> None:
    """Write a DataFrame as CSV files to a new directory."""
    df.write.csv(path, header=True, escape='"')


def read_seed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files with an explicit schema."""
    return (
        spark.read.schema(schema).options(**_STRICT_CSV_OPTIONS, escape='"').csv(path)
    )


def write_flat_files(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new directory as TSV files that round-trip losslessly.

    Line breaks are escaped rather than quoted. This keeps each row on one line, so Spark can split
    large files across tasks.
    """
    _transform_string_columns(df, _escape).write.options(
        **_FLAT_FILE_OPTIONS, header="true"
    ).csv(path)


def read_flat_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    header: Sequence[str] | None = None,
    escaped: bool = False,
) -> DataFrame:
    """Read TSV files with an explicit schema.

    Pass `header` if the files' column names differ from those in `schema`. Backslashes are read
    literally unless `escaped` is set, as required for files written by `write_flat_files`.
    """
    header_fields = zip(header or schema.names, schema, strict=True)
    file_schema = StructType(
        [StructField(name, field.dataType) for name, field in header_fields]
    )
    df = (
        spark.read.schema(file_schema)
        .options(**_FLAT_FILE_OPTIONS, **_STRICT_CSV_OPTIONS)
        .csv(path)
    )
    df = df.toDF(*schema.names)
    return _transform_string_columns(df, _unescape) if escaped else df


def _transform_string_columns(
    df: DataFrame, transform: Callable[[Column], Column]
) -> DataFrame:
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns({name: transform(F.col(name)) for name in string_columns})


def _escape(text: Column) -> Column:
    for character, sequence in {"\\": r"\\", **_ESCAPES}.items():
        text = F.replace(text, F.lit(character), F.lit(sequence))
    return text


def _unescape(text: Column) -> Column:
    # Swap escaped backslashes for a '\s' placeholder and restore them last, so that '\\n' is not
    # decoded as a line break.
    unescaped = F.replace(text, F.lit(r"\\"), F.lit(r"\s"))
    for character, sequence in {**_ESCAPES, "\\": r"\s"}.items():
        unescaped = F.replace(unescaped, F.lit(sequence), F.lit(character))
    return F.when(text.contains("\\"), unescaped).otherwise(text)
