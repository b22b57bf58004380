"""Helpers for passing text to Python workers in size-bounded Arrow batches."""

import ctypes
import gc
import platform
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from funnelspark.llm.arrays import lengths_to_offsets

BATCH_BYTES = 4 * 2**20
MIN_ROW_BYTES = 256

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Limit the session's Arrow batches to about `BATCH_BYTES`, unless a size is already set.

    Spark's default is much larger, and both the JVM and Python hold several copies of a batch.
    """
    if df.sparkSession.conf.get(_ARROW_BATCH_BYTES, None) is None:
        df.sparkSession.conf.set(_ARROW_BATCH_BYTES, BATCH_BYTES)
    return df


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows to at most `limit` bytes of `text`; an oversized row gets its own batch.

    Each row counts as at least `MIN_ROW_BYTES`, which also bounds the number of rows.
    """
    buffer, buffer_bytes = [], 0
    for batch in batches:
        sizes = np.maximum(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), MIN_ROW_BYTES
        )
        offsets, start = lengths_to_offsets(sizes), 0
        while start < len(batch):
            stop = (
                np.searchsorted(offsets, offsets[start] + limit - buffer_bytes, "right")
                - 1
            )
            stop = max(int(stop), start if buffer else start + 1)
            buffer.append(batch[start:stop])
            buffer_bytes = buffer_bytes + offsets[stop] - offsets[start]
            start = stop
            if start < len(batch):
                yield _concat_batches(buffer)
                buffer, buffer_bytes = [], 0
    if buffer:
        yield _concat_batches(buffer)


def add_text_features(
    df: DataFrame,
    feature_ddl: str,
    compute_features: Callable[[pa.Array], Sequence],
    *,
    keep_text: bool = True,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Append the columns that `compute_features` derives from each batch of the `text` column.

    `feature_ddl` defines their names and types. Existing columns with those names are replaced.
    """
    feature_schema = StructType.fromDDL(feature_ddl)
    arrow_types = [to_arrow_type(field.dataType) for field in feature_schema]
    df = df.drop(*feature_schema.names)
    passthrough = [
        index for index, name in enumerate(df.columns) if keep_text or name != "text"
    ]
    schema = StructType([*(df.schema[index] for index in passthrough), *feature_schema])
    names = schema.names

    def append_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, batch_bytes):
            columns = zip(compute_features(batch["text"]), arrow_types, strict=True)
            features = [pa.array(values, arrow_type) for values, arrow_type in columns]
            yield pa.record_batch(
                [*(batch[index] for index in passthrough), *features], names
            )

    return configure_arrow_batch_size(df).mapInArrow(append_features, schema)


def sample_training_rows(df: DataFrame, size: int) -> DataFrame:
    """Sample at most `size` distinct rows by hash, so the result is deterministic."""
    row_hash = F.xxhash64(*df.columns)
    sample_df = df.where(F.pmod(row_hash, F.lit(max(df.count(), 1))) < size)
    return sample_df.distinct().orderBy(row_hash).limit(size)


def release_memory() -> None:
    """Release unused memory. Spark reuses Python workers, so it would accumulate across tasks."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def _concat_batches(batches: Sequence[pa.RecordBatch]) -> pa.RecordBatch:
    # Arrow would otherwise retain the previous batch's peak memory.
    pa.default_memory_pool().release_unused()
    return batches[0] if len(batches) == 1 else pa.concat_batches(batches)
