"""Run a streaming query that writes to a table."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from funnelspark.operators.maintenance import compact_recent_batches
from funnelspark.session import scratch_scope
from funnelspark.sources.raw import create_literal_df
from funnelspark.sources.table import Table


def run_stream(
    stream_df: DataFrame,
    table: Table,
    process_batch: Callable[[DataFrame, int | None], None],
    every_seconds: int | None = None,
) -> DataFrame:
    """Call `process_batch` on each batch of new or updated rows, then return the table's rows.

    The stream ends when its input is exhausted or, with `every_seconds`, polls until it is stopped.
    The checkpoint is stored inside the table's folder to keep the two in sync. After a restart,
    the last batch may be replayed with the same ID. If no data has arrived yet, an empty batch
    with no ID creates the table. Batch folders are compacted as they accumulate, so the stream
    doesn't need to be stopped for compaction.
    """

    def process_and_compact(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df, batch_id)
        compact_recent_batches(table)

    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{table.path}/stream")
        .foreachBatch(process_and_compact)
    )
    if every_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{every_seconds} seconds")
    query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not table.exists():
        process_batch(create_literal_df(table.spark, [], stream_df.schema), None)
    return table.read()
