"""Run a streaming query over all currently available input."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from loadcast.sources.files import empty_table
from loadcast.sources.stored import StoredTable


def run_available_batches(
    stream: DataFrame, table: StoredTable, process_batch: Callable[[DataFrame], object]
) -> DataFrame:
    """Write each unprocessed micro-batch to ``table`` using ``process_batch``, and return the table's contents.

    The checkpoint is stored with the table, so a scheduled rerun or a restart processes only new files. A batch that
    was in progress when the job stopped is processed again.
    """
    query = (
        stream.writeStream.foreachBatch(lambda batch, _: process_batch(batch))
        .outputMode("update")
        .option("checkpointLocation", f"{table.path}/_stream")
        .trigger(availableNow=True)
    )
    query.start().awaitTermination()
    if not table.exists():
        process_batch(empty_table(stream.sparkSession, stream.schema.toDDL()))
    return table.read()
