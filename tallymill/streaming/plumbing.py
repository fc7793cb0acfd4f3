"""Helpers for streaming file sources and checkpointed foreachBatch sinks."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallymill.sources.folders import Store, scratch_space
from tallymill.sources.schemas import TABLES

FILES_PER_BATCH = 1000

# Takes a micro-batch, its number and a store for temporary tables deleted after the batch.
BatchHandler = Callable[[DataFrame, int, Store], None]


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a folder of Parquet files as a stream, using a raw table's declared schema."""
    reader = spark.readStream.schema(TABLES[table_name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(folder, recursiveFileLookup=True)


def for_each_batch(
    stream_df: DataFrame, output: str, handler: BatchHandler, interval: str | None
) -> StreamingQuery:
    """Start a query that calls `handler` with each micro-batch and its 1-based number.

    After a restart, the last batch may be replayed with the same number and the same rows.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_space(batch_df.sparkSession) as store:
            handler(batch_df, batch_id + 1, store)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.option("checkpointLocation", f"{output}/checkpoint")
    return writer.trigger(**trigger).foreachBatch(on_batch).start()
