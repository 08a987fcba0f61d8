"""Helpers for reading raw rows as a stream and starting ``foreachBatch`` queries."""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tillroll.schema import RAW_SALES
from tillroll.sources.dated_tables import DatePartitionedTable
from tillroll.sources.scratch import scratch_scope
from tillroll.sources.tables import Table
from tillroll.sources.versions import expire_versions

BatchWriter = Callable[[DataFrame, int], None]

# How long a stream retains superseded versions, so that in-flight reads can finish.
READER_GRACE = timedelta(hours=6)


def file_stream_reader(
    spark: SparkSession, max_files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a file stream reader. Limiting the files per batch keeps a backlog from becoming one huge batch."""
    reader = spark.readStream
    return (
        reader.option("maxFilesPerTrigger", max_files_per_batch)
        if max_files_per_batch
        else reader
    )


def stream_raw_sales(
    spark: SparkSession, folder: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw rows from Parquet files as they arrive under a folder, such as the raw table's location."""
    return (
        file_stream_reader(spark, max_files_per_batch)
        .schema(RAW_SALES.schema)
        .parquet(folder, recursiveFileLookup=True)
    )


def start_stream(
    stream_df: DataFrame,
    write_batch: BatchWriter,
    checkpoint: str,
    every: str | None,
    output_mode: str = "append",
    replaced: Sequence[Table | DatePartitionedTable] = (),
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its ID to ``write_batch``. A restart may replay the last batch.

    ``every`` is the trigger interval, such as ``"5 minutes"``. Without it, the query processes all available input
    and then stops. ``checkpoint`` is a folder on shared storage that persists progress between runs.

    After each batch, its scratch tables are deleted, along with any versions of the ``replaced`` tables that this run
    wrote and superseded more than ``READER_GRACE`` ago.
    """

    def write_and_clean_up(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(stream_df.sparkSession):
            write_batch(batch_df, batch_id)
        for table in replaced:
            expire_versions(table.spark, table.superseded(), READER_GRACE)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
        write_and_clean_up
    )
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def computing_once(write_batch: BatchWriter) -> BatchWriter:
    """Wrap a batch writer to cache each micro-batch during the write, so repeated reads don't recompute it."""

    def write_cached(batch_df: DataFrame, batch_id: int) -> None:
        try:
            write_batch(batch_df.persist(), batch_id)
        finally:
            batch_df.unpersist()

    return write_cached


def journal_path(checkpoint: str) -> str:
    """Return the path of the journal that tracks progress within each micro-batch."""
    return f"{checkpoint}/journal"
