"""Streaming loads for the warehouse tables. Late rows are never dropped, and no row is stored twice."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.keyed import latest_per_key
from tillroll.schema import BIGINT, DIMENSIONS, FACT_SALES, INVOICES
from tillroll.sources.dated_tables import DatePartitionedTable
from tillroll.sources.progress import Progress
from tillroll.sources.sales_files import Delivery
from tillroll.sources.tables import Table
from tillroll.streaming.inbox import get_batch_pieces, stream_file_paths
from tillroll.streaming.runner import computing_once, journal_path, start_stream
from tillroll.warehouse.landing import land
from tillroll.warehouse.layers import Extension
from tillroll.warehouse.normalised import INVOICE_KEY, build_invoice_headers
from tillroll.warehouse.store import Warehouse


def start_ingestion(
    inbox: str,
    raw_table: Table,
    checkpoint: str,
    every: str | None = None,
    max_files_per_batch: int | None = None,
) -> StreamingQuery:
    """Ingest each valid sales file that arrives under ``inbox``, recording receipts in the checkpoint's journal.

    Move files into the inbox only once they are complete, and move a folder of pieces all at once. The stream carries
    only file paths, and a batch reads all pieces of each of its files regardless of ``max_files_per_batch``.
    """

    def write_batch(paths_df: DataFrame, batch_id: int) -> None:
        progress = Progress(raw_table.spark, journal_path(checkpoint), batch_id)
        land(
            Delivery.from_pieces(
                raw_table.spark, inbox, get_batch_pieces(inbox, paths_df, progress)
            ),
            raw_table,
            progress,
        )

    return start_stream(
        stream_file_paths(raw_table.spark, inbox, max_files_per_batch),
        write_batch,
        checkpoint,
        every,
    )


def invoice_table(spark: SparkSession, folder: str) -> DatePartitionedTable:
    """Return the streaming invoice table. Headers store ``src_seq`` so that an older line cannot overwrite them."""
    return DatePartitionedTable(spark, folder, INVOICES.plus(src_seq=BIGINT))


def start_invoice_upsert(
    rows: DataFrame,
    table: DatePartitionedTable,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert headers into an :func:`invoice_table` from a stream of raw rows, which may arrive out of order."""

    def keep_latest(existing_df: DataFrame, headers_df: DataFrame) -> DataFrame:
        return latest_per_key(
            existing_df.unionByName(headers_df), INVOICE_KEY, ["src_seq"]
        )

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.merge(build_invoice_headers(batch_df), INVOICE_KEY, keep_latest)

    return start_stream(rows, write_batch, checkpoint, every, replaced=[table])


def start_star_load(
    rows: DataFrame,
    holidays: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Stream raw rows into an empty star schema. After each micro-batch, the dimensions match a full rebuild."""

    @computing_once
    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        progress = Progress(warehouse.spark, journal_path(checkpoint), batch_id)
        incremental_load = Extension(
            warehouse, holidays, progress, batch_df, appended=[FACT_SALES]
        )
        incremental_load.write_dimensions()
        incremental_load.write_facts()

    dimensions = [warehouse.tables[spec.name] for spec in DIMENSIONS]
    return start_stream(rows, write_batch, checkpoint, every, replaced=dimensions)
