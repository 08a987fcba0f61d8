"""Sort sales and assign the sequential IDs used by facts and invoice items."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, lit

from tillroll.operators.ordering import positions_to_sequence, with_partition_positions
from tillroll.schema import MONEY, PERCENTAGE, RATING, TableSpec
from tillroll.sources.folders import exists
from tillroll.sources.progress import Progress
from tillroll.sources.scratch import materialise, scratch_folder, write_and_read
from tillroll.sources.versions import SUCCESS_MARKER

SALE_ORDER = ("invoice_id", "sale_date", "src_seq")
_SORTED_SALES_LABEL = "sorted-sales"
# Target types for these raw columns in both the fact and item tables.
_AMOUNT_TYPES = {
    **dict.fromkeys(
        ("unit_price", "tax_5percent", "total", "cogs", "gross_income"), MONEY
    ),
    "gross_margin_percent": PERCENTAGE,
    "rating": RATING,
}


def number_sales(raw: DataFrame, after: int = 0) -> DataFrame:
    """Assign raw rows a gapless ``sale_id`` starting at ``after + 1``, ordered by invoice, date and arrival.

    The fact and item tables share a single sort. Columns that neither needs are dropped before it, and amounts are
    converted to the decimal types that both use.
    """
    return positions_to_sequence(
        materialise(_sort_with_positions(raw), "sequence"), "sale_id", after + 1
    )


def number_sales_with_checkpoint(raw: DataFrame, progress: Progress) -> DataFrame:
    """Assign IDs from 1 like :func:`number_sales`. The input must be the same on every attempt of a journal entry.

    A retry reuses the sorted rows from scratch storage, and sorts again only if any of them are missing.
    """
    spark = raw.sparkSession
    sorted_df = _sort_with_positions(raw)
    recorded_df = progress.recall(_SORTED_SALES_LABEL)
    if recorded_df is not None and exists(
        spark, f"{(folder := recorded_df.first().folder)}/{SUCCESS_MARKER}"
    ):
        checkpoint_df = spark.read.schema(sorted_df.schema).parquet(folder)
        if checkpoint_df.count() == raw.count():
            return positions_to_sequence(checkpoint_df, "sale_id")
    checkpoint_df = write_and_read(
        sorted_df, folder := scratch_folder(spark, "sequence")
    )
    progress.record(
        _SORTED_SALES_LABEL,
        spark.range(1, numPartitions=1).select(lit(folder).alias("folder")),
    )
    return positions_to_sequence(checkpoint_df, "sale_id")


def _sort_with_positions(raw: DataFrame) -> DataFrame:
    sorted_df = raw.drop("city", "sale_time", "loaded_at").orderBy(
        *map(asc_nulls_last, SALE_ORDER)
    )
    spec = TableSpec(
        "sales",
        {
            field.name: _AMOUNT_TYPES.get(field.name, field.dataType)
            for field in sorted_df.schema
        },
    )
    return with_partition_positions(spec.conform(sorted_df))
