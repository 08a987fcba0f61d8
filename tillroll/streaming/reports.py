"""Streaming updates for report tables. No watermarks are used, because sales that arrive months late must still count.

Each report row stores the last ``batch_id`` applied to it, which makes batch replays idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, current_timestamp, lit, max_by
from pyspark.sql.streaming import StreamingQuery

from tillroll.analysis.features import prepare_sales
from tillroll.analysis.measures import DAY_KEY, aggregate_daily
from tillroll.functions.amounts import sum_or_zero
from tillroll.operators.holidays import with_holidays
from tillroll.operators.reshape import drop_null_rows
from tillroll.schema import BIGINT, BOOLEAN, DATE, DOUBLE, INT, TEXT, TableSpec
from tillroll.session import session_setting
from tillroll.sources.dated_tables import DatePartitionedTable
from tillroll.sources.tables import Table
from tillroll.streaming.runner import start_stream

MONTHLY_REPORT = TableSpec(
    "monthly_sales",
    dict(
        month=INT,
        total_sales=DOUBLE,
        transactions=BIGINT,
        quantity=BIGINT,
        batch_id=BIGINT,
    ),
)
DAILY_REPORT = TableSpec(
    "daily_holiday_sales",
    dict(
        branch=TEXT,
        sale_date=DATE,
        is_holiday=BOOLEAN,
        holiday_name=TEXT,
        n_lines=BIGINT,
        total_sales=DOUBLE,
        quantity=BIGINT,
        batch_id=BIGINT,
    ),
    stored_by=("sale_date", "branch"),
)
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_DAILY_SUM_COLUMNS = ("n_lines", "total_sales", "quantity")


def start_monthly_report(
    rows: DataFrame, table: Table, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain a ``MONTHLY_REPORT`` table from a stream of raw rows, with exact transaction counts.

    The state holds one row of running totals per month and one row per invoice in that month. Unlike
    ``dropDuplicates``, an aggregation combines a hot invoice's lines before the shuffle. Each batch counts only
    previously unseen invoices. An exact count needs state for every invoice, so the state is kept on disk in RocksDB.
    """
    sales_df = drop_null_rows(prepare_sales(rows), "month")
    # In a stream, current_timestamp() is constant within a micro-batch and across replays of it.
    invoices_df = drop_null_rows(sales_df, "invoice_id").select(
        "month", "invoice_id", current_timestamp().alias("seen_at")
    )
    combined_df = sales_df.select("month", "total", "quantity").unionByName(
        invoices_df, allowMissingColumns=True
    )
    state_df = combined_df.groupBy("month", "invoice_id").agg(
        F.sum("total").alias("total"),
        F.sum("quantity").alias("quantity"),
        (F.min("seen_at") == F.max("seen_at")).alias("is_new_invoice"),
    )

    def write_batch(updates_df: DataFrame, batch_id: int) -> None:
        monthly_df = updates_df.groupBy("month").agg(
            sum_or_zero("total").alias("total_sales"),
            count_if("is_new_invoice").alias("new_invoices"),
            sum_or_zero("quantity").alias("quantity"),
        )
        table.replace(_merge_monthly_totals(table.read(), monthly_df, batch_id))

    with session_setting(
        rows.sparkSession,
        "spark.sql.streaming.stateStore.providerClass",
        _ROCKSDB_PROVIDER,
    ):
        return start_stream(state_df, write_batch, checkpoint, every, "update", [table])


def daily_report_table(spark: SparkSession, folder: str) -> DatePartitionedTable:
    """Return the date-partitioned table of sales per branch and day stored in ``folder``."""
    return DatePartitionedTable(spark, folder, DAILY_REPORT)


def start_daily_report(
    rows: DataFrame,
    holidays: DataFrame,
    table: DatePartitionedTable,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a :func:`daily_report_table` of branch sales from a stream of raw rows.

    The measures are additive, so the table is the only state and each batch rewrites only the affected partitions.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        daily_df = with_holidays(
            aggregate_daily(batch_df, *_DAILY_SUM_COLUMNS), holidays
        ).withColumn("batch_id", lit(batch_id))
        table.merge(daily_df, DAY_KEY, _merge_daily_totals)

    return start_stream(rows, write_batch, checkpoint, every, replaced=[table])


def _merge_daily_totals(stored: DataFrame, days: DataFrame) -> DataFrame:
    unapplied_df = days.join(stored, [*DAY_KEY, "batch_id"], "left_anti")
    sum_exprs = (F.sum(name).alias(name) for name in _DAILY_SUM_COLUMNS)
    latest_exprs = (
        max_by(name, "batch_id").alias(name)
        for name in ("is_holiday", "holiday_name", "batch_id")
    )
    return (
        stored.unionByName(unapplied_df)
        .groupBy(*DAY_KEY)
        .agg(*sum_exprs, *latest_exprs)
    )


def _merge_monthly_totals(
    report_df: DataFrame, monthly_df: DataFrame, batch_id: int
) -> DataFrame:
    """Upsert a batch's running totals into the report, and add its new invoice counts unless already applied."""
    return (
        report_df.alias("old")
        .join(monthly_df.alias("new"), "month", "full")
        .selectExpr(
            "month",
            "coalesce(new.total_sales, old.total_sales) AS total_sales",
            "coalesce(new.quantity, old.quantity) AS quantity",
            f"coalesce(transactions, 0) + if(batch_id = {batch_id}, 0, coalesce(new_invoices, 0)) AS transactions",
            f"{batch_id} AS batch_id",
        )
    )
