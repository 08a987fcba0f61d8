"""An aggregate table of sales per branch and day that stays exact as new and late sales arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillroll.analysis.measures import DAY_KEY, aggregate_daily
from tillroll.operators.joins import left_join_lookup, with_join_hint
from tillroll.operators.reshape import drop_null_rows
from tillroll.schema import BIGINT, DATE, DOUBLE, TEXT, TableSpec
from tillroll.sources.dated_tables import DatePartitionedTable
from tillroll.sources.periods import affected_periods
from tillroll.sources.scratch import materialise
from tillroll.sources.tables import Table

DAILY_SALES = TableSpec(
    "daily_sales",
    dict(
        branch=TEXT,
        sale_date=DATE,
        n_lines=BIGINT,
        transactions=BIGINT,
        total_sales=DOUBLE,
        quantity=BIGINT,
    ),
    stored_by=("sale_date", "branch"),
)


class DailySalesTable:
    """The daily sales summary, stored as a date-partitioned table in a folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = DatePartitionedTable(spark, folder, DAILY_SALES)

    def fill(self, raw_df: DataFrame) -> None:
        """Rebuild the summary from the full raw table."""
        self.table.replace(_aggregate_daily_sales(raw_df))

    def update(self, raw_table: Table, batch_df: DataFrame) -> DataFrame:
        """Apply a batch of raw rows that are not yet in ``raw_table``, and return the updated summary.

        ``touched`` flags the affected days. Distinct invoice counts are not additive, so those days are recomputed,
        which also makes the update idempotent. Only the affected partitions of the raw table are read.
        """
        batch_keys_df = drop_null_rows(batch_df.select(*DAY_KEY), *DAY_KEY).distinct()
        affected_keys_df = materialise(
            batch_keys_df.withColumn("touched", lit(True)), "touched"
        )
        pruned_df = raw_table.read_periods(
            affected_periods(affected_keys_df, raw_table.spec)
        )
        matched_df = left_join_lookup(
            pruned_df, affected_keys_df, DAY_KEY, "src_seq"
        ).filter("touched")
        daily_df = self.table.merge(
            _aggregate_daily_sales(
                matched_df.unionByName(batch_df, allowMissingColumns=True)
            ),
            DAY_KEY,
        )
        flags_df = daily_df.select(*DAY_KEY, lit(True).alias("touched"))
        return (
            self.table.read()
            .join(with_join_hint(flags_df), DAY_KEY, "left")
            .fillna(False, ["touched"])
        )


def _aggregate_daily_sales(raw_df: DataFrame) -> DataFrame:
    return aggregate_daily(raw_df, "n_lines", "transactions", "total_sales", "quantity")
