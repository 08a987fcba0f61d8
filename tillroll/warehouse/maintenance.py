"""Single-table maintenance jobs: compact, upsert, sort, refresh, append and deduplicate."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    equal_null,
    expr,
    isnull,
    lit,
    struct,
    substring,
    when,
)

from tillroll.operators.joins import join_null_safe, left_join_lookup
from tillroll.operators.keyed import (
    latest_per_key,
    latest_version_per_key,
    upsert_outcomes,
)
from tillroll.schema import require_rows
from tillroll.sources.dated_tables import DatePartitionedTable
from tillroll.sources.periods import partition_date
from tillroll.sources.scratch import materialise
from tillroll.sources.tables import Table
from tillroll.warehouse import star
from tillroll.warehouse.members import Members
from tillroll.warehouse.numbering import number_sales


def compact(table: Table, keys: Sequence[str], order_by: Sequence[str]) -> None:
    """Compact a table to the latest row per key, as ranked by ``order_by``."""
    table.replace(latest_per_key(table.read(), keys, order_by))


def upsert_by_date(
    table: DatePartitionedTable, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert a batch with one row per key into the affected partitions. Return all table rows with their ``outcome``.

    The upsert is idempotent, and an interrupted run leaves the table unchanged.
    """
    before_df = table.read()
    batch_df = table.merge(batch_df, keys)
    return join_null_safe(
        table.read(), upsert_outcomes(before_df, batch_df, keys).hint("merge"), keys
    )


def flag_affected_months(
    merged_df: DataFrame, date_col: str, month_col: str
) -> DataFrame:
    """Add each row's month (or "undated") as ``month_col``, and ``month_touched`` for months changed by the merge."""
    with_month_df = merged_df.withColumn(
        month_col,
        coalesce(substring(col(date_col).cast("string"), 1, 7), lit("undated")),
    )
    # Small enough to broadcast: at most one row per calendar month.
    affected_df = (
        with_month_df.filter("outcome != 'kept'")
        .select(month_col, lit(True).alias("month_touched"))
        .distinct()
    )
    return with_month_df.join(broadcast(affected_df), month_col, "left").fillna(
        False, ["month_touched"]
    )


def sort_by_date(table: Table, date_col: str, *order_by: str) -> Table:
    """Rewrite a table fragmented by appends, partitioned by ``date_col`` and sorted by ``order_by`` within each date.

    Nulls sort last. No rows are modified or merged, and an interrupted run leaves the table unchanged. Returns the
    table with a spec that applies the same layout to later writes.
    """
    partitioned_table = Table(table.namespace, table.spec.by_date(date_col, *order_by))
    partitioned_table.replace(table.read())
    return partitioned_table


def with_storage_position(table: Table) -> DataFrame:
    """Read a sorted table, adding the typed ``stored_date`` and ``place``, the 1-based storage position per date."""
    metadata_columns = {
        "file": col("_metadata.file_path"),
        "file_row": col("_metadata.row_index"),
    }
    df = table.read().withColumns(
        {"stored_date": partition_date(table.spec), **metadata_columns}
    )
    file_stats_df = df.groupBy("stored_date", "file").agg(
        F.min("file_row").alias("first_row"), count("*").alias("n_rows")
    )
    preceding_rows = F.sum("n_rows").over(
        Window.partitionBy("stored_date").orderBy("file")
    ) - col("n_rows")
    join_key = struct("stored_date", "file").alias("run")
    offsets_df = materialise(
        file_stats_df.select(
            join_key, (preceding_rows - col("first_row")).alias("shift")
        ),
        "runs",
    )
    joined_df = left_join_lookup(
        df.select("*", join_key), offsets_df, "run", "file_row"
    )
    return joined_df.withColumn("place", expr("file_row + shift + 1")).drop(
        "run", "shift", *metadata_columns
    )


def refresh_branches(table: Table, raw_df: DataFrame) -> DataFrame:
    """Fully refresh a branch dimension, replacing all rows and versions. ``raw_df`` must not be empty.

    Returns each branch's ``old_city`` and ``new_city``, and whether it was added, removed, moved or is the same.
    """
    require_rows(raw_df, "the raw table")
    old_df = latest_version_per_key(table.read(), ["branch_id"]).selectExpr(
        "branch_id", "city_name AS old_city", "true AS was"
    )
    table.replace(star.dim_branches(Members(raw_df)).withColumn("write_seq", lit(0)))
    new_df = table.read().selectExpr(
        "branch_id", "city_name AS new_city", "true AS remains"
    )
    outcome = (
        when(isnull("was"), "added")
        .when(isnull("remains"), "removed")
        .when(equal_null("old_city", "new_city"), "same")
        .otherwise("moved")
    )
    return old_df.join(new_df, "branch_id", "full").select(
        "branch_id", "old_city", "new_city", outcome.alias("outcome")
    )


def append_new_facts(table: Table, raw_df: DataFrame) -> int:
    """Append one fact per raw row, with IDs continuing from the table's maximum. Return the previous maximum ID."""
    max_id = table.highest_key()
    table.append(star.build_facts(number_sales(raw_df, after=max_id)))
    return max_id


def deduplicate_table(table: Table) -> DataFrame:
    """Deduplicate rows that differ only in ``loaded_at``, keeping the earliest. Return the result with ``n_copies``."""
    dedup_columns = [name for name in table.spec.columns if name != "loaded_at"]
    grouped_df = (
        table.read()
        .groupBy(*dedup_columns)
        .agg(F.min("loaded_at").alias("loaded_at"), count("*").alias("n_copies"))
    )
    deduplicated_df = materialise(grouped_df, "copies")
    table.replace(deduplicated_df)
    return deduplicated_df
