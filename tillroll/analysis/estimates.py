"""Approximate profiles and counts, computed in a single scan by shuffling sketches instead of raw values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    count,
    get,
    grouping_id,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)
from pyspark.sql.types import NumericType, StringType

from tillroll.analysis.profile import QUARTILE_COLUMNS
from tillroll.operators import sketches
from tillroll.operators.reshape import columns_of_type, drop_null_rows
from tillroll.operators.sketches import Sketch


def describe_numeric(df: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Return each numeric column's exact count, min and max, and its approximate quartiles within ``rank_error``."""
    stats_df = sketches.sketch_columns(
        df,
        columns_of_type(df, NumericType),
        n_values=sketches.value_count,
        min_value=lambda column: Sketch(F.min(column).cast("double"), F.min),
        max_value=lambda column: Sketch(F.max(column).cast("double"), F.max),
        quartiles=lambda column: sketches.quantile_sketch(
            column, list(QUARTILE_COLUMNS.values()), rank_error
        ),
    )
    quartiles = (
        get("quartiles", index).alias(name)
        for index, name in enumerate(QUARTILE_COLUMNS)
    )
    return stats_df.select(
        "column_name", "n_values", "min_value", *quartiles, "max_value"
    )


def describe_text(df: DataFrame) -> DataFrame:
    """Return each string column's exact count, with estimates of its distinct count and most frequent value."""
    stats_df = sketches.sketch_columns(
        df,
        columns_of_type(df, StringType),
        n_values=sketches.value_count,
        seen=sketches.distinct_values,
        top=sketches.most_frequent,
        example=lambda column: Sketch(any_value(column, True), F.min),
    )
    # If no frequency exceeds the sketch's error bound, any value is a valid estimate of the most frequent one.
    return stats_df.selectExpr(
        "column_name",
        "n_values",
        "least(hll_sketch_estimate(seen), n_values) AS n_unique",
        "coalesce(top.item, example) AS top_value",
        "coalesce(top.count, if(n_values > 0, 1, NULL)) AS top_count",
    )


def build_invoice_sketches(sales: DataFrame) -> DataFrame:
    """Compute ``n_lines`` and an HLL sketch of invoice IDs (``invoices``) per branch and month.

    Append the output of each load to the same stored table.
    """
    invoice_sketch = sketches.distinct_values(col("invoice_id")).of_rows
    grouped = drop_null_rows(sales, "branch", "month").groupBy("branch", "month")
    return grouped.agg(count("*").alias("n_lines"), invoice_sketch.alias("invoices"))


def rollup_transactions(sketches_df: DataFrame) -> DataFrame:
    """Merge the output of :func:`build_invoice_sketches` by branch and month, by branch, by month, and overall.

    Each invoice is counted once per group.
    """
    grain = get(
        lit(["branch_month", "branch", "month", "all"]), grouping_id().cast("int")
    )
    totals_df = sketches_df.cube("branch", "month").agg(
        grain.alias("grain"),
        F.sum("n_lines").alias("n_lines"),
        hll_sketch_estimate(hll_union_agg("invoices")).alias("transactions"),
    )
    return totals_df.select("grain", "branch", "month", "n_lines", "transactions")
