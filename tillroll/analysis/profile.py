"""Profiles of any table, with one row per column. All columns are profiled together, never one job each."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, create_map, expr, lit
from pyspark.sql.types import NumericType, StringType

from tillroll.operators.constraints import count_nulls
from tillroll.operators.moments import correlations
from tillroll.operators.quantiles import exact_quantiles
from tillroll.operators.reshape import (
    unpivot_columns,
    columns_of_type,
    create_names_df,
    aggregate_per_column,
)

QUARTILE_COLUMNS = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def get_top_n_rows(rows: DataFrame, order: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in an order. Each task sends on only its own first ``n``."""
    return rows.orderBy(*order).limit(n)


def column_info(rows: DataFrame) -> DataFrame:
    """Each column's type, and its counts of present and missing values."""
    types = create_map(
        *(lit(text) for name_and_type in rows.dtypes for text in name_and_type)
    )
    return count_nulls(rows, rows.columns).select(
        "column_name",
        types[col("column_name")].alias("data_type"),
        "n_rows",
        expr("n_rows - n_nulls AS non_null"),
        "n_nulls",
    )


def describe_numeric(rows: DataFrame) -> DataFrame:
    """The count, mean, sample deviation, extremes and exact quartiles of each numeric column."""
    columns = columns_of_type(rows, NumericType)
    moments = aggregate_per_column(
        rows,
        columns,
        n_values="count({0})",
        mean="avg(double({0}))",
        std="stddev_samp({0})",
        min_value="double(min({0}))",
        max_value="double(max({0}))",
    )
    quartiles = exact_quantiles(
        unpivot_columns(rows, columns), ["column_name"], "value", QUARTILE_COLUMNS
    )
    return moments.join(quartiles, "column_name", "left").select(
        "column_name",
        "n_values",
        "mean",
        "std",
        "min_value",
        *QUARTILE_COLUMNS,
        "max_value"
    )


def describe_text(rows: DataFrame) -> DataFrame:
    """The count, the distinct count and the most frequent value of each text column. A tie goes to the first."""
    columns = columns_of_type(rows, StringType)
    figures = (
        category_levels(rows, columns)
        .groupBy("column_name")
        .agg(
            F.sum("n_rows").alias("n_values"),
            count("*").alias("n_unique"),
            expr("min(struct(-n_rows, category)).category AS top_value"),
            F.max("n_rows").alias("top_count"),
        )
    )
    names = create_names_df(rows.sparkSession, "column_name", columns)
    return names.join(figures, "column_name", "left").fillna(
        0, ["n_values", "n_unique"]
    )


def category_levels(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Every non-null value, or ``category``, of some columns, and how many rows have it."""
    values = unpivot_columns(rows, columns).withColumnRenamed("value", "category")
    return values.groupBy("column_name", "category").agg(count("*").alias("n_rows"))


def correlation_matrix(rows: DataFrame) -> DataFrame:
    """The correlation of every pair of numeric columns, over the rows that have both."""
    return correlations(rows, columns_of_type(rows, NumericType))
