"""DataFrame reshaping helpers shared across reports."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, expr, inline, lit, struct
from pyspark.sql.types import DataType


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return (
        df.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))
        if columns
        else df
    )


def columns_of_type(df: DataFrame, data_type: type[DataType]) -> list[str]:
    """Return the names of the columns whose type is an instance of ``data_type``, such as ``NumericType``."""
    return [field.name for field in df.schema if isinstance(field.dataType, data_type)]


def union_labelled(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union DataFrames by column name, with each one's key in a leading ``label_column``. Missing columns are null."""
    labelled = (
        df.select(lit(name).alias(label_column), "*") for name, df in dfs.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), labelled
    )


def unpivot_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot ``columns`` into ``(column_name, value)`` rows, dropping null values."""
    return drop_null_rows(
        df.unpivot([], [f"`{name}`" for name in columns], "column_name", "value"),
        "value",
    )


def aggregate_per_column(
    df: DataFrame, columns: Sequence[str], **aggregates: str
) -> DataFrame:
    """Aggregate multiple columns in one pass and return one row per column, even for empty input.

    Each aggregate is a SQL template with ``{0}`` as the column placeholder.
    """

    def build_stats_struct(name: str) -> Column:
        agg_exprs = (
            expr(f"{sql.format(f'`{name}`')} AS {alias}")
            for alias, sql in aggregates.items()
        )
        return struct(lit(name).alias("column_name"), *agg_exprs)

    return df.agg(array(*map(build_stats_struct, columns)).alias("figures")).select(
        inline("figures")
    )


def create_names_df(
    spark: SparkSession, column: str, names: Iterable[str]
) -> DataFrame:
    """Create a DataFrame with one row per name, for joining to a result that must include every name."""
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(names))).alias(column)
    )
