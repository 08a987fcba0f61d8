"""Rankings and percentage shares of aggregated rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc_nulls_last, row_number

from tillroll.functions.amounts import percent


def descending_order(
    value_column: str, decimals: int, name_column: str
) -> list[Column]:
    """Return a sort order by rounded ``value_column`` descending, nulls last, then ``name_column`` ascending.

    Floating-point sums vary slightly between runs, so values are rounded to keep the ranking deterministic.
    """
    return [desc_nulls_last(F.round(value_column, decimals)), asc(name_column)]


def with_share(df: DataFrame, value_column: str) -> DataFrame:
    """Add ``share_pct``, each row's percentage of the grand total of ``value_column``."""
    return df.withColumn(
        "share_pct", percent(value_column, df.agg(F.sum(value_column)).scalar())
    )


def top_n_with_share(
    df: DataFrame,
    value_column: str,
    name_column: str,
    n: int,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``n`` rows by ``value_column``, with their rank (``place``) and ``share_pct`` of the top-n total.

    If ``within`` is given, rank separately within each group of those columns. Each task keeps only its local top
    ``n`` rows before the shuffle.
    """
    order_by = descending_order(value_column, 4, name_column)
    group_window = Window.partitionBy(*within)
    candidates = df if within else df.orderBy(*order_by).limit(n)
    top_n = candidates.withColumn(
        "place", row_number().over(group_window.orderBy(*order_by))
    ).filter(col("place") <= n)
    return top_n.select(
        *within,
        "place",
        name_column,
        value_column,
        percent(value_column, F.sum(value_column).over(group_window)).alias("share_pct")
    )
