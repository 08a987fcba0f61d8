"""Enrich raw rows with a parsed date, time features and holidays to build the *sales* input for reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, month, weekday

from tillroll.functions.amounts import price_band
from tillroll.functions.dates import hour_of_day, iso_date
from tillroll.operators.holidays import with_holidays

TIME_FEATURES = ["month", "day_of_week", "hour"]


def prepare_sales(raw_df: DataFrame, holidays_df: DataFrame | None = None) -> DataFrame:
    """Parse ``sale_date`` and add ``month``, ``day_of_week`` (Monday is 0) and ``hour``; null where parsing fails.

    If a holiday calendar is provided, also add ``is_holiday`` and ``holiday_name``.
    """
    sales = raw_df.withColumn("sale_date", iso_date("sale_date")).withColumns(
        {
            "month": month("sale_date"),
            "day_of_week": weekday("sale_date"),
            "hour": hour_of_day("sale_time"),
        }
    )
    return sales if holidays_df is None else with_holidays(sales, holidays_df)


def with_price_band(df: DataFrame) -> DataFrame:
    """Add ``price_band`` by binning ``unit_price`` into three equal-width bands over the global price range."""
    price_range = df.selectExpr(
        "struct(min(unit_price) AS lowest, max(unit_price) AS highest)"
    ).scalar()
    band = price_band(col("unit_price"), col("_prices.lowest"), col("_prices.highest"))
    return (
        df.withColumn("_prices", price_range)
        .withColumn("price_band", band)
        .drop("_prices")
    )
