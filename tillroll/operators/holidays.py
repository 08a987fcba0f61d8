"""Holiday calendar lookups by month and day, so that one year's calendar applies to all years."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, isnotnull, max_by

from tillroll.functions.dates import iso_date, month_day_key
from tillroll.operators.reshape import drop_null_rows


def deduplicate_holidays(holidays: DataFrame) -> DataFrame:
    """Return one row per ``month_day`` in the calendar, with the latest entry's ``holiday_name`` and ``n_entries``."""
    valid_df = drop_null_rows(
        holidays.withColumn("month_day", month_day_key(iso_date("holiday_date"))),
        "month_day",
    )
    return valid_df.groupBy("month_day").agg(
        max_by("holiday_name", "entry_id").alias("holiday_name"),
        count("*").alias("n_entries"),
    )


def format_holiday_calendar(holidays: DataFrame) -> DataFrame:
    """Format :func:`deduplicate_holidays` for display, with ``month_day`` as ``MM-dd`` and empty names as null."""
    return deduplicate_holidays(holidays).selectExpr(
        "format_string('%02d-%02d', month_day div 100, month_day % 100) AS month_day",
        "nullif(holiday_name, '') AS holiday_name",
        "n_entries",
    )


def with_holidays(
    df: DataFrame, holidays: DataFrame, date_column: str = "sale_date"
) -> DataFrame:
    """Add ``holiday_name`` and a non-null ``is_holiday`` flag without dropping or duplicating rows."""
    lookup = deduplicate_holidays(holidays).select(
        col("month_day").alias("_month_day"), "holiday_name"
    )
    # A year has at most 366 days, so the calendar is always small enough to broadcast.
    joined = df.join(
        broadcast(lookup), month_day_key(date_column) == col("_month_day"), "left"
    )
    return joined.withColumn("is_holiday", isnotnull("_month_day")).drop("_month_day")
