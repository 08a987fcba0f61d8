"""Predefined profiling and reporting queries over the datasets in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.analysis import estimates, holidays, profile, sales
from tillroll.analysis.features import TIME_FEATURES, prepare_sales, with_price_band
from tillroll.operators.quantiles import approx_box_stats
from tillroll.schema import CATEGORY_COLUMNS, SALES_COLUMNS
from tillroll.sources.datasets import read_holidays, read_raw_sales
from tillroll.sources.scratch import materialise


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five sales rows in ingestion order."""
    return profile.get_top_n_rows(
        read_raw_sales(spark, data_dir).drop("loaded_at"), ["src_seq"]
    )


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed date, month, weekday and hour of each sales row."""
    return _read_prepared_sales(spark, data_dir).select(
        "src_seq", "sale_date", *TIME_FEATURES
    )


def holiday_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holiday flag and holiday name for each sales row."""
    return _read_sales_with_holidays(spark, data_dir).select(
        "src_seq", "is_holiday", "holiday_name"
    )


def price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each sales row to one of three equal-width price bands."""
    return with_price_band(
        read_raw_sales(spark, data_dir).select("src_seq", "unit_price")
    )


def column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and the null and non-null counts of each sales column."""
    return profile.column_info(_read_sales_columns(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics with exact quartiles for each numeric sales column."""
    return profile.describe_numeric(_read_sales_columns(spark, data_dir))


def describe_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct count and mode of each string column."""
    return profile.describe_text(_read_sales_columns(spark, data_dir))


def category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for the six categorical columns."""
    return profile.category_levels(read_raw_sales(spark, data_dir), CATEGORY_COLUMNS)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the numeric sales columns, month, weekday and hour."""
    return profile.correlation_matrix(
        prepare_sales(_read_sales_columns(spark, data_dir))
    )


def approx_describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max and approximate quartiles of each numeric sales column in a single scan."""
    return estimates.describe_numeric(_read_sales_columns(spark, data_dir))


def approx_describe_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count and mode of each string column in a single scan."""
    return estimates.describe_text(_read_sales_columns(spark, data_dir))


def approx_branch_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate box plot statistics of line totals per branch."""
    return approx_box_stats(
        read_raw_sales(spark, data_dir), ["branch"], "total", rank_error=0.005
    )


def approx_transactions_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up approximate distinct invoice counts by branch and month from materialised sketches."""
    sketches_df = materialise(
        estimates.build_invoice_sketches(_read_prepared_sales(spark, data_dir)),
        "sketches",
    )
    return estimates.rollup_transactions(sketches_df)


def sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five sales KPIs."""
    return sales.kpis(read_raw_sales(spark, data_dir))


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales, transactions and quantity by month of the year."""
    return sales.by_month(_read_prepared_sales(spark, data_dir))


def branch_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scorecard metrics by branch and city."""
    return sales.branch_scorecard(read_raw_sales(spark, data_dir))


def branch_performance_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scorecard for every branch and city combination, zero-filling those without sales."""
    return sales.branch_scorecard(read_raw_sales(spark, data_dir), complete=True)


def branch_sales_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each branch's share of total sales."""
    return sales.branch_shares(read_raw_sales(spark, data_dir))


def weekday_hour_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales metrics by branch, weekday and hour."""
    return sales.sales_by_weekday_hour(_read_prepared_sales(spark, data_dir))


def top_product_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five product lines by sales, with each one's share of their combined sales."""
    return sales.top_product_lines(read_raw_sales(spark, data_dir))


def margin_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all product lines by descending margin."""
    return sales.product_margins(read_raw_sales(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics for each customer segment with sales."""
    return sales.by_segment(read_raw_sales(spark, data_dir))


def customer_segments_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics for every customer type and gender combination, including those without sales."""
    return sales.by_segment(read_raw_sales(spark, data_dir), complete=True)


def segment_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics of line totals per customer segment."""
    return sales.segment_boxes(read_raw_sales(spark, data_dir))


def trading_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trading days that were holidays and the sales rows on those days."""
    return holidays.day_counts(_read_sales_with_holidays(spark, data_dir))


def holiday_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the holidays with sales in chronological order."""
    return holidays.dates(_read_sales_with_holidays(spark, data_dir))


def holiday_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare totals and averages between holidays and non-holidays."""
    return holidays.by_day_type(_read_sales_with_holidays(spark, data_dir))


def holiday_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics of line totals for holidays and non-holidays."""
    return holidays.day_type_boxes(_read_sales_with_holidays(spark, data_dir))


def holiday_daily_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily averages between holidays and non-holidays."""
    return holidays.daily_rates(_read_sales_with_holidays(spark, data_dir))


def holiday_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank named holidays by descending average line total."""
    return holidays.ranking(_read_sales_with_holidays(spark, data_dir))


def branch_holiday_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each branch's ratio of holiday to non-holiday daily sales."""
    return holidays.branch_uplift(_read_sales_with_holidays(spark, data_dir))


def holiday_top_product_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five product lines by sales for each named holiday."""
    return holidays.top_product_lines(_read_sales_with_holidays(spark, data_dir))


def _read_sales_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_sales(spark, data_dir).select(*SALES_COLUMNS)


def _read_prepared_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_sales(read_raw_sales(spark, data_dir))


def _read_sales_with_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_sales(
        read_raw_sales(spark, data_dir), read_holidays(spark, data_dir)
    )
