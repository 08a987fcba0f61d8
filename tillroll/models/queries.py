"""Predefined queries that fit models on the datasets in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.analysis.features import prepare_sales
from tillroll.models import forecast, ratings, traffic
from tillroll.models.days import aggregate_branch_days
from tillroll.sources.datasets import read_holidays, read_raw_sales
from tillroll.sources.scratch import scratch_folder, write_and_read


def calendar_adjusted_traffic(
    spark: SparkSession, data_dir: str, factor_folder: str | None = None
) -> DataFrame:
    """Return actual and expected line counts per branch and day. Calendar factors are written to ``factor_folder``."""
    days = aggregate_branch_days(
        read_raw_sales(spark, data_dir), read_holidays(spark, data_dir), "n_lines"
    )
    factors = write_and_read(
        traffic.fit_factors(days),
        factor_folder or scratch_folder(spark, "traffic-factors"),
    )
    expected = traffic.with_expected_lines(days, factors)
    return expected.select(
        "branch", "sale_date", "is_holiday", "n_lines", "expected_lines"
    )


def rating_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of ratings on price, quantity, total, hour, weekend and holiday."""
    return ratings.fit_ratings(
        prepare_sales(read_raw_sales(spark, data_dir), read_holidays(spark, data_dir))
    )


def daily_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each branch's actual sales and out-of-sample forecast for the last 90 days."""
    days = aggregate_branch_days(
        read_raw_sales(spark, data_dir), read_holidays(spark, data_dir), "total_sales"
    )
    return forecast.backtest(days)
