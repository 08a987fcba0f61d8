"""Forecast a branch's sales on a trading day from calendar features alone.

A forecast is the branch's mean daily sales, times a factor for the weekday and holiday flag, times a seasonal factor
on non-holidays. A month's seasonal factor is shrunk towards 1 the more it varies between years, so that a one-off
anomaly is not mistaken for seasonality.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    date_sub,
    expr,
    lit,
    month,
    try_divide,
    weekday,
    year,
)

from tillroll.analysis.measures import DAY_KEY
from tillroll.sources.scratch import materialise

HOLDOUT_DAYS = 90
_DAY_TYPE_COLUMNS = ["weekday", "is_holiday"]


@dataclass(frozen=True)
class SalesModel:
    """Mean daily sales overall, per branch and for each of the 14 day types, plus 12 monthly seasonal factors."""

    overall_mean: float
    branches: DataFrame
    day_types: DataFrame
    seasons: DataFrame

    @classmethod
    def fit(cls, days: DataFrame) -> "SalesModel | None":
        """Fit the model on daily ``total_sales`` per branch. Return None if there is no sales data."""
        overall_mean = days.agg(avg("total_sales")).first()[0]
        if overall_mean is None:
            return None
        days = _with_calendar_features(days)
        branches = materialise(
            days.groupBy("branch").agg(avg("total_sales").alias("branch_mean")),
            "branch-means",
        )
        day_types = days.groupBy(*_DAY_TYPE_COLUMNS).agg(
            avg("total_sales").alias("day_type_mean")
        )

        non_holidays = _with_baseline_sales(
            days.filter("NOT is_holiday"), overall_mean, branches, day_types
        )
        ratios = non_holidays.groupBy("month", year("sale_date")).agg(
            expr("try_divide(sum(total_sales), sum(usual_sales)) - 1 AS excess")
        )
        # The fraction of a month's squared mean excess that is not explained by its variance between years.
        shrinkage_factor = "greatest(0, 1 - try_divide(var_samp(excess), count(excess) * pow(avg(excess), 2)))"
        seasons = ratios.groupBy("month").agg(
            expr(f"1 + avg(excess) * {shrinkage_factor} AS season")
        )
        return cls(overall_mean, branches, day_types, seasons)

    def predict(self, days: DataFrame) -> DataFrame:
        """Add ``predicted_sales`` to rows with ``branch``, ``sale_date`` and ``is_holiday``.

        Unseen branches fall back to the overall mean.
        """
        baseline = _with_baseline_sales(
            _with_calendar_features(days),
            self.overall_mean,
            self.branches,
            self.day_types,
        )
        return baseline.join(broadcast(self.seasons), "month", "left").selectExpr(
            *days.columns,
            "usual_sales * if(is_holiday, 1, coalesce(season, 1)) AS predicted_sales",
        )


def backtest(days: DataFrame, holdout_days: int = HOLDOUT_DAYS) -> DataFrame:
    """Train on all but the last ``holdout_days`` days, and return actual and predicted sales for the holdout period."""
    cutoff = lit(days.agg(date_sub(F.max("sale_date"), holdout_days)).first()[0]).cast(
        "date"
    )
    model = SalesModel.fit(days.filter(col("sale_date") <= cutoff))
    holdout = days.filter(col("sale_date") > cutoff).withColumnRenamed(
        "total_sales", "actual_sales"
    )
    forecasts = (
        model.predict(holdout)
        if model
        else holdout.filter("false").withColumn("predicted_sales", lit(0.0))
    )
    return forecasts.select(*DAY_KEY, "actual_sales", "predicted_sales")


def _with_calendar_features(days: DataFrame) -> DataFrame:
    return days.withColumns(
        {"weekday": weekday("sale_date"), "month": month("sale_date")}
    )


def _with_baseline_sales(
    days: DataFrame, overall_mean: float, branches: DataFrame, day_types: DataFrame
) -> DataFrame:
    """Add ``usual_sales``, the baseline forecast before the seasonal factor is applied."""
    mean = lit(overall_mean)
    baseline = try_divide(
        coalesce("branch_mean", mean) * coalesce("day_type_mean", mean), mean
    )
    joined = days.join(branches, "branch", "left").join(
        broadcast(day_types), _DAY_TYPE_COLUMNS, "left"
    )
    return joined.withColumn("usual_sales", coalesce(baseline, lit(0.0)))
