"""Daily aggregates per branch, the grain at which traffic and sales are modelled."""

from pyspark.sql import DataFrame

from tillroll.analysis.measures import aggregate_daily
from tillroll.operators.holidays import with_holidays
from tillroll.sources.scratch import materialise


def aggregate_branch_days(
    raw: DataFrame, holidays: DataFrame, *measures: str
) -> DataFrame:
    """Aggregate ``measures`` for each branch and date present in the input, and add ``is_holiday``.

    The result is materialised because model fitting reads it repeatedly.
    """
    return materialise(
        with_holidays(aggregate_daily(raw, *measures), holidays).drop("holiday_name"),
        "branch-days",
    )
