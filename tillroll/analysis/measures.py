"""Shared measure definitions for the sales reports.

Averages are per line item, while ``transactions`` counts invoices, so ``avg_transaction`` is not sales per invoice.
Spark partially aggregates every measure and shuffles distinct counts by the counted value, so large groups do not
cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.analysis.summaries import SalesAggregates
from tillroll.functions.amounts import exact_sum
from tillroll.functions.dates import iso_date
from tillroll.operators.reshape import drop_null_rows

MEASURES = {
    "n_lines": "count(*)",
    "n_days": "count(DISTINCT sale_date)",
    "transactions": "count(DISTINCT invoice_id)",
    "total_sales": "coalesce(sum(total), 0)",
    "gross_income": "coalesce(sum(gross_income), 0)",
    "quantity": "coalesce(sum(quantity), 0)",
    "avg_transaction": "avg(total)",
    "avg_quantity": "avg(quantity)",
    "avg_rating": "avg(rating)",
    "n_total": "count(total)",
    "n_rating": "count(rating)",
}
# Order-independent sums, mapped to their source columns.
EXACT_SUMS = {"exact_total": "total", "exact_rating": "rating"}
DAY_KEY = ["branch", "sale_date"]

Sales = DataFrame | SalesAggregates


def aggregate(sales: Sales, keys: Sequence[str], *measures: str) -> DataFrame:
    """Group by ``keys`` and compute the requested ``MEASURES`` and ``EXACT_SUMS``, keeping null keys."""
    if isinstance(sales, SalesAggregates):
        return sales.aggregate(keys, measures)
    agg_exprs = (
        exact_sum(EXACT_SUMS[name]) if name in EXACT_SUMS else F.expr(MEASURES[name])
        for name in measures
    )
    return sales.groupBy(*keys).agg(
        *(expr.alias(name) for expr, name in zip(agg_exprs, measures))
    )


def aggregate_non_null_keys(
    sales: Sales, keys: Sequence[str], *measures: str
) -> DataFrame:
    """Run :func:`aggregate` and drop groups with a null key."""
    return drop_null_rows(aggregate(sales, keys, *measures), *keys)


def aggregate_daily(raw_df: DataFrame, *measures: str) -> DataFrame:
    """Compute the requested ``MEASURES`` from raw sales by ``branch`` and parsed ``sale_date``."""
    return aggregate_non_null_keys(
        raw_df.withColumn("sale_date", iso_date("sale_date")), DAY_KEY, *measures
    )
