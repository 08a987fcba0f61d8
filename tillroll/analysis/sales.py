"""Reports by month, branch, product line and customer segment, built from prepared or pre-aggregated sales."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, try_divide

from tillroll.analysis.measures import Sales, aggregate, aggregate_non_null_keys
from tillroll.functions.amounts import percent, to_two_places, null_if_zero
from tillroll.operators.joins import fill_missing_groups
from tillroll.operators.ordering import with_sequence
from tillroll.operators.quantiles import box_stats
from tillroll.operators.ranking import descending_order, top_n_with_share, with_share
from tillroll.operators.reshape import union_labelled, drop_null_rows

SEGMENT_COLUMNS = ["customer_type", "gender"]

# Maps each KPI's display label to its measure.
KPI_LABELS = {
    "Total Sales": "total_sales",
    "Number of Invoices": "transactions",
    "Average Rating": "avg_rating",
    "Average Transaction Value": "avg_transaction",
    "Total Quantity Sold": "quantity",
}
# Maps each overview report to its grouping keys and the SQL expressions for its label and sub-label.
OVERVIEW_GROUPINGS = {
    "overall": ([], "'all'", "''"),
    "month": (["month"], "string(month)", "''"),
    "branch": (["branch"], "branch", "''"),
    "product_line": (["product_line"], "product_line", "''"),
    "segment": (SEGMENT_COLUMNS, *SEGMENT_COLUMNS),
    "day_type": (["is_holiday"], "if(is_holiday, 'holiday', 'ordinary')", "''"),
    "holiday": (["holiday_name"], "holiday_name", "''"),
}


def kpis(sales: Sales) -> DataFrame:
    """Return the five sales KPIs in long format, with ``metric`` and ``value`` columns."""
    return (
        aggregate_non_null_keys(sales, [], *KPI_LABELS.values())
        .toDF(*KPI_LABELS)
        .unpivot([], None, "metric", "value")
    )


def by_month(sales: Sales) -> DataFrame:
    """Aggregate sales, transactions and quantity by month of the year, combining all years."""
    return aggregate_non_null_keys(
        sales, ["month"], "total_sales", "transactions", "quantity"
    )


def branch_scorecard(sales: Sales, complete: bool = False) -> DataFrame:
    """Return metrics by branch and city, rounded to two decimals. ``complete`` adds combinations without sales.

    Sums are exact so that rounding ties do not depend on task completion order.
    """
    sums_df = aggregate(
        sales,
        ["branch", "city"],
        "exact_total",
        "n_total",
        "transactions",
        "exact_rating",
        "n_rating",
    )
    metrics_df = sums_df.select(
        "branch",
        "city",
        to_two_places(col("exact_total")).alias("total_sales"),
        to_two_places(try_divide("exact_total", "n_total")).alias("avg_transaction"),
        "transactions",
        to_two_places(try_divide("exact_rating", "n_rating")).alias("avg_rating"),
    )
    return _dimension_pairs(metrics_df, "branch", "city", complete)


def branch_shares(sales: Sales) -> DataFrame:
    """Return each branch's sales and its percentage of total sales."""
    return with_share(
        aggregate_non_null_keys(sales, ["branch"], "total_sales"), "total_sales"
    )


def sales_by_weekday_hour(sales: DataFrame) -> DataFrame:
    """Return transactions, sales and average rating by branch, weekday and hour."""
    return aggregate_non_null_keys(
        sales,
        ["branch", "day_of_week", "hour"],
        "transactions",
        "total_sales",
        "avg_rating",
    )


def top_product_lines(sales: Sales, n: int = 5) -> DataFrame:
    """Return the top ``n`` product lines by sales, with each one's share of their combined sales."""
    return top_n_with_share(
        aggregate_non_null_keys(sales, ["product_line"], "total_sales"),
        "total_sales",
        "product_line",
        n,
    )


def product_margins(sales: Sales) -> DataFrame:
    """Rank product lines by gross income as a percentage of sales, ignoring the margins in the source data."""
    totals_df = aggregate_non_null_keys(
        sales, ["product_line"], "total_sales", "gross_income"
    )
    margins_df = totals_df.withColumn(
        "margin_pct", percent("gross_income", null_if_zero("total_sales", 4))
    )
    ranked_df = with_sequence(
        margins_df, descending_order("margin_pct", 6, "product_line"), "place"
    )
    return ranked_df.select(col("place").cast("int"), *margins_df.columns)


def by_segment(sales: Sales, complete: bool = False) -> DataFrame:
    """Return transactions, sales and average rating by customer segment. ``complete`` adds segments without sales."""
    return _dimension_pairs(
        aggregate(sales, SEGMENT_COLUMNS, "transactions", "total_sales", "avg_rating"),
        *SEGMENT_COLUMNS,
        complete,
    )


def segment_boxes(sales: DataFrame) -> DataFrame:
    """Compute box plot statistics of line totals per customer segment."""
    return box_stats(sales, SEGMENT_COLUMNS, "total")


def overview(sales: Sales) -> DataFrame:
    """Union the main measures of seven reports. Pass ``SalesAggregates`` to avoid scanning the sales seven times."""
    measures = ("total_sales", "transactions", "quantity", "avg_rating")
    reports = {}
    for name, (keys, label, sub_label) in OVERVIEW_GROUPINGS.items():
        metrics_df = aggregate_non_null_keys(sales, keys, "n_lines", *measures).filter(
            "n_lines > 0"
        )
        reports[name] = metrics_df.selectExpr(
            f"{label} AS label", f"{sub_label} AS sub_label", *measures
        )
    return union_labelled(reports, "report")


def _dimension_pairs(
    metrics_df: DataFrame, first_key: str, second_key: str, complete: bool
) -> DataFrame:
    if complete:
        return fill_missing_groups(
            metrics_df, first_key, second_key, zeros=["total_sales", "transactions"]
        )
    return drop_null_rows(metrics_df, first_key, second_key)
