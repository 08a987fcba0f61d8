"""Reports comparing holidays with non-holidays. Each expects sales prepared with a holiday calendar.

Rows without a valid date are treated as non-holiday sales. Day counts include only days with sales.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, row_number, try_divide

from tillroll.analysis.measures import DAY_KEY, Sales, aggregate_non_null_keys
from tillroll.functions.amounts import null_if_zero
from tillroll.operators.quantiles import box_stats
from tillroll.operators.ranking import descending_order, top_n_with_share


def day_counts(sales: Sales) -> DataFrame:
    """Return a single row with total, holiday and non-holiday trading day counts, and the holiday row count."""
    return aggregate_non_null_keys(
        sales, ["sale_date", "is_holiday"], "n_lines"
    ).selectExpr(
        "count(*) AS total_days",
        "count_if(is_holiday) AS holiday_days",
        "count_if(NOT is_holiday) AS normal_days",
        "coalesce(sum(n_lines) FILTER (WHERE is_holiday), 0) AS holiday_rows",
    )


def dates(sales: DataFrame) -> DataFrame:
    """Return the holiday dates that have sales, numbered chronologically.

    The unpartitioned window is safe because the calendar bounds the row count.
    """
    holidays_df = (
        sales.filter("is_holiday").select("sale_date", "holiday_name").distinct()
    )
    return holidays_df.select(
        row_number().over(Window.orderBy("sale_date")).alias("place"), "*"
    )


def by_day_type(sales: Sales) -> DataFrame:
    """Return totals, averages and share of sales for holidays and non-holidays."""
    other_measures = ["avg_transaction", "transactions", "quantity", "avg_rating"]
    return aggregate_non_null_keys(
        sales, ["is_holiday"], "total_sales", *other_measures
    ).selectExpr(
        "is_holiday",
        "total_sales",
        "try_divide(total_sales, sum(total_sales) OVER ()) * 100 AS share_pct",
        *other_measures
    )


def day_type_boxes(sales: DataFrame) -> DataFrame:
    """Return box plot statistics of line totals for holidays and non-holidays."""
    return box_stats(sales, ["is_holiday"], "total")


def daily_rates(sales: Sales) -> DataFrame:
    """Return sales, transactions and items per trading day for holidays and non-holidays."""
    totals_df = aggregate_non_null_keys(
        sales,
        ["is_holiday"],
        "n_days",
        "total_sales",
        "transactions",
        "quantity",
        "avg_rating",
    )
    rate_numerators = {
        "sales_per_day": "total_sales",
        "transactions_per_day": "transactions",
        "items_per_day": "items_sold",
    }
    return totals_df.withColumnRenamed("quantity", "items_sold").withColumns(
        {
            rate_col: try_divide(total_col, "n_days")
            for rate_col, total_col in rate_numerators.items()
        }
    )


def ranking(sales: Sales) -> DataFrame:
    """Rank named holidays by average line total. There are at most 366, so the unpartitioned window is safe."""
    averages_df = aggregate_non_null_keys(
        sales, ["holiday_name"], "avg_transaction", "avg_quantity", "avg_rating"
    )
    rank = row_number().over(
        Window.orderBy(*descending_order("avg_transaction", 6, "holiday_name"))
    )
    return averages_df.select(rank.alias("place"), "*").withColumnRenamed(
        "avg_transaction", "avg_total"
    )


def branch_uplift(sales: DataFrame) -> DataFrame:
    """Return each branch's average sales per trading day on holidays and non-holidays, and their ratio."""
    branch_stats_df = (
        aggregate_non_null_keys(sales, [*DAY_KEY, "is_holiday"], "total_sales")
        .groupBy("branch")
        .agg(
            expr("count_if(is_holiday) AS holiday_days"),
            expr("count_if(NOT is_holiday) AS normal_days"),
            expr("avg(total_sales) FILTER (WHERE is_holiday) AS holiday_sales_per_day"),
            expr(
                "avg(total_sales) FILTER (WHERE NOT is_holiday) AS normal_sales_per_day"
            ),
        )
    )
    return branch_stats_df.withColumn(
        "uplift",
        try_divide("holiday_sales_per_day", null_if_zero("normal_sales_per_day", 6)),
    )


def top_product_lines(sales: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` product lines by sales for each named holiday, with their shares of the top ``n`` total."""
    product_totals_df = aggregate_non_null_keys(
        sales, ["holiday_name", "product_line"], "total_sales"
    )
    return top_n_with_share(
        product_totals_df, "total_sales", "product_line", n, within=["holiday_name"]
    )
