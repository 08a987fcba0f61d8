"""Data quality checks for the normalised and star layers. Each function takes both layers' tables, keyed by name."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tillroll.functions.amounts import (
    EXACT_DECIMAL_TYPE,
    to_exact_decimal,
    money_sum,
    sum_or_zero,
)
from tillroll.functions.dates import iso_date
from tillroll.operators.constraints import audit_table
from tillroll.operators.reshape import union_labelled
from tillroll.schema import NORMALISED_TABLES, STAR_TABLES, TableSpec
from tillroll.session import run_concurrently
from tillroll.sources.scratch import materialise

# Sorted so that the tables with the most checks start first.
AUDITED_TABLES = sorted(
    (*NORMALISED_TABLES, *STAR_TABLES), key=lambda spec: -len(spec.parents)
)


def check_constraints(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Count primary key, foreign key and not-null violations for each table."""

    def run_audit(spec: TableSpec) -> tuple[str, DataFrame]:
        return spec.name, materialise(audit_table(tables, spec), "audit")

    return union_labelled(
        dict(
            run_concurrently(
                spark, (partial(run_audit, spec) for spec in AUDITED_TABLES)
            )
        ),
        "table_name",
    )


def reconcile(raw: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each product line's row count and sales per layer, and the amount ``lost`` by truncating totals to cents.

    Keys differ between layers, so each is aggregated by its own key and joined to its own product tables for the name.
    """
    raw_totals_df = _aggregate_layer_totals(
        raw.withColumn("total", to_exact_decimal("total")),
        "product_line",
        "total",
        "raw",
    )
    item_totals_df = (
        _aggregate_layer_totals(tables["invoice_items"], "product_id", "total", "item")
        .join(tables["products"], "product_id", "left")
        .join(tables["product_lines"], "product_line_id", "left")
        .selectExpr("line_name AS product_line", "item_rows", "item_total")
    )
    fact_totals_df = (
        _aggregate_layer_totals(
            tables["fact_sales"], "product_id", "total_amount", "fact"
        )
        .join(tables["dim_products"], "product_id", "left")
        .select("product_line", "fact_rows", "fact_total")
    )
    combined_df = union_labelled(
        {"raw": raw_totals_df, "item": item_totals_df, "fact": fact_totals_df}, "layer"
    )
    totals_df = combined_df.groupBy("product_line").agg(
        *(
            sum_or_zero(name).alias(name)
            for name in ("raw_rows", "item_rows", "fact_rows")
        ),
        sum_or_zero("raw_total").cast(EXACT_DECIMAL_TYPE).alias("raw_total"),
        *(money_sum(name).alias(name) for name in ("item_total", "fact_total")),
    )
    return totals_df.withColumn(
        "lost", expr("raw_total - fact_total").cast(EXACT_DECIMAL_TYPE)
    )


def reconcile_dates(raw: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return raw and fact row counts and total sales per sale date. Rows without a date are grouped under null."""
    raw_counts_df = raw.groupBy(iso_date("sale_date").alias("date_id")).agg(
        count("*").alias("raw_rows")
    )
    fact_totals_df = _aggregate_layer_totals(
        tables["fact_sales"], "date_id", "total_amount", "fact"
    )
    combined_df = raw_counts_df.unionByName(fact_totals_df, allowMissingColumns=True)
    totals_df = combined_df.groupBy("date_id").agg(
        *(sum_or_zero(name).alias(name) for name in ("raw_rows", "fact_rows")),
        money_sum("fact_total").alias("total_amount"),
    )
    return totals_df.join(
        tables["dim_time"].select("date_id", "is_holiday"), "date_id", "left"
    )


def _aggregate_layer_totals(
    df: DataFrame, key: str, amount_column: str, layer: str
) -> DataFrame:
    return df.groupBy(key).agg(
        count("*").alias(f"{layer}_rows"), F.sum(amount_column).alias(f"{layer}_total")
    )
