"""Views that join a warehouse layer's tables on foreign keys. Each takes a mapping of table names to DataFrames.

Left joins preserve unmatched rows with nulls; only ``sales_by_price_segment`` uses inner joins. There are no
broadcast hints: Spark automatically broadcasts tables whose stored size is below its threshold.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_distinct,
    grouping,
    lit,
    when,
    year,
)

from tillroll import schema
from tillroll.functions.amounts import money_sum
from tillroll.operators.joins import left_join_salted, estimate_task_count
from tillroll.operators.keyed import latest_per_key
from tillroll.operators.reshape import drop_null_rows

Tables = Mapping[str, DataFrame]

# Branch hierarchy columns, from coarsest to finest, mapped to their grain labels.
_BRANCH_LEVELS = {"region": "region", "city_name": "city", "branch_id": "branch"}


def build_sales_lines(tables: Tables) -> DataFrame:
    """Denormalise the normalised layer into one row per invoice item.

    Items join to invoices on id alone, so an id used on several dates gets its latest header. ``unit_price`` is
    the product line's mean, as normalisation does not retain individual prices.
    """
    headers = latest_per_key(tables["invoices"], ["invoice_id"], ["date"])
    lines = left_join_salted(tables["invoice_items"], headers, "invoice_id", "item_id")
    for parent in (*schema.INVOICES.parents, schema.PRODUCTS):
        for spec in (parent, *parent.parents):
            lines = lines.join(tables[spec.name], spec.key, "left")
    return lines.selectExpr(
        "item_id",
        "invoice_id",
        "branch_name AS branch",
        "city",
        "type_name AS customer_type",
        "gender_name AS gender",
        "line_name AS product_line",
        "method_name AS payment",
        "date",
        "rating",
        "unit_price",
        "quantity",
        "total",
    )


def aggregate_baskets(tables: Tables) -> DataFrame:
    """Compute basket size and value per invoice id, across all dates on which the id was used.

    Items are pre-aggregated by product to limit skew from very large invoices in the final aggregation.
    """
    items_by_product = drop_null_rows(tables["invoice_items"], "invoice_id").groupBy(
        "invoice_id", "product_id"
    )
    product_totals = items_by_product.agg(
        count("*").alias("n_items"),
        *(F.sum(name).alias(name) for name in ("quantity", "tax_amount", "total"))
    )
    invoice_dates = tables["invoices"].select("invoice_id", "date")
    return (
        product_totals.unionByName(invoice_dates, allowMissingColumns=True)
        .repartition(estimate_task_count(tables["invoice_items"]), "invoice_id")
        .groupBy("invoice_id")
        .agg(
            F.sum("n_items").alias("n_items"),
            count("product_id").alias("n_products"),
            count("date").alias("n_dates"),
            F.sum("quantity").alias("quantity"),
            money_sum("tax_amount").alias("tax_amount"),
            money_sum("total").alias("total_amount"),
        )
    )


def denormalise_facts(tables: Tables) -> DataFrame:
    """Left join the fact table to its six dimensions."""
    facts = tables["fact_sales"]
    for spec in schema.FACT_SALES.parents:
        facts = facts.join(
            tables[spec.name].drop("_version", "city_name"), spec.key, "left"
        )
    return facts.join(tables["dim_cities"].drop("_version"), "city_id", "left")


def sales_by_price_segment(tables: Tables) -> DataFrame:
    """Aggregate sales by price segment, payment method and weekend flag, for facts matching all three dimensions."""
    facts = tables["fact_sales"]
    for spec in (schema.DIM_PRODUCTS, schema.DIM_PAYMENT_METHODS, schema.DIM_TIME):
        facts = facts.join(tables[spec.name].drop("_version"), spec.key)
    return facts.groupBy("price_segment", "payment_type", "is_weekend").agg(
        count_distinct("invoice_id").alias("transactions"),
        F.sum("quantity").alias("quantity"),
        money_sum("total_amount").alias("total_amount"),
    )


def branch_rollup(tables: Tables) -> DataFrame:
    """Roll up yearly sales at branch, city, region and chain grain. Each covers all facts with a non-null date."""
    facts = drop_null_rows(tables["fact_sales"], "date_id").withColumn(
        "sale_year", year("date_id")
    )
    # Pre-aggregate by invoice so that fewer rows are joined and then expanded for each grouping set.
    invoices = facts.groupBy("sale_year", "branch_id", "invoice_id").agg(
        count("*").alias("n_facts"),
        *(F.sum(name).alias(name) for name in ("total_amount", "gross_income"))
    )
    enriched = invoices.join(
        tables["dim_branches"].select(*_BRANCH_LEVELS), "branch_id", "left"
    )

    group_cols = ["sale_year", *_BRANCH_LEVELS]
    grain_labels = (
        when(grouping(level) == 0, label)
        for level, label in reversed(_BRANCH_LEVELS.items())
    )
    totals = enriched.groupingSets(
        [group_cols[:depth] for depth in range(1, len(group_cols) + 1)], *group_cols
    ).agg(
        coalesce(*grain_labels, lit("chain")).alias("grain"),
        F.sum("n_facts").alias("n_facts"),
        count_distinct("invoice_id").alias("transactions"),
        money_sum("total_amount").alias("total_amount"),
        money_sum("gross_income").alias("gross_income"),
    )
    return totals.select(
        "grain", *group_cols, "n_facts", "transactions", "total_amount", "gross_income"
    )
