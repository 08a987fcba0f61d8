"""Data quality checks on the raw table, for issues that the derived layers would hide."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_diff,
    expr,
    inline,
    lit,
    min_by,
    struct,
)

from tillroll.functions.dates import iso_date, utc_date
from tillroll.functions.keys import customer_natural_key
from tillroll.operators.repeats import row_hash
from tillroll.operators.reshape import union_labelled, drop_null_rows
from tillroll.schema import SALES_COLUMNS
from tillroll.warehouse.normalised import HEADER_COLUMNS

TAX_RATE = 0.05
# Point-of-sale systems round to whole cents, so amounts may be off by up to half a cent.
AMOUNT_TOLERANCE = 0.0051


def find_conflicting_keys(raw: DataFrame) -> DataFrame:
    """Find keys with conflicting attribute values, where last-write-wins deduplication would lose data."""
    customers_df = raw.withColumn("customer", customer_natural_key())
    conflicts = {
        "branch_city": _find_conflicts(raw, "branch", ["city"]),
        "customer_key": _find_conflicts(
            customers_df, "customer", ["customer_type", "gender"]
        ),
        "invoice_date": _find_conflicts(raw, "invoice_id", ["sale_date"]),
        "invoice_header": _find_conflicts(
            raw, "invoice_id", HEADER_COLUMNS, null_is_value=True
        ),
    }
    return union_labelled(conflicts, "kind")


def summarise_loads(raw: DataFrame) -> DataFrame:
    """Return each load's row count, number of rows duplicated from earlier loads, sale date range and maximum delay."""
    hash_counts_df = raw.groupBy(
        row_hash(raw, SALES_COLUMNS).alias("digest"), "loaded_at"
    ).agg(count("*").alias("n_rows"))
    first_seen_df = hash_counts_df.groupBy("digest").agg(
        F.min("loaded_at").alias("loaded_at"),
        min_by("n_rows", "loaded_at").alias("n_rows"),
    )
    new_row_counts_df = first_seen_df.groupBy("loaded_at").agg(
        F.sum("n_rows").alias("fresh_rows")
    )
    sale_dates_df = raw.select("loaded_at", iso_date("sale_date").alias("date"))
    loads_df = sale_dates_df.groupBy("loaded_at").agg(
        count("*").alias("n_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    return loads_df.join(new_row_counts_df, "loaded_at", "left").select(
        "loaded_at",
        "n_rows",
        expr("n_rows - coalesce(fresh_rows, 0) AS repeated_rows"),
        "first_date",
        "last_date",
        date_diff(utc_date("loaded_at"), "first_date").alias("max_delay_days"),
    )


def find_amount_mismatches(raw: DataFrame, tax_rate: float = TAX_RATE) -> DataFrame:
    """Return one row per tax or total inconsistent with price and quantity, with ``stated`` and ``expected`` amounts.

    Loads and reports use the source amounts without recomputing them, so a manually edited total propagates to all.
    """
    net_amount = col("unit_price") * col("quantity")
    expected_amounts = {
        "tax_5percent": net_amount * tax_rate,
        "total": net_amount * (1 + tax_rate),
    }
    amount_structs = (
        struct(
            lit(name).alias("column_name"),
            col(name).alias("stated"),
            value.alias("expected"),
        )
        for name, value in expected_amounts.items()
    )
    comparison_df = raw.select("src_seq", inline(array(*amount_structs)))
    return comparison_df.filter(
        F.abs(col("stated") - col("expected")) > AMOUNT_TOLERANCE
    )


def _find_conflicts(
    df: DataFrame, key: str, value_columns: Sequence[str], null_is_value: bool = False
) -> DataFrame:
    """Find keys with more than one distinct combination of ``value_columns``. ``n_rows`` counts all rows for the key."""
    variants_df = (
        drop_null_rows(df, key)
        .groupBy(key, *value_columns)
        .agg(count("*").alias("n_rows"))
    )
    count_args = "*" if null_is_value else ", ".join(value_columns)
    key_counts_df = variants_df.groupBy(key).agg(
        expr(f"count({count_args}) AS n_variants"), F.sum("n_rows").alias("n_rows")
    )
    return key_counts_df.filter("n_variants > 1").withColumnRenamed(key, "key_value")
