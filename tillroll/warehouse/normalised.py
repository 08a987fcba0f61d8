"""Build the ten normalised tables from raw rows. Customers represent segments, and products represent product lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillroll import schema
from tillroll.functions.dates import iso_date
from tillroll.functions.keys import customer_natural_key, numeric_key
from tillroll.operators.keyed import latest_per_key
from tillroll.operators.reshape import drop_null_rows
from tillroll.warehouse.members import Members

INVOICE_KEY = ["invoice_id", "date"]
HEADER_COLUMNS = ["branch", "customer_type", "gender", "sale_time", "payment", "rating"]

# The raw source column for each lookup table.
_LOOKUP_SOURCE_COLUMNS = {
    "cities": "city",
    "customer_types": "customer_type",
    "genders": "gender",
    "product_lines": "product_line",
    "payment_methods": "payment",
}


def lookup(members: Members, spec: schema.TableSpec) -> DataFrame:
    """Build one of the five lookup tables, with each distinct name and its surrogate key."""
    source_col = _LOOKUP_SOURCE_COLUMNS[spec.name]
    return spec.conform(
        members.values(source_col)
        .select(numeric_key(source_col), source_col)
        .toDF(*spec.columns)
    )


def branches(members: Members) -> DataFrame:
    """Return one row per branch, with a foreign key to its latest city."""
    columns = {
        "branch_id": numeric_key("branch"),
        "branch_name": col("branch"),
        "city_id": numeric_key("city"),
    }
    return schema.BRANCHES.conform(members.branches().withColumns(columns))


def customers(members: Members) -> DataFrame:
    """Return one row per customer segment, with foreign keys to its type and gender."""
    keys = {
        f"{name}_id": numeric_key(name)
        for name in ("customer", "customer_type", "gender")
    }
    return schema.CUSTOMERS.conform(members.customers().withColumns(keys))


def products(members: Members) -> DataFrame:
    """Return one row per product line, with its mean price across rows."""
    key = numeric_key("product_line")
    columns = {
        "product_id": key,
        "product_line_id": key,
        "unit_price": col("mean_price"),
    }
    return schema.PRODUCTS.conform(members.products().withColumns(columns))


def build_invoice_headers(raw_df: DataFrame) -> DataFrame:
    """Build one header per invoice and date from its most recently written line, keeping that line's ``src_seq``."""
    lines_df = drop_null_rows(raw_df, "invoice_id").select(
        "invoice_id", iso_date("sale_date").alias("date"), *HEADER_COLUMNS, "src_seq"
    )
    columns = {
        "branch_id": numeric_key("branch"),
        "customer_id": numeric_key(customer_natural_key()),
        "payment_method_id": numeric_key("payment"),
        "time": col("sale_time"),
    }
    return latest_per_key(lines_df, INVOICE_KEY, ["src_seq"]).withColumns(columns)


def build_invoices(raw_df: DataFrame) -> DataFrame:
    """Build the invoice table. An invoice ID used on two dates produces two rows."""
    return schema.INVOICES.conform(build_invoice_headers(raw_df))


def build_invoice_items(numbered_df: DataFrame) -> DataFrame:
    """Build one invoice item per numbered raw row. Item IDs are zero-based."""
    renamed_df = numbered_df.withColumnsRenamed(
        {
            "tax_5percent": "tax_amount",
            "gross_margin_percent": "gross_margin_percentage",
        }
    )
    keys = {"item_id": col("sale_id") - 1, "product_id": numeric_key("product_line")}
    return schema.INVOICE_ITEMS.conform(renamed_df.withColumns(keys))
