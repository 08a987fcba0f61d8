"""Build the star schema's six dimensions and fact table from raw sales.

The star schema is built independently of the normalised layer and uses different keys, so the two cannot be joined.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    month,
    quarter,
    struct,
    weekday,
    year,
)

from tillroll import schema
from tillroll.functions.amounts import price_band
from tillroll.functions.dates import is_weekend, iso_date
from tillroll.functions.keys import customer_natural_key, star_key
from tillroll.operators.holidays import with_holidays
from tillroll.warehouse.members import Members


def dim_cities(members: Members) -> DataFrame:
    """Return one row per city, including former branch locations."""
    cities = members.values("city").toDF("city_name")
    return schema.DIM_CITIES.conform(
        cities.withColumn("city_id", star_key("city_name"))
    )


def dim_branches(members: Members) -> DataFrame:
    """Return one row per branch, with its latest city."""
    branches = members.branches().withColumns(
        {"branch_id": star_key("branch"), "city_id": star_key("city")}
    )
    return schema.DIM_BRANCHES.conform(
        branches.withColumnsRenamed({"branch": "branch_name", "city": "city_name"})
    )


def dim_customers(members: Members) -> DataFrame:
    """Return one row per customer segment."""
    return schema.DIM_CUSTOMERS.conform(
        members.customers().withColumn("customer_id", star_key("customer"))
    )


def dim_products(members: Members) -> DataFrame:
    """Return one row per product line, binning its first sale price into thirds of the overall price range."""
    price_range = members.price_range().select(struct("lowest", "highest")).scalar()
    segment = price_band(
        col("first_price"), col("prices.lowest"), col("prices.highest")
    )
    columns = {"product_id": star_key("product_line"), "price_segment": segment}
    return schema.DIM_PRODUCTS.conform(
        members.products().withColumn("prices", price_range).withColumns(columns)
    )


def dim_payment_methods(members: Members) -> DataFrame:
    """Return one row per payment method."""
    methods = members.values("payment").toDF("payment_type")
    return schema.DIM_PAYMENT_METHODS.conform(
        methods.withColumn("payment_id", star_key("payment_type"))
    )


def dim_time(members: Members, holidays: DataFrame) -> DataFrame:
    """Return one row per sale date. Monday is 1, flags are 0 or 1, and ``holiday_name`` is empty on non-holidays."""
    dates = with_holidays(members.values("date").toDF("date_id"), holidays, "date_id")
    columns = {
        "day_of_week": weekday("date_id") + 1,
        "is_weekend": is_weekend("date_id"),
        "month": month("date_id"),
        "quarter": quarter("date_id"),
        "year": year("date_id"),
        "holiday_name": coalesce("holiday_name", lit("")),
    }
    return schema.DIM_TIME.conform(dates.withColumns(columns))


def build_facts(numbered_sales: DataFrame) -> DataFrame:
    """Build one fact per numbered raw row. Foreign keys derive from natural keys, so no dimension join is needed."""
    foreign_keys = {
        "branch_id": star_key("branch"),
        "customer_id": star_key(customer_natural_key()),
        "product_id": star_key("product_line"),
        "payment_id": star_key("payment"),
        "date_id": iso_date("sale_date"),
    }
    renamed = numbered_sales.withColumnsRenamed(
        {"tax_5percent": "tax_amount", "total": "total_amount"}
    )
    return schema.FACT_SALES.conform(renamed.withColumns(foreign_keys))
