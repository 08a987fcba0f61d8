"""Predefined warehouse jobs that run on the datasets in a data directory.

Source datasets are read-only. Jobs that create or modify tables write to the shared scratch directory and return
the resulting data.
"""

from collections import ChainMap
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from tillroll import schema
from tillroll.operators.joins import left_join_salted
from tillroll.operators.keyed import latest_per_key, latest_version_per_key
from tillroll.operators.reshape import union_labelled
from tillroll.plans import undo
from tillroll.session import run_concurrently
from tillroll.sources.datasets import (
    SALES_CSV_LINES,
    STORED_BRANCHES,
    STORED_FACTS,
    STORED_INVOICE_KEY,
    STORED_INVOICES,
    read_validated_dataset,
    read_dataset,
    read_holidays,
    read_raw_sales,
)
from tillroll.sources.dated_tables import DatePartitionedTable
from tillroll.sources.sales_files import Delivery
from tillroll.sources.scratch import materialise, scratch_folder
from tillroll.sources.tables import Table
from tillroll.warehouse import maintenance, normalised, star, views
from tillroll.warehouse.daily import DailySalesTable
from tillroll.warehouse.derived import DerivedTables
from tillroll.warehouse.members import Members
from tillroll.warehouse.numbering import number_sales


def nds_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the five normalised lookup tables, labelled by table name."""
    members = _read_members(spark, data_dir)
    tables = {
        spec.name: normalised.lookup(members, spec).toDF("lookup_id", "lookup_name")
        for spec in schema.LOOKUP_TABLES
    }
    return union_labelled(tables, "table_name")


def nds_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the normalised branch table."""
    return normalised.branches(_read_members(spark, data_dir))


def nds_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the normalised customer segment table."""
    return normalised.customers(_read_members(spark, data_dir))


def nds_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the normalised product table with mean prices."""
    return normalised.products(_read_members(spark, data_dir))


def nds_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the normalised invoice header table."""
    return normalised.build_invoices(read_raw_sales(spark, data_dir))


def nds_invoice_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the normalised invoice item table, with one item per raw row."""
    return normalised.build_invoice_items(
        _build_numbered_items(read_raw_sales(spark, data_dir))
    )


def normalised_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct sales lines by joining the ten normalised tables."""
    raw = read_raw_sales(spark, data_dir)
    members, numbered_items = run_concurrently(
        spark, [Members(raw).materialised, partial(_build_numbered_items, raw)]
    )
    return views.build_sales_lines(DerivedTables(raw, members, numbered_items))


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the basket size and value of each invoice."""
    raw = read_raw_sales(spark, data_dir)
    return views.aggregate_baskets(
        DerivedTables(raw, Members(raw), _with_placeholder_ids(raw))
    )


def dim_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the city dimension."""
    return star.dim_cities(_read_members(spark, data_dir))


def dim_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the branch dimension."""
    return star.dim_branches(_read_members(spark, data_dir))


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer segment dimension."""
    return star.dim_customers(_read_members(spark, data_dir))


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension with price segments."""
    return star.dim_products(_read_members(spark, data_dir))


def dim_payment_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the payment method dimension."""
    return star.dim_payment_methods(_read_members(spark, data_dir))


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension with holidays."""
    return star.dim_time(_read_members(spark, data_dir), read_holidays(spark, data_dir))


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact table, with one fact per raw row."""
    return star.build_facts(number_sales(read_raw_sales(spark, data_dir))).drop(
        "loaded_at"
    )


def star_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the stored facts to dimensions rebuilt from raw sales."""
    fact_tables = {"fact_sales": read_dataset(spark, data_dir, STORED_FACTS)}
    tables = _build_star_with_size_stats(
        read_raw_sales(spark, data_dir), read_holidays(spark, data_dir)
    )
    return views.denormalise_facts(ChainMap(fact_tables, tables)).select(
        *(
            "sale_id",
            "invoice_id",
            "date_id",
            "branch_name",
            "city_name",
            "customer_type",
            "gender",
            "product_line",
        ),
        *(
            "price_segment",
            "payment_type",
            "day_of_week",
            "is_holiday",
            "quantity",
            "total_amount",
        ),
    )


def star_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up stored facts by year at branch, city, region and chain level, using the latest branch versions."""
    facts = read_dataset(spark, data_dir, STORED_FACTS)
    return views.branch_rollup(
        {"fact_sales": facts, "dim_branches": latest_branch_versions(spark, data_dir)}
    )


def price_segment_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate star schema sales by price segment, payment method and weekend flag."""
    return views.sales_by_price_segment(
        _build_star_with_size_stats(read_raw_sales(spark, data_dir))
    )


def latest_branch_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row for each branch in the versioned dimension."""
    return latest_version_per_key(
        read_dataset(spark, data_dir, STORED_BRANCHES), ["branch_id"]
    )


def compact_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored invoices after compaction has removed superseded rows."""
    table = _create_working_copy(spark, data_dir, STORED_INVOICES)
    maintenance.compact(table, STORED_INVOICE_KEY, ["write_seq"])
    return table.read()


def upsert_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert headers from raw sales into the stored invoices and return each row with its merge outcome."""
    spec = STORED_INVOICES.without("write_seq").by_date("invoice_date", "invoice_id")
    table = DatePartitionedTable(spark, scratch_folder(spark, "invoices"), spec)
    table.replace(
        latest_per_key(
            read_dataset(spark, data_dir, STORED_INVOICES),
            STORED_INVOICE_KEY,
            ["write_seq"],
        )
    )
    batch = nds_invoices(spark, data_dir).withColumnsRenamed(
        {"date": "invoice_date", "time": "invoice_time"}
    )
    return maintenance.upsert_by_date(table, batch, STORED_INVOICE_KEY)


def merge_invoice_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build invoices from raw sales, then upsert the delivered files into the affected months."""
    table = DatePartitionedTable(
        spark, scratch_folder(spark, "invoices"), schema.INVOICES
    )
    steps = [
        partial(table.replace, nds_invoices(spark, data_dir)),
        partial(_read_valid_delivered_rows, spark, data_dir),
    ]
    _, incoming_sales = run_concurrently(spark, steps)
    batch = normalised.build_invoices(
        incoming_sales.withColumn("src_seq", struct("file_id", "line_no"))
    )
    merged = maintenance.upsert_by_date(table, batch, normalised.INVOICE_KEY)
    flagged = maintenance.flag_affected_months(merged, "date", "invoice_month")
    return flagged.select(
        *schema.INVOICES.columns, "invoice_month", "outcome", "month_touched"
    )


def refresh_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the stored branch dimension from raw sales and return the changes for each branch."""
    table = _create_working_copy(spark, data_dir, STORED_BRANCHES)
    return maintenance.refresh_branches(table, read_raw_sales(spark, data_dir))


def append_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append raw sales to the stored facts and return all rows, flagging the appended ones with ``is_new``."""
    table = _create_working_copy(spark, data_dir, STORED_FACTS)
    previous_max_id = maintenance.append_new_facts(
        table, read_raw_sales(spark, data_dir)
    )
    return (
        table.read()
        .drop("loaded_at")
        .withColumn("is_new", col("sale_id") > previous_max_id)
    )


def dedupe_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored facts after removing duplicates caused by reruns."""
    return maintenance.deduplicate_table(
        _create_working_copy(spark, data_dir, STORED_FACTS)
    )


def update_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily branch summary from raw sales, then merge the delivered files into it."""
    raw = read_raw_sales(spark, data_dir)
    summary = DailySalesTable(spark, scratch_folder(spark, "daily-sales"))
    steps = [
        partial(Table.working_copy, schema.RAW_SALES, raw),
        partial(_read_valid_delivered_rows, spark, data_dir),
    ]
    raw_table, incoming_sales, _ = run_concurrently(
        spark, [*steps, partial(summary.fill, raw)]
    )
    return summary.update(raw_table, incoming_sales)


def _read_valid_delivered_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return Delivery.from_lines(
        read_dataset(spark, data_dir, SALES_CSV_LINES)
    ).sound_rows()


def _read_members(spark: SparkSession, data_dir: str) -> Members:
    return Members(read_raw_sales(spark, data_dir))


def _create_working_copy(
    spark: SparkSession, data_dir: str, spec: schema.TableSpec
) -> Table:
    return Table.working_copy(spec, read_validated_dataset(spark, data_dir, spec))


def _build_numbered_items(raw: DataFrame) -> DataFrame:
    return number_sales(raw.drop(*normalised.HEADER_COLUMNS, "unit_price"))


def _with_placeholder_ids(raw: DataFrame) -> DataFrame:
    """Add a null ``sale_id`` for queries that never read it, avoiding the global sort needed to assign ids."""
    return raw.withColumn("sale_id", lit(None).cast("bigint"))


def _build_star_with_size_stats(
    raw: DataFrame, holidays: DataFrame | None = None
) -> views.Tables:
    """Build a star schema with null fact ids, materialising dimension data so Spark has sizes for join planning."""
    tables = DerivedTables(
        raw, Members(raw).materialised(), _with_placeholder_ids(raw), holidays
    )
    return ChainMap({"dim_time": materialise(tables["dim_time"], "dim-time")}, tables)
