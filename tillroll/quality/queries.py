"""Predefined data quality queries over the datasets in a data directory."""

from collections import ChainMap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join

from tillroll.operators.constraints import (
    count_nulls,
    find_orphan_keys,
    find_orphan_rows,
    find_primary_key_violations,
)
from tillroll.operators.keyed import latest_per_key
from tillroll.operators.reshape import union_labelled
from tillroll.quality import files, layers, names, raw
from tillroll.schema import DIM_BRANCHES, FACT_SALES, INVOICES
from tillroll.session import run_concurrently
from tillroll.sources.datasets import (
    SALES_CSV_LINES,
    STORED_BRANCHES,
    STORED_FACTS,
    STORED_INVOICE_KEY,
    STORED_INVOICES,
    read_dataset,
    read_holidays,
    read_raw_sales,
)
from tillroll.sources.inferred_csv import infer_column_types
from tillroll.sources.sales_files import Delivery
from tillroll.sources.scratch import materialise, scratch_folder
from tillroll.warehouse import normalised
from tillroll.warehouse.derived import DerivedTables
from tillroll.warehouse.members import Members


def check_sales_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing required columns and the extra columns of each source file."""
    return files.check_headers(read_dataset(spark, data_dir, SALES_CSV_LINES))


def quarantine_sales_lines(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the validation errors that block a source file's ingestion, and write the invalid lines to ``folder``."""
    lines_df = read_dataset(spark, data_dir, SALES_CSV_LINES)
    return files.quarantine(
        lines_df, folder or scratch_folder(spark, "quarantine")
    ).drop("line_text")


def validate_sales_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run ingestion and return each source file's validity, rejection reasons and row count."""
    validation_df = Delivery.from_lines(
        read_dataset(spark, data_dir, SALES_CSV_LINES)
    ).verdicts()
    return validation_df.select(
        "file_id", "is_sound", array_join("reasons", "|").alias("reasons"), "n_rows"
    )


def duplicate_sales_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source files that only duplicate rows of earlier files, and would double-count those sales."""
    return files.find_duplicate_files(read_dataset(spark, data_dir, SALES_CSV_LINES))


def read_csv_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the data type of each column in each source file."""
    return infer_column_types(read_dataset(spark, data_dir, SALES_CSV_LINES))


def name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find branch, city and product line names that differ only in case, whitespace or Unicode form."""
    return names.find_spelling_variants(read_raw_sales(spark, data_dir))


def key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find branches, customers and invoices with conflicting attributes in the raw table."""
    return raw.find_conflicting_keys(read_raw_sales(spark, data_dir))


def amount_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw rows whose tax or total is inconsistent with their price and quantity."""
    return raw.find_amount_mismatches(read_raw_sales(spark, data_dir))


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each past load's row count, number of rows duplicated from earlier loads and ingestion delay."""
    return raw.summarise_loads(read_raw_sales(spark, data_dir))


def audit_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both layers and count each table's key and not-null constraint violations."""
    raw_df = read_raw_sales(spark, data_dir)
    # Five checks read the invoices, so materialise them once.
    tables, invoices_df = run_concurrently(
        spark,
        [
            lambda: DerivedTables.prepared(raw_df, read_holidays(spark, data_dir)),
            lambda: materialise(normalised.build_invoices(raw_df), "invoices"),
        ],
    )
    return layers.check_constraints(
        spark, ChainMap({INVOICES.name: invoices_df}, tables)
    )


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both layers and reconcile their row counts and sales per product line against the raw table."""
    raw_df = read_raw_sales(spark, data_dir)
    return layers.reconcile(raw_df, DerivedTables.prepared(raw_df))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate or null primary keys in the stored facts, invoices and branches."""
    primary_keys = (
        (STORED_FACTS, "sale_id"),
        (STORED_INVOICES, "invoice_id"),
        (STORED_BRANCHES, "branch_id"),
    )
    violations = {
        spec.name: find_primary_key_violations(read_dataset(spark, data_dir, spec), key)
        for spec, key in primary_keys
    }
    return union_labelled(violations, "table_name")


def null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each required column of the stored facts and branches."""
    specs = (STORED_FACTS, STORED_BRANCHES)
    null_counts = {
        spec.name: count_nulls(read_dataset(spark, data_dir, spec), spec.required)
        for spec in specs
    }
    return union_labelled(null_counts, "table_name")


def star_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in the stored facts and branches that would be orphaned if the dimensions were rebuilt."""
    raw_df = read_raw_sales(spark, data_dir)
    dimensions = DerivedTables(raw_df, Members(raw_df))
    orphans = {}
    for dataset_spec, table_spec in (
        (STORED_FACTS, FACT_SALES),
        (STORED_BRANCHES, DIM_BRANCHES),
    ):
        child_df = read_dataset(spark, data_dir, dataset_spec)
        orphans |= {
            parent.key: find_orphan_keys(child_df, dimensions[parent.name], parent.key)
            for parent in table_spec.parents
        }
    return union_labelled(orphans, "key_column")


def normalised_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current stored invoices whose branch, customer or payment method is missing from the normalised layer."""
    raw_df = read_raw_sales(spark, data_dir)
    tables = DerivedTables(raw_df, Members(raw_df).materialised())
    parents = {parent.key: tables[parent.name] for parent in INVOICES.parents}
    invoices_df = latest_per_key(
        read_dataset(spark, data_dir, STORED_INVOICES),
        STORED_INVOICE_KEY,
        ["write_seq"],
    )
    return find_orphan_rows(invoices_df, parents, STORED_INVOICE_KEY)
