"""Schemas and readers for the built-in queries' input datasets, each stored at ``<data_dir>/<name>.parquet``."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tillroll.schema import (
    BIGINT,
    DATE,
    DIM_BRANCHES,
    FACT_SALES,
    INT,
    RATING,
    RAW_SALES,
    TEXT,
    TIMESTAMP,
    TableSpec,
)
from tillroll.sources.folders import exists

log = logging.getLogger(__name__)

SALES_CSV_LINES = TableSpec(
    "sales_csv_lines", dict(file_id=BIGINT, line_no=BIGINT, line_text=TEXT)
)
STORED_FACTS = TableSpec(
    "stored_facts", FACT_SALES.columns, required=FACT_SALES.required
)
STORED_INVOICES = TableSpec(
    "stored_invoices",
    dict(
        write_seq=BIGINT,
        invoice_id=TEXT,
        branch_id=TEXT,
        customer_id=BIGINT,
        invoice_date=DATE,
        invoice_time=TEXT,
        payment_method_id=TEXT,
        rating=RATING,
    ),
)
STORED_INVOICE_KEY = ["invoice_id", "invoice_date"]
STORED_BRANCHES = TableSpec(
    "stored_branches",
    dict(write_seq=BIGINT, **DIM_BRANCHES.columns),
    required=DIM_BRANCHES.required,
)
HOLIDAY_CACHE = TableSpec(
    "holiday_cache", dict(entry_id=BIGINT, holiday_name=TEXT, holiday_date=TEXT)
)
HOLIDAY_RESPONSES = TableSpec(
    "holiday_responses",
    dict(
        response_id=BIGINT,
        country=TEXT,
        holiday_year=INT,
        fetched_at=TIMESTAMP,
        http_status=INT,
        body=TEXT,
    ),
)


def read_dataset(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read a dataset with its declared schema. This skips schema inference, but missing columns read as null."""
    return spark.read.schema(spec.schema).parquet(_dataset_path(data_dir, spec))


def read_validated_dataset(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> DataFrame:
    """Read a dataset that will be written to storage, failing if a column is missing."""
    return spec.conform(spark.read.parquet(_dataset_path(data_dir, spec)))


def read_raw_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw sales line items ingested so far."""
    return read_dataset(spark, data_dir, RAW_SALES)


def read_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the holiday calendar, or return an empty DataFrame if the data directory has none."""
    if exists(spark, _dataset_path(data_dir, HOLIDAY_CACHE)):
        return read_dataset(spark, data_dir, HOLIDAY_CACHE)
    log.warning("%s has no holiday calendar, so no day counts as a holiday", data_dir)
    return HOLIDAY_CACHE.empty(spark)


def _dataset_path(data_dir: str, spec: TableSpec) -> str:
    return f"{data_dir}/{spec.name}.parquet"
