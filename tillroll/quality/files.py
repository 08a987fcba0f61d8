"""Source file validation, with enough detail for the sender to fix errors. Each function takes numbered CSV lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, array_join, expr, inline_outer, size

from tillroll.operators.joins import left_join_lookup
from tillroll.operators.repeats import find_duplicate_batches
from tillroll.operators.reshape import drop_null_rows
from tillroll.schema import SALES_COLUMNS
from tillroll.session import repartition_small_scan
from tillroll.sources.csv_lines import file_headers
from tillroll.sources.sales_files import (
    Delivery,
    missing_headers,
    parse_sales,
    required_headers,
)
from tillroll.sources.scratch import materialise, write_and_read


def check_headers(lines_df: DataFrame) -> DataFrame:
    """Return each file's missing and extra columns, delimited by ``|``, and its data line count."""
    extra_columns = F.filter(
        "names", lambda name: ~array_contains(required_headers(), name)
    )
    headers_df = file_headers(lines_df).withColumn("missing", missing_headers())
    return headers_df.select(
        "file_id",
        expr("size(missing) = 0 AS header_ok"),
        array_join("missing", "|").alias("missing_columns"),
        array_join(extra_columns, "|").alias("extra_columns"),
        expr("filled_lines - int(header_text != '') AS data_lines"),
    )


def find_validation_errors(lines_df: DataFrame) -> DataFrame:
    """Return one row per malformed line or invalid field, with the line's text, for files with all required columns."""
    headers_df = materialise(file_headers(lines_df), "headers")
    parsed_df = parse_sales(
        repartition_small_scan(lines_df).filter("line_text != ''"),
        headers_df,
        "line_no",
    )
    # Filtering on the array itself would make Spark split each line again for every validated field.
    errors_df = drop_null_rows(
        parsed_df.select("file_id", "line_no", inline_outer("faults"), "line_text"),
        "reason",
    )
    valid_headers_df = headers_df.filter(size(missing_headers()) == 0).select(
        "file_id", "header_no"
    )
    return (
        left_join_lookup(errors_df, valid_headers_df, "file_id", "line_no")
        .filter("line_no != header_no")
        .drop("header_no")
    )


def quarantine(lines_df: DataFrame, folder: str) -> DataFrame:
    """Write the output of :func:`find_validation_errors`, with the original lines, to a new folder and read it back."""
    return write_and_read(find_validation_errors(lines_df), folder)


def find_duplicate_files(lines_df: DataFrame) -> DataFrame:
    """Find valid files whose rows all duplicate rows of earlier valid files, and would be double-counted if ingested.

    Typed rows are compared, so line order, column order, quoting and byte order marks don't matter, and a file may be
    a subset of another. ``first_file_id`` is the earliest of the ``n_earlier_files`` in which the rows first appeared.
    """
    duplicates_df = find_duplicate_batches(
        Delivery.from_lines(lines_df).sound_rows(), "file_id", SALES_COLUMNS
    )
    return duplicates_df.withColumnsRenamed(
        {"first_origin": "first_file_id", "n_origins": "n_earlier_files"}
    )
