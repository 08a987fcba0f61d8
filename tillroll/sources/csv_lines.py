"""Read CSV files as rows of ``file_id``, ``line_no`` and ``line_text``. A file's first line is its header.

Each line is joined to its file's column layout, so a large file can be processed by many tasks and the column order
can differ between files.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    is_valid_utf8,
    left,
    monotonically_increasing_id,
    octet_length,
    spark_partition_id,
    struct,
    substring_index,
    when,
)

from tillroll.functions.cells import header_names, split_csv_line
from tillroll.operators.joins import left_join_lookup
from tillroll.operators.keyed import smallest
from tillroll.session import configure_listing_parallelism
from tillroll.sources.folders import escape_glob, as_uri, qualify_path
from tillroll.sources.listing import PARTS_SUFFIX
from tillroll.sources.scratch import materialise

# Identifies an input split: a contiguous range of a file's lines that one task reads in order.
SPLIT_KEY = ["file_id", "part", "block"]


def scan_files(
    spark: SparkSession, folder: str, include_paths: Sequence[str] | None = None
) -> DataFrame:
    """Scan the files under a folder, returning each ``line_text`` with its source ``part`` and ``block``.

    ``file_id`` matches :func:`~tillroll.sources.listing.list_pieces`. Invalid UTF-8 lines keep their raw bytes.
    """
    configure_listing_parallelism(spark)
    paths = [
        escape_glob(path)
        for path in ([folder] if include_paths is None else include_paths)
    ]
    part_path = col("_metadata.file_path")
    # Use byte lengths: this runs for every line, and counting characters would scan the whole path several times.
    parent_byte_length = (
        octet_length(part_path) - octet_length(substring_index(part_path, "/", -1)) - 1
    )
    parent = left(part_path.cast("binary"), parent_byte_length).cast("string")
    is_part_file = parent.endswith(PARTS_SUFFIX) & parent.startswith(
        f"{as_uri(spark, qualify_path(spark, folder))}/"
    )
    # Trim by bytes: trimming by characters could drop an invalid UTF-8 sequence along with the carriage return.
    without_last_byte = "string(left(binary(value), octet_length(value) - 1))"
    return spark.read.text(paths, lineSep="\n", recursiveFileLookup=True).select(
        when(is_part_file, parent).otherwise(part_path).alias("file_id"),
        part_path.alias("part"),
        col("_metadata.file_block_start").alias("block"),
        expr(f"if(endswith(value, chr(13)), {without_last_byte}, value) AS line_text"),
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of all files under a folder, with 1-based line numbers per file."""
    lines = materialise(_with_row_id(scan_files(spark, folder)), "lines")
    with_offsets = left_join_lookup(
        lines, materialise(compute_split_offsets(lines), "splits"), SPLIT_KEY, "row"
    )
    return with_offsets.selectExpr(
        "file_id",
        "row + shift + 1 AS line_no",
        "make_valid_utf8(line_text) AS line_text",
    )


def extract_headers_and_lines(scan_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return a scan's file headers and its non-empty lines, with a ``row`` ID that is sequential per ``SPLIT_KEY``.

    Each header row includes ``bad_lines``, the file's count of invalid UTF-8 lines, and the 1-based ``first_bad_line``.
    ``text_hash`` is an order-independent checksum of all the file's lines.
    This is cheaper than :func:`read_lines` because the lines are not materialised. They are only rebalanced if the
    scan is skewed, for example by a large compressed file.
    """
    splits = materialise(_summarise_splits(scan_df), "first-lines")
    lines = _with_row_id(scan_df.filter("line_text != ''"))
    if _is_skewed(splits):
        lines = lines.hint("rebalance")
    first_bad_line = col("first_bad_row") + _split_offset("opening.row") + 1
    headers = (
        splits.withColumn("first_bad", first_bad_line)
        .groupBy("file_id")
        .agg(
            expr("min_by(opening.line_text, struct(part, block)) AS header_text"),
            F.sum("bad_lines").alias("bad_lines"),
            F.min("first_bad").alias("first_bad_line"),
            F.sum("text_hash").alias("text_hash"),
        )
    )
    return (
        materialise(
            headers.withColumn("names", header_names("header_text")), "headers"
        ),
        lines,
    )


def compute_split_offsets(lines: DataFrame) -> DataFrame:
    """Compute the offset (``shift``) per ``SPLIT_KEY`` that maps a ``row`` ID to its 0-based position in the file."""
    splits = lines.groupBy(*SPLIT_KEY).agg(
        F.min("row").alias("first_row"), count("*").alias("n_lines")
    )
    return splits.select(*SPLIT_KEY, _split_offset("first_row").alias("shift"))


def file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's ``header_no``, ``header_text``, column ``names``, ``filled_lines`` and encoding errors."""
    first_line = smallest(
        struct(col("line_no").alias("header_no"), col("line_text").alias("header_text"))
    )
    headers = lines.groupBy("file_id").agg(
        first_line.alias("header"),
        expr("count_if(line_text != '') AS filled_lines"),
        expr("count_if(NOT is_valid_utf8(line_text)) AS bad_lines"),
        expr(
            "min(line_no) FILTER (WHERE NOT is_valid_utf8(line_text)) AS first_bad_line"
        ),
    )
    return (
        headers.select("*", "header.*")
        .drop("header")
        .withColumn("names", header_names("header_text"))
    )


def with_cells(lines: DataFrame) -> DataFrame:
    """Parse each line into ``cells``, or null if it is malformed. Requires the header's column count in ``width``."""
    parsed_df = lines.withColumn("cells", split_csv_line(col("line_text")))
    return parsed_df.withColumn("cells", expr("if(size(cells) <= width, cells, NULL)"))


def _with_row_id(scan_df: DataFrame) -> DataFrame:
    return scan_df.withColumn("row", monotonically_increasing_id())


def _split_offset(first_row_col: str) -> Column:
    cumulative_lines = F.sum("n_lines").over(
        Window.partitionBy("file_id").orderBy("part", "block")
    )
    return cumulative_lines - col("n_lines") - col(first_row_col)


def _summarise_splits(scan_df: DataFrame) -> DataFrame:
    """Return each split's task, first line (``opening``) and counts. Text is only kept for header candidates."""
    first_line = smallest(
        expr("struct(row, if(block = 0, line_text, NULL) AS line_text)")
    )
    lines = _with_row_id(scan_df).withColumns(
        {"task": spark_partition_id(), "is_bad": ~is_valid_utf8("line_text")}
    )
    return lines.groupBy(*SPLIT_KEY, "task").agg(
        first_line.alias("opening"),
        count("*").alias("n_lines"),
        count_if("is_bad").alias("bad_lines"),
        expr("min(row) FILTER (WHERE is_bad) AS first_bad_row"),
        expr("sum(cast(xxhash64(line_text) AS decimal(19,0))) AS text_hash"),
    )


def _is_skewed(splits: DataFrame) -> bool:
    """Return whether any task reads more than twice the average number of lines per core."""
    task_counts = splits.groupBy("task").agg(F.sum("n_lines").alias("n_lines"))
    max_lines, total = task_counts.agg(F.max("n_lines"), F.sum("n_lines")).first()
    return (
        total is not None
        and max_lines > 2 * total / splits.sparkSession.sparkContext.defaultParallelism
    )
