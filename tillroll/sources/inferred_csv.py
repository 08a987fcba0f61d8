"""Read CSV files with schema inference. Dates and times remain strings, and malformed lines are skipped."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    expr,
    get,
    lit,
    posexplode,
    posexplode_outer,
    size,
    when,
)

from tillroll.functions.cells import cell_text, integer, number
from tillroll.operators.joins import left_join_lookup
from tillroll.session import repartition_small_scan
from tillroll.sources.csv_lines import file_headers, read_lines, with_cells
from tillroll.sources.scratch import materialise

# The parser for each column type, ordered from narrowest to widest.
CELL_TYPES = {
    "integer": lambda text: integer(text, "bigint"),
    "number": number,
    "text": lambda text: text,
}


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Return the narrowest type that fits all values, and the non-null count, for each column of each file."""
    return _infer_types(lines, materialise(file_headers(lines), "headers"))


def read_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read one CSV file, taking column names from its header and types from :func:`infer_column_types`."""
    lines = read_lines(spark, path)
    headers = materialise(file_headers(lines), "headers")
    if headers.count() != 1:
        raise ValueError(f"{path} is not exactly one file with a header")
    # Collects only one row per CSV column.
    columns = _infer_types(lines, headers).orderBy("column_no").collect()

    def parse_cell(position: int, inferred_type: str) -> Column:
        return CELL_TYPES[inferred_type](cell_text(get("cells", position)))

    records = _parse_records(lines, headers).filter("cells IS NOT NULL")
    return records.select(
        *(
            parse_cell(i, col.inferred_type).alias(col.column_name)
            for i, col in enumerate(columns)
        )
    )


def _parse_records(lines: DataFrame, headers: DataFrame) -> DataFrame:
    layouts = headers.select("file_id", "header_no", size("names").alias("width"))
    joined_df = left_join_lookup(
        repartition_small_scan(lines), layouts, "file_id", "line_no"
    )
    return with_cells(joined_df.filter("line_no != header_no AND line_text != ''"))


def _infer_types(lines: DataFrame, headers: DataFrame) -> DataFrame:
    cells = _parse_records(lines, headers).select(
        "file_id", posexplode_outer("cells").alias("position", "cell")
    )
    cell = F.col("cell")
    type_rank = coalesce(
        *(
            when(parse(cell).isNotNull(), rank)
            for rank, parse in enumerate(CELL_TYPES.values())
        )
    )
    non_null_by_column = cells.filter(cell_text(cell).isNotNull()).groupBy(
        "file_id", "position"
    )
    column_stats = non_null_by_column.agg(
        F.max(type_rank).alias("rank"), count("*").alias("non_null")
    )

    columns = headers.select(
        "file_id", posexplode("names").alias("position", "column_name")
    )
    return columns.join(column_stats, ["file_id", "position"], "left").select(
        "file_id",
        expr("position + 1 AS column_no"),
        "column_name",
        coalesce(get(lit(list(CELL_TYPES)), "rank"), lit("text")).alias(
            "inferred_type"
        ),
        expr("coalesce(non_null, 0) AS non_null"),
    )
