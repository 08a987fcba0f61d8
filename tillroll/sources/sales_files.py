"""Parse incoming sales CSV files by header name and validate each file."""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_position,
    col,
    concat,
    count,
    expr,
    flatten,
    isnotnull,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import DecimalType

from tillroll.functions.cells import cell_text, integer, number
from tillroll.functions.dates import us_date
from tillroll.operators.joins import left_join_lookup
from tillroll.schema import (
    BIGINT,
    DOUBLE,
    SALES_COLUMNS,
    SALES_HEADERS,
    TEXT,
    TableSpec,
)
from tillroll.session import repartition_small_scan
from tillroll.sources.csv_lines import (
    file_headers,
    extract_headers_and_lines,
    scan_files,
    with_cells,
)
from tillroll.sources.listing import Piece, list_pieces, unreadable_files
from tillroll.sources.scratch import materialise

CONTENT_HASH_TYPE = DecimalType(38, 0)
_SCAN_SPEC = TableSpec(
    "scan", dict(file_id=TEXT, part=TEXT, block=BIGINT, line_text=TEXT)
)
_VALIDATION_ERROR_TYPE = "struct<column_name: string, reason: string, cell: string>"

# Maps each validated column to its parser and the error reason reported when parsing fails.
_COLUMN_CHECKS = {
    **{
        name: (number, "not_number")
        for name, data_type in SALES_COLUMNS.items()
        if data_type == DOUBLE
    },
    "quantity": (integer, "not_integer"),
    "sale_date": (lambda text: us_date(text).cast("string"), "not_date"),
}


def required_headers() -> Column:
    return lit(list(SALES_HEADERS.values()))


def missing_headers() -> Column:
    """Return the required headers missing from a file's ``names``, in schema order."""
    return array_except(required_headers(), "names")


def content_hash() -> Column:
    """Aggregate the 17 sales columns into a checksum that is independent of row order."""
    return F.sum(xxhash64(*SALES_COLUMNS).cast(CONTENT_HASH_TYPE))


def parse_sales(lines: DataFrame, headers: DataFrame, line_id_col: str) -> DataFrame:
    """Add the 17 typed sales columns, validation errors (``faults``) and ``is_header``, which also flags repeats.

    Each error has a ``column_name``, a ``reason`` and the invalid ``cell``. ``faults`` has one entry for a malformed
    line and is null for a valid one. A column missing from the file is null and is not a line-level error.
    Lines are joined to only a few numbers per file from the materialised ``headers``. The join is broadcast if there
    are few files, and otherwise salted by ``line_id_col``.
    """
    positions = transform(
        required_headers(),
        lambda header: (array_position("names", header) - 1).cast("int"),
    )
    layouts = headers.select(
        "file_id",
        xxhash64("header_text").alias("header_hash"),
        size("names").alias("width"),
        positions.alias("positions"),
    )
    cells = {
        name: expr(f"get(cells, positions[{position}])")
        for position, name in enumerate(SALES_COLUMNS)
    }
    parsed_cols = {
        name: parse(cells[name]) for name, (parse, _) in _COLUMN_CHECKS.items()
    }
    text_cols = {
        name: cell_text(cell)
        for name, cell in cells.items()
        if name not in _COLUMN_CHECKS
    }
    validation_cols = {
        "faults": _validation_errors(cells),
        "is_header": expr("xxhash64(line_text) = header_hash"),
    }
    # Use two projections: with one, the generated code exceeds the JVM's JIT size limit and runs at half the speed.
    parsed_df = with_cells(
        left_join_lookup(lines, layouts, "file_id", line_id_col)
    ).withColumns(parsed_cols)
    return parsed_df.withColumns(text_cols | validation_cols).drop(
        "header_hash", "width", "positions", "cells"
    )


@dataclass(frozen=True)
class Delivery:
    """A batch of sales files, parsed once and materialised for validation and downstream use."""

    headers: DataFrame
    lines: DataFrame
    unreadable: DataFrame | None = None

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Delivery":
        """Load all files under a folder, preserving line positions for ingestion."""
        return cls._from_scan(scan_files(spark, folder), list_pieces(spark, folder))

    @classmethod
    def from_pieces(
        cls, spark: SparkSession, folder: str, parts: Sequence[Piece]
    ) -> "Delivery":
        """Load a subset of the files under a folder. ``parts`` must include every part of each file."""
        paths = [part.path for part in parts if not part.fault]
        return cls._from_scan(
            scan_files(spark, folder, paths) if paths else _SCAN_SPEC.empty(spark),
            parts,
        )

    @classmethod
    def from_lines(cls, lines: DataFrame) -> "Delivery":
        """Load a DataFrame of numbered lines for validation and reading."""
        headers = materialise(file_headers(lines), "headers")
        return cls(
            headers,
            _parse_and_materialise(
                repartition_small_scan(lines).filter("line_text != ''"),
                headers,
                "line_no",
            ),
        )

    @classmethod
    def _from_scan(cls, scan_df: DataFrame, parts: Sequence[Piece]) -> "Delivery":
        headers, non_empty_lines = extract_headers_and_lines(scan_df)
        return cls(
            headers,
            _parse_and_materialise(non_empty_lines, headers, "row"),
            unreadable_files(scan_df.sparkSession, parts),
        )

    def verdicts(self) -> DataFrame:
        """Return each file's validation result: ``is_sound``, any failure ``reasons`` and the ``n_rows`` accepted.

        Also includes the ``content_hash`` of its data lines, its count of invalid UTF-8 lines (``bad_lines``) and the
        ``first_bad_line``.
        """
        # Pre-aggregate by reasons, which have low cardinality as they come from a dozen fixed strings. Otherwise
        # collect_set falls back to sorting all of a task's rows once the task has seen more than 128 files.
        by_reasons = self.lines.groupBy("file_id", "is_header", "reasons")
        file_stats = (
            by_reasons.agg(count("*").alias("n"), content_hash().alias("content_hash"))
            .groupBy("file_id")
            .agg(
                expr("sum(if(NOT is_header, n, 0)) AS n_lines"),
                expr("sum(if(is_header, n, 0)) AS n_headers"),
                expr(
                    "flatten(collect_set(reasons) FILTER (WHERE NOT is_header)) AS line_reasons"
                ),
                expr("sum(content_hash) FILTER (WHERE NOT is_header) AS content_hash"),
            )
        )
        files = self.headers.join(file_stats.hint("merge"), "file_id", "left")
        if self.unreadable is None:
            files = files.withColumn("fault", lit(None).cast("string"))
        else:
            files = files.join(self.unreadable, "file_id", "full")
        reason_arrays = array(
            transform(
                missing_headers(),
                lambda header: concat(lit("missing_column: "), header),
            ),
            array("fault", when(col("bad_lines") > 0, "not_utf8: *")),
            array(when(col("n_headers") > 1, "repeated_header: *")),
            "line_reasons",
        )
        reasons = sort_array(
            array_distinct(array_compact(flatten(array_compact(reason_arrays))))
        )
        return files.withColumn("reasons", reasons).selectExpr(
            "file_id",
            "size(reasons) = 0 AS is_sound",
            "reasons",
            "if(size(reasons) = 0, n_lines, 0) AS n_rows",
            "coalesce(content_hash, 0) AS content_hash",
            "coalesce(bad_lines, 0) AS bad_lines",
            "first_bad_line",
        )

    def fingerprint(self) -> DataFrame:
        """Return the :func:`folder_fingerprint` as of load time. Only applies to files read from a folder."""
        return _compute_fingerprint(self.headers, self.unreadable)

    def data_lines(self) -> DataFrame:
        """Return the typed data rows from all files, including invalid ones."""
        return self.lines.filter("NOT is_header").drop("is_header", "reasons")

    def sound_rows(self, validation_results: DataFrame | None = None) -> DataFrame:
        """Return the typed data rows from valid files. Pass ``validation_results`` if already materialised."""
        if validation_results is None:
            validation_results = materialise(
                self.verdicts().select("file_id", "is_sound"), "verdicts"
            )
        invalid_files = validation_results.filter("NOT is_sound").select(
            "file_id", "is_sound"
        )
        line_id_col = "row" if "row" in self.lines.columns else "line_no"
        flagged_df = left_join_lookup(
            self.data_lines(), invalid_files, "file_id", line_id_col
        )
        return flagged_df.filter("isnull(is_sound)").drop("is_sound")


def folder_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """Return a single-row checksum of all validation inputs for a folder. Lines are read but not parsed."""
    headers, _ = extract_headers_and_lines(scan_files(spark, folder))
    return _compute_fingerprint(
        headers, unreadable_files(spark, list_pieces(spark, folder))
    )


def _compute_fingerprint(
    headers: DataFrame, unreadable_df: DataFrame | None
) -> DataFrame:
    hashes = headers.select(
        xxhash64("file_id", "header_text", "text_hash").alias("hash")
    )
    if unreadable_df is not None:
        hashes = hashes.union(unreadable_df.select(xxhash64("file_id", "fault")))
    return hashes.agg(F.sum(col("hash").cast(CONTENT_HASH_TYPE)).alias("fingerprint"))


def _parse_and_materialise(
    non_empty_lines: DataFrame, headers: DataFrame, line_id_col: str
) -> DataFrame:
    parsed_df = parse_sales(non_empty_lines, headers, line_id_col).select(
        *(name for name in non_empty_lines.columns if name != "line_text"),
        *SALES_COLUMNS,
        "is_header",
        expr(
            "transform(faults, fault -> concat(fault.reason, ': ', fault.column_name)) AS reasons"
        ),
    )
    return materialise(parsed_df, "delivery")


def _validation_errors(cells: Mapping[str, Column]) -> Column:
    """Build a line's error array from its raw cells and typed columns. This is slow, so valid lines skip it."""
    has_quantity = col("positions")[[*SALES_COLUMNS].index("quantity")] >= 0
    checks = [
        (
            has_quantity & isnull(cell_text(cells["quantity"])),
            _error_struct(SALES_HEADERS["quantity"], "missing"),
        )
    ]
    for name, (_, reason) in _COLUMN_CHECKS.items():
        text = cell_text(cells[name])
        checks.append(
            (
                isnull(name) & isnotnull(text),
                _error_struct(SALES_HEADERS[name], reason, text),
            )
        )
    has_errors = reduce(operator.or_, (failed for failed, _ in checks))
    errors = array_compact(array(*(when(failed, error) for failed, error in checks)))
    return when(isnull("cells"), array(_error_struct("*", "malformed"))).when(
        has_errors, errors
    )


def _error_struct(header: str, reason: str, cell: Column | None = None) -> Column:
    return struct(lit(header), lit(reason), lit(cell)).cast(_VALIDATION_ERROR_TYPE)
