"""Strict CSV field parsing and type conversion.

Spark's CSV reader silently repairs malformed quotes and trims numbers. Input files need strict validation, so lines
are read as text and parsed here: each line is one record, fields are never trimmed, and a field containing a comma
or a quote must be quoted, with embedded quotes escaped by doubling.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

# Strings that spreadsheets and DataFrame libraries write for missing values.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Quantifiers are possessive, so matching takes linear time and constant stack space on lines of any length.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_UNQUOTED_TEXT = r'[^",]*+'
_CSV_FIELD = rf'(?:"{_QUOTED_TEXT}"|{_UNQUOTED_TEXT})'
_CSV_LINE = rf"^{_CSV_FIELD}(?:,{_CSV_FIELD})*+\z"
_CSV_FIELD_AND_COMMA = rf'"?+((?<="){_QUOTED_TEXT}|{_UNQUOTED_TEXT})"?+,'
_INTEGER = r"^[+-]?[0-9]++\z"
_NUMBER = r"^[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_BYTE_ORDER_MARK = "^\N{BYTE ORDER MARK}"


def split_csv_line(line: Column) -> Column:
    """Split a line into fields, stripping outer quotes but leaving inner ones escaped. Null if quoting is malformed."""
    extracted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(_CSV_FIELD_AND_COMMA)
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_CSV_LINE), extracted_fields
    )


def header_names(line: Column | str) -> Column:
    """Parse the column names from a header line. Return an empty array if the header is empty or malformed."""
    text = regexp_replace(line, _BYTE_ORDER_MARK, "")
    return coalesce(
        when(text != "", transform(split_csv_line(text), _unescape)), array()
    )


def cell_text(cell: Column) -> Column:
    """Unescape a field from :func:`split_csv_line`, or return null if it is one of ``NULL_MARKERS``."""
    # Spark constant-folds this into an array. Passing each literal to the JVM separately would slow down planning.
    null_markers = split(lit(",".join(NULL_MARKERS)), ",")
    return when(~array_contains(null_markers, cell), _unescape(cell))


def integer(text: Column, sql_type: str = "int") -> Column:
    """Parse an optionally signed ASCII integer. Return null if it is invalid or overflows ``sql_type``."""
    return when(text.rlike(_INTEGER), text.try_cast(sql_type))


def number(text: Column) -> Column:
    """Parse a finite decimal number with an optional exponent as a double. Return null for any other input."""
    value = text.try_cast("double")
    return when(text.rlike(_NUMBER) & (F.abs(value) < float("inf")), value)


def _unescape(cell: Column) -> Column:
    return replace(cell, lit('""'), lit('"'))
