"""Tests for column functions against pure Python reference implementations."""

import hashlib
import itertools
import random
from datetime import date, datetime, timezone
from decimal import ROUND_DOWN, ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col, lit, transform

from tests.support import create_df
from tillroll.functions import amounts, cells, dates, keys


def apply_column_function(spark, function, values, sql_type="string"):
    df = create_df(spark, f"position int, x {sql_type}", enumerate(values))
    return [
        value
        for _, value in sorted(df.select("position", function(col("x"))).collect())
    ]


def assert_function_results(spark, function, cases, sql_type="string"):
    assert (
        dict(zip(cases, apply_column_function(spark, function, cases, sql_type)))
        == cases
    )


def test_iso_date_parsing_is_strict(spark):
    invalid_inputs = [
        "2023-02-29",
        "2024-1-03",
        "2024-01-03 ",
        "2024-01-03\n",
        "2024-01-03T01",
        "2024",
        "0000-01-01",
        None,
    ]
    assert_function_results(
        spark,
        dates.iso_date,
        {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid_inputs)},
    )


def test_us_date_accepts_optional_zero_padding(spark):
    invalid_inputs = [
        "2/30/2019",
        "13/1/2019",
        "1/5/19",
        "001/5/2019",
        "2019-01-05",
        " 1/5/2019",
    ]
    valid_cases = {
        "1/5/2019": date(2019, 1, 5),
        "01/05/2019": date(2019, 1, 5),
        "12/30/2011": date(2011, 12, 30),
    }
    assert_function_results(
        spark, dates.us_date, {**valid_cases, **dict.fromkeys(invalid_inputs)}
    )


def test_hour_of_day_parses_only_valid_times(spark):
    invalid_inputs = ["24:00", "9:60", "13:08:45", "1:05 PM", " 9:05", "9:", "009:05"]
    assert_function_results(
        spark,
        dates.hour_of_day,
        {"0:0": 0, "09:05": 9, "9:5": 9, "23:59": 23, **dict.fromkeys(invalid_inputs)},
    )


def test_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        datetime(year, 12, 31, hour, 59, tzinfo=timezone.utc)
        for year in (1969, 2023)
        for hour in (0, 23)
    ]
    assert_function_results(
        spark, dates.utc_date, {ts: ts.date() for ts in timestamps}, "timestamp"
    )


def test_surrogate_keys_hash_the_exact_name(spark):
    digests = {
        name: hashlib.md5(name.encode()).hexdigest()
        for name in ["", "a", "a ", "Caf\xe9", "\U0001f600"]
    }
    assert_function_results(spark, keys.star_key, {**digests, None: None})
    assert_function_results(
        spark,
        keys.numeric_key,
        {name: int(digest[:15], 16) for name, digest in digests.items()},
    )


@pytest.mark.parametrize(("precision", "scale"), [(10, 2), (5, 2), (3, 1)])
def test_truncate_to_decimal_matches_python_decimal(spark, precision, scale):
    rng = random.Random(precision)
    values = [
        26.145,
        -26.145,
        20.999999999999996,
        0.29,
        99999999.99,
        1e8,
        999.999999996,
        99.99,
        1e19,
        -0.001,
    ]
    for digits in range(1, 11):
        base_values = [
            rng.randrange(-(10**digits), 10**digits) / 100 for _ in range(300)
        ]
        values += [
            value + offset
            for value in base_values
            for offset in (0, 5e-9, -5e-9, -4.9e-9, -5.1e-9, rng.random())
        ]

    def to_expected_decimal(value: float) -> Decimal | None:
        rounded = Decimal(repr(value)).quantize(Decimal("1e-8"), ROUND_HALF_UP)
        truncated = rounded.quantize(Decimal(10) ** -scale, ROUND_DOWN)
        return truncated if abs(truncated) < 10 ** (precision - scale) else None

    actual = apply_column_function(
        spark,
        lambda _: amounts.truncate_to_decimal("x", precision, scale),
        [*values, 1e300, None],
        "double",
    )
    assert actual == [*map(to_expected_decimal, values), None, None]


def test_exact_sum_is_order_independent_and_handles_large_values(spark):
    df = create_df(
        spark,
        "k int, x double",
        [(1, 1e15), (1, 0.01), (1, -1e15), (2, 1e200), (2, 1.0), (3, None)],
    )
    assert dict(df.groupBy("k").agg(amounts.exact_sum("x")).collect()) == {
        1: 0.01,
        2: 1e200,
        3: 0.0,
    }


def test_to_two_places_rounds_half_even_in_floating_point(spark):
    assert_function_results(
        spark,
        amounts.to_two_places,
        {0.125: 0.12, 0.375: 0.38, 1.015: 1.01, -0.125: -0.12},
        "double",
    )


def test_boundary_price_falls_in_lower_band(spark):
    bands = {
        10.0: "low",
        40.0: "low",
        40.01: "medium",
        70.0: "medium",
        70.01: "high",
        100.0: "high",
        None: "medium",
    }
    assert_function_results(
        spark,
        lambda price: amounts.price_band(price, lit(10.0), lit(100.0)),
        bands,
        "double",
    )
    assert_function_results(
        spark,
        lambda price: amounts.price_band(price, lit(5.0), lit(5.0)),
        {5.0: "medium"},
        "double",
    )


def cut_by_hand(line: str) -> list[str] | None:
    """Split a CSV line into fields with a reference state machine. Return None if the line is malformed."""
    fields, state = [""], "start"
    for character in line:
        if state == "quoted" and character == '"':
            state = "closed"
        elif state != "quoted" and character == ",":
            fields, state = [*fields, ""], "start"
        elif state == "start" and character == '"':
            state = "quoted"
        elif (state, character == '"') in (("plain", True), ("closed", False)):
            return None
        else:
            fields[-1] += character
            state = "quoted" if state in ("quoted", "closed") else "plain"
    return None if state == "quoted" else fields


def test_split_csv_line_matches_reference_parser_on_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(9)
        for chars in itertools.product('a,"', repeat=length)
    ]
    expected = [
        fields and [field or None for field in fields]
        for fields in map(cut_by_hand, lines)
    ]
    assert (
        apply_column_function(
            spark,
            lambda line: transform(cells.split_csv_line(line), cells.cell_text),
            lines,
        )
        == expected
    )


def test_very_long_lines_are_parsed_without_truncation(spark):
    line = '"' + 'a"",' * 200_000 + '"' + ",b" * 200_000
    assert apply_column_function(spark, cells.header_names, [line, line + '"']) == [
        ['a",' * 200_000] + ["b"] * 200_000,
        [],
    ]


def test_numeric_parsing_accepts_only_decimal_literals(spark):
    invalid_inputs = [
        "inf",
        "NaN",
        "1e999",
        "0x1p3",
        "1d",
        " 1",
        "1 ",
        ".",
        "1e",
        "1,5",
    ]
    assert_function_results(
        spark,
        cells.number,
        {"5.": 5.0, "+.5": 0.5, "-1.5E-3": -0.0015, **dict.fromkeys(invalid_inputs)},
    )
    assert_function_results(
        spark,
        cells.integer,
        {
            "+007": 7,
            "-2147483648": -(2**31),
            **dict.fromkeys(["2147483648", "1.0", " 1"]),
        },
    )
