"""Fixed-point amounts, sums, ratios and price bands."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, rint, try_divide, when

EXACT_DECIMAL_TYPE = "decimal(28,8)"
_EXACT_DECIMAL_LIMIT = 1e20


def to_exact_decimal(column: str) -> Column:
    """Cast a double to 8 decimal places to remove floating-point noise in source data. Null if abs(value) >= 1e20."""
    return col(column).try_cast(EXACT_DECIMAL_TYPE)


def decimal_overflow_values(column: str) -> Column:
    """Return the value if it overflows :func:`to_exact_decimal`, otherwise null."""
    return when(F.abs(column) >= _EXACT_DECIMAL_LIMIT, col(column))


def truncate_to_decimal(column: str, precision: int, scale: int) -> Column:
    """Round a double to 8 decimal places, then truncate it toward zero for storage. Return null on overflow.

    For example, 26.145 is stored as 26.14, but 20.999999999999996 as 21.00. Casting a double to a decimal needs a
    slow string conversion, so it is only used for values too large or too close to a rounding tie for plain arithmetic.
    """
    if scale > 8 or precision - scale > 10:
        raise ValueError(
            f"decimal({precision},{scale}) has more than 10 whole digits or 8 places"
        )
    value, divisor = f"`{column}`", 10 ** (8 - scale)
    unscaled_sql = f"""
        CASE WHEN abs({value}) < 1e6 AND abs({value} * 1e8 - rint({value} * 1e8)) < 0.4
             THEN floor({value} * 1e8 + 0.5)
             ELSE bigint(try_cast({value} AS decimal(18,8)) * 100000000) END"""
    return expr(
        f"try_cast(cast({unscaled_sql} div {divisor} AS decimal(18,0)) * 1e-{scale}BD"
        f" AS decimal({precision},{scale}))"
    )


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def money_sum(value: Column | str) -> Column:
    """Sum stored amounts as ``decimal(20,2)``, returning 0 if there are none."""
    return sum_or_zero(value).cast("decimal(20,2)")


def exact_sum(column: str) -> Column:
    """Sum doubles as decimals for an order-independent result. Values that overflow are summed as doubles."""
    return sum_or_zero(to_exact_decimal(column)).cast("double") + sum_or_zero(
        decimal_overflow_values(column)
    )


def to_two_places(value: Column) -> Column:
    """Round half to even at two decimal places, in binary floating point: 0.125 gives 0.12 and 1.015 gives 1.01."""
    return rint(value * 100) / 100


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is 0."""
    return try_divide(numerator, denominator) * 100


def null_if_zero(column: str, scale: int) -> Column:
    """Replace values that round to 0 at ``scale`` decimals with null, to avoid dividing by amounts that cancel out."""
    return when(F.round(column, scale) != 0, col(column))


def price_band(price: Column, min_price: Column, max_price: Column) -> Column:
    """Bucket prices into three equal-width bands with inclusive upper bounds, defaulting to medium if undefined."""
    band_width = (max_price - min_price) / 3
    return (
        when(price.isNull() | (min_price == max_price), "medium")
        .when(price <= min_price + band_width, "low")
        .when(price <= min_price + band_width * 2, "medium")
        .otherwise("high")
    )
