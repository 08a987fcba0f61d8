"""Surrogate keys generated by hashing natural keys, so no dimension lookup is needed."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, conv, md5, substring

# Fifteen hex digits are 60 bits, which always fit a signed 64-bit integer.
_NUMERIC_KEY_DIGITS = 15


def star_key(name: Column | str) -> Column:
    """Return the star schema surrogate key: the lowercase hex MD5 of the name's UTF-8 bytes."""
    return md5(name)


def numeric_key(name: Column | str) -> Column:
    """Return the normalised layer's surrogate key: the leading 60 bits of the name's MD5, as a bigint."""
    return conv(substring(md5(name), 1, _NUMERIC_KEY_DIGITS), 16, 10).cast("bigint")


def customer_natural_key() -> Column:
    """Concatenate customer type and gender into a segment's natural key. Return null if either is null."""
    return concat("customer_type", "gender")
