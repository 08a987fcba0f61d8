"""Strict date and time parsing, independent of the session time zone. Invalid input becomes null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    dayofmonth,
    floor,
    lit,
    month,
    regexp_like,
    regexp_replace,
    substring_index,
    try_to_date,
    unix_seconds,
    weekday,
    when,
)

_ISO_DATE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_US_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})\z"
_HOUR_AND_MINUTE = r"^([01]?[0-9]|2[0-3]):[0-5]?[0-9]\z"
_SATURDAY = 5
_SECONDS_PER_DAY = 86_400


def iso_date(text: Column | str) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format."""
    return when(regexp_like(text, lit(_ISO_DATE)), try_to_date(text))


def us_date(text: Column | str) -> Column:
    """Parse a ``month/day/year`` date. Zero-padding of the month and day is optional."""
    return when(
        regexp_like(text, lit(_US_DATE)),
        try_to_date(regexp_replace(text, _US_DATE, "$3-$1-$2")),
    )


def hour_of_day(text: Column | str) -> Column:
    """Extract the hour from a string in strict 24-hour ``hour:minute`` format."""
    return when(
        regexp_like(text, lit(_HOUR_AND_MINUTE)),
        substring_index(text, ":", 1).try_cast("int"),
    )


def is_weekend(date: Column | str) -> Column:
    """Return whether a date is a Saturday or a Sunday."""
    return weekday(date) >= _SATURDAY


def month_day_key(date: Column | str) -> Column:
    """Return a year-independent integer key for a date, e.g. 406 for 6 April."""
    return month(date) * 100 + dayofmonth(date)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
