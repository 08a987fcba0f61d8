"""Date partitioning, so that jobs only read the files for the dates they need.

A *period* is a partition value: ``yyyymmdd`` for a day, ``yyyymm00`` for a month, or 0 for null or unparseable dates.
A month is split into daily partitions once it exceeds ``MAX_MONTH_ROWS`` rows. Processing a date therefore reads either
its own rows or at most that many, and small tables avoid the small files problem. The period is not in the table schema.
"""

from collections import Counter
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, lit, when, year

from tillroll.functions.dates import iso_date
from tillroll.schema import TEXT, TableSpec

PERIOD_COLUMN = "period"
MAX_MONTH_ROWS = 50_000
MAX_UNSPLIT_ROWS = 1_000_000


def partition_date(spec: TableSpec) -> Column:
    """Return the table's partition date, which is null where it cannot be parsed."""
    date_col = spec.stored_by[0]
    return iso_date(date_col) if spec.columns[date_col] == TEXT else col(date_col)


def month_of(period: int) -> int:
    return period - period % 100


def parse_period(folder_name: str) -> int | None:
    """Parse the period from a folder name, or return None if it is not a period partition."""
    key, _, value = folder_name.partition("=")
    return int(value) if key == PERIOD_COLUMN else None


def affected_periods(rows: DataFrame, spec: TableSpec) -> set[int]:
    """Collect the daily and monthly periods of ``rows``. The result size is bounded by the date range."""
    days = {
        day
        for (day,) in rows.select(spec.stored_by[0])
        .distinct()
        .select(_day_key(spec))
        .distinct()
        .collect()
    }
    return days | set(map(month_of, days))


def find_oversized_months(rows: DataFrame, spec: TableSpec) -> set[int]:
    """Return the months with more than ``MAX_MONTH_ROWS`` rows."""
    return _oversized_months(_count_rows_per_day(rows, spec))


def with_period(
    rows: DataFrame, spec: TableSpec, split_months: Collection[int]
) -> DataFrame:
    """Add ``PERIOD_COLUMN``, using daily periods within ``split_months`` and monthly periods otherwise."""
    daily_df = rows.withColumn(PERIOD_COLUMN, _day_key(spec))
    month = month_of(col(PERIOD_COLUMN))
    return daily_df.withColumn(
        PERIOD_COLUMN,
        when(month.isin(*split_months), col(PERIOD_COLUMN)).otherwise(month),
    )


def storage_order(spec: TableSpec) -> list[Column]:
    """Return the sort keys for rows with ``PERIOD_COLUMN``. Valid date strings sort correctly without reparsing."""
    date = when(col(PERIOD_COLUMN) != 0, col(spec.stored_by[0]))
    return [col(PERIOD_COLUMN), date, *map(asc_nulls_last, spec.stored_by[1:])]


def laid_out(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Repartition and sort rows for a write partitioned by ``PERIOD_COLUMN``.

    Small periods share a task, while large ones span several. That requires range partitioning, whose sampling pass
    recomputes the input, so it is only used when a period is large.
    """
    daily_counts = _count_rows_per_day(rows, spec)
    split_months = _oversized_months(daily_counts)
    period_df = with_period(rows, spec, split_months)
    sort_cols = storage_order(spec)
    rows_per_core = (
        sum(daily_counts.values()) / rows.sparkSession.sparkContext.defaultParallelism
    )
    if max(
        _count_rows_per_period(daily_counts, split_months).values(), default=0
    ) > min(rows_per_core, MAX_UNSPLIT_ROWS):
        return period_df.orderBy(*sort_cols)
    return period_df.repartition(PERIOD_COLUMN).sortWithinPartitions(*sort_cols)


def laid_out_in_place(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Prepare rows like :func:`laid_out` but without a shuffle, for input already partitioned by period on disk."""
    return with_period(
        rows, spec, find_oversized_months(rows, spec)
    ).sortWithinPartitions(*storage_order(spec))


def _count_rows_per_day(rows: DataFrame, spec: TableSpec) -> dict[int, int]:
    return dict(
        rows.groupBy(spec.stored_by[0])
        .count()
        .groupBy(_day_key(spec))
        .agg(F.sum("count"))
        .collect()
    )


def _count_rows_per_period(
    daily_counts: Mapping[int, int], split_months: Collection[int] = ()
) -> Counter:
    period_counts = Counter()
    for day, n_rows in daily_counts.items():
        period_counts[day if month_of(day) in split_months else month_of(day)] += n_rows
    return period_counts


def _oversized_months(daily_counts: Mapping[int, int]) -> set[int]:
    return {
        month
        for month, n_rows in _count_rows_per_period(daily_counts).items()
        if n_rows > MAX_MONTH_ROWS
    }


def _day_key(spec: TableSpec) -> Column:
    date = partition_date(spec)
    return coalesce(year(date) * 10_000 + F.month(date) * 100 + F.day(date), lit(0))
