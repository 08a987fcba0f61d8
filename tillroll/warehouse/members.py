"""Dimension members: the distinct locations, segments, payment methods, products and dates in the raw rows.

Fourteen warehouse tables depend only on this small summary, which scans each raw column about once. New rows can be
merged into an existing summary, so an incremental load matches a full rebuild without rereading old rows.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillroll.functions.amounts import EXACT_DECIMAL_TYPE
from tillroll.functions.dates import iso_date
from tillroll.functions.keys import customer_natural_key
from tillroll.operators.keyed import latest_per_key, smallest
from tillroll.operators.reshape import union_labelled, drop_null_rows
from tillroll.sources.scratch import materialise


class _Measure(NamedTuple):
    """A per-member measure: a SQL expression evaluated on each raw row, and the aggregate that merges the values."""

    name: str
    of_row: str
    merge: Callable[[Column], Column]


_ROW_COUNT = _Measure("n_rows", "1L", F.sum)
_LAST_SEQ = _Measure("last_seq", "src_seq", F.max)
# The struct holds the sales sort key, with nulls last, followed by the price.
_FIRST_SALE = _Measure(
    "first_sale",
    "struct(isnull(invoice_id) AS no_id, invoice_id, isnull(sale_date) AS no_date, sale_date, src_seq, unit_price)",
    smallest,
)
_PRICE_MEASURES = (
    _Measure("price_sum", f"try_cast(unit_price AS {EXACT_DECIMAL_TYPE})", F.sum),
    _Measure("n_prices", "bigint(isnotnull(unit_price))", F.sum),
    _Measure("lowest_price", "unit_price", F.min),
    _Measure("highest_price", "unit_price", F.max),
)

# The grouping keys and measures for each subject.
_MEMBER_AGGREGATIONS = {
    "places": (["branch", "city"], [_ROW_COUNT, _LAST_SEQ]),
    "segments": (["customer_type", "gender"], [_ROW_COUNT, _LAST_SEQ]),
    "payments": (["payment"], [_ROW_COUNT]),
    "products": (["product_line"], [_ROW_COUNT, _FIRST_SALE, *_PRICE_MEASURES]),
    "dates": (["date"], [_ROW_COUNT]),
}


class Members:
    """Dimension members derived from ``raw`` rows, a ``stored`` summary, or both."""

    def __init__(self, raw: DataFrame | None = None, stored: DataFrame | None = None):
        if raw is None and stored is None:
            raise ValueError("members need raw rows or a stored summary")
        self._raw = (
            None if raw is None else raw.withColumn("date", iso_date("sale_date"))
        )
        self._stored = stored

    def summary(self) -> DataFrame:
        """Union all subjects into one DataFrame, which can be persisted and passed back as ``stored``."""
        subject_dfs = {
            subject: self._subject(subject) for subject in _MEMBER_AGGREGATIONS
        }
        return union_labelled(subject_dfs, "subject").hint("rebalance")

    def materialised(self) -> "Members":
        """Return the same members backed by a materialised summary, for reuse across tables."""
        return Members(stored=materialise(self.summary(), "members"))

    def values(self, column: str) -> DataFrame:
        """Return the distinct non-null values of a categorical column or of the parsed sale ``date``."""
        subject = next(
            subject
            for subject, (keys, _) in _MEMBER_AGGREGATIONS.items()
            if column in keys
        )
        return drop_null_rows(self._subject(subject).select(column), column).distinct()

    def branches(self) -> DataFrame:
        """Return each ``branch`` with the ``city`` from its most recently written row."""
        return latest_per_key(
            drop_null_rows(self._subject("places"), "branch"), ["branch"], ["last_seq"]
        )

    def customers(self) -> DataFrame:
        """Return each ``customer`` key with its ``customer_type`` and ``gender``, keeping the latest on a collision."""
        segments_df = self._subject("segments").withColumn(
            "customer", customer_natural_key()
        )
        return latest_per_key(
            drop_null_rows(segments_df, "customer"), ["customer"], ["last_seq"]
        )

    def products(self) -> DataFrame:
        """Return each ``product_line`` with the ``first_price`` it sold at and its ``mean_price`` across rows."""
        no_overflow = f"isnotnull(try_cast(greatest(highest_price, -lowest_price) AS {EXACT_DECIMAL_TYPE}))"
        return drop_null_rows(self._subject("products"), "product_line").selectExpr(
            "product_line",
            "first_sale.unit_price AS first_price",
            f"if({no_overflow}, double(price_sum) / n_prices, NULL) AS mean_price",
        )

    def price_range(self) -> DataFrame:
        """Return a single row with the ``lowest`` and ``highest`` price across all rows."""
        return self._subject("products").selectExpr(
            "min(lowest_price) AS lowest", "max(highest_price) AS highest"
        )

    def extent(self) -> tuple[int, int | None]:
        """Return the number of raw rows summarised and their maximum ``src_seq``."""
        return tuple(
            self._subject("places")
            .selectExpr("coalesce(sum(n_rows), 0)", "max(last_seq)")
            .first()
        )

    def _subject(self, subject: str) -> DataFrame:
        keys, measures = _MEMBER_AGGREGATIONS[subject]
        stored_df = None
        if self._stored is not None:
            stored_df = self._stored.filter(f"subject = '{subject}'").select(
                *keys, *(measure.name for measure in measures)
            )
        if self._raw is None:
            return stored_df
        df = self._raw.selectExpr(
            *keys, *(f"{measure.of_row} AS {measure.name}" for measure in measures)
        )
        if stored_df is not None:
            df = df.unionByName(stored_df)
        return df.groupBy(*keys).agg(
            *(
                measure.merge(col(measure.name)).alias(measure.name)
                for measure in measures
            )
        )
