"""Access all 17 tables derived from raw rows by name, without persisting them."""

from collections.abc import Callable, Iterator, Mapping
from functools import partial

from pyspark.sql import DataFrame

from tillroll.schema import LOOKUP_TABLES
from tillroll.session import run_concurrently
from tillroll.sources.datasets import HOLIDAY_CACHE
from tillroll.warehouse import normalised, star
from tillroll.warehouse.members import Members
from tillroll.warehouse.numbering import number_sales


class DerivedTables(Mapping[str, DataFrame]):
    """A mapping that builds tables on access. Views and audits accept it in place of a stored warehouse's tables.

    Items and facts are built from ``numbered``. If it is omitted, each assigns sale IDs to the raw rows separately.
    """

    def __init__(
        self,
        raw: DataFrame,
        members: Members,
        numbered: DataFrame | None = None,
        holidays: DataFrame | None = None,
    ):
        def get_numbered_sales() -> DataFrame:
            return number_sales(raw) if numbered is None else numbered

        def get_holidays() -> DataFrame:
            return (
                HOLIDAY_CACHE.empty(raw.sparkSession) if holidays is None else holidays
            )

        self._builders: dict[str, Callable[[], DataFrame]] = {
            **{
                spec.name: partial(normalised.lookup, members, spec)
                for spec in LOOKUP_TABLES
            },
            "customers": lambda: normalised.customers(members),
            "branches": lambda: normalised.branches(members),
            "products": lambda: normalised.products(members),
            "invoices": lambda: normalised.build_invoices(raw),
            "invoice_items": lambda: normalised.build_invoice_items(
                get_numbered_sales()
            ),
            "dim_cities": lambda: star.dim_cities(members),
            "dim_branches": lambda: star.dim_branches(members),
            "dim_customers": lambda: star.dim_customers(members),
            "dim_products": lambda: star.dim_products(members),
            "dim_payment_methods": lambda: star.dim_payment_methods(members),
            "dim_time": lambda: star.dim_time(members, get_holidays()),
            "fact_sales": lambda: star.build_facts(get_numbered_sales()),
        }

    @classmethod
    def prepared(
        cls, raw: DataFrame, holidays: DataFrame | None = None
    ) -> "DerivedTables":
        """Precompute the dimension members and sale IDs once, for jobs that use many of the tables."""
        members, numbered = run_concurrently(
            raw.sparkSession, [Members(raw).materialised, partial(number_sales, raw)]
        )
        return cls(raw, members, numbered, holidays)

    def __getitem__(self, name: str) -> DataFrame:
        return self._builders[name]()

    def __iter__(self) -> Iterator[str]:
        return iter(self._builders)

    def __len__(self) -> int:
        return len(self._builders)
