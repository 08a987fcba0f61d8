"""Rollback of duplicate warehouse loads, so that their sales are not double-counted."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, lit, struct

from tillroll import schema
from tillroll.functions.dates import iso_date
from tillroll.operators.joins import join_null_safe, left_join_lookup, with_join_hint
from tillroll.operators.keyed import exclude_ids
from tillroll.operators.ordering import with_sequence
from tillroll.operators.repeats import (
    find_candidate_duplicate_batches,
    find_duplicate_batches,
)
from tillroll.plans.loads import FINISHED, begin_or_resume
from tillroll.session import run_concurrently
from tillroll.sources.periods import laid_out_in_place
from tillroll.sources.scratch import materialise
from tillroll.warehouse import normalised
from tillroll.warehouse.derived import DerivedTables
from tillroll.warehouse.landing import RECEIPTS
from tillroll.warehouse.layers import MEMBERS, LayersOutOfStepError
from tillroll.warehouse.members import Members
from tillroll.warehouse.store import Warehouse

_UNDONE = "undone"
# Tables with one row per raw row, mapped to the SQL expression for a rolled-back row's primary key.
_KEYS_TO_REMOVE = {
    "fact_sales": "sale_id",
    "invoice_items": "sale_id - 1",
    "raw_sales": "src_seq",
}


def roll_back_duplicate_loads(
    warehouse: Warehouse, holidays_df: DataFrame | None
) -> DataFrame:
    """Delete loads that only duplicate rows of earlier loads, and return the deleted ``src_seq`` and ``sale_id`` values.

    A load is the set of raw rows that share a ``loaded_at``. Their invoice items and facts are deleted too, remaining
    rows keep their ids, and all other tables end up matching a full rebuild. The rows to delete are journalled before
    anything changes, so an interrupted run is safe to retry; new loads are rejected until the retry completes.
    """
    journal = begin_or_resume(warehouse, "undo repeated loads")
    if journal.path_of(RECEIPTS.name) is None:
        journal.record(_UNDONE, _find_duplicate_load_rows(warehouse))
        journal.record(RECEIPTS.name, RECEIPTS.empty(warehouse.spark))
    undone = journal.recall(_UNDONE)

    def delete_duplicate_rows(name: str) -> None:
        table = warehouse.tables[name]
        keys_df = undone.selectExpr(f"{_KEYS_TO_REMOVE[name]} AS {table.spec.key}")
        table.replace(
            exclude_ids(table.read(), keys_df, table.spec.key), laid_out_in_place
        )

    if not undone.isEmpty():
        run_concurrently(
            warehouse.spark,
            (partial(delete_duplicate_rows, name) for name in _KEYS_TO_REMOVE),
        )
        raw = warehouse.raw.read()
        derived_tables = DerivedTables(
            raw,
            Members(stored=journal.record(MEMBERS, Members(raw).summary())),
            None,
            holidays_df,
        )
        small_tables = [
            name
            for name in derived_tables
            if name not in (*_KEYS_TO_REMOVE, schema.INVOICES.name)
        ]
        overwrite_jobs = (
            partial(warehouse.tables[name].replace, derived_tables[name])
            for name in small_tables
        )
        run_concurrently(
            warehouse.spark,
            [
                partial(_rebuild_affected_invoices, warehouse, raw, undone),
                *overwrite_jobs,
            ],
        )
    journal.mark(FINISHED)
    return undone.select("src_seq", "sale_id")


def _rebuild_affected_invoices(
    warehouse: Warehouse, raw: DataFrame, undone: DataFrame
) -> None:
    """Rebuild and upsert the invoices for the dates of the rolled-back rows.

    The first occurrence of each such row remains, so no invoice is deleted and other dates are unaffected. Falls back
    to a full rebuild if the journal lacks the dates, or the raw table has rows not yet loaded into the derived layers.
    """
    invoices, facts = (
        warehouse.tables[spec.name] for spec in (schema.INVOICES, schema.FACT_SALES)
    )
    items = warehouse.tables[schema.INVOICE_ITEMS.name]
    if (
        "date_id" in undone.columns
        and raw.count() == facts.read().count() == items.read().count()
    ):
        invoices.merge(
            normalised.build_invoices(
                _filter_by_dates(_with_date_id(raw), _distinct_dates(undone))
            ),
            normalised.INVOICE_KEY,
        )
    else:
        invoices.replace(normalised.build_invoices(raw))


def _find_duplicate_loads(raw: DataFrame) -> DataFrame:
    """Find duplicate loads. Duplicate rows share a date, so the full comparison only covers the candidate loads' dates."""
    candidates_df = materialise(
        find_candidate_duplicate_batches(
            raw, "loaded_at", [*schema.SALES_COLUMNS], "src_seq"
        ),
        "possible-repeats",
    )
    comparison_df = _filter_by_dates(
        raw,
        _distinct_dates(_flag_duplicate_loads(raw, candidates_df).filter("repeated")),
    )
    duplicates_df = find_duplicate_batches(
        comparison_df, "loaded_at", schema.SALES_COLUMNS
    )
    return materialise(
        duplicates_df.join(candidates_df, "loaded_at", "left_semi"), "repeated-loads"
    )


def _find_duplicate_load_rows(warehouse: Warehouse) -> DataFrame:
    """Return the ``src_seq``, ``sale_id`` and ``date_id`` of every row in a duplicate load.

    Facts don't reference their raw row, but ids follow ingestion order within an invoice and date, so the two can be
    joined by position.
    """
    invoice_key = struct("invoice_id").alias("invoice")
    raw = _with_date_id(warehouse.raw.read())
    flagged_df = _flag_duplicate_loads(raw, _find_duplicate_loads(raw))
    dates_df = _distinct_dates(flagged_df.filter("repeated"))
    facts_df = _filter_by_dates(
        warehouse.tables[schema.FACT_SALES.name].read(), dates_df
    )
    projected_df = flagged_df.select(
        "invoice_id", "date_id", "sale_date", "quantity", "src_seq", "repeated"
    )
    flagged_df = materialise(_filter_by_dates(projected_df, dates_df), "rows-of-dates")
    affected_invoices_df = materialise(
        flagged_df.filter("repeated")
        .select(invoice_key, lit(True).alias("affected"))
        .distinct(),
        "invoices",
    )

    def number_affected_rows(df: DataFrame, *order_by: str) -> DataFrame:
        affected_df = left_join_lookup(
            df.select(invoice_key, "*"), affected_invoices_df, "invoice", order_by[-1]
        ).filter("affected")
        return with_sequence(
            affected_df,
            [*map(asc_nulls_last, ("invoice_id", "date_id", *order_by))],
            "place",
        )

    sale_struct = struct(
        "invoice_id", "date_id", col("quantity").cast("bigint").alias("quantity")
    )
    numbered_raw_df = number_affected_rows(flagged_df, "sale_date", "src_seq").select(
        "place", "src_seq", "repeated", sale_struct.alias("sold")
    )
    numbered_facts_df = number_affected_rows(
        facts_df.select("invoice_id", "date_id", "quantity", "sale_id"), "sale_id"
    )
    joined_df = numbered_raw_df.join(
        numbered_facts_df.select("place", "sale_id", sale_struct.alias("stored")),
        "place",
        "full",
    )
    if not joined_df.filter("sold IS DISTINCT FROM stored").isEmpty():
        raise LayersOutOfStepError(
            "the facts don't match the raw rows of the repeated loads; run a load first"
        )
    return joined_df.filter("repeated").select("src_seq", "sale_id", "sold.date_id")


def _flag_duplicate_loads(raw: DataFrame, loads_df: DataFrame) -> DataFrame:
    return left_join_lookup(
        raw,
        loads_df.selectExpr("loaded_at", "true AS repeated"),
        "loaded_at",
        "src_seq",
    )


def _with_date_id(raw: DataFrame) -> DataFrame:
    return raw.withColumn("date_id", iso_date("sale_date"))


def _distinct_dates(df: DataFrame) -> DataFrame:
    return with_join_hint(materialise(df.select("date_id").distinct(), "dates"))


def _filter_by_dates(df: DataFrame, dates_df: DataFrame) -> DataFrame:
    return join_null_safe(df, dates_df, ["date_id"], "left_semi")
