"""Tests that physical query plans scale to large tables."""

import re

import pytest

from tests.support import assert_matches_sql, get_query_plan
from tillroll.analysis import queries as analysis
from tillroll.operators import joins
from tillroll.operators.constraints import find_orphan_keys
from tillroll.sources.datasets import (
    SALES_CSV_LINES,
    STORED_BRANCHES,
    STORED_FACTS,
    read_dataset,
    read_raw_sales,
)
from tillroll.sources.sales_files import Delivery
from tillroll.sql import sql_for
from tillroll.warehouse import queries as warehouse


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (
            analysis.branch_performance,
            {"branch", "city", "invoice_id", "total", "rating"},
        ),
        (analysis.top_product_share, {"product_line", "total"}),
        (warehouse.dim_payment_methods, {"payment"}),
        (warehouse.dim_branches, {"branch", "city", "src_seq"}),
        (warehouse.nds_products, {"product_line", "unit_price"}),
    ],
)
def test_single_scan_with_column_pruning_and_predicate_pushdown(
    spark, sample_dir, query, columns
):
    plan = get_query_plan(query(spark, sample_dir))
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert set(re.findall(r"(\w+):", read_schema)) == columns
    assert "PushedFilters: [IsNotNull" in plan


@pytest.mark.parametrize(
    "query", [warehouse.fact_sales, warehouse.nds_invoices, analysis.margin_ranking]
)
def test_id_assignment_and_deduplication_avoid_window_functions(
    spark, sample_dir, query
):
    plan = get_query_plan(query(spark, sample_dir))
    assert "Window" not in plan and "SinglePartition" not in plan


def test_foreign_keys_are_aggregated_before_join(spark, sample_dir):
    facts_df, branches_df = (
        read_dataset(spark, sample_dir, spec)
        for spec in (STORED_FACTS, STORED_BRANCHES)
    )
    plan = get_query_plan(find_orphan_keys(facts_df, branches_df, "branch_id"))
    assert plan.index("Join") < plan.index("HashAggregate")


def test_top_n_applies_limit_before_shuffle(spark, sample_dir):
    assert "TakeOrderedAndProject" in get_query_plan(
        analysis.top_product_share(spark, sample_dir)
    )
    assert re.search(
        r"row_number\(\), 5, Partial",
        get_query_plan(analysis.holiday_top_product_lines(spark, sample_dir)),
    )


def test_small_dimension_joins_do_not_shuffle_facts(spark, sample_dir):
    assert "SortMergeJoin" not in get_query_plan(warehouse.star_view(spark, sample_dir))


def test_invoice_totals_partition_count_scales_with_row_count(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(
        joins, "GROUPS_PER_TASK", read_raw_sales(spark, awkward_dir).count() / 16
    )
    totals_df = warehouse.invoice_totals(spark, awkward_dir)
    assert totals_df.rdd.getNumPartitions() == 16
    assert_matches_sql(totals_df, sql_for(warehouse.invoice_totals), awkward_dir)


def test_lines_are_counted_before_collecting_rejection_reasons(spark, awkward_dir):
    plan = get_query_plan(
        Delivery.from_lines(
            read_dataset(spark, awkward_dir, SALES_CSV_LINES)
        ).verdicts()
    )
    collect_set_lines = [
        line for line in plan.splitlines() if "partial_collect_set" in line
    ]
    assert collect_set_lines and not any(
        "xxhash64" in line for line in collect_set_lines
    )
