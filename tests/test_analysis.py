"""End-to-end tests of the sales analysis on the example dataset."""

import re
from unittest.mock import patch

import pytest

from tests import example
from tests.support import assert_same_rows, get_query_plan, to_sorted_tuples
from tillroll.analysis import holidays, sales
from tillroll.analysis import summaries as summing
from tillroll.analysis.features import prepare_sales
from tillroll.analysis.summaries import SalesAggregates
from tillroll.operators import joins
from tillroll.plans.analysis import (
    GROUPINGS,
    PROFILES,
    REPORTS,
    SUMMARY_REPORTS,
    analyse_sales,
)
from tillroll.sources.datasets import read_holidays, read_raw_sales
from tillroll.sources.sales_files import Delivery


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("analysis")
    holidays_path = example.write_lines(base_dir / "holidays.csv", example.HOLIDAYS)
    analyse_sales(
        spark,
        example.write_sales_csv(base_dir / "sales", example.LINES),
        holidays_path,
        str(base_dir / "reports"),
    )
    return base_dir


@pytest.fixture
def report(spark, folder):
    return lambda name: spark.read.parquet(str(folder / "reports" / name))


@pytest.fixture(scope="module")
def rows(spark, folder):
    return Delivery.from_folder(spark, str(folder / "sales")).sound_rows()


def test_writes_all_reports(report):
    assert not any(
        report(name).isEmpty()
        for name in (*PROFILES, *REPORTS, *SUMMARY_REPORTS, "files")
    )
    assert [row.invoice_id for row in report("preview").collect()] == [
        "I-01",
        "I-02",
        "I-03",
        "I-04",
        "I-05",
    ]


def test_preaggregated_reports_match_row_level_reports_with_salted_invoices(
    spark, awkward_dir
):
    sales_df = prepare_sales(
        read_raw_sales(spark, awkward_dir), read_holidays(spark, awkward_dir)
    )
    aggregates = SalesAggregates(sales_df, GROUPINGS, rows_per_salt=50)
    for build_report in SUMMARY_REPORTS.values():
        assert build_report(aggregates).dtypes == build_report(sales_df).dtypes
        assert_same_rows(build_report(aggregates), build_report(sales_df))


def test_existing_reports_are_not_overwritten(spark, folder):
    with pytest.raises(FileExistsError):
        analyse_sales(spark, str(folder / "sales"), None, str(folder / "reports"))


def test_sales_reports(report):
    assert_same_rows(
        report("kpis"),
        zip(sales.KPI_LABELS, [1916.1975, 7.0, 48.1 / 7, 239.5246875, 24.0]),
    )
    assert_same_rows(
        report("months"), [(1, 1512.0, 4, 17), (2, 99.645, 2, 2), (3, 304.5525, 1, 5)]
    )
    assert to_sorted_tuples(report("branch_scorecard").drop("city")) == [
        ("A", 1470.0, 490.0, 3, 8.73),
        ("B", 115.5, 57.75, 2, 8.4),
        ("C", 330.7, 110.23, 2, 4.5),
    ]
    ranked_rows = report("top_product_lines").orderBy("place").collect()
    assert [row.product_line for row in ranked_rows] == [
        "Food",
        "Fashion",
        "Gadgets",
        "Home",
        "Sports",
    ]


def test_segment_reports(report):
    assert to_sorted_tuples(
        report("segments_complete").subtract(report("segments"))
    ) == [("Normal", "Female", 0, 0.0, None)]
    box_plot_df = report("segment_boxes").filter("gender = 'Female'")
    assert to_sorted_tuples(box_plot_df) == [
        ("Member", "Female", 21.0, 26.145, 42.0, 73.5, 73.5)
    ]


def test_holiday_reports(report):
    assert to_sorted_tuples(report("day_counts")) == [(7, 4, 3, 5)]
    rates_df = report("daily_rates").select("is_holiday", "sales_per_day")
    assert_same_rows(rates_df, [(True, 199.513125), (False, 372.715)])
    expected_ranking = [
        (1, "Winter Day", 210.0),
        (2, "Harvest Day", 152.27625),
        (3, "Founders Day", 73.5),
    ]
    assert_same_rows(
        report("holiday_ranking").select("place", "holiday_name", "avg_total"),
        expected_ranking,
    )


def test_constant_column_has_null_correlations(report):
    matrix = {
        (row.col_a, row.col_b): row.correlation
        for row in report("correlation_matrix").collect()
    }
    assert len(matrix) == 121
    assert matrix["total", "quantity"] == pytest.approx(0.988307, abs=1e-6)
    assert all(
        (value is None) == ("gross_margin_percent" in pair)
        for pair, value in matrix.items()
    )


def test_complete_scorecard_includes_all_branch_city_combinations(rows):
    scorecard_df = sales.branch_scorecard(rows, complete=True)
    assert (
        scorecard_df.count(),
        scorecard_df.filter("transactions = 0 AND total_sales = 0").count(),
    ) == (9, 6)


def test_aggregate_partition_count_scales_with_rows_and_groupings(
    spark, awkward_dir, monkeypatch
):
    raw_df = read_raw_sales(spark, awkward_dir)
    monkeypatch.setattr(joins, "GROUPS_PER_TASK", raw_df.count() / 8)
    with patch.object(
        summing, "materialise", wraps=summing.materialise
    ) as materialise_spy:
        aggregates = SalesAggregates(raw_df, [[], ["branch"]])
    assert re.search(
        r"hashpartitioning\(invoice_id.*, 16\)",
        get_query_plan(materialise_spy.call_args.args[0]),
    )
    expected_df = raw_df.selectExpr("count(*)", "count(DISTINCT invoice_id)")
    assert to_sorted_tuples(
        aggregates.aggregate([], ["n_lines", "transactions"])
    ) == to_sorted_tuples(expected_df)
