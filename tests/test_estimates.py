"""Tests that approximate statistics stay within their stated error bounds."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.support import NO_COALESCE_CONF, run_sql, settings, to_sorted_tuples
from tillroll.analysis import estimates, queries
from tillroll.sql import with_views


def assert_near_quantile(
    estimate: float, values: np.ndarray, probability: float, rank_error: float
) -> None:
    sorted_values, n = np.sort(values), len(values)
    min_rank = max(math.floor((probability - rank_error) * n), 1)
    max_rank = min(math.ceil((probability + rank_error) * n + 1), n)
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def approx_count(exact_count: int):
    return pytest.approx(exact_count, rel=0.05, abs=3)


@pytest.fixture
def raw(data_dir):
    return run_sql("SELECT * FROM raw_sales", data_dir).to_pandas()


def test_numeric_profile(spark, data_dir, raw):
    profile = queries.approx_describe_numeric(spark, data_dir).collect()
    assert {row.column_name for row in profile} == set(raw.select_dtypes("number")) - {
        "src_seq"
    }
    for row in profile:
        values = raw[row.column_name].dropna().to_numpy()
        if not len(values):
            assert row[1:] == (0, None, None, None, None, None)
            continue
        assert (row.n_values, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for estimate, probability in ((row.p25, 0.25), (row.p50, 0.5), (row.p75, 0.75)):
            assert_near_quantile(estimate, values, probability, 0.001)


def test_quartiles_when_input_exceeds_sketch_capacity(spark):
    n = 3_000_000
    profile = estimates.describe_numeric(
        spark.range(n).selectExpr(f"id * 7919 % {n} AS x")
    ).first()
    assert (profile.p25, profile.p50, profile.p75) == pytest.approx(
        (0.25 * n, 0.5 * n, 0.75 * n), abs=0.001 * n
    )


def test_text_profile(spark, data_dir, raw):
    profile = queries.approx_describe_text(spark, data_dir).collect()
    assert {row.column_name for row in profile} == set(raw.select_dtypes("object"))
    for row in profile:
        counts = raw[row.column_name].value_counts()
        if counts.empty:
            assert row[1:] == (0, 0, None, None)
            continue
        assert (row.n_values, row.n_unique) == (counts.sum(), approx_count(len(counts)))
        assert counts.max() - counts[row.top_value] <= 0.001 * row.n_values
        assert abs(row.top_count - counts[row.top_value]) <= 0.001 * row.n_values


def test_text_profile_when_input_exceeds_sketch_capacity(spark):
    df = spark.range(400_000, numPartitions=3).selectExpr(
        "string(id) AS unique",
        "if(id % 200 = 0, '', string(id)) AS one_common",
        "CASE WHEN id < 5 THEN 'a' WHEN id < 50 THEN 'b' END AS mostly_null",
    )
    with settings(spark, NO_COALESCE_CONF):
        profile = {
            row.column_name: row for row in estimates.describe_text(df).collect()
        }
    assert (profile["unique"].n_unique, profile["unique"].top_count) == (
        approx_count(400_000),
        pytest.approx(1, abs=400),
    )
    assert profile["one_common"][3:] == ("", pytest.approx(2000, abs=400))
    assert profile["mostly_null"][1:] == (50, 2, "b", 45)


def test_branch_box_stats(spark, data_dir, raw):
    totals = {
        branch: group.total.to_numpy()
        for branch, group in raw.dropna(subset="total").groupby("branch")
    }
    box_stats = queries.approx_branch_box_stats(spark, data_dir).collect()
    assert sorted((row.branch, row.n_values) for row in box_stats) == sorted(
        (key, len(x)) for key, x in totals.items()
    )
    for row in box_stats:
        values = totals[row.branch]
        max_whisker_length = 1.5 * (row.q3 - row.q1) + 1e-9
        for estimate, probability in (
            (row.q1, 0.25),
            (row.median, 0.5),
            (row.q3, 0.75),
        ):
            assert_near_quantile(estimate, values, probability, 0.005)
        inliers = values[
            (values >= row.q1 - max_whisker_length)
            & (values <= row.q3 + max_whisker_length)
        ]
        assert (row.whisker_low, row.whisker_high) == (inliers.min(), inliers.max())


def test_transactions_rollup(spark, data_dir):
    sql = """-- uses: sales
        SELECT ['branch_month', 'branch', 'month', 'all'][grouping(branch, month) + 1], branch, month, count(*),
            count(DISTINCT invoice_id)
        FROM sales WHERE branch IS NOT NULL AND month IS NOT NULL GROUP BY CUBE (branch, month) HAVING count(*) > 0"""
    expected = {
        row[:4]: approx_count(row[4])
        for row in to_sorted_tuples(run_sql(with_views(sql), data_dir))
    }
    assert {
        row[:4]: row[4]
        for row in to_sorted_tuples(queries.approx_transactions_rollup(spark, data_dir))
    } == expected


def test_rollup_merges_sketches_from_incremental_loads(spark, tmp_path):
    for start_id in (0, 60_000):
        batch_df = spark.range(start_id, start_id + 100_000).selectExpr(
            "'A' AS branch", "1 AS month", "string(id) AS invoice_id"
        )
        estimates.build_invoice_sketches(batch_df).write.parquet(
            str(tmp_path), "append"
        )
    grand_total = (
        estimates.rollup_transactions(spark.read.parquet(str(tmp_path)))
        .where(col("grain") == "all")
        .first()
    )
    assert (grand_total.n_lines, grand_total.transactions) == (
        200_000,
        approx_count(160_000),
    )
