"""Tests for operators against brute-force reference implementations.

The data is skewed (a third of the rows share one key) and shuffle partition coalescing is disabled.
"""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import asc_nulls_last, spark_partition_id

from tests.support import (
    NO_COALESCE_CONF,
    assert_same_rows,
    create_df,
    get_query_plan,
    settings,
    to_sorted_tuples,
)
from tillroll.operators import (
    constraints,
    joins,
    keyed,
    moments,
    ordering,
    quantiles,
    ranking,
    repeats,
)
from tillroll.schema import BIGINT, MONEY, TEXT, MissingColumnsError, TableSpec


@pytest.fixture(autouse=True)
def as_on_large_data(spark):
    with settings(spark, NO_COALESCE_CONF):
        yield


@pytest.fixture(scope="module")
def skewed() -> list[tuple]:
    rng = random.Random(1)
    keys = (
        ["hot"] * 1000
        + [None] * 100
        + [f"k{rng.randrange(12)}" for _ in range(1900)]
        + ["one", "two", "two"]
    )
    values = [
        rng.choice([None, 2.5, 2.5, rng.gauss(0, 1), rng.expovariate(0.1)])
        for _ in keys[:-3]
    ] + [1.0, 1.0, 9.0]
    return [
        (row_id, *row)
        for row_id, row in enumerate(rng.sample(list(zip(keys, values)), len(keys)))
    ]


@pytest.fixture
def rows(spark, skewed):
    return create_df(spark, "id bigint, k string, x double", skewed)


def values_by_key(skewed) -> dict[str, np.ndarray]:
    non_null_pdf = pd.DataFrame(skewed, columns=["id", "k", "x"]).dropna()
    return {key: group.x.to_numpy() for key, group in non_null_pdf.groupby("k")}


def max_partition_fraction(df) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("n_partitions", [1, 13])
def test_sequence_is_contiguous_regardless_of_partitioning(rows, skewed, n_partitions):
    numbered_df = ordering.with_sequence(
        rows.repartition(n_partitions), [asc_nulls_last("k"), "id"], "n", 2**40
    )
    sorted_rows = sorted(skewed, key=lambda row: (row[1] is None, row[1] or "", row[0]))
    assert_same_rows(
        numbered_df,
        [(*row, row_number) for row_number, row in enumerate(sorted_rows, 2**40)],
    )


def test_range_sort_spreads_hot_key_across_partitions(rows):
    partitioned_df = ordering.range_partition_and_sort(rows, ["k", "id"])
    assert (
        partitioned_df.where("k = 'hot'")
        .select(ordering.RANGE_ID_COLUMN)
        .distinct()
        .count()
        >= 3
    )


def test_exact_quantiles_match_numpy(rows, skewed):
    probabilities = {f"p{i}": i / 16 for i in range(17)}
    expected = [
        (key, *np.quantile(x, list(probabilities.values())).tolist())
        for key, x in values_by_key(skewed).items()
    ]
    assert_same_rows(
        quantiles.exact_quantiles(rows, ["k"], "x", probabilities), expected
    )


def test_quantiles_interpolate_across_partition_boundaries(spark):
    df = create_df(spark, "k int, x int", [(1, value) for value in (0, 10, 30, 70)])
    assert to_sorted_tuples(
        quantiles.exact_quantiles(df, ["k"], "x", quantiles.QUARTILES)
    ) == [(1, 7.5, 20.0, 40.0)]


def test_box_stats_match_numpy(rows, skewed):
    def compute_box_stats(x: np.ndarray) -> tuple:
        q1, median, q3 = np.quantile(x, [0.25, 0.5, 0.75]).tolist()
        inliers = x[(x >= q1 - 1.5 * (q3 - q1)) & (x <= q3 + 1.5 * (q3 - q1))].tolist()
        return min(q1, *inliers), q1, median, q3, max(q3, *inliers)

    expected = [
        (key, *compute_box_stats(x)) for key, x in values_by_key(skewed).items()
    ]
    assert_same_rows(quantiles.box_stats(rows, ["k"], "x"), expected)


def test_whiskers_are_clamped_to_quartiles(spark):
    df = create_df(
        spark, "k int, x double", [(1, value) for value in (0.0, 0.0, 0.0, 100.0)]
    )
    assert to_sorted_tuples(quantiles.box_stats(df, ["k"], "x")) == [
        (1, 0.0, 0.0, 0.0, 25.0, 25.0)
    ]


def test_correlations_match_pandas(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=600)
    pdf = pd.DataFrame(
        {
            "a": base,
            "far": 1e6 + base + rng.normal(size=600),
            "flat": 0.1,
            "none": np.nan,
        }
    )
    pdf["partly_flat"] = np.where(base > 0, 0.3, base)
    pdf["rare"] = np.where(base > 0, rng.normal(size=600), np.nan)
    pdf = pdf.mask(rng.random(pdf.shape) < 0.2)
    records = pdf.astype(object).where(pdf.notna(), None).itertuples(index=False)
    df = create_df(spark, ", ".join(f"{name} double" for name in pdf), records)

    def compute_correlation(a: str, b: str) -> tuple:
        complete_pdf = pdf[pdf[a].notna() & pdf[b].notna()]
        has_variance = complete_pdf[a].nunique() > 1 and complete_pdf[b].nunique() > 1
        return (
            a,
            b,
            len(complete_pdf),
            float(complete_pdf[a].corr(complete_pdf[b])) if has_variance else None,
        )

    assert_same_rows(
        moments.correlations(df, df.columns),
        [compute_correlation(a, b) for a in pdf for b in pdf],
    )


def test_salted_join_matches_unsalted_join_and_reduces_skew(spark, rows):
    lookup_df = create_df(
        spark, "k string, label int", [("hot", 1), ("k3", 2), ("unused", 3), (None, 4)]
    )
    salted_df = joins.left_join_salted(rows, lookup_df, "k", "id", rows_per_salt=50)
    unsalted_df = rows.join(lookup_df, "k", "left")
    assert_same_rows(salted_df, unsalted_df)
    assert (
        max_partition_fraction(salted_df) < 0.25 < max_partition_fraction(unsalted_df)
    )


def test_fill_missing_groups_includes_values_from_partially_null_keys(spark):
    groups_df = create_df(
        spark,
        "a string, b string, n int, mean double",
        [("x", "p", 2, 1.5), ("y", None, 1, 3.0)],
    )
    assert to_sorted_tuples(joins.fill_missing_groups(groups_df, "a", "b", ["n"])) == [
        ("x", "p", 2, 1.5),
        ("y", "p", 0, None),
    ]


def test_deduplication_keeps_entire_latest_row(spark):
    records = [
        ("a", 1, 2, "old"),
        ("a", 2, 2, None),
        ("a", 3, 1, "stale"),
        (None, 4, 1, "x"),
        (None, 5, 1, "y"),
    ]
    df = create_df(spark, "k string, write_seq int, _version int, v string", records)
    assert_same_rows(keyed.latest_version_per_key(df, ["k"]), [records[1], records[4]])
    assert_same_rows(
        keyed.latest_per_key(df, ["k"], ["write_seq"]), [records[2], records[4]]
    )


def test_upsert_matches_null_keys(spark):
    target_df = create_df(spark, "k string, v int", [("a", 1), ("b", 2), (None, 3)])
    batch_df = create_df(spark, "k string, v int", [("b", None), ("c", 5), (None, 6)])
    assert dict(keyed.upsert(target_df, batch_df, ["k"]).collect()) == {
        "a": 1,
        "b": None,
        "c": 5,
        None: 6,
    }
    outcomes = {"a": "kept", "b": "updated", "c": "inserted", None: "updated"}
    assert dict(keyed.upsert_outcomes(target_df, batch_df, ["k"]).collect()) == outcomes


def test_ranking_ignores_floating_point_error(spark):
    groups_df = create_df(
        spark,
        "name string, x double",
        [("b", 0.1 + 0.2), ("a", 0.3), ("c", 0.9), ("d", 0.1)],
    )
    assert_same_rows(
        ranking.top_n_with_share(groups_df, "x", "name", 2),
        [(1, "c", 0.9, 75.0), (2, "a", 0.3, 25.0)],
    )


def test_audit_counts_constraint_violations(spark):
    shops_spec = TableSpec("shops", dict(shop_id=TEXT))
    sales_spec = TableSpec(
        "sales",
        dict(sale_id=BIGINT, shop_id=TEXT, note=TEXT),
        parents=(shops_spec,),
        required=("note",),
    )
    sales_rows = [
        (1, "a", ""),
        (1, "b", None),
        (1, "b", "x"),
        (None, "", None),
        (2, None, "x"),
    ]
    tables = {
        "shops": create_df(spark, shops_spec.ddl, [("a",)]),
        "sales": create_df(spark, sales_spec.ddl, sales_rows),
    }
    assert to_sorted_tuples(constraints.audit_table(tables, sales_spec)) == [(2, 3, 2)]
    assert to_sorted_tuples(constraints.audit_table(tables, shops_spec)) == [(0, 0, 0)]


def test_conform_orders_casts_and_fills_defaults(spark):
    spec = TableSpec("t", dict(key=TEXT, amount=MONEY, _version=BIGINT))
    conformed_df = spec.conform(
        create_df(spark, "extra int, amount double, key int", [(0, 26.149, 7)])
    )
    assert [tuple(map(str, row)) for row in conformed_df.collect()] == [
        ("7", "26.14", "1")
    ]
    with pytest.raises(MissingColumnsError, match="key, amount"):
        spec.conform(create_df(spark, "KEY int", []))


def test_running_total_avoids_single_partition_shuffle(spark):
    totals_df = ordering.with_running_total(
        spark.range(1000).repartition(5), ["id"], "id", "so_far"
    )
    assert "SinglePartition" not in get_query_plan(totals_df)
    assert sorted(totals_df.collect()) == [(n, n * (n + 1) // 2) for n in range(1000)]


@pytest.mark.parametrize("threshold", ["-1", "10m"])
def test_exclude_ids_avoids_shuffle_when_broadcast_is_enabled(spark, threshold):
    df = spark.range(-40_000, 40_000)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        filtered_df = keyed.exclude_ids(df, df.where("id % 7 != 0"), "id")
        assert ("SortMergeJoin" in get_query_plan(filtered_df)) == (threshold == "-1")
        assert sorted(row.id for row in filtered_df.collect()) == [
            n for n in range(-40_000, 40_000) if n % 7 == 0
        ]


def test_candidate_batches_include_duplicates_and_exclude_batches_with_new_rows(spark):
    batches = {
        1: ["a", "b", None],
        2: ["c"],
        3: [None, "c", "a", "a"],
        4: ["a", "d"],
        5: ["d"],
    }
    records = [
        (batch_id, text) for batch_id, texts in batches.items() for text in texts
    ]
    df = create_df(
        spark,
        "id int, batch int, text string",
        [(row_id, *row) for row_id, row in enumerate(records)],
    )
    assert to_sorted_tuples(
        repeats.find_candidate_duplicate_batches(df, "batch", ["text"], "id")
    ) == [(3,), (5,)]
