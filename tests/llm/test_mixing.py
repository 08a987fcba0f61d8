"""Tests that source mixing meets its targets and selects the same documents as sorting by the ``draw`` column."""

import pytest
from pyspark.sql.functions import col, expr

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_columns_unchanged,
    documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, get_query_plan, to_sorted_tuples
from tillroll.llm import mixing

BUDGETS = [0.2, 1.5, 3.0]


@pytest.fixture(scope="module")
def docs(spark):
    """A skewed corpus: one source of 30,000 documents (90,000 words), and sources of 3,000, 6,000 and 1,000 words."""
    source = expr(
        "CASE WHEN id < 30000 THEN 'b' WHEN id < 31000 THEN 'B' WHEN id < 33000 THEN 'é' END"
    )
    text = expr("repeat('word\\n', if(id < 33000, int(id % 5) + 1, 1))")
    return spark.range(34_000).select(
        col("id").alias("doc_id"), source.alias("source"), text.alias("text")
    )


@pytest.fixture(scope="module")
def sizes(docs):
    return mixing.compute_document_sizes(docs)


@pytest.fixture(scope="module")
def plan(sizes):
    return mixing.plan_mix(
        sizes, mixing.assign_cyclic_weights(sizes, [3, 1, 2]), BUDGETS, max_repeats=2
    )


def test_targets_are_proportional_to_weights_up_to_source_capacity(plan):
    targets = {(row.budget, row.origin.source): row.target for row in plan.collect()}
    assert targets == pytest.approx(
        {
            **{(0.2, "B"): 6000, (0.2, "b"): 4000, (0.2, "é"): 8000, (0.2, None): 2000},
            **{
                (1.5, "B"): 6000,
                (1.5, "b"): 130_000,
                (1.5, "é"): 12_000,
                (1.5, None): 2000,
            },
            **{
                (3.0, "B"): 6000,
                (3.0, "b"): 180_000,
                (3.0, "é"): 12_000,
                (3.0, None): 2000,
            },
        }
    )


def test_threshold_sampling_matches_sort_and_is_nested_across_budgets(sizes, plan):
    copies_pdf = (
        mixing.count_copies(sizes, plan)
        .join(sizes.select("doc_id", "draw"), "doc_id")
        .toPandas()
    )
    for _, group in copies_pdf.sort_values("draw").groupby(
        ["budget", "source"], dropna=False
    ):
        full_passes, remainder = divmod(
            round(group["target"].iloc[0]), group["size"].sum()
        )
        needs_extra_copy = 2 * group["size"].cumsum() - group["size"] <= 2 * remainder
        assert (group["copies"] == full_passes + needs_extra_copy).all()
        assert abs(group["taken"].sum() - group["target"].iloc[0]) <= 2.5
    by_budget = copies_pdf.pivot(index="doc_id", columns="budget", values="copies")
    assert (by_budget[0.2] <= by_budget[1.5]).all() and (by_budget[3.0] == 2).all()


def test_apply_mix_matches_copy_counts_across_partitionings_without_shuffle(
    docs, sizes, plan
):
    mixed_df = mixing.apply_mix(docs.coalesce(1), plan, 0.2)
    assert "Sort" not in get_query_plan(
        mixed_df
    ) and "hashpartitioning" not in get_query_plan(mixed_df)
    counts_df = mixing.count_copies(sizes, plan).where("budget = 0.2 AND copies > 0")
    assert to_sorted_tuples(mixed_df.groupBy("doc_id").count()) == to_sorted_tuples(
        counts_df.select("doc_id", "copies")
    )


def test_handles_edge_case_rows_and_weights(spark):
    source = expr(
        "CASE WHEN doc_id < 4 THEN 'blank' WHEN doc_id = 4 THEN 'unlisted' END"
    )
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS).withColumn("source", source)
    )
    weight_rows = [
        (None, 1),
        (None, 1),
        ("blank", 5),
        ("absent", 5),
        ("unweighed", None),
    ]
    weights = create_df(spark, "source string, weight int", weight_rows)
    sizes = mixing.compute_document_sizes(docs)
    plan = mixing.plan_mix(sizes, weights, [1.0], max_repeats=2)
    assert_same_rows(
        mixing.count_copies(sizes, plan).select("doc_id", "size", "taken"),
        [
            (1, 0, 0),
            (2, 0, 0),
            (3, 0, 0),
            (4, 250_000, 0),
            *((doc_id, 60, 120) for doc_id in (5, 5, 6, 6, None)),
        ],
    )
    mixed_df = mixing.apply_mix(docs, plan, 1.0)
    assert mixed_df.count() == 10
    assert_columns_unchanged(mixed_df, docs)
