"""Tests that radix partitioning produces the same duplicate groups as full-text comparison."""

import random
from collections import Counter

import pytest

from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    with_conflicting_columns,
)
from tests.support import (
    NO_COALESCE_CONF,
    assert_matches_sql,
    assert_same_rows,
    settings,
)
from tillroll.llm.exact_duplicates import normalise_whitespace, find_exact_duplicates
from tillroll.llm.queries import exact_duplicate_groups
from tillroll.sql import sql_for


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        exact_duplicate_groups(spark, sample_dir),
        sql_for(exact_duplicate_groups),
        sample_dir,
    )


@pytest.mark.parametrize(("first_digit_bytes", "digit_growth"), [(1, 2), (4, 1)])
def test_distinguishes_texts_that_differ_at_any_byte(
    spark, first_digit_bytes, digit_growth
):
    rng = random.Random(0)
    texts = ["".join(rng.choices("a\0éè", k=rng.randint(0, 5))) for _ in range(3000)]
    groups_df = find_exact_duplicates(
        documents(spark, enumerate(texts)), first_digit_bytes, digit_growth
    )
    sizes = Counter(texts)
    min_ids = {text: texts.index(text) for text in texts}
    assert_same_rows(
        groups_df,
        [
            (i, min_ids[text], sizes[text], i == min_ids[text])
            for i, text in enumerate(texts)
        ],
    )


def test_normalises_only_ascii_whitespace_runs(spark):
    cases = {
        None: "",
        " a\t\r\n b\x0b": " a b ",
        "a  b\x0cc": "a b c",
        "a\u00a0b\x1f": "a\u00a0b\x1f",
    }
    cases[" " * 1_000_000] = " "
    normalised = (
        documents(spark, enumerate(cases))
        .select(normalise_whitespace("text"))
        .collect()
    )
    assert [text for (text,) in normalised] == list(cases.values())


def test_skewed_group_is_distributed_across_tasks(spark):
    docs = spark.range(30_000, numPartitions=4).selectExpr(
        "id AS doc_id", "if(id % 3 = 1, 'copy', string(id)) AS text"
    )
    with settings(spark, NO_COALESCE_CONF):
        duplicates_df = find_exact_duplicates(docs).filter("group_size > 1")
    counts_df = duplicates_df.groupBy("keep_id", "group_size", "kept").count()
    assert_same_rows(counts_df, [(1, 10_000, True, 1), (1, 10_000, False, 9999)])
    assert duplicates_df.selectExpr("input_file_name()").distinct().count() > 2


def test_handles_edge_case_rows(spark):
    extra_rows = [
        (9, LONG_TEXT),
        (10, LONG_TEXT[:-1] + "!"),
        (11, EDGE_CASE_ROWS[-1][1]),
        (None, "twice"),
        (None, "twice"),
    ]
    groups_df = find_exact_duplicates(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS + extra_rows))
    )
    assert_same_rows(
        groups_df.select("doc_id", "keep_id", "group_size", "kept"),
        [
            *((doc_id, doc_id, 1, True) for doc_id in (3, 6, 6, 10)),
            *((doc_id, doc_id, 2, True) for doc_id in (1, 4, 5, 11, None)),
            *(
                (doc_id, keep_id, 2, False)
                for doc_id, keep_id in [
                    (2, 1),
                    (9, 4),
                    (5, 5),
                    (None, 11),
                    (None, None),
                ]
            ),
        ],
    )
    assert groups_df.select("row", "group", "`a.b`").distinct().collect() == [
        ("row", "group", "a.b")
    ]
    assert find_exact_duplicates(documents(spark, [])).isEmpty()
