"""Tests for ordinal regression and the toxicity classifier. The "toxic" words are synthetic placeholders."""

import random

import numpy as np
import pytest

from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_columns_unchanged,
    documents,
    with_conflicting_columns,
    random_words,
)
from tests.support import create_df, get_query_plan
from tillroll.llm.ordinal import SparseMatrix, fit_ordinal
from tillroll.llm.toxicity import drop_toxic, fit_toxicity, with_toxicity

MILD = ["quibj", "xyzzle", "wumpf"]
HARSH = ["qrawx", "jyxxo", "fwoqq"]


def generate_graded_text(seed: int) -> tuple[str, int]:
    rng = random.Random(seed)
    grade = [0, 0, 0, 1, 2][seed % 5]
    words = random_words(seed, rng.randint(20, 300))
    for _ in range(3 * bool(grade)):
        words.insert(
            rng.randrange(len(words)),
            rng.choice(MILD if grade == 1 else HARSH).upper() + "!",
        )
    return " ".join(words), grade


@pytest.fixture(scope="module")
def docs(spark):
    return documents(
        spark, [(seed, generate_graded_text(seed)[0]) for seed in range(700)]
    )


def create_labels_df(spark, grade_fn=lambda seed: generate_graded_text(seed)[1]):
    edge_cases = [(None, 2), (0, None), (3, 0), (9999, 2)]
    return create_df(
        spark,
        "doc_id bigint, grade int",
        [(seed, grade_fn(seed)) for seed in range(500)] + edge_cases,
    )


@pytest.fixture(scope="module")
def model(spark, docs):
    return fit_toxicity(
        with_conflicting_columns(docs.union(docs.limit(5))), create_labels_df(spark)
    )


def test_fit_ordinal_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.0, 0.5])
    thresholds = np.array([-0.5, 1.0, 2.5])
    dense = (rng.random((20_000, 4)) < 0.3) * rng.uniform(0.5, 2, (20_000, 4))
    grades = 10 * np.searchsorted(
        thresholds, dense @ weights + rng.logistic(size=len(dense))
    )
    features = SparseMatrix(*np.nonzero(dense), dense[np.nonzero(dense)], dense.shape)
    fitted = fit_ordinal(features, grades, penalty=0.1)
    assert fitted.weights == pytest.approx(weights, abs=0.08)
    assert fitted.thresholds == pytest.approx(thresholds, abs=0.08)
    assert (fitted.probabilities(features) @ fitted.grades).mean() == pytest.approx(
        grades.mean(), rel=0.01
    )


def test_predicts_held_out_grades_without_shuffle(docs, model):
    scored_df = with_toxicity(docs.filter("doc_id >= 500"), model)
    assert "Exchange" not in get_query_plan(scored_df)
    rows = scored_df.collect()
    assert all(row.toxic == (generate_graded_text(row.doc_id)[1] > 0) for row in rows)
    assert (
        np.mean(
            [
                round(row.expected_severity) == generate_graded_text(row.doc_id)[1]
                for row in rows
            ]
        )
        >= 0.97
    )


def test_binary_labels_are_split_into_grades_by_toxic_word_frequency(spark):
    words_by_grade = [[], MILD[:2], MILD[:2] * 6]
    docs = documents(
        spark,
        [
            (
                seed,
                " ".join(
                    random_words(seed, 200 + seed % 97) + words_by_grade[seed % 3]
                ),
            )
            for seed in range(700)
        ],
    )
    model = fit_toxicity(
        docs,
        create_labels_df(spark, lambda seed: min(seed % 3, 1)),
        top_grade_parts=2,
        max_examples=400,
    )
    assert model.regression.grades.tolist() == [0, 1, 2]
    held_out = with_toxicity(docs.filter("doc_id >= 500"), model).collect()
    assert (
        np.mean([round(row.expected_severity) == row.doc_id % 3 for row in held_out])
        >= 0.97
    )


def test_retains_edge_case_rows_and_detects_toxicity_at_end_of_long_text(spark, model):
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, (9, f"{LONG_TEXT} {' '.join(HARSH * 100)}")])
    )
    assert [
        row.doc_id
        for row in with_toxicity(docs, model).select("doc_id", "toxic").collect()
        if row.toxic
    ] == [9]
    assert drop_toxic(docs, model).count() == len(EDGE_CASE_ROWS)
    assert_columns_unchanged(drop_toxic(docs, model), docs)


def test_flags_no_documents_without_usable_labels(spark, docs):
    model = fit_toxicity(
        documents(spark, []), create_labels_df(spark), top_grade_parts=2
    )
    assert {row[2:] for row in with_toxicity(docs, model).collect()} == {
        (0.0, 0.0, False)
    }
