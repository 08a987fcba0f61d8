"""Score toxicity with an ordinal regression on the words and word stems of full texts.

Spark draws a bounded sample of labelled documents, extracts and selects features, and collects a sparse matrix of
bounded size for training. Scoring is one pass without a shuffle. All features are learnt from the labels, with no
built-in word list.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, inline, struct, xxhash64

from tillroll.llm.ordinal import OrdinalModel, SparseMatrix, fit_ordinal
from tillroll.llm.spans import (
    casefold_code_points,
    hash_spans,
    parent_indices,
    find_runs,
)
from tillroll.llm.tasks import map_texts, store, sanitise_text, with_text_columns

log = logging.getLogger(__name__)

STEM_LENGTHS = (4, 6)
MAX_EXAMPLES = 30_000
MAX_FEATURES = 50_000
MAX_ENTRIES = 2_000_000
# Features have full weight in texts of up to this many words, and are slightly down-weighted in longer ones.
_SHORT_TEXT_WORDS = 200
# Smoothing for feature selection: each feature gets this many pseudo-examples with the mean grade.
_PRIOR_EXAMPLES = 10


@dataclass(frozen=True)
class ToxicityModel:
    """An ordinal regression and the hashes of its features with non-zero weight."""

    features: pd.Index
    regression: OrdinalModel

    def grade(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's expected grade and its probability of a grade above 0."""
        rows, hashes, n_words = _extract_features(texts)
        columns = self.features.get_indexer(hashes)
        known = np.flatnonzero(columns >= 0)
        probabilities = self.regression.probabilities(
            _build_feature_matrix(
                rows[known], columns[known], n_words, len(self.features)
            )
        )
        return probabilities @ self.regression.grades, probabilities @ (
            self.regression.grades > 0
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    grade: str = "grade",
    top_grade_parts: int = 1,
    max_examples: int = MAX_EXAMPLES,
    max_features: int = MAX_FEATURES,
    max_entries: int = MAX_ENTRIES,
    penalty: float = 0.5,
) -> ToxicityModel:
    """Fit a model on labelled documents. ``labels`` has doc_id and ``grade``, which starts at 0 for clean text.

    The training sample is the ``max_examples`` labelled ids with the lowest hash. The features most associated with
    high grades are selected: at most ``max_features``, with at most ``max_entries`` matrix entries in total.

    Binary labels carry no severity. With ``top_grade_parts`` above 1, an initial fit ranks the examples of the
    highest grade by toxicity score and splits them into that many quantile bins, which become separate grades in
    the final fit.

    Labels with a null id or grade, or no matching document, are skipped. Ids are deduplicated, keeping the highest
    grade and the first text in code point order. With no labels, the model always predicts grade 0.
    """
    valid_labels = labels.select(
        "doc_id", col(grade).cast("int").alias("grade")
    ).dropna()
    sample = valid_labels.groupBy("doc_id").agg(F.max("grade").alias("grade"))
    sample = sample.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    texts = docs.select("doc_id", sanitise_text("text").alias("text")).join(
        broadcast(sample), "doc_id"
    )
    texts = texts.groupBy("doc_id", "grade").agg(F.min("text").alias("text"))
    schema = f"doc_id {texts.dtypes[0][1]}, grade int, entries array<struct<feature: bigint, value: float>>"
    examples = store(
        map_texts(texts, _iter_feature_batches, schema, ["doc_id", "grade"]),
        "toxicity-examples",
    )

    train_labels = examples.select("doc_id", "grade").toArrow().sort_by("doc_id")
    grades = train_labels["grade"].to_numpy()
    if len(set(grades)) < 2:
        log.warning(
            "the labelled documents have fewer than two grades, so all documents will be graded alike"
        )
    entries = _select_feature_entries(
        examples, grades.sum() / max(len(grades), 1), max_features, max_entries
    )
    features, columns = np.unique(entries["feature"].to_numpy(), return_inverse=True)
    rows = np.searchsorted(
        train_labels["doc_id"].to_numpy(), entries["doc_id"].to_numpy()
    )
    matrix = SparseMatrix(
        rows,
        columns,
        entries["value"].to_numpy().astype(float),
        (len(grades), len(features)),
    )

    regression = fit_ordinal(matrix, grades, penalty)
    if top_grade_parts > 1 and len(regression.thresholds):
        refined_grades = _split_top_grade(
            grades, matrix.times(regression.weights), top_grade_parts
        )
        regression = fit_ordinal(matrix, refined_grades, penalty)
    nonzero = regression.weights != 0
    return ToxicityModel(
        pd.Index(features[nonzero]),
        replace(regression, weights=regression.weights[nonzero]),
    )


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add or replace expected_severity, toxic_probability (of any grade above 0) and the ``toxic`` flag.

    Each row is scored independently on its full text, so ids may be null or duplicated. A null or empty text has no
    features, and gets the same probabilities as a text without toxic wording.
    """
    scored = with_text_columns(
        docs, model.grade, "expected_severity double, toxic_probability double"
    )
    return scored.withColumn("toxic", col("toxic_probability") > threshold)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter out toxic rows, leaving all columns unchanged."""
    nested = docs.select(struct("*").alias("document"))
    scored = with_text_columns(
        nested,
        model.grade,
        "severity double, probability double",
        source="document.text",
    )
    return scored.where(col("probability") <= threshold).select("document.*")


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and hash of every word and stem occurrence, and the word count per text."""
    chars, offsets = casefold_code_points(texts)
    starts, lengths, word_offsets = find_runs(chars != 0, offsets)
    data = chars.astype("<u2").view(np.uint8)
    word_rows = parent_indices(word_offsets)
    rows = [word_rows]
    hashes = [hash_spans(data, 2 * starts, 2 * lengths)]
    for length in STEM_LENGTHS:
        long_words = np.flatnonzero(lengths >= length)
        rows.append(word_rows[long_words])
        hashes.append(
            ~hash_spans(
                data, 2 * starts[long_words], np.full(len(long_words), 2 * length)
            )
        )
    return (
        np.concatenate(rows),
        np.concatenate(hashes).view(np.int64),
        np.diff(word_offsets),
    )


def _build_feature_matrix(
    row_idx: np.ndarray, col_idx: np.ndarray, n_words: np.ndarray, n_cols: int
) -> SparseMatrix:
    """Build a sparse matrix of square-root term frequencies with mild document length normalisation."""
    flat_indices, counts = np.unique(row_idx * n_cols + col_idx, return_counts=True)
    rows, columns = np.divmod(flat_indices, max(n_cols, 1))
    length_norm = np.maximum(n_words / _SHORT_TEXT_WORDS, 1) ** -0.25
    return SparseMatrix(
        rows, columns, np.sqrt(counts) * length_norm[rows], (len(n_words), n_cols)
    )


def _iter_feature_batches(batches: Iterator[pa.RecordBatch]):
    """Yield features one slice at a time, as they use more memory than the texts they come from."""
    for batch in batches:
        rows, hashes, n_words = _extract_features(batch["text"])
        columns, unique_hashes = pd.factorize(hashes)
        matrix = _build_feature_matrix(rows, columns, n_words, len(unique_hashes))
        fields = [unique_hashes[matrix.columns], matrix.values.astype(np.float32)]
        entries = pa.StructArray.from_arrays(fields, ["feature", "value"])
        offsets = np.searchsorted(matrix.rows, np.arange(len(batch) + 1))
        yield batch["doc_id"], batch["grade"], pa.ListArray.from_arrays(
            offsets, entries
        )


def _select_feature_entries(
    examples: DataFrame, mean_grade: float, max_features: int, max_entries: int
) -> pa.Table:
    entries = examples.select("doc_id", "grade", inline("entries"))
    score = (F.sum("grade") - count("*") * float(mean_grade)) / (
        count("*") + _PRIOR_EXAMPLES
    )
    candidates = (
        entries.groupBy("feature")
        .agg(count("*").alias("n"), score.alias("lean"))
        .where("n > 1 AND lean > 0")
    )
    order = [desc("lean"), "feature"]
    top = (
        candidates.orderBy(*order)
        .limit(max_features)
        .withColumn("so_far", F.sum("n").over(Window.orderBy(*order)))
    )
    selected = entries.join(
        broadcast(top.where(col("so_far") <= max_entries)), "feature", "left_semi"
    )
    return (
        selected.drop("grade")
        .toArrow()
        .sort_by([("feature", "ascending"), ("doc_id", "ascending")])
    )


def _split_top_grade(grades: np.ndarray, scores: np.ndarray, n_bins: int) -> np.ndarray:
    is_top_grade = grades == grades.max()
    bin_edges = np.quantile(scores[is_top_grade], np.arange(1, n_bins) / n_bins)
    return grades + is_top_grade * np.searchsorted(bin_edges, scores)
