"""Poisson model of daily line counts per branch, with multiplicative branch, weekday, month and holiday factors.

Holidays fall on particular weekdays and months, so comparing them with all other days confounds these effects.
The maximum likelihood fit makes expected and actual line totals match for every branch, weekday, month and
holiday flag.

Given the 21 calendar factors, each branch factor follows in closed form from the branch total, so only those 21
are optimised, using Newton's method. Each iteration is one Spark job over one row per branch and collects a few
hundred sums.
"""

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr, get, lit, struct

from tillroll.sources.scratch import materialise

# Calendar effect -> (SQL expression for the level index, level names in index order).
EFFECTS = {
    "weekday": ("weekday(sale_date)", [str(day) for day in range(7)]),
    "month": ("month(sale_date) - 1", [str(month) for month in range(1, 13)]),
    "is_holiday": ("int(is_holiday)", ["false", "true"]),
}
TOLERANCE = 1e-9
MAX_STEPS = 200
MAX_LOG_STEP = 2.0

_LEVELS = [
    (effect, level) for effect, (_, levels) in EFFECTS.items() for level in levels
]
# One-hot encoding with one row per day type (combination of levels) and one column per level.
_DESIGN_MATRIX = np.array(
    [
        [float(level in zip(EFFECTS, day_type)) for level in _LEVELS]
        for day_type in product(*(levels for _, levels in EFFECTS.values()))
    ]
)


class ConvergenceError(RuntimeError):
    """Raised when the fit does not converge within the iteration limit."""


class _FitStats(NamedTuple):
    """Fit statistics for a set of calendar factors, summed over all branches. Vectors have one entry per level."""

    log_likelihood: float
    actual: np.ndarray
    expected: np.ndarray
    curvature: np.ndarray


def fit_factors(branch_days: DataFrame, max_steps: int = MAX_STEPS) -> DataFrame:
    """Fit daily ``n_lines`` per branch and return one ``factor`` per ``effect`` and ``level``, including branches."""
    counts = branch_days.groupBy("branch", _design_row_index().alias("kind")).agg(
        count("*").alias("n_days"), F.sum("n_lines").alias("n_lines")
    )
    # The collected list is bounded: a branch has at most 168 day types.
    branches = counts.groupBy("branch").agg(
        collect_list(struct("kind", "n_days", "n_lines")).alias("kinds")
    )
    log_factors = _maximise_likelihood(materialise(branches, "traffic"), max_steps)

    weight = get(lit(np.exp(_DESIGN_MATRIX @ log_factors).tolist()), "kind") * col(
        "n_days"
    )
    branch_factors = counts.groupBy("branch").agg(
        (F.sum("n_lines") / F.sum(weight)).alias("factor")
    )
    effects, levels = zip(*_LEVELS)
    calendar_factors = pa.table(
        {"effect": effects, "level": levels, "factor": np.exp(log_factors)}
    )
    return branch_factors.selectExpr(
        "'branch' AS effect", "branch AS level", "factor"
    ).unionByName(branch_days.sparkSession.createDataFrame(calendar_factors))


def with_expected_lines(branch_days: DataFrame, factors: DataFrame) -> DataFrame:
    """Add ``expected_lines`` predicted from the fitted factors; null for a branch that was not fitted."""
    levels = {
        effect: get(lit(names), expr(index_sql))
        for effect, (index_sql, names) in EFFECTS.items()
    }
    branch_days = branch_days.withColumn("expected_lines", lit(1.0))
    for effect, level in {**levels, "branch": col("branch")}.items():
        effect_factors = factors.filter(col("effect") == effect).select(
            "level", "factor"
        )
        joined = branch_days.withColumn("level", level).join(
            effect_factors, "level", "left"
        )
        branch_days = joined.withColumn(
            "expected_lines", expr("expected_lines * factor")
        ).drop("level", "factor")
    return branch_days


def _design_row_index() -> Column:
    """Return the design matrix row index for a branch day."""
    row_index = lit(0)
    for index_sql, levels in EFFECTS.values():
        row_index = row_index * len(levels) + expr(index_sql)
    return row_index


def _maximise_likelihood(branches: DataFrame, max_steps: int) -> np.ndarray:
    """Estimate the log calendar factors by Newton's method, halving any step that lowers the likelihood."""
    log_factors = np.zeros(len(_LEVELS))
    step = np.zeros(len(_LEVELS))
    best_likelihood = -np.inf
    for _ in range(max_steps):
        fit = _evaluate_fit(branches, log_factors + step)
        if np.all(np.abs(fit.actual - fit.expected) <= TOLERANCE * fit.actual):
            return log_factors + step
        if fit.log_likelihood < best_likelihood - TOLERANCE * abs(best_likelihood):
            step = step / 2
        else:
            log_factors = log_factors + step
            step = _newton_step(fit)
            best_likelihood = fit.log_likelihood
    raise ConvergenceError(
        f"expected and actual lines still differ after {max_steps} steps"
    )


def _newton_step(fit: _FitStats) -> np.ndarray:
    # Precondition so rare and common levels have equal weight. The ridge resolves the factors' scale ambiguity.
    scale = 1 / np.sqrt(np.maximum(fit.expected, 1e-300))
    curvature = fit.curvature * scale[:, None] * scale + 1e-12 * np.eye(len(scale))
    step = scale * np.linalg.solve(curvature, scale * (fit.actual - fit.expected))
    return step / max(1.0, np.abs(step).max() / MAX_LOG_STEP)


def _evaluate_fit(branches: DataFrame, log_factors: np.ndarray) -> _FitStats:
    design, n_levels = _DESIGN_MATRIX, len(_LEVELS)
    log_weights = design @ log_factors

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = batch.column("kinds")
            day_type, n_days, n_lines = (
                column.to_numpy() for column in counts.flatten().flatten()
            )
            branch_index = np.repeat(
                np.arange(len(counts)), counts.value_lengths().to_numpy()
            )
            weights, lines = np.zeros((2, len(counts), len(design)))
            weights[branch_index, day_type] = n_days * np.exp(log_weights[day_type])
            lines[branch_index, day_type] = n_lines

            totals = lines.sum(axis=1)
            shares = weights @ design / weights.sum(axis=1, keepdims=True)
            expected = (totals / weights.sum(axis=1)) @ weights
            log_likelihood = lines.sum(axis=0) @ log_weights - totals @ np.log(
                weights.sum(axis=1)
            )
            curvature = (design.T * expected) @ design - (shares.T * totals) @ shares
            sums = np.concatenate(
                [
                    [log_likelihood],
                    lines.sum(axis=0) @ design,
                    expected @ design,
                    curvature.ravel(),
                ]
            )
            yield pa.record_batch({"position": np.arange(len(sums)), "value": sums})

    partial_sums = branches.select("kinds").mapInArrow(
        compute_partial_sums, "position bigint, value double"
    )
    sums = np.zeros(1 + 2 * n_levels + n_levels**2)
    for position, value in partial_sums.groupBy("position").sum("value").collect():
        sums[position] = value
    actual, expected, curvature = np.split(sums[1:], [n_levels, 2 * n_levels])
    return _FitStats(sums[0], actual, expected, curvature.reshape(n_levels, n_levels))
