"""Multiple linear regression of ratings, capturing joint effects that pairwise correlations cannot show."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, create_map, explode, lit, sqrt

from tillroll.functions.dates import is_weekend
from tillroll.operators.reshape import aggregate_per_column, drop_null_rows
from tillroll.sources.scratch import materialise

RATING_TERMS = ["unit_price", "quantity", "total", "hour", "is_weekend", "is_holiday"]
RATING_SCALE = (1, 10)
# Relative singular value cutoff below which standardised terms are treated as collinear.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_ratings(sales: DataFrame) -> DataFrame:
    """Fit a regression on ratings within ``RATING_SCALE``. Expects prepared sales with holiday flags."""
    flags = {
        "is_weekend": is_weekend("sale_date").cast("int"),
        "is_holiday": col("is_holiday").cast("int"),
    }
    return fit_least_squares(
        sales.filter(col("rating").between(*RATING_SCALE)).withColumns(flags),
        RATING_TERMS,
        "rating",
    )


def fit_least_squares(df: DataFrame, terms: Sequence[str], target: str) -> DataFrame:
    """Fit ordinary least squares and return each ``term`` with its ``coefficient``, ``n_rows`` and ``rmse``.

    Spark computes the means and centred cross products; only that small system is solved on the driver. Constant
    terms get a coefficient of 0, and collinear terms share their effect. Rows with a null term or target are
    dropped, and the result is empty if no rows remain.
    """
    numeric_df = df.select(*(col(name).cast("double") for name in (*terms, target)))
    # Materialise the numeric columns so the next three passes do not re-parse dates and times.
    training_df = drop_null_rows(materialise(numeric_df, "training"), *terms, target)
    stats_df = aggregate_per_column(
        training_df,
        training_df.columns,
        mean="coalesce(avg({0}), 0)",
        varies="min({0}) < max({0})",
    )
    stats = {row.column_name: row for row in stats_df.collect()}
    centred = {name: col(name) - row.mean for name, row in stats.items()}

    varying_terms = [term for term in terms if stats[term].varies]
    slopes = dict.fromkeys(terms, 0.0)
    if varying_terms:
        slopes.update(
            zip(
                varying_terms,
                _solve_normal_equations(
                    training_df,
                    [centred[term] for term in varying_terms],
                    centred[target],
                ),
            )
        )
    intercept = stats[target].mean - sum(
        slope * stats[term].mean for term, slope in slopes.items()
    )

    residual = centred[target] - sum(
        centred[term] * slope for term, slope in slopes.items()
    )
    coefficients = create_map(
        *(
            lit(item)
            for pair in {"intercept": intercept, **slopes}.items()
            for item in pair
        )
    )
    metrics = training_df.agg(
        count("*").alias("n_rows"), sqrt(avg(residual**2)).alias("rmse")
    )
    return metrics.filter("n_rows > 0").select(
        explode(coefficients).alias("term", "coefficient"), "n_rows", "rmse"
    )


def _solve_normal_equations(
    df: DataFrame, terms: Sequence[Column], target: Column
) -> list[float]:
    """Solve the standardised normal equations for the slopes. The terms and target must be centred."""
    sums = array(
        *(array(*(F.sum(term * other) for other in (*terms, target))) for term in terms)
    )
    cross_products = np.array(df.agg(sums).first()[0])
    norms = np.sqrt(np.diagonal(cross_products))
    xtx = cross_products[:, :-1] / np.outer(norms, norms)
    xty = cross_products[:, -1] / norms
    return (
        np.linalg.lstsq(xtx, xty, rcond=_COLLINEARITY_TOLERANCE)[0] / norms
    ).tolist()
