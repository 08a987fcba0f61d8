"""Means, cross products and correlations of column pairs, computed over pairwise-complete rows."""

from collections.abc import Iterable, Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    inline,
    lit,
    signum,
    sqrt,
    try_divide,
    when,
)

from tillroll.sources.scratch import materialise

# A row's null pattern is encoded in a 64-bit integer, one bit per column.
MAX_COLUMNS = 62


def pairwise_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute moments for every ordered pair ``col_a``, ``col_b``, including pairs with no complete rows.

    Returns ``n_pairs``, ``mean_a``, ``mean_b``, the centred sums ``sum_aa``, ``sum_bb`` and ``sum_ab``, and
    ``both_vary``, an exact check that neither column is constant over the pair's complete rows.

    Rows are grouped by null pattern. Two scans compute each group's means and then its centred cross products,
    which avoids shuffling rows, replicating them per pair, or losing precision when the mean is large relative to
    the variance. Each pair's statistics are pooled from the groups where both columns are non-null.
    """
    if len(columns) > MAX_COLUMNS:
        raise ValueError(f"at most {MAX_COLUMNS} columns can be paired")
    indices = range(len(columns))
    upper_triangle = list(combinations_with_replacement(indices, 2))
    offsets = {pair: position for position, pair in enumerate(upper_triangle)}
    pairs = inline(
        _array_expr(
            f"struct({a} AS a, {b} AS b, {offsets[a, a]} AS aa, {offsets[b, b]} AS bb, {offsets[min(a, b), max(a, b)]} AS ab)"
            for a, b in product(indices, indices)
        )
    )

    pattern_moments = _moments_by_null_pattern(df, columns, upper_triangle)
    pair_moments = pattern_moments.select("*", pairs).filter(
        "means[a] IS NOT NULL AND means[b] IS NOT NULL"
    )
    pair_window = Window.partitionBy("a", "b")
    n_pairs = F.sum("n").over(pair_window)
    means = {
        f"mean_{side}": F.sum(expr(f"n * means[{side}]")).over(pair_window) / n_pairs
        for side in "ab"
    }
    pooled = (
        pair_moments.withColumns(means)
        .groupBy("a", "b", "mean_a", "mean_b")
        .agg(
            expr("sum(n) AS n_pairs"),
            expr(
                "sum(products[aa] + n * (means[a] - mean_a) * (means[a] - mean_a)) AS sum_aa"
            ),
            expr(
                "sum(products[bb] + n * (means[b] - mean_b) * (means[b] - mean_b)) AS sum_bb"
            ),
            expr(
                "sum(products[ab] + n * (means[a] - mean_a) * (means[b] - mean_b)) AS sum_ab"
            ),
            expr(
                "min(lows[a]) < max(highs[a]) AND min(lows[b]) < max(highs[b]) AS both_vary"
            ),
        )
    )

    names = lit(list(columns))
    all_pairs = df.sparkSession.range(1, numPartitions=1).select(pairs)
    named_pairs = all_pairs.select(
        "a", "b", get(names, "a").alias("col_a"), get(names, "b").alias("col_b")
    )
    return (
        named_pairs.join(pooled, ["a", "b"], "left")
        .drop("a", "b")
        .fillna({"n_pairs": 0, "both_vary": False})
    )


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation for every ordered pair of columns; null where either is constant."""
    coefficient = try_divide("sum_ab", sqrt("sum_aa") * sqrt("sum_bb"))
    clamped = when(F.abs(coefficient) > 1, signum(coefficient)).otherwise(coefficient)
    correlation = when(
        col("both_vary"), when(col("col_a") == col("col_b"), 1.0).otherwise(clamped)
    )
    return pairwise_moments(df, columns).select(
        "col_a", "col_b", "n_pairs", correlation.alias("correlation")
    )


def _moments_by_null_pattern(
    df: DataFrame, columns: Sequence[str], pairs: Sequence[tuple[int, int]]
) -> DataFrame:
    """Compute ``n`` and the ``means``, ``lows``, ``highs`` and pairwise ``products`` arrays per null pattern."""
    indices = range(len(columns))
    mask_sql = " | ".join(
        f"if(`{name}` IS NULL, 0L, {1 << i}L)" for i, name in enumerate(columns)
    )
    values = df.selectExpr(
        f"{mask_sql} AS presence", *(f"double(`{columns[i]}`) AS x{i}" for i in indices)
    )
    stats = values.groupBy("presence").agg(
        count("*").alias("n"),
        _array_expr(f"avg(x{i})" for i in indices).alias("means"),
        _array_expr(f"min(x{i})" for i in indices).alias("lows"),
        _array_expr(f"max(x{i})" for i in indices).alias("highs"),
    )
    stats = materialise(stats, "centres")

    centred = values.join(stats, "presence").selectExpr(
        "presence", *(f"coalesce(x{i} - means[{i}], 0) AS x{i}" for i in indices)
    )
    cross_products = centred.groupBy("presence").agg(
        _array_expr(f"sum(x{a} * x{b})" for a, b in pairs).alias("products")
    )
    return cross_products.join(stats, "presence")


def _array_expr(elements: Iterable[str]) -> Column:
    return expr(f"array({', '.join(elements)})")
