"""Quantiles and box plot statistics for groups of any size. Rows with a null key or value are excluded.

Spark's exact ``percentile`` holds a group's values in one task's memory. This module instead counts each distinct
value, range-partitions the counts, and computes cumulative counts only in partitions that contain a target rank.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, get, greatest, least, when

from tillroll.operators import sketches
from tillroll.operators.ordering import RANGE_ID_COLUMN, range_partition_and_sort
from tillroll.operators.reshape import drop_null_rows
from tillroll.sources.scratch import materialise

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
WHISKER_IQR_MULTIPLIER = 1.5
FENCE_TOLERANCE = 1e-9


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return one column per named probability p, interpolated at rank p(n-1) of each group's n sorted values."""
    counts = _sorted_value_counts(df, keys, value_column)
    return _interpolate_quantiles(
        counts, _rank_bounds(counts, keys), keys, value_column, probabilities
    )


def box_stats(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Compute exact quartiles per group, with whiskers at the most extreme values within 1.5 IQR of the box."""
    counts = _sorted_value_counts(df, keys, value_column)
    bounds = _rank_bounds(counts, keys)
    quartiles = _interpolate_quantiles(counts, bounds, keys, value_column, QUARTILES)
    # Include the range id in the join key so a large group stays spread across partitions.
    range_quartiles = materialise(
        bounds.select(*keys, RANGE_ID_COLUMN).join(quartiles, list(keys)), "quartiles"
    )
    return _aggregate_whiskers(
        counts.join(range_quartiles, [*keys, RANGE_ID_COLUMN]), keys, value_column
    )


def approx_box_stats(
    df: DataFrame, keys: Sequence[str], value_column: str, rank_error: float
) -> DataFrame:
    """Estimate quartiles from sketches without shuffling raw values. Whiskers are exact given those quartiles."""
    non_null_df = drop_null_rows(df, *keys, value_column).select(*keys, value_column)
    aggregates = {
        "n_values": sketches.value_count(col(value_column)),
        "box": sketches.quantile_sketch(
            col(value_column), list(QUARTILES.values()), rank_error
        ),
    }
    estimates = (
        get("box", position).alias(name) for position, name in enumerate(QUARTILES)
    )
    quartiles = sketches.aggregate_sketches(non_null_df, keys, aggregates).select(
        *keys, "n_values", *estimates
    )
    return _aggregate_whiskers(
        non_null_df.join(materialise(quartiles, "quartiles"), list(keys)),
        [*keys, "n_values"],
        value_column,
    )


def _sorted_value_counts(
    df: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    counts = (
        drop_null_rows(df, *keys, value_column)
        .groupBy(*keys, value_column)
        .agg(count("*").alias("_n"))
    )
    return range_partition_and_sort(counts, [*keys, value_column])


def _rank_bounds(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rank interval ``[_start, _end)`` per group and partition, and the group's maximum rank ``_last``."""
    group_window = Window.partitionBy(*keys)
    end = F.sum("_size").over(group_window.orderBy(RANGE_ID_COLUMN))
    sizes = counts.groupBy(*keys, RANGE_ID_COLUMN).agg(F.sum("_n").alias("_size"))
    bounds = {
        "_start": end - col("_size"),
        "_end": end,
        "_last": F.sum("_size").over(group_window) - 1,
    }
    return materialise(sizes.withColumns(bounds), "spans")


def _interpolate_quantiles(
    counts: DataFrame,
    bounds: DataFrame,
    keys: Sequence[str],
    value_column: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    ranks = {
        name: col("_last") * probability for name, probability in probabilities.items()
    }
    start = col("_start")
    end = col("_end")
    cumulative_count = col("_reached")
    has_target_rank = reduce(
        operator.or_, ((rank > start - 1) & (rank < end) for rank in ranks.values())
    )
    range_window = Window.partitionBy(*keys, RANGE_ID_COLUMN).orderBy(value_column)
    candidates = counts.join(bounds.filter(has_target_rank), [*keys, RANGE_ID_COLUMN])
    candidates = candidates.withColumn(
        "_reached", start + F.sum("_n").over(range_window)
    )

    def interpolate_at(rank: Column) -> Column:
        lower = F.min(when(cumulative_count > floor(rank), col(value_column)))
        upper = F.min(when(cumulative_count > ceil(rank), col(value_column)))
        return lower + (upper.cast("double") - lower) * (rank - floor(rank))

    quantiles = (interpolate_at(rank).alias(name) for name, rank in ranks.items())
    return candidates.groupBy(*keys, "_last").agg(*quantiles).drop("_last")


def _aggregate_whiskers(
    df: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Compute whiskers per group from values joined to their quartiles. A whisker never ends inside the box."""
    q1 = col("q1")
    q3 = col("q3")
    value = col(value_column)
    fence_distance = (q3 - q1) * WHISKER_IQR_MULTIPLIER + FENCE_TOLERANCE
    inlier = when(value.between(q1 - fence_distance, q3 + fence_distance), value)
    stats = df.groupBy(*keys, *QUARTILES).agg(
        least(F.min(inlier), q1).alias("whisker_low"),
        greatest(F.max(inlier), q3).alias("whisker_high"),
    )
    return stats.select(*keys, "whisker_low", *QUARTILES, "whisker_high")
