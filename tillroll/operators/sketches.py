"""Mergeable, bounded-size sketches with two-stage aggregation.

In a single-stage aggregation, one task merges a group's sketches from every scan task. On a large table that is
too much input for one task, so the sketches are first merged in intermediate buckets.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

MERGE_BUCKETS = 512
# 2^14 registers give distinct counts a standard error below 1%, at 8 KB per sketch.
REGISTER_BITS = 14
# Tracking 10,000 values keeps the error in any value's count below 0.035% of the total count.
TRACKED_VALUES = 10_000


class Sketch(NamedTuple):
    """A partial aggregate over rows, and a function that builds the merge aggregate from the partial's column name."""

    of_rows: Column
    merged: Callable[[str], Column]


def aggregate_sketches(
    df: DataFrame, keys: Sequence[str], sketches: Mapping[str, Sketch]
) -> DataFrame:
    """Aggregate in two stages and return one row per group, with a column for each named sketch."""
    bucket = pmod(spark_partition_id(), lit(MERGE_BUCKETS)).alias("_lane")
    partials = df.groupBy(*keys, bucket).agg(
        *(sketch.of_rows.alias(name) for name, sketch in sketches.items())
    )
    return partials.groupBy(*keys).agg(
        *(sketch.merged(name).alias(name) for name, sketch in sketches.items())
    )


def sketch_columns(
    df: DataFrame, columns: Sequence[str], **sketches: Callable[[Column], Sketch]
) -> DataFrame:
    """Sketch multiple columns in one scan and return one row per ``column_name``, even for empty input."""
    named_sketches = {
        f"{alias}_{position}": sketch(col(f"`{column}`"))
        for position, column in enumerate(columns)
        for alias, sketch in sketches.items()
    }
    column_structs = (
        struct(
            lit(column).alias("column_name"),
            *(col(f"{alias}_{position}").alias(alias) for alias in sketches),
        )
        for position, column in enumerate(columns)
    )
    # Merging zero frequent-item sketches fails. Grouping by a constant key lets empty partitions skip the merge,
    # and an extra all-null row ensures the group exists even for empty input.
    padded = df.unionByName(
        df.sparkSession.range(1, numPartitions=1).drop("id"), allowMissingColumns=True
    )
    merged = aggregate_sketches(
        padded.withColumn("_all", lit(True)), ["_all"], named_sketches
    )
    return merged.select(inline(array(*column_structs)))


def value_count(value: Column) -> Sketch:
    """Build a mergeable, exact count of non-null values."""
    return Sketch(count(value), lambda name: coalesce(F.sum(name), lit(0)))


def distinct_values(value: Column) -> Sketch:
    """Build a HyperLogLog sketch of non-null values. They are hashed first because the sketch skips empty strings."""
    return Sketch(
        hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), REGISTER_BITS),
        hll_union_agg,
    )


def most_frequent(value: Column) -> Sketch:
    """Estimate the most frequent ``item`` and its ``count``; null if all counts are below the sketch's error bound."""
    counters = call_function("approx_top_k_accumulate", value, lit(TRACKED_VALUES))

    def merge(name: str) -> Column:
        top_two_sql = (
            f"approx_top_k_estimate(approx_top_k_combine({name}, {TRACKED_VALUES}), 2)"
        )
        return expr(f"get(filter({top_two_sql}, entry -> entry.item IS NOT NULL), 0)")

    return Sketch(counters, merge)


def quantile_sketch(
    value: Column, probabilities: Sequence[float], rank_error: float
) -> Sketch:
    """Estimate an array of quantiles at the given probabilities; null if there are no values.

    The KLL sketch is sized so that ``rank_error`` is about seven standard errors.
    """
    sketch_size = math.ceil(8 / rank_error)

    def merge(name: str) -> Column:
        sketch = kll_merge_agg_double(name, sketch_size)
        estimates = kll_sketch_get_quantile_double(sketch, lit(list(probabilities)))
        return when(kll_sketch_get_n_double(sketch) > 0, estimates)

    return Sketch(kll_sketch_agg_double(value.cast("double"), sketch_size), merge)
