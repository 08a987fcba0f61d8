"""Global row numbers and running totals without moving all rows to a single partition."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from tillroll.sources.scratch import materialise

RANGE_ID_COLUMN = "_range"
_ROW_INDEX_COLUMN = "_row"


def range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort rows into range partitions of similar size and add the partition id as ``RANGE_ID_COLUMN``.

    There are at most ``spark.sql.shuffle.partitions`` partitions. Spark samples to choose their boundaries, so the
    result is materialised: every later read and task retry must see the same partitioning.
    """
    return materialise(
        df.orderBy(*order_by).withColumn(RANGE_ID_COLUMN, spark_partition_id()),
        "ranges",
    )


def with_sequence(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str, start: int = 1
) -> DataFrame:
    """Add a gapless sequence number beginning at ``start``. ``order_by`` must have no ties.

    Each partition numbers its own rows, offset by the row count of the preceding partitions. A skewed leading sort
    key is split across partitions by the remaining keys.
    """
    return positions_to_sequence(
        materialise(with_partition_positions(df.orderBy(*order_by)), "sequence"),
        output_column,
        start,
    )


def with_partition_positions(sorted_df: DataFrame) -> DataFrame:
    """Add each row's partition id and row index. Materialise the result before :func:`positions_to_sequence`."""
    return sorted_df.withColumns(
        {
            RANGE_ID_COLUMN: spark_partition_id(),
            _ROW_INDEX_COLUMN: monotonically_increasing_id(),
        }
    )


def positions_to_sequence(
    df: DataFrame, output_column: str, start: int = 1
) -> DataFrame:
    """Replace materialised partition positions with a gapless sequence number beginning at ``start``."""
    # Collects only one row per partition, regardless of input size.
    partition_stats = (
        df.groupBy(RANGE_ID_COLUMN).agg(F.min(_ROW_INDEX_COLUMN), count("*")).collect()
    )

    offsets = [0] * (
        max((row[RANGE_ID_COLUMN] for row in partition_stats), default=0) + 1
    )
    next_number = start
    for range_id, first_index, n_rows in sorted(partition_stats):
        offsets[range_id] = next_number - first_index
        next_number += n_rows
    return df.withColumn(
        output_column, _lookup_by_range(offsets) + col(_ROW_INDEX_COLUMN)
    ).drop(RANGE_ID_COLUMN, _ROW_INDEX_COLUMN)


def with_running_total(
    df: DataFrame,
    order_by: Sequence[Column | str],
    value_column: str,
    output_column: str,
) -> DataFrame:
    """Add the inclusive running total of an integer column. ``order_by`` must have no ties."""
    sorted_df = range_partition_and_sort(df, order_by)
    # Collects only one row per partition, regardless of input size.
    totals = dict(sorted_df.groupBy(RANGE_ID_COLUMN).agg(F.sum(value_column)).collect())
    offsets = list(
        accumulate(
            (totals.get(range_id, 0) for range_id in range(max(totals, default=0))),
            initial=0,
        )
    )
    local_total = F.sum(value_column).over(
        Window.partitionBy(RANGE_ID_COLUMN).orderBy(*order_by)
    )
    return sorted_df.withColumn(
        output_column, _lookup_by_range(offsets) + local_total
    ).drop(RANGE_ID_COLUMN)


def _lookup_by_range(offsets: list[int]) -> Column:
    return get(from_json(lit(json.dumps(offsets)), "array<bigint>"), RANGE_ID_COLUMN)
