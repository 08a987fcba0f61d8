"""Deduplication and upserts for keyed tables. The last write replaces the whole row, and keys are null-safe."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_and,
    bool_or,
    col,
    collect_set,
    expr,
    lit,
    max_by,
    shiftright,
    size,
    struct,
    when,
)

from tillroll.operators.joins import can_broadcast, join_null_safe, with_join_hint
from tillroll.operators.reshape import union_labelled
from tillroll.sources.scratch import materialise

# A bitmask and its block id take 16 bytes.
MAX_BROADCAST_MASKS = 2_000_000


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key. Nulls sort lowest.

    Uses an aggregate rather than a window, so each task shuffles at most one row per key.
    """
    values = struct(*(name for name in df.columns if name not in keys))
    latest = df.groupBy(*keys).agg(max_by(values, struct(*order_by)).alias("_latest"))
    return latest.select(
        *(name if name in keys else f"_latest.`{name}`" for name in df.columns)
    )


def smallest(value: Column) -> Column:
    """Return a ``min`` aggregate for strings or structs, for use when each task sees only a few groups.

    On its own, such a ``min`` makes Spark sort all rows. Adding a no-op ``collect_set`` forces hash aggregation.
    """
    return when(size(collect_set(lit(None).cast("int"))) == 0, F.min(value))


def latest_version_per_key(
    df: DataFrame, keys: Sequence[str], write_order_column: str = "write_seq"
) -> DataFrame:
    """Return the row with the highest ``_version`` for each key, breaking ties by the latest write."""
    return latest_per_key(df, keys, ["_version", write_order_column])


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the batch plus the unmatched target rows. Both inputs must have at most one row per key.

    The batch is read more than once, so it should be materialised. If it is small, the target is not shuffled.
    """
    return join_null_safe(
        target, with_join_hint(batch.select(*keys)), keys, "left_anti"
    ).unionByName(batch)


def upsert_outcomes(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return every key with its :func:`upsert` ``outcome``: inserted, updated or kept."""
    labelled_keys = union_labelled(
        {"target": target.select(*keys), "batch": batch.select(*keys)}, "_side"
    )
    in_batch = col("_side") == "batch"
    outcome = (
        when(bool_and(in_batch), "inserted")
        .when(bool_or(in_batch), "updated")
        .otherwise("kept")
    )
    return labelled_keys.groupBy(*keys).agg(outcome.alias("outcome"))


def exclude_ids(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Return the rows whose integer ``key`` is not in ``ids``.

    Each block of 64 consecutive ids is packed into one bitmask, so millions can be excluded without shuffling ``df``.
    """
    block = shiftright(key, 6)
    bit = expr(f"shiftleft(1L, int(`{key}` & 63))")
    masks = materialise(
        ids.groupBy(block.alias("_block")).agg(bit_or(bit).alias("_mask")), "masks"
    )
    hinted_masks = masks.hint(
        "broadcast" if can_broadcast(masks, MAX_BROADCAST_MASKS) else "merge"
    )
    return df.join(
        hinted_masks,
        (block == col("_block")) & (bit.bitwiseAND(col("_mask")) != 0),
        "left_anti",
    )
