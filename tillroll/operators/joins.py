"""Join helpers for null keys, skewed keys and missing groups."""

import json
import math
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    equal_null,
    explode,
    from_json,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillroll.operators.reshape import drop_null_rows
from tillroll.sources.scratch import materialise

MAX_BROADCAST_ROWS = 50_000
ROWS_PER_SALT = 50_000
GROUPS_PER_TASK = 250_000
SALT_COLUMN = "_salt"
SALT_COUNT_COLUMN = "_salts"
_SAMPLES_PER_SALT = 50


def can_broadcast(stored: DataFrame, max_rows: int | None = None) -> bool:
    """Return whether broadcasts are enabled and a narrow, materialised table is within the row limit.

    Spark estimates from file size, and sorted keys compress so well that millions of them can look small.
    """
    enabled = not stored.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return enabled and stored.count() <= (
        MAX_BROADCAST_ROWS if max_rows is None else max_rows
    )


def with_join_hint(stored: DataFrame) -> DataFrame:
    """Hint a broadcast join for a materialised table if :func:`can_broadcast` allows it, else a sort-merge join."""
    return stored.hint("broadcast" if can_broadcast(stored) else "merge")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join on identically named key columns using null-safe equality."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        operator.and_, (equal_null(key, alias) for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


@dataclass(frozen=True)
class HotKeys:
    """Skewed keys with too many rows for one task. ``shares`` maps each key hash to its number of salt buckets.

    Hot keys are detected by sampling, which affects partition balance but never the result. The most frequent
    ``MAX_BROADCAST_ROWS`` keys are tracked, so any key cut off by that limit holds at most one in that many rows.
    """

    keys: Sequence[str]
    shares: Mapping[int, int]

    @classmethod
    def find(
        cls, df: DataFrame, keys: Sequence[str], rows_per_salt: int = ROWS_PER_SALT
    ) -> "HotKeys":
        sample = df.select(*keys).sample(
            min(1.0, _SAMPLES_PER_SALT / rows_per_salt), seed=0
        )
        n_salts = least(
            ceil(count("*") / _SAMPLES_PER_SALT), lit(4 * shuffle_partitions(df))
        )
        hot_keys = (
            sample.groupBy(xxhash64(*keys))
            .agg(n_salts.alias(SALT_COUNT_COLUMN))
            .filter(col(SALT_COUNT_COLUMN) > 1)
        )
        return cls(
            keys,
            dict(
                hot_keys.orderBy(desc(SALT_COUNT_COLUMN))
                .limit(MAX_BROADCAST_ROWS)
                .collect()
            ),
        )

    def deal(self, df: DataFrame, row_id: Column | str) -> DataFrame:
        """Add the key's bucket count as ``SALT_COUNT_COLUMN`` and a salt hashed from ``row_id`` as ``SALT_COLUMN``."""
        return self._with_salts(df).withColumn(
            SALT_COLUMN, pmod(xxhash64(row_id), SALT_COUNT_COLUMN)
        )

    def left_join(
        self, df: DataFrame, lookup: DataFrame, row_id: Column | str
    ) -> DataFrame:
        """Left join by shuffling on key and salt, replicating a hot key's lookup rows across its salt buckets."""
        if not self.shares:
            return df.join(lookup.hint("merge"), list(self.keys), "left")
        replicated = self._with_salts(lookup).withColumn(
            SALT_COLUMN, explode(sequence(lit(0), col(SALT_COUNT_COLUMN) - 1))
        )
        salted = self.deal(df, row_id).drop(SALT_COUNT_COLUMN)
        return salted.join(
            replicated.drop(SALT_COUNT_COLUMN).hint("merge"),
            [*self.keys, SALT_COLUMN],
            "left",
        ).drop(SALT_COLUMN)

    def _with_salts(self, df: DataFrame) -> DataFrame:
        if not self.shares:
            return df.withColumn(SALT_COUNT_COLUMN, lit(1))
        salt_counts = from_json(lit(json.dumps(self.shares)), "map<string, bigint>")
        hot_keys = df.sparkSession.range(1).select(
            explode(salt_counts).alias("_hash", SALT_COUNT_COLUMN)
        )
        joined = df.join(
            broadcast(hot_keys),
            xxhash64(*self.keys) == col("_hash").cast("bigint"),
            "left",
        )
        return joined.withColumn(
            SALT_COUNT_COLUMN, coalesce(SALT_COUNT_COLUMN, lit(1))
        ).drop("_hash")


def left_join_salted(
    df: DataFrame,
    lookup: DataFrame,
    key: str | Sequence[str],
    row_id: Column | str,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Left join a lookup that is too large to broadcast, salting hot keys (including null) by ``row_id``."""
    keys = [key] if isinstance(key, str) else key
    return HotKeys.find(df, keys, rows_per_salt).left_join(df, lookup, row_id)


def left_join_lookup(
    df: DataFrame, stored: DataFrame, key: str | Sequence[str], row_id: Column | str
) -> DataFrame:
    """Left join a narrow, materialised lookup, broadcasting if its row count allows and salting otherwise."""
    if not can_broadcast(stored):
        return left_join_salted(df, stored, key, row_id)
    return df.join(
        broadcast(stored), key if isinstance(key, str) else list(key), "left"
    )


def fill_missing_groups(
    groups: DataFrame, first_key: str, second_key: str, zeros: Sequence[str]
) -> DataFrame:
    """Expand a report grouped by two keys to every combination of their non-null values.

    Rows of ``groups`` with one null key only contribute the other key's value. Added rows have 0 in the ``zeros``
    columns and null elsewhere. The Cartesian product of distinct values is built in blocks, so the work is
    proportional to the output size and no task holds all values of either key.
    """
    groups, n_blocks = materialise(groups, "groups"), shuffle_partitions(groups)
    first_values = drop_null_rows(groups.select(first_key), first_key).distinct()
    second_values = drop_null_rows(groups.select(second_key), second_key).distinct()
    grid = first_values.withColumn(
        "_block", explode(sequence(lit(0), lit(n_blocks - 1)))
    ).join(
        second_values.withColumn("_block", pmod(F.hash(second_key), lit(n_blocks))),
        "_block",
    )
    return (
        grid.drop("_block")
        .join(groups, [first_key, second_key], "left")
        .fillna(0, list(zeros))
    )


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(df: DataFrame, groups_per_row: int = 1) -> int:
    """Estimate the task count for a high-cardinality aggregation of a materialised DataFrame.

    Targets about ``GROUPS_PER_TASK`` groups per task. Spark sizes tasks by compressed shuffle bytes, but the
    aggregation hash table is dozens of times larger.
    """
    n_tasks = math.ceil(df.count() * groups_per_row / GROUPS_PER_TASK)
    return max(n_tasks, df.sparkSession.sparkContext.defaultParallelism)
