"""Exact deduplication by most-significant-digit radix partitioning.

Texts are first grouped by length. Each level splits every group by the next chunk of bytes, then drops that chunk.
A text is resolved once it is unique or fully consumed, so duplicates are compared byte for byte without relying on
a hash. Most texts are resolved at the first level. The chunk size grows quickly, so long duplicates need few levels.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    spark_partition_id,
    struct,
    substr,
    substring,
    when,
)

from tillroll.llm.tasks import TEXTS_PER_SALT, store
from tillroll.operators.joins import left_join_salted

FIRST_CHUNK_BYTES = 48
CHUNK_GROWTH_FACTOR = 64
MAX_CHUNK_BYTES = 1 << 20
_RESULT_COLUMNS = ("keep_id", "group_size", "kept")
# Matches any run of ASCII whitespace except a single space, which needs no replacement.
_IRREGULAR_WHITESPACE = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"


def normalise_whitespace(column: str) -> Column:
    """Collapse each run of ASCII whitespace to a single space. Null becomes the empty string."""
    return regexp_replace(coalesce(column, lit("")), _IRREGULAR_WHITESPACE, " ")


def find_exact_duplicates(
    docs: DataFrame,
    first_chunk_bytes: int = FIRST_CHUNK_BYTES,
    growth_factor: int = CHUNK_GROWTH_FACTOR,
) -> DataFrame:
    """Return every row of ``docs`` with ``text`` dropped and keep_id, group_size and kept appended.

    Exactly one row in each group of identical texts is marked as kept: the one with the smallest doc_id, with ties
    broken arbitrarily and nulls ordered last. A null text equals the empty string, and input columns with the same
    name as a result column are replaced.
    """
    if first_chunk_bytes < 1 or growth_factor < 1:
        raise ValueError("digits must be at least one byte wide")
    passthrough_cols = [
        f"`{name.replace('`', '``')}`"
        for name in docs.columns
        if name.lower() not in ("text", *_RESULT_COLUMNS)
    ]
    text_bytes = coalesce(col("text").cast("binary"), lit(b""))
    pending = docs.select(
        struct(*passthrough_cols).alias("document"), text_bytes.alias("rest")
    )
    pending = pending.withColumns(
        {"group": length("rest"), "row": lit(None).cast("bigint")}
    )

    resolved, chunk_bytes = [], first_chunk_bytes
    while not resolved or not pending.isEmpty():
        level_df = _split_groups(pending, chunk_bytes)
        resolved.append(
            level_df.filter("group IS NULL").select("document.*", *_RESULT_COLUMNS)
        )
        pending = level_df.filter("group IS NOT NULL")
        chunk_bytes = min(chunk_bytes * growth_factor, MAX_CHUNK_BYTES)
    return reduce(DataFrame.union, resolved)


def _split_groups(df: DataFrame, chunk_bytes: int) -> DataFrame:
    """Split each group by the next ``chunk_bytes`` bytes.

    Resolved rows get their final results; the others get a new group and their remaining bytes. Row ids are assigned
    on materialisation, to distinguish identical rows. The initial input has no row ids yet, so duplicates that are
    fully consumed at the first level are resolved at the second.
    """
    chunk = substring("rest", 1, chunk_bytes)
    suffix = substr("rest", lit(chunk_bytes + 1))
    chunked = df.select(
        "document", "row", "group", chunk.alias("digit"), suffix.alias("rest")
    )
    subgroups = chunked.groupBy("group", "digit").agg(
        count("*").alias("members"),
        F.min("document.doc_id").alias("first_id"),
        coalesce(min_by("row", "document.doc_id"), F.min("row")).alias("first_row"),
    )
    candidate_groups = store(
        subgroups.filter("members > 1").withColumn(
            "branch", monotonically_increasing_id()
        ),
        "branches",
    )
    salt_source = struct("document.doc_id", "row", spark_partition_id())
    joined = left_join_salted(
        chunked, candidate_groups, ["group", "digit"], salt_source, TEXTS_PER_SALT
    )

    is_unique = col("branch").isNull()
    is_pending = ~is_unique & ((length("rest") > 0) | col("row").isNull())
    level_df = joined.select(
        "document",
        when(is_unique, col("document.doc_id"))
        .otherwise(col("first_id"))
        .alias("keep_id"),
        coalesce("members", lit(1)).alias("group_size"),
        (is_unique | (col("row") == col("first_row"))).alias("kept"),
        when(is_pending, col("branch")).alias("group"),
        when(is_pending, col("rest")).alias("rest"),
        monotonically_increasing_id().alias("row"),
    )
    return store(level_df, "radix-level")
