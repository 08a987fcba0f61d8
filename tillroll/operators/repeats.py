"""Detection of duplicate batches, such as files or loads, whose rows all appear in earlier batches."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    explode,
    lit,
    md5,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from tillroll.operators.joins import left_join_lookup, left_join_salted
from tillroll.sources.scratch import materialise


def row_hash(df: DataFrame, columns: Iterable[str]) -> Column:
    """Return a 128-bit hash to shuffle in place of the row. As in grouping, null equals null and -0.0 equals 0.0."""
    double_columns = {name for name, dtype in df.dtypes if dtype == "double"}
    values = struct(
        *(
            (col(name) + 0.0).alias(name) if name in double_columns else name
            for name in columns
        )
    )
    return unhex(md5(to_json(values)))


def find_duplicate_batches(
    df: DataFrame, batch_column: str, columns: Iterable[str]
) -> DataFrame:
    """Return the batches in which every row matches, on ``columns``, a row from a batch that sorts earlier.

    Each has ``n_rows``, ``n_origins`` (the number of batches where its rows first appeared) and ``first_origin``.
    Rows are counted per hash and batch before the join, and batches are never compared pairwise.
    """
    counts = materialise(
        df.groupBy(row_hash(df, columns).alias("digest"), batch_column).count(),
        "row-digests",
    )
    origins = counts.groupBy("digest").agg(F.min(batch_column).alias("origin"))
    batches = left_join_salted(counts, origins, "digest", batch_column).groupBy(
        batch_column
    )
    batch_stats = batches.agg(
        F.min("origin").alias("first_origin"),
        count_distinct("origin").alias("n_origins"),
        F.sum("count").alias("n_rows"),
        F.max("origin").alias("last_origin"),
    )
    return batch_stats.filter(col("last_origin") < col(batch_column)).drop(
        "last_origin"
    )


def find_candidate_duplicate_batches(
    df: DataFrame, batch_column: str, columns: Sequence[str], row_id: str
) -> DataFrame:
    """Return a superset of the batches from :func:`find_duplicate_batches`. With few batches, no rows are shuffled.

    A single new row rules a batch out. Each batch's minimum and maximum row hashes are looked up in earlier
    batches, and it remains a candidate only if both are found.
    """
    hashed = df.select(batch_column, row_id, xxhash64(*columns).alias("hash"))
    hash_bounds = hashed.groupBy(batch_column).agg(
        array(F.min("hash"), F.max("hash")).alias("ends")
    )
    probes = materialise(
        hash_bounds.select(batch_column, explode("ends").alias("hash")), "probes"
    )
    probe_hashes = probes.select("hash", lit(True).alias("wanted")).distinct()
    matched = left_join_lookup(hashed, probe_hashes, "hash", row_id).filter("wanted")
    origins = matched.groupBy("hash").agg(F.min(batch_column).alias("origin"))
    batches = (
        probes.join(origins, "hash")
        .groupBy(batch_column)
        .agg(F.max("origin").alias("last_origin"))
    )
    return batches.filter(col("last_origin") < col(batch_column)).select(batch_column)
