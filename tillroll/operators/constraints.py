"""Primary key, foreign key and not-null checks. Parquet enforces no constraints, so tables are audited instead.

Key counts are aggregated before any join, so a hot key is shuffled as one row per task.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnull, lit, when

from tillroll.functions.amounts import sum_or_zero
from tillroll.operators.reshape import aggregate_per_column, drop_null_rows
from tillroll.schema import TableSpec


def find_primary_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return duplicate or null primary key values as a string ``key_value`` with ``n_rows``."""
    return _format_key_counts(
        _count_by_key(df, key).filter((col("n_rows") > 1) | isnull(key)), key
    )


def find_orphan_keys(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return foreign key values with no parent as a string ``key_value`` with ``n_rows``. Null keys are ignored."""
    counts = _count_by_key(drop_null_rows(child, key), key)
    # The counts are already partitioned by key, so a broadcast would save nothing. Avoid an anti join because
    # Spark would push it below the aggregation and shuffle every row of a hot key to one task.
    parent_keys = parent.select(key, lit(True).alias("_found")).hint("merge")
    return _format_key_counts(
        counts.join(parent_keys, key, "left").filter(isnull("_found")), key
    )


def find_orphan_rows(
    child: DataFrame, parents: Mapping[str, DataFrame], id_columns: Sequence[str]
) -> DataFrame:
    """Return ``id_columns``, ``key_column`` and ``key_value`` for each orphaned foreign key in each child row.

    ``parents`` maps each foreign key to a table with one row per key. The child is scanned once for all keys.
    """
    orphan_exprs = []
    for key, parent in parents.items():
        match_flag = f"_found_{key}"
        child = child.join(parent.select(key, lit(True).alias(match_flag)), key, "left")
        orphan_exprs.append(
            when(isnull(match_flag), col(key).cast("string")).alias(key)
        )
    unpivoted = child.select(*id_columns, *orphan_exprs).unpivot(
        list(id_columns), list(parents), "key_column", "key_value"
    )
    return drop_null_rows(unpivoted, "key_value")


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with ``column_name``, ``n_nulls`` and the table's ``n_rows``."""
    return aggregate_per_column(
        df, columns, n_nulls="count(*) - count({0})", n_rows="count(*)"
    )


def audit_table(tables: Mapping[str, DataFrame], spec: TableSpec) -> DataFrame:
    """Return one row of constraint violation counts. ``tables`` must contain the table and its parents by name.

    ``bad_keys`` counts null or duplicate primary key values, ``orphan_cells`` counts orphaned foreign key
    references, and ``null_cells`` counts nulls in required columns. Each check reads only the columns it needs.
    """
    df = tables[spec.name]
    checks = [
        find_primary_key_violations(df, spec.key).selectExpr(
            "1L AS bad_keys", "0L AS orphan_cells", "0L AS null_cells"
        )
    ]
    for parent in spec.parents:
        checks.append(
            find_orphan_keys(df, tables[parent.name], parent.key).selectExpr(
                "0L", "n_rows", "0L"
            )
        )
    if spec.required:
        checks.append(count_nulls(df, spec.required).selectExpr("0L", "0L", "n_nulls"))
    violations = reduce(lambda left, right: left.union(right), checks)
    return violations.agg(
        *(sum_or_zero(name).alias(name) for name in violations.columns)
    )


def _count_by_key(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(count("*").alias("n_rows"))


def _format_key_counts(counts: DataFrame, key: str) -> DataFrame:
    return counts.select(col(key).cast("string").alias("key_value"), "n_rows")
