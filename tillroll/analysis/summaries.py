"""Pre-aggregate multiple grouping sets from a single shuffle, for jobs that write several reports on the same sales.

Distinct invoice counts dominate the cost of a report. Once rows are partitioned by invoice, each task can reduce its
invoices to one row per group in every grouping set, after which all measures are additive.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    isnotnull,
    lit,
    spark_partition_id,
    struct,
    when,
)

from tillroll.functions.amounts import decimal_overflow_values, to_exact_decimal
from tillroll.operators.joins import (
    ROWS_PER_SALT,
    SALT_COLUMN,
    SALT_COUNT_COLUMN,
    HotKeys,
    estimate_task_count,
)
from tillroll.sources.scratch import materialise

_AVG_COLUMNS = ("total", "quantity", "rating")
_EXACT_SUM_COLUMNS = ("total", "rating")
# SQL that rolls up each measure from the materialised sums. Semantics match ``measures.MEASURES``.
_ROLLUP_MEASURES = {
    "n_lines": "coalesce(sum(n_lines), 0)",
    "transactions": "coalesce(sum(transactions), 0)",
    "total_sales": "coalesce(sum(total), 0)",
    "gross_income": "coalesce(sum(gross_income), 0)",
    "quantity": "coalesce(sum(quantity), 0)",
    "avg_transaction": "try_divide(sum(total), sum(n_total))",
    "avg_quantity": "try_divide(sum(quantity), sum(n_quantity))",
    "avg_rating": "try_divide(sum(rating), sum(n_rating))",
    **{f"n_{name}": f"coalesce(sum(n_{name}), 0)" for name in _EXACT_SUM_COLUMNS},
    **{
        f"exact_{name}": f"double(coalesce(sum(exact_{name}), 0)) + coalesce(sum(beyond_{name}), 0)"
        for name in _EXACT_SUM_COLUMNS
    },
}


class SalesAggregates:
    """Pre-aggregated sales that can replace prepared sales in reports grouped by one of ``grouping_sets``."""

    def __init__(
        self,
        sales: DataFrame,
        grouping_sets: Sequence[Sequence[str]],
        rows_per_salt: int = ROWS_PER_SALT,
    ):
        self._groupings = [set(keys) for keys in grouping_sets]
        keys = sorted(set().union(*self._groupings))
        additive_cols = _additive_columns()

        def build_sums(*extra_cols: str) -> list[Column]:
            return [F.sum(name).alias(name) for name in (*additive_cols, *extra_cols)]

        def build_group_key(index: int) -> Column:
            masked_keys = (
                when(lit(key in self._groupings[index]), col(key)).alias(key)
                for key in keys
            )
            return struct(lit(index).alias("grouping"), *masked_keys)

        projected_df = sales.select("invoice_id", *keys, *_AVG_COLUMNS, "gross_income")
        salted_df = HotKeys.find(projected_df, ["invoice_id"], rows_per_salt).deal(
            projected_df, struct("*", spark_partition_id())
        )
        salted_key = ["invoice_id", SALT_COLUMN, SALT_COUNT_COLUMN]
        partitioned_df = salted_df.repartition(
            estimate_task_count(projected_df, len(grouping_sets)),
            "invoice_id",
            SALT_COLUMN,
        )
        invoices_df = (
            partitioned_df.withColumns(additive_cols)
            .groupBy(*salted_key, *keys)
            .agg(*build_sums())
        )
        exploded_df = invoices_df.select(
            *salted_key,
            *additive_cols,
            inline(array(*map(build_group_key, range(len(grouping_sets))))),
        )
        partials_df = exploded_df.groupBy(*salted_key, "grouping", *keys).agg(
            *build_sums()
        )

        # A salted invoice spans several partitions, so keep its ID for one more aggregation to count it only once.
        salted_invoice_id = when(col(SALT_COUNT_COLUMN) > 1, col("invoice_id")).alias(
            "split_invoice"
        )
        merged_df = partials_df.groupBy("grouping", *keys, salted_invoice_id).agg(
            *build_sums(), count("invoice_id").alias("n")
        )
        counts_df = merged_df.withColumn(
            "transactions", expr("if(isnull(split_invoice), n, 1)")
        )
        self._groups = materialise(
            counts_df.groupBy("grouping", *keys).agg(*build_sums("transactions")),
            "summaries",
        )

    def aggregate(self, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
        """Compute measures per group, keeping null keys. ``n_days`` also needs the grouping set with ``sale_date``."""
        agg_exprs = [
            expr(_ROLLUP_MEASURES[name]).alias(name)
            for name in measures
            if name != "n_days"
        ]
        metrics_df = self._of_grouping(keys).groupBy(*keys).agg(*agg_exprs)
        if "n_days" in measures:
            days_df = (
                self._of_grouping([*keys, "sale_date"])
                .groupBy(*keys)
                .agg(count("sale_date").alias("n_days"))
            )
            metrics_df = metrics_df.join(days_df, list(keys))
        return metrics_df.select(*keys, *measures)

    def _of_grouping(self, keys: Sequence[str]) -> DataFrame:
        if set(keys) not in self._groupings:
            raise ValueError(f"these summaries have no grouping by {list(keys)}")
        return self._groups.filter(col("grouping") == self._groupings.index(set(keys)))


def _additive_columns() -> dict[str, Column]:
    return {
        "n_lines": lit(1),
        **{name: col(name) for name in (*_AVG_COLUMNS, "gross_income")},
        **{f"n_{name}": isnotnull(name).cast("int") for name in _AVG_COLUMNS},
        **{f"exact_{name}": to_exact_decimal(name) for name in _EXACT_SUM_COLUMNS},
        **{
            f"beyond_{name}": decimal_overflow_values(name)
            for name in _EXACT_SUM_COLUMNS
        },
    }
