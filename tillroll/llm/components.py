"""Connected components by alternating large-star and small-star steps: one salted join and one aggregate per iteration.

(Kiveris et al., "Connected components in MapReduce and beyond", 2014.) The number of edges never grows, the
number of iterations is logarithmic in the length of the longest path, and each iteration is materialised.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    posexplode,
    when,
)

from tillroll.llm.tasks import store
from tillroll.operators.joins import ROWS_PER_SALT, SALT_COLUMN, HotKeys


def connected_components(
    input_edges: DataFrame, edges_per_salt: int = ROWS_PER_SALT
) -> DataFrame:
    """Given edges (node, other), return (node, root) for each non-root node. The root is a component's smallest node.

    Edges are undirected and may be duplicated. Self-loops and edges with a null endpoint are ignored. The edges of a
    high-degree node are salted into groups of about ``edges_per_salt``, which never affects the result.
    """
    oriented_edges = input_edges.select(
        greatest("node", "other").alias("node"), least("node", "other").alias("root")
    )
    edges = store(oriented_edges.filter("node != root").distinct(), "links")
    while not _is_star_forest(edges):
        # Large-star never increases a node's count of smaller neighbours, so one sample finds hot keys for both steps.
        hot_keys = HotKeys.find(_explode_endpoints(edges), ["end"], edges_per_salt)
        edges = store(
            _small_star(_large_star(edges, hot_keys), hot_keys).distinct(), "links"
        )
    return edges


def _large_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
    joined = replace(hot_keys, keys=["root"]).left_join(edges, min_neighbours, "node")
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Connect each node's smaller neighbours to the smallest of them.

    A hot key keeps one edge per salt for the next iteration.
    """
    salted_groups = (
        replace(hot_keys, keys=["node"])
        .deal(edges, "root")
        .groupBy("node", SALT_COLUMN)
    )
    neighbours = salted_groups.agg(
        F.min("root").alias("lowest"), collect_set("root").alias("roots")
    )
    exploded = neighbours.select("node", "lowest", explode("roots").alias("root"))
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return exploded.select(source_node.alias("node"), col("lowest").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = (
        _explode_endpoints(edges)
        .groupBy("end")
        .agg(F.max("is_higher").alias("has_lower"), count("*").alias("degree"))
    )
    return degrees.filter("has_lower = 1 AND degree > 1").count() == 0


def _explode_endpoints(edges: DataFrame) -> DataFrame:
    return edges.select(posexplode(array("root", "node")).alias("is_higher", "end"))
