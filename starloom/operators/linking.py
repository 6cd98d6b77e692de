"""Group rows that are linked, directly or transitively, by shared values.

Computes connected components by alternating large-star and small-star steps (Kiveris et al.,
"Connected Components in MapReduce and Beyond", 2014). Paths shrink geometrically, and each step is
a min aggregation and a join, so a high-degree node's neighbours are never collected in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import lookup
from starloom.scratch import materialize


def assign_connected_groups(df: DataFrame, member_col: str, link_col: str) -> DataFrame:
    """Add each component's minimum `member_col` as `group_id` and its row count as `group_size`.

    Rows are connected when they match on either column. Both columns must be non-null.
    """
    df = materialize(df)
    parents = df.groupBy(link_col).agg(F.min(member_col).alias("parent"))
    edges = lookup(df, parents, [link_col], "inner").select(
        F.col(member_col).alias("node"), "parent"
    )
    roots = component_roots(edges.filter("node != parent").distinct()).toDF(
        member_col, "group_id"
    )
    group_id = F.coalesce("group_id", member_col)
    grouped_df = df.join(roots, member_col, "left").withColumn("group_id", group_id)
    group_sizes = grouped_df.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return lookup(grouped_df, group_sizes, ["group_id"], "inner").select(
        *df.columns, "group_id", "group_size"
    )


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root node to its component's minimum. Edges must have `parent` < `node`."""
    edges = materialize(edges)
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has exactly one edge."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("links"), _min_parent())
    )
    return degrees.filter("least < node AND links > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Repoint each edge from its parent to that parent's minimum parent, if it has one."""
    min_parents = (
        edges.groupBy("node").agg(_min_parent()).withColumnRenamed("node", "parent")
    )
    joined_df = lookup(edges, min_parents, ["parent"])
    return joined_df.select(
        "node", F.coalesce("least", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node, and all its other parents, to its minimum parent."""
    joined_df = lookup(
        edges, edges.groupBy("node").agg(_min_parent()), ["node"], "inner"
    )
    node = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return joined_df.select(
        node.alias("node"), F.col("least").alias("parent")
    ).distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("parent", "node"))


def _min_parent() -> Column:
    return F.min("parent").alias("least")
