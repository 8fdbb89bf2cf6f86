"""Distributed connected components, computed entirely in Spark."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caselake.operators.lookup import materialize_lookup
from caselake.storage import materialize


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Return (`node`, `root`) for every non-root node; a component's root is its smallest node.

    `raw_edges` has two node columns; nulls, self-loops and duplicates are ignored. Each iteration
    makes a node's smallest neighbour its parent. Edges to a parent are redirected to the
    grandparent (pointer jumping), and all others to the parents of their endpoints, until every
    component is a star. The iteration count is roughly logarithmic in the longest path length.
    High-degree nodes are pre-aggregated before each shuffle and joined like any other hot key.
    """
    edges = _materialize_edges(raw_edges, *map(F.col, raw_edges.columns))
    while True:
        parents = materialize_lookup(
            edges.groupBy("node").agg(F.min("other").alias("root"))
        )
        joined = edges.join(parents.toDF("node", "parent"), "node").join(
            parents.toDF("other", "other_parent"), "other", "left"
        )
        is_parent_edge = F.col("other") == F.col("parent")
        if joined.filter(~is_parent_edge | F.col("other_parent").isNotNull()).isEmpty():
            return parents
        source = F.when(is_parent_edge, F.col("node")).otherwise(F.col("parent"))
        edges = _materialize_edges(joined, source, F.coalesce("other_parent", "other"))


def with_root(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the component `root` of each row's `node`, defaulting to the node itself."""
    return df.join(components, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _materialize_edges(df: DataFrame, *endpoints: Column) -> DataFrame:
    """Materialize distinct edges from the larger endpoint (`node`) to the smaller (`other`)."""
    edges = df.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("other")
    )
    return materialize(edges.filter(F.col("node") != F.col("other")).distinct())
