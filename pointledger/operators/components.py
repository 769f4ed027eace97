"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
edges never grows, and a chain of n nodes takes about log n iterations. Each step is a per-node
minimum and a join, so no task ever builds a node's full adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointledger.operators.frames import look_up
from pointledger.session import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return `node, component` for each node linked to another in the two-column `edge_list`.

    A component's id is its smallest node. Each iteration is materialized in shared scratch space.
    """
    node_cols = edge_list.columns
    edges = edge_list.select(
        F.greatest(*node_cols).alias("high"), F.least(*node_cols).alias("low")
    )
    edges = materialize(edges.filter(F.col("high") != F.col("low")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    roots = edges.select(F.col("low").alias("high"), "low").distinct()
    return edges.union(roots).toDF("node", "component")


def _smallest_neighbours(edges: DataFrame, node: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node)).agg(F.min("low").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest of itself and its neighbours."""
    joined_df = look_up(edges, _smallest_neighbours(edges, "low"), ["low"])
    return joined_df.select("high", F.coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined_df = look_up(edges, _smallest_neighbours(edges, "high"), ["high"])
    return joined_df.select(
        high.alias("high"), F.col("smallest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    not_converged = (F.max("is_high") == 1) & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(not_converged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
