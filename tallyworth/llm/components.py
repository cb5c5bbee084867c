"""Distributed connected components using iterative graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from tallyworth.sources.scratch import materialize


def _replace_with_parents(
    rows: DataFrame, node_col: str, parents: DataFrame
) -> DataFrame:
    """Replace each node in ``node_col`` with its parent, if it has one."""
    joined = rows.join(parents.toDF(node_col, "parent"), node_col, "left")
    return joined.withColumn(node_col, coalesce("parent", node_col)).select(
        rows.columns
    )


def _materialize_edges(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.filter(col("node") != col("other"))
    endpoints = least("node", "other").alias("node"), greatest("node", "other").alias(
        "other"
    )
    return materialize(without_self_loops.select(*endpoints).distinct())


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` in an edge list (``node``, ``other``) with its ``component`` representative.

    Each iteration merges every node into the minimum of itself and its neighbours, then materializes the remaining
    edges. Iterations alternate between ordering by node id, which collapses a star in one step, and by a reseeded hash,
    which shrinks any graph by a constant fraction. This takes O(log n) iterations and never builds adjacency lists.
    """
    edges = _materialize_edges(input_edges)
    parent_maps = []
    while not edges.isEmpty():
        endpoints = array("node", "other")
        neighbours = edges.select(
            explode(endpoints).alias("centre"), explode(endpoints).alias("near")
        )
        min_neighbour = (
            min_by("near", xxhash64("near", lit(len(parent_maps))))
            if len(parent_maps) % 2
            else F.min("near")
        )
        parent_maps.append(materialize(neighbours.groupBy("centre").agg(min_neighbour)))
        edges = _materialize_edges(
            _replace_with_parents(
                _replace_with_parents(edges, "node", parent_maps[-1]),
                "other",
                parent_maps[-1],
            )
        )

    labels = (parent_maps[0] if parent_maps else edges).toDF("node", "component")
    for parents in parent_maps[1:]:
        labels = _replace_with_parents(labels, "component", parents)
    return materialize(labels)
