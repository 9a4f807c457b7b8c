"""Connected components: in memory for small graphs within a task, and distributed for graphs of any size."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit, min_by, xxhash64

from tillwise.frames.scratch import materialize
from tillwise.llm.workspace import workspace


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node in its component, given the edges between `src` and `dst`."""
    labels = np.arange(num_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while (labels != labels[labels]).any():
            labels = labels[labels]
        unmerged = labels[src] != labels[dst]
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
    return labels


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in the (`node`, `other`) edge list to a `component`, identified by a representative node.

    Each iteration contracts the nodes that select the same representative from their neighbourhood. Selecting the
    smallest id collapses a star in one step; selecting by hash every other iteration shrinks a long chain by a
    constant factor.
    """
    with workspace(edges.sparkSession) as store:
        mappings = []
        while not mappings or not edges.isEmpty():
            priority = (
                xxhash64("other", lit(len(mappings)))
                if len(mappings) % 2
                else col("other")
            )
            mappings.append(store(_choose_components(edges, priority)))
            contracted_edges = _relabel_nodes(
                _relabel_nodes(edges, "node", mappings[-1]), "other", mappings[-1]
            )
            edges = store(contracted_edges.filter("node != other").distinct())
        components = mappings.pop()
        for mapping in reversed(mappings):
            components = _relabel_nodes(mapping, "component", components)
        return materialize(components)


def _choose_components(edges: DataFrame, priority: Column) -> DataFrame:
    """Set each node's `component` to the node with the lowest `priority` value among itself and its neighbours."""
    endpoints = edges.select(array("node", "other").alias("ends")).withColumn(
        "node", explode("ends")
    )
    neighbours = endpoints.select("node", explode("ends").alias("other"))
    return neighbours.groupBy("node").agg(min_by("other", priority).alias("component"))


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    lookup_df = mapping.select(
        col("node").alias(column), col("component").alias("chosen")
    )
    return (
        df.join(lookup_df, column, "left")
        .withColumn(column, coalesce("chosen", column))
        .select(*df.columns)
    )
