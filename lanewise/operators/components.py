"""Distributed connected components for arbitrary undirected graphs."""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.operators.joins import join_lookup
from lanewise.storage import materialize

# Maximum number of edges for the final single-task pass.
EDGES_PER_TASK = 500_000


def _label_components(edges: pd.DataFrame) -> pd.DataFrame:
    """Label each node with the minimum node in its component, using vectorised union-find."""
    codes, nodes = pd.factorize(pd.concat([edges["a"], edges["b"]]), sort=True)
    a, b = np.split(codes, 2)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return pd.DataFrame({"node": nodes, "component": nodes[root]})


def _label_each_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    return map(_label_components, batches)


def _label_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    if edges := list(batches):
        yield _label_components(pd.concat(edges))


def _label_schema(edges: DataFrame) -> str:
    node_type = edges.schema["a"].dataType.simpleString()
    return f"node {node_type}, component {node_type}"


def _contract_nearby(
    edges: DataFrame, near: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Contract each Arrow batch of co-located edges, linking components that share a node."""
    colocated_edges = (
        edges.repartition(*near).sortWithinPartitions(*near).select("a", "b")
    )
    local_labels = materialize(
        colocated_edges.mapInPandas(_label_each_batch, _label_schema(edges)),
        "local-labels",
    )
    parents = local_labels.groupBy("node").agg(
        F.min("component").alias("parent"), F.count("*").alias("n_batches")
    )
    shared_nodes = local_labels.join(parents.where(F.col("n_batches") > 1), "node")
    contracted_edges = shared_nodes.select(
        F.col("parent").alias("a"), F.col("component").alias("b")
    )
    return parents.drop("n_batches"), contracted_edges


def _contract_randomly(edges: DataFrame, salt: int) -> tuple[DataFrame, DataFrame]:
    """Merge nodes whose neighbourhoods, including themselves, have the same minimum-hash node."""
    endpoints = edges.select(F.explode(F.array("a", "b")).alias("node"), "a", "b")
    candidates = endpoints.select("node", F.explode(F.array("a", "b")).alias("choice"))
    min_hash_node = F.min_by("choice", F.xxhash64("choice", F.lit(salt))).alias(
        "choice"
    )
    representatives = materialize(
        candidates.groupBy("node").agg(min_hash_node), "choices"
    )
    min_nodes = materialize(
        representatives.groupBy("choice").agg(F.min("node").alias("parent")), "lowest"
    )
    # A high-degree node is a hot key in all these joins.
    parents = materialize(
        join_lookup(representatives, min_nodes, ["choice"]).drop("choice"), "parents"
    )
    for endpoint in ("a", "b"):
        edges = join_lookup(
            edges, parents.withColumnRenamed("node", endpoint), [endpoint]
        )
        edges = materialize(
            edges.drop(endpoint).withColumnRenamed("parent", endpoint), "edges"
        )
    return parents, edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )


def connected_components(
    edges: DataFrame, near: Sequence[str] = (), edges_per_task: int | None = None
) -> DataFrame:
    """Label each ``node`` of the edges ``a``-``b`` with ``component``, its minimum connected node.

    The graph is contracted until it fits in a single task. Each pass removes a constant fraction of
    the nodes, so even a long chain takes O(log n) passes (Boegeholz, Brand and Todor, "In-database
    connected component analysis", ICDE 2020). If ``near`` names columns whose values connected
    edges usually share, a first pass partitions by them to do nearly all the work locally.
    """
    levels = []

    def push_level(parents: DataFrame, contracted_edges: DataFrame) -> DataFrame:
        levels.append(parents)
        return materialize(
            contracted_edges.where(F.col("a") != F.col("b")).distinct(), "edges"
        )

    if near:
        edges = push_level(*_contract_nearby(edges, near))
    else:
        edges = materialize(edges.select("a", "b"), "edges")
    while edges.count() > (
        EDGES_PER_TASK if edges_per_task is None else edges_per_task
    ):
        edges = push_level(*_contract_randomly(edges, salt=len(levels)))

    labels = edges.coalesce(1).mapInPandas(_label_partition, _label_schema(edges))
    for parents in reversed(levels):
        parent_labels = materialize(
            labels.withColumnRenamed("node", "parent"), "labels"
        )
        labels = join_lookup(parents, parent_labels, ["parent"], "left").select(
            "node", F.coalesce("component", "parent").alias("component")
        )
    return labels
