"""Multi-source shortest paths in a directed graph with positive integer edge costs."""

import heapq
import math
from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.storage import materialize

# Approximate number of edges searched by each task.
EDGES_PER_BLOCK = 100_000

_ROUTE_SCHEMA = "node bigint, distance bigint, source bigint"


def _run_dijkstra(edges: pd.DataFrame, starts: pd.DataFrame) -> pd.DataFrame:
    """Run Dijkstra's algorithm on one block's edges, seeded with the known routes in ``starts``."""
    adjacency = defaultdict(list)
    for origin, target, cost in zip(edges["origin"], edges["target"], edges["cost"]):
        adjacency[origin].append((target, cost))
    queue = sorted(zip(starts["distance"], starts["source"], starts["node"]))
    settled = {}
    while queue:
        distance, source, node = heapq.heappop(queue)
        if node not in settled:
            settled[node] = (node, distance, source)
            for target, cost in adjacency[node]:
                heapq.heappush(queue, (distance + cost, source, target))
    return pd.DataFrame(
        settled.values(), columns=["node", "distance", "source"], dtype="int64"
    )


def find_nearest_sources(
    edges: DataFrame, sources: DataFrame, edges_per_block: int | None = None
) -> DataFrame:
    """Return each reachable ``node`` with its nearest ``source`` and the ``distance`` from it.

    Ties are broken by the lowest source id.

    ``sources`` has a column ``node``. ``edges`` has ``origin``, ``target``, ``cost`` and a
    ``region`` that neighbouring edges share. Regions are hash-partitioned into blocks that are
    searched in parallel, and improved routes are propagated until convergence. The iteration count
    therefore depends on how many block boundaries a route crosses, not on its number of edges.
    """
    edges = materialize(edges, "edges")
    n_blocks = max(1, math.ceil(edges.count() / (edges_per_block or EDGES_PER_BLOCK)))
    edges = edges.withColumn("block", F.pmod(F.hash("region"), n_blocks))
    node_blocks = edges.select(
        F.col("origin").alias("node"), F.col("block").alias("start_block")
    )

    frontier = sources.select("node", F.lit(0).cast("long").alias("distance"))
    best_routes = frontier = frontier.withColumn("source", F.col("node"))
    while True:
        starts = frontier.join(node_blocks.distinct(), "node").groupBy("start_block")
        updates = (
            edges.groupBy("block")
            .cogroup(starts)
            .applyInPandas(_run_dijkstra, _ROUTE_SCHEMA)
        )
        routes = materialize(
            best_routes.withColumn("is_new", F.lit(False))
            .unionByName(updates.withColumn("is_new", F.lit(True)))
            .groupBy("node")
            .agg(F.min(F.struct("distance", "source", "is_new")).alias("route"))
            .select("node", "route.*"),
            "routes",
        )
        best_routes = routes.drop("is_new")
        frontier = routes.where("is_new").drop("is_new")
        if n_blocks == 1 or frontier.isEmpty():
            return best_routes
