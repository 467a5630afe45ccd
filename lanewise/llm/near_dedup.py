"""Cluster near-duplicate documents using MinHash LSH, Bayesian pruning and exact verification.

Candidates are texts that share an LSH bucket in any band. Candidate pairs are never materialized.
Instead, texts are assigned to tiles of bounded size, where :mod:`lanewise.llm.minhash` prunes and
verifies them and emits only the edges that merge two components.

1. Collapse documents with the same shingle set into one node, so exact duplicates add no more work.
2. Assign each candidate to a tile with the most central node in its buckets. This connects a
   cluster of near-duplicates in linear time, regardless of its size.
3. Skip buckets whose nodes are now all connected. Regroup the remaining nodes by their rarest
   shingles (prefix filtering), which eliminates most, such as texts that only share a passage.
4. Compare the rest block by block, using the tiles defined by :mod:`lanewise.llm.tiling`.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType
from xxhash import xxh3_128_digest

from lanewise.llm.batches import iter_chunks
from lanewise.llm.documents import (
    document_key,
    materialize_and_join,
    null_to_empty,
    read_corpus,
    pack_row,
)
from lanewise.llm.minhash import MinHashConfig
from lanewise.llm.tiling import (
    BLOCK_WEIGHT,
    find_unresolved_nodes,
    build_prefix_groups,
    assign_hub_tiles,
    assign_prefix_group_tiles,
)
from lanewise.operators.components import connected_components
from lanewise.storage import materialize


def _compute_sketches(texts: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return each row's ``key``, ``n_shingles``, shingle set ``digest`` and LSH ``buckets``."""
    schema = (
        StructType([texts.schema["key"]])
        .add("n_shingles", "long")
        .add("digest", "binary")
    )
    schema.add("buckets", ArrayType(LongType()))

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "text"):
            shingle_sets = list(map(config.shingles, chunk["text"].to_pylist()))
            buckets = config.buckets(
                np.array(list(map(config.signature, shingle_sets)))
            )
            columns = [
                list(map(len, shingle_sets)),
                list(map(xxh3_128_digest, shingle_sets)),
                list(buckets),
            ]
            yield pa.record_batch([chunk["key"], *columns], names=schema.names)

    return texts.mapInArrow(sketch_batches, schema)


def _deduplicate_sketches(sketches: DataFrame) -> DataFrame:
    """Return one ``node`` per non-empty shingle set, with its lowest ``key`` and ``n_rows``."""
    distinct_sets = (
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy("digest", "n_shingles")
        .agg(
            F.min("key").alias("key"),
            F.count("*").alias("n_rows"),
            F.first("buckets").alias("buckets"),
        )
    )
    return materialize(
        distinct_sets.withColumn("node", F.monotonically_increasing_id()),
        "shingle-sets",
    )


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return ``node``, ``bucket`` and bucket ``size`` for buckets with more than one node."""
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    sizes = (
        members.groupBy("bucket")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    return materialize(materialize_and_join(members, sizes, ["bucket"]), "buckets")


def _get_candidate_texts(
    texts: DataFrame, nodes: DataFrame, members: DataFrame
) -> DataFrame:
    """Return each candidate node's ``text`` and ``centrality``, the sum of its bucket sizes."""
    centrality = members.groupBy("node").agg(F.sum("size").alias("centrality"))
    candidate_nodes = nodes.select("node", "key", "n_shingles").join(centrality, "node")
    candidate_texts = (
        materialize_and_join(texts, candidate_nodes, ["key"])
        .drop("key")
        .dropDuplicates(["node"])
    )
    return materialize(candidate_texts, "candidates")


def _verify_pairs_in_tiles(
    tile_assignments: DataFrame, candidates: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Verify the candidate pairs within each ``tile`` and return the edges as ``a`` and ``b``."""

    def find_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("centrality", "descending")])
        edges = config.spanning_links(
            tile["text"].to_pylist(), tile["component"].to_numpy()
        )
        pairs = np.array(list(edges), np.int64).reshape(-1, 2)
        return pa.table(
            {"a": tile["node"].take(pairs[:, 0]), "b": tile["node"].take(pairs[:, 1])}
        )

    tiled_candidates = materialize_and_join(
        candidates.drop("n_shingles"), tile_assignments, ["node"]
    )
    # Tiles are compute-heavy relative to their size, so AQE must not coalesce their partitions.
    n_partitions = int(
        tile_assignments.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    tiles = tiled_candidates.repartition(n_partitions, "tile").groupBy("tile")
    return materialize(tiles.applyInArrow(find_edges, "a long, b long"), "links")


def _with_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    labelled = materialize_and_join(
        nodes, connected_components(edges), ["node"], "left"
    )
    return labelled.withColumn("component", F.coalesce("component", "node"))


def _build_shingle_sets(
    nodes: DataFrame, candidates: DataFrame, config: MinHashConfig
) -> DataFrame:
    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "text"):
            shingle_sets = [
                config.shingles(text).view(np.int64)
                for text in chunk["text"].to_pylist()
            ]
            node_metadata = chunk.select(["node", "component", "n_shingles"])
            yield node_metadata.append_column("shingles", pa.array(shingle_sets))

    texts = materialize_and_join(candidates, nodes, ["node"])
    schema = "node long, component long, n_shingles long, shingles array<long>"
    return materialize(texts.mapInArrow(compute_shingles, schema), "shingles")


def _find_similarity_edges(
    members: DataFrame, candidates: DataFrame, config: MinHashConfig, block_weight: int
) -> DataFrame:
    """Return enough verified edges to connect each cluster of near-duplicate candidates."""
    members = materialize_and_join(
        members.drop("size"), candidates.drop("text"), ["node"]
    )
    edges = _verify_pairs_in_tiles(
        assign_hub_tiles(members, block_weight), candidates, config
    )

    shingle_sets = _build_shingle_sets(
        find_unresolved_nodes(_with_component(members, edges)), candidates, config
    )
    if shingle_sets.isEmpty():
        return edges
    tile_assignments = assign_prefix_group_tiles(
        build_prefix_groups(shingle_sets, config.percent), block_weight
    )
    return edges.union(_verify_pairs_in_tiles(tile_assignments, candidates, config))


def _with_representatives(
    docs: DataFrame, config: MinHashConfig, block_weight: int
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and ``leader``.

    ``leader`` is the key of the cluster's representative, or null if the row has no duplicates.
    """
    texts = docs.select(
        document_key().alias("key"), null_to_empty().cast("binary").alias("text")
    )
    sketches = materialize(_compute_sketches(texts, config), "sketches")
    nodes = _deduplicate_sketches(sketches)
    members = _find_shared_buckets(nodes)
    edges = _find_similarity_edges(
        members, _get_candidate_texts(texts, nodes, members), config, block_weight
    )

    nodes = _with_component(nodes.select("node", "digest", "key", "n_rows"), edges)
    clusters = nodes.groupBy("component").agg(
        F.min("key").alias("leader"), F.sum("n_rows").alias("n")
    )
    representatives = materialize_and_join(
        nodes, clusters.filter(F.col("n") > 1), ["component"]
    ).select("digest", "leader")
    return materialize_and_join(
        sketches.drop("buckets"), representatives, ["digest"], "left"
    )


def find_near_duplicates(
    docs: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    Words are compared after ASCII lowercasing. ``component_id`` is the lowest id in the document's
    connected component, and ``kept`` is true if that is the document's own id.

    Texts that are null or have no words have no shingles and match nothing. Rows that share an id
    are connected only if their texts are. Null ids sort last.
    """
    doc_id = F.col("key.doc_id")
    component_id = F.coalesce("leader", "key")["doc_id"]
    return _with_representatives(docs, config, block_weight).select(
        doc_id,
        "n_shingles",
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Deduplicate ``docs``, keeping exactly one row with the lowest id from each cluster.

    Rows with no words belong to no cluster and are all kept.
    """
    clustered_docs = _with_representatives(docs, config, block_weight).filter(
        F.col("leader").isNotNull()
    )
    is_representative = (F.col("key") == F.col("leader")).alias("leads")
    decisions = materialize(
        clustered_docs.groupBy("key", is_representative).count(), "fates"
    )
    flagged_docs = materialize_and_join(
        docs.select(pack_row(), document_key().alias("key")), decisions, ["key"], "left"
    )
    retained_docs = flagged_docs.filter(F.coalesce("leads", F.lit(True)))
    if decisions.filter("leads AND count > 1").isEmpty():
        return retained_docs.select("row.*")
    # Only representatives whose key occurs more than once need a shuffle to deduplicate.
    unique_docs = retained_docs.filter(F.coalesce("count", F.lit(1)) == 1)
    deduplicated_docs = retained_docs.filter(F.col("count") > 1).dropDuplicates(["key"])
    return unique_docs.unionByName(deduplicated_docs).select("row.*")


def near_duplicates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at a Jaccard similarity threshold of 85% over five-word shingles."""
    return find_near_duplicates(read_corpus(spark, data_dir), MinHashConfig(percent=85))
