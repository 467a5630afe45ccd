"""Assign near-duplicate candidates to comparison tasks without enumerating candidate pairs.

A node is a distinct set of shingles. Nodes are assigned to tiles, and the nodes within a tile are
compared pairwise. A tile holds at most two blocks of bounded weight, regardless of bucket skew. An
assignment is a row of ``node``, ``tile`` and the node's current ``component``. A candidate group
(the ``arena`` column) is a set of nodes that may need to be compared, and is covered by as many
tiles as its size requires.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.functions.arithmetic import as_long, ceil_div, truncating_div
from lanewise.llm.documents import materialize_and_join
from lanewise.operators.components import connected_components
from lanewise.storage import materialize

# Target weight per block. A node's weight is its shingle count plus a fixed comparison overhead.
BLOCK_WEIGHT = 1_000_000
_NODE_WEIGHT = 1_000
_MAX_MERGED_BLOCKS = 4

# Values of ``side`` within a candidate group. Nodes in the largest component are already connected,
# and nodes that can only match a smaller node cannot match each other. Only the remaining nodes
# also need to be compared within their own side.
_LARGEST_COMPONENT, _SEEKS_SMALLER, _OTHER = range(3)


def _n_blocks(block_weight: int) -> Column:
    weight = F.sum(F.col("n_shingles") + _NODE_WEIGHT)
    return F.least(F.ceil(weight / block_weight), F.count("*")).alias("n_blocks")


def _block_id() -> Column:
    return F.pmod(F.xxhash64("node"), F.col("n_blocks"))


def _filter_cross_component_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` spans multiple components, adding its row count as ``n_holders``."""
    spans_components = (F.min("component") < F.max("component")).alias("is_open")
    key_stats = df.groupBy(key).agg(F.count("*").alias("n_holders"), spans_components)
    return materialize_and_join(df, key_stats.filter("is_open").drop("is_open"), [key])


def assign_hub_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Assign each node to one of its hub's tiles, and the hub to all of them.

    A node's hub is the node with the highest centrality across its buckets.

    ``members`` has ``bucket``, ``node``, ``n_shingles`` and ``centrality``.
    """
    leaders = members.groupBy("bucket").agg(
        F.max(F.struct("centrality", "node")).alias("leader")
    )
    with_leaders = materialize_and_join(members, leaders, ["bucket"])
    hubs = with_leaders.groupBy("node", "n_shingles").agg(
        F.max("leader")["node"].alias("hub")
    )
    spokes = materialize(hubs.filter(F.col("hub") != F.col("node")), "hubs")
    assignments = materialize_and_join(
        spokes, spokes.groupBy("hub").agg(_n_blocks(block_weight)), ["hub"]
    ).select(
        F.explode(F.array("node", "hub")).alias("node"),
        F.xxhash64("hub", _block_id()).alias("tile"),
    )
    return assignments.distinct().withColumn("component", F.col("node"))


def find_unresolved_nodes(members: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for nodes sharing a ``bucket`` with another component."""
    return (
        _filter_cross_component_keys(members, "bucket")
        .select("node", "component")
        .distinct()
    )


def build_prefix_groups(shingle_sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Add each node to a candidate group (``arena``) for each shingle in its prefix.

    The prefix holds the shingles that could be the rarest one shared with a match. Given that
    shingle, a pair can only share shingles from that position onward in frequency order. This
    leaves few shingles per node and bounds ``partner_size`` for each (Xiao, Wang, Lin and Yu,
    "Efficient similarity joins for near duplicate detection", WWW 2008). Prefix filtering
    introduces no false negatives.

    ``shingle_sets`` has ``node``, ``component``, ``n_shingles`` and ``shingles``.
    """
    shingles = shingle_sets.withColumn("shingle", F.explode("shingles")).drop(
        "shingles"
    )
    ranked = (
        _filter_cross_component_keys(shingles, "shingle")
        .groupBy("node", "component", "n_shingles")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("n_holders", "shingle")), asc=False
            ).alias("ranked")
        )
    )
    size = F.col("n_shingles")
    min_overlap = ceil_div(threshold_pct * size, 100).cast("int")
    prefix = F.slice("ranked.shingle", min_overlap, F.size("ranked"))
    max_overlap = as_long(min_overlap + F.col("surplus"))
    return (
        ranked.select("*", F.posexplode(prefix).alias("surplus", "arena"))
        .withColumn(
            "partner_size",
            truncating_div((100 + threshold_pct) * max_overlap, threshold_pct) - size,
        )
        .drop("ranked", "surplus")
    )


def _apply_size_filter(entries: DataFrame) -> DataFrame:
    """Assign each entry a ``side`` and drop entries with no size-compatible partner."""
    size = F.col("n_shingles")
    partner_size = F.col("partner_size")
    components = entries.groupBy("arena", "component").count()
    largest = components.groupBy("arena").agg(
        F.max_by("component", "count").alias("largest")
    )
    in_largest = F.col("component") == F.col("largest")
    with_largest = materialize_and_join(entries, largest, ["arena"])

    def compute_size_bounds(condition: Column) -> Column:
        return F.struct(
            F.min(F.when(condition, size)).alias("size"),
            F.max(F.when(condition, partner_size)).alias("partner_size"),
        )

    bounds = with_largest.groupBy("arena").agg(
        compute_size_bounds(~in_largest).alias("minor"),
        compute_size_bounds(F.lit(True)).alias("any"),
    )
    partner_bounds = F.when(in_largest, F.col("minor")).otherwise(F.col("any"))
    side = F.when(in_largest, _LARGEST_COMPONENT).when(
        partner_size < size, _SEEKS_SMALLER
    )
    return (
        materialize_and_join(with_largest, bounds, ["arena"])
        .filter(
            (partner_bounds["size"] <= partner_size)
            & (size <= partner_bounds["partner_size"])
        )
        .select(
            "arena",
            "node",
            "component",
            "n_shingles",
            side.otherwise(_OTHER).alias("side"),
        )
    )


def _merge_overlapping_groups(candidates: DataFrame, block_weight: int) -> DataFrame:
    """Merge candidate groups that share nodes, unless the merged group would be too large.

    Similar long texts can share hundreds of prefix shingles, and would otherwise be replicated to
    the group for each one.
    """
    min_nodes = candidates.groupBy("arena").agg(F.min("node").alias("first"))
    edges = (
        materialize_and_join(candidates, min_nodes, ["arena"])
        .select("node", "first")
        .distinct()
    )
    groups = connected_components(edges.toDF("a", "b")).toDF("node", "group")
    grouped = materialize_and_join(candidates, groups, ["node"])
    nodes = grouped.select("group", "node", "n_shingles").distinct()
    should_merge = F.col("n_blocks") <= _MAX_MERGED_BLOCKS
    merged_columns = {
        "arena": F.when(should_merge, F.col("group")).otherwise(F.col("arena")),
        "side": F.when(should_merge, _OTHER).otherwise(F.col("side")),
    }
    with_block_counts = materialize_and_join(
        grouped, nodes.groupBy("group").agg(_n_blocks(block_weight)), ["group"]
    )
    return (
        with_block_counts.withColumns(merged_columns)
        .select(*candidates.columns)
        .distinct()
    )


def assign_prefix_group_tiles(entries: DataFrame, block_weight: int) -> DataFrame:
    """Assign tiles so that every pair in a group that could connect two components shares a tile.

    ``entries`` has ``arena``, ``node``, ``component``, ``n_shingles`` and ``partner_size``, the
    maximum shingle count of a match found in that group.
    """
    candidates = materialize(
        _apply_size_filter(materialize(entries, "arenas")), "contenders"
    )
    candidates = materialize(
        _merge_overlapping_groups(candidates, block_weight), "contenders"
    )
    sides = candidates.groupBy("arena", "side").agg(
        _n_blocks(block_weight), F.bit_xor(F.xxhash64("node", "side")).alias("line_up")
    )
    layouts = sides.groupBy("arena").agg(
        F.map_from_entries(F.collect_list(F.struct("side", "n_blocks"))).alias(
            "layout"
        ),
        F.bit_xor("line_up").alias("line_up"),
    )

    def make_block_key(side: Column, block: Column) -> Column:
        return F.struct(side.alias("side"), block.alias("block"))

    def list_blocks(side: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), layout[side] - 1),
            lambda block: make_block_key(side, block),
        )

    # Tile IDs use the membership hash (``line_up``), so identical groups are deduplicated.
    def make_tile_id(other_block: Column) -> Column:
        return F.xxhash64(
            "line_up",
            F.least(own_block, other_block),
            F.greatest(own_block, other_block),
        )

    layout = F.col("layout")
    own_block = make_block_key(F.col("side"), _block_id())
    partner_sides = F.filter(
        F.map_keys(layout), lambda side: (side != own_block["side"]) | (side == _OTHER)
    )
    partner_blocks = F.flatten(F.transform(partner_sides, list_blocks))
    # Every tile also compares nodes within each block, so a paired block needs no self-join tile.
    partner_blocks = F.when(
        F.size(partner_blocks) > 1, F.array_remove(partner_blocks, own_block)
    ).otherwise(partner_blocks)
    return (
        materialize_and_join(candidates, layouts, ["arena"])
        .withColumn("n_blocks", layout[F.col("side")])
        .select(
            "node",
            "component",
            F.explode(F.transform(partner_blocks, make_tile_id)).alias("tile"),
        )
        .distinct()
    )
