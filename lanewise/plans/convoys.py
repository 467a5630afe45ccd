"""Find groups of vehicles that repeatedly enter the road together.

An entry is a (ramp, minute) pair. Two vehicles are linked if they share at least two entries, and
at least a fifth of each vehicle's entries. This is an exact set-similarity join that avoids a
self-join on entry, however many vehicles share one:

* Vehicles with identical entries are interchangeable, so they are reduced to one representative.
* Occasional vehicles, with at most ten shared entries, are never compared pairwise. Each is
  exploded into the subsets of its entries that are large enough for a link. Vehicles that share a
  subset form a clique, so a star graph connects them, and their neighbours are counted by
  inclusion-exclusion.
* Only links involving a frequent vehicle are generated as pairs. A vehicle that needs t shared
  entries hashes its entries into fewer than t bins. Any neighbour then shares two entries in one
  bin, so candidates are found by joining on these entry pairs, with hot keys split. Bin counts are
  powers of two, so a pair in one bin of the vehicle with the higher threshold also falls in one
  bin of the other. A bin holds about ten entries at most, even for a tag with millions.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.domain import SEGMENT_KEYS
from lanewise.functions.arithmetic import as_long, ceil_div, truncating_div
from lanewise.functions.clock import MINUTE, period_start
from lanewise.functions.predicates import on_entry_lane, all_not_null
from lanewise.operators.components import connected_components
from lanewise.operators.joins import join_in_blocks, join_lookup, hint_shuffle_join
from lanewise.sources.tables import read_reports
from lanewise.storage import materialize

MIN_SHARED_ENTRIES = 2
SHARED_ENTRIES_DIVISOR = 5

# A vehicle with more entries is its own representative, so its entries are never collected.
_MAX_PROFILE_ENTRIES = 1000

# Maximum shared entries for an occasional vehicle, which yields about a thousand subsets.
MAX_OCCASIONAL_ENTRIES = 10

# A subset row with its holders array takes hundreds of bytes, far more than a narrow lookup row.
_MAX_BROADCAST_SUBSETS = 20_000


def _find_shared_entries(reports: DataFrame) -> DataFrame:
    """Return the ``vid`` and ``entry`` pairs whose entry is shared with another vehicle.

    ``n_entries`` is the vehicle's total entry count and ``needed`` its minimum overlap for a link.
    Entries are replaced with integer surrogate keys to keep the many subset rows small.
    """
    entry = F.struct(*SEGMENT_KEYS, period_start(MINUTE).alias("minute")).alias("entry")
    entries = reports.filter(
        on_entry_lane() & all_not_null("vid", *SEGMENT_KEYS)
    ).select("vid", entry)
    entries = materialize(entries.distinct(), "entries")
    shared = entries.groupBy("entry").count().filter(F.col("count") > 1)
    ids = shared.select("entry", F.monotonically_increasing_id().alias("number"))
    encoded = entries.join(
        hint_shuffle_join(materialize(ids, "entry-numbers")), "entry"
    ).select("vid", F.col("number").alias("entry"))
    min_overlap = F.greatest(
        ceil_div(F.count("*"), SHARED_ENTRIES_DIVISOR), F.lit(MIN_SHARED_ENTRIES)
    )
    sizes = entries.groupBy("vid").agg(
        F.count("*").alias("n_entries"), min_overlap.alias("needed")
    )
    return materialize(encoded.join(hint_shuffle_join(sizes), "vid"), "shared-entries")


def _assign_representatives(entries: DataFrame) -> DataFrame:
    """Return the vehicles that could have a link, each with its representative as ``leader``.

    ``n_twins`` counts the vehicles with that representative. ``listed`` holds the shared entries of
    an occasional vehicle, and is null for a frequent one.
    """
    within_limit = F.col("n_entries") <= _MAX_PROFILE_ENTRIES
    entry_list = F.sort_array(
        F.collect_list(F.when(within_limit, F.col("entry")))
    ).alias("listed")
    profiles = (
        entries.groupBy("vid", "n_entries", "needed")
        .agg(
            F.count("*").alias("n_shared"),
            F.struct("needed", entry_list, F.when(~within_limit, F.col("vid"))).alias(
                "profile"
            ),
        )
        .filter(F.col("n_shared") >= F.col("needed"))
    )
    representatives = profiles.groupBy("profile").agg(
        F.min("vid").alias("leader"), F.count("*").alias("n_twins")
    )
    members = profiles.join(hint_shuffle_join(representatives), "profile").withColumn(
        "listed",
        F.when(F.col("n_shared") <= MAX_OCCASIONAL_ENTRIES, F.col("profile.listed")),
    )
    return materialize(members.drop("profile", "n_entries"), "members")


def _match_occasional_vehicles(representatives: DataFrame) -> DataFrame:
    """Return each occasional ``leader`` with the ``hubs`` of its subsets and ``n_alike``.

    ``n_alike`` counts the occasional vehicles it shares enough entries with, including itself and
    the vehicles it represents. By inclusion-exclusion, the sum of (-1)^(k-t) C(k-1,t-1) over two
    sets' common subsets of size k >= t is 1 if they share at least t entries, and 0 otherwise.
    """

    def select_subset(mask: Column) -> Column:
        return F.filter("listed", lambda _, i: F.getbit(mask, i) == 1)

    masks = F.sequence(F.lit(1), F.expr("shiftleft(1, size(listed)) - 1"))
    eligible_masks = F.filter(masks, lambda mask: F.bit_count(mask) >= F.col("needed"))
    subsets = representatives.filter(all_not_null("listed")).select(
        "leader",
        "needed",
        "n_twins",
        F.explode(F.transform(eligible_masks, select_subset)).alias("subset"),
    )
    counts_by_threshold = subsets.groupBy("subset", "needed").agg(
        F.sum("n_twins").alias("n"), F.min("leader").alias("hub")
    )
    subset_stats = counts_by_threshold.groupBy("subset").agg(
        F.collect_list(F.struct("needed", "n")).alias("holders"),
        F.min("hub").alias("hub"),
    )

    def add_term(acc: Column, group: Column) -> Column:
        k = F.size("subset")
        t = F.greatest("needed", group["needed"]).cast("int")
        binomial = truncating_div(
            F.factorial(k - 1), F.factorial(t - 1) * F.factorial(k - t)
        )
        return acc + (1 - 2 * ((k - t) % 2)) * binomial * group["n"]

    subset_stats = materialize(subset_stats, "subsets")
    return (
        join_lookup(
            subsets, subset_stats, ["subset"], max_broadcast_rows=_MAX_BROADCAST_SUBSETS
        )
        .groupBy("leader")
        .agg(
            F.sum(F.aggregate("holders", as_long(0), add_term)).alias("n_alike"),
            F.collect_set("hub").alias("hubs"),
        )
    )


def _unordered_pairs(items: Column) -> Column:
    """Return a hash of every unordered pair of distinct items in a short sorted array."""

    def hash_pairs(left: Column, index: Column) -> Column:
        remaining = F.slice(items, index + 2, F.size(items))
        return F.transform(remaining, lambda right: F.xxhash64(left, right))

    return F.flatten(F.transform(items, hash_pairs))


def _link_frequent_vehicles(
    entries: DataFrame, representatives: DataFrame
) -> DataFrame:
    """Return each linked pair of representatives ``a`` and ``b`` once, where ``b`` is frequent.

    Hash collisions between entry pairs can only add candidates, never drop a match.
    """
    n_bins = F.pow(2, F.length(F.bin(F.col("needed") - 1)) - 1).cast("long")
    vehicle = F.struct(
        "vid", "needed", "n_shared", F.isnull("listed").alias("is_frequent")
    )
    entry_pairs = materialize(
        entries.groupBy("vid", F.pmod(F.xxhash64("entry"), n_bins))
        .agg(F.sort_array(F.collect_list("entry")).alias("bin"))
        .join(hint_shuffle_join(representatives), "vid")
        .select(
            vehicle.alias("one"),
            F.explode(_unordered_pairs(F.col("bin"))).alias("couple"),
        ),
        "couples",
    )
    frequent = entry_pairs.filter("one.is_frequent").withColumnRenamed("one", "other")
    min_overlap = F.greatest("one.needed", "other.needed")
    candidates = (
        join_in_blocks(entry_pairs, frequent, ["couple"])
        .filter(~F.col("one.is_frequent") | (F.col("one.vid") < F.col("other.vid")))
        .filter(min_overlap <= F.least("one.n_shared", "other.n_shared"))
        .select(
            F.col("one.vid").alias("a"),
            F.col("other.vid").alias("b"),
            min_overlap.alias("needed"),
        )
        .distinct()
    )
    return materialize(
        candidates.join(
            hint_shuffle_join(entries.select(F.col("vid").alias("a"), "entry")), "a"
        )
        .join(
            hint_shuffle_join(entries.select(F.col("vid").alias("b"), "entry")),
            ["b", "entry"],
        )
        .groupBy("a", "b", "needed")
        .count()
        .filter(F.col("count") >= F.col("needed"))
        .select("a", "b"),
        "links",
    )


def convoy_groups(reports: DataFrame) -> DataFrame:
    """Return each linked vehicle with its group id (lowest ``vid``), group size and link count."""
    entries = _find_shared_entries(reports)
    members = _assign_representatives(entries)
    representatives = members.filter(F.col("vid") == F.col("leader"))
    occasional = materialize(_match_occasional_vehicles(representatives), "occasional")
    edges = _link_frequent_vehicles(entries, representatives)
    star_edges = occasional.select("leader", F.explode("hubs").alias("hub")).filter(
        "leader != hub"
    )
    components = connected_components(edges.union(star_edges)).withColumnRenamed(
        "node", "leader"
    )

    symmetric_edges = edges.toDF("leader", "vid").union(edges.select("b", "a"))
    neighbour_counts = (
        symmetric_edges.join(
            hint_shuffle_join(representatives.select("vid", "n_twins")), "vid"
        )
        .groupBy("leader")
        .agg(F.sum("n_twins").alias("n_partners"))
    )
    linked_vehicles = materialize(
        members.join(hint_shuffle_join(neighbour_counts), "leader", "left")
        .join(hint_shuffle_join(occasional), "leader", "left")
        .join(hint_shuffle_join(components), "leader", "left")
        .select(
            "vid",
            F.coalesce("component", "leader").alias("group_id"),
            (F.coalesce("n_alike", "n_twins") - 1 + F.zeroifnull("n_partners")).alias(
                "n_links"
            ),
        )
        .filter(F.col("n_links") > 0),
        "linked-vehicles",
    )
    group_sizes = linked_vehicles.groupBy("group_id").agg(
        F.count("*").alias("group_size")
    )
    with_group_size = linked_vehicles.join(hint_shuffle_join(group_sizes), "group_id")
    return with_group_size.select("vid", "group_id", "group_size", "n_links")


def convoy_groups_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vehicles that repeatedly enter the road together."""
    return convoy_groups(read_reports(spark, data_dir))
