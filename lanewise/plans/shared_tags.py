"""Split the reports of a shared or cloned id into per-vehicle tracks.

A vehicle reports every thirty seconds, near the position predicted by its last speed. Each
observation is extrapolated and matched to the nearest actual observation at that later timestamp;
the connected components of the matches are the tracks. Matching sorts each carriageway and second
by position and compares only adjacent rows, avoiding a pairwise join however many vehicles share
the id.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanewise.domain import CARRIAGEWAY_KEYS, ENTRY_LANE, EXIT_LANE, REPORT_INTERVAL_S
from lanewise.functions.aggregates import first_by_arrival
from lanewise.functions.arithmetic import as_long
from lanewise.functions.clock import hour_start, period_start
from lanewise.functions.predicates import is_valid_speed, all_not_null
from lanewise.functions.road import FEET_PER_SECOND_AT_ONE_MPH, direction_sign
from lanewise.operators.components import connected_components
from lanewise.operators.joins import join_lookup
from lanewise.operators.ranking import top_per_group
from lanewise.sources.tables import read_reports
from lanewise.storage import materialize

_OBSERVATION_KEY = ["vid", *CARRIAGEWAY_KEYS, "time_s", "pos"]

# A strict pass finds high-confidence matches. A loose pass links the remaining endpoints, allowing
# for missing reports and unknown speeds. Tolerances are per reporting interval spanned.
_STRICT_TOLERANCE_FEET = 300
_LOOSE_TOLERANCE_FEET = 2000
_LOOSE_INTERVALS = 6
_ASSUMED_SPEED = 50


def shared_tags(reports: DataFrame, min_conflicts: int = 3) -> DataFrame:
    """Return ids that repeatedly sent conflicting observations within one reporting interval."""
    observation_hash = F.xxhash64(*_OBSERVATION_KEY)
    return (
        reports.filter(all_not_null(*_OBSERVATION_KEY))
        .groupBy("vid", period_start(REPORT_INTERVAL_S))
        .agg((F.min(observation_hash) != F.max(observation_hash)).alias("is_conflict"))
        .filter("is_conflict")
        .groupBy("vid")
        .agg(F.count("*").alias("n_conflicts"))
        .filter(F.col("n_conflicts") >= min_conflicts)
    )


def _extrapolate_positions(observations: DataFrame, max_intervals: int) -> DataFrame:
    """Extrapolate each observation at its own speed for 1 to ``max_intervals`` ``intervals``."""
    intervals = F.explode(F.sequence(F.lit(1), F.lit(max_intervals)))
    elapsed = F.col("intervals") * REPORT_INTERVAL_S
    displacement = (
        F.zeroifnull(direction_sign())
        * F.col("speed")
        * elapsed
        * FEET_PER_SECOND_AT_ONE_MPH
    )
    return observations.withColumn("intervals", intervals).withColumns(
        {"time_s": as_long("time_s") + elapsed, "pos": F.col("pos") + displacement}
    )


def _match_mutual_nearest(
    sources: DataFrame, targets: DataFrame, max_intervals: int, tolerance_feet: int
) -> DataFrame:
    """Return edges between mutual nearest neighbours ``a`` in ``sources`` and ``b`` in ``targets``.

    ``stretch`` is a locality key: edges of the same track usually share its value.
    """
    position_window = Window.partitionBy("vid", *CARRIAGEWAY_KEYS, "time_s").orderBy(
        "pos", "node"
    )
    is_extrapolated = F.col("intervals") > 0

    def next_value(name: str) -> Column:
        return F.lead(name).over(position_window)

    def source_value(name: str) -> Column:
        return F.when(is_extrapolated, F.col(name)).otherwise(next_value(name))

    def target_value(name: str) -> Column:
        return F.when(is_extrapolated, next_value(name)).otherwise(F.col(name))

    # Rows adjacent by position form a candidate pair if one is extrapolated and the other observed.
    observed = targets.filter(~F.col("lane").eqNullSafe(ENTRY_LANE)).withColumn(
        "intervals", F.lit(0)
    )
    is_candidate = is_extrapolated != (next_value("intervals") > 0)
    positions = _extrapolate_positions(sources, max_intervals).unionByName(observed)
    candidates = positions.withColumns(
        {
            "a": source_value("node"),
            "b": target_value("node"),
            "bridged": source_value("intervals"),
            "miss": F.when(is_candidate, next_value("pos") - F.col("pos")),
            "rejoins": (source_value("lane") == EXIT_LANE)
            & (target_value("lane") != EXIT_LANE),
        }
    )
    error_feet = F.col("miss")
    has_better_match = (F.lag(error_feet).over(position_window) <= error_feet) | (
        next_value("miss") < error_feet
    )
    locality_key = F.xxhash64(
        "vid", *CARRIAGEWAY_KEYS, hour_start(), F.pmod("time_s", REPORT_INTERVAL_S)
    )
    return (
        candidates.withColumn(
            "is_ruled_out", (has_better_match | F.col("rejoins")).eqNullSafe(True)
        )
        .filter(
            (error_feet <= F.col("bridged") * tolerance_feet) & ~F.col("is_ruled_out")
        )
        .select("a", "b", "bridged", locality_key.alias("stretch"))
    )


def _link_observations(observations: DataFrame) -> DataFrame:
    strict_edges = materialize(
        _match_mutual_nearest(observations, observations, 1, _STRICT_TOLERANCE_FEET),
        "sure-links",
    )
    unmatched_sources = observations.join(
        strict_edges.select(F.col("a").alias("node")), "node", "anti"
    )
    unmatched_targets = observations.join(
        strict_edges.select(F.col("b").alias("node")), "node", "anti"
    )
    loose_edges = _match_mutual_nearest(
        unmatched_sources, unmatched_targets, _LOOSE_INTERVALS, _LOOSE_TOLERANCE_FEET
    )
    return strict_edges.unionByName(
        top_per_group(loose_edges, ["a"], ["bridged"], 1).drop("place")
    )


def split_shared_tag_tracks(reports: DataFrame) -> DataFrame:
    """Return all reports of shared ids, each with the ``track_id`` of the vehicle that sent it.

    A track is one vehicle's continuous drive along one carriageway, identified by its lowest
    ``seq``. Reports with an incomplete position get a null ``track_id``.
    """
    shared_reports = join_lookup(
        reports, materialize(shared_tags(reports), "shared-tags"), ["vid"]
    )
    reported_speed = first_by_arrival(F.when(is_valid_speed(), F.col("spd")))
    speed = F.coalesce(reported_speed, F.lit(_ASSUMED_SPEED))
    observations = materialize(
        shared_reports.filter(all_not_null(*_OBSERVATION_KEY))
        .groupBy(*_OBSERVATION_KEY)
        .agg(
            F.min("seq").alias("node"),
            speed.alias("speed"),
            first_by_arrival("lane").alias("lane"),
        ),
        "sightings",
    )
    components = connected_components(
        _link_observations(observations), near=["stretch"]
    )
    track_id = F.coalesce("component", "node").alias("track_id")
    tracks = observations.join(components, "node", "left").select(
        *_OBSERVATION_KEY, track_id
    )
    return shared_reports.join(tracks, _OBSERVATION_KEY, "left").select(
        *reports.columns, "track_id"
    )


def split_shared_tag_tracks_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the reports of shared ids to per-vehicle tracks."""
    return split_shared_tag_tracks(read_reports(spark, data_dir))
