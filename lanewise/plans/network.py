"""Network-wide jobs: patrol response times and a gap-filled speed map."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.domain import CARRIAGEWAY_KEYS, SEGMENT_KEYS, DEFAULT_SECONDS_PER_MILE
from lanewise.functions.aggregates import seconds_per_mile
from lanewise.functions.clock import DAY, HOUR, period_start, periods_covering
from lanewise.functions.predicates import in_traffic_flow, all_not_null
from lanewise.operators.shortest_paths import find_nearest_sources
from lanewise.plans.segments import aggregate_segment_traffic
from lanewise.sources.tables import read_reports, read_table
from lanewise.storage import materialize

_MAP_TILE_S = 7 * DAY


def patrol_response_times(
    reports: DataFrame, road_segments: DataFrame, road_links: DataFrame
) -> DataFrame:
    """Find each segment's nearest depot by travel time at observed speeds.

    A link's cost is the travel time across its origin segment. The depot and response time are null
    for unreachable segments.
    """
    segment_costs = (
        reports.where(in_traffic_flow() & (F.col("spd") > 0))
        .groupBy(*SEGMENT_KEYS)
        .agg(seconds_per_mile().alias("cost"))
    )
    origins = road_segments.join(segment_costs, list(SEGMENT_KEYS), "left").select(
        F.col("segment_id").alias("origin"),
        F.coalesce("cost", F.lit(DEFAULT_SECONDS_PER_MILE)).alias("cost"),
        F.col("xway").alias("region"),
    )
    # Link targets missing from ``road_segments`` get no outgoing edges, and the final join drops them.
    links = road_links.withColumnsRenamed(
        {"from_segment_id": "origin", "to_segment_id": "target"}
    )
    nodes = road_segments.withColumnRenamed("segment_id", "node")
    routes = find_nearest_sources(
        links.join(origins, "origin"), nodes.where("has_depot")
    )
    return nodes.join(routes, "node", "left").select(
        F.col("node").alias("segment_id"),
        F.col("distance").alias("response_s"),
        F.col("source").alias("depot_segment_id"),
    )


def _fill_unobserved_cells(tile: pd.DataFrame, n_iterations: int) -> pd.DataFrame:
    """Run Jacobi iterations that set each unobserved cell to the mean of its neighbours."""
    seg = tile["seg"].to_numpy("int64")
    hour = tile["hour_start"].to_numpy()
    cells = pd.MultiIndex.from_arrays([seg, hour])
    neighbour_keys = [
        (seg - 1, hour),
        (seg + 1, hour),
        (seg, hour - HOUR),
        (seg, hour + HOUR),
    ]
    neighbours = np.stack(
        [cells.get_indexer(pd.MultiIndex.from_arrays(key)) for key in neighbour_keys]
    )
    exists = neighbours >= 0
    fill_mask = ~tile["is_observed"].to_numpy() & exists.any(axis=0)
    neighbours = neighbours[:, fill_mask]
    exists = exists[:, fill_mask]

    speed = tile["speed"].to_numpy(copy=True)
    for _ in range(n_iterations):
        speed[fill_mask] = (speed[neighbours] * exists).sum(axis=0) / exists.sum(axis=0)
    return tile.assign(speed=speed)


def speed_map_fill(
    reports: DataFrame, road_segments: DataFrame, n_iterations: int = 10
) -> DataFrame:
    """Return an observed or imputed speed for every segment in each hour with any network traffic.

    Unobserved cells start at the overall mean and are relaxed toward adjacent segments and hours.
    Values propagate one hour per iteration, so each week of a carriageway, padded by ``n_iterations``
    hours on both sides, can be solved independently, and all iterations share one shuffle.
    """
    observed = materialize(
        aggregate_segment_traffic(reports, HOUR)
        .withColumnRenamed("slot_start", "hour_start")
        .join(road_segments, list(SEGMENT_KEYS), "semi"),
        "observed-speeds",
    )
    overall_speed = observed.agg(F.sum("speed_sum") / F.sum("n_reports")).scalar()
    hour = F.col("hour_start")
    margin = n_iterations * HOUR
    tiles = (
        road_segments.withColumn(
            "hours", observed.agg(F.collect_set("hour_start")).scalar()
        )
        .select("segment_id", *SEGMENT_KEYS, F.explode("hours").alias("hour_start"))
        .join(observed, [*SEGMENT_KEYS, "hour_start"], "left")
        .select(
            "segment_id",
            *SEGMENT_KEYS,
            "hour_start",
            all_not_null("mean_speed").alias("is_observed"),
            F.coalesce("mean_speed", overall_speed).alias("speed"),
        )
        .withColumn(
            "tile",
            F.explode(periods_covering(_MAP_TILE_S, hour - margin, hour + margin)),
        )
    )
    return (
        tiles.groupBy(*CARRIAGEWAY_KEYS, "tile")
        .applyInPandas(
            lambda tile: _fill_unobserved_cells(tile, n_iterations), tiles.schema
        )
        .where(F.col("tile") == period_start(_MAP_TILE_S, hour))
        .select("segment_id", "hour_start", "is_observed", "speed")
    )


def patrol_response_times_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the patrol depot with the shortest response time for each segment."""
    road_segments = read_table(spark, data_dir, "road_segments")
    road_links = read_table(spark, data_dir, "road_links")
    return patrol_response_times(
        read_reports(spark, data_dir), road_segments, road_links
    )


def speed_map_fill_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gap-filled hourly speed map."""
    road_segments = read_table(spark, data_dir, "road_segments")
    return speed_map_fill(read_reports(spark, data_dir), road_segments)
