"""Safety event detection: weaving, hard braking, wrong-way driving and collisions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.domain import (
    CARRIAGEWAY_KEYS,
    EASTBOUND,
    SEGMENT_KEYS,
    TRAVEL_LANES,
    WESTBOUND,
)
from lanewise.functions.arithmetic import as_long
from lanewise.functions.clock import MINUTE, period_start, periods_covering
from lanewise.functions.predicates import (
    on_travel_lane,
    is_valid_speed,
    all_not_null,
    fields_equal,
)
from lanewise.functions.road import direction_sign
from lanewise.operators.joins import join_in_blocks
from lanewise.operators.sequences import one_per_second, sessionize, steps
from lanewise.sources.tables import read_reports
from lanewise.storage import materialize

HARD_BRAKING_MPH = 25

# A stop requires at least STOP_REPORTS reports from one location with no gap over STOP_GAP_S.
LOCATION_KEY = ("xway", "dir", "lane", "pos")
STOP_REPORTS = 4
STOP_GAP_S = 90


def _on_same_carriageway() -> Column:
    return fields_equal(
        F.col("previous"), F.struct(*CARRIAGEWAY_KEYS), *CARRIAGEWAY_KEYS
    )


def weaving_and_braking_spots(reports: DataFrame) -> DataFrame:
    """Count lane changes and hard braking events between consecutive reports, per segment."""
    valid_reports = reports.filter(
        is_valid_speed() & all_not_null("vid", "lane", *SEGMENT_KEYS)
    )
    previous = F.col("previous")
    on_main_road = on_travel_lane() & previous["lane"].isin(*TRAVEL_LANES)
    return (
        steps(
            one_per_second(valid_reports, "spd", "lane", *SEGMENT_KEYS), ["vid"], MINUTE
        )
        .filter(on_main_road & _on_same_carriageway())
        .groupBy(*SEGMENT_KEYS)
        .agg(
            F.count("*").alias("n_steps"),
            F.count_if(previous["lane"] != F.col("lane")).alias("n_lane_changes"),
            F.count_if(previous["spd"] - F.col("spd") >= HARD_BRAKING_MPH).alias(
                "n_hard_brakes"
            ),
        )
    )


def wrong_way_runs(reports: DataFrame, min_steps: int = 3) -> DataFrame:
    """Find vehicles that moved against the direction of traffic for several consecutive reports.

    Backward steps are rare, so they are selected first and only those rows are sessionized.
    """
    position_cols = [*CARRIAGEWAY_KEYS, "pos"]
    valid_reports = reports.filter(
        F.col("dir").isin(EASTBOUND, WESTBOUND) & all_not_null("vid", *position_cols)
    )
    backward_feet = (F.col("previous.pos") - as_long("pos")) * direction_sign()
    backward_steps = (
        steps(one_per_second(valid_reports, *position_cols), ["vid"], MINUTE)
        .withColumns(
            {"distance_feet": backward_feet, "since": F.col("previous.time_s")}
        )
        .filter(_on_same_carriageway() & (F.col("distance_feet") > 0))
    )
    runs = sessionize(
        backward_steps,
        ["vid"],
        max_gap_s=MINUTE,
        linked=lambda prev, curr: prev["time"] == curr["since"],
        ends=["since"],
        totals={"xway": F.min, "dir": F.min, "distance_feet": F.sum},
        keep=F.col("n_reports") >= min_steps,
    )
    return runs.select(
        "vid",
        F.col("start_since").alias("start_time"),
        "end_time",
        *CARRIAGEWAY_KEYS,
        F.col("n_reports").alias("n_steps"),
        "distance_feet",
    )


def stops(reports: DataFrame) -> DataFrame:
    """Return each vehicle stop on a travel lane, with ``start_time`` and ``end_time``."""
    stationary = reports.filter(
        (F.col("spd") == 0) & on_travel_lane() & all_not_null("vid", *LOCATION_KEY)
    )
    deduplicated = stationary.select("vid", *LOCATION_KEY, "time_s").distinct()
    has_min_reports = F.col("n_reports") >= STOP_REPORTS
    return sessionize(
        deduplicated, ["vid", *LOCATION_KEY], max_gap_s=STOP_GAP_S, keep=has_min_reports
    )


def accident_detection(reports: DataFrame) -> DataFrame:
    """Find pairs of vehicles that were stopped at the same location at the same time.

    When two stops overlap, one starts during the other. Each stop is therefore joined only to the
    stops active at its location in its starting minute, rather than to all stops at that location.
    Skewed (location, minute) join keys are split across tasks.
    """
    stop = F.struct("start_time", "vid", "end_time")
    vehicle_stops = materialize(stops(reports), "stops")
    minutes = periods_covering(MINUTE, "start_time", "end_time")
    active_stops = vehicle_stops.select(
        *LOCATION_KEY, F.explode(minutes).alias("minute"), stop.alias("first")
    )
    starting_stops = vehicle_stops.select(
        *LOCATION_KEY,
        period_start(MINUTE, "start_time").alias("minute"),
        stop.alias("second"),
    )
    first, second = F.col("first"), F.col("second")
    return (
        join_in_blocks(active_stops, starting_stops, [*LOCATION_KEY, "minute"])
        .filter((first < second) & (second["start_time"] <= first["end_time"]))
        .select(
            *LOCATION_KEY,
            F.least(first["vid"], second["vid"]).alias("vid_a"),
            F.greatest(first["vid"], second["vid"]).alias("vid_b"),
            second["start_time"].alias("start_time"),
            F.least(first["end_time"], second["end_time"]).alias("end_time"),
        )
    )


def weaving_and_braking_spots_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lane changes and hard braking events per segment."""
    return weaving_and_braking_spots(read_reports(spark, data_dir))


def wrong_way_runs_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect runs of wrong-way driving."""
    return wrong_way_runs(read_reports(spark, data_dir))


def accident_detection_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely collisions."""
    return accident_detection(read_reports(spark, data_dir))
