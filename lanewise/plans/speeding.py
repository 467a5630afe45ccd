"""Speeding by zone, expressway and posted limit, and vehicle average speeds on all segments."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.domain import (
    CITY_APPROACH,
    EASTBOUND,
    N_SEGMENTS,
    SEGMENT_KEYS,
    SEGMENT_FEET,
    SpeedZone,
)
from lanewise.functions.aggregates import report_count, vehicle_count
from lanewise.functions.arithmetic import as_long, clamp
from lanewise.functions.clock import (
    FIVE_MINUTES,
    HOUR,
    hour_of_day,
    hour_start,
    period_start,
)
from lanewise.functions.predicates import (
    in_zone,
    is_valid_speed,
    all_not_null,
    speeding_in,
    fields_equal,
)
from lanewise.operators.ranking import top_per_group
from lanewise.operators.sequences import one_per_second, sessionize
from lanewise.operators.windows import assign_windows, group_by_window
from lanewise.plans.reports import (
    to_partial_aggregates,
    speed_ranking_order,
    build_vehicle_list_chunks,
    aggregate_speed_totals,
    compute_vehicle_averages,
    merge_vehicle_list_chunks,
)
from lanewise.sinks.files import store, write_csv
from lanewise.sources.tables import read_reports, read_table
from lanewise.storage import materialize, require_absent, work_folder

logger = logging.getLogger(__name__)


def speeding_by_expressway(
    reports: DataFrame, zone: SpeedZone = CITY_APPROACH, window_s: int = FIVE_MINUTES
) -> DataFrame:
    """Compute the speeding report per expressway, with a distinct vehicle count."""
    violations = reports.filter(speeding_in(zone) & all_not_null("vid", "xway"))
    # Materialize the small set of violations so the input is scanned once for both aggregations.
    violations = materialize(
        violations.select("seq", "time_s", "vid", "xway"), "speeding"
    )
    windowed = assign_windows(violations, window_s)
    vehicle_counts = group_by_window(windowed, "xway").agg(vehicle_count())
    return (
        merge_vehicle_list_chunks(
            build_vehicle_list_chunks(to_partial_aggregates(windowed), "xway"), "xway"
        )
        .join(vehicle_counts, ["window_start", "xway"])
        .select("xway", "window_start", "first_time", "n_reports", "n_vehicles", "vids")
    )


def _zone_rejection_reason() -> Column:
    return (
        F.when(
            ~all_not_null("window_s", "speed_limit", "start_segment", "end_segment"),
            "incomplete",
        )
        .when(F.col("window_s") <= 0, "window_not_positive")
        .when(F.col("start_segment") > F.col("end_segment"), "reversed_range")
    )


def unusable_zones(zones: DataFrame) -> DataFrame:
    """Return the configured zones that fail validation, with the rejection reason in ``fault``."""
    return zones.withColumn("fault", _zone_rejection_reason()).filter(
        all_not_null("fault")
    )


def find_zone_violations(reports: DataFrame, zones: DataFrame) -> DataFrame:
    """Join each eastbound report to every configured zone whose speed limit it violates.

    Zones are exploded to one row per segment, which turns the range join into an equi-join.
    Out-of-range segments are clamped to one key at each end of the road to bound the fan-out.
    """

    def segment_join_key(segment_col: str) -> Column:
        return clamp(segment_col, -1, N_SEGMENTS)

    join_keys = F.sequence(
        segment_join_key("start_segment"), segment_join_key("end_segment")
    )
    lowest_limit = zones.agg(F.min("speed_limit")).first()[0]
    return (
        reports.filter(
            (F.col("dir") == EASTBOUND)
            & (F.col("spd") > lowest_limit)
            & all_not_null("vid")
        )
        .withColumn("road_key", segment_join_key("seg"))
        .join(zones.withColumn("road_key", F.explode(join_keys)), "road_key")
        .filter(F.col("seg").between(F.col("start_segment"), F.col("end_segment")))
        .filter(F.col("spd") > F.col("speed_limit"))
        .drop("road_key")
    )


def speeding_all_zones(reports: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute speeding reports for all valid zones in one scan, each with its own window size."""
    violations = find_zone_violations(
        reports.filter(all_not_null("xway")),
        zones.filter(_zone_rejection_reason().isNull()),
    )
    windowed = violations.withColumn("window_start", period_start(F.col("window_s")))
    vehicle_lists = merge_vehicle_list_chunks(
        build_vehicle_list_chunks(to_partial_aggregates(windowed), "zone_id"), "zone_id"
    )
    return vehicle_lists.select(
        "zone_id", "window_start", "first_time", "xway", "n_reports", "vids"
    )


def publish_zone_reports(
    reports: DataFrame,
    zones: DataFrame,
    output: str,
    rejected_output: str | None = None,
) -> DataFrame:
    """Write the speeding reports as CSV partitioned by zone, and a table of rejected zones."""
    require_absent(reports.sparkSession, output, rejected_output)
    if n_rejected := store(
        unusable_zones(zones), "unusable-zones", rejected_output
    ).count():
        logger.warning("skipping %d unusable zones", n_rejected)
    return write_csv(
        speeding_all_zones(reports, zones), output, partition_by=["zone_id"]
    )


def repeat_speeders(
    reports: DataFrame, zones: DataFrame, min_hours: int = 2
) -> DataFrame:
    """List the vehicles that exceeded a zone's limit in at least ``min_hours`` distinct hours.

    Offences are deduplicated by vehicle and second, so resent reports and overlapping zones count
    once.
    """
    # The sets per vehicle and hour are bounded by 3,600 timestamps and the configured zones.
    hourly_violations = (
        find_zone_violations(reports, zones)
        .groupBy("vid", hour_start())
        .agg(
            F.collect_set("time_s").alias("times"),
            F.collect_set("zone_id").alias("zones"),
            F.max("spd").alias("spd"),
        )
    )
    zone_ids = F.array_distinct(F.flatten(F.collect_set(F.sort_array("zones"))))
    return (
        hourly_violations.groupBy("vid")
        .agg(
            F.sum(F.size("times")).alias("n_offences"),
            F.count("*").alias("n_hours"),
            as_long(F.size(zone_ids)).alias("n_zones"),
            F.max("spd").alias("top_speed"),
            F.min(F.array_min("times")).alias("first_time"),
            F.max(F.array_max("times")).alias("last_time"),
        )
        .filter(F.col("n_hours") >= min_hours)
    )


def posted_limit_compliance(reports: DataFrame, road_segments: DataFrame) -> DataFrame:
    """Measure speeding against each segment's posted limit, by district and hour of the day."""
    limits = road_segments.filter(all_not_null("speed_limit")).fillna(
        {"district": "unknown"}
    )
    is_speeding = F.col("spd") > F.col("speed_limit")
    return (
        reports.filter(is_valid_speed())
        .join(limits, list(SEGMENT_KEYS))
        .groupBy("district", hour_of_day())
        .agg(
            report_count(),
            F.count_if(is_speeding).alias("n_over"),
            F.count_distinct(F.when(is_speeding, F.col("vid"))).alias(
                "n_vehicles_over"
            ),
            F.avg(F.when(is_speeding, as_long("spd") - F.col("speed_limit"))).alias(
                "mean_excess"
            ),
        )
    )


def section_speed_control(
    reports: DataFrame, zone: SpeedZone = CITY_APPROACH, max_gap_s: int = 120
) -> DataFrame:
    """Find zone traversals of at least a mile whose average speed exceeds the zone's limit.

    Speed is computed from distance and elapsed time; reported speeds are ignored.
    """
    observations = reports.filter(in_zone(zone) & all_not_null("vid", "xway", "pos"))
    traversals = sessionize(
        one_per_second(observations, "xway", "pos"),
        ["vid"],
        max_gap_s=max_gap_s,
        linked=lambda prev, curr: fields_equal(prev, curr, "xway"),
        ends=["xway", "pos"],
        keep=F.col("n_reports") > 1,
    )
    distance_feet = (as_long("end_pos") - F.col("start_pos")) * (
        1 if zone.direction == EASTBOUND else -1
    )
    duration_s = as_long("end_time") - F.col("start_time")
    # 15 mph is 22 feet per second; integer arithmetic keeps the comparison exact.
    is_speeding = distance_feet * 15 > duration_s * 22 * zone.speed_limit
    return traversals.filter((distance_feet >= SEGMENT_FEET) & is_speeding).select(
        "vid",
        "start_time",
        "end_time",
        F.col("start_xway").alias("xway"),
        distance_feet.alias("distance_feet"),
        (distance_feet * 15 / (duration_s * 22)).alias("section_speed"),
    )


def _compute_hourly_averages(reports: DataFrame, *by: str) -> DataFrame:
    windowed = assign_windows(
        reports.filter(all_not_null("vid", "spd", "xway", "seg")), HOUR
    )
    averages = compute_vehicle_averages(
        aggregate_speed_totals(to_partial_aggregates(windowed), *by)
    )
    return averages.withColumnRenamed("window_start", "hour_start")


def vehicle_avg_speed_all_segments(reports: DataFrame) -> DataFrame:
    """Compute each vehicle's hourly average speed per segment, across all expressways."""
    return _compute_hourly_averages(reports, "seg").select(
        "seg", "hour_start", "vid", "first_time", "xway", "n_reports", "avg_speed"
    )


def fastest_vehicles_per_segment(reports: DataFrame, top_n: int = 3) -> DataFrame:
    """Rank the ``top_n`` fastest vehicles per expressway, segment and hour."""
    keys = ["xway", "seg", "hour_start"]
    ranked = top_per_group(
        _compute_hourly_averages(reports, "xway", "seg"),
        keys,
        speed_ranking_order(),
        top_n,
    )
    return ranked.select(*keys, "place", "vid", "avg_speed")


def speeding_by_expressway_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report speeding on the city approach per expressway and five-minute window."""
    return speeding_by_expressway(read_reports(spark, data_dir))


def speeding_all_zones_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the speeding reports for all configured zones."""
    zones = read_table(spark, data_dir, "speed_zones")
    output = work_folder(spark, "zone-reports")
    return publish_zone_reports(read_reports(spark, data_dir), zones, output)


def repeat_speeders_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles speeding in the configured zones in two or more distinct hours."""
    zones = read_table(spark, data_dir, "speed_zones")
    return repeat_speeders(read_reports(spark, data_dir), zones)


def posted_limit_compliance_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure speeding against posted limits by district and hour of the day."""
    road_segments = read_table(spark, data_dir, "road_segments")
    return posted_limit_compliance(read_reports(spark, data_dir), road_segments)


def section_speed_control_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find traversals of the city approach whose average speed exceeds the limit."""
    return section_speed_control(read_reports(spark, data_dir))


def vehicle_avg_speed_all_segments_query(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Compute hourly average speeds per vehicle on all segments."""
    return vehicle_avg_speed_all_segments(read_reports(spark, data_dir))


def fastest_vehicles_per_segment_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three fastest vehicles per expressway, segment and hour."""
    return fastest_vehicles_per_segment(read_reports(spark, data_dir))
