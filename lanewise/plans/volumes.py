"""Traffic volume aggregations by hour, expressway, ramp, lane and vehicle class."""

import string

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanewise.domain import (
    CARRIAGEWAY_KEYS,
    CITY_APPROACH,
    CITY_CENTRE_SEGMENT,
    ENTRY_LANE,
    EXIT_LANE,
    GENERAL_SPEED_LIMIT,
    SEGMENT_KEYS,
    TRAVEL_LANES,
    SpeedZone,
)
from lanewise.functions.aggregates import (
    first_by_arrival,
    report_count,
    truncated_mean,
    vehicle_count,
)
from lanewise.functions.arithmetic import truncating_div
from lanewise.functions.clock import (
    DAY,
    HOUR,
    QUARTER_HOUR,
    day_start,
    hour_start,
    period_start,
)
from lanewise.functions.predicates import (
    on_entry_lane,
    on_exit_lane,
    on_segment,
    is_valid_speed,
    all_not_null,
    speeding_in,
)
from lanewise.operators.ranking import top_per_group
from lanewise.plans.reports import speed_ranking_order
from lanewise.sources.tables import read_reports, read_table


def hourly_traffic_summary(
    reports: DataFrame,
    zone: SpeedZone = CITY_APPROACH,
    segment: int = CITY_CENTRE_SEGMENT,
) -> DataFrame:
    """Summarize exits, speeding in a zone and the fastest vehicle on a segment per hour.

    All three are computed in one scan: reports from the segment are grouped by vehicle, and the
    rest under a null key.
    """
    segment_vid = F.when(on_segment(segment) & all_not_null("spd"), F.col("vid"))
    per_vehicle = reports.groupBy(hour_start(), segment_vid.alias("vid")).agg(
        report_count(),
        F.count_if(on_exit_lane()).alias("n_exit_reports"),
        F.count_if(speeding_in(zone)).alias("n_speeding"),
        truncated_mean("spd").alias("avg_speed"),
        first_by_arrival("time_s").alias("first_time"),
    )
    sort_key = F.when(all_not_null("vid"), F.struct(*speed_ranking_order()))
    return per_vehicle.groupBy("hour_start").agg(
        *(
            F.sum(name).alias(name)
            for name in ("n_reports", "n_exit_reports", "n_speeding")
        ),
        F.count("vid").alias("n_segment_vehicles"),
        F.min_by("vid", sort_key).alias("fastest_vid"),
        F.min_by("avg_speed", sort_key).alias("fastest_avg_speed"),
    )


def exit_volume_by_expressway(reports: DataFrame) -> DataFrame:
    """Count hourly exits per expressway, with the hour-over-hour change."""
    prev_hour_window = (
        Window.partitionBy("xway").orderBy("hour_start").rangeBetween(-HOUR, -HOUR)
    )
    prev_hour_count = F.zeroifnull(F.sum("n_reports").over(prev_hour_window))
    return (
        reports.filter(on_exit_lane() & all_not_null("xway"))
        .groupBy("xway", hour_start())
        .agg(
            first_by_arrival("time_s").alias("first_time"),
            report_count(),
            vehicle_count(),
        )
        .withColumn("hourly_change", F.col("n_reports") - prev_hour_count)
    )


def busiest_exits(reports: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank each day's busiest exit ramps, with their share of that day's exits on all ramps."""
    ramp_counts = (
        reports.filter(on_exit_lane() & all_not_null(*SEGMENT_KEYS))
        .groupBy(day_start(), *SEGMENT_KEYS)
        .agg(report_count(), vehicle_count())
    )
    day_total = F.sum("n_reports").over(Window.partitionBy("day_start"))
    shares = ramp_counts.withColumn("share", F.col("n_reports") / day_total)
    ranked = top_per_group(
        shares, ["day_start"], [F.desc("n_reports"), *SEGMENT_KEYS], top_n
    )
    return ranked.select(
        "day_start", "place", *SEGMENT_KEYS, "n_reports", "n_vehicles", "share"
    )


def traffic_rollup(reports: DataFrame) -> DataFrame:
    """Roll up traffic by day, expressway and direction, with subtotals at every coarser grain.

    Reports are pre-aggregated per vehicle so that the rollup has fewer rows to expand.
    """
    per_vehicle = (
        reports.filter(all_not_null(*CARRIAGEWAY_KEYS))
        .groupBy(day_start(), *CARRIAGEWAY_KEYS, "vid")
        .agg(
            report_count(),
            F.count_if(on_exit_lane()).alias("n_exit_reports"),
            F.sum("spd").alias("speed_sum"),
            F.count("spd").alias("n_speeds"),
        )
    )
    grains = F.lit(["direction", "expressway", "day", "all"])
    totals = per_vehicle.rollup("day_start", *CARRIAGEWAY_KEYS).agg(
        F.get(grains, F.bit_count(F.grouping_id())).alias("grain"),
        F.sum("n_reports").alias("n_reports"),
        F.sum("n_exit_reports").alias("n_exit_reports"),
        vehicle_count(),
        truncating_div(F.sum("speed_sum"), F.sum("n_speeds")).alias("avg_speed"),
    )
    return totals.select("grain", *totals.drop("grain").columns)


def lane_usage(reports: DataFrame) -> DataFrame:
    """Pivot each carriageway's hourly report counts by lane, with average travel-lane speeds."""
    lane = F.col("lane")
    valid_speed = F.when(is_valid_speed(), F.col("spd"))
    return (
        reports.filter(all_not_null(*CARRIAGEWAY_KEYS))
        .groupBy(*CARRIAGEWAY_KEYS, hour_start())
        .agg(
            F.count_if(on_entry_lane()).alias("n_entry"),
            *(F.count_if(lane == n).alias(f"n_lane_{n}") for n in TRAVEL_LANES),
            F.count_if(on_exit_lane()).alias("n_exit"),
            F.count_if(lane.isNull() | ~lane.between(ENTRY_LANE, EXIT_LANE)).alias(
                "n_other"
            ),
            *(
                truncated_mean(F.when(lane == n, valid_speed)).alias(f"speed_lane_{n}")
                for n in TRAVEL_LANES
            ),
        )
    )


def peak_exit_hour(reports: DataFrame) -> DataFrame:
    """Find each carriageway's daily peak exit hour, using a window that slides by 15 minutes.

    ``peak_factor`` is 1 if all four quarter-hours have equal counts and 0.25 if all exits fall in
    one of them.
    """
    quarter_counts = (
        reports.filter(on_exit_lane() & all_not_null(*CARRIAGEWAY_KEYS))
        .groupBy(
            *CARRIAGEWAY_KEYS, day_start(), period_start(QUARTER_HOUR).alias("quarter")
        )
        .agg(report_count())
    )
    keys = [*CARRIAGEWAY_KEYS, "day_start"]
    min_start = F.greatest(F.col("quarter") - (HOUR - QUARTER_HOUR), "day_start")
    max_start = F.least("quarter", F.col("day_start") + (DAY - HOUR))
    windows = (
        quarter_counts.withColumn(
            "day_reports", F.sum("n_reports").over(Window.partitionBy(*keys))
        )
        .withColumn(
            "peak_start",
            F.explode(F.sequence(min_start, max_start, F.lit(QUARTER_HOUR))),
        )
        .groupBy(*keys, "peak_start")
        .agg(
            F.sum("n_reports").alias("peak_reports"),
            F.max("day_reports").alias("day_reports"),
            (F.sum("n_reports") / (F.max("n_reports") * 4)).alias("peak_factor"),
        )
    )
    return top_per_group(windows, keys, [F.desc("peak_reports"), "peak_start"], 1).drop(
        "place"
    )


def get_vehicle_classes(vehicles: DataFrame) -> DataFrame:
    """Return distinct ``vid`` and normalized ``vehicle_class`` pairs; blank classes become null."""
    # Lowercase only ASCII letters, so the result is locale-independent.
    normalized = F.translate(
        F.trim("vehicle_class"), string.ascii_uppercase, string.ascii_lowercase
    )
    return vehicles.select(
        "vid", F.nullif(normalized, F.lit("")).alias("vehicle_class")
    ).distinct()


def vehicle_class_counts(reports: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Aggregate each expressway's hourly traffic and speeding by registered vehicle class.

    Reports are pre-aggregated per vehicle and hour to avoid skew in the join with ``vehicles``.
    """
    per_vehicle = (
        reports.filter(all_not_null("vid", "xway"))
        .groupBy("xway", hour_start(), "vid")
        .agg(
            report_count(),
            F.count_if(F.col("spd") > GENERAL_SPEED_LIMIT).alias("n_speeding"),
        )
    )
    return (
        per_vehicle.join(get_vehicle_classes(vehicles).fillna("unknown"), "vid", "left")
        .fillna({"vehicle_class": "unregistered"})
        .groupBy("xway", "hour_start", "vehicle_class")
        .agg(
            F.sum("n_reports").alias("n_reports"),
            F.count("*").alias("n_vehicles"),
            F.sum("n_speeding").alias("n_speeding"),
        )
    )


def hourly_traffic_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exit counts, speeding counts and the fastest vehicle per hour."""
    return hourly_traffic_summary(read_reports(spark, data_dir))


def exit_volume_by_expressway_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly exit counts per expressway."""
    return exit_volume_by_expressway(read_reports(spark, data_dir))


def busiest_exits_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest exit ramps per day."""
    return busiest_exits(read_reports(spark, data_dir))


def traffic_rollup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic totals and subtotals for dashboards."""
    return traffic_rollup(read_reports(spark, data_dir))


def lane_usage_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly traffic per carriageway, pivoted by lane."""
    return lane_usage(read_reports(spark, data_dir))


def peak_exit_hour_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 60-minute window with the most exits per carriageway and day."""
    return peak_exit_hour(read_reports(spark, data_dir))


def vehicle_class_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly traffic per expressway and vehicle class."""
    vehicles = read_table(spark, data_dir, "vehicles")
    return vehicle_class_counts(read_reports(spark, data_dir), vehicles)
