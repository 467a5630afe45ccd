"""Journey analytics: vehicle trips, ramp-to-ramp journeys and cross-city travel times."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanewise.domain import (
    CARRIAGEWAY_KEYS,
    EASTBOUND,
    ENTRY_LANE,
    EXIT_LANE,
    MAX_JOURNEY_S,
    SEGMENT_KEYS,
    DEFAULT_SECONDS_PER_MILE,
    WESTBOUND,
)
from lanewise.functions.aggregates import (
    first_by_arrival,
    last_by_arrival,
    seconds_per_mile,
    vehicle_count,
)
from lanewise.functions.arithmetic import as_long, truncating_div
from lanewise.functions.clock import FIVE_MINUTES, HOUR, QUARTER_HOUR, period_start
from lanewise.functions.predicates import (
    in_traffic_flow,
    on_entry_lane,
    on_exit_lane,
    all_not_null,
)
from lanewise.operators.sequences import one_per_second, sessionize, steps
from lanewise.sinks.files import store
from lanewise.sources.tables import read_reports


def vehicle_trips(reports: DataFrame, max_gap_s: int = FIVE_MINUTES) -> DataFrame:
    """Sessionize each vehicle's reports into trips, splitting on gaps longer than ``max_gap_s``.

    A trip is complete if it begins on an entry ramp and ends on an exit ramp.
    """
    endpoint_cols = ["xway", "seg", "lane"]
    deduped = one_per_second(
        reports.filter(all_not_null("vid", "spd", *endpoint_cols)),
        "spd",
        *endpoint_cols,
    )
    is_complete = (F.col("start_lane") == ENTRY_LANE) & (F.col("end_lane") == EXIT_LANE)
    return sessionize(
        deduped, ["vid"], max_gap_s=max_gap_s, ends=endpoint_cols, totals={"spd": F.sum}
    ).select(
        "vid",
        "start_time",
        "end_time",
        "start_xway",
        "start_seg",
        "end_xway",
        "end_seg",
        "n_reports",
        truncating_div("spd", "n_reports").alias("avg_speed"),
        is_complete.alias("is_complete"),
    )


def match_entries_to_exits(reports: DataFrame) -> DataFrame:
    """Match each entry to the vehicle's next ramp report if it is an exit on the same carriageway.

    The two must fall in different seconds, so the entry is the last ramp report in its second and
    the exit is the first in its own. Reports are pre-aggregated to the first and last per vehicle
    and second before sorting.
    """
    fields = ["lane", *SEGMENT_KEYS]
    per_second = (
        reports.filter(
            (on_entry_lane() | on_exit_lane()) & all_not_null("vid", *SEGMENT_KEYS)
        )
        .groupBy("vid", "time_s")
        .agg(
            *(first_by_arrival(name).alias(name) for name in fields),
            *(last_by_arrival(name).alias(f"last_{name}") for name in [*fields, "seq"]),
        )
    )
    entry = F.col("previous")
    same_carriageway = (entry["last_xway"] == F.col("xway")) & (
        entry["last_dir"] == F.col("dir")
    )
    return (
        steps(per_second, ["vid"], MAX_JOURNEY_S)
        .filter((entry["last_lane"] == ENTRY_LANE) & on_exit_lane() & same_carriageway)
        .select(
            "vid",
            *CARRIAGEWAY_KEYS,
            entry["last_seq"].alias("entry_seq"),
            entry["time_s"].alias("entry_time"),
            entry["last_seg"].alias("entry_seg"),
            F.col("seg").alias("exit_seg"),
            (as_long("time_s") - entry["time_s"]).alias("duration_s"),
        )
    )


def origin_destination_matrix(reports: DataFrame) -> DataFrame:
    """Aggregate journey counts and durations for each pair of entry and exit ramps."""
    return (
        match_entries_to_exits(reports)
        .groupBy(*CARRIAGEWAY_KEYS, "entry_seg", "exit_seg")
        .agg(
            F.count("*").alias("n_passages"),
            vehicle_count(),
            F.min("duration_s").alias("min_duration_s"),
            F.avg("duration_s").alias("mean_duration_s"),
        )
    )


def departure_travel_times(
    reports: DataFrame, west_seg: int = 40, east_seg: int = 59
) -> DataFrame:
    """Estimate travel time over a segment range for each 15-minute departure slot with traffic.

    Each segment uses the speed of the slot in which the vehicle reaches it, which accounts for
    congestion that forms after departure. ``n_observed`` counts the segments with observed speeds.
    """
    is_moving = (
        in_traffic_flow() & (F.col("spd") > 0) & F.col("dir").isin(EASTBOUND, WESTBOUND)
    )
    segment_times = (
        reports.filter(is_moving & F.col("seg").between(west_seg, east_seg))
        .groupBy(*SEGMENT_KEYS, period_start(QUARTER_HOUR).alias("depart_s"))
        .agg(seconds_per_mile().alias("seconds"))
        .groupBy(*CARRIAGEWAY_KEYS, "depart_s")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("seg", "seconds"))).alias(
                "by_segment"
            )
        )
    )
    # A mile takes at most an hour, which bounds the lookahead window.
    max_travel_s = (east_seg - west_seg) * HOUR
    lookahead = (
        Window.partitionBy(*CARRIAGEWAY_KEYS)
        .orderBy("depart_s")
        .rangeBetween(0, max_travel_s)
    )
    times_by_slot = F.map_from_entries(
        F.collect_list(F.struct("depart_s", "by_segment")).over(lookahead)
    )

    def make_accumulator(travel_s: Column, n_observed: Column) -> Column:
        return F.struct(travel_s.alias("travel_s"), n_observed.alias("n_observed"))

    def add_segment(acc: Column, seg: Column) -> Column:
        slot_start = period_start(QUARTER_HOUR, F.col("depart_s") + acc["travel_s"])
        segment_time_s = F.col("timetable")[slot_start][seg]
        return make_accumulator(
            acc["travel_s"]
            + F.coalesce(segment_time_s, F.lit(DEFAULT_SECONDS_PER_MILE)),
            acc["n_observed"] + segment_time_s.isNotNull().cast("int"),
        )

    eastbound_route = F.sequence(F.lit(west_seg), F.lit(east_seg))
    route = F.when(F.col("dir") == EASTBOUND, eastbound_route).otherwise(
        F.reverse(eastbound_route)
    )
    return (
        segment_times.withColumn("timetable", times_by_slot)
        .withColumn(
            "drive",
            F.aggregate(route, make_accumulator(as_long(0), F.lit(0)), add_segment),
        )
        .select(*CARRIAGEWAY_KEYS, "depart_s", "drive.*")
    )


def vehicle_trips_query(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the trip table."""
    return store(vehicle_trips(read_reports(spark, data_dir)), "trips", output)


def origin_destination_matrix_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute journey counts and travel times between ramps."""
    return origin_destination_matrix(read_reports(spark, data_dir))


def departure_travel_times_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cross-city travel time for each departure slot."""
    return departure_travel_times(read_reports(spark, data_dir))
