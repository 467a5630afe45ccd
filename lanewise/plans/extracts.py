"""Simple extracts of the feed, each demonstrating one step of the standard reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.domain import CITY_APPROACH, CITY_CENTRE_SEGMENT, SEGMENT_KEYS
from lanewise.functions.aggregates import (
    top_ranked_row,
    first_by_arrival,
    report_count,
    truncated_mean,
)
from lanewise.functions.clock import FIVE_MINUTES, HOUR
from lanewise.functions.predicates import (
    on_exit_lane,
    on_segment,
    all_not_null,
    speeding_in,
)
from lanewise.operators.windows import (
    assign_windows,
    group_by_tumbling_window,
    with_event_time,
)
from lanewise.plans.reports import (
    SegmentSpeed,
    to_partial_aggregates,
    exit_lane_volume,
    labelled_union,
    build_vehicle_list_chunks,
    merge_vehicle_list_chunks,
)
from lanewise.sinks.files import write_csv
from lanewise.sources.archive import as_text_folder
from lanewise.sources.tables import read_line_archive, read_reports
from lanewise.sources.text import read_numbered_lines
from lanewise.storage import cached, work_folder


def lines_in_arrival_order_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of the text feed, numbered across files in read order."""
    with as_text_folder(read_line_archive(spark, data_dir)) as feed_dir:
        return read_numbered_lines(spark, feed_dir).select("read_no", "line")


def speed_readings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the report columns needed to compute average speeds."""
    return read_reports(spark, data_dir).select("time_s", "vid", "xway", "spd", "seg")


def exit_lane_reports_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports from exit ramps."""
    return read_reports(spark, data_dir).filter(on_exit_lane())


def reports_over_limit_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports that exceed the speed limit on the city approach."""
    return read_reports(spark, data_dir).filter(speeding_in(CITY_APPROACH))


def city_centre_reports_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports from the city-centre segment."""
    return read_reports(spark, data_dir).filter(on_segment(CITY_CENTRE_SEGMENT))


def event_times_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's event time as a timestamp."""
    return with_event_time(read_reports(spark, data_dir)).select(
        "seq", "time_s", "event_time"
    )


def reports_per_lane_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports per expressway and lane."""
    return read_reports(spark, data_dir).groupBy("xway", "lane").agg(report_count())


def first_sightings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time and location of each vehicle's first report in arrival order."""
    by_vehicle = (
        read_reports(spark, data_dir).filter(all_not_null("vid")).groupBy("vid")
    )
    return by_vehicle.agg(
        *(first_by_arrival(name).alias(name) for name in ("time_s", *SEGMENT_KEYS))
    )


def exiting_vehicles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the vehicles on each exit ramp per hour, in arrival order."""
    exits = read_reports(spark, data_dir).filter(
        on_exit_lane() & all_not_null("vid", *SEGMENT_KEYS)
    )
    chunks = build_vehicle_list_chunks(
        to_partial_aggregates(assign_windows(exits, HOUR)), *SEGMENT_KEYS
    )
    return merge_vehicle_list_chunks(chunks, *SEGMENT_KEYS).select(
        *SEGMENT_KEYS, "window_start", "vids"
    )


def overall_vehicle_speeds_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sum and integer-truncated mean of each vehicle's speeds."""
    by_vehicle = (
        read_reports(spark, data_dir).filter(all_not_null("vid", "spd")).groupBy("vid")
    )
    return by_vehicle.agg(
        F.sum("spd").alias("speed_sum"), truncated_mean("spd").alias("avg_speed")
    )


def top_speed_per_hour_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-speed report per hour, breaking ties by earliest arrival."""
    fastest = top_ranked_row(
        ["seq", "vid", "xway", "spd"], [-F.col("spd").cast("long"), F.col("seq")]
    )
    by_hour = group_by_tumbling_window(
        read_reports(spark, data_dir).filter(all_not_null("spd")), HOUR
    )
    return by_hour.agg(fastest.alias("fastest")).select("window_start", "fastest.*")


def reports_per_five_minutes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports per five-minute tumbling window across the whole network."""
    return group_by_tumbling_window(read_reports(spark, data_dir), FIVE_MINUTES).agg(
        report_count()
    )


def reports_per_vehicle_hour_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports per vehicle and hour."""
    reports_with_vid = read_reports(spark, data_dir).filter(all_not_null("vid"))
    return group_by_tumbling_window(reports_with_vid, HOUR, "vid").agg(report_count())


def expressway_exits_csv_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly exit counts per expressway to CSV and read them back."""
    reports = read_reports(spark, data_dir).filter(all_not_null("xway"))
    volume = exit_lane_volume(reports, by=["xway"], with_window=True)
    return write_csv(volume, work_folder(spark, "expressway-exits"))


def expressway_speeds_csv_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write city-centre average speeds and fastest vehicles per expressway to two CSV folders.

    Both outputs are derived from one cached aggregate.
    """
    report = SegmentSpeed(segment=CITY_CENTRE_SEGMENT)
    matching_reports = read_reports(spark, data_dir).filter(
        report.matches() & all_not_null("xway")
    )
    columns = ["window_start", "xway", "vid", "avg_speed"]
    with cached(report.tally(matching_reports, "xway")) as totals:
        outputs = {
            name: write_csv(df.select(*columns), work_folder(spark, name))
            for name, df in report.finish(totals, "xway").items()
        }
    return labelled_union(outputs)
