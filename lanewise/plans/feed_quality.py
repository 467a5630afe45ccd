"""Data quality checks for out-of-order and late data, invalid values, outages and position jumps."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanewise.domain import (
    EASTBOUND,
    ENTRY_LANE,
    EXIT_LANE,
    N_SEGMENTS,
    SEGMENT_FEET,
    WESTBOUND,
)
from lanewise.functions.aggregates import report_count
from lanewise.functions.arithmetic import as_long, truncating_div
from lanewise.functions.clock import hour_start, period_start
from lanewise.functions.predicates import is_valid_speed, all_not_null
from lanewise.operators.joins import join_lookup
from lanewise.operators.lateness import first_later_arrival
from lanewise.operators.ordering import with_previous_row, with_running_max
from lanewise.sinks.files import store
from lanewise.sources.tables import read_reports, read_table
from lanewise.storage import materialize

WINDOW_CHOICES_S = (60, 300, 3600)
ALLOWANCE_CHOICES_S = (0, 30, 120, 900, 3600, 21600)

# 150 mph.
MAX_FEET_PER_SECOND = 220


def late_data_audit(reports: DataFrame) -> DataFrame:
    """Return the reports that arrived after a report with a later event time.

    ``prev_max`` is the maximum event time seen before the report and ``lag_s`` is the lag behind it.
    ``is_late`` is true if its hourly window had closed, so a streaming job would have dropped it.

    Out-of-order reports are detected using the first arrival for each second. Only those reports
    and the arrivals that advance the maximum event time are sorted.
    """
    first_arrivals = reports.groupBy("time_s").agg(F.min("seq").alias("seq"))
    first_later_seq = first_later_arrival("time_s")
    per_second = materialize(
        first_arrivals.withColumn("overtaken_by", first_later_seq), "seconds"
    )
    is_out_of_order = F.expr("(seq > overtaken_by) IS TRUE")
    joined = join_lookup(
        reports.select("seq", "vid", "time_s"), per_second.drop("seq"), ["time_s"]
    )
    arrivals = (
        joined.filter(is_out_of_order)
        .unionByName(per_second.filter(~is_out_of_order), allowMissingColumns=True)
        .select("seq", "vid", "time_s")
    )
    return (
        with_running_max(
            materialize(arrivals, "arrivals"), ["seq"], {"prev_max": F.col("time_s")}
        )
        .filter(F.col("time_s") < F.col("prev_max"))
        .withColumn("lag_s", as_long("prev_max") - F.col("time_s"))
        .withColumn("is_late", hour_start("prev_max") > hour_start())
    )


def lateness_allowance_losses(
    reports: DataFrame,
    window_sizes_s: Sequence[int] = WINDOW_CHOICES_S,
    allowances_s: Sequence[int] = ALLOWANCE_CHOICES_S,
) -> DataFrame:
    """Count dropped reports and affected windows for each window size and allowed lateness.

    Models a streaming job that closes a window once a report arrives that is ``allowance_s`` or more
    past its end. Closing arrivals are derived from the first arrival of each tick, whose length is
    the GCD of all the settings, so individual reports only need a lookup.
    """
    tick_s = math.gcd(*window_sizes_s, *allowances_s)
    setting_cols = ["window_s", "allowance_s"]
    pairs_sql = ", ".join(
        f"({w}, {a})" for w in set(window_sizes_s) for a in set(allowances_s)
    )
    settings = F.inline(F.expr(f"array({pairs_sql})")).alias(*setting_cols)

    arrivals = reports.select("seq", period_start(tick_s).alias("tick"))
    ticks = (
        arrivals.groupBy("tick").agg(F.min("seq").alias("seq")).select("*", settings)
    )
    # The watermark that closes windows trails each tick by ``allowance_s``.
    tick_roles = ticks.withColumn("is_closer", F.explode(F.lit([False, True])))
    delay = F.when(F.col("is_closer"), F.col("allowance_s")).otherwise(0)
    window_closings = materialize(
        tick_roles.withColumn(
            "window_start", period_start(F.col("window_s"), F.col("tick") - delay)
        )
        .withColumn("seq", F.when(F.col("is_closer"), F.col("seq")))
        .withColumn("closed_by_seq", first_later_arrival("window_start", setting_cols))
        .filter(~F.col("is_closer"))
        .select("tick", *setting_cols, "window_start", "closed_by_seq"),
        "closings",
    )

    closings_by_tick = window_closings.groupBy("tick").agg(
        F.min("closed_by_seq").alias("first_closing"),
        F.collect_list(F.struct(*setting_cols, "window_start", "closed_by_seq")).alias(
            "closings"
        ),
    )
    dropped_reports = (
        arrivals.join(closings_by_tick, "tick")
        .filter(F.col("seq") > F.col("first_closing"))
        .select("seq", F.inline("closings"))
        .filter(F.col("seq") > F.col("closed_by_seq"))
    )
    return (
        dropped_reports.unionByName(window_closings, allowMissingColumns=True)
        .groupBy(*setting_cols, "window_start")
        .agg(F.count("seq").alias("n_lost"))
        .groupBy(*setting_cols)
        .agg(
            F.sum("n_lost").alias("n_lost"),
            F.count("*").alias("n_windows"),
            F.count_if(F.col("n_lost") > 0).alias("n_windows_hit"),
        )
        .join(reports.sparkSession.range(1).select(settings), setting_cols, "right")
        .fillna(0)
    )


def report_domain_audit(reports: DataFrame, road_segments: DataFrame) -> DataFrame:
    """Count null and invalid values per hour and field, since no job validates ranges itself.

    An expressway is invalid if it is missing from ``road_segments``. A position is invalid if it is
    out of range or lies outside the report's own segment.
    """
    pos_out_of_range = ~F.col("pos").between(0, N_SEGMENTS * SEGMENT_FEET - 1)
    invalid_conditions = {
        "vid": F.col("vid") < 0,
        "spd": ~is_valid_speed(),
        "xway": all_not_null("xway") & F.col("is_listed").isNull(),
        "lane": ~F.col("lane").between(ENTRY_LANE, EXIT_LANE),
        "dir": ~F.col("dir").isin(EASTBOUND, WESTBOUND),
        "seg": ~F.col("seg").between(0, N_SEGMENTS - 1),
        "pos": pos_out_of_range | (F.col("seg") != truncating_div("pos", SEGMENT_FEET)),
    }
    field_metrics = [
        F.struct(
            F.lit(field).alias("field"),
            report_count(),
            F.count_if(F.col(field).isNull()).alias("n_null"),
            F.count_if(condition).alias("n_invalid"),
        )
        for field, condition in invalid_conditions.items()
    ]
    known_xways = (
        road_segments.select("xway").distinct().withColumn("is_listed", F.lit(True))
    )
    return (
        reports.join(known_xways, "xway", "left")
        .groupBy(hour_start())
        .agg(F.array(*field_metrics).alias("findings"))
        .select("hour_start", F.inline("findings"))
    )


def feed_silences(reports: DataFrame, gap_threshold_s: int = 600) -> DataFrame:
    """Find gaps in each expressway's reports, so that outages are not mistaken for empty roads.

    A gap longer than ``gap_threshold_s`` cannot fit inside a time bucket of that length, so only the
    minimum and maximum event time of each bucket are needed.
    """
    buckets = (
        reports.filter(all_not_null("xway"))
        .groupBy("xway", period_start(gap_threshold_s))
        .agg(F.min("time_s").alias("next_time"), F.max("time_s").alias("end_time"))
    )
    last_time = F.lag("end_time").over(Window.partitionBy("xway").orderBy("next_time"))
    return (
        buckets.select("xway", last_time.alias("last_time"), "next_time")
        .withColumn("silence_s", as_long("next_time") - F.col("last_time"))
        .filter(F.col("silence_s") > gap_threshold_s)
    )


def impossible_jumps(reports: DataFrame) -> DataFrame:
    """Find vehicles whose consecutive positions on an expressway imply an impossible speed."""
    valid_reports = reports.filter(all_not_null("vid", "xway", "pos"))
    order_cols = ["vid", "time_s", "seq"]
    previous = F.col("previous")
    distance_ft = F.abs(as_long("pos") - previous["pos"])
    is_jump = (
        distance_ft > (as_long("time_s") - previous["time_s"]) * MAX_FEET_PER_SECOND
    )
    return (
        with_previous_row(valid_reports.select(*order_cols, "xway", "pos"), order_cols)
        .filter((previous["vid"] == F.col("vid")) & (previous["xway"] == F.col("xway")))
        .groupBy("vid")
        .agg(
            F.count("*").alias("n_steps"),
            F.count_if(is_jump).alias("n_jumps"),
            F.min(F.when(is_jump, F.col("time_s"))).alias("first_jump_time"),
            F.max(F.when(is_jump, distance_ft)).alias("max_jump_feet"),
        )
        .filter(F.col("n_jumps") > 0)
    )


def late_data_audit_query(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the audit table of out-of-order reports."""
    return store(
        late_data_audit(read_reports(spark, data_dir)), "late-data-audit", output
    )


def lateness_allowance_losses_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute late-data losses for the default window sizes and allowed lateness values."""
    return lateness_allowance_losses(read_reports(spark, data_dir))


def report_domain_audit_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and invalid values per hour and field."""
    road_segments = read_table(spark, data_dir, "road_segments")
    return report_domain_audit(read_reports(spark, data_dir), road_segments)


def feed_silences_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than ten minutes in each expressway's reports."""
    return feed_silences(read_reports(spark, data_dir))


def impossible_jumps_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles with position jumps, which suggest cloned tags or faulty position data."""
    return impossible_jumps(read_reports(spark, data_dir))
