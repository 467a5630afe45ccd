"""Approximate aggregations using compact sketches that can be stored and merged."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.domain import CARRIAGEWAY_KEYS
from lanewise.functions.aggregates import report_count
from lanewise.functions.clock import day_start, hour_of_day, hour_start
from lanewise.functions.predicates import all_not_null
from lanewise.plans.journeys import match_entries_to_exits
from lanewise.sinks.files import store
from lanewise.sources.tables import read_reports
from lanewise.storage import materialize

# HyperLogLog precision (log2 of the bucket count): standard errors of 0.8% at 8 kB, 0.4% at 32 kB.
_COUNT_PRECISION = 14
_OVERLAP_PRECISION = 16


def _merge_salt() -> Column:
    """Return a salt that spreads a group's merge across tasks without adding partial sketches."""
    return (F.spark_partition_id() % 256).alias("merge_share")


def build_hourly_vehicle_sketches(reports: DataFrame) -> DataFrame:
    """Build a bounded-size HyperLogLog ``sketch`` of vehicle ids per expressway and hour."""
    return (
        reports.filter(all_not_null("vid", "xway"))
        .groupBy("xway", hour_start())
        .agg(report_count(), F.hll_sketch_agg("vid", _COUNT_PRECISION).alias("sketch"))
    )


def approx_distinct_vehicles(hourly_sketches: DataFrame) -> DataFrame:
    """Estimate distinct vehicles per hour and per day from the hourly sketches alone."""
    daily_sketches = hourly_sketches.groupBy("xway", day_start("hour_start")).agg(
        F.sum("n_reports").alias("n_reports"), F.hll_union_agg("sketch").alias("sketch")
    )

    def estimate_counts(sketches: DataFrame, grain: str) -> DataFrame:
        return sketches.select(
            F.lit(grain).alias("grain"),
            "xway",
            F.col(f"{grain}_start").alias("period_start"),
            "n_reports",
            F.hll_sketch_estimate("sketch").alias("approx_vehicles"),
        )

    return estimate_counts(hourly_sketches, "hour").unionByName(
        estimate_counts(daily_sketches, "day")
    )


def approx_travel_time_quantiles(reports: DataFrame) -> DataFrame:
    """Estimate the median and 95th percentile of journey time, with at most 0.1% rank error."""
    quantiles = F.percentile_approx("duration_s", [0.5, 0.95], accuracy=1000)
    return (
        match_entries_to_exits(reports)
        .groupBy(*CARRIAGEWAY_KEYS, hour_of_day("entry_time"))
        .agg(
            F.count("*").alias("n_passages"),
            quantiles[0].alias("p50_s"),
            quantiles[1].alias("p95_s"),
        )
    )


def approx_heavy_tags(reports: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find all ids with more than ``min_share`` of a day's reports, and none with under half that.

    A frequent-items sketch tracking k ids has an error of at most 2.7 / k of the report count. It
    is sized to keep the error under a quarter of ``min_share``, and the threshold is set midway
    between the two bounds.
    """
    max_tracked = math.ceil(11 / min_share)
    max_candidates = math.ceil(2 / min_share)
    return (
        reports.filter(all_not_null("vid"))
        .select("vid", day_start(), _merge_salt())
        .groupBy("day_start", "merge_share")
        .agg(
            report_count(),
            F.expr(f"approx_top_k_accumulate(vid, {max_tracked})").alias("sketch"),
        )
        .groupBy("day_start")
        .agg(
            F.sum("n_reports").alias("day_reports"),
            F.expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
        )
        .select(
            "*", F.inline(F.expr(f"approx_top_k_estimate(sketch, {max_candidates})"))
        )
        .filter(F.col("count") > F.col("day_reports") * min_share * 0.75)
        .select(
            "day_start",
            F.col("item").alias("vid"),
            "day_reports",
            F.col("count").alias("approx_reports"),
        )
    )


def approx_expressway_overlap(reports: DataFrame) -> DataFrame:
    """Estimate the union and intersection sizes of the vehicle sets of each pair of expressways.

    The self-join uses one sketch per expressway rather than individual vehicles or reports.
    """
    sketches = materialize(
        reports.filter(all_not_null("vid", "xway"))
        .select("vid", "xway", _merge_salt())
        .groupBy("xway", "merge_share")
        .agg(F.hll_sketch_agg("vid", _OVERLAP_PRECISION).alias("sketch"))
        .groupBy("xway")
        .agg(F.hll_union_agg("sketch").alias("sketch")),
        "expressway-sketches",
    )
    pairs = (
        sketches.toDF("xway_a", "sketch_a")
        .withColumn("xways", sketches.agg(F.collect_list("xway")).scalar())
        .withColumn(
            "xway_b", F.explode(F.filter("xways", lambda xway: xway > F.col("xway_a")))
        )
        .join(sketches.toDF("xway_b", "sketch_b"), "xway_b")
    )
    count_a = F.hll_sketch_estimate("sketch_a")
    count_b = F.hll_sketch_estimate("sketch_b")
    union_count = F.hll_sketch_estimate(F.hll_union("sketch_a", "sketch_b"))
    intersection_count = F.greatest(
        F.least(count_a + count_b - union_count, union_count), F.lit(0)
    )
    return pairs.select(
        "xway_a",
        "xway_b",
        union_count.alias("approx_either"),
        intersection_count.alias("approx_both"),
    )


def approx_distinct_vehicles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly and daily distinct vehicles per expressway from stored hourly sketches."""
    sketches = store(
        build_hourly_vehicle_sketches(read_reports(spark, data_dir)), "vehicle-sketches"
    )
    return approx_distinct_vehicles(sketches)


def approx_travel_time_quantiles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and 95th percentile journey times per carriageway and hour of the day."""
    return approx_travel_time_quantiles(read_reports(spark, data_dir))


def approx_heavy_tags_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter ids that account for over 0.1% of a day's reports."""
    return approx_heavy_tags(read_reports(spark, data_dir))


def approx_expressway_overlap_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many vehicles each pair of expressways has in common."""
    return approx_expressway_overlap(read_reports(spark, data_dir))
