"""Road segment metrics: volume, speed, percentiles, delay and speed-density regression."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanewise.domain import REPORT_INTERVAL_S, SEGMENT_KEYS
from lanewise.functions.aggregates import report_count
from lanewise.functions.arithmetic import as_long, truncating_div
from lanewise.functions.clock import FIVE_MINUTES, period_start
from lanewise.functions.predicates import in_traffic_flow, is_valid_speed, all_not_null
from lanewise.operators.ordering import with_running_sum
from lanewise.sinks.files import store
from lanewise.sources.tables import read_reports, read_table
from lanewise.storage import materialize


def aggregate_segment_traffic(reports: DataFrame, slot_s: int) -> DataFrame:
    """Aggregate main-road reports to one row per segment and ``slot_start``.

    Each row has ``n_reports``, ``speed_sum`` and ``mean_speed``. The row count is bounded by the
    road network and time range, not by traffic volume, so the result is safe to sort and join.
    """
    return (
        reports.filter(in_traffic_flow())
        .groupBy(*SEGMENT_KEYS, period_start(slot_s).alias("slot_start"))
        .agg(report_count(), F.sum("spd").alias("speed_sum"))
        .withColumn("mean_speed", F.col("speed_sum") / F.col("n_reports"))
    )


def build_speed_histograms(reports: DataFrame) -> DataFrame:
    """Count main-road reports per segment and speed, producing at most 101 rows per segment."""
    return (
        reports.filter(in_traffic_flow())
        .groupBy(*SEGMENT_KEYS, "spd")
        .agg(report_count())
    )


def segment_traffic_stats(reports: DataFrame, slot_s: int = FIVE_MINUTES) -> DataFrame:
    """Compute volume and speed per segment and time slot, deduplicating resent reports.

    ``mean_speed`` averages the per-vehicle means, since slow vehicles report more often per mile.
    """
    per_vehicle = (
        reports.filter(is_valid_speed() & all_not_null("vid", *SEGMENT_KEYS))
        .select("time_s", "vid", "spd", *SEGMENT_KEYS)
        .distinct()
        .groupBy(*SEGMENT_KEYS, period_start(slot_s).alias("slot_start"), "vid")
        .agg(
            report_count(),
            F.min("spd").alias("min_speed"),
            F.max("spd").alias("max_speed"),
            F.avg("spd").alias("mean_speed"),
        )
    )
    return per_vehicle.groupBy(*SEGMENT_KEYS, "slot_start").agg(
        F.sum("n_reports").alias("n_reports"),
        F.count("*").alias("n_vehicles"),
        F.min("min_speed").alias("min_speed"),
        F.max("max_speed").alias("max_speed"),
        F.avg("mean_speed").alias("mean_speed"),
    )


def segment_speed_percentiles(
    reports: DataFrame, percentiles: tuple[int, ...] = (15, 50, 85)
) -> DataFrame:
    """Compute each segment's exact speed percentiles from its histogram, without interpolation."""
    segment_window = Window.partitionBy(*SEGMENT_KEYS)
    cumulative = build_speed_histograms(reports).withColumns(
        {
            "at_or_below": F.sum("n_reports").over(segment_window.orderBy("spd")),
            "total": F.sum("n_reports").over(segment_window),
        }
    )
    reaches_percentile = {
        p: F.col("at_or_below") * 100 >= F.col("total") * p for p in percentiles
    }
    return cumulative.groupBy(*SEGMENT_KEYS).agg(
        F.sum("n_reports").alias("n_reports"),
        *(
            F.min(F.when(reaches_percentile[p], F.col("spd"))).alias(f"p{p}")
            for p in percentiles
        ),
    )


def bottleneck_delay_ranking(reports: DataFrame, road_segments: DataFrame) -> DataFrame:
    """Rank all segments with a speed limit by total delay relative to driving at that limit.

    Each report represents thirty seconds of driving. ``cumulative_share`` is the fraction of all
    delay accounted for by this segment and those ranked above it.
    """
    speed_deficit = F.greatest(as_long("speed_limit") - F.col("spd"), F.lit(0)) * F.col(
        "n_reports"
    )
    delays = materialize(
        road_segments.filter(F.col("speed_limit") > 0)
        .join(build_speed_histograms(reports), list(SEGMENT_KEYS), "left")
        .groupBy("segment_id", "speed_limit")
        .agg(
            F.sum("n_reports").alias("n_reports"),
            truncating_div(
                F.sum(speed_deficit) * REPORT_INTERVAL_S, "speed_limit"
            ).alias("delay_s"),
        )
        .fillna(0),
        "delays",
    )
    ranked = with_running_sum(
        delays.withColumn("worst_first", -F.col("delay_s")),
        ["worst_first", "segment_id"],
        {"place": F.lit(1), "delay_so_far": F.col("delay_s")},
    )
    total_delay = delays.agg(F.sum("delay_s")).scalar()
    return ranked.select(
        "segment_id",
        "n_reports",
        "delay_s",
        F.col("place").cast("int"),
        F.try_divide("delay_so_far", total_delay).alias("cumulative_share"),
    )


def speed_density_fit(reports: DataFrame, min_slots: int = 5) -> DataFrame:
    """Regress each segment's mean speed on its five-minute report count by least squares.

    ``free_speed`` is the intercept (free-flow speed) and ``slope`` the change per extra report.
    """
    return (
        aggregate_segment_traffic(reports, FIVE_MINUTES)
        .groupBy(*SEGMENT_KEYS)
        .agg(
            F.count("*").alias("n_slots"),
            F.regr_intercept("mean_speed", "n_reports").alias("free_speed"),
            F.regr_slope("mean_speed", "n_reports").alias("slope"),
            (F.min("n_reports") < F.max("n_reports")).alias("load_varies"),
        )
        .filter((F.col("n_slots") >= min_slots) & F.col("load_varies"))
        .drop("load_varies")
    )


def segment_traffic_stats_query(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the table of five-minute volumes and speeds."""
    return store(
        segment_traffic_stats(read_reports(spark, data_dir)), "segment-stats", output
    )


def segment_speed_percentiles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 15th, 50th and 85th speed percentiles for each segment."""
    return segment_speed_percentiles(read_reports(spark, data_dir))


def bottleneck_delay_ranking_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank segments by total delay."""
    road_segments = read_table(spark, data_dir, "road_segments")
    return bottleneck_delay_ranking(read_reports(spark, data_dir), road_segments)


def speed_density_fit_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each segment's free-flow speed and sensitivity to traffic density."""
    return speed_density_fit(read_reports(spark, data_dir))
