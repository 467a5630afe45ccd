"""Detect congestion and measure the impact of logged incidents on traffic."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanewise.domain import CARRIAGEWAY_KEYS, CONGESTION_SPEED_THRESHOLD, SEGMENT_KEYS
from lanewise.functions.arithmetic import as_long
from lanewise.functions.clock import FIVE_MINUTES, HOUR, day_start, hour_of_day
from lanewise.functions.predicates import is_valid_speed, all_not_null
from lanewise.functions.road import direction_sign
from lanewise.operators.components import connected_components
from lanewise.plans.segments import aggregate_segment_traffic
from lanewise.sources.tables import read_reports, read_table
from lanewise.storage import materialize


def congested_cells(reports: DataFrame) -> DataFrame:
    """Return the five-minute cells whose mean speed is below the congestion threshold."""
    cells = aggregate_segment_traffic(reports, FIVE_MINUTES)
    return cells.filter(
        F.col("speed_sum") < F.col("n_reports") * CONGESTION_SPEED_THRESHOLD
    )


def congestion_episodes(reports: DataFrame, min_slots: int = 2) -> DataFrame:
    """Group each segment's consecutive congested slots into episodes; ``end_s`` is exclusive."""
    # Gaps and islands: consecutive slots have the same offset from their row number.
    rank = F.row_number().over(Window.partitionBy(*SEGMENT_KEYS).orderBy("slot_start"))
    return (
        congested_cells(reports)
        .withColumn("episode", F.col("slot_start") - as_long(rank) * FIVE_MINUTES)
        .groupBy(*SEGMENT_KEYS, "episode")
        .agg(
            F.min("slot_start").alias("start_s"),
            (F.max("slot_start") + FIVE_MINUTES).alias("end_s"),
            F.sum("n_reports").alias("n_reports"),
            (F.sum("speed_sum") / F.sum("n_reports")).alias("mean_speed"),
            F.min("mean_speed").alias("worst_speed"),
        )
        .filter(F.col("end_s") - F.col("start_s") >= min_slots * FIVE_MINUTES)
        .drop("episode")
    )


def traffic_jam_extents(reports: DataFrame) -> DataFrame:
    """Cluster congested cells that are adjacent in space and time, even diagonally, into jams."""
    cell_keys = [*SEGMENT_KEYS, "slot_start"]
    cells = materialize(congested_cells(reports), "congested-cells")
    cells = cells.withColumn("node", F.concat_ws(":", *cell_keys))

    # Adjacency is symmetric, so checking four of the eight neighbours finds every edge.
    offsets = F.inline(F.expr("array((1, 0), (-1, 1), (0, 1), (1, 1))")).alias(
        "segs", "slots"
    )
    neighbours = cells.select("*", offsets).select(
        F.col("node").alias("a"),
        *CARRIAGEWAY_KEYS,
        (as_long("seg") + F.col("segs")).alias("seg"),
        (F.col("slot_start") + F.col("slots") * FIVE_MINUTES).alias("slot_start"),
    )
    edges = neighbours.join(cells, cell_keys).select(
        "a", F.col("node").alias("b"), *CARRIAGEWAY_KEYS, day_start("slot_start")
    )
    jams = connected_components(edges, near=[*CARRIAGEWAY_KEYS, "day_start"])
    return (
        cells.join(jams, "node", "left")
        .groupBy(*CARRIAGEWAY_KEYS, F.coalesce("component", "node").alias("jam"))
        .agg(
            F.min("slot_start").alias("start_s"),
            F.min(F.struct("slot_start", "seg"))["seg"].alias("first_seg"),
            (F.max("slot_start") + FIVE_MINUTES).alias("end_s"),
            F.min("seg").alias("min_seg"),
            F.max("seg").alias("max_seg"),
            F.count("*").alias("n_cells"),
            F.sum("n_reports").alias("n_reports"),
        )
        .drop("jam")
    )


def unusual_slowdowns(reports: DataFrame, min_reports: int = 2) -> DataFrame:
    """Find hours when a segment's mean speed was under half that of the same hour on other days."""
    hour_window = Window.partitionBy(*SEGMENT_KEYS, hour_of_day("slot_start"))
    with_baseline = aggregate_segment_traffic(reports, HOUR).withColumns(
        {
            "n_baseline": F.sum("n_reports").over(hour_window) - F.col("n_reports"),
            "baseline_sum": F.sum("speed_sum").over(hour_window) - F.col("speed_sum"),
        }
    )
    # Compare the means by cross-multiplying. Use decimals, as the products can overflow 64 bits.
    scaled_speed = F.col("speed_sum").cast("decimal(19,0)") * F.col("n_baseline")
    scaled_baseline = F.col("baseline_sum").cast("decimal(19,0)") * F.col("n_reports")
    has_enough_reports = F.least("n_reports", "n_baseline") >= min_reports
    return with_baseline.filter(
        has_enough_reports & (scaled_speed * 2 < scaled_baseline)
    ).select(
        *SEGMENT_KEYS,
        F.col("slot_start").alias("hour_start"),
        "n_reports",
        "mean_speed",
        "n_baseline",
        (F.col("baseline_sum") / F.col("n_baseline")).alias("usual_speed"),
    )


def incident_approaches(incidents: DataFrame, n_upstream_segments: int) -> DataFrame:
    """Explode each incident into one row for its own segment and one per upstream segment.

    ``seg`` becomes the approach segment, and ``segments_ahead`` is its distance to the incident,
    up to ``n_upstream_segments``. Incidents without a location are dropped.
    """
    return (
        incidents.select("incident_id", *SEGMENT_KEYS, "start_s", "end_s")
        .distinct()
        .withColumn(
            "segments_ahead",
            F.explode(F.sequence(F.lit(0), F.lit(n_upstream_segments))),
        )
        .withColumn(
            "seg", F.try_subtract("seg", F.col("segments_ahead") * direction_sign())
        )
        .filter(all_not_null("seg"))
    )


def incident_speed_impact(
    reports: DataFrame,
    incidents: DataFrame,
    n_upstream_segments: int = 2,
    lookback_s: int = 1800,
) -> DataFrame:
    """Compare traffic on the approach to each closed incident before and during the incident."""
    approaches = incident_approaches(
        incidents.filter(F.col("end_s") > F.col("start_s")), n_upstream_segments
    )
    time = F.col("time_s")
    during_incident = time >= F.col("start_s")
    metrics = (
        reports.filter(is_valid_speed())
        .join(approaches, list(SEGMENT_KEYS))
        .filter((time >= as_long("start_s") - lookback_s) & (time < F.col("end_s")))
        .groupBy("incident_id")
        .agg(
            F.count_if(~during_incident).alias("n_before"),
            F.count_if(during_incident).alias("n_during"),
            F.avg(F.when(~during_incident, F.col("spd"))).alias("speed_before"),
            F.avg(F.when(during_incident, F.col("spd"))).alias("speed_during"),
            F.count_distinct(F.when(during_incident, F.col("vid"))).alias("n_vehicles"),
        )
    )
    incident_ids = approaches.filter(F.col("segments_ahead") == 0).select("incident_id")
    count_cols = ["n_before", "n_during", "n_vehicles"]
    return incident_ids.join(metrics, "incident_id", "left").fillna(0, count_cols)


def congestion_episodes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's congestion episodes lasting at least ten minutes."""
    return congestion_episodes(read_reports(spark, data_dir))


def traffic_jam_extents_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic jams with their extent and duration."""
    return traffic_jam_extents(read_reports(spark, data_dir))


def unusual_slowdowns_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return slowdowns that are not explained by daily rush hours."""
    return unusual_slowdowns(read_reports(spark, data_dir))


def incident_speed_impact_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean speeds before and during each logged incident."""
    incidents = read_table(spark, data_dir, "incident_log")
    return incident_speed_impact(read_reports(spark, data_dir), incidents)
