"""Traffic flow metrics that simulate a roadside counter at every milepost.

Raw report counts are biased toward slow vehicles, which report more often per mile. Here each
vehicle counts once per milepost, at a time interpolated between its reports on either side.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.domain import CARRIAGEWAY_KEYS, N_SEGMENTS, SEGMENT_FEET
from lanewise.functions.arithmetic import as_long, truncating_div
from lanewise.functions.clock import FIVE_MINUTES, HOUR, period_start
from lanewise.functions.predicates import all_not_null
from lanewise.functions.road import FEET_PER_SECOND_AT_ONE_MPH, direction_sign
from lanewise.operators.sequences import one_per_second, steps, with_history
from lanewise.plans.feed_quality import MAX_FEET_PER_SECOND
from lanewise.sources.tables import read_reports
from lanewise.storage import materialize

_MILEPOST_KEY = (*CARRIAGEWAY_KEYS, "milepost")


def get_milepost_crossings(reports: DataFrame) -> DataFrame:
    """Return the carriageway, ``milepost``, ``time_s`` and ``mph`` of each milepost crossing."""
    on_road = (
        F.col("pos").between(0, N_SEGMENTS * SEGMENT_FEET - 1)
        & direction_sign().isNotNull()
    )
    deduped = one_per_second(
        reports.filter(on_road & all_not_null("vid", "xway")), *CARRIAGEWAY_KEYS, "pos"
    )

    start, end = F.col("previous.pos"), F.col("pos")
    distance_ft = (end - start) * direction_sign()
    elapsed_s = as_long("time_s") - F.col("previous.time_s")
    same_carriageway = (F.col("xway") == F.col("previous.xway")) & (
        F.col("dir") == F.col("previous.dir")
    )
    first_post = truncating_div(F.least(start, end), SEGMENT_FEET) + 1
    last_post = truncating_div(F.greatest(start, end), SEGMENT_FEET)
    feet_to_post = F.abs(F.col("milepost") * SEGMENT_FEET - start)
    crossing_time = F.col("previous.time_s") + truncating_div(
        feet_to_post * elapsed_s, distance_ft
    )
    return (
        steps(deduped, ["vid"], FIVE_MINUTES)
        .filter(
            same_carriageway
            & distance_ft.between(1, MAX_FEET_PER_SECOND * elapsed_s)
            & (first_post <= last_post)
        )
        .withColumn("milepost", F.explode(F.sequence(first_post, last_post)))
        .select(
            *CARRIAGEWAY_KEYS,
            F.col("milepost").cast("int"),
            crossing_time.alias("time_s"),
            (distance_ft / elapsed_s / FEET_PER_SECOND_AT_ONE_MPH).alias("mph"),
        )
    )


def _aggregate_hourly_crossings(crossings: DataFrame) -> DataFrame:
    """Aggregate crossings per milepost and hour (``span``), with the last crossing time as ``time_s``.

    Only distinct seconds are collected, at most 3,600 per group. All other headways are 0 and are
    only counted. The headway of the crossing at ``first_time`` depends on earlier hours, but whatever
    its value, the median is bounded by two adjacent values among the remaining sorted headways:
    ``low`` and ``high``. A bound is null if no such headway exists.
    """
    second_of_hour = F.pmod("time_s", HOUR).cast("short")
    hourly = crossings.groupBy(*_MILEPOST_KEY, period_start(HOUR).alias("span")).agg(
        F.count("*").alias("n_passings"),
        (F.count("*") / F.sum(1 / F.col("mph"))).alias("mean_speed"),
        F.sort_array(F.collect_set(second_of_hour)).alias("seconds"),
    )
    later_seconds = F.slice("seconds", 2, F.size("seconds"))
    gaps = F.transform(later_seconds, lambda second, i: second - F.get("seconds", i))
    n_zero_headways = F.col("n_passings") - F.size("seconds")
    median_rank = truncating_div(F.col("n_passings") + 1, 2)

    def get_headway_at_rank(rank: Column) -> Column:
        gap = F.get("gaps", (rank - n_zero_headways - 1).cast("int"))
        return F.when(rank > n_zero_headways, gap).when(rank > 0, 0)

    return hourly.withColumn("gaps", F.sort_array(gaps)).select(
        *hourly.drop("seconds").columns,
        (F.col("span") + F.array_min("seconds")).alias("first_time"),
        (F.col("span") + F.array_max("seconds")).alias("time_s"),
        get_headway_at_rank(median_rank - 1).alias("low"),
        get_headway_at_rank(median_rank).alias("high"),
    )


def milepost_flows(reports: DataFrame) -> DataFrame:
    """Compute hourly crossing count, harmonic mean speed and lower median headway per milepost."""
    # Materialize because ``with_history`` reads its input twice, which would recompute the crossings.
    hourly = materialize(
        _aggregate_hourly_crossings(get_milepost_crossings(reports)), "milepost-hours"
    )
    first_headway = F.col("first_time") - F.col("previous_time_s")
    # A milepost's first hour has one fewer headway than it has crossings.
    median = (
        F.when(
            first_headway.isNotNull(), F.greatest("low", F.least(first_headway, "high"))
        )
        .when(F.col("n_passings") % 2 == 0, F.col("high"))
        .otherwise(F.col("low"))
    )
    return with_history(hourly, _MILEPOST_KEY, previous=["time_s"]).select(
        *_MILEPOST_KEY,
        F.col("span").alias("hour_start"),
        "n_passings",
        "mean_speed",
        median.alias("median_headway_s"),
    )


def milepost_flows_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly flow, speed and headway at every milepost."""
    return milepost_flows(read_reports(spark, data_dir))
