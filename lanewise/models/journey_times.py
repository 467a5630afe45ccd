"""Predict the journey time to a given exit from information available at the entry ramp."""

import math

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.domain import (
    CARRIAGEWAY_KEYS,
    CONGESTION_SPEED_THRESHOLD,
    MAX_JOURNEY_S,
    N_SEGMENTS,
    SEGMENT_KEYS,
)
from lanewise.functions.arithmetic import clamp
from lanewise.functions.clock import HOUR, hour_of_day
from lanewise.functions.predicates import in_traffic_flow, all_not_null
from lanewise.models.traffic_state import OPEN_ROAD_SPEED
from lanewise.models.training import fit_linear_predictor, last_day_start
from lanewise.plans.journeys import match_entries_to_exits
from lanewise.sources.tables import read_reports
from lanewise.storage import materialize

# Prior weight, in reports, for shrinking a mean speed toward the free-flow speed.
_PRIOR_REPORTS = 5


def _smoothed_mean_speed() -> Column:
    return (F.sum("spd") + _PRIOR_REPORTS * OPEN_ROAD_SPEED) / (
        F.count("*") + _PRIOR_REPORTS
    )


def _with_usual_duration(journeys: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``usual_s``, the sum of the route's baseline segment travel times for the entry hour."""
    travel_time_lookup = (
        history.filter(F.col("seg").between(0, N_SEGMENTS - 1))
        .groupBy(*SEGMENT_KEYS, hour_of_day())
        .agg((HOUR / _smoothed_mean_speed()).alias("seconds"))
        .groupBy(*CARRIAGEWAY_KEYS, "hour_of_day")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("seg", "seconds"))).alias(
                "timetable"
            )
        )
    )
    route = F.sequence(
        clamp("entry_seg", 0, N_SEGMENTS), clamp("exit_seg", 0, N_SEGMENTS)
    )
    segment_times = F.transform(
        route,
        lambda seg: F.coalesce(F.col("timetable")[seg], F.lit(HOUR / OPEN_ROAD_SPEED)),
    )
    route_time = F.aggregate(
        segment_times, F.lit(0.0), lambda total, seconds: total + seconds
    )
    # The ramps lie within the first and last segments, so those are only partly driven.
    driven_fraction = 1 - 0.7 / F.size(route)
    return (
        journeys.select("*", hour_of_day("entry_time"))
        .join(travel_time_lookup, [*CARRIAGEWAY_KEYS, "hour_of_day"], "left")
        .select(*journeys.columns, (route_time * driven_fraction).alias("usual_s"))
    )


def predict_journey_times(reports: DataFrame) -> DataFrame:
    """Predict the duration of every journey that starts on the feed's last day.

    A log-log regression combines the route's baseline duration and the vehicle's mean free-flow
    speed, both from earlier days. Outliers far from the baseline duration are excluded from
    training, since most come from two vehicles sharing a tag.
    """
    test_day = last_day_start(reports)
    history = reports.filter(in_traffic_flow() & (F.col("time_s") < test_day))
    vehicle_speed_factors = (
        history.filter(
            (F.col("spd") >= CONGESTION_SPEED_THRESHOLD) & all_not_null("vid")
        )
        .groupBy("vid")
        .agg(F.log(_smoothed_mean_speed() / OPEN_ROAD_SPEED).alias("log_haste"))
    )
    examples = materialize(
        _with_usual_duration(match_entries_to_exits(reports), history)
        .join(vehicle_speed_factors, "vid", "left")
        .fillna({"log_haste": 0.0})
        .withColumn("log_usual", F.log("usual_s")),
        "journey-examples",
    )

    ends_before_test_day = F.col("entry_time") + F.col("duration_s") < test_day
    is_plausible = (F.col("duration_s") / F.col("usual_s")).between(0.5, 2)
    train_df = examples.filter(ends_before_test_day & is_plausible)
    log_duration = F.col("log_usual")
    if not train_df.isEmpty():
        ridge = LinearRegression(solver="normal", regParam=1e-4)
        log_duration = fit_linear_predictor(
            ridge, train_df, ["log_usual", "log_haste"], F.log("duration_s")
        )
    return examples.filter(F.col("entry_time") >= test_day).select(
        "entry_seq",
        F.col("duration_s").alias("actual_s"),
        F.exp(clamp(log_duration, 0, math.log(MAX_JOURNEY_S))).alias("predicted_s"),
    )


def journey_time_prediction_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted journey times for the last day."""
    return predict_journey_times(read_reports(spark, data_dir))
