"""Forecasts for the feed's last day, trained on the preceding days."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanewise.domain import CARRIAGEWAY_KEYS, MAX_SPEED, SEGMENT_KEYS
from lanewise.functions.arithmetic import as_long, clamp
from lanewise.functions.clock import DAY, HOUR, QUARTER_HOUR, day_start, hour_of_day
from lanewise.functions.predicates import on_exit_lane, all_not_null
from lanewise.models.traffic_state import OPEN_ROAD_SPEED, with_usual_speed
from lanewise.models.training import fit_linear_predictor, last_day_start, shrunk_mean
from lanewise.plans.segments import aggregate_segment_traffic
from lanewise.sources.tables import read_reports, read_table
from lanewise.storage import materialize

# Prior strength: at this many exits, an expressway's hourly count weighs as much as the network's.
_PROFILE_PRIOR_EXITS = 100


def forecast_segment_speed(reports: DataFrame) -> DataFrame:
    """Predict each segment's mean speed per 15-minute slot using only data from before the slot.

    A ridge regression combines the baseline speed with the previous slot's residuals on the
    segment, around it, and upstream, where the vehicles about to arrive are.
    """
    traffic = materialize(
        with_usual_speed(
            aggregate_segment_traffic(reports, QUARTER_HOUR), last_day_start(reports)
        ),
        "speed-cells",
    )
    lagged_residuals = traffic.select(
        *CARRIAGEWAY_KEYS,
        "mile",
        (F.col("slot_start") + QUARTER_HOUR).alias("slot_start"),
        F.col("surprise").alias("news"),
    )
    spatial_window = Window.partitionBy(*CARRIAGEWAY_KEYS, "slot_start").orderBy("mile")
    mile_ranges = {
        "news_here": (0, 0),
        "news_around": (-3, 3),
        "news_upstream": (-18, -4),
    }
    lag_features = {
        name: shrunk_mean(F.col("news"), spatial_window.rangeBetween(*bounds))
        for name, bounds in mile_ranges.items()
    }
    features = ["rush_effect", "segment_effect", "local_effect", *lag_features]
    examples = materialize(
        traffic.unionByName(lagged_residuals, allowMissingColumns=True)
        .withColumns(lag_features)
        .filter(all_not_null("mean_speed"))
        .select(*SEGMENT_KEYS, "slot_start", "is_training", "mean_speed", *features),
        "speed-examples",
    )

    train_df = examples.filter("is_training")
    predicted_speed = F.lit(OPEN_ROAD_SPEED)
    if not train_df.isEmpty():
        ridge = LinearRegression(solver="normal", regParam=0.01)
        predicted_speed = fit_linear_predictor(
            ridge, train_df, features, F.col("mean_speed")
        )
    return examples.filter(~F.col("is_training")).select(
        *SEGMENT_KEYS,
        "slot_start",
        F.col("mean_speed").alias("actual_speed"),
        clamp(predicted_speed, 0, MAX_SPEED).alias("predicted_speed"),
    )


def forecast_exit_volume(reports: DataFrame, road_segments: DataFrame) -> DataFrame:
    """Predict hourly exit counts for each expressway in ``road_segments``.

    The expressway's daily volume is distributed by the network-wide hourly profile, then adjusted
    toward its own profile, more strongly for higher counts (a gamma-Poisson estimate).
    """
    exit_count = F.count_if(on_exit_lane()).alias("n")
    counts = materialize(
        reports.groupBy("xway", day_start(), hour_of_day()).agg(exit_count), "exits"
    )
    test_day, n_days = counts.agg(
        F.max("day_start"), F.count_distinct("day_start")
    ).first()
    is_history = F.col("day_start") < F.lit(test_day)
    observed_counts = counts.groupBy("xway", "hour_of_day").agg(
        F.sum(F.when(is_history, F.col("n"))).alias("history"),
        F.sum(F.when(~is_history, F.col("n"))).alias("actual_reports"),
    )
    hours = F.explode(F.sequence(F.lit(0), F.lit(DAY // HOUR - 1))).alias("hour_of_day")
    grid = road_segments.select("xway").distinct().select("xway", hours)
    grid = grid.join(observed_counts, ["xway", "hour_of_day"], "left").fillna(0)

    expressway_window = Window.partitionBy("xway")
    grid = grid.withColumn(
        "network", F.sum("history").over(Window.partitionBy("hour_of_day"))
    )
    hourly_share = F.zeroifnull(
        F.try_divide("network", F.sum("network").over(expressway_window))
    )
    expected = F.sum("history").over(expressway_window) * hourly_share
    correction = (F.col("history") + _PROFILE_PRIOR_EXITS) / (
        expected + _PROFILE_PRIOR_EXITS
    )
    forecast = grid.select(
        "xway",
        (as_long("hour_of_day") * HOUR + F.lit(test_day)).alias("hour_start"),
        "actual_reports",
        (expected * correction / max(n_days - 1, 1)).alias("predicted_reports"),
    )
    return forecast.filter(all_not_null("hour_start"))


def segment_speed_forecast_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted speeds per 15-minute slot for the last day."""
    return forecast_segment_speed(read_reports(spark, data_dir))


def exit_volume_forecast_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted hourly exit counts for the last day."""
    road_segments = read_table(spark, data_dir, "road_segments")
    return forecast_exit_volume(read_reports(spark, data_dir), road_segments)
