"""Predict vehicle classes and cluster driving styles from driving behaviour."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.domain import CONGESTION_SPEED_THRESHOLD, GENERAL_SPEED_LIMIT
from lanewise.functions.aggregates import report_count
from lanewise.functions.predicates import (
    on_entry_lane,
    on_travel_lane,
    is_valid_speed,
    all_not_null,
)
from lanewise.models.traffic_state import OPEN_ROAD_SPEED
from lanewise.models.training import feature_vector
from lanewise.plans.volumes import get_vehicle_classes
from lanewise.sources.tables import read_reports, read_table
from lanewise.storage import materialize

STYLE_FEATURES = ("mean_speed", "sd_speed", "speeding_share", "lane_1_share")

# Labelled vehicles whose id is a multiple of this are held out to measure accuracy.
HOLD_OUT_EVERY = 5


def _fraction_where(condition: Column) -> Column:
    return F.count_if(condition) / F.count("*")


def _class_features() -> dict[str, Column]:
    """Build per-vehicle aggregates. Speed features exclude congestion, which slows all classes."""
    is_free_flow = (
        on_travel_lane()
        & is_valid_speed()
        & (F.col("spd") >= CONGESTION_SPEED_THRESHOLD)
    )
    relative_speed = F.when(is_free_flow, F.col("spd") - OPEN_ROAD_SPEED)
    return {
        "cruising_speed": F.avg(relative_speed),
        "speed_spread": F.stddev_pop(relative_speed),
        "top_speed": F.max(relative_speed),
        "speeding_share": _fraction_where(
            is_free_flow & (F.col("spd") > GENERAL_SPEED_LIMIT)
        ),
        "fast_lane_share": F.sqrt(_fraction_where(F.col("lane") == 1)),
        "slow_lane_share": F.sqrt(_fraction_where(F.col("lane") == 3)),
        "log_reports": F.log(F.count("*")),
        "log_journeys": F.log1p(F.count_if(on_entry_lane())),
    }


def predict_vehicle_class(reports: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Predict each vehicle's class by multinomial logistic regression on its driving features.

    ``subset`` is ``train`` for training vehicles, ``test`` for held-out labelled vehicles, and
    ``unlabelled`` for the rest. Predictions are null if the training set is empty.
    """
    features = _class_features()
    subset = (
        F.when(F.col("vehicle_class").isNull(), "unlabelled")
        .when(F.col("vid") % HOLD_OUT_EVERY == 0, "test")
        .otherwise("train")
    )
    examples = materialize(
        reports.filter(all_not_null("vid"))
        .groupBy("vid")
        .agg(*(F.zeroifnull(value).alias(name) for name, value in features.items()))
        .join(get_vehicle_classes(vehicles), "vid", "left")
        .withColumn("subset", subset)
        .withColumnRenamed("vehicle_class", "known_class"),
        "class-examples",
    )
    columns = ["vid", "subset", "known_class"]
    examples = examples.select(*columns, feature_vector(list(features)))

    train_df = examples.filter(F.col("subset") == "train")
    indexer = StringIndexer(inputCol="known_class", outputCol="label").fit(train_df)
    if len(indexer.labels) < 2:
        only_class = F.lit(next(iter(indexer.labels), None)).cast("string")
        return examples.select(*columns, only_class.alias("predicted_class"))
    classifier = LogisticRegression(
        family="multinomial", regParam=1e-3, maxIter=30, tol=1e-4
    )
    predictions = classifier.fit(indexer.transform(train_df)).transform(examples)
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_class", labels=indexer.labels
    )
    return label_decoder.transform(predictions).select(*columns, "predicted_class")


def driving_profiles(reports: DataFrame, min_reports: int = 10) -> DataFrame:
    """Compute ``STYLE_FEATURES`` for vehicles with at least ``min_reports`` travel-lane reports."""
    speed = F.col("spd")
    # Integer sums are exact, so vehicles with the same speeds get exactly the same variance.
    variance = F.sum(speed * speed) / F.count("*") - F.pow(
        F.sum(speed) / F.count("*"), 2
    )
    return (
        reports.filter(on_travel_lane() & is_valid_speed() & all_not_null("vid"))
        .groupBy("vid")
        .agg(
            report_count(),
            F.avg(speed).alias("mean_speed"),
            F.sqrt(F.greatest(variance, F.lit(0.0))).alias("sd_speed"),
            _fraction_where(speed > GENERAL_SPEED_LIMIT).alias("speeding_share"),
            _fraction_where(F.col("lane") == 1).alias("lane_1_share"),
        )
        .filter(F.col("n_reports") >= min_reports)
        .drop("n_reports")
    )


def cluster_driving_styles(reports: DataFrame, n_styles: int = 5) -> DataFrame:
    """Cluster :func:`driving_profiles` by k-means on standardised features.

    ``style`` is the cluster index, in ascending order of mean speed.
    """
    profiles = materialize(driving_profiles(reports), "driving-profiles")
    n_distinct, *feature_stats = profiles.agg(
        F.count_distinct(*STYLE_FEATURES),
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in STYLE_FEATURES),
    ).first()
    if n_distinct < 2:
        return profiles.withColumn("style", F.lit(0))

    scaled_features = [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(STYLE_FEATURES, feature_stats)
    ]
    features_df = profiles.select("*", feature_vector(scaled_features))
    # MLlib fails with fewer than k initial centres, and each init step adds at least one.
    k = min(n_styles, n_distinct)
    k_means = KMeans(k=k, initSteps=k - 1, seed=0, maxIter=100, tol=0.01)
    clustered_df = k_means.fit(features_df).transform(features_df)

    speeds = (
        clustered_df.groupBy("prediction")
        .agg(F.avg("mean_speed").alias("speed"))
        .collect()
    )
    clusters_by_speed = [
        row.prediction for row in sorted(speeds, key=lambda row: row.speed)
    ]
    style = F.array_position(F.lit(clusters_by_speed), F.col("prediction")) - 1
    return clustered_df.select(*profiles.columns, style.cast("int").alias("style"))


def vehicle_class_prediction_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's declared and predicted class."""
    vehicles = read_table(spark, data_dir, "vehicles")
    return predict_vehicle_class(read_reports(spark, data_dir), vehicles)


def driving_style_clusters_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vehicles into five driving styles."""
    return cluster_driving_styles(read_reports(spark, data_dir))
