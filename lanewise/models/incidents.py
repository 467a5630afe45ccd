"""Detect ongoing incidents from traffic data, using the operators' log as training labels."""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanewise.domain import CARRIAGEWAY_KEYS, SEGMENT_KEYS
from lanewise.functions.arithmetic import clamp
from lanewise.functions.clock import FIVE_MINUTES, QUARTER_HOUR
from lanewise.functions.predicates import all_not_null
from lanewise.models.traffic_state import with_usual_speed
from lanewise.models.training import fit_linear_predictor, last_day_start, shrunk_mean
from lanewise.plans.segments import aggregate_segment_traffic
from lanewise.sources.tables import read_reports, read_table
from lanewise.storage import materialize


def _with_label(traffic: DataFrame, incidents: DataFrame) -> DataFrame:
    """Add ``has_incident``: whether a closed incident on the segment overlaps the row's slot."""
    slot_start = F.col("slot_start")
    overlaps_slot = (F.col("end_s") > slot_start) & (
        F.col("start_s") < slot_start + FIVE_MINUTES
    )
    incident_slots = (
        traffic.join(
            incidents.filter(F.col("end_s") > F.col("start_s")), list(SEGMENT_KEYS)
        )
        .filter(overlaps_slot)
        .groupBy(*SEGMENT_KEYS, "slot_start")
        .agg(F.min("incident_id").alias("incident_id"))
    )
    labelled_df = traffic.join(incident_slots, [*SEGMENT_KEYS, "slot_start"], "left")
    return labelled_df.select(
        *traffic.columns, all_not_null("incident_id").alias("has_incident")
    )


def _build_features() -> dict[str, Column]:
    """Build features for a sustained, abnormal slowdown: a queue upstream, free flow downstream."""
    spatial_window = Window.partitionBy(*CARRIAGEWAY_KEYS, "slot_start").orderBy("mile")
    lookback_window = (
        Window.partitionBy(*SEGMENT_KEYS)
        .orderBy("slot_start")
        .rangeBetween(-QUARTER_HOUR, -1)
    )
    residual = F.col("surprise")
    return {
        "slowdown": F.least(residual, F.lit(0.0)),
        "crawling": clamp("mean_speed", 0, 35),
        "slow": clamp("mean_speed", 35, 50),
        "load": F.log("n_reports"),
        "earlier": shrunk_mean(residual, lookback_window),
        "ahead": shrunk_mean(residual, spatial_window.rangeBetween(1, 1)),
        "further_ahead": shrunk_mean(residual, spatial_window.rangeBetween(2, 4)),
        "behind": shrunk_mean(residual, spatial_window.rangeBetween(-2, -1)),
        "further_behind": shrunk_mean(residual, spatial_window.rangeBetween(-6, -3)),
    }


def score_incidents(reports: DataFrame, incidents: DataFrame) -> DataFrame:
    """Predict the incident probability per segment and five-minute slot of the feed's last day.

    A logistic regression is trained on the earlier days. Scores never use reports after their slot.
    """
    traffic = materialize(
        aggregate_segment_traffic(reports, FIVE_MINUTES), "incident-cells"
    )
    features = _build_features()
    examples = materialize(
        with_usual_speed(_with_label(traffic, incidents), last_day_start(reports))
        .withColumns(features)
        .select(*SEGMENT_KEYS, "slot_start", "has_incident", "is_training", *features),
        "incident-examples",
    )

    train_df = examples.filter("is_training")
    n_train, n_positive = train_df.agg(F.count("*"), F.count_if("has_incident")).first()
    score = F.lit((n_positive + 0.5) / (n_train + 1))
    if 0 < n_positive < n_train:
        classifier = LogisticRegression(regParam=1e-5, maxIter=30, tol=1e-4)
        log_odds = fit_linear_predictor(
            classifier, train_df, list(features), F.col("has_incident")
        )
        score = 1 / (1 + F.exp(-log_odds))
    test_df = examples.filter(~F.col("is_training"))
    return test_df.select(
        *SEGMENT_KEYS, "slot_start", "has_incident", score.alias("score")
    )


def incident_scoring_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incident probabilities for the last day, with labels from the incident log."""
    incidents = read_table(spark, data_dir, "incident_log")
    return score_incidents(read_reports(spark, data_dir), incidents)
