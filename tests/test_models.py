"""Tests that the models beat simple baselines on held-out data without data leakage."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lanewise.functions.clock import DAY, HOUR, QUARTER_HOUR
from lanewise.models.forecasts import forecast_exit_volume, forecast_segment_speed
from lanewise.models.incidents import score_incidents
from lanewise.models.journey_times import predict_journey_times
from lanewise.models.training import last_day_start
from lanewise.models.vehicles import (
    STYLE_FEATURES,
    cluster_driving_styles,
    predict_vehicle_class,
)
from lanewise.plans.journeys import match_entries_to_exits
from lanewise.plans.segments import aggregate_segment_traffic
from lanewise.sources.tables import read_reports, read_table
from tests.support import assert_rows, assert_same_table, make_reports_df, report, table


@pytest.fixture(scope="module")
def reports(spark, sample_dir):
    return read_reports(spark, sample_dir)


@pytest.fixture(scope="module")
def last_day(reports):
    return last_day_start(reports)


def to_pandas(df):
    return df.toArrow().to_pandas()


def rmse(actual, predicted):
    return np.sqrt(np.mean((actual - predicted) ** 2))


def mae(actual, predicted):
    return np.mean(np.abs(actual - predicted))


def alter_speeds_from(reports, time_s):
    """Return the reports with speeds altered from `time_s` onward."""
    return reports.withColumn("spd", F.expr(f"if(time_s < {time_s}, spd, spd % 7)"))


def test_speed_forecast_beats_segment_mean_without_leakage(reports, last_day):
    forecast = forecast_segment_speed(reports)
    pdf = to_pandas(forecast)
    history = to_pandas(
        aggregate_segment_traffic(
            reports.where(F.col("time_s") < last_day), QUARTER_HOUR
        )
    )
    segment_means = history.groupby(["xway", "dir", "seg"]).mean_speed.mean()
    baseline = pdf.join(segment_means, on=segment_means.index.names).mean_speed.fillna(
        history.mean_speed.mean()
    )
    assert pdf.predicted_speed.between(0, 100).all()
    assert rmse(pdf.actual_speed, pdf.predicted_speed) < 0.92 * rmse(
        pdf.actual_speed, baseline
    )

    cutoff = last_day + 8 * HOUR
    altered = forecast_segment_speed(
        alter_speeds_from(reports.where("spd BETWEEN 0 AND 100"), cutoff)
    )
    before, after = (
        df.where(F.col("slot_start") <= cutoff).drop("actual_speed").toArrow()
        for df in (forecast, altered)
    )
    assert_same_table(before, after)


def test_exit_forecast_beats_constant_baseline_without_leakage(
    spark, sample_dir, reports, last_day
):
    roads = read_table(spark, sample_dir, "road_segments")
    forecast = forecast_exit_volume(reports, roads)
    pdf = to_pandas(forecast)
    exits = to_pandas(
        reports.where((F.col("lane") == 4) & (F.col("time_s") < last_day))
    )
    baseline = pdf.xway.map(
        exits.xway.value_counts() / 24 / (exits.time_s // DAY).nunique()
    )
    assert len(pdf) == 24 * roads.select("xway").distinct().count()
    assert rmse(pdf.actual_reports, pdf.predicted_reports) < 0.7 * rmse(
        pdf.actual_reports, baseline
    )

    altered = forecast_exit_volume(
        reports.where(F.col("time_s") < last_day + 6 * HOUR), roads
    )
    assert_same_table(
        *(df.drop("actual_reports").toArrow() for df in (forecast, altered))
    )


def test_journey_times_beat_constant_pace_without_leakage(reports, last_day):
    prediction = predict_journey_times(reports)
    journeys = to_pandas(
        match_entries_to_exits(reports).withColumn(
            "miles", F.expr("abs(exit_seg - entry_seg)")
        )
    )
    training = journeys[journeys.entry_time + journeys.duration_s < last_day]
    pdf = to_pandas(prediction).merge(journeys, on="entry_seq")
    baseline = pdf.miles * training.duration_s.sum() / training.miles.sum()
    assert len(pdf) == (journeys.entry_time >= last_day).sum()
    assert mae(pdf.actual_s, pdf.predicted_s) < 0.8 * mae(pdf.actual_s, baseline)

    altered = predict_journey_times(alter_speeds_from(reports, last_day))
    assert_same_table(prediction.toArrow(), altered.toArrow())


def test_incident_scores_have_high_auc_without_leakage(
    spark, sample_dir, reports, last_day
):
    incident_log = read_table(spark, sample_dir, "incident_log")
    scores = score_incidents(reports, incident_log)
    pdf = to_pandas(scores)
    n_positive = pdf.has_incident.sum()
    u_statistic = (
        pdf.score.rank()[pdf.has_incident].sum() - n_positive * (n_positive + 1) / 2
    )
    assert u_statistic / n_positive / (len(pdf) - n_positive) > 0.85
    assert 1 / 3 < pdf.score.mean() / pdf.has_incident.mean() < 3

    cutoff = last_day + 8 * HOUR
    altered = score_incidents(
        alter_speeds_from(reports, cutoff),
        incident_log.where(F.col("start_s") < last_day),
    )
    before, after = (
        df.where(F.col("slot_start") < cutoff).drop("has_incident").toArrow()
        for df in (scores, altered)
    )
    assert_same_table(before, after)


def test_vehicle_classifier_beats_majority_class_without_label_leakage(
    spark, large_sample_dir
):
    reports_df = read_reports(spark, large_sample_dir)
    vehicles_df = read_table(spark, large_sample_dir, "vehicles")
    prediction = predict_vehicle_class(reports_df, vehicles_df)
    held_out = to_pandas(prediction.where("subset = 'test'"))
    baseline_accuracy = held_out.known_class.value_counts(normalize=True).max()
    assert (
        held_out.predicted_class == held_out.known_class
    ).mean() > baseline_accuracy + 0.15

    held_out_as_trams = F.expr("if(vid % 5 = 0, 'tram', vehicle_class)")
    relabelled_df = vehicles_df.withColumn("vehicle_class", held_out_as_trams)
    altered = predict_vehicle_class(reports_df, relabelled_df)
    before, after = (
        df.select("vid", "predicted_class") for df in (prediction, altered)
    )
    assert_same_table(before.toArrow(), after.toArrow())


@pytest.mark.parametrize(
    ("register", "predicted"), [([(5, "bus")], None), ([(1, " Van ")], "van")]
)
def test_vehicle_classifier_handles_minimal_training_data(spark, register, predicted):
    reports_df = make_reports_df(
        spark, [report(0), report(0, vid=5, spd=None, lane=None)]
    )
    prediction = predict_vehicle_class(reports_df, table(spark, "vehicles", register))
    assert_rows(
        prediction.select("vid", "predicted_class"), [(1, predicted), (5, predicted)]
    )


def test_style_clusters_are_compact_and_ordered_by_speed(reports):
    pdf = to_pandas(cluster_driving_styles(reports))
    features = pdf[list(STYLE_FEATURES)]
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(pdf["style"]).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids.mean_speed.is_monotonic_increasing
    )
    assert (distances.argmin(axis=1) == pdf["style"]).mean() > 0.97
    assert (
        distances[pdf.index, pdf["style"]].sum() < 0.4 * (features**2).to_numpy().sum()
    )


@pytest.mark.parametrize(
    ("speeds", "styles"), [([60, 60], [0, 0]), ([90, 50, 90], [1, 0, 1])]
)
def test_style_clustering_handles_fewer_distinct_points_than_clusters(
    spark, speeds, styles
):
    rows = [
        report(t, vid=vid, spd=spd) for vid, spd in enumerate(speeds) for t in range(10)
    ]
    clusters = cluster_driving_styles(make_reports_df(spark, rows))
    assert_rows(clusters.select("vid", "style"), enumerate(styles))


@pytest.mark.parametrize("days", ["time_s < 172800", "time_s BETWEEN 0 AND 86399"])
def test_edge_case_predictions_stay_in_range_with_or_without_history(
    spark, awkward_dir, days
):
    reports_df = read_reports(spark, awkward_dir).where(days)
    roads = read_table(spark, awkward_dir, "road_segments")
    incident_log = read_table(spark, awkward_dir, "incident_log")
    for predictions, low, high in [
        (to_pandas(forecast_segment_speed(reports_df)).predicted_speed, 0, 100),
        (to_pandas(forecast_exit_volume(reports_df, roads)).predicted_reports, 0, 1000),
        (to_pandas(predict_journey_times(reports_df)).predicted_s, 1, 7201),
        (to_pandas(score_incidents(reports_df, incident_log)).score, 0, 1),
    ]:
        assert len(predictions) > 0 and predictions.between(low, high).all()
