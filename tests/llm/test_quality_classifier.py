"""Test distributed training against an in-memory fit and check accuracy on held-out labels."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lanewise.llm.documents import assign_fold
from lanewise.llm.quality_classifier import (
    STATISTICS,
    RidgeSettings,
    classify,
    compute_statistics,
    fit_isotonic_knots,
    quality_scores_query,
    train,
)
from tests.llm.corpus import make_docs_df, make_edge_case_docs
from tests.support import collect_rows

LABEL_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def ring(spark):
    """Train on noisy labels that are mostly 1 near the origin and so not linearly separable."""
    rng = np.random.default_rng(0)
    points = np.zeros((6000, len(STATISTICS)))
    points[:, :2] = rng.normal(size=(len(points), 2))
    true_probabilities = np.where(np.linalg.norm(points, axis=1) < 1.2, 0.9, 0.2)
    table = pa.table(
        {
            "doc_id": np.arange(len(points)),
            "statistics": points.tolist(),
            "quality": (rng.random(len(points)) < true_probabilities).astype(np.int32),
        }
    )
    train_df = spark.createDataFrame(table).repartition(4)
    return (
        table,
        true_probabilities,
        train_df,
        train(train_df.drop("quality"), train_df),
    )


def test_features_approximate_gaussian_kernel(ring):
    table, _, _, model = ring
    statistics = table["statistics"].combine_chunks()[:200]
    points = np.array(statistics.to_pylist()) / model.features.deviation
    distances = np.linalg.norm(points[:, None] - points, axis=2)
    kernel = np.exp(-((distances / RidgeSettings().bandwidth) ** 2) / 2)
    fourier_features = model.features(statistics)[:, :-1]
    assert np.abs(fourier_features @ fourier_features.T - kernel).mean() < 0.06


def test_aggregated_normal_equations_match_ridge_solution(ring):
    table, _, _, model = ring
    features = model.features(table["statistics"].combine_chunks())
    n_features = features.shape[1]
    augmented = np.vstack(
        [features, np.sqrt(RidgeSettings().penalty) * np.eye(n_features)]
    )
    weights, *_ = np.linalg.lstsq(
        augmented, np.r_[table["quality"].to_numpy(), np.zeros(n_features)]
    )
    np.testing.assert_allclose(model.weights, weights, atol=1e-6)


def test_scores_approximate_true_probabilities(ring):
    _, true_probabilities, train_df, model = ring
    scores = classify(train_df, model).orderBy("doc_id").toArrow()["score"].to_numpy()
    assert np.abs(scores - true_probabilities).mean() < 0.05


def test_isotonic_fit_matches_min_max_formula():
    rng = np.random.default_rng(1)
    counts = rng.integers(1, 9, 30)
    positives = rng.binomial(counts, np.linspace(0.2, 0.8, len(counts)))
    indices = range(len(counts))
    expected = [
        max(
            min(
                positives[a : b + 1].sum() / counts[a : b + 1].sum()
                for b in indices[i:]
            )
            for a in indices[: i + 1]
        )
        for i in indices
    ]
    np.testing.assert_allclose(
        np.interp(indices, *fit_isotonic_knots(list(zip(indices, positives, counts)))),
        expected,
    )


@pytest.mark.parametrize(
    ("labels", "scores"),
    [
        ([], {0.5}),
        ([(8, 1), (None, 0), (4, None), (4, 7), (99, 0)], {1}),
        ([(1, 0), (2, 0), (6, 1), (6, 1), (8, 1), (8, 0)], None),
    ],
    ids=["no labels", "one class", "repeated and conflicting"],
)
def test_handles_edge_case_rows(spark, labels, scores):
    stats_df = compute_statistics(make_edge_case_docs(spark))
    model = train(stats_df, spark.createDataFrame(labels, LABEL_SCHEMA))
    rows = classify(stats_df, model).collect()
    assert len(rows) == stats_df.count()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    assert scores is None or {row.score for row in rows} == scores
    assert classify(compute_statistics(make_docs_df(spark, [])), model).collect() == []


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    scores = quality_scores_query(spark, sample_dir)
    rows = scores.filter("held_out").join(labels, "doc_id").collect()
    for quality in (0, 1):
        assert (
            np.mean(
                [row.predicted == quality for row in rows if row.quality == quality]
            )
            > 0.85
        )

    flipped_label = F.when(assign_fold(5) == 0, 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels.withColumn("quality", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    columns = ["doc_id", F.round("score", 6)]
    scores_after_flip = quality_scores_query(spark, str(tmp_path))
    assert collect_rows(scores_after_flip, *columns) == collect_rows(scores, *columns)
