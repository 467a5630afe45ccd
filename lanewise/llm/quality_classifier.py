"""Classify quality with kernel ridge regression on document statistics and isotonic calibration.

Random Fourier features (Rahimi and Recht, NIPS 2007) approximate a Gaussian kernel, which makes the
regression linear. The normal equations are accumulated per partition and summed by Spark, so every
labelled row is used and only a few small matrices are collected to the driver.

The sums are tracked per fold, so one model per held-out fold can be fitted without another pass.
Isotonic regression on the out-of-fold scores, which are not biased by overfitting, then maps scores
to probabilities.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.llm.documents import (
    assign_fold,
    materialize_and_join,
    null_to_empty,
    read_corpus,
)
from lanewise.llm.measurements import compute_text_metrics
from lanewise.storage import materialize

# Square roots spread out small ratios, the range that separates good texts from bad ones.
STATISTICS = (
    "log1p(n_words)",
    "log1p(try_divide(word_chars, n_words))",
    "log1p(try_divide(n_words, n_lines))",
    "sqrt(try_divide(n_symbols, word_chars))",
    "sqrt(try_divide(n_non_letters, word_chars))",
    "sqrt(try_divide(n_capitals, word_chars))",
    "try_divide(n_dup_lines, n_lines)",
    "try_divide(n_repeat_words, n_words)",
    "try_divide(n_bullet_lines + n_ellipsis_lines, n_lines)",
    "try_divide(log1p(n_distinct_words), log1p(n_words))",
)

_N_FOLDS = 4
_ROWS_PER_PARTITION = 100_000
# Bin width for calibration. Scores are clipped to [-1, 2] before binning.
_SCORE_STEP = 0.001
# Clip statistics to this many standard deviations to keep outliers within the kernel's range.
_MAX_DEVIATIONS = 6


@dataclass(frozen=True)
class RidgeSettings:
    """Hyperparameters: feature count, kernel bandwidth in standard deviations, and L2 penalty."""

    n_features: int = 256
    bandwidth: float = 3.0
    penalty: float = 0.05
    seed: int = 0


@dataclass(frozen=True)
class RandomFourierFeatures:
    """Maps statistics to features whose inner products approximate the Gaussian kernel."""

    mean: np.ndarray
    deviation: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    def __call__(self, statistics: pa.Array) -> np.ndarray:
        """Return one feature row per statistics vector, with a trailing intercept column."""
        values = statistics.flatten().to_numpy().reshape(-1, len(self.mean))
        z_scores = ((values - self.mean) / self.deviation).clip(
            -_MAX_DEVIATIONS, _MAX_DEVIATIONS
        )
        features = np.cos(z_scores @ self.frequencies + self.phases) * np.sqrt(
            2 / len(self.phases)
        )
        return np.column_stack([features, np.ones(len(features))])


@dataclass(frozen=True)
class QualityModel:
    """A trained model: the feature map, regression weights and calibration curve knots."""

    features: RandomFourierFeatures
    weights: np.ndarray
    knots: tuple[list[float], list[float]]

    def probability(self, statistics: Column) -> Column:
        """Return the probability that a document with these statistics is labelled 1."""

        @F.arrow_udf("double")
        def predict(values: pa.Array) -> pa.Array:
            scores = self.features(values) @ self.weights
            return pa.array(np.interp(scores, *self.knots).clip(0, 1))

        return predict(statistics)


def compute_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``statistics`` for each row. A null or empty text gives all zeros."""
    metrics = docs.select(
        "doc_id", F.inline(F.array(compute_text_metrics(null_to_empty(), blocklist=())))
    )
    statistics = F.array(
        *(F.zeroifnull(F.expr(expression)) for expression in STATISTICS)
    )
    return metrics.select("doc_id", statistics.alias("statistics"))


def _sample_fourier_features(
    examples: DataFrame, settings: RidgeSettings
) -> RandomFourierFeatures:
    columns = [F.col("statistics")[i] for i in range(len(STATISTICS))]
    moments = examples.agg(
        *(
            F.array(*(F.zeroifnull(agg_fn(c)) for c in columns))
            for agg_fn in (F.avg, F.stddev_pop)
        )
    )
    mean, stddev = map(np.array, moments.first())
    rng = np.random.default_rng(settings.seed)
    return RandomFourierFeatures(
        mean,
        np.where(stddev > 1e-9, stddev, 1.0),
        rng.normal(0, 1 / settings.bandwidth, (len(columns), settings.n_features)),
        rng.uniform(0, 2 * np.pi, settings.n_features),
    )


def _build_normal_equations(
    examples: DataFrame, features: RandomFourierFeatures
) -> np.ndarray:
    """Return the augmented matrix ``[Z'Z | Z'y]`` for each fold."""
    n_weights = len(features.phases) + 1
    shape = (_N_FOLDS, n_weights, n_weights + 1)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            rows = np.column_stack([features(batch["statistics"]), batch["label"]])
            for fold in range(_N_FOLDS):
                fold_rows = rows[batch["fold"].to_numpy() == fold]
                sums[fold] += fold_rows[:, :-1].T @ fold_rows
        yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    n_partitions = examples.count() // _ROWS_PER_PARTITION + 1
    partial_sums = examples.coalesce(n_partitions).mapInArrow(
        sum_partition, "cell long, value double"
    )
    totals = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    sums = np.zeros(shape)
    sums.flat[totals["cell"].to_numpy()] = totals["value"].to_numpy()
    return sums


def _solve_ridge(equations: np.ndarray, penalty: float) -> np.ndarray:
    return np.linalg.solve(
        equations[:, :-1] + penalty * np.eye(len(equations)), equations[:, -1]
    )


def fit_isotonic_knots(
    bins: list[tuple[float, float, int]],
) -> tuple[list[float], list[float]]:
    """Fit an isotonic curve with the pool adjacent violators algorithm and return its knots.

    ``bins`` holds ``(score, label sum, row count)`` tuples in ascending score order.
    """
    pools = []
    for score, label_sum, n in bins:
        min_score = score
        while pools and pools[-1][2] * n >= label_sum * pools[-1][3]:
            min_score, _, prev_sum, prev_n = pools.pop()
            label_sum, n = label_sum + prev_sum, n + prev_n
        pools.append((min_score, score, label_sum, n))
    knots = {
        bound: label_sum / n for *bounds, label_sum, n in pools for bound in bounds
    } or {0.0: 0.5}
    return list(knots), list(knots.values())


def _bin_out_of_fold_scores(
    examples: DataFrame, features: RandomFourierFeatures, weights_by_fold: np.ndarray
) -> list[tuple[float, float, int]]:
    @F.arrow_udf("double")
    def bin_scores(statistics: pa.Array, fold: pa.Array) -> pa.Array:
        scores = (features(statistics) * weights_by_fold[fold.to_numpy()]).sum(axis=1)
        return pa.array(np.round(scores.clip(-1, 2) / _SCORE_STEP) * _SCORE_STEP)

    bins = examples.groupBy(bin_scores("statistics", "fold")).agg(
        F.sum("label"), F.count("*")
    )
    return sorted(map(tuple, bins.collect()))


def train(
    doc_stats: DataFrame, labels: DataFrame, settings: RidgeSettings = RidgeSettings()
) -> QualityModel:
    """Train on the rows of :func:`compute_statistics` whose ``quality`` in ``labels`` is 0 or 1.

    Other labels and null IDs are ignored. Multiple labels for a document are averaged. With only
    one class, every probability equals that class's label; with no labels, it is 0.5.
    """
    valid_labels = labels.select("doc_id", "quality").filter(
        F.col("quality").isin(0, 1)
    )
    mean_labels = valid_labels.groupBy("doc_id").agg(F.avg("quality").alias("label"))
    # Duplicates have identical statistics and share a fold, which prevents leakage across folds.
    fold = F.pmod(F.xxhash64("statistics"), F.lit(_N_FOLDS)).alias("fold")
    examples = materialize_and_join(doc_stats, mean_labels, ["doc_id"]).select(
        "statistics", "label", fold
    )
    examples = materialize(examples, "examples")

    features = _sample_fourier_features(examples, settings)
    sums_by_fold = _build_normal_equations(examples, features)
    totals = sums_by_fold.sum(axis=0)
    weights_by_fold = np.array(
        [
            _solve_ridge(totals - fold_sums, settings.penalty)
            for fold_sums in sums_by_fold
        ]
    )
    knots = fit_isotonic_knots(
        _bin_out_of_fold_scores(examples, features, weights_by_fold)
    )
    return QualityModel(features, _solve_ridge(totals, settings.penalty), knots)


def classify(
    doc_stats: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Return ``doc_id``, ``score`` in [0, 1] and ``predicted`` (1 if ``score >= threshold``, else 0).

    Every row is scored based only on its text. Null and duplicate IDs are preserved.
    """
    scored = doc_stats.select(
        "doc_id", model.probability(F.col("statistics")).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def quality_scores_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a model trained on 80% of the labels."""
    doc_stats = materialize(
        compute_statistics(read_corpus(spark, data_dir)), "statistics"
    )
    model = train(
        doc_stats, read_corpus(spark, data_dir, "labels").filter(assign_fold(5) != 0)
    )
    held_out = assign_fold(5).eqNullSafe(0).alias("held_out")
    return classify(doc_stats, model).select("doc_id", held_out, "score", "predicted")
