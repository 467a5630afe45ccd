"""Sample a corpus to meet target token shares by source, language and topic simultaneously.

Documents are aggregated into cells, one per combination of labels, with their token totals.
Iterative proportional fitting (Deming and Stephan 1940) then scales the cell weights to each
marginal in turn until they converge. A cell's weight is the sampling probability of its documents.

Sampling is without replacement, so probabilities are capped at 1. A saturated cell's shortfall is
redistributed to the other cells with its label, and a saturated label's to the other labels.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.llm.documents import (
    eval_once,
    document_key,
    materialize_and_join,
    null_to_empty,
    read_corpus,
    pack_row,
    split_words,
)
from lanewise.storage import materialize

_log = logging.getLogger(__name__)

# The label of documents whose source, language or topic is null.
UNLABELLED = ""

_KEYWORD_BYTES = 7
# Without a cap, the weight of a label that cannot reach its target would grow without bound.
_MAX_WEIGHT = 1e12


@dataclass(frozen=True)
class MarginalTarget:
    """Target token distribution over the labels of one column.

    ``shares`` maps labels to relative shares; unlisted labels get zero. If omitted, each share is
    proportional to the label's token count raised to ``exponent``: 1 preserves the original
    distribution and 0 makes it uniform.
    """

    shares: Mapping[str, float] | None = None
    exponent: float = 1.0

    def __post_init__(self):
        if self.shares is not None and min(self.shares.values(), default=-1) < 0:
            raise ValueError("shares must name a label, and none may be negative")

    def relative_share(self, label: Column, n_tokens: Column) -> Column:
        """Return the label's unnormalized target share."""
        if self.shares is None:
            return F.pow(n_tokens, self.exponent)
        share_map = F.map_from_arrays(
            F.lit(list(self.shares)), F.lit(list(self.shares.values()))
        )
        return F.coalesce(F.try_element_at(share_map, label), F.lit(0.0))


def _default_targets() -> dict[str, MarginalTarget]:
    return {
        "source": MarginalTarget(exponent=0.5),
        "lang": MarginalTarget(exponent=0.7),
        "topic": MarginalTarget(),
    }


@dataclass(frozen=True)
class MixtureConfig:
    """Marginal ``targets`` by column, and the fraction of all tokens to keep.

    Fitting converges when a sweep over all marginals reallocates at most a ``tolerance`` fraction
    of the sampled tokens.
    """

    targets: Mapping[str, MarginalTarget] = field(default_factory=_default_targets)
    keep_share: float = 0.5
    tolerance: float = 1e-3
    max_sweeps: int = 50
    seed: int = 0

    def __post_init__(self):
        if not self.targets or not 0 < self.keep_share <= 1:
            raise ValueError(
                "a mixture needs a target, and a keep_share above 0 and at most 1"
            )


def keyword_topic(tokens: Column, n_topics: int = 16) -> Column:
    """Return a fallback topic: the hash bucket of the most frequent long word, or null if none."""

    def find_most_frequent(hashes: Column) -> Column:
        def get_longest_run_hash(starts: Column) -> Column:
            def build_run(start: Column, i: Column) -> Column:
                end = F.coalesce(F.get(starts, i + 1), F.size(hashes))
                return F.struct(end - start, hashes[start].alias("hash"))

            return F.array_max(F.transform(starts, build_run))["hash"]

        starts = F.transform(
            hashes, lambda h, i: F.when(~h.eqNullSafe(F.get(hashes, i - 1)), i)
        )
        return eval_once(F.array_compact(starts), get_longest_run_hash)

    keywords = F.filter(tokens, lambda word: F.octet_length(word) >= _KEYWORD_BYTES)
    hashes = F.sort_array(F.transform(keywords, lambda word: F.xxhash64(word)))
    return F.pmod(eval_once(hashes, find_most_frequent), F.lit(n_topics))


def _sampling_probability() -> Column:
    return F.least("weight", F.lit(1.0))


def _allocate_token_budget(labels: DataFrame, budget: float) -> Column:
    """Allocate the budget across labels, redistributing any excess over a label's ``supply``."""
    supply = F.col("supply")
    share = F.col("share")
    tokens_per_share = 0.0
    while True:
        is_saturated = share * tokens_per_share >= supply
        remaining_budget = budget - F.zeroifnull(F.sum(F.when(is_saturated, supply)))
        next_tokens_per_share = labels.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_saturated, share)))
        ).first()[0]
        if (
            next_tokens_per_share is None
            or next_tokens_per_share <= tokens_per_share * (1 + 1e-9)
        ):
            return F.least(share * tokens_per_share, supply)
        tokens_per_share = next_tokens_per_share


def _with_targets(cells: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add the target token count for each of a cell's labels as ``target_<column>``."""
    budget = config.keep_share * (cells.agg(F.sum("n_tokens")).first()[0] or 0)
    cells_with_targets = cells
    supply = F.sum("n_tokens")
    for name, target in config.targets.items():
        share = target.relative_share(F.col(name), supply)
        labels = cells.groupBy(name).agg(supply.alias("supply"), share.alias("share"))
        target_tokens = _allocate_token_budget(labels, budget).alias(f"target_{name}")
        cells_with_targets = cells_with_targets.join(
            labels.select(name, target_tokens), name
        )
    return cells_with_targets


def _fit_marginals(cells: DataFrame, label_cols: list[str]) -> DataFrame:
    """Fit each marginal in turn, saving the previous probabilities as ``before``."""
    cells = cells.withColumn("before", _sampling_probability())
    for name in label_cols:
        marginal = cells.groupBy(name).agg(
            F.sum(F.col("n_tokens") * _sampling_probability()).alias("tokens")
        )
        factor = F.coalesce(F.try_divide(f"target_{name}", "tokens"), F.lit(0.0))
        weight = F.least(F.col("weight") * factor, F.lit(_MAX_WEIGHT))
        cells = cells.join(marginal, name).withColumn("weight", weight).drop("tokens")
    return materialize(cells, "raked-cells")


def fit_sampling_probabilities(
    df: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Return the sampling ``probability`` for every combination of labels that has tokens.

    ``df`` must have ``n_tokens`` and a non-null label column for each target. Conflicting targets
    are met on a best-effort basis, with the last target fitted most closely.
    """
    label_cols = list(config.targets)
    totals = df.groupBy(*label_cols).agg(F.sum("n_tokens").alias("n_tokens"))
    cells = materialize(totals.filter(F.col("n_tokens") > 0), "cells")
    cells = _with_targets(cells, config).withColumn("weight", F.lit(config.keep_share))
    cells = materialize(cells, "raked-cells")
    for _ in range(config.max_sweeps):
        cells = _fit_marginals(cells, label_cols)
        expected_tokens, token_delta = cells.agg(
            F.sum(F.col("n_tokens") * _sampling_probability()),
            F.sum(F.col("n_tokens") * F.abs(_sampling_probability() - F.col("before"))),
        ).first()
        if not expected_tokens or token_delta <= config.tolerance * expected_tokens:
            break
    else:
        _log.warning("the weights have not settled after %d sweeps", config.max_sweeps)
    return cells.select(*label_cols, _sampling_probability().alias("probability"))


def _profile_documents(
    docs: DataFrame,
    passthrough_col: Column,
    config: MixtureConfig,
    topic: Column | None,
) -> DataFrame:
    """Return each row's labels, ``n_tokens`` and a deterministic uniform ``draw`` in [0, 1)."""

    def build_profile(tokens: Column) -> Column:
        derived_cols = {"topic": keyword_topic(tokens) if topic is None else topic}
        labels = (
            F.coalesce(
                derived_cols.get(name, F.col(name)).cast("string"), F.lit(UNLABELLED)
            ).alias(name)
            for name in config.targets
        )
        return F.array(F.struct(*labels, F.size(tokens).cast("long").alias("n_tokens")))

    draw = (
        F.shiftrightunsigned(F.xxhash64(document_key(), F.lit(config.seed)), 11)
        / 2.0**53
    )
    return docs.select(
        passthrough_col,
        draw.alias("draw"),
        F.inline(eval_once(split_words(null_to_empty()), build_profile)),
    )


def _with_sampling_decision(profiles: DataFrame, config: MixtureConfig) -> DataFrame:
    weighted = materialize_and_join(
        profiles,
        fit_sampling_probabilities(profiles, config),
        list(config.targets),
        "left",
    )
    is_sampled = F.col("draw") < F.col("probability")
    probability = F.when(F.col("n_tokens") > 0, F.col("probability")).otherwise(0.0)
    return weighted.withColumn("probability", probability).withColumn(
        "sampled", is_sampled
    )


def plan_mixture(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    topic: Column | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, labels, ``n_tokens``, ``probability`` and ``sampled`` flag.

    Tokens are words. The target named ``topic`` takes its labels from the ``topic`` expression,
    which defaults to :func:`keyword_topic`; other targets refer to columns. Null labels become
    :data:`UNLABELLED`. Texts that are null or have no words are never sampled. The random draw
    depends only on id, text and seed, so duplicate rows get the same sampling decision and task
    retries are deterministic.
    """
    profiles = materialize(
        _profile_documents(docs, F.col("doc_id"), config, topic), "profiles"
    )
    decisions = _with_sampling_decision(profiles, config)
    return decisions.select(
        "doc_id", *config.targets, "n_tokens", "probability", "sampled"
    )


def sample_mixture(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    topic: Column | None = None,
) -> DataFrame:
    """Return the rows that :func:`plan_mixture` samples. Texts are read twice, not shuffled."""
    decisions = _with_sampling_decision(
        _profile_documents(docs, pack_row(), config, topic), config
    )
    return decisions.filter("sampled").select("row.*")


def source_mixture_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and decision under the default mixture.

    The default keeps half of the tokens and flattens the source and language distributions.
    """
    return plan_mixture(read_corpus(spark, data_dir))
