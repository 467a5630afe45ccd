"""Test sampling probabilities against target marginals and iterative proportional fitting."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lanewise.llm.documents import split_words
from lanewise.llm.mixing import (
    UNLABELLED,
    MixtureConfig,
    MarginalTarget,
    keyword_topic,
    plan_mixture,
    fit_sampling_probabilities,
    sample_mixture,
)
from tests.llm.corpus import make_docs_df, make_edge_case_docs
from tests.support import collect_rows


def shares(plan, column, weights):
    token_counts = (plan.n_tokens * weights).groupby(plan[column]).sum()
    return (token_counts / token_counts.sum()).to_dict()


def test_matches_reference_iterative_proportional_fitting(spark):
    token_counts = np.random.default_rng(0).integers(50, 500, (3, 2, 2))
    target_shares = [np.array(s) for s in ([0.2, 0.3, 0.5], [0.6, 0.4], [0.5, 0.5])]
    fitted = token_counts.astype(float)
    for _ in range(50):
        for axis, target in enumerate(target_shares):
            view = np.moveaxis(fitted, axis, -1)
            view *= 0.2 * token_counts.sum() * target / view.sum(axis=(0, 1))

    rows = [(*map(str, cell), int(n)) for cell, n in np.ndenumerate(token_counts)]
    cells = spark.createDataFrame(rows, "a string, b string, c string, n_tokens long")
    targets = {
        n: MarginalTarget({str(i): float(s) for i, s in enumerate(t)})
        for n, t in zip("abc", target_shares)
    }
    result = (
        fit_sampling_probabilities(
            cells, MixtureConfig(targets, keep_share=0.2, tolerance=1e-5)
        )
        .orderBy(*"abc")
        .collect()
    )
    np.testing.assert_allclose(
        [row.probability for row in result], (fitted / token_counts).ravel(), 1e-4
    )


def test_sample_matches_three_target_marginals_with_correlated_labels(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(20_000):
        source = rng.choice(["web"] * 3 + ["books"])
        lang = rng.choice(["en", "de", "en" if source == "web" else "de"])
        topic = rng.choice(["art", "law", "art" if lang == "en" else "law"])
        rows.append(
            (
                doc_id,
                topic + " x" * rng.randint(0, 30 if lang == "de" else 9),
                lang,
                source,
            )
        )
    target_shares = {
        "source": {"web": 0.5, "books": 0.5},
        "lang": {"en": 0.4, "de": 0.6},
        "topic": {"art": 0.3, "law": 0.7},
    }
    config = MixtureConfig(
        {name: MarginalTarget(target) for name, target in target_shares.items()},
        keep_share=0.2,
    )
    first_word = F.substring_index("text", " ", 1)
    plan = (
        plan_mixture(make_docs_df(spark, rows), config, first_word)
        .toArrow()
        .to_pandas()
    )
    for name, target in target_shares.items():
        assert shares(plan, name, plan.probability) == pytest.approx(target, abs=0.002)
        assert shares(plan, name, plan.sampled) == pytest.approx(target, abs=0.025)
    assert np.average(plan.probability, weights=plan.n_tokens) == pytest.approx(
        0.2, abs=0.001
    )


def test_redistributes_shortfall_from_exhausted_source(spark):
    token_counts = [("big", 1000), ("large", 1000), ("tiny", 10), ("unlisted", 990)]
    cells = spark.createDataFrame(token_counts, "source string, n_tokens long")
    target = MarginalTarget({"big": 2, "large": 1, "tiny": 1, "absent": 5})
    probabilities = dict(
        fit_sampling_probabilities(
            cells, MixtureConfig({"source": target}, keep_share=910 / 3000)
        ).collect()
    )
    assert probabilities == pytest.approx(
        {"big": 0.6, "large": 0.3, "tiny": 1, "unlisted": 0}, abs=0.002
    )


def test_topic_is_derived_from_most_frequent_long_word(spark):
    texts = [
        "volcanoes",
        "the the the glaciers volcanoes estuary volcanoes",
        "all too short",
        "",
    ]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    topics = [
        topic
        for (topic,) in df.select(
            keyword_topic(split_words(F.col("text")), 10**9)
        ).collect()
    ]
    assert topics[0] is not None and topics == [topics[0], topics[0], None, None]


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_docs(spark)
    plan = plan_mixture(docs)
    rows = plan.collect()
    assert len(rows) == docs.count()
    assert all(0 <= row.probability <= 1 for row in rows)
    assert all((row.probability > 0) == (row.n_tokens > 0) for row in rows)
    assert {row.source for row in rows} == {"web", "books", UNLABELLED}

    sample = sample_mixture(docs.repartition(5))
    assert sample.dtypes == docs.dtypes and not collect_rows(sample) - collect_rows(
        docs
    )
    assert collect_rows(sample, "doc_id") == collect_rows(
        plan.where("sampled"), "doc_id"
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_corpus_without_tokens_returns_empty_sample(spark, rows):
    assert sample_mixture(make_docs_df(spark, rows)).collect() == []
