"""Test near-duplicate clustering against a brute-force all-pairs comparison."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lanewise.llm.minhash import MinHashConfig
from lanewise.llm.near_dedup import (
    drop_near_duplicates,
    find_near_duplicates,
    near_duplicates_query,
)
from lanewise.llm.tiling import (
    BLOCK_WEIGHT,
    build_prefix_groups,
    assign_prefix_group_tiles,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_docs_df,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_rows, collect_rows


def shingle_set(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}


def brute_force_near_dedup(rows, percent):
    shingles = {doc_id: shingle_set(text) for doc_id, text in rows}
    components = {doc_id: {doc_id} for doc_id in shingles}
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        if left and 100 * min(len(left), len(right)) >= percent * max(
            len(left), len(right)
        ):
            n_common = len(left & right)
            if 100 * n_common >= percent * (len(left) + len(right) - n_common):
                merged = components[left_id] | components[right_id]
                components |= dict.fromkeys(merged, merged)
    return [
        (n, len(shingles[n]), min(components[n]), n == min(components[n]))
        for n in shingles
    ]


def make_borderline_corpus():
    """Build documents with similarities close to the threshold.

    Includes edited copies with and without their original, a chain of overlapping texts, and
    many texts that share one passage.
    """
    rng, texts = random.Random(0), []
    for seed in range(12):
        original = random_text(seed, 60 + 25 * seed).split()
        for _ in range(15):
            words = list(original)
            for _ in range(rng.randint(seed % 2, 4)):
                words[rng.randrange(len(words))] = rng.choice(
                    ["edit", "EDIT", "change"]
                )
            texts.append(" ".join(words))
    source_words = random_text("scroll", 500).split()
    texts += [
        " ".join(source_words[start : start + 100])
        for start in rng.sample(range(400), 70)
    ]
    texts += [
        f"{random_text('passage', 100)} {random_text(f'tail {n}', 4 + n % 20)}"
        for n in range(60)
    ]
    rng.shuffle(texts)
    return list(enumerate([*texts, "a b", "A\tB", "a b c", "É", "é", "", None]))


@pytest.mark.parametrize(
    ("percent", "block_weight"),
    [(85, BLOCK_WEIGHT), (85, 4000), (85, 1000), (70, 9000)],
)
def test_matches_brute_force_on_borderline_corpus(spark, percent, block_weight):
    rows = make_borderline_corpus()
    expected = brute_force_near_dedup(rows, percent)
    assert 10 < sum(is_kept for *_, is_kept in expected) < 0.7 * len(rows)
    assert_rows(
        find_near_duplicates(
            make_docs_df(spark, rows), MinHashConfig(percent), block_weight
        ),
        expected,
    )


def test_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert_rows(
        near_duplicates_query(spark, sample_dir), brute_force_near_dedup(rows, 85)
    )


def test_links_pairs_at_threshold_but_not_below():
    def is_linked(seed, n_words):
        words = random_text(seed, 104).encode().split()
        texts = [b" ".join(words), b" ".join(words[:n_words])]
        return any(config.spanning_links(texts, np.arange(2)))

    config = MinHashConfig(85)
    assert all(is_linked(seed, 89) for seed in range(2000))
    assert not any(is_linked(seed, 88) for seed in range(200))


def test_pruning_respects_miss_probability_and_drops_dissimilar_pairs_early():
    config = MinHashConfig(85, miss_probability=1e-3)

    def compute_pass_probability(similarity, checkpoints):
        n = config.batch_size
        batch_pmf = [
            math.comb(n, m) * similarity**m * (1 - similarity) ** (n - m)
            for m in range(n + 1)
        ]
        probabilities = np.ones(1)
        for _, min_matches in checkpoints:
            probabilities = np.convolve(probabilities, batch_pmf)
            probabilities[:min_matches] = 0
        return probabilities.sum()

    assert compute_pass_probability(0.85, config.checkpoints) > 1 - 1e-3 / 2
    assert compute_pass_probability(0.5, config.checkpoints[:3]) < 0.01


def test_large_duplicate_cluster_does_not_cause_pair_explosion(spark):
    # Each near duplicate matches the original, but no two of them match each other.
    suffix = F.when(
        F.col("id") % 2 == 0, F.repeat(F.concat(F.lit(" "), "id"), 5)
    ).otherwise("")
    text = F.concat(F.lit(random_text(0, 30)), suffix).alias("text")
    components = find_near_duplicates(
        spark.range(20_000).select(F.col("id").alias("doc_id"), text)
    )
    assert_rows(
        components.groupBy("component_id", "kept").count(),
        [(0, True, 1), (0, False, 19_999)],
    )


def test_documents_just_below_threshold_are_only_assigned_to_tiles_with_a_candidate(
    spark,
):
    # Even nodes form one component. Odd nodes have 10% unique shingles, which puts them below
    # the threshold against every node except the shorter node 0.
    unique_shingles = "sequence(-100 * id - if(id % 2 = 0, 1, 9), -100 * id)"
    shingle_sets = spark.range(4000).selectExpr(
        "id AS node",
        "id % 2 * id AS component",
        "if(id = 0, 90L, 100L) AS n_shingles",
        f"if(id = 0, sequence(1L, 90), concat({unique_shingles}, sequence(1, 100 - size({unique_shingles})))) AS shingles",
    )
    assignments = assign_prefix_group_tiles(
        build_prefix_groups(shingle_sets, 85), block_weight=100_000
    )
    assert collect_rows(assignments.filter("node > 0"), "node") == Counter(
        zip(range(1, 4000, 2))
    )
    assert (
        assignments.groupBy("tile")
        .agg(F.min("node").alias("first"))
        .filter("first > 0")
        .isEmpty()
    )


def test_handles_edge_case_rows(spark):
    duplicates = [(9, f"{LONG_TEXT} more"), (None, random_text("highest", 60))]
    docs = with_clashing_columns(make_docs_df(spark, EDGE_CASE_ROWS + duplicates))
    expected_kept = [
        (doc_id, len(shingle_set(text)), doc_id, True)
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    expected_dropped = [(9, 149_997, 6, False), (None, 56, 2**63 - 1, False)]
    assert_rows(find_near_duplicates(docs), expected_kept + expected_dropped)

    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert collect_rows(deduplicated) == collect_rows(
        with_clashing_columns(make_docs_df(spark, set(EDGE_CASE_ROWS)))
    )
    assert drop_near_duplicates(make_docs_df(spark, [])).collect() == []
