"""Test winnowing against a reference implementation and verify its detection guarantee."""

import random

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lanewise.llm.fingerprints import (
    CHARACTER_PATTERN,
    WinnowingConfig,
    format_fingerprint,
    fingerprint,
    build_fingerprint_index,
    jaccard_similarity,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_docs_df,
    make_edge_case_docs,
    random_text,
)
from tests.support import assert_rows, physical_plan


def rotate_left(value, n):
    return (value << n | value >> 64 - n) % 2**64


def rolling_hashes(tokens, k):
    """Yield the signed 64-bit rolling hash of each token k-gram."""
    token_hashes = [xxh64_intdigest(token, seed=42) for token in tokens] + [0] * (
        k - len(tokens)
    )
    state = 0
    for i, value in enumerate(token_hashes):
        state = (
            rotate_left(state, 1)
            ^ value
            ^ (rotate_left(token_hashes[i - k], k) if i >= k else 0)
        )
        if i >= k - 1:
            yield state - 2**64 * (state >> 63)


def reference_winnow(text, config):
    tokens = (text or "").encode().split()
    if not tokens:
        return []
    hashes = list(rolling_hashes(tokens, config.k))
    starts = range(max(len(hashes) - config.window + 1, 1))
    windows = (
        range(start, min(start + config.window, len(hashes))) for start in starts
    )
    min_positions = {
        min(reversed(window), key=hashes.__getitem__) for window in windows
    }
    return [(position, hashes[position]) for position in sorted(min_positions)]


def expected_index(rows, config):
    return [
        (doc_id, *entry)
        for doc_id, text, *_ in rows
        for entry in reference_winnow(text, config)
    ]


@pytest.mark.parametrize(("k", "window"), [(1, 1), (2, 3), (4, 8), (5, 7)])
def test_matches_reference_with_frequent_hash_ties(spark, k, window):
    rng = random.Random(k)
    config = WinnowingConfig(k, window)
    rows = [(n, " ".join(rng.choices("ab", k=n))) for n in range(60)]
    assert_rows(
        build_fingerprint_index(make_docs_df(spark, rows), config),
        expected_index(rows, config),
    )


def test_handles_edge_case_rows(spark):
    assert_rows(
        build_fingerprint_index(make_edge_case_docs(spark)),
        expected_index(EDGE_CASE_ROWS, WinnowingConfig()),
    )
    assert build_fingerprint_index(make_docs_df(spark, [])).collect() == []


def compare_text_pairs(spark, pairs, config=WinnowingConfig()):
    pairs_df = spark.createDataFrame(pairs, "a string, b string")
    similarity = jaccard_similarity(
        fingerprint(F.col("a"), config), fingerprint(F.col("b"), config)
    )
    return [value for (value,) in pairs_df.select(similarity).collect()]


def test_detects_passages_at_guarantee_threshold_and_ignores_those_shorter_than_k(
    spark,
):
    def make_overlapping_pairs(n_words):
        return [
            [
                f"{random_text(f'{side}{n}', n)} {random_text(n, n_words)} {random_text(side, 9)}"
                for side in "ab"
            ]
            for n in range(100)
        ]

    assert (
        min(
            compare_text_pairs(
                spark, make_overlapping_pairs(WinnowingConfig().guarantee)
            )
        )
        > 0
    )
    assert (
        max(compare_text_pairs(spark, make_overlapping_pairs(WinnowingConfig().k - 1)))
        == 0
    )


def test_similarity_of_identical_and_empty_texts(spark):
    text = random_text(1, 40)
    pairs = [(text, text.replace(" ", "\n ")), (None, ""), (text, None), ("one", "one")]
    assert compare_text_pairs(spark, pairs) == [1, 1, 0, 1]


def test_character_tokenization_detects_passage_without_spaces(spark):
    passage = random_text(1, 10).replace(" ", "")
    pairs = [(f"甲{passage}", f"乙丙{passage}丁")]
    assert compare_text_pairs(spark, pairs) == [0]
    assert (
        compare_text_pairs(spark, pairs, WinnowingConfig(8, 4, CHARACTER_PATTERN))[0]
        > 0.7
    )


def test_format_fingerprint_lists_positions_and_hashes(spark):
    text = random_text(2, 30)
    expected = ",".join(
        f"{position}:{value % 2**64:X}"
        for position, value in reference_winnow(text, WinnowingConfig())
    )
    assert (
        spark.range(1).select(format_fingerprint(fingerprint(F.lit(text)))).first()[0]
        == expected
    )


def test_plan_has_no_python_udf_or_shuffle(spark, sample_dir):
    plan = physical_plan(
        build_fingerprint_index(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )
    assert (
        "Exchange" not in plan
        and "Python" not in plan
        and plan.count("regexp_extract_all") == 1
    )
