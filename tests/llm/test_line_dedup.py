"""Test line deduplication against a brute-force search that uses no fingerprints."""

import random

import pytest
from pyspark.sql import functions as F

from lanewise.llm.line_dedup import RunThresholds, dedup_lines, remove_repeated_runs
from tests.llm.corpus import (
    LONG_TEXT,
    make_docs_df,
    make_edge_case_docs,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_rows, collect_rows


def reference_line_dedup(rows, thresholds):
    seen = set()
    for doc_id, text in rows:
        lines = text.split("\n")
        nonblank_indices = [i for i, line in enumerate(lines) if line.split()]
        deleted = set()
        for start in range(len(nonblank_indices)):
            for end in range(start, len(nonblank_indices)):
                run = tuple(lines[i].strip() for i in nonblank_indices[start : end + 1])
                n_words = len(" ".join(run).split())
                if run in seen and (
                    len(run) >= thresholds.min_lines or n_words >= thresholds.min_words
                ):
                    deleted.update(
                        range(nonblank_indices[start], nonblank_indices[end] + 1)
                    )
                seen.add(run)
        yield doc_id, "\n".join(
            line for i, line in enumerate(lines) if i not in deleted
        )


@pytest.mark.parametrize(
    "length", [RunThresholds(1, 9), RunThresholds(3, 5), RunThresholds(5, 99)], ids=str
)
def test_matches_brute_force_search(spark, length):
    rng = random.Random(length.min_lines)
    line_pool = ["a", "b", " a\r", "c d", "e f g h", "i j k l m", "", "  "]
    rows = [
        (n, "\n".join(rng.choices([*line_pool, f"own {n}"], k=n % 25)))
        for n in range(120)
    ]
    result = dedup_lines(make_docs_df(spark, rows), length)
    assert_rows(result.select("doc_id", "text"), reference_line_dedup(rows, length))


def test_removes_later_duplicates_and_records_source_document(spark):
    passage = random_text(1, 50)
    short_passage = random_text(2, 49)
    rows = [
        (1, f"a\nb\nc\nd\n{passage}\nx\n{short_passage}"),
        (2, f"{short_passage}\nb\n\nc\nd\ny\na\nb"),
        (None, f"z\n{passage}"),
    ]
    result = dedup_lines(make_docs_df(spark, rows)).orderBy("doc_id").collect()
    assert list(map(tuple, result)) == [
        (None, "z", [1], [1]),
        (*rows[0], [], []),
        (2, f"{short_passage}\ny\na\nb", [1, 2, 3, 4], [1]),
    ]


def test_rewrites_documents_and_drops_those_left_empty(spark):
    rows = [
        (1, LONG_TEXT),
        (2, f"{LONG_TEXT}\n"),
        (3, f"é\n{LONG_TEXT}"),
        (4, "echo\n" * 20_000),
    ]
    result = remove_repeated_runs(with_clashing_columns(make_docs_df(spark, rows)))
    expected = [(1, LONG_TEXT, len(LONG_TEXT)), (3, "é", 1), (4, "echo\n", 5)]
    assert_rows(result.select("doc_id", "text", "n_chars"), expected)


def test_edge_case_rows_are_unchanged(spark):
    docs = make_edge_case_docs(spark)
    result = remove_repeated_runs(docs)
    assert result.dtypes == docs.dtypes and collect_rows(result) == collect_rows(docs)
    assert collect_rows(dedup_lines(docs), "doc_id", "text") == collect_rows(
        docs, "doc_id", "text"
    )
    assert dedup_lines(make_docs_df(spark, [])).collect() == []


def test_shared_footer_does_not_cause_pair_explosion(spark):
    text = F.concat(F.lit("page "), "id", F.lit("\nterms\nprivacy\ncontact"))
    result = dedup_lines(
        spark.range(100_000).select(F.col("id").alias("doc_id"), text.alias("text"))
    )
    assert_rows(
        result.groupBy(F.size("deleted_lines")).agg(F.min("doc_id")), [(0, 0), (3, 1)]
    )
