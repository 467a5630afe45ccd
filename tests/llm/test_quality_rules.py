"""Test quality metrics against a Python reference, and policies and ablations on synthetic data."""

import random
import re
from collections import Counter
from dataclasses import replace

from lanewise.llm.quality_rules import (
    CURRENT_POLICY,
    POLICIES,
    RULES,
    compute_rule_ablations,
    apply_policy,
    evaluate_rules,
    filter_by_policy,
    rules_to_bitmask,
    quality_ledger_query,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_docs_df,
    make_edge_case_docs,
    random_text,
)
from tests.support import assert_rows, physical_plan, collect_rows

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def reference_metrics(doc_id, text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.encode().split()]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(5)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
    )


def make_templated_lines(template, n=10):
    return "\n".join(
        template.format(random_text(f"{template}{line}", 12)) for line in range(n)
    )


# Synthetic texts, keyed by the rule that each one violates.
LOW_QUALITY_TEXTS = {
    "too_few_words": random_text(1, 9),
    "repeated_phrases": f"{random_text(2, 5)} {random_text(3, 39)} {random_text(2, 5)}",
    "too_many_symbols": random_text(4, 19) + " $$$",
    "duplicate_lines": "\nHome\n".join(random_text(n, 20) for n in range(4)) + "\nHome",
    "odd_word_length": " ".join(word * 3 for word in random_text(5, 20).split()),
    "few_letters": " ".join(str(10_000 + n) for n in range(20)),
    "shouting": random_text(6, 20).upper(),
    "poor_vocabulary": "spam " * 50,
    "bullet_list": make_templated_lines("- {}"),
    "trailing_off": make_templated_lines("{}... "),
    "blocked_words": f"Idiot, {random_text(7, 50)} loser!",
}


def test_metrics_match_python_reference(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "b ", "a\n", "\n", "é😀", "\r\n", "\t", "<#", " "]
    rows = [
        (n, "".join(rng.choices(fragments[: 2 + n % 9], k=n % 70))) for n in range(300)
    ]
    assert_rows(
        evaluate_rules(make_docs_df(spark, rows)).select(BASE_COLUMNS),
        [reference_metrics(*row) for row in rows],
    )


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_docs(spark)
    rule_results = evaluate_rules(docs)
    assert_rows(
        rule_results.select(BASE_COLUMNS),
        [reference_metrics(*row[:2]) for row in EDGE_CASE_ROWS],
    )
    assert_rows(rule_results.where("n_words = 0").select("failure_bits"), [(1,)] * 4)
    expected = docs.where("n_chars BETWEEN 100 AND 1000 OR doc_id = 6")
    assert filter_by_policy(docs).columns == docs.columns
    assert collect_rows(filter_by_policy(docs)) == collect_rows(expected)
    assert filter_by_policy(make_docs_df(spark, [])).collect() == []
    assert (
        compute_rule_ablations(evaluate_rules(make_docs_df(spark, []))).collect() == []
    )


def test_each_rule_sets_its_own_failure_bit(spark):
    boundary_texts = [
        random_text(1, 10),
        f"{random_text(2, 5)} {random_text(3, 40)} {random_text(2, 5)}",
        random_text(4, 19) + " $$",
    ]
    rule_results = evaluate_rules(
        make_docs_df(spark, enumerate([*LOW_QUALITY_TEXTS.values(), *boundary_texts]))
    )
    bitmasks = [row.failure_bits for row in rule_results.orderBy("doc_id").collect()]
    extra_failures = {"poor_vocabulary": ["repeated_phrases"]}
    assert bitmasks == [
        rules_to_bitmask([name, *extra_failures.get(name, [])]) for name in RULES
    ] + [0, 0, 0]


def test_policies_depend_only_on_failure_bits(spark):
    failures = [
        [],
        ["shouting"],
        ["blocked_words"],
        ["bullet_list"],
        ["bullet_list", "few_letters"],
    ]
    rule_results = spark.createDataFrame(
        [(rules_to_bitmask(rules),) for rules in failures], "failure_bits long"
    )
    kept_flags = [
        [row.kept for row in apply_policy(rule_results, p).collect()]
        for p in POLICIES.values()
    ]
    assert kept_flags == [[1, 1, 1, 1, 1], [1, 0, 1, 1, 0], [1, 0, 0, 1, 0]]


def test_ablation_matches_policy_with_rule_removed(spark):
    rule_results = spark.range(2 ** len(RULES)).selectExpr(
        "id AS failure_bits", "id % 7 AS n_words"
    )

    def count_accepted(policy):
        accepted = apply_policy(rule_results, policy).where("kept")
        return accepted.selectExpr("count(*)", "sum(n_words)").first()

    n_docs, n_words = count_accepted(CURRENT_POLICY)
    for row in compute_rule_ablations(rule_results).collect():
        fatal, warnings = (
            tuple(set(rules) - {row.rule})
            for rules in (CURRENT_POLICY.fatal, CURRENT_POLICY.warnings)
        )
        ablated_policy = replace(CURRENT_POLICY, fatal=fatal, warnings=warnings)
        assert count_accepted(ablated_policy) == (
            n_docs + row.docs_rescued,
            n_words + row.words_rescued,
        )
        assert row.docs_failing == 2 ** (len(RULES) - 1)


def test_filter_computes_metrics_once_without_python_udf_or_shuffle(spark, sample_dir):
    plan = physical_plan(
        filter_by_policy(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )
    assert (
        plan.count("[#*$%&|<>]") == 1
        and "Exchange" not in plan
        and "Python" not in plan
    )


def test_keeps_clean_and_drops_low_quality_documents_in_sample_data(spark, sample_dir):
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    rows = (
        quality_ledger_query(spark, sample_dir)
        .join(labels, "doc_id")
        .toArrow()
        .to_pandas()
    )
    assert not (rows.kept & rows.base_failed).any()
    assert (
        rows.query("quality == 1 and toxic == 0 and not base_failed").kept.mean() > 0.99
    )
    assert rows.query("quality == 0").kept.mean() < 0.05
