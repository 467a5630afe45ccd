"""Rule-based quality filtering with a per-document bitmask of failed rules.

The texts are scanned once to build a ledger: a table of each document's metrics and failure
bitmask. A separate, versioned policy decides what to reject. Applying another policy or measuring
each rule's impact then takes only bitwise operations and never rereads the texts.

The rules follow those published for the Gopher and C4 corpora (Rae et al. 2021; Raffel et al.
2020).
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.llm.documents import null_to_empty, read_corpus, pack_row
from lanewise.llm.measurements import DEFAULT_BLOCKLIST, compute_text_metrics
from lanewise.storage import materialize

# Failure condition for each rule. Append only: a rule's position is its bit in stored ledgers.
RULES = {
    "too_few_words": "n_words < 10",
    "repeated_phrases": "100 * n_repeat_words > 20 * n_words",
    "too_many_symbols": "100 * n_symbols > 10 * n_words",
    "duplicate_lines": "100 * n_dup_lines > 30 * n_lines",
    "odd_word_length": "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
    "few_letters": "100 * n_non_letters > 40 * word_chars",
    "shouting": "100 * n_capitals > 50 * (word_chars - n_non_letters)",
    "poor_vocabulary": "n_distinct_words * n_distinct_words < n_words",
    "bullet_list": "100 * n_bullet_lines > 90 * n_lines",
    "trailing_off": "100 * n_ellipsis_lines > 30 * n_lines",
    "blocked_words": "n_blocked_words >= 2 AND 200 * n_blocked_words >= n_words",
}
_RULE_BITS = {name: 1 << index for index, name in enumerate(RULES)}


def rules_to_bitmask(rules: Iterable[str]) -> int:
    """Return the bitmask for the named rules."""
    return sum({_RULE_BITS[name] for name in rules})


@dataclass(frozen=True)
class QualityPolicy:
    """Reject a document that fails a ``fatal`` rule, or more ``warnings`` than are tolerated."""

    fatal: tuple[str, ...]
    warnings: tuple[str, ...] = ()
    tolerated_warnings: int = 1

    def accepts(self, failure_bits: Column) -> Column:
        """Return whether a document with this failure bitmask passes the policy."""
        n_warnings = F.bit_count(
            failure_bits.bitwiseAND(rules_to_bitmask(self.warnings))
        )
        passes_fatal_rules = failure_bits.bitwiseAND(rules_to_bitmask(self.fatal)) == 0
        return passes_fatal_rules & (n_warnings <= self.tolerated_warnings)


_BASE_RULES = ("too_few_words", "repeated_phrases")
_JUNK_RULES = ("too_many_symbols", "shouting", "poor_vocabulary")
_WARNING_RULES = (
    "duplicate_lines",
    "odd_word_length",
    "few_letters",
    "bullet_list",
    "trailing_off",
)

# Published versions are immutable so that a corpus can be rebuilt from its ledger.
POLICIES = {
    1: QualityPolicy(_BASE_RULES),
    2: QualityPolicy(_BASE_RULES + _JUNK_RULES, _WARNING_RULES),
    3: QualityPolicy((*_BASE_RULES, *_JUNK_RULES, "blocked_words"), _WARNING_RULES),
}
BASE_POLICY = POLICIES[1]
CURRENT_POLICY = POLICIES[3]


def _with_rule_results(
    docs: DataFrame, passthrough: Column, blocklist: Sequence[str]
) -> DataFrame:
    # The generator blocks predicate pushdown, which would duplicate the whole metrics expression.
    metrics = docs.select(
        passthrough, F.inline(F.array(compute_text_metrics(null_to_empty(), blocklist)))
    )
    bitmask = sum(
        F.expr(condition).cast("long") * _RULE_BITS[name]
        for name, condition in RULES.items()
    )
    return metrics.withColumn("failure_bits", bitmask)


def evaluate_rules(
    docs: DataFrame, blocklist: Sequence[str] = DEFAULT_BLOCKLIST
) -> DataFrame:
    """Evaluate all rules, returning ``doc_id``, the text metrics and ``failure_bits`` per row.

    A null text is treated as empty and fails only ``too_few_words``. Rows are evaluated
    independently, so null and duplicate IDs are preserved. No shuffle is required.
    """
    return _with_rule_results(docs, F.col("doc_id"), blocklist)


def apply_policy(
    ledger: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add a ``kept`` column indicating whether the policy accepts each document."""
    return ledger.withColumn("kept", policy.accepts(F.col("failure_bits")))


def compute_rule_ablations(
    ledger: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Count the failures of each ``rule``, and the documents and words recovered by disabling it.

    The ledger is first aggregated to one row per distinct bitmask. An empty ledger returns no rows.
    """
    bitmask_counts = ledger.groupBy("failure_bits").agg(
        F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )
    rules = F.create_map(
        *(F.lit(item) for entry in _RULE_BITS.items() for item in entry)
    )
    bitmask = F.col("failure_bits")
    rule_bit = F.col("bit")
    is_recovered = policy.accepts(
        bitmask.bitwiseAND(F.bitwise_not(rule_bit))
    ) & ~policy.accepts(bitmask)

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    return (
        bitmask_counts.select("*", F.explode(rules).alias("rule", "bit"))
        .groupBy("rule")
        .agg(
            sum_if("n_docs", bitmask.bitwiseAND(rule_bit) != 0).alias("docs_failing"),
            sum_if("n_docs", is_recovered).alias("docs_rescued"),
            sum_if("n_words", is_recovered).alias("words_rescued"),
        )
    )


def filter_by_policy(
    docs: DataFrame,
    policy: QualityPolicy = CURRENT_POLICY,
    blocklist: Sequence[str] = DEFAULT_BLOCKLIST,
) -> DataFrame:
    """Return the rows of ``docs`` that the policy accepts, unchanged, in one pass."""
    ledger = _with_rule_results(docs, pack_row(), blocklist)
    return apply_policy(ledger, policy).filter("kept").select("row.*")


def quality_ledger_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, failure bitmask, and base and current policy results."""
    ledger = materialize(evaluate_rules(read_corpus(spark, data_dir)), "quality-ledger")
    base_failed = ~BASE_POLICY.accepts(F.col("failure_bits"))
    return apply_policy(ledger.withColumn("base_failed", base_failed))
