"""Text metrics used as inputs to quality rules and classifiers."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanewise.llm.documents import WORD_PATTERN, eval_once, split_words

PHRASE_WORDS = 5

# Common English insults. Corpora in other languages need their own blocklist.
DEFAULT_BLOCKLIST = (
    "bastard",
    "clown",
    "cretin",
    "disgusting",
    "dumb",
    "idiot",
    "imbecile",
    "jerk",
    "loser",
    "moron",
    "pathetic",
    "scum",
    "stupid",
    "trash",
    "worthless",
)


def _count_repeated_phrase_words(tokens: Column) -> Column:
    """Count the words covered by any n-gram of length PHRASE_WORDS that occurs more than once."""

    def hash_ngram(start: Column) -> Column:
        return F.xxhash64(*(tokens[start + i] for i in range(PHRASE_WORDS)))

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["hash"].isin(
                *(F.get(sorted_ngrams, i + step)["hash"] for step in (-1, 1))
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_non_overlapping(start: Column, i: Column) -> Column:
            return F.least(F.get(starts, i + 1) - start, F.lit(PHRASE_WORDS))

        return F.aggregate(
            F.transform(starts, count_non_overlapping), F.lit(0), lambda a, b: a + b
        )

    def count_repeated_words(hashes: Column) -> Column:
        ngrams = F.transform(
            hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))
        )
        # Most texts have no duplicate n-grams, and a hash set detects that faster than a sort.
        has_duplicates = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(
            has_duplicates,
            eval_once(
                eval_once(F.sort_array(ngrams), find_duplicate_starts),
                count_covered_words,
            ),
        )

    hashes = F.transform(
        F.sequence(F.lit(0), F.size(tokens) - PHRASE_WORDS), hash_ngram
    )
    return F.coalesce(
        F.when(F.size(tokens) > PHRASE_WORDS, eval_once(hashes, count_repeated_words)),
        F.lit(0),
    )


def _build_terms_regex(terms: Sequence[str]) -> str:
    return rf"(?iU)\b(?:{'|'.join(map(re.escape, terms))})\b" if terms else "(?!)"


def compute_text_metrics(
    text: Column, blocklist: Sequence[str] = DEFAULT_BLOCKLIST
) -> Column:
    """Compute all metrics for a non-null text in one evaluation, as a struct of longs.

    Characters are code points. Lines are split on line feeds and counted only if they contain a
    word. A duplicate line is one equal to an earlier line. ``blocklist`` is case-insensitive.
    """

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def build_metrics(tokens: Column, lines: Column) -> Column:
        def count_matching_lines(pattern: str) -> Column:
            return F.size(F.filter(lines, lambda line: line.rlike(pattern)))

        def ends_with_ellipsis(line: Column) -> Column:
            return F.rtrim(line).endswith("...") | F.rtrim(line).endswith("…")

        metrics = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.concat_ws("", tokens)),
            "n_symbols": count_matches("[#*$%&|<>]"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_phrase_words(tokens),
            "n_distinct_words": F.size(F.array_distinct(tokens)),
            "n_lines": F.size(lines),
            "n_bullet_lines": count_matching_lines(r"\A\s*[-*•]\s"),
            "n_ellipsis_lines": F.size(F.filter(lines, ends_with_ellipsis)),
            "n_non_letters": count_matches(r"[^\p{L}\p{M}\x20\x09-\x0D]"),
            "n_capitals": count_matches(r"\p{Lu}"),
            "n_blocked_words": count_matches(_build_terms_regex(blocklist)),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return eval_once(
        split_words(text),
        lambda tokens: eval_once(
            non_blank_lines, lambda lines: build_metrics(tokens, lines)
        ),
    )
