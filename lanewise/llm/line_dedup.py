"""Remove runs of lines that occur earlier in the corpus, detected by winnowing line hashes.

A run of consecutive lines qualifies if it has at least ``min_lines`` lines or ``min_words`` words.
A line is removed if and only if it is in a qualifying run that also occurs earlier, either in a
document with a lower id or in the same document. The first occurrence of a line is therefore always
kept. Matching ignores blank lines and leading and trailing whitespace.

1. For each line, take the shortest qualifying window that starts there and select its minimum hash
   as a fingerprint. All copies of a run select the same line, so no duplicate is missed.
2. Join the fingerprints on their hash. Most are unique and are filtered out.
3. Extend each remaining match left and right into qualifying runs, and compare each run with its
   first occurrence. Overlapping runs combine to cover duplicates of any length.

Each occurrence is compared only with the first, so a line shared by a third of the corpus costs no
more than any other. Only hashes are shuffled until the final rewrite.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.llm.documents import (
    WORD_PATTERN,
    eval_once,
    document_key,
    materialize_and_join,
    null_to_empty,
    read_corpus,
    pack_row,
)
from lanewise.storage import materialize

_WHITESPACE = " \t\x0b\x0c\r"


@dataclass(frozen=True)
class RunThresholds:
    """Minimum size, in either lines or words, for a duplicate run to be removed."""

    min_lines: int = 3
    min_words: int = 50

    def __post_init__(self):
        if self.min_lines < 1 or self.min_words < 1:
            raise ValueError("min_lines and min_words must be at least 1")

    def shortest_from(self, lines: Column, start: Column) -> Column:
        """Return the line count of the shortest qualifying run at ``start``, or null if none."""
        run_lengths, n_words = [], F.lit(0)
        for n_lines in range(1, self.min_lines + 1):
            n_words += F.get(lines, start + (n_lines - 1))["n_words"]
            required_words = 1 if n_lines == self.min_lines else self.min_words
            run_lengths.append(F.when(n_words >= required_words, n_lines))
        return F.coalesce(*run_lengths)


def _hash_lines(text: Column) -> Column:
    def hash_line(line: Column, line_number: Column) -> Column:
        return F.struct(
            line_number.alias("number"),
            F.xxhash64(F.btrim(line, F.lit(_WHITESPACE))).alias("hash"),
            F.regexp_count(line, F.lit(WORD_PATTERN)).alias("n_words"),
        )

    return F.filter(
        F.transform(F.split(text, "\n"), hash_line), lambda line: line["n_words"] > 0
    )


def _winnow_positions(lines: Column, thresholds: RunThresholds) -> Column:
    """Return the position of each window's minimum hash, taking the rightmost on ties."""

    def find_min_hash_position(_: Column, start: Column) -> Column:
        window = F.sequence(start, start + thresholds.shortest_from(lines, start) - 1)
        sort_keys = F.transform(
            window, lambda i: F.struct(lines[i]["hash"], (-i).alias("back"))
        )
        return -F.array_min(sort_keys)["back"]

    return F.array_distinct(F.array_compact(F.transform(lines, find_min_hash_position)))


def _extend_matches(
    lines: Column, matches: Column, thresholds: RunThresholds
) -> Column:
    """Return every run of up to ``min_lines`` lines around the matches, with its content hash."""
    # Use at least two lines so that overlapping runs cover the blank lines between them.
    max_lines = max(thresholds.min_lines, 2)
    offsets = [
        (left, right) for left in range(max_lines) for right in range(max_lines - left)
    ]

    # Encode each span as a single integer so that spans can be deduplicated in linear time.
    def encode_spans(pos: Column) -> Column:
        return F.array(
            *(
                (pos.cast("long") - left) * max_lines + left + right
                for left, right in offsets
            )
        )

    def decode_span(span: Column) -> tuple[Column, Column]:
        return (
            F.floor(span / max_lines).cast("int"),
            F.pmod(span, F.lit(max_lines)).cast("int") + 1,
        )

    def is_qualifying_run(span: Column) -> Column:
        start, n_lines = decode_span(span)
        return (thresholds.shortest_from(lines, start) <= n_lines) & (
            start + n_lines <= F.size(lines)
        )

    def hash_run(span: Column) -> Column:
        start, n_lines = decode_span(span)
        end = start + n_lines - 1
        line_hashes = F.transform(F.sequence(start, end), lambda i: lines[i]["hash"])
        return F.struct(
            F.xxhash64(line_hashes).alias("hash"),
            lines[start]["number"].alias("first_line"),
            lines[end]["number"].alias("last_line"),
        )

    encoded_spans = F.array_distinct(F.flatten(F.transform(matches, encode_spans)))
    return F.transform(F.filter(encoded_spans, is_qualifying_run), hash_run)


def _find_duplicate_runs(docs: DataFrame, thresholds: RunThresholds) -> DataFrame:
    """Return ``key``, ``first_line``, ``last_line`` and ``source`` of runs with an earlier copy."""
    lines = F.col("lines")
    hashed = docs.select(
        document_key().alias("key"), _hash_lines(null_to_empty()).alias("lines")
    )
    hashed = materialize(hashed.dropDuplicates(["key"]), "line-hashes")

    winnowed = F.transform(
        _winnow_positions(lines, thresholds),
        lambda pos: F.struct(pos.alias("position"), lines[pos]["hash"].alias("hash")),
    )
    fingerprints = hashed.select("key", F.inline(winnowed))
    dup_hashes = (
        fingerprints.groupBy("hash").count().filter(F.col("count") > 1).select("hash")
    )
    matches = (
        materialize_and_join(fingerprints, dup_hashes, ["hash"])
        .groupBy("key")
        .agg(F.collect_list("position").alias("matches"))
    )

    extended = F.inline(_extend_matches(lines, F.col("matches"), thresholds))
    runs = materialize(hashed.join(matches, "key").select("key", extended), "line-runs")
    location = F.struct("key", "first_line")
    earliest = runs.groupBy("hash").agg(
        F.min(location).alias("source"), F.count("*").alias("n")
    )
    dup_runs = materialize_and_join(
        runs, earliest.filter(F.col("n") > 1).drop("n"), ["hash"]
    )
    return dup_runs.filter(location > F.col("source"))


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    return eval_once(F.split(text, "\n"), join_remaining_lines)


def _strip_duplicate_runs(docs: DataFrame, thresholds: RunThresholds) -> DataFrame:
    """Return each ``row``, its new ``text``, and nullable ``deleted_lines`` and ``copied_from``."""
    line_numbers = F.flatten(F.collect_list(F.sequence("first_line", "last_line")))
    deletions = (
        _find_duplicate_runs(docs, thresholds)
        .groupBy("key")
        .agg(
            F.sort_array(F.array_distinct(line_numbers)).alias("deleted_lines"),
            F.sort_array(F.collect_set("source.key.doc_id")).alias("copied_from"),
        )
    )
    keyed_docs = docs.select(pack_row(), document_key().alias("key"))
    text = F.col("row.text").cast("string")
    deleted_lines = F.col("deleted_lines")
    # The deletions grow with the corpus. A shuffle hash join avoids sorting the texts.
    deletions = materialize(deletions, "line-deletions").hint("shuffle_hash")
    return keyed_docs.join(deletions, "key", "left").withColumn(
        "text",
        F.when(deleted_lines.isNull(), text).otherwise(
            _remove_lines(text, deleted_lines)
        ),
    )


def dedup_lines(
    docs: DataFrame, thresholds: RunThresholds = RunThresholds()
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, and details of the removed lines.

    ``deleted_lines`` holds zero-based line numbers, including blank lines inside a removed run.
    ``copied_from`` lists the documents that contain the first occurrences. Null and empty texts are
    unchanged. Null ids sort last, and documents with the same id are ordered deterministically.
    Rows with the same id and text are treated as one document and get the same result.
    """
    array_cols = (
        F.coalesce(name, F.array()).alias(name)
        for name in ("deleted_lines", "copied_from")
    )
    return _strip_duplicate_runs(docs.select("doc_id", "text"), thresholds).select(
        "row.doc_id", "text", *array_cols
    )


def remove_repeated_runs(
    docs: DataFrame, thresholds: RunThresholds = RunThresholds()
) -> DataFrame:
    """Apply :func:`dedup_lines` to ``docs``, updating the ``n_chars`` column if present.

    Documents left with no words are dropped. Those that had none to begin with are kept unchanged.
    """
    is_unchanged = F.isnull("deleted_lines")
    updated_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    retained_docs = _strip_duplicate_runs(docs, thresholds).filter(
        is_unchanged | F.col("text").rlike(WORD_PATTERN)
    )
    row = F.when(is_unchanged, F.col("row")).otherwise(updated_row)
    return retained_docs.select(row.alias("row")).select("row.*")


def line_dedup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of at least three lines or fifty words from every document."""
    return dedup_lines(read_corpus(spark, data_dir))
