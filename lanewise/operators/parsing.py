"""Validate and parse feed lines with built-in expressions.

A line is split at every comma, without quoting or trimming. A field is valid if it is an optional
sign and ASCII digits and fits a signed 32-bit integer. Only the fields a job uses are checked.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.domain import REPORT_FIELDS
from lanewise.functions.predicates import all_not_null
from lanewise.storage import cached


class RejectedLineError(ValueError):
    """Raised when a job in strict mode encounters a line that it cannot parse."""


def _min_field_count(fields: Sequence[str]) -> int:
    """Return the minimum number of fields a line needs to contain all of ``fields``."""
    return max(map(REPORT_FIELDS.index, fields)) + 1


def parse_lines(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add an integer column for each of ``fields``, null where the field is missing or invalid."""
    # The cast accepts only 32-bit integers, but it trims whitespace and control characters.
    # Mask all disallowed characters first so that it rejects those values too.
    masked = "if(line RLIKE '[^0-9,+-]', regexp_replace(line, '[^0-9,+-]', '?'), line)"
    cast_exprs = ", ".join(
        f"try_cast(get(texts, {REPORT_FIELDS.index(name)}) AS INT) AS {name}"
        for name in fields
    )
    tokens = lines.selectExpr(
        "*", f"split({masked}, ',', {_min_field_count(fields) + 1}) AS texts"
    )
    # The generator blocks predicate pushdown, which would repeat the split in downstream filters.
    return tokens.selectExpr(*lines.columns, f"inline(array(struct({cast_exprs})))")


def parse_invalid_or_matching(
    wanted: Column, lines: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Like :func:`parse_lines`, but return only the lines that are invalid or match ``wanted``.

    Nearly all lines contain short unsigned numbers and can be validated with a single regex. For
    those, only the fields that ``wanted`` references are extracted, and only matches are split.
    """
    valid_pattern = (
        "^" + ",".join(["[0-9]{1,9}"] * _min_field_count(fields)) + r"(?:,|\z)"
    )
    template = "try_cast(substring_index(substring_index(line, ',', {}), ',', -1) AS INT) AS {}"
    extracted = lines.selectExpr(
        "*", *(template.format(_min_field_count([f]), f) for f in fields)
    )
    candidates = extracted.filter(~F.col("line").rlike(valid_pattern) | wanted).drop(
        *fields
    )
    return parse_lines(candidates, fields).filter(~all_not_null(*fields) | wanted)


def parse_invalid_lines(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Like :func:`parse_lines`, but return only lines where one of ``fields`` fails to parse."""
    return parse_invalid_or_matching(F.lit(False), lines, fields)


def find_rejections(parsed: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the lines where one of ``fields`` failed to parse, with ``bad_field`` and ``reason``.

    ``bad_field`` is the zero-based index of the first invalid field. ``reason`` is ``missing`` if
    the line ends before it, ``empty``, ``overflow`` if it is too large, or else ``not_integer``.
    """
    invalid_indexes = [
        F.when(F.col(name).isNull(), REPORT_FIELDS.index(name)) for name in fields
    ]
    raw_value = F.get(F.split("line", ",", _min_field_count(fields) + 1), "bad_field")
    reason = (
        F.when(raw_value.isNull(), "missing")
        .when(raw_value == "", "empty")
        .when(raw_value.rlike(r"\A[+-]?[0-9]++\z"), "overflow")
        .otherwise("not_integer")
    )
    return (
        parsed.filter(~all_not_null(*fields))
        .withColumn("bad_field", F.array_min(F.array(*invalid_indexes)))
        .withColumn("reason", reason)
        .drop(*REPORT_FIELDS)
    )


def fail_on_rejections(rejected: DataFrame) -> None:
    """Raise :class:`RejectedLineError` with an example line if any lines were rejected."""
    example = rejected.first()
    if example is not None:
        field = REPORT_FIELDS[example.bad_field]
        file = example.path if "path" in example else example.file_name
        raise RejectedLineError(
            f"{field} is {example.reason} in {example.line!r} of {file}"
        )


@contextmanager
def screened(
    lines: DataFrame, fields: Sequence[str], wanted: Column
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the valid reports that match ``wanted`` and all rejected lines, from a single scan.

    Validation runs before filtering, so an invalid line is rejected even if it does not match
    ``wanted``. Only the yielded rows are cached, and raw text is retained only for rejected lines.
    """
    is_valid = all_not_null(*fields)
    parsed = parse_invalid_or_matching(wanted, lines, fields)
    with cached(parsed.withColumn("line", F.when(~is_valid, F.col("line")))) as parsed:
        yield parsed.filter(is_valid).drop("line"), find_rejections(parsed, fields)
