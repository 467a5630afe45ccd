"""Detect credentials in text with a keyword prefilter, regex matching and checksum validation.

A single Aho-Corasick automaton finds the keywords of all formats. A format's regex runs only at its
keyword matches, anchored at the start of the keyword. Embedded checksums are validated to rule out
placeholders and other false positives.

Each text is read once and no shuffle is required.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from lanewise.llm.batches import iter_chunks
from lanewise.llm.documents import null_to_empty, read_corpus
from lanewise.llm.secret_formats import BASE_FORMATS, FORMATS, HEX_DIGIT, SecretFormat

_MASK_HEX_DIGITS = bytes.maketrans(
    b"0123456789abcdef", HEX_DIGIT.encode("latin-1") * 16
)
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


class _SecretScanner:
    def __init__(self, formats: Sequence[SecretFormat]):
        self._formats = formats
        self._patterns = [re.compile(fmt.pattern, re.ASCII) for fmt in formats]
        indices_by_keyword = defaultdict(list)
        for index, fmt in enumerate(formats):
            for keyword in fmt.keywords:
                indices_by_keyword[keyword].append(index)
        self._automaton = ahocorasick.Automaton()
        for keyword, format_indices in indices_by_keyword.items():
            self._automaton.add_word(keyword, (len(keyword), format_indices))
        self._automaton.make_automaton()

    def _hits(self, text: str) -> list[tuple[int, int]]:
        """Return sorted ``(start offset, format index)`` pairs for the keyword matches."""
        # One byte per code point preserves offsets, which Unicode case mapping could shift.
        ascii_bytes = text.encode("ascii", errors="replace")
        hits = set()
        for normalized in (
            ascii_bytes.lower(),
            ascii_bytes.translate(_MASK_HEX_DIGITS),
        ):
            search_text = normalized.decode("latin-1")
            for last_offset, (length, format_indices) in self._automaton.iter(
                search_text
            ):
                start = last_offset + 1 - length
                # Match only at the start of a hex run, or a hex dump would match at every digit.
                if start == 0 or search_text[start - 1] != HEX_DIGIT:
                    hits.update((start, index) for index in format_indices)
        return sorted(hits)

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        spans, resume_at = [], [0] * len(self._formats)
        for start, index in self._hits(text):
            if start >= resume_at[index] and (
                match := self._patterns[index].match(text, start)
            ):
                resume_at[index] = match.end()
                fmt = self._formats[index]
                secret = match[match.lastindex or 0]
                if len(secret) >= fmt.min_length and (
                    not fmt.checksum or fmt.checksum(secret)
                ):
                    spans.append((fmt.kind, *match.span()))
        return spans


def scan_secrets(
    docs: DataFrame, formats: Sequence[SecretFormat] = FORMATS
) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans``, an array of ``kind``, ``start`` and ``end``.

    A span covers the whole match, using zero-based, end-exclusive code point offsets. Matches of
    one kind are leftmost and non-overlapping. A match that is too short or fails its checksum is
    dropped, but still consumes its text. Spans are sorted by start, then by order in ``formats``.

    A null or empty text has no spans. Null and duplicate IDs are preserved.
    """
    if not formats:
        raise ValueError("there is no format to look for")
    texts = docs.select("doc_id", F.make_valid_utf8(null_to_empty()).alias("text"))
    spans_type = DataType.fromDDL("array<struct<kind string, start long, end long>>")
    schema = StructType([texts.schema[0]]).add("spans", spans_type)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _SecretScanner(formats)
        for chunk in iter_chunks(batches, "text"):
            spans = pa.array(map(scanner.spans, chunk["text"].to_pylist()), _SPANS_TYPE)
            yield pa.record_batch([chunk["doc_id"], spans], names=schema.names)

    return texts.mapInArrow(scan_partition, schema)


def secret_scan_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest for the three base formats."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    base_kinds = [fmt.kind for fmt in BASE_FORMATS]
    return scan_secrets(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(serialize_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )
