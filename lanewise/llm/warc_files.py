"""Read and write WARC files (ISO 28500) as DataFrames of records.

Each record has two binary columns. ``header`` holds the raw bytes of the WARC header, followed by
the HTTP header if the record is an HTTP message. ``payload`` is the rest of the record's block.
"""

import gzip
import io
import re
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import count, groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.llm.batches import CHUNK_BYTES, iter_chunks
from lanewise.llm.documents import eval_once
from lanewise.storage import list_children, move

FILE_BYTES = 128_000_000

_CONCURRENT_RENAMES = 32
_END_OF_RECORD = b"\r\n\r\n"
_CONTENT_LENGTH = re.compile(
    rb"^Content-Length:[ \t]*(\d+)\s*$", re.IGNORECASE | re.MULTILINE
)
_IS_HTTP = re.compile(
    rb"^Content-Type:[ \t]*application/http", re.IGNORECASE | re.MULTILINE
)
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")


def header_field(header: Column, name: str) -> Column:
    """Extract a field from the WARC part of a header, or null if it is missing or empty."""
    pattern = rf"(?i)\A(?:[^\r\n]+\r?\n)+?{re.escape(name)}:[ \t]*([^\r\n]*)"
    return F.nullif(F.regexp_extract(header.cast("string"), pattern, 1), F.lit(""))


def sha1_base32(payload: Column) -> Column:
    """Compute the conventional WARC digest: SHA-1 in upper-case Base32 (RFC 4648)."""

    def hex_to_base32(hex_digest: Column) -> Column:
        # Ten hex digits map to eight base-32 digits.
        parts = (
            F.conv(hex_digest.substr(start, 10), 16, 32) for start in range(1, 40, 10)
        )
        return F.concat(*(F.lpad(part, 8, "0") for part in parts))

    return F.translate(
        eval_once(F.sha1(payload), hex_to_base32),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def write_warc(
    records: DataFrame,
    output_dir: str,
    file_bytes: int = FILE_BYTES,
    gzip_level: int = 3,
) -> None:
    """Write records to ``.warc.gz`` files in a new directory, preserving order within partitions.

    A file holds up to about ``file_bytes`` before compression. Each record is a separate gzip
    member, as tools that seek in WARC files expect. Writes go through Spark's output committer, so
    task retries leave no partial files. Null payloads are written as empty.
    """

    # Spark appends a separator to each line. A gzip member ends with the high byte of its size,
    # usually zero, so dropping that byte and using NUL as the separator restores the members.
    def encode_line(chunk: list[bytes]) -> bytes:
        members = b"".join(
            gzip.compress(record, gzip_level, mtime=0) for record in chunk
        )
        return (members + gzip.compress(b"", mtime=0) if members[-1] else members)[:-1]

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "record"):
            yield pa.record_batch({"line": [encode_line(chunk["record"].to_pylist())]})

    def rename_part_file(name: str) -> None:
        path = f"{output_dir}/{name}"
        move(records.sparkSession, path, f"{path.removesuffix('.txt')}.warc.gz")

    record = F.concat(
        "header", F.coalesce("payload", F.lit(b"")), F.lit(_END_OF_RECORD)
    )
    lines = records.select(record.alias("record")).mapInArrow(
        compress_batches, "line binary"
    )
    writer = lines.select(F.col("line").cast("string")).write
    writer = writer.option("maxRecordsPerFile", max(file_bytes // CHUNK_BYTES, 1))
    writer.text(output_dir, "none", lineSep="\0")
    with ThreadPoolExecutor(_CONCURRENT_RENAMES) as pool:
        list(
            pool.map(
                rename_part_file,
                list_children(records.sparkSession, output_dir, "part-*.txt"),
            )
        )


def _read_next_record(stream: BinaryIO) -> tuple[bytes, bytes] | None:
    lines = []
    for line in stream:
        if lines or line.strip():
            lines.append(line)
            if not line.strip():
                break
    if not lines:
        return None
    header = b"".join(lines)
    length_match = _CONTENT_LENGTH.search(header)
    if not header.startswith(b"WARC/") or not length_match:
        raise ValueError("not a WARC header")
    block = stream.read(int(length_match[1]))
    if stream.read(len(_END_OF_RECORD)) != _END_OF_RECORD:
        raise ValueError("the record does not end where its length says")
    blank_line = _BLANK_LINE.search(block) if _IS_HTTP.search(header) else None
    payload_offset = blank_line.end() if blank_line else 0
    return header + block[:payload_offset], block[payload_offset:]


class _ChunkReader(io.RawIOBase):
    """A readable stream backed by an iterator of byte chunks."""

    def __init__(self, chunks: Iterator[bytes]):
        self._stretches = filter(None, chunks)
        self._current = io.BytesIO()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        if n_read := self._current.readinto(buffer):
            return n_read
        self._current = io.BytesIO(next(self._stretches, b""))
        return self._current.readinto(buffer)


def _parse_file(path: str, stream: io.BufferedReader) -> Iterator[pa.RecordBatch]:
    if stream.peek().startswith(b"\x1f\x8b"):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    rows, n_bytes = [], 0
    for record_no in count():
        try:
            record = _read_next_record(stream)
        except Exception as error:
            raise ValueError(
                f"record {record_no} of {path} is damaged: {error}"
            ) from error
        if rows and (record is None or n_bytes >= CHUNK_BYTES):
            yield pa.RecordBatch.from_pylist(rows)
            rows, n_bytes = [], 0
        if record is None:
            return
        header, payload = record
        rows.append(
            {"file": path, "record_no": record_no, "header": header, "payload": payload}
        )
        n_bytes += len(header) + len(payload)


def _stretches(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``file`` as ``content`` chunks in consecutive rows of a single partition."""
    file_path = F.col("_metadata.file_path").alias("file")
    is_gzipped = F.col("_metadata.file_name").endswith(".gz")
    # The text reader decompresses gzip as a stream, without splitting the file or altering bytes.
    # Every record terminator contains carriage returns, so no line is longer than a record.
    lines = spark.read.text(path, lineSep="\r").filter(is_gzipped)
    line = F.concat(F.col("value").cast("binary"), F.lit(b"\r")).alias("content")
    whole_files = spark.read.format("binaryFile").load(path).filter(~is_gzipped)
    return lines.select(file_path, line).union(whole_files.select(file_path, "content"))


def _concat_file_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, bytes]]:
    for batch in iter_chunks(batches, "content"):
        file_runs = pc.run_end_encode(batch["file"])
        file_chunks = pa.ListArray.from_arrays(
            [0, *file_runs.run_ends.to_pylist()], batch["content"]
        )
        yield from zip(
            file_runs.values.to_pylist(), pc.binary_join(file_chunks, b"").to_pylist()
        )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files as ``file``, ``record_no``, ``header`` and ``payload``.

    Files named ``*.gz`` are streamed and can be any size. Other files are loaded whole, which Spark
    limits to 2 GB. A corrupt record fails the job with its file path and record number.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_path, chunks in groupby(_concat_file_chunks(batches), itemgetter(0)):
            yield from _parse_file(
                file_path, io.BufferedReader(_ChunkReader(map(itemgetter(1), chunks)))
            )

    schema = "file string, record_no long, header binary, payload binary"
    return _stretches(spark, path).mapInArrow(parse_batches, schema)
