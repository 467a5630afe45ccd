"""Read text files as lines with position metadata that preserves read order.

Read order is by file path, then by position in the file. Folders are read recursively, and large
files are split across tasks like any other Spark input.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.operators.joins import join_lookup
from lanewise.operators.ordering import with_running_sum
from lanewise.storage import cached, enclosing_folder, materialize

# A file too large for one writer is stored as a folder ``file=<URL-encoded name>.parts``.
PARTS_COLUMN = "file"
PARTS_SUFFIX = ".parts"

# Maximum number of input splits whose offsets and paths are broadcast to the executors.
MAX_BROADCAST_SPLITS = 1_000_000

_SPLIT_KEY = ["path", "split_start"]


def _percent_decode(text: Column) -> Column:
    plus_escaped = F.replace(text, F.lit("+"), F.lit("%2B"))
    return F.when(text.contains("%"), F.url_decode(plus_escaped)).otherwise(text)


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read files, folders or globs as ``path``, ``split_start``, ``line`` and ``row``.

    ``split_start`` is a byte offset in the file. ``row`` values are consecutive within a split.
    """
    return spark.read.text(path, recursiveFileLookup=True).select(
        _percent_decode(F.col("_metadata.file_path")).alias("path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line"),
        F.monotonically_increasing_id().alias("row"),
    )


def with_arrival_key(lines: DataFrame, batch_id: int = 0) -> DataFrame:
    """Replace the position columns with ``seq``, a struct that sorts in read order.

    Jobs that only compare arrival order need no line numbers, which saves a second input scan.
    """
    position_cols = ["path", "split_start", "row"]
    batch = F.lit(batch_id).cast("long").alias("batch")
    return lines.withColumn("seq", F.struct(batch, *position_cols)).drop(*position_cols)


@contextmanager
def with_arrival_numbers(lines: DataFrame) -> Iterator[DataFrame]:
    """Yield ``lines`` with ``seq``, an integer that increases in read order and may have gaps.

    ``lines`` must already be cached. This costs an extra scan of the cache, but unlike a struct key
    it allows hash aggregation instead of sort aggregation.
    """
    first_row, last_row = F.min("row"), F.max("row")
    splits = lines.groupBy(*_SPLIT_KEY).agg(
        (last_row - first_row + 1).alias("n_rows"), last_row.alias("last_row")
    )
    with cached(
        splits.coalesce(lines.sparkSession.sparkContext.defaultParallelism)
    ) as splits:
        split_ends = with_running_sum(splits, _SPLIT_KEY, {"end": F.col("n_rows")})
        offsets = split_ends.select(
            *_SPLIT_KEY, (F.col("end") - F.col("last_row")).alias("offset")
        )
        joined = join_lookup(
            lines, offsets, _SPLIT_KEY, max_broadcast_rows=MAX_BROADCAST_SPLITS
        )
        yield joined.withColumn("seq", F.col("row") + F.col("offset")).drop(
            *offsets.columns, "row"
        )


def relative_file_name(spark: SparkSession, input_path: str) -> Column:
    """Return a line's file name relative to the input; part files use the original file's name."""
    parts_pattern = rf"/{PARTS_COLUMN}=([^/]*{re.escape(PARTS_SUFFIX)})/[^/]+$"
    parts_folder = F.regexp_extract("path", parts_pattern, 1)
    # Spark escapes the URL-encoded name again when it creates the partition folder.
    encoded_name = _percent_decode(
        F.left(parts_folder, F.length(parts_folder) - len(PARTS_SUFFIX))
    )
    relative_path = F.substr(
        "path", F.lit(len(enclosing_folder(spark, input_path)) + 2)
    )
    return F.when(parts_folder != "", F.url_decode(encoded_name)).otherwise(
        relative_path
    )


def number_lines(lines: DataFrame, file_name: Column) -> DataFrame:
    """Convert positions to ``file_name``, a per-file ``line_no`` and a global ``read_no``.

    Lines are counted per split and the cumulative counts are joined back, which avoids sorting the
    lines. The input is materialized first because a second scan could split the files differently
    if the cluster has been resized. ``file_name`` is derived from ``path``, and paths with the same
    ``file_name`` are numbered as one file.
    """
    lines = materialize(lines, "lines")
    splits = lines.groupBy(*_SPLIT_KEY).agg(
        F.count("*").alias("n_lines"), F.max("row").alias("last_row")
    )
    splits = materialize(splits.withColumn("file_name", file_name), "splits")
    split_ends = with_running_sum(
        splits, ["file_name", *_SPLIT_KEY], {"end": F.col("n_lines")}
    )
    file_offsets = split_ends.groupBy("file_name").agg(
        F.min(F.col("end") - F.col("n_lines")).alias("before")
    )
    offsets = materialize(split_ends.join(file_offsets, "file_name"), "offsets")

    read_no = F.col("row") - F.col("last_row") + F.col("end")
    return join_lookup(
        lines, offsets, _SPLIT_KEY, max_broadcast_rows=MAX_BROADCAST_SPLITS
    ).select(
        "file_name",
        (read_no - F.col("before")).alias("line_no"),
        read_no.alias("read_no"),
        "line",
    )


def read_numbered_lines(
    spark: SparkSession, path: str, file_name: Column | None = None
) -> DataFrame:
    """Read text as ``file_name``, ``line_no``, ``read_no`` and ``line``, with 1-based numbering."""
    file_name = relative_file_name(spark, path) if file_name is None else file_name
    return number_lines(read_lines(spark, path), file_name)
