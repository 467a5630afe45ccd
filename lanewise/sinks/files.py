"""Batch file writers that fail if the path exists. CSV and Parquet writers read the output back."""

import logging
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.sources.text import PARTS_COLUMN, PARTS_SUFFIX
from lanewise.storage import work_folder

logger = logging.getLogger(__name__)

# Spark numbers part files with five digits; beyond that their names stop sorting in order.
_MAX_ORDERED_PARTS = 100_000

# Carriage return, line feed and byte-order mark; replaced with U+FFFD by default.
_UNSUPPORTED_CHARS = "\r\n\ufeff"
_REPLACEMENT_CHAR = "\ufffd"


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write headerless CSV, partitioned by the ``partition_by`` columns."""
    df.write.partitionBy(*partition_by).csv(path)
    return df.sparkSession.read.schema(df.schema).csv(path).select(*df.columns)


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table, partitioned by the ``partition_by`` columns."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def store(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write a Parquet table to ``path``, which defaults to a new folder in the work directory."""
    path = path or work_folder(df.sparkSession, name)
    logger.info("writing table %s to %s", name, path)
    return write_table(df, path)


def sort_for_write(df: DataFrame, *order: str) -> DataFrame:
    """Range-partition and sort ``df`` so that output files, read in name order, follow ``order``.

    Partitioning uses all the sort columns, so a large output folder is spread across many tasks.
    """
    if (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        > _MAX_ORDERED_PARTS
    ):
        return df.repartitionByRange(_MAX_ORDERED_PARTS, *order).sortWithinPartitions(
            *order
        )
    return df.repartitionByRange(*order).sortWithinPartitions(*order)


def write_lines(
    lines: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    replacement: str = _REPLACEMENT_CHAR,
) -> None:
    """Write ``line`` as plain text files, ordered by ``seq`` within each folder.

    Unsupported characters are replaced with ``replacement``. With the default, a field that was
    invalid because of those characters remains invalid.
    """
    line = F.col("line")
    needs_sanitizing = reduce(operator.or_, map(line.contains, _UNSUPPORTED_CHARS))
    sanitized = F.when(
        needs_sanitizing, F.regexp_replace(line, f"[{_UNSUPPORTED_CHARS}]", replacement)
    )
    sorted_lines = sort_for_write(
        lines.select(*partition_by, "seq", "line"), *partition_by, "seq"
    )
    output_lines = sorted_lines.select(
        *partition_by, sanitized.otherwise(line).alias("line")
    )
    output_lines.write.partitionBy(*partition_by).text(path)


def write_lines_by_file(
    lines: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    replacement: str = _REPLACEMENT_CHAR,
) -> None:
    """Write each ``file_name`` as a folder of part files that the text source reads as one file."""
    parts = lines.withColumn(
        PARTS_COLUMN, F.concat(F.url_encode("file_name"), F.lit(PARTS_SUFFIX))
    )
    write_lines(parts, path, [*partition_by, PARTS_COLUMN], replacement)
