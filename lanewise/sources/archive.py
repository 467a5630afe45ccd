"""Reconstruct input files from an archived feed so that jobs can replay it."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.functions.clock import period_start
from lanewise.operators.joins import join_lookup
from lanewise.operators.lateness import first_later_arrival
from lanewise.operators.ordering import assign_slices, with_slice
from lanewise.session import with_settings
from lanewise.sinks.files import write_lines, write_lines_by_file
from lanewise.storage import cached, list_children, temporary_folder

# Each write task buffers one row group per open file.
_MAX_OPEN_FILES = 32
_ROW_GROUP_BYTES = 8 * 2**20


@contextmanager
def as_text_folder(lines: DataFrame) -> Iterator[str]:
    """Yield a temporary folder of text files containing the archived lines in arrival order."""
    with temporary_folder(lines.sparkSession) as folder:
        write_lines(lines, folder)
        yield folder


def _list_delivery_folders(df: DataFrame, folder: str) -> list[str]:
    names = list_children(df.sparkSession, folder, "slice=*")
    return [
        f"{folder}/{name}"
        for name in sorted(names, key=lambda name: int(name.split("=")[1]))
    ]


def _write_slices(df: DataFrame, folder: str) -> None:
    """Write Parquet partitioned by ``slice``, using concurrent output writers.

    By default, a task buffers all its rows to sort them by partition. With concurrent writers, it
    sorts only the rows remaining once it reaches ``_MAX_OPEN_FILES`` slices. This needs a config
    override, so the write runs in a separate session.
    """
    spark = df.sparkSession
    view = f"slices_{uuid.uuid4().hex}"
    settings = {"spark.sql.maxConcurrentOutputFileWriters": str(_MAX_OPEN_FILES)}
    database = spark.conf.get("spark.sql.globalTempDatabase")
    df.createGlobalTempView(view)
    try:
        writer = with_settings(spark, settings).table(f"{database}.{view}").write
        writer.option("parquet.block.size", _ROW_GROUP_BYTES).partitionBy(
            "slice"
        ).parquet(folder)
    finally:
        spark.catalog.dropGlobalTempView(view)


def write_report_deliveries(
    reports: DataFrame, folder: str, n_deliveries: int, order: Sequence[str] = ("seq",)
) -> list[str]:
    """Write similarly sized Parquet folders, range-partitioned by ``order``; return their paths."""
    _write_slices(with_slice(reports, order, n_deliveries), folder)
    return _list_delivery_folders(reports, folder)


def write_period_deliveries(
    reports: DataFrame, folder: str, period_s: int
) -> list[str]:
    """Write Parquet folders, starting a new one whenever the max event time enters a new period."""
    first_arrivals = reports.groupBy(period_start(period_s).alias("period")).agg(
        F.min("seq").alias("seq")
    )
    # Safe to collect: at most one row per time period.
    boundaries = (
        first_arrivals.select((first_later_arrival("period") - 1).alias("seq"))
        .dropna()
        .distinct()
    )
    _write_slices(assign_slices(reports, ["seq"], sorted(boundaries.collect())), folder)
    return _list_delivery_folders(reports, folder)


def write_line_deliveries(
    lines: DataFrame, folder: str, n_deliveries: int
) -> list[str]:
    """Write similarly sized text folders, range-partitioned by ``seq``; return their paths."""
    write_lines(with_slice(lines, ["seq"], n_deliveries), folder, ["slice"])
    return _list_delivery_folders(lines, folder)


def write_file_deliveries(
    lines: DataFrame, folder: str, n_deliveries: int
) -> list[str]:
    """Write the original files, grouped by their last line's arrival; return the folder paths."""
    with cached(
        lines.groupBy("file_name").agg(F.max("seq").alias("last_seq"))
    ) as files:
        sliced_lines = join_lookup(
            lines, with_slice(files, ["last_seq"], n_deliveries), ["file_name"]
        )
        write_lines_by_file(sliced_lines, folder, ["slice"])
    return _list_delivery_folders(lines, folder)
