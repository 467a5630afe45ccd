"""Report ingestion and export: scan, validate, load and write text files."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lanewise.domain import REPORT_FIELDS
from lanewise.functions.clock import event_time, hour_start
from lanewise.functions.predicates import all_not_null
from lanewise.operators.joins import join_lookup
from lanewise.operators.ordering import with_running_sum
from lanewise.operators.parsing import (
    fail_on_rejections,
    parse_invalid_lines,
    parse_lines,
    find_rejections,
)
from lanewise.plans.reports import ExitLaneVolume, SegmentSpeed, SpeedingReport
from lanewise.sinks.files import sort_for_write, store, write_lines_by_file, write_table
from lanewise.sources.archive import as_text_folder
from lanewise.sources.tables import read_line_archive, read_reports, read_table_at
from lanewise.sources.text import read_numbered_lines
from lanewise.storage import materialize, require_absent, temporary_folder, work_folder

logger = logging.getLogger(__name__)

# Older gateways send no position, so ``pos`` is optional.
REQUIRED_FIELDS = tuple(name for name in REPORT_FIELDS if name != "pos")

STRICT_JOB_FIELDS = {
    "exit": ExitLaneVolume.fields,
    "speeding": SpeedingReport.fields,
    "average": SegmentSpeed.fields,
}


def parse_typed_reports(lines: DataFrame) -> DataFrame:
    """Parse each complete ``line`` into typed columns, adding ``event_time`` and ``hour_start``.

    Values are not range-checked, and a missing or invalid position becomes null.
    """
    parsed = parse_lines(lines, REPORT_FIELDS).filter(all_not_null(*REQUIRED_FIELDS))
    return parsed.select("*", event_time(), hour_start()).drop("line")


def find_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the raw lines that :func:`parse_typed_reports` drops, with the rejection reason."""
    return find_rejections(parse_invalid_lines(lines, REQUIRED_FIELDS), REQUIRED_FIELDS)


def quarantine_lines(lines: DataFrame, quarantine: str | None = None) -> DataFrame:
    """Write the result of :func:`find_rejected_lines` to the quarantine table."""
    return store(find_rejected_lines(lines), "quarantine", quarantine)


def ingest_lines(
    lines: DataFrame,
    output: str,
    *,
    quarantine: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load ``seq``, ``file_name`` and ``line`` into a report table partitioned by hour.

    Every line is either loaded or quarantined. With ``strict``, a rejected line fails the job
    before anything is written.
    """
    require_absent(lines.sparkSession, output, quarantine)
    if strict:
        fail_on_rejections(find_rejected_lines(lines))
    else:
        quarantine_lines(lines, quarantine)
    # Rebalance to avoid small files and to split skewed hours that are too large for one task.
    reports = parse_typed_reports(lines.drop("file_name")).hint(
        "rebalance", "hour_start"
    )
    return write_table(reports, output, partition_by=["hour_start"])


def read_feed_lines(spark: SparkSession, input_path: str) -> DataFrame:
    """Read text files into the line archive schema, using the read order as ``seq``."""
    lines = read_numbered_lines(spark, input_path)
    return lines.select(F.col("read_no").alias("seq"), "file_name", "line")


def run_ingest(
    spark: SparkSession,
    input_path: str,
    output: str,
    *,
    quarantine: str | None = None,
    strict: bool = False,
    follows: str | None = None,
) -> DataFrame:
    """Load text files with :func:`ingest_lines`.

    ``seq`` starts at 1, or continues after the maximum in ``follows``, the previous batch's table.
    """
    require_absent(spark, output, quarantine)
    lines = read_feed_lines(spark, input_path)
    if follows is not None:
        last_seq = read_table_at(spark, follows).agg(F.max("seq")).first()[0]
        if last_seq is None:
            raise ValueError(
                f"{follows} has no report to follow; name the last table that has"
            )
        lines = lines.withColumn("seq", F.col("seq") + last_seq)
    return ingest_lines(lines, output, quarantine=quarantine, strict=strict)


def strict_file_check(lines: DataFrame) -> DataFrame:
    """Check whether each file would pass each report job in strict mode, and where it would fail.

    The first invalid line number is computed by counting the lines up to it, which avoids a sort.
    """
    is_invalid = {
        job: ~all_not_null(*fields) for job, fields in STRICT_JOB_FIELDS.items()
    }
    error_stats = (
        parse_invalid_lines(lines, REQUIRED_FIELDS)
        .groupBy("file_name")
        .agg(
            *(F.count_if(cond).alias(f"{job}_bad") for job, cond in is_invalid.items()),
            *(
                F.min(F.when(cond, F.col("seq"))).alias(f"{job}_seq")
                for job, cond in is_invalid.items()
            ),
        )
    )
    job_results = [
        F.struct(
            F.lit(job).alias("job"),
            F.count("*").alias("n_lines"),
            F.zeroifnull(F.max(f"{job}_bad")).alias("n_bad"),
            F.sum(F.when(F.col("seq") <= F.col(f"{job}_seq"), 1)).alias(
                "first_bad_line_no"
            ),
        )
        for job in STRICT_JOB_FIELDS
    ]
    return (
        join_lookup(
            lines.drop("line"),
            materialize(error_stats, "faults"),
            ["file_name"],
            "left",
        )
        .groupBy("file_name")
        .agg(F.array(*job_results).alias("verdicts"))
        .select("file_name", F.inline("verdicts"))
        .withColumn("passes", F.col("n_bad") == 0)
    )


class ExportCounts(NamedTuple):
    """Counts of reports exported and of reports skipped because a required field was null."""

    n_exported: int
    n_left_out: int


def export_reports(reports: DataFrame, output: str) -> ExportCounts:
    """Write reports as feed lines partitioned by hour, in arrival order when read by file name."""
    require_absent(reports.sparkSession, output)
    is_complete = all_not_null(*REQUIRED_FIELDS)
    counts = Observation()
    # Observe after the sort; otherwise its sampling pass would count every report twice.
    sorted_reports = sort_for_write(
        reports.select("*", hour_start()), "hour_start", "seq"
    ).observe(
        counts,
        F.count_if(is_complete).alias("n_exported"),
        F.count_if(~is_complete).alias("n_left_out"),
    )
    valid_reports = sorted_reports.filter(is_complete).select(
        "hour_start", *REPORT_FIELDS
    )
    valid_reports.write.partitionBy("hour_start").csv(output)
    logger.info(
        "exported %(n_exported)d reports, left out %(n_left_out)d with nulls",
        counts.get,
    )
    return ExportCounts(**counts.get)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export back as ``hour_start``, ``line_no`` within the hour and ``line``."""
    hour_partition = F.regexp_extract("path", r"/hour_start=(-?[0-9]+)/[^/]+$", 1)
    lines = read_numbered_lines(spark, path, file_name=hour_partition.cast("long"))
    return lines.select(F.col("file_name").alias("hour_start"), "line_no", "line")


def scan_text_files_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived lines to text files and number them using only those files."""
    with temporary_folder(spark) as temp_dir:
        write_lines_by_file(
            read_line_archive(spark, data_dir), temp_dir, replacement=""
        )
        return read_numbered_lines(spark, temp_dir)


def ingest_reports_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archived feed's text into a typed table, preserving the archive's ``seq`` values."""
    archive = read_line_archive(spark, data_dir)
    with as_text_folder(archive) as feed_dir:
        lines = read_numbered_lines(spark, feed_dir).select("read_no", "line")
    # The text files have no ``seq``, but read order matches arrival order, so join on row number.
    ranks = with_running_sum(
        archive.select("seq", "file_name"), ["seq"], {"read_no": F.lit(1)}
    )
    numbered_lines = materialize(
        ranks.join(lines, "read_no").drop("read_no"), "numbered-lines"
    )
    return ingest_lines(numbered_lines, work_folder(spark, "reports"))


def rejected_lines_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the quarantine table for the line archive."""
    return quarantine_lines(read_line_archive(spark, data_dir))


def strict_file_check_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which archived files would fail each job in strict mode."""
    return strict_file_check(read_line_archive(spark, data_dir))


def export_reports_csv_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the typed reports to CSV partitioned by hour and read them back."""
    with temporary_folder(spark) as temp_dir:
        export_reports(read_reports(spark, data_dir), temp_dir)
        return read_export(spark, temp_dir)
