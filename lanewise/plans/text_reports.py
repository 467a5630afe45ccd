"""Batch jobs that read raw text files and write the standard reports as CSV.

Every job validates the fields it uses in every line, before any filter. Rejected lines are written
as Parquet to ``quarantine``, by default a new folder in the work directory. With ``strict``, any
rejected line fails the job before anything is written. Outputs are optional, and existing outputs
are never overwritten.
"""

import logging
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession

from lanewise.domain import CITY_APPROACH, CITY_CENTRE_SEGMENT, SpeedZone
from lanewise.functions.clock import FIVE_MINUTES
from lanewise.operators.parsing import fail_on_rejections, screened
from lanewise.operators.windows import sort_by_window
from lanewise.plans.reports import (
    ExitLaneVolume,
    SegmentSpeed,
    SpeedingReport,
    WindowReport,
    labelled_union,
)
from lanewise.sinks.files import write_csv
from lanewise.sources.archive import as_text_folder
from lanewise.sources.tables import read_line_archive
from lanewise.sources.text import read_lines, with_arrival_numbers
from lanewise.storage import cached, require_absent, work_folder

logger = logging.getLogger(__name__)


def _write_results(
    report: WindowReport, aggregates: DataFrame, outputs: dict[str, str | None]
) -> dict[str, DataFrame]:
    results = {
        name: sort_by_window(df.select("window_start", *report.columns(name)))
        for name, df in report.finish(aggregates).items()
    }
    paths = {name: path for name, path in outputs.items() if path}
    with cached(aggregates) if len(paths) > 1 else nullcontext():
        return results | {
            name: write_csv(results[name], path) for name, path in paths.items()
        }


def run_report(
    spark: SparkSession,
    report: WindowReport,
    input_path: str,
    outputs: dict[str, str | None],
    quarantine: str | None = None,
    strict: bool = False,
) -> dict[str, DataFrame]:
    """Write the report's results to their ``outputs`` with a single scan of the input.

    Results with an output path are read back from it; the rest are returned as lazy DataFrames.
    """
    require_absent(spark, quarantine, *outputs.values())
    lines = read_lines(spark, input_path)
    with screened(lines, report.fields, report.matches()) as (matches, rejected):
        if strict:
            fail_on_rejections(rejected)
        else:
            quarantine = quarantine or work_folder(spark, "quarantine")
            rejected.drop("row").write.parquet(quarantine)
            logger.info("rejected lines are in %s", quarantine)
        with with_arrival_numbers(matches) as numbered:
            return _write_results(report, report.tally(numbered), outputs)


def run_exit_lane_volume(
    spark: SparkSession,
    input_path: str,
    output: str | None = None,
    *,
    quarantine: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Count exit-lane reports per hour."""
    outputs = {"volume": output}
    return run_report(spark, ExitLaneVolume(), input_path, outputs, quarantine, strict)[
        "volume"
    ]


def run_speeding_report(
    spark: SparkSession,
    input_path: str,
    window_s: int,
    zone: SpeedZone,
    output: str | None = None,
    *,
    quarantine: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Count and list the reports above the zone's speed limit in each window."""
    report = SpeedingReport(window_s=window_s, zone=zone)
    outputs = {"speeding": output}
    return run_report(spark, report, input_path, outputs, quarantine, strict)[
        "speeding"
    ]


def run_segment_speed(
    spark: SparkSession,
    input_path: str,
    segment: int,
    averages_output: str | None = None,
    fastest_output: str | None = None,
    *,
    quarantine: str | None = None,
    strict: bool = False,
) -> dict[str, DataFrame]:
    """Compute a segment's hourly ``average`` speed per vehicle and hourly ``fastest`` vehicle."""
    outputs = {"average": averages_output, "fastest": fastest_output}
    return run_report(
        spark, SegmentSpeed(segment=segment), input_path, outputs, quarantine, strict
    )


def exit_lane_volume_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly exit-lane counts from the archived text feed."""
    with as_text_folder(read_line_archive(spark, data_dir)) as feed_dir:
        return run_exit_lane_volume(
            spark, feed_dir, work_folder(spark, "exit-lane-volume")
        )


def speeding_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-minute speeding report for the city approach from the archived text feed."""
    with as_text_folder(read_line_archive(spark, data_dir)) as feed_dir:
        output = work_folder(spark, "speeding")
        return run_speeding_report(spark, feed_dir, FIVE_MINUTES, CITY_APPROACH, output)


def vehicle_avg_speed_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly average speed per vehicle in the city centre from the archived text feed."""
    with as_text_folder(read_line_archive(spark, data_dir)) as feed_dir:
        output = work_folder(spark, "averages")
        return run_segment_speed(spark, feed_dir, CITY_CENTRE_SEGMENT, output)[
            "average"
        ]


def fastest_vehicle_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's fastest vehicle in the city centre from the archived text feed."""
    with as_text_folder(read_line_archive(spark, data_dir)) as feed_dir:
        output = work_folder(spark, "fastest")
        return run_segment_speed(
            spark, feed_dir, CITY_CENTRE_SEGMENT, fastest_output=output
        )["fastest"]


def segment_speed_two_outputs_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write city-centre average speeds and fastest vehicles in one run and return their union."""
    with as_text_folder(read_line_archive(spark, data_dir)) as feed_dir:
        outputs = work_folder(spark, "averages"), work_folder(spark, "fastest")
        return labelled_union(
            run_segment_speed(spark, feed_dir, CITY_CENTRE_SEGMENT, *outputs)
        )
