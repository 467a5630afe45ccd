"""Streaming versions of the standard reports, emitted as each window closes.

A window closes when the first matching report of a later window arrives, and matching reports that
arrive for it afterwards are dropped as late. Spark's watermark advances only between micro-batches,
so using it would make the result depend on batch boundaries. These jobs determine lateness from
each report's position in the arrival order instead.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.domain import CITY_APPROACH, CITY_CENTRE_SEGMENT, SpeedZone
from lanewise.functions.clock import FIVE_MINUTES
from lanewise.operators.lateness import judged_for_lateness
from lanewise.operators.parsing import fail_on_rejections, screened
from lanewise.operators.windows import sort_by_window
from lanewise.plans.reports import (
    ExitLaneVolume,
    SegmentSpeed,
    SpeedingReport,
    WindowReport,
    to_partial_aggregates,
    labelled_union,
)
from lanewise.sinks.batches import AppendLog, SnapshotStore
from lanewise.sources.archive import write_line_deliveries
from lanewise.sources.tables import read_line_archive, read_reports
from lanewise.sources.text import with_arrival_key
from lanewise.storage import work_folder
from lanewise.streaming.job import MicroBatchFiles, MicroBatchJob, Feed
from lanewise.streaming.replay import replay

logger = logging.getLogger(__name__)


class WindowAggregator:
    """Aggregates a report incrementally, keeping the open window as state between batches."""

    def __init__(self, feed: Feed, report: WindowReport):
        self._report = report
        self._snapshots = SnapshotStore(feed.spark, feed.folder("tallies"))
        late_schema = "window_start bigint, n_reports bigint"
        self._late = AppendLog(feed.spark, feed.folder("late"), late_schema)

    def advance(self, matches: DataFrame, batch_id: int) -> DataFrame:
        """Merge in matching reports and return newly closed aggregates, with ``closed_by_seq``."""
        aggregates = to_partial_aggregates(matches)
        if (open_aggregates := self.still_open(batch_id)) is not None:
            aggregates = aggregates.unionByName(
                open_aggregates, allowMissingColumns=True
            )
        with judged_for_lateness(aggregates, self._report.window_s) as flagged:
            merged = self._report.merge(flagged, "is_late", "closed_by_seq")
            aggregates = self._snapshots.save(merged, batch_id)
        self._late.append(aggregates.filter("is_late"), batch_id)
        return aggregates.filter(~F.col("is_late") & F.col("closed_by_seq").isNotNull())

    def still_open(self, batch_id: int) -> DataFrame | None:
        """Return the aggregates of the window that was open at the start of the batch."""
        aggregates = self._snapshots.before(batch_id)
        if aggregates is None:
            return None
        return aggregates.filter(F.col("closed_by_seq").isNull()).drop("closed_by_seq")

    def n_late(self) -> int:
        """Count the matching reports dropped as late so far, across restarts."""
        return self._late.read().agg(F.sum("n_reports")).first()[0] or 0


class LiveReport(MicroBatchJob):
    """Reads incoming text files and appends each of a report's results to its CSV output, if any.

    Rejected lines go to a Parquet ``quarantine``, by default inside the checkpoint. With ``strict``
    the first rejected line fails the job before any output is written for its batch.
    """

    def __init__(
        self,
        feed: Feed,
        report: WindowReport,
        outputs: dict[str, str | None],
        quarantine: str | None = None,
        strict: bool = False,
    ):
        self._report = report
        self._strict = strict
        self._tallies = WindowAggregator(feed, report)
        self.outputs = {
            name: AppendLog(feed.spark, path, report.schemas[name], file_format="csv")
            for name, path in outputs.items()
            if path is not None
        }
        self.quarantine = AppendLog(
            feed.spark,
            quarantine or feed.folder("quarantine"),
            "path string, split_start bigint, line string, bad_field int, reason string",
        )
        paths = [sink.path for sink in (self.quarantine, *self.outputs.values())]
        super().__init__(feed, *paths, parameters=report)

    def source(self, files: MicroBatchFiles) -> DataFrame:
        return files.lines()

    def process(self, batch: DataFrame, batch_id: int) -> None:
        report = self._report
        with screened(batch, report.fields, report.matches()) as (matches, rejected):
            if self._strict:
                fail_on_rejections(rejected)
            else:
                self.quarantine.append(rejected, batch_id)
            closed_windows = self._tallies.advance(
                with_arrival_key(matches, batch_id), batch_id
            )
        self._publish(closed_windows, batch_id)

    def flush(self, batch_id: int) -> None:
        self._publish(self._tallies.still_open(batch_id), batch_id)
        logger.info("input ended; %d lines were dropped as late", self.n_late())

    def result(self) -> DataFrame:
        """Read the outputs. Multiple outputs are unioned, with their names in column ``result``."""
        results = {name: sink.read() for name, sink in self.outputs.items()}
        if not results:
            raise ValueError("the job was given no output")
        return (
            labelled_union(results)
            if len(results) > 1
            else next(iter(results.values()))
        )

    def n_late(self) -> int:
        """Count the lines dropped as late so far, across restarts."""
        return self._tallies.n_late()

    def _publish(self, aggregates: DataFrame, batch_id: int) -> None:
        results = self._report.finish(aggregates)
        for name, sink in self.outputs.items():
            sink.append(sort_by_window(results[name]), batch_id)


def live_exit_lane_volume(
    feed: Feed, output: str | None = None, **options
) -> LiveReport:
    """Create the hourly exit-lane volume job, passing ``options`` to :class:`LiveReport`."""
    return LiveReport(feed, ExitLaneVolume(), {"volume": output}, **options)


def live_speeding_report(
    feed: Feed, window_s: int, zone: SpeedZone, output: str | None = None, **options
) -> LiveReport:
    """Create the job for a zone's speeding counts and vehicle lists.

    ``options`` are passed to :class:`LiveReport`.
    """
    report = SpeedingReport(window_s=window_s, zone=zone)
    return LiveReport(feed, report, {"speeding": output}, **options)


def live_segment_speed(
    feed: Feed,
    segment: int,
    averages_output: str | None = None,
    fastest_output: str | None = None,
    **options,
) -> LiveReport:
    """Create the job for a segment's hourly average speeds and fastest vehicles.

    ``options`` are passed to :class:`LiveReport`.
    """
    outputs = {"average": averages_output, "fastest": fastest_output}
    return LiveReport(feed, SegmentSpeed(segment=segment), outputs, **options)


class ClosedHours(MicroBatchJob):
    """Appends hourly exit counts from a typed feed as hours close, never emitting the open hour."""

    def __init__(self, feed: Feed, output: str | None = None):
        self._report = ExitLaneVolume()
        self._tallies = WindowAggregator(feed, self._report)
        schema = "hour_start bigint, n_reports bigint, closed_by_seq bigint"
        self._hours = AppendLog(feed.spark, output or feed.folder("hours"), schema)
        super().__init__(feed, self._hours.path)

    def source(self, files: MicroBatchFiles) -> DataFrame:
        return (
            files.reports()
            .filter(self._report.matches())
            .select("seq", "time_s", "xway")
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        closed_windows = self._tallies.advance(batch, batch_id)
        self._hours.append(
            closed_windows.withColumnRenamed("window_start", "hour_start"), batch_id
        )

    def result(self) -> DataFrame:
        return self._hours.read()


def stream_exit_lane_volume_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the text feed and return the hourly exit-lane counts."""
    job = partial(live_exit_lane_volume, output=work_folder(spark, "exit-lane-volume"))
    return replay(
        read_line_archive(spark, data_dir), job, write_line_deliveries
    ).result()


def stream_speeding_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the text feed and return speeding on the city approach per five-minute window."""
    output = work_folder(spark, "speeding")
    job = partial(
        live_speeding_report, window_s=FIVE_MINUTES, zone=CITY_APPROACH, output=output
    )
    return replay(
        read_line_archive(spark, data_dir), job, write_line_deliveries
    ).result()


def stream_segment_speed_two_outputs_query(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Replay the text feed and union the city-centre average speed and fastest vehicle outputs."""
    job = partial(
        live_segment_speed,
        segment=CITY_CENTRE_SEGMENT,
        averages_output=work_folder(spark, "averages"),
        fastest_output=work_folder(spark, "fastest"),
    )
    return replay(
        read_line_archive(spark, data_dir), job, write_line_deliveries
    ).result()


def stream_closed_hours_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed without a final flush and return the exit counts of the closed hours."""
    return replay(read_reports(spark, data_dir), ClosedHours, finish=False).result()
