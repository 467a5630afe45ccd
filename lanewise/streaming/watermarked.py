"""The standard reports for typed feeds, using Spark's built-in watermark and state store.

A window stays open until the latest matching report is ``allowance_s`` past its end. If no report
exceeds this allowed lateness, the results equal those of the batch jobs. Whether a later report
still counts depends on its micro-batch; :mod:`lanewise.streaming.reports` has no such dependence.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.domain import CITY_APPROACH, CITY_CENTRE_SEGMENT
from lanewise.functions.arithmetic import as_long
from lanewise.functions.clock import FIVE_MINUTES, period_start
from lanewise.plans.reports import (
    ExitLaneVolume,
    SegmentSpeed,
    SpeedingReport,
    WindowReport,
)
from lanewise.session import with_settings
from lanewise.sinks.batches import AppendLog, SnapshotStore, create_empty_df
from lanewise.sources.archive import write_report_deliveries
from lanewise.sources.tables import SCHEMAS, read_reports
from lanewise.storage import exists
from lanewise.streaming.job import (
    MicroBatchFiles,
    Feed,
    LiveJob,
    create_file_stream_reader,
)
from lanewise.streaming.replay import replay

# Sentinel event time, later than any 32-bit time plus any 32-bit window and allowed lateness.
_END_OF_TIME_S = 2**33

_STAGED_SCHEMA = SCHEMAS["position_reports"].replace("time_s int", "time_s bigint")


class WatermarkedReport(LiveJob):
    """Appends one of a report's results, with ``window_start``, as the watermark closes windows.

    The matching reports of each batch are passed to a streaming aggregation as one micro-batch.
    Those whose window has already been emitted are logged in ``late``. Spark's own late-row metric
    is unsuitable because it counts partial aggregates and resets on every run.

    Every shuffle partition becomes a state store that is committed in every batch, so a partition
    count that suits batch jobs is far too high here. ``state_partitions`` overrides it for this job.
    """

    def __init__(
        self,
        feed: Feed,
        report: WindowReport,
        result: str,
        output: str | None = None,
        allowance_s: int = 0,
        state_partitions: int | None = None,
    ):
        self._report = report
        self._result = result
        self._output = output or feed.folder(result)
        self._allowance_s = allowance_s
        self._state_partitions = state_partitions
        self._admitted = SnapshotStore(feed.spark, feed.folder("admitted"))
        self._clocks = SnapshotStore(feed.spark, feed.folder("clock"))
        self.late = AppendLog(
            feed.spark, feed.folder("late"), SCHEMAS["position_reports"]
        )
        super().__init__(feed, self._output, parameters=(report, result, allowance_s))

    def apply(self, files: MicroBatchFiles, batch_id: int) -> None:
        progress = self._clocks.before(batch_id)
        previous_max_time, emit_cutoff = (
            (None, None) if progress is None else progress.first()
        )
        matches = files.reports().filter(self._report.matches())
        window_end = period_start(self._report.window_s) + self._report.window_s
        is_late = window_end + self._allowance_s <= as_long(emit_cutoff)
        self.late.append(matches.filter(is_late), batch_id)

        # Spark emits windows using the previous batch's watermark, and catches up when it is idle.
        max_time = F.greatest(as_long(previous_max_time), F.max(as_long("time_s")))
        next_emit_cutoff = (
            as_long(previous_max_time) if files.more_waiting else max_time
        )
        self._clocks.save(
            matches.agg(
                max_time.alias("newest"), next_emit_cutoff.alias("published_by")
            ),
            batch_id,
        )
        self._aggregate(matches, batch_id, then_idle=not files.more_waiting)

    def flush(self, batch_id: int) -> None:
        # A far-future sentinel row closes the remaining windows, while its own window stays open.
        sentinel = self.feed.spark.range(1).select(
            F.lit(_END_OF_TIME_S).alias("time_s")
        )
        self._aggregate(sentinel, batch_id, then_idle=True)

    def result(self) -> DataFrame:
        spark = self.feed.spark
        schema = self._closed_windows(spark.createDataFrame([], _STAGED_SCHEMA)).schema
        if not exists(spark, self._output):
            return create_empty_df(spark, schema)
        return spark.read.schema(schema).parquet(self._output)

    def n_late(self) -> int:
        """Count the matching reports dropped as late so far, across restarts."""
        return self.late.read().count()

    def _closed_windows(self, matches: DataFrame) -> DataFrame:
        report = self._report
        aggregates = report.tally(matches, allowance_s=self._allowance_s)
        results = report.finish(
            aggregates.withColumn("time_s", F.col("time_s").cast("int"))
        )
        return results[self._result].select(
            "window_start", *report.columns(self._result)
        )

    def _aggregate(self, matches: DataFrame, batch_id: int, then_idle: bool) -> None:
        self._admitted.save(matches.withColumn("time_s", as_long("time_s")), batch_id)
        settings = {"spark.sql.streaming.noDataMicroBatches.enabled": str(then_idle)}
        if self._state_partitions is not None:
            settings["spark.sql.shuffle.partitions"] = str(self._state_partitions)
        reader = create_file_stream_reader(
            with_settings(self.feed.spark, settings)
        ).schema(_STAGED_SCHEMA)
        closed_windows = self._closed_windows(reader.parquet(self._admitted.path))
        writer = closed_windows.writeStream.option(
            "checkpointLocation", self.feed.folder("state")
        )
        writer.trigger(availableNow=True).start(
            self._output, "parquet"
        ).awaitTermination()


def _replay_in_time_order(
    reports: DataFrame, report: WindowReport, result: str, finish: bool
) -> DataFrame:
    write_in_time_order = partial(write_report_deliveries, order=("time_s", "seq"))
    n_cores = reports.sparkSession.sparkContext.defaultParallelism
    job = partial(
        WatermarkedReport, report=report, result=result, state_partitions=n_cores
    )
    return replay(reports, job, write_in_time_order, finish=finish).result()


def watermarked_exit_volume_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exit counts for hours closed by the watermark of an unflushed, time-ordered feed."""
    return _replay_in_time_order(
        read_reports(spark, data_dir), ExitLaneVolume(), "volume", False
    )


def watermarked_fastest_vehicle_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's fastest vehicle, using two chained aggregations under one watermark."""
    report = SegmentSpeed(segment=CITY_CENTRE_SEGMENT)
    return _replay_in_time_order(read_reports(spark, data_dir), report, "fastest", True)


def watermarked_speeding_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the speeding report for a time-ordered feed, flushing the final open window."""
    report = SpeedingReport(window_s=FIVE_MINUTES, zone=CITY_APPROACH)
    return _replay_in_time_order(
        read_reports(spark, data_dir), report, "speeding", True
    )
