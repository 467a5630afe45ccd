"""Track the reports that a windowed streaming job receives out of order or drops as late."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.domain import CITY_APPROACH, CITY_CENTRE_SEGMENT
from lanewise.functions.clock import FIVE_MINUTES, HOUR, period_start
from lanewise.functions.predicates import (
    on_exit_lane,
    on_segment,
    all_not_null,
    speeding_in,
)
from lanewise.operators.joins import join_lookup
from lanewise.operators.lateness import first_later_arrival
from lanewise.sinks.batches import AppendLog, SnapshotStore
from lanewise.sources.archive import write_period_deliveries
from lanewise.sources.tables import read_reports
from lanewise.storage import materialize
from lanewise.streaming.job import MicroBatchFiles, MicroBatchJob, Feed
from lanewise.streaming.replay import replay

logger = logging.getLogger(__name__)

_DELIVERY_PERIOD_S = 6 * HOUR
_WINDOW_KEY = ["job", "window_start"]


def _matching_windows() -> Column:
    """Explode a report into ``job`` and ``window_start`` for each standard job it matches."""
    job_specs = {
        "exit": (on_exit_lane(), HOUR),
        "speeding": (speeding_in(CITY_APPROACH), FIVE_MINUTES),
        "average": (on_segment(CITY_CENTRE_SEGMENT) & all_not_null("vid", "spd"), HOUR),
    }
    windows = (
        F.when(predicate, F.struct(F.lit(job), period_start(window_size_s)))
        for job, (predicate, window_size_s) in job_specs.items()
    )
    return F.inline(F.array_compact(F.array(*windows))).alias(*_WINDOW_KEY)


class LateReportAccounting(MicroBatchJob):
    """Publishes report counts per job and window, and logs out-of-order reports.

    Each job's watermark is the latest event time among its matching reports, updated per report.
    As in the streaming jobs, a report is dropped if and only if one from a later window arrived
    first. Dropped reports are always out of order too, and have ``is_dropped`` set in ``log``.
    """

    def __init__(self, feed: Feed, output: str | None = None):
        output = output or feed.folder("accounts")
        key_schema = "job string, window_start bigint"
        self.counts = AppendLog(
            feed.spark, f"{output}/counts", f"{key_schema}, n_reports bigint"
        )
        self.log = AppendLog(
            feed.spark,
            f"{output}/log",
            f"{key_schema}, seq bigint, time_s int, is_dropped boolean",
        )
        self._windows = SnapshotStore(feed.spark, feed.folder("windows"))
        super().__init__(feed, output)

    def source(self, batch_files: MicroBatchFiles) -> DataFrame:
        matches = batch_files.reports().select(_matching_windows(), "seq", "time_s")
        return matches.withColumn("n_reports", F.lit(1))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # Carry each open window forward as one early-arriving row with its count and latest time.
        if (previous_snapshot := self._windows.before(batch_id)) is not None:
            batch = batch.union(
                previous_snapshot.filter("is_open").select(*batch.columns)
            )
        cutoffs = (
            batch.groupBy(*_WINDOW_KEY, "time_s")
            .agg(F.min("seq").alias("seq"))
            .select(
                "job",
                "time_s",
                first_later_arrival("time_s", ["job"]).alias("overtaken_by"),
                first_later_arrival("window_start", ["job"]).alias("closed_by"),
            )
        )
        flagged = join_lookup(
            batch, materialize(cutoffs, "seconds"), ["job", "time_s"]
        ).selectExpr(
            "*",
            "(seq > closed_by) IS TRUE AS is_dropped",
            "closed_by IS NULL AS is_open",
        )
        self.log.append(flagged.filter("seq > overtaken_by"), batch_id)
        windows = flagged.groupBy(*_WINDOW_KEY, "is_open", "is_dropped").agg(
            F.min("seq").alias("seq"),
            F.max("time_s").alias("time_s"),
            F.sum("n_reports").alias("n_reports"),
        )
        windows = self._windows.save(windows, batch_id)
        self.counts.append(windows.filter("NOT is_open AND NOT is_dropped"), batch_id)
        for job, n_dropped in (
            windows.filter("is_dropped").groupBy("job").sum("n_reports").collect()
        ):
            logger.info(
                "batch %d: %s dropped %d late reports", batch_id, job, n_dropped
            )

    def flush(self, batch_id: int) -> None:
        self.counts.append(self._windows.before(batch_id).filter("is_open"), batch_id)

    def n_dropped(self) -> dict[str, int]:
        """Count dropped reports per job across all restarts, omitting jobs with none."""
        return dict(
            self.log.read().filter("is_dropped").groupBy("job").count().collect()
        )

    def result(self) -> DataFrame:
        """Count total, out-of-order, counted and dropped reports per published or logged window."""
        n_counted = F.zeroifnull(F.sum("n_reports"))
        n_dropped = F.count_if("is_dropped")
        return (
            self.counts.read()
            .unionByName(self.log.read(), allowMissingColumns=True)
            .groupBy(*_WINDOW_KEY)
            .agg(
                (n_counted + n_dropped).alias("n_reports"),
                F.count("seq").alias("n_out_of_order"),
                n_counted.alias("n_counted"),
                n_dropped.alias("n_dropped"),
            )
        )


def stream_late_report_accounting_query(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Replay the feed in six-hour deliveries and return late-data metrics per job and window."""

    def write_deliveries(reports: DataFrame, output_dir: str, _: int) -> list[str]:
        return write_period_deliveries(reports, output_dir, _DELIVERY_PERIOD_S)

    return replay(
        read_reports(spark, data_dir), LateReportAccounting, write_deliveries
    ).result()
