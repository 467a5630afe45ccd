"""Streaming ingestion of text files into a typed table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.domain import REPORT_FIELDS
from lanewise.operators.parsing import fail_on_rejections
from lanewise.plans.ingestion import find_rejected_lines, parse_typed_reports
from lanewise.sinks.batches import AppendLog, SnapshotStore
from lanewise.sources.archive import write_file_deliveries
from lanewise.sources.tables import read_line_archive
from lanewise.sources.text import relative_file_name, number_lines
from lanewise.streaming.job import MicroBatchFiles, MicroBatchJob, Feed
from lanewise.streaming.replay import replay


class LiveIngest(MicroBatchJob):
    """Appends valid lines to a report table partitioned by hour and quarantines the rest.

    ``seq`` is the 1-based line number across all batches. In ``strict`` mode, a rejected line fails
    the job before any of its batch is written.
    """

    def __init__(
        self,
        feed: Feed,
        output: str | None = None,
        quarantine: str | None = None,
        strict: bool = False,
    ):
        self._strict = strict
        fields = ", ".join(f"{name} int" for name in REPORT_FIELDS)
        self.reports = AppendLog(
            feed.spark,
            output or feed.folder("reports"),
            f"seq bigint, file_name string, {fields}, event_time timestamp, hour_start bigint",
            partition_by=["hour_start"],
        )
        self.quarantine = AppendLog(
            feed.spark,
            quarantine or feed.folder("quarantine"),
            "seq bigint, file_name string, line string, bad_field int, reason string",
        )
        self._line_counts = SnapshotStore(feed.spark, feed.folder("line-count"))
        super().__init__(feed, self.reports.path, self.quarantine.path)

    def source(self, batch_files: MicroBatchFiles) -> DataFrame:
        return batch_files.lines()

    def process(self, batch: DataFrame, batch_id: int) -> None:
        previous_snapshot = self._line_counts.before(batch_id)
        seq_offset = (
            0 if previous_snapshot is None else previous_snapshot.first().n_lines
        )
        numbered = number_lines(
            batch, relative_file_name(self.feed.spark, self.feed.path)
        )
        lines = numbered.select(
            (F.col("read_no") + seq_offset).alias("seq"), "file_name", "line"
        )
        if self._strict:
            fail_on_rejections(find_rejected_lines(lines))
        self.reports.append(
            parse_typed_reports(lines).hint("rebalance", "hour_start"), batch_id
        )
        self.quarantine.append(find_rejected_lines(lines), batch_id)
        self._line_counts.save(
            lines.agg((F.count("*") + seq_offset).alias("n_lines")), batch_id
        )

    def result(self) -> DataFrame:
        """Summarise the output per file: accepted and rejected line counts and event-time range."""
        accepted = self.reports.read().select("file_name", "time_s")
        rejected = self.quarantine.read().select("file_name", "bad_field")
        return (
            accepted.unionByName(rejected, allowMissingColumns=True)
            .groupBy("file_name")
            .agg(
                F.count("time_s").alias("n_accepted"),
                F.count("bad_field").alias("n_rejected"),
                F.min("time_s").alias("min_time"),
                F.max("time_s").alias("max_time"),
            )
        )


def stream_ingest_reports_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived files and return an ingestion summary for each."""
    return replay(
        read_line_archive(spark, data_dir), LiveIngest, write_file_deliveries
    ).result()
