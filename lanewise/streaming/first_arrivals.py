"""Streaming deduplication jobs that emit only the first record for each key."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.domain import REPORT_FIELDS, SEGMENT_KEYS
from lanewise.functions.aggregates import first_by_arrival
from lanewise.functions.clock import hour_start
from lanewise.functions.predicates import all_not_null
from lanewise.operators.joins import with_keys_of
from lanewise.plans.congestion import incident_approaches
from lanewise.sinks.batches import AppendLog, ChangeLog
from lanewise.sources.tables import SCHEMAS, read_reports, read_table
from lanewise.storage import materialize
from lanewise.streaming.job import MicroBatchFiles, MicroBatchJob, Feed
from lanewise.streaming.replay import replay


def _sort_by_hour(keys: DataFrame) -> DataFrame:
    return keys.sortWithinPartitions("hour_start")


class DeduplicationJob(MicroBatchJob):
    """Appends the row with the lowest ``seq`` for each ``key``, using null-safe key equality.

    Duplicates are detected however late they arrive, so seen keys are stored in a table to avoid
    an unbounded state store. Rows with the same key must have the same ``hour_start``. The table
    is sorted by that column, and each batch reads back only the hours it contains.
    """

    def __init__(
        self,
        feed: Feed,
        output: str,
        schema: str,
        key: Sequence[str],
        parameters: object = None,
    ):
        super().__init__(feed, output, parameters=parameters)
        self._key = key
        self._log = AppendLog(feed.spark, output, schema)
        key_fields = [field for field in schema.split(",") if field.split()[0] in key]
        seen_schema = ",".join(["hour_start bigint", *key_fields])
        self._seen = ChangeLog(
            feed.spark, feed.folder("seen"), seen_schema, _sort_by_hour
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        seen = self._recall(batch, batch_id).select(F.struct(*self._key).alias("seen"))
        agg_exprs = (
            first_by_arrival(name).alias(name)
            for name in batch.drop(*self._key).columns
        )
        deduped = batch.groupBy(F.struct(*self._key).alias("key")).agg(*agg_exprs)
        new_rows = deduped.join(seen, F.col("key") == F.col("seen"), "anti").select(
            "key.*", "*"
        )
        new_rows = materialize(_sort_by_hour(new_rows.drop("key")), "first-arrivals")
        self._log.append(new_rows, batch_id)
        self._seen.append(new_rows, batch_id)

    def result(self) -> DataFrame:
        return self._log.read()

    def _recall(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Load previously seen keys that may recur in this batch. Empty for the first batch."""
        seen = self._seen.before(batch_id)
        if batch_id == 0:
            return seen
        rows_per_hour = dict(batch.groupBy("hour_start").count().collect())
        n_rows = sum(rows_per_hour.values())
        seen = seen.filter(F.col("hour_start").isin(list(rows_per_hour)))
        return with_keys_of(batch, seen, self._key, n_batch_rows=n_rows, exact=False)


class DropResentReports(DeduplicationJob):
    """Deduplicates reports on every field except ``seq``, keeping the first to arrive."""

    def __init__(self, feed: Feed, output: str | None = None):
        output = output or feed.folder("reports")
        super().__init__(feed, output, SCHEMAS["position_reports"], key=REPORT_FIELDS)

    def source(self, batch_files: MicroBatchFiles) -> DataFrame:
        return batch_files.reports().select("*", hour_start())


class IncidentWarnings(DeduplicationJob):
    """Warns a vehicle once per incident, on its first report within ``reach`` segments upstream.

    The incident must be active at the time of the report; one with no end time stays active.
    """

    def __init__(
        self,
        feed: Feed,
        incidents: DataFrame,
        output: str | None = None,
        reach: int = 4,
    ):
        schema = (
            "incident_id bigint, vid bigint, seq bigint, time_s int, segments_ahead int"
        )
        output = output or feed.folder("warnings")
        super().__init__(
            feed, output, schema, key=["incident_id", "vid"], parameters=reach
        )
        self._approaches = incident_approaches(incidents, reach)

    def source(self, batch_files: MicroBatchFiles) -> DataFrame:
        time = F.col("time_s")
        is_active = (time >= F.col("start_s")) & (
            F.col("end_s").isNull() | (time < F.col("end_s"))
        )
        return (
            batch_files.reports()
            .filter(all_not_null("vid"))
            .join(self._approaches, list(SEGMENT_KEYS))
            .filter(is_active)
            .select(
                "incident_id",
                "vid",
                "seq",
                "time_s",
                "segments_ahead",
                hour_start("start_s"),
            )
        )


def stream_drop_resent_reports_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return the deduplicated reports."""
    return replay(read_reports(spark, data_dir), DropResentReports).result()


def stream_incident_warnings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return the warnings for vehicles that approached a logged incident."""
    job_factory = partial(
        IncidentWarnings, incidents=read_table(spark, data_dir, "incident_log")
    )
    return replay(read_reports(spark, data_dir), job_factory).result()
