"""Tables updated incrementally from a stream. Reports are merged however late they arrive.

The stored table is the job's only state, and each batch writes only the rows it changes.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanewise.domain import CARRIAGEWAY_KEYS, MAX_JOURNEY_S, SEGMENT_KEYS
from lanewise.functions.aggregates import first_by_arrival, report_count
from lanewise.functions.arithmetic import as_long, truncating_div
from lanewise.functions.clock import (
    DAY,
    FIVE_MINUTES,
    MINUTE,
    day_start,
    period_start,
    periods_covering,
)
from lanewise.functions.predicates import (
    in_traffic_flow,
    on_entry_lane,
    on_exit_lane,
    all_not_null,
)
from lanewise.operators.joins import with_keys_of
from lanewise.plans.segments import aggregate_segment_traffic
from lanewise.sinks.batches import AppendLog, ChangeLog
from lanewise.sources.tables import read_reports
from lanewise.storage import materialize
from lanewise.streaming.job import MicroBatchFiles, MicroBatchJob, Feed
from lanewise.streaming.replay import replay


class LiveTable(MicroBatchJob):
    """Aggregates each micro-batch to a stored table's schema and merges it into that table."""

    def __init__(self, feed: Feed, output: str | None, schema: str):
        self.table = ChangeLog(
            feed.spark, output or feed.folder("table"), schema, self.combine
        )
        super().__init__(feed, self.table.path)

    @abstractmethod
    def changes(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Compute the change log rows for a micro-batch."""

    @abstractmethod
    def combine(self, df: DataFrame) -> DataFrame:
        """Merge the rows written by different batches for the same key."""

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.table.append(self.changes(batch, batch_id), batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


class RollingSegmentSpeed(LiveTable):
    """Tracks report count and average speed per segment in five-minute windows sliding by minute."""

    def __init__(self, feed: Feed, output: str | None = None):
        schema = "xway int, dir int, seg int, window_start bigint, n_reports bigint, speed_sum bigint"
        super().__init__(feed, output, schema)

    def source(self, batch_files: MicroBatchFiles) -> DataFrame:
        traffic_reports = batch_files.reports().filter(in_traffic_flow())
        return traffic_reports.select("time_s", "spd", "lane", *SEGMENT_KEYS)

    def changes(self, batch: DataFrame, batch_id: int) -> DataFrame:
        # Pre-aggregate by minute so the explode replicates totals rather than raw reports.
        minute_start = F.col("slot_start")
        window_starts = periods_covering(
            MINUTE, minute_start + MINUTE - FIVE_MINUTES, minute_start
        )
        minute_totals = aggregate_segment_traffic(batch, MINUTE)
        return self.combine(
            minute_totals.withColumn("window_start", F.explode(window_starts))
        )

    def combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*SEGMENT_KEYS, "window_start").agg(
            F.sum("n_reports").alias("n_reports"), F.sum("speed_sum").alias("speed_sum")
        )

    def result(self) -> DataFrame:
        speeds = self.table.read().withColumn(
            "avg_speed", truncating_div("speed_sum", "n_reports")
        )
        return speeds.drop("speed_sum")


class LastPositions(LiveTable):
    """Tracks each vehicle's report count and latest report, breaking ties by highest ``seq``."""

    _REPORT = ("time_s", "seq", "spd", "lane", *SEGMENT_KEYS, "pos")
    # Number of low bits of ``time_s`` and ``seq`` that can be packed into one bigint.
    _TIME_BITS, _SEQ_BITS = 19, 44

    def __init__(self, feed: Feed, output: str | None = None):
        schema = (
            "vid bigint, seq bigint, time_s int, spd int, xway int, lane int, dir int, seg int, "
            "pos int, n_reports bigint"
        )
        super().__init__(feed, output, schema)

    def source(self, batch_files: MicroBatchFiles) -> DataFrame:
        return batch_files.reports().filter(all_not_null("vid"))

    def changes(self, batch: DataFrame, batch_id: int) -> DataFrame:
        # max(struct) would make each task buffer and sort all of its input. Group by the high bits
        # and rank by the packed low bits first, which keeps only one row per group.
        high_time = F.shiftright("time_s", self._TIME_BITS)
        high_seq = F.shiftright("seq", self._SEQ_BITS)
        low_time = F.zeroifnull(F.pmod(as_long("time_s"), 2**self._TIME_BITS))
        low_seq = F.zeroifnull(F.pmod("seq", 2**self._SEQ_BITS))
        ranked = batch.withColumn(
            "recency", F.shiftleft(low_time, self._SEQ_BITS) + low_seq
        )
        candidates = ranked.groupBy("vid", high_time, high_seq).agg(
            *(F.max_by(name, "recency").alias(name) for name in self._REPORT),
            report_count(),
        )
        return self.combine(candidates)

    def combine(self, df: DataFrame) -> DataFrame:
        report = F.struct(*self._REPORT)
        latest_reports = df.groupBy("vid").agg(
            F.max(report).alias("report"), F.sum("n_reports").alias("n_reports")
        )
        return latest_reports.select("vid", "report.*", "n_reports")


class ExpresswayVisits(LiveTable):
    """Sessionises reports into visits per vehicle and expressway, split at gaps over five minutes.

    A late report that bridges a gap merges the adjacent visits. Stored visits are split at midnight
    to keep days independent, and are merged again on read.
    """

    _MAX_GAP_S = FIVE_MINUTES

    def __init__(self, feed: Feed, output: str | None = None):
        schema = "vid bigint, xway int, start_time int, end_time int, n_reports bigint, top_speed int"
        super().__init__(feed, output, schema)

    def source(self, batch_files: MicroBatchFiles) -> DataFrame:
        valid_reports = batch_files.reports().filter(all_not_null("vid", "xway"))
        return valid_reports.select("vid", "xway", "time_s", "spd")

    def changes(self, batch: DataFrame, batch_id: int) -> DataFrame:
        # Reports in a period no longer than the session gap belong to one visit. Pre-aggregating
        # by period caps a vehicle at 288 rows a day per expressway, however many reports it sends.
        periods = batch.groupBy(
            "vid", "xway", period_start(self._MAX_GAP_S).alias("period")
        ).agg(
            F.min("time_s").alias("start_time"),
            F.max("time_s").alias("end_time"),
            report_count(),
            F.max("spd").alias("top_speed"),
        )
        return self.combine(periods)

    def combine(self, df: DataFrame) -> DataFrame:
        return self._joined(df.select("*", day_start("start_time")), "day_start")

    def result(self) -> DataFrame:
        return self._joined(self.table.read())

    def _joined(self, partial_visits: DataFrame, *extra_keys: str) -> DataFrame:
        # Add half a second so that sessions separated by exactly the maximum gap still overlap.
        window_s = as_long("end_time") - F.col("start_time") + (self._MAX_GAP_S + 0.5)
        session = F.session_window(
            F.timestamp_seconds("start_time"), F.make_interval(secs=window_s)
        )
        visits = partial_visits.groupBy("vid", "xway", *extra_keys, session).agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            F.sum("n_reports").alias("n_reports"),
            F.max("top_speed").alias("top_speed"),
        )
        return visits.drop("session_window", *extra_keys)


class EntryExitMatch(LiveTable):
    """Matches each entry to the vehicle's next exit from the same carriageway within two hours.

    The table stores each day's entries together with their candidate exits, so an exit can arrive
    before its entry or replace an existing match later. Entries that are still unmatched when the
    input ends are published with a null exit.
    """

    _JOURNEY = ("day_start", "vid", *CARRIAGEWAY_KEYS)
    _MATCH = "entry_seq bigint, vid bigint, entry_time int, entry_seg int, exit_time int, exit_seg int"

    def __init__(self, feed: Feed, output: str | None = None):
        schema = (
            "day_start bigint, vid bigint, xway int, dir int, lane int, seq bigint, time_s int, "
            "seg int, exit_time int, exit_seg int"
        )
        super().__init__(feed, output, schema)
        self._unmatched = AppendLog(
            feed.spark, f"{self.table.path}/unmatched", self._MATCH
        )

    def source(self, batch_files: MicroBatchFiles) -> DataFrame:
        on_ramp = on_entry_lane() | on_exit_lane()
        return (
            batch_files.reports()
            .filter(on_ramp & all_not_null("vid", *SEGMENT_KEYS))
            .drop("spd", "pos")
        )

    def changes(self, batch: DataFrame, batch_id: int) -> DataFrame:
        earliest_entry = as_long("time_s") - F.when(
            on_exit_lane(), MAX_JOURNEY_S
        ).otherwise(0)
        days = periods_covering(DAY, earliest_entry, "time_s")
        incoming = batch.withColumn("day_start", F.explode(days)).withColumn(
            "is_new", F.lit(True)
        )
        existing = self.combine(
            with_keys_of(incoming, self.table.before(batch_id), self._JOURNEY)
        )
        existing = existing.withColumnRenamed("exit_time", "known_exit_time").drop(
            "exit_seg"
        )
        events = materialize(
            incoming.unionByName(existing, allowMissingColumns=True), "ramps"
        )
        return self._matched(events).filter(
            "is_new OR exit_time IS DISTINCT FROM known_exit_time"
        )

    def combine(self, df: DataFrame) -> DataFrame:
        # A match is only ever replaced by an earlier exit.
        return df.groupBy(*df.drop("exit_time", "exit_seg").columns).agg(
            F.min("exit_time").alias("exit_time"),
            F.min_by("exit_seg", "exit_time").alias("exit_seg"),
        )

    def _matched(self, events: DataFrame) -> DataFrame:
        keys = self._JOURNEY
        # Deduplicate to one row per second and lane, then sort by descending time. Entries sort
        # before exits in the same second, so the last preceding exit is the next strictly later one.
        deduped = events.groupBy(*keys, "time_s", "lane").agg(
            first_by_arrival("seg").alias("seg")
        )
        window_spec = Window.partitionBy(*keys).orderBy(F.desc("time_s"), "lane")
        exit_struct = F.struct(
            F.col("time_s").alias("exit_time"), F.col("seg").alias("exit_seg")
        )
        next_exit = F.last(F.when(on_exit_lane(), exit_struct), ignorenulls=True).over(
            window_spec
        )
        matches = (
            deduped.withColumn("next", next_exit)
            .filter(on_entry_lane())
            .filter(as_long("next.exit_time") - F.col("time_s") <= MAX_JOURNEY_S)
            .select(*keys, "time_s", "lane", "next.*")
        )
        return events.join(matches, [*keys, "time_s", "lane"], "left")

    def waiting(self) -> DataFrame:
        """Return the entries not yet matched to an exit."""
        return self._entries().filter(F.col("exit_time").isNull())

    def flush(self, batch_id: int) -> None:
        self._unmatched.append(self.waiting(), batch_id)

    def result(self) -> DataFrame:
        return (
            self._entries()
            .filter(all_not_null("exit_time"))
            .unionByName(self._unmatched.read())
        )

    def _entries(self) -> DataFrame:
        entries = self.table.read().filter(on_entry_lane())
        return entries.select(
            F.col("seq").alias("entry_seq"),
            "vid",
            F.col("time_s").alias("entry_time"),
            F.col("seg").alias("entry_seg"),
            "exit_time",
            "exit_seg",
        )


def stream_rolling_segment_speed_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return the rolling five-minute speeds for the live traffic map."""
    return replay(read_reports(spark, data_dir), RollingSegmentSpeed).result()


def stream_vehicle_last_position_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return each vehicle's latest known position."""
    return replay(read_reports(spark, data_dir), LastPositions).result()


def stream_expressway_visits_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return the visits for each vehicle and expressway."""
    return replay(read_reports(spark, data_dir), ExpresswayVisits).result()


def stream_entry_exit_match_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return each entry with its matching exit, if any."""
    return replay(read_reports(spark, data_dir), EntryExitMatch).result()
