"""Detect stopped vehicles and sustained speeding from each vehicle's consecutive reports.

A report counts only if it is newer than all previous reports from its vehicle, which excludes
duplicate and out-of-order reports. Per-vehicle state is stored as report-shaped rows, so it is
simply unioned with the next batch containing that vehicle, where it comes first in arrival order.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanewise.domain import GENERAL_SPEED_LIMIT
from lanewise.functions.arithmetic import as_long, truncating_div
from lanewise.functions.predicates import all_not_null
from lanewise.operators.sequences import (
    filter_in_order,
    span_arrival_window,
    in_own_span,
    sessionize,
)
from lanewise.plans.safety import LOCATION_KEY, STOP_GAP_S, STOP_REPORTS
from lanewise.sinks.batches import AppendLog
from lanewise.sources.tables import read_reports
from lanewise.storage import materialize
from lanewise.streaming.job import MicroBatchFiles, MicroBatchJob, Feed
from lanewise.streaming.memory import VehicleStateStore
from lanewise.streaming.replay import replay


class StoppedVehicleAlerts(MicroBatchJob):
    """Emits one alert on the fourth consecutive report from one location, regardless of speed.

    Identifying the fourth report needs only the four before it, so no more are kept in state.
    """

    def __init__(self, feed: Feed, output: str | None = None):
        schema = (
            "alert_seq bigint, vid bigint, xway int, dir int, lane int, pos int, since_time int, "
            "alert_time int"
        )
        self._alerts = AppendLog(feed.spark, output or feed.folder("alerts"), schema)
        state_schema = "seq bigint, time_s int, xway int, dir int, lane int, pos int"
        self._memory = VehicleStateStore(feed, "spots", state_schema)
        super().__init__(feed, self._alerts.path)

    def source(self, files: MicroBatchFiles) -> DataFrame:
        valid_reports = files.reports().filter(all_not_null("vid", *LOCATION_KEY))
        return valid_reports.select("seq", "time_s", "vid", *LOCATION_KEY)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        state = self._memory.recall(batch_id, batch).withColumn("is_new", F.lit(False))
        reports = batch.withColumn("is_new", F.lit(True)).unionByName(state)
        flagged = materialize(
            self._judged(reports).filter("alerts OR is_remembered"), "spots"
        )
        renames = {"seq": "alert_seq", "time_s": "alert_time"}
        self._alerts.append(
            flagged.filter("alerts").withColumnsRenamed(renames), batch_id
        )
        self._memory.remember(flagged.filter("is_remembered"), batch_id)

    def result(self) -> DataFrame:
        return self._alerts.read()

    @staticmethod
    def _judged(reports: DataFrame) -> DataFrame:
        window = span_arrival_window()
        location = F.struct(*LOCATION_KEY)
        run_start = F.col("since_time")
        gap_s = as_long("time_s") - F.lag("time_s").over(window)
        is_stationary = location.eqNullSafe(F.lag(location).over(window)) & (
            gap_s <= STOP_GAP_S
        )
        reaches_threshold = F.lag("time_s", STOP_REPORTS - 1).over(window) == run_start
        lookahead_window = window.rowsBetween(Window.currentRow, STOP_REPORTS - 1)
        latest_run_start = F.max(F.when(F.col("is_latest"), run_start)).over(
            lookahead_window
        )
        return (
            filter_in_order(reports, lookback_s=STOP_REPORTS * STOP_GAP_S)
            .withColumn(
                "since_time",
                F.max(F.when(~is_stationary, F.col("time_s"))).over(window),
            )
            .withColumn("alerts", reaches_threshold & in_own_span() & F.col("is_new"))
            .withColumn("is_remembered", run_start == latest_run_start)
        )


class SpeedingEpisodes(MicroBatchJob):
    """Appends each episode of three or more speeding reports once a report or end of input ends it.

    A vehicle's open session, speeding or not, is kept in state as its last report plus totals.
    """

    _MIN_REPORTS = 3
    _MAX_GAP_S = 90

    def __init__(
        self,
        feed: Feed,
        output: str | None = None,
        speed_limit: int = GENERAL_SPEED_LIMIT,
    ):
        schema = (
            "vid bigint, start_time int, end_time int, n_reports bigint, top_speed int, "
            "avg_speed bigint"
        )
        self._speed_limit = speed_limit
        self._episodes = AppendLog(
            feed.spark, output or feed.folder("episodes"), schema
        )
        state_schema = "seq bigint, end_time int, since int, n_reports bigint, speed_sum bigint, top_speed int"
        self._memory = VehicleStateStore(feed, "spells", state_schema)
        super().__init__(feed, self._episodes.path, parameters=speed_limit)

    def source(self, files: MicroBatchFiles) -> DataFrame:
        reports = files.reports().filter(all_not_null("vid", "spd"))
        totals = [
            "time_s AS since",
            "1 AS n_reports",
            "spd AS speed_sum",
            "spd AS top_speed",
        ]
        return reports.selectExpr("vid", "seq", "time_s", *totals)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        state = self._memory.recall(batch_id, batch).withColumnRenamed(
            "end_time", "time_s"
        )
        sessions = sessionize(
            filter_in_order(batch.unionByName(state)),
            ["vid"],
            max_gap_s=self._MAX_GAP_S,
            linked=lambda previous, current: self._is_fast(previous)
            == self._is_fast(current),
            ends=["top_speed"],
            totals={
                "since": F.min,
                "seq": F.max,
                "speed_sum": F.sum,
                "top_speed": F.max,
                "is_latest": F.max,
            },
            keep=self._is_episode() | F.col("is_latest"),
        )
        sessions = materialize(sessions, "spells")
        self._publish(sessions.filter("NOT is_latest"), batch_id)
        self._memory.remember(sessions.filter("is_latest"), batch_id)

    def flush(self, batch_id: int) -> None:
        self._publish(self._memory.recall(batch_id), batch_id)

    def result(self) -> DataFrame:
        return self._episodes.read()

    def _is_fast(self, report: Column) -> Column:
        return report["top_speed"] > self._speed_limit

    def _is_episode(self) -> Column:
        return (F.col("top_speed") > self._speed_limit) & (
            F.col("n_reports") >= self._MIN_REPORTS
        )

    def _publish(self, closed_sessions: DataFrame, batch_id: int) -> None:
        episodes = closed_sessions.filter(self._is_episode()).withColumns(
            {
                "start_time": F.col("since"),
                "avg_speed": truncating_div("speed_sum", "n_reports"),
            }
        )
        self._episodes.append(episodes, batch_id)


def stream_stopped_vehicle_alerts_query(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Replay the feed and return the stopped-vehicle alerts."""
    return replay(read_reports(spark, data_dir), StoppedVehicleAlerts).result()


def stream_speeding_episodes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return the episodes of sustained speeding."""
    return replay(read_reports(spark, data_dir), SpeedingEpisodes).result()
