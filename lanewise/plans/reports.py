"""The standard reports: exit-lane volume, speeding, vehicle averages and the fastest vehicle.

They work on batch and streaming DataFrames of typed reports with any sortable ``seq``. Counts are
of reports, not of vehicles, and "first" always refers to arrival order. Unless ``by`` includes
``xway``, all expressways are aggregated together and each row takes its first report's ``xway``.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.domain import EXIT_LANE, SpeedZone
from lanewise.functions.aggregates import top_ranked_row, first_by_arrival
from lanewise.functions.arithmetic import truncating_div
from lanewise.functions.clock import HOUR
from lanewise.functions.predicates import on_segment, all_not_null, speeding_in
from lanewise.operators.id_lists import (
    arrival_bucket,
    wrap_in_brackets,
    concat_in_arrival_order,
)
from lanewise.operators.windows import assign_windows, group_by_window
from lanewise.sources.tables import column_names


def to_partial_aggregates(reports: DataFrame) -> DataFrame:
    """Convert each report to a partial aggregate, with whichever totals its columns support.

    A partial aggregate summarises a subset of one window's reports. It has the ``seq``, ``time_s``
    and ``xway`` of the first report, and the totals ``n_reports``, ``speed_sum`` and ``vids``.
    """
    totals = {"n_reports": F.lit(1)}
    if "spd" in reports.columns:
        totals["speed_sum"] = F.col("spd")
    if "vid" in reports.columns:
        totals["vids"] = F.col("vid").cast("string")
    return reports.withColumns(totals)


def _common_merge_aggregates(by: Sequence[str]) -> list[Column]:
    """Return the aggregate expressions shared by every merge of partial aggregates."""
    first_values = (
        first_by_arrival(name).alias(name)
        for name in ("time_s", "xway")
        if name not in by
    )
    return [
        F.min("seq").alias("seq"),
        *first_values,
        F.sum("n_reports").alias("n_reports"),
    ]


def build_vehicle_list_chunks(partials: DataFrame, *by: str) -> DataFrame:
    """Merge partial aggregates into one vehicle list chunk per window and arrival bucket."""
    buckets = group_by_window(partials, *by, arrival_bucket(partials))
    return buckets.agg(
        *_common_merge_aggregates(by), concat_in_arrival_order("vids")
    ).drop("stretch")


def merge_vehicle_list_chunks(chunks: DataFrame, *by: str) -> DataFrame:
    """Merge each window's chunks into ``first_time``, ``xway``, ``n_reports`` and ``vids``."""
    vehicle_lists = group_by_window(chunks, *by).agg(
        *_common_merge_aggregates(by), concat_in_arrival_order("vids")
    )
    return vehicle_lists.withColumn("vids", wrap_in_brackets("vids")).withColumnRenamed(
        "time_s", "first_time"
    )


def aggregate_speed_totals(partials: DataFrame, *by: str) -> DataFrame:
    """Merge partial aggregates into speed totals per vehicle and window."""
    speed_sum = F.sum("speed_sum").alias("speed_sum")
    return group_by_window(partials, "vid", *by).agg(
        *_common_merge_aggregates(by), speed_sum
    )


def compute_vehicle_averages(totals: DataFrame) -> DataFrame:
    """Derive ``first_time`` and the truncated ``avg_speed`` from :func:`aggregate_speed_totals`."""
    averages = totals.withColumn("avg_speed", truncating_div("speed_sum", "n_reports"))
    return averages.withColumnRenamed("time_s", "first_time")


def speed_ranking_order() -> list[Column]:
    """Return sort keys for descending average speed, breaking ties by ``first_time``, then id."""
    return [-F.col("avg_speed"), F.col("first_time"), F.col("vid")]


@dataclass(frozen=True, kw_only=True)
class WindowReport(ABC):
    """Base class for tumbling-window reports, with steps shared by batch and streaming jobs.

    Partial aggregates can be merged repeatedly, so a streaming job can keep a window's state across
    micro-batches without retaining its raw reports.
    """

    window_s: int = HOUR

    # Required fields of an input line, and output schemas keyed by result name.
    fields: ClassVar[tuple[str, ...]]
    schemas: ClassVar[dict[str, str]]

    def __post_init__(self):
        if self.window_s <= 0:
            raise ValueError(
                f"a window must last at least a second, not {self.window_s}"
            )

    @abstractmethod
    def matches(self) -> Column:
        """Return the predicate that selects the reports to aggregate."""

    @abstractmethod
    def merge(self, partials: DataFrame, *by: str) -> DataFrame:
        """Merge partial aggregates into fewer rows without changing the final results."""

    @abstractmethod
    def finish(self, partials: DataFrame, *by: str) -> dict[str, DataFrame]:
        """Compute each final result, with at least its schema's columns and ``window_start``."""

    def columns(self, result: str) -> list[str]:
        """Return the column names of a result."""
        return column_names(self.schemas[result])

    def tally(
        self, matching_reports: DataFrame, *by: str, allowance_s: int = 0
    ) -> DataFrame:
        """Assign matching reports to windows and reduce them to partial aggregates."""
        return self.merge(
            to_partial_aggregates(
                assign_windows(matching_reports, self.window_s, allowance_s)
            ),
            *by,
        )

    def evaluate(
        self, reports: DataFrame, by: Sequence[str] = (), with_window: bool = False
    ) -> dict[str, DataFrame]:
        """Compute all results, using ``by`` as additional grouping keys.

        ``with_window`` adds ``window_start`` as the first column.
        """
        partials = self.tally(reports.filter(self.matches()), *by)
        results = {}
        for name, df in self.finish(partials, *by).items():
            keys = [key for key in by if key not in self.columns(name)]
            window_cols = ["window_start"] if with_window else []
            results[name] = df.select(*window_cols, *keys, *self.columns(name))
        return results


@dataclass(frozen=True, kw_only=True)
class ExitLaneVolume(WindowReport):
    """The number of reports from exit ramps in each window."""

    lane: int = EXIT_LANE

    fields = ("time_s", "xway", "lane")
    schemas = {"volume": "first_time int, xway int, lane int, n_reports bigint"}

    def matches(self) -> Column:
        return F.col("lane") == self.lane

    def merge(self, partials: DataFrame, *by: str) -> DataFrame:
        return group_by_window(partials, *by).agg(*_common_merge_aggregates(by))

    def finish(self, partials: DataFrame, *by: str) -> dict[str, DataFrame]:
        volume = partials.withColumnRenamed("time_s", "first_time")
        return {"volume": volume.withColumn("lane", F.lit(self.lane))}


@dataclass(frozen=True, kw_only=True)
class SpeedingReport(WindowReport):
    """The number of reports over a zone's speed limit in each window, with their vehicle ids."""

    zone: SpeedZone

    fields = ("time_s", "vid", "spd", "xway", "dir", "seg")
    schemas = {"speeding": "first_time int, xway int, n_reports bigint, vids string"}

    def matches(self) -> Column:
        return speeding_in(self.zone) & all_not_null("vid")

    def merge(self, partials: DataFrame, *by: str) -> DataFrame:
        return build_vehicle_list_chunks(partials, *by)

    def finish(self, partials: DataFrame, *by: str) -> dict[str, DataFrame]:
        return {"speeding": merge_vehicle_list_chunks(partials, *by)}


@dataclass(frozen=True, kw_only=True)
class SegmentSpeed(WindowReport):
    """Each vehicle's average speed on a segment per window, and each window's fastest vehicle."""

    segment: int

    fields = ("time_s", "vid", "spd", "xway", "seg")
    schemas = dict.fromkeys(
        ["average", "fastest"], "vid int, xway int, avg_speed bigint"
    )

    def matches(self) -> Column:
        return on_segment(self.segment) & all_not_null("vid", "spd")

    def merge(self, partials: DataFrame, *by: str) -> DataFrame:
        return aggregate_speed_totals(partials, *by)

    def finish(self, partials: DataFrame, *by: str) -> dict[str, DataFrame]:
        averages = compute_vehicle_averages(partials)
        value_cols = [name for name in self.columns("fastest") if name not in by]
        top_row = top_ranked_row(value_cols, speed_ranking_order())
        fastest = group_by_window(averages, *by).agg(top_row.alias("winner"))
        return {
            "average": averages,
            "fastest": fastest.select("window_start", *by, "winner.*"),
        }


def exit_lane_volume(
    reports: DataFrame,
    *,
    window_s: int = HOUR,
    lane: int = EXIT_LANE,
    by: Sequence[str] = (),
    with_window: bool = False,
) -> DataFrame:
    """Return ``first_time``, ``xway``, ``lane`` and ``n_reports`` for each window with exits."""
    return ExitLaneVolume(window_s=window_s, lane=lane).evaluate(
        reports, by, with_window
    )["volume"]


def speeding_report(
    reports: DataFrame,
    zone: SpeedZone,
    *,
    window_s: int,
    by: Sequence[str] = (),
    with_window: bool = False,
) -> DataFrame:
    """Return ``first_time``, ``xway``, ``n_reports`` and ``vids`` for each window with speeding."""
    report = SpeedingReport(window_s=window_s, zone=zone)
    return report.evaluate(reports, by, with_window)["speeding"]


def vehicle_avg_speed(
    reports: DataFrame,
    segment: int,
    *,
    window_s: int = HOUR,
    by: Sequence[str] = (),
    with_window: bool = False,
) -> DataFrame:
    """Return ``vid``, ``xway`` and ``avg_speed`` for each vehicle and window on the segment."""
    report = SegmentSpeed(window_s=window_s, segment=segment)
    return report.evaluate(reports, by, with_window)["average"]


def fastest_vehicle(
    reports: DataFrame,
    segment: int,
    *,
    window_s: int = HOUR,
    by: Sequence[str] = (),
    with_window: bool = False,
) -> DataFrame:
    """Return each window's row of :func:`vehicle_avg_speed` with the highest truncated average."""
    report = SegmentSpeed(window_s=window_s, segment=segment)
    return report.evaluate(reports, by, with_window)["fastest"]


def labelled_union(results: dict[str, DataFrame]) -> DataFrame:
    """Union results that share a schema, labelling each by name in a leading ``result`` column."""
    labelled = (
        df.select(F.lit(name).alias("result"), "*") for name, df in results.items()
    )
    return reduce(lambda acc, df: acc.unionByName(df), labelled)
