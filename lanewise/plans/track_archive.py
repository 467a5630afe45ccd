"""Compress vehicle tracks to the fewest reports needed to interpolate positions within a tolerance.

Positions between two retained reports are linearly interpolated, assuming constant speed. Two
reports are connected by an edge if the line between them is within tolerance of all intermediate
reports. The shortest path over these edges gives the minimal set of reports for a run (Imai and
Iri, "Polygonal approximations of a curve", 1988).

Runs longer than a day are processed in one-day chunks, which caps each group at 86,400 reports.
This retains at most two extra reports per day.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.domain import CARRIAGEWAY_KEYS
from lanewise.functions.arithmetic import as_long, truncating_div
from lanewise.functions.clock import DAY, FIVE_MINUTES, period_start, periods_covering
from lanewise.functions.predicates import all_not_null, fields_equal
from lanewise.operators.sequences import one_per_second, sessionize
from lanewise.sinks.files import store
from lanewise.sources.tables import read_reports

TOLERANCE_FEET = 100
MAX_GAP_S = 120


def simplify_tracks(
    times: np.ndarray, positions: np.ndarray, lengths: np.ndarray, tolerance: int
) -> np.ndarray:
    """Return a boolean mask of the points to keep in concatenated tracks of the given ``lengths``.

    Runs a vectorized breadth-first search over all tracks. Scanning forward from a point narrows
    the range of speeds that keep every intermediate point within tolerance, and stops when that
    range is empty.
    """
    ends = np.cumsum(lengths) - 1
    track_end = np.repeat(ends, lengths)
    frontier = ends - lengths + 1
    parent = np.full(len(times), -1)
    parent[frontier] = frontier
    while len(frontier := frontier[parent[track_end[frontier]] < 0]):
        start, end, next_frontier = frontier, frontier + 1, []
        min_speed, max_speed = np.full(len(start), -np.inf), np.full(len(start), np.inf)
        while len(start):
            dx = positions[end] - positions[start]
            dt = times[end] - times[start]
            is_new = (min_speed <= dx / dt) & (dx / dt <= max_speed) & (parent[end] < 0)
            parent[end[is_new]] = start[is_new]
            next_frontier.append(end[is_new])
            min_speed = np.maximum(min_speed, (dx - tolerance) / dt)
            max_speed = np.minimum(max_speed, (dx + tolerance) / dt)
            is_active = (min_speed <= max_speed) & (end < track_end[end])
            start, end, min_speed, max_speed = (
                a[is_active] for a in (start, end + 1, min_speed, max_speed)
            )
        frontier = np.concatenate(next_frontier)

    keep_mask = np.zeros(len(times), bool)
    while len(ends := ends[~keep_mask[ends]]):
        keep_mask[ends] = True
        ends = parent[ends]
    return keep_mask


def _with_run_start(reports: DataFrame) -> DataFrame:
    """Add ``run_start`` with a range join to each vehicle's runs, using five-minute bins."""
    runs = sessionize(
        reports,
        ["vid"],
        max_gap_s=MAX_GAP_S,
        linked=lambda prev, curr: fields_equal(prev, curr, *CARRIAGEWAY_KEYS),
        ends=CARRIAGEWAY_KEYS,
    )
    period = F.explode(periods_covering(FIVE_MINUTES, "start_time", "end_time")).alias(
        "period"
    )
    run_periods = runs.select(
        "vid", F.col("start_time").alias("run_start"), "end_time", period
    )
    return (
        reports.withColumn("period", period_start(FIVE_MINUTES))
        .join(run_periods, ["vid", "period"])
        .filter(F.col("time_s").between(F.col("run_start"), F.col("end_time")))
    )


def compress_vehicle_tracks(
    reports: DataFrame, tolerance_feet: int = TOLERANCE_FEET
) -> DataFrame:
    """Keep the reports needed to linearly interpolate all others within ``tolerance_feet``.

    A run is a vehicle's reports on one carriageway with gaps of at most two minutes; ``run_start``
    is the time of its first report. Reports are deduplicated per vehicle and second, keeping the
    first to arrive.
    """

    @F.arrow_udf("array<boolean>")
    def compute_keep_mask(times: pa.Array, positions: pa.Array) -> pa.Array:
        lengths = times.value_lengths().to_numpy()
        points = (
            values.flatten().to_numpy().astype(np.int64)
            for values in (times, positions)
        )
        keep_mask = simplify_tracks(*points, lengths, tolerance_feet)
        return pa.ListArray.from_arrays(np.r_[0, np.cumsum(lengths)], keep_mask)

    valid_reports = reports.filter(all_not_null("vid", *CARRIAGEWAY_KEYS, "pos"))
    run_day = truncating_div(as_long("time_s") - F.col("run_start"), DAY)
    return (
        _with_run_start(one_per_second(valid_reports, "seq", *CARRIAGEWAY_KEYS, "pos"))
        .groupBy("vid", "run_start", *CARRIAGEWAY_KEYS, run_day)
        .agg(
            F.sort_array(F.collect_list(F.struct("time_s", "pos", "seq"))).alias(
                "track"
            )
        )
        .withColumn("kept", compute_keep_mask("track.time_s", "track.pos"))
        .select("*", F.inline(F.filter("track", lambda _, i: F.col("kept")[i])))
        .select("seq", "vid", "run_start", "time_s", *CARRIAGEWAY_KEYS, "pos")
    )


def compress_vehicle_tracks_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the track archive, compressed with a tolerance of 100 feet."""
    return store(
        compress_vehicle_tracks(read_reports(spark, data_dir)), "track-archive"
    )
