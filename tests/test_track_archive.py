"""Test track compression against a brute-force reference that uses exact arithmetic."""

import random
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest

from lanewise.plans.track_archive import (
    compress_vehicle_tracks,
    compress_vehicle_tracks_query,
    simplify_tracks,
)
from tests.support import assert_rows, make_reports_df, report, run_sql


def is_within_tolerance(track, start, end):
    (t0, p0), (t1, p1) = track[start], track[end]
    errors = (
        abs((p - p0) * (t1 - t0) - (p1 - p0) * (t - t0)) for t, p in track[start:end]
    )
    return all(error <= 100 * (t1 - t0) for error in errors)


def assert_minimal_points(track, indices):
    min_points = [1]
    for end in range(1, len(track)):
        min_points.append(
            1
            + min(
                min_points[start]
                for start in range(end)
                if is_within_tolerance(track, start, end)
            )
        )
    assert (indices[0], indices[-1], len(indices)) == (
        0,
        len(track) - 1,
        min_points[-1],
    )
    assert all(
        is_within_tolerance(track, *endpoints) for endpoints in pairwise(indices)
    )


def test_simplification_is_minimal_at_tolerance_boundary():
    rng = random.Random(0)
    tracks = [
        [(3 * t, 50 * rng.randint(0, 6)) for t in range(1 + n % 30)] for n in range(200)
    ]
    lengths = np.array(list(map(len, tracks)))
    keep_mask = simplify_tracks(*np.concatenate(tracks).T, lengths, 100)
    for track, mask in zip(tracks, np.split(keep_mask, np.cumsum(lengths))):
        assert_minimal_points(track, np.flatnonzero(mask))


@pytest.mark.parametrize("tables", ["awkward", "sample"])
def test_compression_retains_minimum_reports_per_run(spark, request, tables):
    data_dir = request.getfixturevalue(f"{tables}_dir")
    reports = run_sql(
        data_dir,
        """SELECT DISTINCT ON (vid, time_s) seq, vid, time_s, xway, dir, pos FROM position_reports
           WHERE COLUMNS(['vid', 'xway', 'dir', 'pos']) IS NOT NULL ORDER BY vid, time_s, seq""",
    ).to_pylist()
    runs = defaultdict(list)
    for prev_row, row in pairwise([defaultdict(lambda: None), *reports]):
        is_same_key = all(
            prev_row[field] == row[field] for field in ("vid", "xway", "dir")
        )
        is_same_run = is_same_key and row["time_s"] - prev_row["time_s"] <= 120
        row["run_start"] = prev_row["run_start"] if is_same_run else row["time_s"]
        runs[row["vid"], row["run_start"]].append(row)

    retained = compress_vehicle_tracks_query(spark, data_dir).toArrow().to_pylist()
    retained_by_seq = {row["seq"]: row for row in retained}
    assert sum(retained_by_seq.get(row["seq"]) == row for row in reports) == len(
        retained
    )
    for run in runs.values():
        track = [(row["time_s"], row["pos"]) for row in run]
        assert_minimal_points(
            track, [n for n, row in enumerate(run) if row["seq"] in retained_by_seq]
        )


def test_run_is_split_only_after_a_full_day(spark):
    parked_df = make_reports_df(
        spark, [report(time_s) for time_s in range(80_000, 170_001, 100)]
    )
    archive_df = compress_vehicle_tracks(parked_df).select("run_start", "time_s")
    assert_rows(
        archive_df, [(80_000, time_s) for time_s in (80_000, 166_300, 166_400, 170_000)]
    )
