"""Tests for the standard reports on DataFrame input."""

from collections import defaultdict
from operator import itemgetter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lanewise.domain import SpeedZone
from lanewise.operators.windows import group_by_tumbling_window
from lanewise.plans.reports import (
    exit_lane_volume,
    fastest_vehicle,
    speeding_report,
    vehicle_avg_speed,
)
from tests import worked_example as example
from tests.support import assert_rows, make_reports_df, report, table


@pytest.fixture(params=[1, 5], ids=["in order", "scattered"])
def reports(spark, request):
    return table(spark, "position_reports", example.REPORTS).repartition(request.param)


def test_exit_lane_volume(reports):
    assert_rows(exit_lane_volume(reports), example.EXIT_VOLUME)


def test_speeding_report(reports):
    assert_rows(
        speeding_report(reports, example.ZONE, window_s=example.WINDOW_S),
        example.SPEEDING,
    )


def test_vehicle_avg_speed(reports):
    assert_rows(vehicle_avg_speed(reports, example.SEGMENT), example.AVERAGES)


def test_fastest_vehicle(reports):
    assert_rows(fastest_vehicle(reports, example.SEGMENT), example.FASTEST)


def test_reports_support_extra_grouping_keys_and_window_column(reports):
    by_direction = exit_lane_volume(
        reports, window_s=7200, by=["dir"], with_window=True
    )
    assert by_direction.columns[:2] == ["window_start", "dir"]
    expected = [(0, 0, 5, 1, 4, 3), (0, 1, 3599, 0, 4, 2), (7200, 0, 10900, 1, 4, 1)]
    assert_rows(by_direction, expected)

    by_expressway = fastest_vehicle(
        reports.where("time_s < 3600"), example.SEGMENT, by=["xway"]
    )
    assert_rows(by_expressway, [(7, 1, 90), (5, 2, 90), (2, 0, 40)])


def test_tumbling_windows_support_apply_in_pandas(reports):
    def compute_speed_range(pdf):
        return pdf.head(1)[["window_start"]].assign(
            spread=pdf.spd.max() - pdf.spd.min()
        )

    spreads = group_by_tumbling_window(reports, 3600).applyInPandas(
        compute_speed_range, "window_start long, spread int"
    )
    assert_rows(spreads, [(0, 59), (3600, 10), (10800, 0)])


def test_reversed_zone_bounds_return_no_rows(reports):
    assert speeding_report(reports, SpeedZone(80, 12, 10), window_s=60).isEmpty()


def test_window_length_must_be_positive(reports):
    with pytest.raises(ValueError, match="at least a second"):
        speeding_report(reports, example.ZONE, window_s=0)


def test_averages_are_truncated_toward_zero_and_do_not_overflow(spark):
    speeds = {1: [-1, -2], 2: [2**31 - 1] * 3}
    reports_df = make_reports_df(
        spark, [report(0, vid=vid, spd=spd) for vid in speeds for spd in speeds[vid]]
    )
    assert_rows(vehicle_avg_speed(reports_df, 10), [(1, 0, -1), (2, 0, 2**31 - 1)])


def test_vehicle_list_preserves_arrival_order_across_large_seq_gaps(spark):
    seqs = [-(2**40), -1, 0, 5, 2**22, 2**23 + 1, 2**62]
    reports_df = make_reports_df(
        spark, [report(0, seq=seq, vid=9 - n, spd=99) for n, seq in enumerate(seqs)]
    )
    result = speeding_report(reports_df.repartition(3), example.ZONE, window_s=60)
    assert_rows(result, [(0, 0, 7, "[9-8-7-6-5-4-3]")])


random_reports = st.lists(
    st.builds(
        report,
        st.integers(-100, 100),
        vid=st.integers(0, 3),
        spd=st.integers(79, 83),
        xway=st.integers(0, 2),
    ),
    min_size=10,
    max_size=40,
)


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups.values()


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(rows=random_reports, window_s=st.integers(1, 120))
def test_reports_match_reference_implementation(spark, rows, window_s):
    expected_speeding, expected_fastest = [], []
    get_tiebreak_fields = itemgetter("time_s", "vid", "xway")
    for window_rows in group_rows(rows, lambda row: row["time_s"] // window_s):
        if violations := [
            row for row in window_rows if row["spd"] > example.ZONE.speed_limit
        ]:
            vids = "-".join(str(row["vid"]) for row in violations)
            expected_speeding.append(
                (
                    violations[0]["time_s"],
                    violations[0]["xway"],
                    len(violations),
                    f"[{vids}]",
                )
            )
        negated_avg_speed, _, vid, xway = min(
            (
                -(sum(row["spd"] for row in vehicle_rows) // len(vehicle_rows)),
                *get_tiebreak_fields(vehicle_rows[0]),
            )
            for vehicle_rows in group_rows(window_rows, lambda row: row["vid"])
        )
        expected_fastest.append((vid, xway, -negated_avg_speed))

    reports_df = make_reports_df(spark, rows).repartition(3)
    assert_rows(
        speeding_report(reports_df, example.ZONE, window_s=window_s), expected_speeding
    )
    assert_rows(
        fastest_vehicle(reports_df, example.SEGMENT, window_s=window_s),
        expected_fastest,
    )
