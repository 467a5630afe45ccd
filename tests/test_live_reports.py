"""Tests for the standard reports on a streaming feed. The malformed lines are synthetic."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from lanewise.plans.reports import ExitLaneVolume, fastest_vehicle
from lanewise.sources.tables import SCHEMAS
from lanewise.streaming.reports import (
    ClosedHours,
    live_exit_lane_volume,
    live_segment_speed,
    live_speeding_report,
)
from lanewise.streaming.watermarked import WatermarkedReport
from tests import worked_example as example
from tests.support import assert_rows, report, read_text_lines


def make_exit_line(time_s):
    return f"{time_s},1,50,0,4,0,10,53000"


def test_emits_windows_on_close_and_flushes_last_at_end_of_input(inbox, tmp_path):
    output = tmp_path / "out"

    def make_job():
        return live_speeding_report(
            inbox.feed, example.WINDOW_S, example.ZONE, str(output)
        )

    inbox.add_lines(*example.LINES[:2])
    inbox.add_lines(*example.LINES[2:7])
    make_job().catch_up()
    assert read_text_lines(output) == []

    inbox.add_lines(*example.LINES[7:])
    make_job().catch_up()
    assert read_text_lines(output) == ["5,1,4,[7-3-7-8]"]

    make_job().finish()
    make_job().finish()
    assert read_text_lines(output) == ["5,1,4,[7-3-7-8]", "60,2,1,[9]"]
    with pytest.raises(RuntimeError, match="has ended"):
        make_job().catch_up()


@pytest.mark.parametrize("lines_per_batch", [1, 3, 5])
def test_lateness_does_not_depend_on_batch_size(inbox, tmp_path, lines_per_batch):
    lines = [make_exit_line(time_s) for time_s in (100, 50, 7300, 20, 3700)]
    for start in range(0, len(lines), lines_per_batch):
        inbox.add_lines(*lines[start : start + lines_per_batch])
    job = live_exit_lane_volume(inbox.feed, str(tmp_path / "out"))
    job.finish()
    assert_rows(job.result(), [(100, 0, 4, 2), (7300, 0, 4, 1)])
    assert job.n_late() == 2


@pytest.mark.parametrize("age_step", [0, 1], ids=["equal times", "reversed times"])
def test_backlog_is_processed_in_order_regardless_of_mtime(inbox, tmp_path, age_step):
    hours = range(0, 6 * 3600, 3600)
    for time_s in hours:
        inbox.add_lines(make_exit_line(time_s))
    for n, file in enumerate(sorted(inbox.folder.iterdir())):
        os.utime(file, (1e9 - n * age_step,) * 2)
    job = live_exit_lane_volume(inbox.feed, str(tmp_path / "out"))
    job.finish()
    assert read_text_lines(tmp_path / "out") == [f"{time_s},0,4,1" for time_s in hours]


def test_only_valid_matching_lines_advance_event_time(inbox, tmp_path):
    inbox.add_lines(make_exit_line(10))
    inbox.add_lines("9000,1,50,0,1,0,10,53000", "9000,1,50,?,4,0,10,53000")
    inbox.add_lines(make_exit_line(20))
    job = live_exit_lane_volume(inbox.feed, str(tmp_path / "out"))
    job.finish()
    assert_rows(job.result(), [(10, 0, 4, 2)])
    assert_rows(job.quarantine.read().select("line"), [("9000,1,50,?,4,0,10,53000",)])


def test_strict_job_fails_on_rejected_line(inbox, tmp_path):
    inbox.add_lines(make_exit_line(10), make_exit_line(4000), "")
    with pytest.raises(StreamingQueryException, match="time_s is empty"):
        live_exit_lane_volume(inbox.feed, str(tmp_path / "out"), strict=True).finish()
    assert not (tmp_path / "out").exists()


def test_new_job_fails_if_output_exists(inbox, tmp_path):
    (tmp_path / "out").mkdir()
    with pytest.raises(FileExistsError):
        live_exit_lane_volume(inbox.feed, str(tmp_path / "out")).catch_up()


def test_checkpoint_cannot_be_reused_with_different_parameters(inbox):
    live_speeding_report(inbox.feed, 60, example.ZONE).catch_up()
    with pytest.raises(ValueError, match="belongs to another job"):
        live_speeding_report(inbox.feed, 300, example.ZONE).catch_up()


def test_output_is_exactly_once_after_failure_between_sink_writes(
    inbox, tmp_path, monkeypatch
):
    def make_job():
        outputs = str(tmp_path / "averages"), str(tmp_path / "fastest")
        return live_segment_speed(inbox.feed, example.SEGMENT, *outputs)

    def fail(*_):
        raise OSError("disk full")

    inbox.add_lines(*example.LINES)
    failing_job = make_job()
    monkeypatch.setattr(failing_job.outputs["fastest"], "append", fail)
    with pytest.raises(StreamingQueryException, match="disk full"):
        failing_job.finish()
    assert read_text_lines(tmp_path / "averages") and not read_text_lines(
        tmp_path / "fastest"
    )

    make_job().finish()
    assert sorted(read_text_lines(tmp_path / "averages")) == example.to_csv_lines(
        example.AVERAGES
    )
    assert sorted(read_text_lines(tmp_path / "fastest")) == example.to_csv_lines(
        example.FASTEST
    )


def test_running_job_does_not_emit_open_hourly_window(inbox):
    inbox.add_reports(report(10, lane=4), report(3600, lane=4), report(20, lane=4))
    inbox.add_reports(report(3700, lane=4), report(9000, lane=None))
    job = ClosedHours(inbox.feed)
    query = job.start(processingTime="100 milliseconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(job.result(), [(0, 1, 2)])

    inbox.add_reports(report(9000, lane=4))
    ClosedHours(inbox.feed).catch_up()
    assert_rows(job.result(), [(0, 1, 2), (3600, 2, 6)])


@pytest.mark.parametrize(("allowance_s", "n_first_hour"), [(0, 1), (600, 2)])
def test_allowed_lateness_keeps_watermarked_window_open(
    inbox, allowance_s, n_first_hour
):
    inbox.add_reports(report(10, lane=4), report(3700, lane=4))
    inbox.add_reports(report(3800, lane=4))
    inbox.add_reports(report(20, lane=4))
    job = WatermarkedReport(
        inbox.feed, ExitLaneVolume(), "volume", allowance_s=allowance_s
    )
    job.finish()
    assert_rows(job.result(), [(0, 10, 0, 4, n_first_hour), (3600, 3700, 0, 4, 2)])


def test_report_functions_accept_streaming_dataframes(spark, inbox, tmp_path):
    inbox.add_reports(report(5, vid=1, spd=70), report(6, vid=2, spd=71), report(3600))
    reports_df = spark.readStream.schema(SCHEMAS["position_reports"]).parquet(
        inbox.feed.path
    )
    writer = fastest_vehicle(reports_df, 10).writeStream.trigger(availableNow=True)
    output = str(tmp_path / "out")
    writer.start(
        output, "parquet", checkpointLocation=inbox.feed.checkpoint
    ).awaitTermination()
    assert_rows(spark.read.parquet(output), [(2, 0, 71)])


@pytest.mark.parametrize(
    ("times", "published", "n_late"),
    [
        ([0, 3599], [], 0),
        ([0, 3599, 3600], [(0, 2)], 0),
        ([10, 10, 10, 10, 999_999], [(10, 4)], 0),
        ([100, 200, 300, 50, 999_999], [(100, 4)], 0),
        ([10, 3700, 20, 999_999], [(10, 2), (3700, 1)], 0),
        ([10, 3700, 3800, 20, 999_999], [(10, 1), (3700, 2)], 1),
    ],
)
def test_watermark_drops_only_reports_counted_as_late(inbox, times, published, n_late):
    for time_s in times:
        inbox.add_reports(report(time_s, lane=4))
    job = WatermarkedReport(inbox.feed, ExitLaneVolume(), "volume", state_partitions=1)
    job.catch_up()
    assert_rows(job.result().select("first_time", "n_reports"), published)
    assert job.n_late() == n_late


def test_late_reports_are_counted_individually_across_restarts(inbox):
    def make_job(allowance_s=60):
        return WatermarkedReport(
            inbox.feed, ExitLaneVolume(), "volume", None, allowance_s, 1
        )

    for times in ([10, 3659], [20, 3660], [30, 30, 40], [50]):
        inbox.add_reports(*(report(time_s, lane=4) for time_s in times))
        make_job().catch_up()
    with pytest.raises(ValueError, match="belongs to another job"):
        make_job(allowance_s=0).catch_up()
    make_job().finish()
    assert_rows(
        make_job().result().select("first_time", "n_reports"), [(10, 2), (3659, 2)]
    )
    assert_rows(make_job().late.read().select("time_s"), [(30,), (30,), (40,), (50,)])
