"""Tests that the streaming source reads every file in order, regardless of mtime or batch size."""

import os
import time
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from lanewise.plans.reports import ExitLaneVolume
from lanewise.streaming.ingestion import LiveIngest
from lanewise.streaming.reports import live_exit_lane_volume
from lanewise.streaming.watermarked import WatermarkedReport
from tests.support import assert_rows, report

HOURS = range(0, 4 * 3600, 3600)


def make_exit_line(time_s):
    return f"{time_s},1,50,0,4,0,10,53000"


def set_descending_mtimes(folder, step_s):
    for n, file in enumerate(sorted(folder.iterdir())):
        os.utime(file, (1e9 - n * step_s,) * 2)


def count_batches(log):
    return len([name for name in os.listdir(log.path) if name.startswith("batch=")])


@pytest.mark.parametrize("limit", [None, 1])
def test_file_with_old_mtime_is_ingested_after_restart(inbox, limit):
    feed = replace(inbox.feed, max_files_per_batch=limit)
    (inbox.folder / "1.csv").write_text(make_exit_line(1))
    LiveIngest(feed).catch_up()
    for name, age_days in [
        ("2 [old]*{a,b}%41.csv", 31),
        ("3.csv", 15_000),
        ("4.csv", 0),
    ]:
        (inbox.folder / name).write_text(make_exit_line(name[0]))
        os.utime(inbox.folder / name, (time.time() - age_days * 86_400,) * 2)
    job = LiveIngest(feed)
    job.finish()
    assert_rows(
        job.reports.read().select("seq", "time_s"), [(n, n) for n in (1, 2, 3, 4)]
    )


@pytest.mark.parametrize(
    ("limit", "step_s", "n_batches"), [(1, 1, 4), (2, 1, 2), (3, 0, 2), (None, 1, 1)]
)
def test_running_job_batches_new_files_in_name_order(
    inbox, tmp_path, limit, step_s, n_batches
):
    source_dir = tmp_path / "watched"
    source_dir.mkdir()
    feed = replace(inbox.feed, path=str(source_dir), max_files_per_batch=limit)
    job = live_exit_lane_volume(feed, str(tmp_path / "out"))
    query = job.start(processingTime="100 milliseconds")
    try:
        query.processAllAvailable()
        for time_s in HOURS:
            inbox.add_lines(make_exit_line(time_s))
        set_descending_mtimes(inbox.folder, step_s)
        inbox.folder.rename(source_dir / "delivery")
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert count_batches(job.quarantine) == n_batches
    job.finish()
    assert_rows(job.result(), [(time_s, 0, 4, 1) for time_s in HOURS])
    assert job.n_late() == 0


def test_watermarked_report_reads_files_in_name_order(inbox):
    for time_s in HOURS:
        inbox.add_reports(report(time_s, lane=4))
    set_descending_mtimes(inbox.folder, 30 * 86_400)
    job = WatermarkedReport(inbox.feed, ExitLaneVolume(), "volume", state_partitions=1)
    job.finish()
    assert_rows(job.result(), [(time_s, time_s, 0, 4, 1) for time_s in HOURS])


def test_backlog_resumes_from_failed_batch_with_different_batch_size(inbox):
    for time_s in range(5):
        inbox.add_lines(make_exit_line(time_s))
    failing_job = LiveIngest(inbox.feed)
    original_process = failing_job.process

    def process_and_crash(batch_df, batch_id):
        original_process(batch_df, batch_id)
        if batch_id == 3:
            raise OSError("power cut")

    failing_job.process = process_and_crash
    with pytest.raises(StreamingQueryException, match="power cut"):
        failing_job.catch_up()
    inbox.add_lines(make_exit_line(5))
    job = LiveIngest(replace(inbox.feed, max_files_per_batch=3))
    job.finish()
    assert_rows(job.reports.read().select("seq", "time_s"), enumerate(range(6), 1))


def test_empty_file_produces_no_batch(inbox, tmp_path):
    job = live_exit_lane_volume(inbox.feed, str(tmp_path / "out"))
    for lines in ([], [make_exit_line(5)], []):
        inbox.add_lines(*lines)
        job.catch_up()
    job.finish()
    assert_rows(job.result(), [(5, 0, 4, 1)])
