"""Tests that streaming jobs on the typed feed keep state across batches, restarts and failures."""

from functools import partial
from itertools import combinations, product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lanewise.streaming.first_arrivals import DropResentReports, IncidentWarnings
from lanewise.streaming.ingestion import LiveIngest
from lanewise.streaming.late_reports import LateReportAccounting
from lanewise.streaming.live_tables import (
    EntryExitMatch,
    ExpresswayVisits,
    LastPositions,
    RollingSegmentSpeed,
)
from lanewise.streaming.tolls import TollAccounts
from lanewise.streaming.vehicle_runs import SpeedingEpisodes, StoppedVehicleAlerts
from tests.support import assert_rows, make_reports_df, physical_plan, report, table


def run_with_crash_recovery(make_job, inbox):
    """Crash after the next batch is processed but before Spark commits it, then restart the job."""
    failing_job = make_job(inbox.feed)
    original_process = failing_job.process

    def process_and_crash(batch_df, batch_id):
        original_process(batch_df, batch_id)
        raise OSError("power cut")

    failing_job.process = process_and_crash
    with pytest.raises(StreamingQueryException, match="power cut"):
        failing_job.catch_up()
    job = make_job(inbox.feed)
    job.catch_up()
    return job


def deliver(make_job, inbox, *reports):
    inbox.add_reports(*reports)
    return run_with_crash_recovery(make_job, inbox)


@pytest.mark.parametrize(
    "make_job",
    [
        EntryExitMatch,
        ExpresswayVisits,
        RollingSegmentSpeed,
        SpeedingEpisodes,
        TollAccounts,
    ],
)
def test_handles_batches_without_valid_reports(inbox, make_job):
    invalid_report = report(0, vid=None, spd=None)
    valid_reports = [report(30 * n, spd=90, lane=n) for n in range(5)]
    for batch in ([invalid_report], valid_reports, []):
        inbox.add_reports(*batch)
        make_job(inbox.feed).catch_up()
    job = make_job(inbox.feed)
    job.finish()
    assert not job.result().isEmpty()


def test_ingestion_processes_each_line_exactly_once(inbox):
    # The malformed lines are synthetic.
    inbox.add_lines("7,1,60,0,1,0,10,5", "oops", "3,1,60,0,1,0,10")
    run_with_crash_recovery(LiveIngest, inbox)
    inbox.add_lines("")
    inbox.add_lines("1,1,60,0,1,0,10,5")
    job = run_with_crash_recovery(LiveIngest, inbox)

    expected = [
        ("001.csv", 2, 1, 3, 7),
        ("002.csv", 0, 1, None, None),
        ("003.csv", 1, 0, 1, 1),
    ]
    assert_rows(job.result(), expected)
    assert [row.time_s for row in job.reports.read().orderBy("seq").collect()] == [
        7,
        3,
        1,
    ]
    assert_rows(job.quarantine.read().select("line"), [("oops",), ("",)])


def test_late_report_updates_its_rolling_windows(inbox):
    deliver(RollingSegmentSpeed, inbox, report(130, spd=60), report(200_000))
    job = deliver(RollingSegmentSpeed, inbox, report(10, spd=31))
    windows_df = (
        job.result().filter("window_start < 1000").select("window_start", "avg_speed")
    )
    assert_rows(windows_df, zip(range(-240, 121, 60), [31, 31, 45, 45, 45, 60, 60]))
    assert job.result().groupBy().sum("n_reports").first()[0] == 15


def test_older_report_updates_only_report_count(inbox):
    deliver(LastPositions, inbox, report(50, spd=10), report(50, spd=None))
    job = deliver(LastPositions, inbox, report(20, spd=99), report(20, vid=2))
    positions_df = job.result().select("vid", "seq", "spd", "n_reports")
    assert_rows(positions_df, [(1, 2, None, 3), (2, 4, 60, 1)])


def test_last_positions_use_map_side_hash_aggregate_without_sort(spark, inbox):
    batch_df = make_reports_df(spark, [report(50), report(20), report(20, vid=2)])
    positions_df = LastPositions(inbox.feed).changes(batch_df, 0)
    map_side_plan = physical_plan(positions_df).rpartition("Exchange")[2]
    assert "- HashAggregate" in map_side_plan and "Sort" not in map_side_plan
    assert_rows(positions_df.select("vid", "seq", "n_reports"), [(1, 1, 2), (2, 3, 1)])


@pytest.mark.parametrize("step", [1, -1], ids=["newest last", "newest first"])
def test_last_position_takes_all_fields_from_latest_report_for_any_time_and_seq(
    spark, inbox, step
):
    times = [None, -(2**31), -2, -1, 0, 1, 2**19 - 1, 2**19, 2**31 - 1]
    seq_numbers = [None, -(2**63), -2, -1, 0, 1, 2**44 - 1, 2**44, 2**63 - 1]
    pairs = list(enumerate(combinations(product(times, seq_numbers), 2)))
    older = [
        (seq, time_s, vid, 9, None, 9, None, 9, 9) for vid, ((time_s, seq), _) in pairs
    ]
    newer = [
        (seq, time_s, vid, None, 1, 2, 3, 4, None) for vid, (_, (time_s, seq)) in pairs
    ]
    batch_df = table(spark, "position_reports", (older + newer)[::step])
    positions_df = LastPositions(inbox.feed).changes(batch_df, 0)
    assert_rows(
        positions_df.select(*batch_df.columns, "n_reports"),
        [(*row, 2) for row in newer],
    )


def test_late_report_merges_two_visits_across_midnight(inbox):
    job = deliver(
        ExpresswayVisits, inbox, report(86_200), report(86_800), report(87_101)
    )
    assert job.result().count() == 3
    job = deliver(ExpresswayVisits, inbox, report(86_500, spd=77))
    assert_rows(
        job.result(), [(1, 0, 86_200, 86_800, 3, 77), (1, 0, 87_101, 87_101, 1, 60)]
    )


def test_exit_can_arrive_first_match_two_entries_and_be_superseded(inbox):
    deliver(EntryExitMatch, inbox, report(87_000, lane=4, seg=30))
    entries = [report(time_s, lane=0) for time_s in (79_799, 79_800, 86_300, 87_000)]
    job = deliver(EntryExitMatch, inbox, *entries)
    assert_rows(
        job.result().select("entry_time", "exit_seg"), [(79_800, 30), (86_300, 30)]
    )

    job = deliver(EntryExitMatch, inbox, report(86_300, lane=4, seg=20))
    job.finish()
    matches = [(79_799, 20), (79_800, 20), (86_300, 30), (87_000, None)]
    assert_rows(job.result().select("entry_time", "exit_seg"), matches)


def test_duplicate_is_dropped_regardless_of_lateness(inbox):
    deliver(
        DropResentReports,
        inbox,
        report(5, pos=None),
        report(5, pos=None),
        report(900_000),
    )
    job = deliver(
        DropResentReports, inbox, report(5, pos=None), report(5, pos=None, spd=61)
    )
    assert_rows(job.result().select("seq"), [(1,), (3,), (5,)])


def test_vehicle_is_warned_once_per_incident(spark, inbox):
    open_incident = (7, 0, 0, 15, 100, None)
    closed_incident = (8, 0, 0, 13, 100, 200)
    incidents_df = table(spark, "incident_log", [open_incident, closed_incident] * 2)
    make_job = partial(IncidentWarnings, incidents=incidents_df)
    job = deliver(
        make_job, inbox, report(99, seg=12), report(200, seg=10), report(230, seg=11)
    )
    assert_rows(job.result(), [(7, 1, 3, 230, 4)])
    job = deliver(make_job, inbox, report(150, seg=13), report(500_000, seg=15))
    assert_rows(job.result(), [(7, 1, 3, 230, 4), (8, 1, 4, 150, 0)])
    with pytest.raises(ValueError, match="belongs to another job"):
        make_job(inbox.feed, reach=5).catch_up()


def test_stopped_vehicle_alerts_once_on_fourth_report_at_same_position(inbox):
    late_report = report(15, pos=1)
    job = deliver(
        StoppedVehicleAlerts, inbox, report(0), report(30), report(30), report(120)
    )
    assert job.result().isEmpty()
    job = deliver(StoppedVehicleAlerts, inbox, late_report, report(120), report(150))
    alerts = [(7, 1, 0, 0, 1, 53000, 0, 150)]
    assert_rows(job.result(), alerts)
    assert_rows(deliver(StoppedVehicleAlerts, inbox, report(180)).result(), alerts)


def test_speeding_episode_is_appended_after_it_ends(inbox):
    job = deliver(SpeedingEpisodes, inbox, *(report(t, spd=81) for t in (0, 30, 60)))
    assert job.result().isEmpty()
    job = deliver(
        SpeedingEpisodes, inbox, *(report(t, spd=92) for t in (150, 241, 270, 300))
    )
    assert_rows(job.result(), [(1, 0, 150, 4, 92, 83)])
    job.finish()
    assert_rows(job.result(), [(1, 0, 150, 4, 92, 83), (1, 241, 300, 3, 92, 92)])


def test_tolls_are_quoted_waived_and_charged_on_segment_exit(inbox):
    accident = [
        report(t, vid=vid, spd=0, seg=15) for t in (0, 30, 60, 90) for vid in (8, 9)
    ]
    congestion = [report(100, vid=seg, spd=seg + 15, seg=seg) for seg in (10, 11, 16)]
    job = deliver(
        TollAccounts,
        inbox,
        *accident,
        *congestion,
        report(130, seg=10),
        report(190, seg=11),
    )

    def read_ledger():
        df = job.ledger.read().filter("vid = 1")
        return df.select(
            "time_s", "quote_cents", "waived_cents", "charge_cents", "balance_cents"
        )

    assert_rows(read_ledger(), [(130, 15, 0, 0, 0), (190, 0, 14, 15, 15)])
    late_for_feed = report(170, vid=0, seg=50)
    late_for_vehicle = report(185, seg=50)
    on_time = [report(200, seg=11), report(250, seg=16), report(280, seg=16, lane=4)]
    exit_without_entry = report(290, vid=2, lane=4)
    job = deliver(
        TollAccounts,
        inbox,
        late_for_feed,
        late_for_vehicle,
        *on_time,
        exit_without_entry,
    )
    expected = [
        (130, 15, 0, 0, 0),
        (190, 0, 14, 15, 15),
        (250, 9, 0, 0, 15),
        (280, 0, 0, 9, 24),
    ]
    assert_rows(read_ledger(), expected)
    assert_rows(
        job.result().filter("vid <= 2"),
        [(0, 1, 0, 0, 0, 0, 0), (1, 3, 2, 14, 0, 24, 1)],
    )


def test_clock_skew_is_isolated_per_vehicle(inbox):
    deliver(TollAccounts, inbox, report(4000, vid=9, xway=5), report(10, vid=9, spd=30))
    job = deliver(
        TollAccounts, inbox, *(report(60 * n, seg=9 + n) for n in range(1, 6))
    )
    assert_rows(job.result(), [(1, 5, 1, 0, 0, 10, 0), (9, 1, 0, 0, 0, 0, 1)])
    assert_rows(job.ignored.read(), [(2, 9, 10)])


@pytest.mark.parametrize("cut", [1, 3])
def test_late_report_affects_only_subsequent_quotes(inbox, cut):
    reports = [
        report(0, vid=8, spd=30),
        report(60),
        report(1, vid=9, spd=10),
        report(61, vid=2),
    ]
    inbox.add_reports(*reports[:cut])
    inbox.add_reports(*reports[cut:])
    job = TollAccounts(inbox.feed)
    job.catch_up()
    assert_rows(
        job.result().select("vid", "pending_cents"), [(8, 0), (1, 10), (9, 0), (2, 20)]
    )


def test_late_reports_are_logged_and_drops_counted_per_job(inbox):
    matches_both_jobs = {"lane": 4, "seg": 50}
    deliver(
        LateReportAccounting,
        inbox,
        report(100, **matches_both_jobs),
        report(50, lane=4),
    )
    job = deliver(
        LateReportAccounting,
        inbox,
        report(3600, lane=4),
        report(99, **matches_both_jobs),
    )
    assert job.n_dropped() == {"exit": 1}
    assert_rows(job.counts.read(), [("exit", 0, 2)])
    expected_log = [
        ("exit", 0, 2, 50, False),
        ("exit", 0, 4, 99, True),
        ("average", 0, 4, 99, False),
    ]
    assert_rows(job.log.read(), expected_log)
    job.finish()
    expected = [
        ("exit", 0, 3, 2, 2, 1),
        ("exit", 3600, 1, 0, 1, 0),
        ("average", 0, 2, 1, 2, 0),
    ]
    assert_rows(job.result(), expected)


@pytest.mark.parametrize(
    "make_job",
    [
        DropResentReports,
        EntryExitMatch,
        ExpresswayVisits,
        LastPositions,
        RollingSegmentSpeed,
        SpeedingEpisodes,
        StoppedVehicleAlerts,
        TollAccounts,
    ],
)
def test_small_batch_writes_few_rows_regardless_of_state_size(inbox, make_job):
    def list_state_files():
        return set(Path(inbox.feed.checkpoint).rglob("*.parquet"))

    inbox.add_reports(
        *(report(vid, vid=vid, lane=vid % 2, seg=vid % 99) for vid in range(2000))
    )
    make_job(inbox.feed).catch_up()
    files_before = list_state_files()
    inbox.add_reports(report(2000, vid=2), report(2030, vid=2, lane=4))
    make_job(inbox.feed).catch_up()
    assert (
        0
        < sum(
            pq.read_metadata(file).num_rows
            for file in list_state_files() - files_before
        )
        <= 6
    )
