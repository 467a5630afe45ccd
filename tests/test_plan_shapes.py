"""Physical plan checks for scalability problems that small datasets would not reveal."""

import pytest

from lanewise.catalog import discover_queries
from lanewise.domain import CITY_APPROACH
from lanewise.plans.feed_quality import late_data_audit
from lanewise.plans.reports import (
    exit_lane_volume,
    fastest_vehicle,
    speeding_report,
    vehicle_avg_speed,
)
from lanewise.plans.text_reports import run_exit_lane_volume, run_segment_speed
from lanewise.sources import text
from lanewise.sources.tables import read_reports
from tests import worked_example as example
from tests.support import assert_rows, physical_plan, settings


@pytest.fixture(scope="module")
def reports(spark, sample_dir):
    return read_reports(spark, sample_dir)


def test_scan_uses_predicate_pushdown_and_column_pruning(reports):
    plan = physical_plan(exit_lane_volume(reports))
    assert "EqualTo(lane,4)" in plan
    assert "ReadSchema: struct<seq:bigint,time_s:int,xway:int,lane:int>" in plan


def assert_only_aggregates_are_shuffled(df, n_shuffles):
    lines = physical_plan(df).splitlines()
    shuffle_inputs = [
        child for line, child in zip(lines, lines[1:]) if "- Exchange" in line
    ]
    assert len(shuffle_inputs) == n_shuffles
    assert all("partial_" in line for line in shuffle_inputs)


def test_standard_reports_preaggregate_and_limit_shuffles(reports):
    assert_only_aggregates_are_shuffled(exit_lane_volume(reports), 1)
    assert_only_aggregates_are_shuffled(vehicle_avg_speed(reports, 50), 1)
    assert_only_aggregates_are_shuffled(fastest_vehicle(reports, 50), 2)
    assert_only_aggregates_are_shuffled(
        speeding_report(reports, CITY_APPROACH, window_s=300), 2
    )


@pytest.fixture
def text_feed(tmp_path):
    (tmp_path / "feed.csv").write_text("\n".join(example.LINES))
    return str(tmp_path / "feed.csv")


def test_text_reports_avoid_sort_aggregate(spark, text_feed):
    averages = run_segment_speed(spark, text_feed, example.SEGMENT)["average"]
    for result in (run_exit_lane_volume(spark, text_feed), averages):
        assert "SortAggregate" not in physical_plan(result)


def test_line_numbering_scans_once_and_skips_broadcast_for_many_splits(
    spark, text_feed, monkeypatch
):
    monkeypatch.setattr(text, "MAX_BROADCAST_SPLITS", 2)
    small_split_settings = {
        "spark.sql.files.maxPartitionBytes": "64",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, small_split_settings):
        numbered_df = text.read_numbered_lines(spark, text_feed).select(
            "read_no", "line"
        )
        assert "Scan text" not in physical_plan(
            numbered_df
        ) and "salt" in physical_plan(numbered_df)
        assert_rows(numbered_df, enumerate(example.LINES, 1))
        assert_rows(run_exit_lane_volume(spark, text_feed), example.EXIT_VOLUME)


def test_late_data_audit_sorts_only_late_reports_and_new_max_times(spark):
    reports_df = spark.range(100_000).selectExpr(
        "id AS seq", "int(id div 1000 - if(id % 100 = 0, 2, 0)) AS time_s", "id AS vid"
    )
    audit_df = late_data_audit(reports_df)
    assert audit_df.count() == 999
    assert spark.read.parquet(*audit_df.inputFiles()).count() < 1200


def test_strict_file_check_does_not_shuffle_raw_lines(spark, sample_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = discover_queries()["strict_file_check"](spark, sample_dir)
        assert_only_aggregates_are_shuffled(result, 1)


def test_rankings_apply_group_limit_before_shuffle(spark, sample_dir):
    plan = physical_plan(
        discover_queries()["fastest_vehicles_per_segment"](spark, sample_dir)
    )
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )


@pytest.mark.parametrize(
    "name",
    [
        "accident_detection",
        "incident_speed_impact",
        "impossible_jumps",
        "origin_destination_matrix",
        "posted_limit_compliance",
        "repeat_speeders",
        "vehicle_class_counts",
        "wrong_way_runs",
    ],
)
def test_plan_has_no_cross_join_forced_broadcast_single_partition_or_python_udf(
    spark, sample_dir, name
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = physical_plan(discover_queries()[name](spark, sample_dir))
    for node in ("Cartesian", "Broadcast", "SinglePartition", "Python", "Pandas"):
        assert node not in plan
