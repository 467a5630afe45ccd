"""Tests for the standard text-to-CSV report jobs. Malformed lines are synthetic."""

import pytest

from lanewise.operators.parsing import RejectedLineError
from lanewise.plans.text_reports import (
    run_exit_lane_volume,
    run_segment_speed,
    run_speeding_report,
)
from tests import worked_example as example
from tests.support import assert_rows, settings, read_text_lines


@pytest.fixture
def feed(tmp_path):
    """Create two input files. The smaller one sorts first by name, but Spark reads it last."""
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    (feed_dir / "a.csv").write_text(example.LINES[0])
    (feed_dir / "b.csv").write_text("\r\n".join(example.LINES[1:]) + "\r\n")
    return feed_dir


def test_exit_lane_volume_is_written_without_header_or_quotes(spark, feed, tmp_path):
    result_df = run_exit_lane_volume(spark, str(feed), str(tmp_path / "out"))
    assert sorted(read_text_lines(tmp_path / "out")) == example.to_csv_lines(
        example.EXIT_VOLUME
    )
    assert_rows(result_df, example.EXIT_VOLUME)


@pytest.mark.parametrize("split_bytes", ["17", "128m"])
def test_arrival_order_is_preserved_across_partition_sizes(
    spark, feed, tmp_path, split_bytes
):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        run_speeding_report(
            spark, str(feed), example.WINDOW_S, example.ZONE, str(tmp_path / "out")
        )
    assert sorted(read_text_lines(tmp_path / "out")) == example.to_csv_lines(
        example.SPEEDING
    )


@pytest.mark.parametrize(
    "wanted", [(), ("average",), ("fastest",), ("average", "fastest")]
)
def test_segment_speed_outputs_are_optional(spark, feed, tmp_path, wanted):
    expected = {"average": example.AVERAGES, "fastest": example.FASTEST}
    output_paths = [
        str(tmp_path / name) if name in wanted else None for name in expected
    ]
    results = run_segment_speed(spark, str(feed), example.SEGMENT, *output_paths)
    for name, rows in expected.items():
        assert_rows(results[name], rows)
        assert sorted(read_text_lines(tmp_path / name)) == example.to_csv_lines(
            rows if name in wanted else []
        )


def test_rejected_lines_are_quarantined_even_if_the_filter_would_drop_them(
    spark, feed, tmp_path
):
    (feed / "c.csv").write_text("x,7,90,1,1,0,10,1\n\n6,junk,90,1,1\n")
    quarantine = str(tmp_path / "quarantine")
    assert_rows(
        run_exit_lane_volume(spark, str(feed), quarantine=quarantine),
        example.EXIT_VOLUME,
    )
    rejected_df = spark.read.parquet(quarantine).selectExpr(
        "right(path, 5)", "line", "reason"
    )
    assert_rows(
        rejected_df,
        [("c.csv", "x,7,90,1,1,0,10,1", "not_integer"), ("c.csv", "", "empty")],
    )


def test_strict_mode_validates_only_used_fields_and_fails_before_writing(
    spark, feed, tmp_path
):
    (feed / "c.csv").write_text("6,junk,90,1,1,0,99,1\n")
    assert_rows(
        run_exit_lane_volume(spark, str(feed), strict=True), example.EXIT_VOLUME
    )
    with pytest.raises(RejectedLineError, match="vid is not_integer.*c.csv"):
        run_segment_speed(
            spark, str(feed), example.SEGMENT, str(tmp_path / "out"), strict=True
        )
    assert not (tmp_path / "out").exists()


def test_existing_output_path_fails_before_any_write(spark, feed, tmp_path):
    (tmp_path / "taken").write_text("keep me")
    with pytest.raises(FileExistsError):
        run_segment_speed(
            spark, str(feed), 10, str(tmp_path / "new"), str(tmp_path / "taken")
        )
    assert (tmp_path / "taken").read_text() == "keep me"
    assert not (tmp_path / "new").exists()


def test_rejects_duplicate_output_paths(spark, feed, tmp_path):
    with pytest.raises(ValueError, match="path of its own"):
        run_segment_speed(
            spark, str(feed), 10, str(tmp_path / "out"), f"{tmp_path}/out/"
        )
