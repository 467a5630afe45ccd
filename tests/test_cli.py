"""Tests for the command-line interface."""

import pytest

from lanewise.cli import main
from tests import worked_example as example
from tests.support import assert_rows, report, read_text_lines


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``@name`` to ``tmp_path/name`` and returns stdout."""
    (tmp_path / "feed").mkdir()
    (tmp_path / "feed" / "gate.csv").write_text("\n".join(example.LINES))

    def run_command(command):
        main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])
        return capsys.readouterr().out

    return run_command


@pytest.mark.parametrize("mode", ["", "--checkpoint @checkpoint --until finished"])
@pytest.mark.parametrize(
    ("command", "expected"),
    [
        ("exit-lane-volume --output @out", example.EXIT_VOLUME),
        ("segment-speed --segment 10 --fastest-output @out", example.FASTEST),
        (
            "speeding-report --window 60 --speed-limit 80 --start-segment 10 --end-segment 12 "
            "--output @out",
            example.SPEEDING,
        ),
    ],
)
def test_reports_in_batch_and_streaming_modes(run, tmp_path, command, expected, mode):
    run(f"{command} --input @feed --strict {mode}")
    assert sorted(read_text_lines(tmp_path / "out")) == example.to_csv_lines(expected)


def test_lines_round_trip_through_ingest_and_export(run, tmp_path):
    run("ingest --input @feed --output @table")
    assert "14 reports exported, 0 left out" in run(
        "export --input @table --output @out"
    )
    assert sorted(read_text_lines(tmp_path / "out")) == sorted(example.LINES)
    assert "merged" in run("load-delivery --input @table --output @hours")
    assert "nothing new" in run("load-delivery --input @table --output @hours")


def test_zone_reports_partition_by_zone_and_list_invalid_zones(
    run, spark, awkward_dir, tmp_path
):
    run(
        f"zone-reports --input {awkward_dir}/position_reports.parquet --output @out "
        f"--zones {awkward_dir}/speed_zones.parquet --unusable-output @unusable"
    )
    partition_dirs = {path.name for path in tmp_path.glob("out/zone*")}
    assert partition_dirs == {f"zone_id={n}" for n in (1, 2, 3, -4)}
    invalid_df = spark.read.parquet(str(tmp_path / "unusable")).select(
        "zone_id", "fault"
    )
    incomplete = [(zone_id, "incomplete") for zone_id in (6, 7, 9)]
    assert_rows(
        invalid_df, [(5, "window_not_positive"), (8, "reversed_range"), *incomplete]
    )


def test_live_command_deduplicates_typed_reports(run, spark, inbox, tmp_path):
    inbox.add_reports(report(5), report(5))
    path_args = "--input @inbox --checkpoint @checkpoint --output @out"
    run(f"live drop-resent-reports {path_args} --until caught-up")
    assert spark.read.parquet(str(tmp_path / "out")).count() == 1


def test_queries_are_listed_and_shown(run, awkward_dir):
    assert "feed_silences" in run("list")
    assert "silence_s" in run(f"query feed_silences --input {awkward_dir}")
    assert "gate.csv" in run("check-files --input @feed")


def test_invalid_arguments_exit_with_error(run):
    with pytest.raises(SystemExit, match="refusing to overwrite"):
        run("exit-lane-volume --input @feed --output @feed")
    with pytest.raises(SystemExit, match="2"):
        run("segment-speed --input @feed")
