"""Tests for scanning, ingesting and exporting text files. The malformed lines are synthetic."""

import gzip

import pytest
from pyspark.sql import functions as F

from lanewise.operators.parsing import RejectedLineError
from lanewise.plans.ingestion import (
    export_reports,
    read_feed_lines,
    run_ingest,
    strict_file_check,
)
from lanewise.plans.text_reports import run_exit_lane_volume
from lanewise.sources.tables import read_reports, read_table_at
from lanewise.sources.text import read_numbered_lines
from tests import worked_example as example
from tests.support import (
    assert_rows,
    make_reports_df,
    report,
    run_sql,
    settings,
    table,
    read_text_lines,
)


@pytest.mark.parametrize("split_bytes", ["64", "128m"])
def test_line_numbers_do_not_depend_on_split_size(spark, tmp_path, split_bytes):
    files = {
        "B.csv": ["", "", "x" * 500, ""],
        "a b+%41.csv": [str(n) for n in range(300)],
        "az.csv": ["same", "same"],
        "a{.csv": [" padded "],
        "deeper/az.csv": ["é"],
    }
    folder = tmp_path / "in box"
    for name, lines in files.items():
        (folder / name).parent.mkdir(exist_ok=True)
        (folder / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    ordered_lines = [
        (name, n, line) for name in files for n, line in enumerate(files[name], 1)
    ]
    expected = [
        (name, n, seq, line) for seq, (name, n, line) in enumerate(ordered_lines, 1)
    ]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        assert_rows(read_numbered_lines(spark, str(folder)), expected)


@pytest.mark.parametrize("pattern", ["feed.csv.gz", "*.gz"])
def test_reads_compressed_file_by_path_or_glob(spark, tmp_path, pattern):
    (tmp_path / "feed.csv.gz").write_bytes(gzip.compress(b"a\nb\n"))
    lines_df = read_numbered_lines(spark, str(tmp_path / pattern))
    assert_rows(lines_df, [("feed.csv.gz", 1, 1, "a"), ("feed.csv.gz", 2, 2, "b")])


@pytest.fixture
def damaged_file(tmp_path):
    path = tmp_path / "gate.csv"
    path.write_text("5,7,90,1,4,0,10,52900\n6,7,90,1,4,x,10,1\n-1,8,50,0,1,1,3\n7,7\n")
    return str(path)


def test_every_line_is_loaded_or_quarantined(spark, damaged_file, tmp_path):
    output = tmp_path / "reports"
    quarantine = str(tmp_path / "quarantine")
    run_ingest(spark, damaged_file, str(output), quarantine=quarantine)

    expected = [(1, 5, 7, 90, 1, 4, 0, 10, 52900), (3, -1, 8, 50, 0, 1, 1, 3, None)]
    assert_rows(read_table_at(spark, str(output)), expected)
    assert {path.name for path in output.glob("hour*")} == {
        "hour_start=-3600",
        "hour_start=0",
    }
    rejected_df = spark.read.parquet(quarantine).drop("line")
    assert_rows(
        rejected_df, [(2, "gate.csv", 5, "not_integer"), (4, "gate.csv", 2, "missing")]
    )
    with pytest.raises(FileExistsError):
        run_ingest(spark, damaged_file, str(output))


def test_strict_ingestion_writes_nothing_on_malformed_input(
    spark, damaged_file, tmp_path
):
    with pytest.raises(RejectedLineError):
        run_ingest(spark, damaged_file, str(tmp_path / "reports"), strict=True)
    assert not (tmp_path / "reports").exists()


def test_file_check_validates_required_fields_per_job(spark, damaged_file):
    result_df = strict_file_check(read_feed_lines(spark, damaged_file))
    expected = [("exit", 1, 4), ("speeding", 2, 2), ("average", 1, 4)]
    assert_rows(result_df.select("job", "n_bad", "first_bad_line_no"), expected)


def test_export_counts_skipped_reports(spark, tmp_path):
    reports_df = make_reports_df(
        spark, [report(9, pos=None), report(1, lane=None), report(2)]
    )
    assert export_reports(reports_df, str(tmp_path / "out")) == (2, 1)
    assert read_text_lines(tmp_path / "out") == [
        "9,1,60,0,1,0,10,",
        "2,1,60,0,1,0,10,53000",
    ]
    with pytest.raises(FileExistsError):
        export_reports(reports_df, str(tmp_path / "out"))


def test_export_is_valid_input_for_text_jobs(spark, tmp_path):
    export_reports(
        table(spark, "position_reports", example.REPORTS), str(tmp_path / "out")
    )
    result_df = run_exit_lane_volume(spark, str(tmp_path / "out"), strict=True)
    assert_rows(result_df, example.EXIT_VOLUME)


def test_skewed_hour_is_exported_in_order_by_multiple_tasks(
    spark, sample_dir, tmp_path
):
    skewed_df = (
        read_reports(spark, sample_dir)
        .dropna()
        .withColumn("time_s", F.expr("time_s % 60"))
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        export_reports(skewed_df, str(tmp_path / "out"))
    expected = run_sql(
        sample_dir,
        """SELECT concat_ws(',', time_s % 60, vid, spd, xway, lane, dir, seg, pos) AS line
           FROM position_reports WHERE COLUMNS(*) IS NOT NULL ORDER BY seq""",
    )
    assert len(list(tmp_path.rglob("part-*"))) > 1
    assert read_text_lines(tmp_path / "out") == expected["line"].to_pylist()
