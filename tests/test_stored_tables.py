"""Tests for incrementally merged tables and their storage directories."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from lanewise.plans.incremental import HourlyExitCounts, SegmentHoursTable
from lanewise.plans.ingestion import run_ingest
from lanewise.sinks.batches import ChangeLog
from lanewise.sinks.merged_table import MergedTable
from lanewise.storage import (
    materialize,
    scoped_intermediates,
    temporary_folder,
    work_folder,
)
from tests.support import assert_rows, make_reports_df, report, settings


def make_totals_table(spark, path):
    return MergedTable(
        spark, str(path), "key int, total bigint", partition=F.col("key")
    )


def add(table, spark, rows, total=None):
    def aggregate_totals(merged_df):
        agg_expr = F.sum("total") if total is None else total
        return merged_df.groupBy("key").agg(agg_expr.alias("total"))

    table.merge(
        spark.createDataFrame(rows, "key int, total bigint"),
        aggregate_totals,
        progress=rows,
    )


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    table = make_totals_table(spark, tmp_path)
    add(table, spark, [(1, 10), (2, 20)])
    original_files = set(table.read().inputFiles())
    add(table, spark, [(2, 1), (3, 30)])
    assert_rows(table.read(), [(1, 10), (2, 21), (3, 30)])
    unchanged_files = original_files & set(table.read().inputFiles())
    assert [Path(file).parent.name for file in unchanged_files] == ["part=1"]


def test_merge_writes_one_file_per_partition(spark, tmp_path):
    table = MergedTable(
        spark, str(tmp_path), "key int, total bigint", partition=F.col("key") % 12
    )
    rows = [(key, 1) for key in range(240)]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        add(table, spark, rows)
    assert_rows(table.read(), rows)
    assert len(table.read().inputFiles()) == 12


def test_failed_merge_leaves_table_unchanged(spark, tmp_path):
    table = make_totals_table(spark, tmp_path)
    add(table, spark, [(1, 10)])
    with pytest.raises(SparkRuntimeException):
        add(
            table,
            spark,
            [(1, 5)],
            total=F.raise_error(F.sum("total").cast("string")).cast("long"),
        )
    assert_rows(table.read(), [(1, 10)])
    assert table.progress() == [[1, 10]]
    assert len(list(tmp_path.iterdir())) == 1


def test_superseded_versions_are_deleted_unless_written_by_another_process(
    spark, tmp_path
):
    add(make_totals_table(spark, tmp_path / "elsewhere"), spark, [(1, 1)])
    table_dir = shutil.copytree(tmp_path / "elsewhere", tmp_path / "inherited")
    for _ in range(4):
        add(make_totals_table(spark, table_dir), spark, [(1, 1)])
    assert sorted(int(version.name[1:]) for version in table_dir.iterdir()) == [1, 4, 5]
    assert_rows(make_totals_table(spark, table_dir).read(), [(1, 5)])


def test_change_log_compaction_limits_write_amplification_and_directory_count(
    spark, tmp_path
):
    def open_log():
        return ChangeLog(spark, str(tmp_path), "id bigint", lambda df: df.coalesce(1))

    n_written = 0
    for batch_id in range(66):
        for _ in range(2):
            open_log().append(
                spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id
            )
        n_written += pq.read_table(max(tmp_path.iterdir())).num_rows
        if batch_id in (6, 7, 8, 23, 65):
            assert_rows(open_log().read(), zip(range(batch_id + 1)))
            assert_rows(open_log().before(batch_id), zip(range(batch_id)))
    assert n_written < 3 * 66 and len(list(tmp_path.iterdir())) == 3


def test_load_accepts_chained_ingests_and_rejects_conflicting_ones(spark, tmp_path):
    def ingest(name, times, previous_ingest_dir=None):
        (tmp_path / f"{name}.csv").write_text(
            "".join(f"{t},1,60,0,1,0,10\n" for t in times)
        )
        return run_ingest(
            spark,
            str(tmp_path / f"{name}.csv"),
            str(tmp_path / name),
            follows=previous_ingest_dir,
        )

    table = SegmentHoursTable(spark, str(tmp_path / "hours"))
    assert table.load(ingest("monday", [1, 2, 3]))
    for name, times in {
        "short": [9],
        "equal": [1, 9, 3],
        "long": [9] * 4,
        "inner": ["x", 9],
    }.items():
        with pytest.raises(ValueError, match="overlaps an earlier delivery"):
            table.load(ingest(name, times))
    assert table.load(
        ingest("tuesday", [86_400], previous_ingest_dir=str(tmp_path / "monday"))
    )
    assert_rows(table.read().select("hour_start", "last_seq"), [(0, 3), (86_400, 4)])


def test_load_handles_duplicate_overlapping_and_out_of_order_batches(spark, tmp_path):
    reports_df = make_reports_df(
        spark, [report(90 - 10 * n, spd=50 + n, lane=n) for n in range(6)]
    )

    def load(first_seq, last_seq):
        batch_df = reports_df.filter(F.col("seq").between(first_seq, last_seq))
        return SegmentHoursTable(spark, str(tmp_path)).load(batch_df)

    assert [load(4, 6), load(1, 2), load(4, 6), load(2, 5), load(8, 9)] == [
        1,
        1,
        0,
        1,
        0,
    ]
    assert_rows(
        SegmentHoursTable(spark, str(tmp_path)).read(), [(0, 10, 0, 90, 6, 6, 1, 52)]
    )


def test_restate_applies_late_data_idempotently(spark, tmp_path):
    reports_df = make_reports_df(
        spark, [report(time_s, lane=4) for time_s in (10, 90_000, 20, 3600)]
    )
    counts = HourlyExitCounts(spark, str(tmp_path))
    counts.publish(reports_df)
    assert_rows(counts.read(), [(0, 1), (90_000, 1)])

    assert_rows(
        counts.restate(reports_df), [(0, 1, 2, "update"), (3600, 0, 1, "insert")]
    )
    restated_files = counts.read().inputFiles()
    assert counts.restate(reports_df).isEmpty()
    assert counts.read().inputFiles() == restated_files
    assert_rows(counts.read(), [(0, 2), (3600, 1), (90_000, 1)])


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_work_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        work_folder(SimpleNamespace(conf={}, sparkContext=context), "anything")


def test_scope_deletes_only_its_own_intermediate_tables(spark):
    outer_df = materialize(spark.range(3), "outer")
    with scoped_intermediates(spark):
        inner_files = materialize(outer_df, "inner").inputFiles()
    assert outer_df.count() == 3 and not any(
        Path(file.removeprefix("file:")).exists() for file in inner_files
    )


def test_temporary_folder_cleanup_preserves_sibling_files(spark, tmp_path):
    (tmp_path / "neighbour").write_text("")
    with temporary_folder(spark, str(tmp_path)) as folder:
        spark.range(1).write.parquet(folder)
    assert [path.name for path in tmp_path.iterdir()] == ["neighbour"]
