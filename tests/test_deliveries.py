"""Tests that an archive is split into deliveries without a task buffering all its input rows."""

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from lanewise.catalog import discover_queries
from lanewise.sources import archive


def assert_written_while_read(spark, folder, write_deliveries, n_deliveries):
    def add_is_writing_flag(batches):
        for batch in batches:
            is_writing = any(folder.rglob("part-*"))
            yield batch.append_column(
                "is_writing", pa.repeat(is_writing, batch.num_rows)
            )

    n_rows = 3_000_000
    df = spark.range(n_rows, numPartitions=1).selectExpr(
        "id AS seq", "int(id div 1000) AS time_s"
    )
    flagged_df = df.mapInArrow(
        add_is_writing_flag, "seq bigint, time_s int, is_writing boolean"
    )
    agg_exprs = ["min(seq)", "max(seq) + 1", "count(*)", "any(is_writing)"]
    paths = write_deliveries(flagged_df, str(folder))
    starts, ends, counts, writing_flags = zip(
        *(spark.read.parquet(path).selectExpr(*agg_exprs).first() for path in paths)
    )
    assert (
        len(paths) == n_deliveries
        and sum(counts) == n_rows
        and (*starts, n_rows) == (0, *ends)
    )
    assert any(writing_flags)


def test_sequence_range_deliveries_are_written_incrementally(spark, tmp_path):
    def write_three_deliveries(reports_df, folder):
        return archive.write_report_deliveries(reports_df, folder, 3)

    assert_written_while_read(spark, tmp_path / "deliveries", write_three_deliveries, 3)


def test_period_deliveries_are_written_incrementally_and_may_outnumber_open_files(
    spark, tmp_path
):
    def write_minute_deliveries(reports_df, folder):
        return archive.write_period_deliveries(reports_df, folder, 60)

    assert_written_while_read(
        spark, tmp_path / "deliveries", write_minute_deliveries, 50
    )


@pytest.mark.parametrize(
    "name",
    [
        "stream_entry_exit_match",
        "watermarked_speeding_report",
        "stream_vehicle_last_position",
        "watermarked_exit_volume",
        "upsert_segment_hours",
    ],
)
def test_query_deliveries_use_concurrent_file_writers(
    spark, awkward_dir, monkeypatch, name
):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    limits = []
    original_partition_by = DataFrameWriter.partitionBy

    def record_writer_limit(writer, *columns):
        if columns == ("slice",):
            limits.append(int(writer._spark.conf.get(conf_key)))
        return original_partition_by(writer, *columns)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", record_writer_limit)
    assert not discover_queries()[name](spark, awkward_dir).isEmpty()
    assert limits and min(limits) > 3
    assert (
        spark.conf.get(conf_key) == "0"
        and spark.sql("SHOW VIEWS IN global_temp").isEmpty()
    )
