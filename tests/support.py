"""Helpers for building test inputs and comparing results."""

import os
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from lanewise.sources.tables import SCHEMAS
from lanewise.streaming.job import Feed

_ARROW_TYPES = {
    "bigint": "int64",
    "int": "int32",
    "string": "string",
    "boolean": "bool",
}

_DEFAULT_REPORT = {
    "vid": 1,
    "spd": 60,
    "xway": 0,
    "lane": 1,
    "dir": 0,
    "seg": 10,
    "pos": 53000,
}


def make_arrow_table(name, rows):
    columns = (column.split() for column in SCHEMAS[name].split(","))
    schema = pa.schema(
        [(column, _ARROW_TYPES[sql_type]) for column, sql_type in columns]
    )
    rows = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(rows, schema)


def table(spark, name, rows):
    return spark.createDataFrame(make_arrow_table(name, rows))


def report(time_s, **fields):
    """Build a position report from default values, overriding the given fields."""
    return _DEFAULT_REPORT | {"time_s": time_s} | fields


def add_sequence_numbers(reports, first_seq=1):
    return [{"seq": seq} | row for seq, row in enumerate(reports, first_seq)]


def make_reports_df(spark, reports):
    """Build a position reports DataFrame with arrival sequence numbers in input order."""
    return table(spark, "position_reports", add_sequence_numbers(reports))


def write_tables(folder, tables):
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def run_sql(data_dir, sql, **arrow_tables):
    """Run DuckDB SQL over a data folder's tables and the given Arrow tables."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        for name, arrow_table in arrow_tables.items():
            connection.register(name, arrow_table)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual, expected):
    """Assert that two Arrow tables match, ignoring row order, with a float tolerance of 1e-9."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    non_float_cols = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    sort_keys = [(name, "ascending") for name in non_float_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_timestamp(field.type):
            expected_col = expected_col.cast(field.type)
        assert actual_col.type == expected_col.type, field.name
        if field.name in non_float_cols:
            assert actual_col.equals(expected_col), field.name
        else:
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=field.name
            )


def collect_rows(df, *columns):
    """Collect the rows of a DataFrame as a multiset of tuples."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def assert_rows(df, expected):
    assert collect_rows(df) == Counter(expected)


def read_text_lines(folder):
    """Read the lines of all part files under a folder, in path order."""
    files = sorted(Path(folder).rglob("part-*"))
    return [
        line for file in files for line in file.read_text(encoding="utf-8").splitlines()
    ]


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def with_read_count(df):
    """Return an equivalent DataFrame and an accumulator that counts its rows on each evaluation."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring it on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


class Inbox:
    """A streaming source folder for tests. Each added file becomes one micro-batch."""

    def __init__(self, spark, root):
        self.folder = root / "inbox"
        self.folder.mkdir()
        self.feed = Feed(
            spark, str(self.folder), str(root / "checkpoint"), max_files_per_batch=1
        )
        self._n_files = 0
        self._n_reports = 0

    def add_lines(self, *lines):
        with self._next_file("csv") as path:
            path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")

    def add_reports(self, *reports):
        rows = add_sequence_numbers(reports, self._n_reports + 1)
        self._n_reports += len(rows)
        with self._next_file("parquet") as path:
            pq.write_table(make_arrow_table("position_reports", rows), path)

    @contextmanager
    def _next_file(self, extension):
        self._n_files += 1
        path = self.folder / f"{self._n_files:03d}.{extension}"
        yield path
        os.utime(path, (1e9 + self._n_files,) * 2)
