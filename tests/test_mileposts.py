"""Tests for hourly milepost metrics, where an hour's first headway depends on earlier hours."""

import random

import pytest

from lanewise.catalog import get_query_sql
from lanewise.functions.clock import HOUR
from lanewise.plans.mileposts import milepost_flows, milepost_flows_query
from lanewise.sources.tables import SCHEMAS
from tests.support import (
    assert_rows,
    assert_same_table,
    make_reports_df,
    add_sequence_numbers,
    physical_plan,
    report,
    run_sql,
    write_tables,
)


def make_crossing_reports(times, xway=0):
    """Build a pair of reports for a vehicle crossing milepost 1 at each given time."""
    return [
        report(time_s + step, vid=1000 * xway + n, xway=xway, pos=pos)
        for n, time_s in enumerate(times)
        for step, pos in enumerate([5270, 5290 + n])
    ]


@pytest.mark.parametrize(
    ("times", "median"),
    [
        ([0], None),
        ([0, 10], 10),
        ([0, 10, 30], 10),
        ([0, 0, 0, 30], 0),
        ([-9000, 0], 9000),
        ([-5, 0, 10, 30], 10),
        ([-15, 0, 10, 30], 15),
        ([-25, 0, 10, 30], 20),
    ],
)
def test_median_includes_headway_across_hour_boundary(spark, times, median):
    flows = milepost_flows(make_reports_df(spark, make_crossing_reports(times)))
    assert_rows(flows.filter("hour_start = 0").select("median_headway_s"), [(median,)])


def test_flows_match_sql_with_extreme_times_duplicates_and_nulls(spark, tmp_path):
    rng = random.Random(0)
    seconds = [
        hour * HOUR + s
        for hour in (-1, 0, 1, 50)
        for s in (0, 1, 7, 900, 3000, 3590, 3599)
    ]
    reports = make_crossing_reports([-(2**31), 2**31 - 2])
    for xway in range(1, 200):
        reports += make_crossing_reports(
            rng.choices(seconds, k=rng.randint(1, 25)), xway
        )
    reports += rng.sample(reports, 300)
    for field in ("vid", "xway", "dir", "pos"):
        reports += [row | {field: None} for row in rng.sample(reports, 100)]
    rng.shuffle(reports)
    tables = dict.fromkeys(SCHEMAS, ()) | {
        "position_reports": add_sequence_numbers(reports)
    }
    data_dir = write_tables(tmp_path, tables)
    expected = run_sql(data_dir, get_query_sql(milepost_flows_query))
    assert_same_table(milepost_flows_query(spark, data_dir).toArrow(), expected)


def test_linking_hours_materializes_one_row_per_hour(spark):
    flows = milepost_flows(
        make_reports_df(spark, make_crossing_reports(range(0, 2 * HOUR, 60)))
    )
    assert "explode" not in physical_plan(flows)
    assert spark.read.parquet(*flows.inputFiles()).count() == 2
