"""Tests comparing sketch estimates with exact results."""

import math

import pytest
from pyspark.sql import functions as F

from lanewise.plans import sketches
from lanewise.plans.journeys import match_entries_to_exits
from lanewise.sources.tables import read_reports


@pytest.fixture(scope="module", params=["awkward", "crowded"])
def reports(spark, awkward_dir, request):
    """Return the edge-case feed, or one with enough vehicles to exceed every sketch's capacity."""
    if request.param == "awkward":
        return read_reports(spark, awkward_dir)
    hash_bucket = F.pmod(F.xxhash64("id"), 1_000_000)
    # Vehicle 0 has a third of the reports; vehicles 1 to 30 each have 0.005% to 0.3%.
    frequent_vid = F.floor(F.sqrt(hash_bucket / 50)) + 1
    vid = (
        F.when(hash_bucket < 45_000, frequent_vid)
        .when(hash_bucket < 380_000, 0)
        .otherwise(hash_bucket)
    )
    return spark.range(600_000, numPartitions=7).select(
        vid.alias("vid"),
        (F.col("id") % 3).cast("int").alias("xway"),
        (F.col("id") % 5 * 30_000).cast("int").alias("time_s"),
    )


def to_pandas(reports, *required_columns):
    df = reports.dropna(subset=list(required_columns)).select(
        "time_s", *required_columns
    )
    return df.toArrow().to_pandas().astype("int64")


def test_distinct_vehicle_estimates_are_within_five_percent(reports):
    pdf, exact = to_pandas(reports, "vid", "xway"), {}
    for grain, window_s in [("hour", 3600), ("day", 86400)]:
        for key, vids in pdf.groupby(["xway", pdf.time_s // window_s * window_s]).vid:
            exact[grain, *key] = len(vids), vids.nunique()

    hourly_sketches = sketches.build_hourly_vehicle_sketches(reports)
    estimates = sketches.approx_distinct_vehicles(hourly_sketches).collect()
    assert len(estimates) == len(exact)
    for *key, n_reports, approx_vehicles in estimates:
        assert n_reports == exact[tuple(key)][0]
        assert approx_vehicles == pytest.approx(exact[tuple(key)][1], rel=0.05)


def test_finds_all_heavy_hitters_and_excludes_infrequent_tags(reports):
    pdf = to_pandas(reports, "vid")
    estimates = sketches.approx_heavy_tags(reports).collect()
    for day_start, vids in pdf.groupby(pdf.time_s // 86400 * 86400).vid:
        counts, n = vids.value_counts(), len(vids)
        heavy_hitters = [row for row in estimates if row.day_start == day_start]
        assert set(counts[counts > n / 1000].index) <= {
            row.vid for row in heavy_hitters
        }
        for row in heavy_hitters:
            assert row.day_reports == n and counts[row.vid] >= n / 2000
            assert abs(row.approx_reports - counts[row.vid]) <= n / 2000


def test_overlap_error_is_within_three_percent_of_union_size(reports):
    vids_by_xway = to_pandas(reports, "vid", "xway").groupby("xway").vid.agg(set)
    estimates = sketches.approx_expressway_overlap(reports).collect()
    assert len({(row.xway_a, row.xway_b) for row in estimates}) == math.comb(
        len(vids_by_xway), 2
    )
    for a, b, approx_union, approx_intersection in estimates:
        tolerance = 0.03 * len(vids_by_xway[a] | vids_by_xway[b])
        assert a < b and 0 <= approx_intersection <= approx_union
        assert abs(approx_union - len(vids_by_xway[a] | vids_by_xway[b])) <= tolerance
        assert (
            abs(approx_intersection - len(vids_by_xway[a] & vids_by_xway[b]))
            <= tolerance
        )


@pytest.mark.parametrize("data", ["awkward_dir", "large_sample_dir"])
def test_travel_time_quantiles_are_observed_values_within_rank_error(
    spark, request, data
):
    reports_df = read_reports(spark, request.getfixturevalue(data))
    journeys = match_entries_to_exits(reports_df).toArrow().to_pandas()
    groups = journeys.groupby(["xway", "dir", journeys.entry_time // 3600 % 24])
    durations = groups.duration_s.agg(sorted)

    estimates = sketches.approx_travel_time_quantiles(reports_df).collect()
    assert len(estimates) == len(durations)
    for *key, n, median, p95 in estimates:
        sorted_durations = durations[tuple(key)]
        assert n == len(sorted_durations)
        for q, estimate in [(0.5, median), (0.95, p95)]:
            min_rank = max(math.floor((q - 0.01) * n), 1)
            max_rank = math.ceil((q + 0.01) * n)
            assert estimate in sorted_durations[min_rank - 1 : max_rank]
