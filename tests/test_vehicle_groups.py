"""Tests for detecting convoys and separating the tracks of vehicles that share an ID."""

import random

import pytest
from pyspark.sql import functions as F

from lanewise.catalog import discover_queries, get_query_sql
from lanewise.operators import components, shortest_paths
from lanewise.plans import convoys
from lanewise.plans.convoys import convoy_groups, convoy_groups_query
from lanewise.plans.shared_tags import shared_tags, split_shared_tag_tracks
from lanewise.sources.tables import SCHEMAS, read_reports
from lanewise.storage import materialize
from tests.support import (
    assert_rows,
    assert_same_table,
    make_reports_df,
    add_sequence_numbers,
    physical_plan,
    report,
    collect_rows,
    run_sql,
    write_tables,
)


def test_convoys_of_frequent_travellers_match_all_pairs_reference(spark, tmp_path):
    rng = random.Random(4)
    entry_counts = [*(rng.randint(1, 60) for _ in range(60)), 1100, 1200]
    entries = [
        report(60 * minute, vid=vid, lane=0)
        for vid, n_entries in enumerate(entry_counts)
        for minute in rng.sample(range(40 * vid, 40 * vid + 4 * n_entries), n_entries)
    ]
    tables = {name: [] for name in SCHEMAS} | {
        "position_reports": add_sequence_numbers(entries)
    }
    data_dir = write_tables(tmp_path, tables)
    expected = run_sql(data_dir, get_query_sql(convoy_groups_query))
    assert 4 < expected.num_rows < len(entry_counts)
    assert_same_table(convoy_groups_query(spark, data_dir).toArrow(), expected)


def test_large_fleet_and_skewed_ramp_avoid_all_pairs_join(spark):
    n = 100_000
    vid = F.col("id")
    # All vehicles share minute 0. The first n also share minute 1; the rest share a minute per pair.
    second_minute = F.when(vid < n, 1).otherwise(F.floor(vid / 2))
    entries_df = spark.range(2 * n).select(
        vid.alias("vid"),
        F.explode(F.array(F.lit(0), second_minute * 60)).alias("time_s"),
        *(F.lit(0).alias(name) for name in ("xway", "dir", "seg", "lane")),
    )
    counts_df = convoy_groups(entries_df).groupBy("group_size", "n_links").count()
    assert_rows(counts_df, [(n, n - 1, n), (2, 1, n)])


def test_fleet_with_differing_entry_sets_avoids_all_pairs_join(spark):
    n = 100_000
    # All vehicles share minutes 0 and 1; each consecutive pair also shares a third minute.
    entries_df = spark.range(n).selectExpr(
        "id AS vid",
        "explode(array(0, 60, 120 + id div 2 * 60)) AS time_s",
        *(f"0 AS {name}" for name in ("xway", "dir", "seg", "lane")),
    )
    assert_rows(
        convoy_groups(entries_df).groupBy("group_size", "n_links").count(),
        [(n, n - 1, n)],
    )


def test_convoy_subsets_entries_and_pairs_are_not_broadcast(spark, monkeypatch):
    plans = []

    def materialize_spy(df, label):
        plans.append(physical_plan(df))
        return materialize(df, label)

    monkeypatch.setattr(convoys, "materialize", materialize_spy)
    # Thirty pairs share ten entries each, so 600 reports expand to 30,000 distinct subsets.
    entries = [
        report(600 * (vid // 2) + 60 * n, vid=vid, lane=0)
        for vid in range(60)
        for n in range(10)
    ]
    groups_df = convoy_groups(make_reports_df(spark, entries))
    assert_rows(groups_df, [(vid, vid - vid % 2, 2, 1) for vid in range(60)])
    assert not any("Broadcast" in plan for plan in [*plans, physical_plan(groups_df)])


def test_convoys_of_occasional_and_frequent_travellers_match_all_pairs_reference(
    spark, tmp_path
):
    rng, entries = random.Random(5), []
    for vid in range(150):
        unshared_minutes = range(
            100 * (vid + 1), 100 * (vid + 1) + rng.choice([0, 0, 8, 15, 30])
        )
        minutes = [*rng.sample(range(40), rng.randint(1, 14)), *unshared_minutes]
        entries += [report(60 * minute, vid=vid, lane=0) for minute in minutes]
    tables = {name: [] for name in SCHEMAS} | {
        "position_reports": add_sequence_numbers(entries)
    }
    data_dir = write_tables(tmp_path, tables)
    expected = run_sql(data_dir, get_query_sql(convoy_groups_query))
    assert_same_table(convoy_groups_query(spark, data_dir).toArrow(), expected)


@pytest.mark.parametrize(
    "name",
    [
        "convoy_groups",
        "patrol_response_times",
        "split_shared_tag_tracks",
        "traffic_jam_extents",
    ],
)
def test_distributed_graph_results_match_single_task(
    spark, awkward_dir, monkeypatch, name
):
    expected = collect_rows(discover_queries()[name](spark, awkward_dir))
    monkeypatch.setattr(components, "EDGES_PER_TASK", 2)
    monkeypatch.setattr(shortest_paths, "EDGES_PER_BLOCK", 10)
    assert (
        expected
        and collect_rows(discover_queries()[name](spark, awkward_dir)) == expected
    )


def test_track_splitting_handles_overtaking_and_missing_or_duplicate_reports(spark):
    fast = [report(30 * n, spd=80, pos=1000 + 3520 * n) for n in range(8) if n != 5]
    slow = [report(30 * n, spd=40, pos=5000 + 1760 * n) for n in range(8)]
    unshared = [report(30 * n, vid=2, pos=2640 * n) for n in range(8)]
    reports_df = make_reports_df(
        spark, [*fast, *slow, fast[2], report(60, pos=None), *unshared]
    )
    tracks_df = split_shared_tag_tracks(reports_df).select("seq", "track_id")
    assert_rows(tracks_df, enumerate([1] * 7 + [8] * 8 + [1, None], 1))


def test_track_splitting_recovers_vehicles_assigned_the_same_id(spark, sample_dir):
    reports_df = read_reports(spark, sample_dir).dropna(
        subset=["vid", "xway", "dir", "pos"]
    )
    unshared_df = reports_df.join(shared_tags(reports_df), "vid", "anti")
    shared_id_df = unshared_df.withColumns({"true_vid": F.col("vid"), "vid": F.lit(0)})
    tracks_pdf = split_shared_tag_tracks(shared_id_df).toArrow().to_pandas()
    assert len(tracks_pdf) == unshared_df.count() and tracks_pdf.track_id.notna().all()

    majority_counts = (
        tracks_pdf.groupby(["track_id", "true_vid"]).size().groupby("track_id").max()
    )
    purity = majority_counts.sum() / len(tracks_pdf)
    true_tracks = tracks_pdf.sort_values("time_s").groupby(["true_vid", "xway", "dir"])
    is_same_track = (true_tracks.track_id.diff() == 0)[true_tracks.time_s.diff() <= 60]
    assert purity > 0.99 and is_same_track.mean() > 0.98
