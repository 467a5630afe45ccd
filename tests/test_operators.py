"""Tests comparing the skew-resistant operators with simple reference implementations."""

import heapq
import math
import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from lanewise.functions.clock import DAY
from lanewise.operators import sequences
from lanewise.operators.components import connected_components
from lanewise.operators.joins import join_lookup
from lanewise.operators.ordering import (
    with_previous_row,
    with_running_max,
    with_running_sum,
    with_slice,
)
from lanewise.operators.sequences import (
    filter_in_order,
    sessionize,
    steps,
    with_history,
)
from lanewise.operators.shortest_paths import find_nearest_sources
from tests.support import assert_rows, physical_plan, collect_rows, settings

ORDER = ["key", "n"]
PLAIN_SHUFFLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture(scope="module")
def skewed():
    """Return sorted rows, half on one hot key, with sort values that exceed double precision."""
    rng = random.Random(0)
    keys = [0] * 500 + [rng.randint(-50, 50) for _ in range(500)]
    return sorted((key, 2**60 + n, rng.choice([None, n])) for n, key in enumerate(keys))


def make_df(spark, rows):
    return spark.createDataFrame(rows, "key int, n bigint, value int").repartition(5)


@pytest.mark.parametrize("n_slices", [1, 7, 5000])
def test_previous_row_crosses_slices(spark, skewed, n_slices):
    result = with_previous_row(make_df(spark, skewed), ORDER, n_slices)
    assert_rows(
        result, [(*row, previous) for row, previous in zip(skewed, [None, *skewed])]
    )


@pytest.mark.parametrize("n_slices", [1, 7, 5000])
def test_running_totals_cross_slices(spark, skewed, n_slices):
    df = make_df(spark, skewed)
    values = [value or 0 for *_, value in skewed]
    columns = {"total": F.zeroifnull("value")}
    for running_agg, combine in [(with_running_sum, None), (with_running_max, max)]:
        expected = [
            (*row, acc) for row, acc in zip(skewed, accumulate(values, combine))
        ]
        assert_rows(running_agg(df, ORDER, columns, n_slices), expected)


def test_hot_key_is_distributed_across_slices(spark, skewed):
    sizes = with_slice(make_df(spark, skewed), ORDER, 10).groupBy("slice").count()
    assert max(row["count"] for row in sizes.collect()) < len(skewed) / 4


@pytest.fixture(scope="module")
def timelines():
    """Return sparse multi-day timelines, so that steps and sessions often cross midnight."""
    rng = random.Random(1)
    return [
        (vid, time_s - 3 * DAY, rng.choice([0] * 8 + [1]))
        for vid in range(6)
        for time_s in accumulate(
            rng.choices([1, 7200, 30_000, 30_001], [9, 9, 9, vid], k=150)
        )
    ]


def test_steps_cross_midnight(spark, timelines):
    df = spark.createDataFrame(timelines, "vid int, time_s int, lane int")
    result = steps(df, ["vid"], 30_000)
    expected = [
        (*current, previous[1:])
        for previous, current in zip(timelines, timelines[1:])
        if previous[0] == current[0] and current[1] - previous[1] <= 30_000
    ]
    assert_rows(result, expected)


def test_steps_shuffle_each_column_once_and_keep_nulls(spark):
    timeline = [(None, 0, 1), (None, 30, None), (None, 60, 2), (None, None, 3)]
    result = steps(
        spark.createDataFrame(timeline, "vid int, time_s int, lane int"), ["vid"], 60
    )
    assert "struct" not in physical_plan(result).partition("Exchange")[2]
    assert_rows(result, [(None, 30, None, (0, 1)), (None, 60, 2, (30, None))])


def test_history_carries_across_empty_hours(spark, timelines):
    rows = [(vid, time_s, lane or None) for vid, time_s, lane in timelines]
    expected = []
    for _, vehicle_rows in groupby(rows, key=lambda row: row[0]):
        vehicle_rows = list(vehicle_rows)
        previous = None
        total = 0
        for row in vehicle_rows:
            expected.append((*row, previous, total, row is vehicle_rows[-1]))
            previous, total = row[2], total + (row[2] or 0)

    df = spark.createDataFrame(rows, "vid int, time_s int, lane int")
    result = with_history(df, ["vid"], previous=["lane"], summed=["lane"])
    history_columns = ["previous_lane", "earlier_lane", "is_latest"]
    assert_rows(result.select(*df.columns, *history_columns), expected)


def test_filter_in_order_drops_late_and_duplicate_reports(spark, timelines):
    rng = random.Random(5)
    arrivals = sorted(
        timelines * 2, key=lambda row: row[1] + rng.choice([0, 0, 3, 50_000])
    )
    max_time_by_vid, expected = {}, []
    for seq, (vid, time_s, _) in enumerate(arrivals):
        if time_s > max_time_by_vid.get(vid, -math.inf):
            max_time_by_vid[vid] = time_s
            expected.append((seq, vid, time_s))

    rows = [(seq, vid, time_s) for seq, (vid, time_s, _) in enumerate(arrivals)]
    result = filter_in_order(
        spark.createDataFrame(rows, "seq long, vid int, time_s int")
    )
    assert_rows(result.select("seq", "vid", "time_s"), expected)
    assert_rows(
        result.filter("is_latest").select("vid", "time_s"), max_time_by_vid.items()
    )


def test_only_hot_keys_are_deduplicated_per_second_before_order_check(
    spark, monkeypatch
):
    deduplicated_vids = []
    one_per_second = sequences.one_per_second

    def one_per_second_spy(reports, *fields):
        deduplicated_vids.extend(collect_rows(reports, "vid"))
        return one_per_second(reports, *fields)

    monkeypatch.setattr(sequences, "one_per_second", one_per_second_spy)
    # Each second has nine reports from vid 0 (the hot key), then one from another vehicle.
    reports_df = spark.range(40_000).selectExpr(
        "id AS seq", "if(id % 10 < 9, 0, 1 + id % 7) AS vid", "int(id div 10) AS time_s"
    )
    expected_seqs = [(seq,) for seq in range(40_000) if seq % 10 in (0, 9)]
    assert_rows(filter_in_order(reports_df).select("seq"), expected_seqs)
    assert deduplicated_vids == [(0,)]
    flag_counts = sequences.with_in_order_flag(reports_df).groupBy("advances").count()
    assert_rows(flag_counts, [(True, 8000), (False, 32_000)])


@pytest.mark.parametrize("min_reports", [1, 4])
def test_sessions_can_span_multiple_days(spark, timelines, min_reports):
    sessions = []
    for vid, time_s, lane in timelines:
        session = sessions[-1] if sessions else {}
        if (session.get("vid"), session.get("lane")) == (
            vid,
            lane,
        ) and time_s - session["end"] <= 30_000:
            session.update(end=time_s, n=session["n"] + 1)
        else:
            sessions.append(
                {"vid": vid, "lane": lane, "start": time_s, "end": time_s, "n": 1}
            )
    assert max(session["end"] - session["start"] for session in sessions) > 3 * DAY

    result = sessionize(
        spark.createDataFrame(timelines, "vid int, time_s int, lane int"),
        ["vid"],
        max_gap_s=30_000,
        linked=lambda previous, current: previous["lane"] == current["lane"],
        ends=["lane"],
        keep=F.col("n_reports") >= min_reports,
    )
    expected = [
        tuple(session.values()) for session in sessions if session["n"] >= min_reports
    ]
    assert_rows(
        result.select("vid", "end_lane", "start_time", "end_time", "n_reports"),
        expected,
    )


@pytest.mark.parametrize(
    ("near", "edges_per_task"), [((), 10_000), ((), 0), (["zone"], 20)]
)
def test_connected_components_of_chain_star_and_self_loop(spark, near, edges_per_task):
    rng = random.Random(2)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((-1, leaf) for leaf in range(1000, 1100)),
        (-5, -5),
    ] * 2
    zoned_edges = [(*edge, rng.randrange(9)) for edge in edges]
    edges_df = spark.createDataFrame(zoned_edges, "a long, b long, zone int")

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        labels = connected_components(edges_df, near, edges_per_task)
        groups = (
            labels.groupBy("component")
            .agg(F.sort_array(F.collect_list("node")))
            .collect()
        )
    expected = [[-5], [-1, *range(1000, 1100)], list(range(300))]
    assert sorted(nodes for _, nodes in groups) == expected
    assert all(component == nodes[0] for component, nodes in groups)


@pytest.mark.parametrize("edges_per_block", [10_000, 30])
def test_nearest_sources_match_multi_source_dijkstra(spark, edges_per_block):
    rng = random.Random(3)
    links = [
        *((n, n + 1) for n in range(119)),
        *(rng.sample(range(5, 120), 2) for _ in range(12)),
    ]
    edges = [
        (origin, target, rng.randint(1, 2), origin // 20) for origin, target in links
    ]
    sources = [5, 40, 41, 999]

    expected = {}
    queue = [(0, source, source) for source in sources]
    while queue:
        distance, source, node = heapq.heappop(queue)
        if expected.setdefault(node, (distance, source)) == (distance, source):
            for _, target, cost, _ in (edge for edge in edges if edge[0] == node):
                heapq.heappush(queue, (distance + cost, source, target))

    routes = find_nearest_sources(
        spark.createDataFrame(edges, "origin long, target long, cost long, region int"),
        spark.createDataFrame([(source,) for source in sources], "node long"),
        edges_per_block,
    )
    assert_rows(routes, [(node, *route) for node, route in expected.items()])


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_salts_hot_key_when_lookup_is_too_large_to_broadcast(spark, skewed, how):
    df = make_df(spark, skewed)
    lookup = spark.createDataFrame(
        [(key, -key) for key in range(30)], "key int, looked_up int"
    )
    with settings(spark, PLAIN_SHUFFLE_SETTINGS):
        joined = join_lookup(df, lookup, ["key"], how, max_broadcast_rows=10)
        assert collect_rows(joined) == collect_rows(df.join(lookup, "key", how))
        assert (
            max(collect_rows(joined, F.spark_partition_id()).values()) < len(skewed) / 4
        )


def test_join_salts_duplicate_rows_with_unhashable_columns(spark):
    key = F.when(F.col("id") % 2 == 1, F.col("id")).otherwise(0).alias("key")
    tags = F.create_map(F.lit("a"), F.lit(1))
    extra = F.array(F.parse_json(F.lit("{}")))
    details = F.struct(
        tags.alias("tags"), extra.alias("extra"), F.lit(1).alias("odd.name")
    )
    df = spark.range(40_000, numPartitions=40).select(key, details.alias("details"))
    lookup = spark.range(40_000).select(
        F.col("id").alias("key"), F.negative("id").alias("value")
    )
    with settings(spark, PLAIN_SHUFFLE_SETTINGS):
        joined = join_lookup(df, lookup, ["key"], max_broadcast_rows=10)
        assert collect_rows(joined, "key", "value") == collect_rows(
            df, "key", F.negative("key")
        )
        assert len(collect_rows(joined.filter("value = 0"), F.spark_partition_id())) > 1


@pytest.mark.parametrize("n_rows", [0, 1000])
def test_join_does_not_salt_uniform_keys(spark, n_rows):
    joined = join_lookup(
        spark.range(n_rows), spark.range(500), ["id"], max_broadcast_rows=10
    )
    assert "salt" not in physical_plan(joined) and joined.count() == min(n_rows, 500)
