"""Verify that each query with a SQL definition returns exactly the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from lanewise.catalog import discover_queries, get_query_sql
from lanewise.sources.tables import read_reports
from lanewise.streaming.first_arrivals import DropResentReports
from lanewise.streaming.live_tables import (
    EntryExitMatch,
    ExpresswayVisits,
    LastPositions,
    RollingSegmentSpeed,
)
from lanewise.streaming.replay import replay
from lanewise.streaming.reports import ClosedHours
from lanewise.streaming.tolls import TollAccounts
from lanewise.streaming.vehicle_runs import SpeedingEpisodes, StoppedVehicleAlerts
from tests.support import assert_same_table, run_sql

QUERIES = discover_queries()
DEFINITIONS = {
    name: sql for name, query in QUERIES.items() if (sql := get_query_sql(query))
}

STATEFUL_JOBS = {
    "stream_closed_hours": ClosedHours,
    "stream_drop_resent_reports": DropResentReports,
    "stream_entry_exit_match": EntryExitMatch,
    "stream_expressway_visits": ExpresswayVisits,
    "stream_rolling_segment_speed": RollingSegmentSpeed,
    "stream_speeding_episodes": SpeedingEpisodes,
    "stream_stopped_vehicle_alerts": StoppedVehicleAlerts,
    "stream_toll_accounts": TollAccounts,
    "stream_vehicle_last_position": LastPositions,
}


def make_small_batch_query(job_factory):
    def query(spark, data_dir):
        return replay(
            read_reports(spark, data_dir), job_factory, n_deliveries=10
        ).result()

    return query


CASES = [
    *(
        pytest.param(
            name, make_small_batch_query(job_cls), "awkward", id=f"{name}-small-batches"
        )
        for name, job_cls in STATEFUL_JOBS.items()
    ),
    *(
        pytest.param(name, QUERIES[name], dataset, id=f"{name}-{dataset}")
        for name in DEFINITIONS
        for dataset in ("awkward", "sample", "silent")
    ),
]


@pytest.fixture(scope="module")
def results(spark, request):
    """Run the selected cases concurrently, since a query on small tables leaves most cores idle."""

    def run_query(query, data_dir):
        return query(spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(max_workers=6)
    futures = {}
    for item in request.session.items:
        if item.function is test_query_meets_its_definition:
            query, dataset = (
                item.callspec.params["query"],
                item.callspec.params["tables"],
            )
            data_dir = request.getfixturevalue(f"{dataset}_dir")
            futures[query, dataset] = pool.submit(run_query, query, data_dir)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "query", "tables"), CASES)
def test_query_meets_its_definition(request, results, name, query, tables):
    expected = run_sql(request.getfixturevalue(f"{tables}_dir"), DEFINITIONS[name])
    assert expected.num_rows > 0 or tables == "silent"
    assert_same_table(results[query, tables].result(), expected)


@pytest.mark.parametrize("name", [name for name in QUERIES if name not in DEFINITIONS])
def test_approximate_queries_return_no_rows_for_empty_input(spark, silent_dir, name):
    assert QUERIES[name](spark, silent_dir).collect() == []
