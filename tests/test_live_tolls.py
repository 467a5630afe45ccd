"""Streaming tolls stay exact on a high-volume feed and sort only the reports needed for pricing."""

import random

import pytest

from lanewise.catalog import get_query_sql
from lanewise.sources.tables import SCHEMAS
from lanewise.storage import materialize
from lanewise.streaming import tolls
from tests.support import (
    assert_rows,
    assert_same_table,
    add_sequence_numbers,
    report,
    run_sql,
    write_tables,
)


def test_free_flow_entries_skip_pricing_sort(inbox, monkeypatch):
    row_counts = {}

    def materialize_spy(df, label):
        materialized_df = materialize(df, label)
        row_counts[label] = materialized_df.count()
        return materialized_df

    monkeypatch.setattr(tolls, "materialize", materialize_spy)
    free_flow_reports = [
        report(time_s, vid=10 + time_s, seg=20) for time_s in range(500)
    ]
    inbox.add_reports(report(0, vid=2, spd=25), report(60), *free_flow_reports)
    job = tolls.TollAccounts(inbox.feed)
    job.catch_up()
    assert_rows(job.result().groupBy("pending_cents").count(), [(0, 501), (15, 1)])
    assert row_counts["quotes"] == 1


@pytest.mark.parametrize("max_broadcast", [0, 1000])
def test_tolls_match_sql_with_late_reports_and_hot_key(
    spark, tmp_path, monkeypatch, max_broadcast
):
    monkeypatch.setattr(tolls, "_MAX_SLOW_MINUTES", max_broadcast)
    rng = random.Random(6)
    reports = [
        report(
            n // 3 - rng.choice([0, 0, 0, 0, 70, 400]),
            vid=rng.choice([0, 0, 0, rng.randrange(50)]),
            spd=rng.randint(1, 80),
            seg=rng.randrange(3),
            lane=rng.choice([1, 1, 1, 4]),
        )
        for n in range(24_000)
    ]
    tables = {name: [] for name in SCHEMAS} | {
        "position_reports": add_sequence_numbers(reports)
    }
    data_dir = write_tables(tmp_path, tables)
    expected = run_sql(data_dir, get_query_sql(tolls.stream_toll_accounts_query))
    assert_same_table(
        tolls.stream_toll_accounts_query(spark, data_dir).toArrow(), expected
    )
