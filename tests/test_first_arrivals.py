"""Tests for deduplicating resent reports in batches below and above the broadcast threshold."""

from functools import partial

import pytest

from lanewise.domain import REPORT_FIELDS
from lanewise.operators.joins import with_keys_of
from lanewise.streaming import first_arrivals
from lanewise.streaming.first_arrivals import DropResentReports
from tests.support import (
    assert_rows,
    make_reports_df,
    add_sequence_numbers,
    report,
    table,
    with_read_count,
)


@pytest.fixture(params=["small", "large"])
def batch_size(request, monkeypatch):
    if request.param == "large":
        never_broadcast = partial(with_keys_of, max_broadcast_rows=0)
        monkeypatch.setattr(first_arrivals, "with_keys_of", never_broadcast)
    return request.param


def test_first_batch_is_read_once(spark, inbox):
    batch_df, rows_read = with_read_count(
        make_reports_df(spark, [report(5), report(5), report(35)])
    )
    job = DropResentReports(inbox.feed)
    job.process(batch_df.selectExpr("*", "0L AS hour_start"), 0)
    assert rows_read.value == 3
    assert_rows(job.result().select("seq"), [(1,), (3,)])


def test_subsequent_batch_is_read_twice_plus_once_if_broadcast(
    spark, inbox, batch_size
):
    inbox.add_reports(report(5), report(35))
    job = DropResentReports(inbox.feed)
    job.catch_up()
    incoming_df = table(
        spark,
        "position_reports",
        add_sequence_numbers([report(5), report(65)], first_seq=3),
    )
    batch_df, rows_read = with_read_count(incoming_df)
    job.process(batch_df.selectExpr("*", "0L AS hour_start"), 1)
    assert rows_read.value == incoming_df.count() * {"small": 3, "large": 2}[batch_size]
    assert_rows(job.result().select("seq"), [(1,), (2,), (4,)])


def test_deduplication_is_null_safe_across_an_empty_batch(inbox, batch_size):
    nulls, zeros = (
        report(-1, **dict.fromkeys(REPORT_FIELDS[1:], v)) for v in (None, 0)
    )
    inbox.add_reports(nulls, nulls, report(-1, vid=None), report(-2))
    inbox.add_reports()
    inbox.add_reports(zeros, nulls, report(-1, vid=None), report(-1, spd=None), zeros)
    job = DropResentReports(inbox.feed)
    job.catch_up()
    assert_rows(job.result().select("seq"), [(1,), (3,), (4,), (5,), (8,)])


@pytest.mark.parametrize(
    ("max_broadcast_rows", "exact", "kept"),
    [
        (3, True, [1, None]),
        (3, False, [1, None]),
        (2, True, [1, None]),
        (2, False, [1, 2, None]),
    ],
)
def test_unmatched_keys_are_retained_only_when_inexact_and_above_broadcast_threshold(
    spark, max_broadcast_rows, exact, kept
):
    batch_df = spark.createDataFrame([(1,), (1,), (None,)], "vid int")
    stored_df = spark.createDataFrame([(1,), (2,), (None,)], "vid int")
    result_df = with_keys_of(
        batch_df, stored_df, ["vid"], max_broadcast_rows, exact=exact
    )
    assert_rows(result_df, [(vid,) for vid in kept])
