"""Test queries against hand-computed results, so the reference SQL is not the only check."""

from collections import Counter

import pytest

from lanewise.catalog import discover_queries
from lanewise.sources.tables import SCHEMAS
from tests.support import write_tables
from tests.worked_cases import CASES


def round_rows(rows):
    return Counter(
        tuple(round(v, 6) if isinstance(v, float) else v for v in row) for row in rows
    )


@pytest.mark.parametrize("name", CASES)
def test_query_matches_hand_computed_result(spark, tmp_path, name):
    tables, expected = CASES[name]
    data_dir = write_tables(tmp_path, {table: [] for table in SCHEMAS} | tables)
    rows = discover_queries()[name](spark, data_dir).toArrow().to_pylist()
    assert round_rows(row.values() for row in rows) == round_rows(expected)
