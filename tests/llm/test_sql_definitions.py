"""Test the corpus queries against their unoptimized reference SQL definitions."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lanewise.catalog import get_query_sql
from lanewise.llm.line_dedup import line_dedup_query
from lanewise.llm.near_dedup import near_duplicates_query
from lanewise.llm.quality_rules import quality_ledger_query
from lanewise.llm.warc_pages import warc_round_trip_query
from tests.llm.corpus import EDGE_CASE_ROWS, make_document_table, random_text

QUERIES = [
    line_dedup_query,
    near_duplicates_query,
    quality_ledger_query,
    warc_round_trip_query,
]


@pytest.fixture(scope="module")
def repetitive_dir(tmp_path_factory):
    """Write synthetic documents and pages with repeated lines, duplicates and edge cases."""
    rng = random.Random(0)
    line_pool = [
        "",
        " - item\r",
        "more…",
        "Dumb clown",
        *(random_text(n, 4 + 7 * n) for n in range(9)),
    ]
    texts = ["\n".join(rng.choices(line_pool, k=n % 9)) for n in range(200)]
    texts += [*texts[:30], *(text for _, text, *_ in EDGE_CASE_ROWS)]
    ids = rng.sample(range(-1000, 1000), len(texts))
    data_dir = tmp_path_factory.mktemp("repetitive")
    pq.write_table(make_document_table(zip(ids, texts)), data_dir / "documents.parquet")
    urls = [f"http://example.org/{page_id}" for page_id in ids]
    pq.write_table(
        pa.table({"page_id": ids, "url": urls, "html": texts}),
        data_dir / "pages.parquet",
    )
    return str(data_dir)


@pytest.mark.parametrize("tables", ["sample_dir", "repetitive_dir"])
@pytest.mark.parametrize("query", QUERIES)
def test_query_matches_reference_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(get_query_sql(query)).to_arrow_table()
    actual = query(spark, data_dir).toArrow()
    sort_key = expected.column_names[0]
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows > 0
    for actual_row, expected_row in zip(
        actual.sort_by(sort_key).to_pylist(), expected.sort_by(sort_key).to_pylist()
    ):
        assert actual_row == expected_row
