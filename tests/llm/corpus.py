"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)

# Names that the operators use for their intermediate and output columns.
_CLASHING_COLUMNS = (
    """row key hash lines count n n_words n_tokens kept failure_bits topic draw weight
probability sampled node component leader digest score spans size part ids start statistics label
deleted_lines payload header page content quality position""".split()
)


def random_text(seed, n_words):
    """Generate a text of random words that are unlikely to recur with another seed."""
    rng = random.Random(seed)
    words = (rng.choices("ghiklmnoprstu", k=rng.randint(4, 8)) for _ in range(n_words))
    return " ".join(map("".join, words))


def make_document_table(rows):
    """Build an Arrow table from ``(doc_id, text[, lang[, source]])`` rows."""
    records = (
        dict(zip(DOCUMENT_SCHEMA.names, row))
        | {"n_chars": None if row[1] is None else len(row[1])}
        for row in rows
    )
    return pa.Table.from_pylist(list(records), DOCUMENT_SCHEMA)


def make_docs_df(spark, rows):
    """Return the rows of :func:`make_document_table` as a DataFrame with multiple partitions."""
    return spark.createDataFrame(make_document_table(rows)).repartition(3)


def with_clashing_columns(df):
    return df.withColumns(
        {name: F.lit(f"own {name}") for name in [*_CLASHING_COLUMNS, "odd.name"]}
    )


LONG_TEXT = "\n".join(random_text(f"long {line}", 30) for line in range(5000))

# Nulls in every column, blank texts, a very long text and word, and duplicate ids and rows.
EDGE_CASE_ROWS = [
    (1, None, "en", "web"),
    (2, "", None, "web"),
    (3, " \t\n\r\x0b\x0c", "en", None),
    (4, "one", "en", "web"),
    (5, "Ünï côde 😀 İß  x\x00y\x1c z\x85", "de", "books"),
    (6, LONG_TEXT, "en", "books"),
    (7, "z" * 300_000, "en", "web"),
    (8, random_text("repeated", 60), "en", "web"),
    (8, random_text("repeated", 60), "en", "web"),
    (8, random_text("same id", 60), "de", "web"),
    (None, random_text("no id", 60), None, None),
    (None, None, None, None),
    (-(2**63), random_text("lowest", 60), "de", "books"),
    (2**63 - 1, random_text("highest", 60), "en", "books"),
]


def make_edge_case_docs(spark):
    return with_clashing_columns(make_docs_df(spark, EDGE_CASE_ROWS))
