"""Shared helpers for corpus operators: text handling, tokenization, document keys and lookups."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.operators.joins import join_lookup
from lanewise.storage import materialize

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

MAX_BROADCAST_ROWS = 200_000
_PARTITIONS_PER_FILE = 16


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with all its columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def null_to_empty(text: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(text).cast("string"), F.lit(""))


def split_words(text: Column) -> Column:
    """Split a text into an array of words, preserving order."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def document_key() -> Column:
    """Build a sortable document key that handles null and duplicate ids.

    Keys sort by ``doc_id`` (nulls last), then by text hash. Rows with the same id and text count
    as one document.
    """
    return F.struct(
        F.isnull("doc_id").alias("has_no_id"),
        "doc_id",
        F.xxhash64(null_to_empty()).alias("text_hash"),
    )


def assign_fold(n_folds: int) -> Column:
    """Assign a deterministic fold from the CRC-32 of ``doc_id`` as a string. Null ids give null."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return F.struct("*").alias("row")


def eval_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Compute ``func(value)`` with ``value`` evaluated exactly once.

    The optimizer may inline a named column's expression at every reference. Inside a higher-order
    array function, that would re-tokenize the text for each of its words.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def materialize_and_join(
    rows: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Materialize a narrow lookup table, then broadcast join it if small, or use a salted join."""
    spark = lookup_df.sparkSession
    # The shuffle partition count is tuned for text data. Use fewer here to avoid small files.
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_files = max(
        n_partitions // _PARTITIONS_PER_FILE, spark.sparkContext.defaultParallelism
    )
    materialized_df = materialize(lookup_df.repartition(n_files), "lookup")
    return join_lookup(rows, materialized_df, join_keys, how, MAX_BROADCAST_ROWS)
