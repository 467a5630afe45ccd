"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve the input columns. Each result is written to Parquet and read back
to truncate lineage, so losing an executor recomputes at most one stage.

The pipeline accepts null, empty and very long texts, null and duplicate ids, extra columns and
empty tables. See each stage for how they are handled.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from lanewise.llm.documents import read_corpus
from lanewise.llm.line_dedup import remove_repeated_runs
from lanewise.llm.mixing import sample_mixture
from lanewise.llm.near_dedup import drop_near_duplicates
from lanewise.llm.packing import assemble_sequences, pack, word_vocabulary
from lanewise.llm.quality_rules import filter_by_policy
from lanewise.session import get_session
from lanewise.sinks.files import store
from lanewise.storage import require_absent, scoped_intermediates


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the current quality policy, including null and empty texts."""
    return filter_by_policy(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and drop documents this empties.

    Null and empty input texts are kept. Duplicate rows count as one document and are not
    deduplicated against each other.
    """
    return remove_repeated_runs(docs)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% five-word shingle overlap), keeping the lowest id per cluster.

    Exact duplicate rows are also reduced to one. Null and empty texts are kept.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half the tokens, flattening the source and language mix but preserving the topic mix.

    A null source or language is a separate category. Null and empty texts are never sampled.
    """
    return sample_mixture(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences. A null or empty text yields one end token."""
    return pack(docs, word_vocabulary())


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", dedup_lines),
    ("minhash_near_dedup", dedup_documents),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed sequence pieces."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        with scoped_intermediates(spark):
            docs = store(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Build a Parquet table of training sequences from the documents in a data directory."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--input", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument("--output", required=True, help="new table for the sequences")
    args = parser.parse_args()
    spark = get_session()
    require_absent(spark, args.output)
    assemble_sequences(run(spark, args.input)).write.parquet(args.output)


if __name__ == "__main__":
    main()
