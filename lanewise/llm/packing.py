"""Pack tokenized documents into fixed-length sequences by concatenating and splitting them.

The first pass tokenizes each partition and records each document's offset within it. Prefix sums
over the per-partition token counts convert these to offsets in a global token stream, and the
second pass splits that stream at every multiple of the sequence length. Only the last sequence can
need padding.

Computing offsets does not shuffle any tokens. The first pass is materialized, so the counts and the
splits come from the same rows even if tasks are retried. Documents are packed in input order.
"""

import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer
from tokenizers.models import Model

from lanewise.llm.batches import iter_chunks
from lanewise.llm.documents import (
    eval_once,
    materialize_and_join,
    null_to_empty,
    read_corpus,
)
from lanewise.operators.ordering import with_running_sum
from lanewise.storage import materialize

SEQUENCE_LENGTH = 2048

# Token IDs are stored as little-endian unsigned 32-bit integers.
_ID_BYTES = 4

# Limits the cache to about 50 MB. Capitalized or punctuated word forms are cheap to rebuild from
# their cached parts, so only the first, most frequent ones get their own entry.
_MAX_CACHED_WORDS = 340_000
_MAX_CACHED_FORMS = 80_000
_MAX_CACHED_WORD_LENGTH = 32

# Latin and Cyrillic letters that lowercase to a single character regardless of context.
_PLAIN_LETTERS = "".join(
    re.findall("[A-Za-zÀ-ÖØ-öø-įı-žЀ-џ]", "".join(map(chr, range(0x460))))
)
_PLAIN_WORD = re.compile(f"([{_PLAIN_LETTERS}]+)([.,;:!?]*)")


@dataclass(frozen=True)
class Vocabulary:
    """The path to a ``tokenizers`` definition file and the end-of-document token ID.

    Set ``uncased_words`` if the tokenizer ignores whitespace and case, and encodes each run of
    letters independently. This enables a word cache that produces the same IDs several times
    faster. The file only needs to exist on the driver.
    """

    path: str
    end_id: int
    uncased_words: bool = False


def word_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Return the word-level BPE vocabulary in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return Vocabulary(str(path), end_id=1, uncased_words=True)


class _CachingEncoder(dict[str, bytes]):
    """Maps text to packed token IDs, caching short words for the lifetime of the worker."""

    def __init__(self, vocabulary: Vocabulary):
        self._definition = Path(vocabulary.path).read_text(encoding="utf-8")
        self._by_words = vocabulary.uncased_words
        self._end = vocabulary.end_id.to_bytes(_ID_BYTES, "little")

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        return Tokenizer.from_str(self._definition)

    @cached_property
    def _model(self) -> Model:
        return self._tokenizer.model

    @cached_property
    def _spelling(self) -> dict[int, str]:
        """Map each plain letter to its pre-tokenized form, which may be one symbol per byte."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        return {
            ord(letter): pre_tokenizer.pre_tokenize_str(
                normalizer.normalize_str(letter)
            )[0][0]
            for letter in _PLAIN_LETTERS
        }

    def __missing__(self, text: str) -> bytes:
        capacity = _MAX_CACHED_WORDS
        word_match = self._by_words and _PLAIN_WORD.fullmatch(text)
        if not word_match:
            (encoding,) = self._tokenizer.encode_batch_fast(
                [text], add_special_tokens=False
            )
            ids = array("I", encoding.ids).tobytes()
        elif (word := word_match[1].lower()) == text:
            # Skip normalization and pre-tokenization, which dominate runtime and are not needed.
            model_input = text if text.isascii() else text.translate(self._spelling)
            ids = array(
                "I", [token.id for token in self._model.tokenize(model_input)]
            ).tobytes()
        else:
            ids = self[word] + self[word_match[2]]
            capacity = _MAX_CACHED_FORMS
        if len(self) < capacity and len(text) <= _MAX_CACHED_WORD_LENGTH:
            self[text] = ids
        return ids

    def _each(self, texts: pa.Array) -> pa.Array:
        ids = map(self.__getitem__, texts.to_numpy(zero_copy_only=False))
        return pa.array(list(ids), pa.binary())

    def documents(self, texts: pa.Array) -> pa.Array:
        """Encode each text and append the end token. Each distinct word is looked up once."""
        if self._by_words:
            word_lists = pc.ascii_split_whitespace(texts)
            words = word_lists.flatten().dictionary_encode()
            encoded_words = self._each(words.dictionary).take(words.indices)
            ids = pc.binary_join(
                pa.ListArray.from_arrays(word_lists.offsets, encoded_words), b""
            )
        else:
            ids = self._each(texts)
        return pc.binary_join_element_wise(ids, self._end, b"")


def _tokenize(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each row's token IDs, token count, partition ID and token offset in the partition."""
    encoder = docs.sparkSession.sparkContext.broadcast(_CachingEncoder(vocabulary))
    schema = StructType([docs.select("doc_id").schema[0]]).add("part", "long")
    schema.add("before_in_part", "long").add("doc_tokens", "long").add("ids", "binary")

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        offset = 0
        for chunk in iter_chunks(batches, "text"):
            ids = encoder.value.documents(chunk["text"])
            lengths = pc.binary_length(ids).to_numpy().astype(np.int64) // _ID_BYTES
            ends = offset + np.cumsum(lengths)
            offset = ends[-1]
            columns = [
                chunk["doc_id"],
                np.full(len(ids), partition_id),
                ends - lengths,
                lengths,
                ids,
            ]
            yield pa.record_batch(columns, names=schema.names)

    texts = docs.select("doc_id", F.make_valid_utf8(null_to_empty()).alias("text"))
    return texts.mapInArrow(encode_partition, schema)


def _split_into_pieces(
    ids: Column, doc_start: Column, n_tokens: Column, sequence_length: int
) -> Column:
    """Split a document at sequence boundaries, given its global token offset ``doc_start``."""
    doc_end = doc_start + n_tokens

    def get_sequence_id(position: Column) -> Column:
        return F.call_function("div", position, F.lit(sequence_length))

    def build_piece(sequence_id: Column) -> Column:
        sequence_start = sequence_id * sequence_length
        piece_start = F.greatest(doc_start, sequence_start)
        length = F.least(doc_end, sequence_start + sequence_length) - piece_start
        return F.struct(
            (piece_start - doc_start).alias("start"),
            length.alias("length"),
            sequence_id.alias("sequence_id"),
            (piece_start - sequence_start).alias("offset"),
            ids.substr(
                (piece_start - doc_start) * _ID_BYTES + 1, length * _ID_BYTES
            ).alias("ids"),
        )

    return F.transform(
        F.sequence(get_sequence_id(doc_start), get_sequence_id(doc_end - 1)),
        build_piece,
    )


def pack(
    docs: DataFrame, vocabulary: Vocabulary, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize documents and split them at sequence boundaries, returning one row per piece.

    Each row has ``doc_id`` and ``doc_tokens``; ``start`` and ``length`` within the document;
    ``sequence_id`` and ``offset`` within that sequence; and ``ids`` as little-endian 32-bit
    integers.

    A null or empty text produces only the end token. Duplicate rows are packed separately, and
    null document IDs are preserved. Empty input returns no rows.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be at least 1")
    tokenized = materialize(_tokenize(docs, vocabulary), "token-ids")
    totals = tokenized.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    prefix_sums = with_running_sum(
        materialize(totals, "totals"), ["part"], {"end": F.col("total")}
    )
    offsets = prefix_sums.select(
        "part", (F.col("end") - F.col("total")).alias("before_part")
    )

    doc_start = F.col("before_part") + F.col("before_in_part")
    pieces = eval_once(
        F.col("ids"),
        lambda ids: _split_into_pieces(
            ids, doc_start, F.col("doc_tokens"), sequence_length
        ),
    )
    return materialize_and_join(tokenized, offsets, ["part"]).select(
        "doc_id", "doc_tokens", F.inline(pieces)
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into sequences: ``sequence_id``, ``ids``, ``n_tokens``, ``boundaries``.

    ``boundaries`` holds each piece's ``offset``, ``length`` and ``doc_id``, for attention masks. A
    short sequence is padded to ``sequence_length`` unless its length is a power of two.
    """
    piece_struct = F.struct("offset", "length", "doc_id", "ids")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(piece_struct)).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    n_padding = F.when(F.bit_count("n_tokens") > 1, sequence_length - F.col("n_tokens"))
    pad_hex = F.lit(pad_id.to_bytes(_ID_BYTES, "little").hex())
    padding = F.unhex(F.repeat(pad_hex, F.zeroifnull(n_padding).cast("int")))
    token_ids = F.aggregate(
        F.col("pieces.ids"), F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        F.concat(token_ids, padding).alias("ids"),
        "n_tokens",
        F.transform("pieces", lambda piece: piece.dropFields("ids")).alias(
            "boundaries"
        ),
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Replace each piece's token IDs with their CRC-32 to produce a compact packing manifest."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def packed_pieces_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corpus's packing manifest for sequences of 2,048 tokens."""
    return with_checksums(pack(read_corpus(spark, data_dir), word_vocabulary()))
