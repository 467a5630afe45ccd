"""Test sequence packing against full-text tokenization."""

import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from lanewise.llm.packing import (
    Vocabulary,
    assemble_sequences,
    pack,
    with_checksums,
    word_vocabulary,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_docs_df,
    random_text,
    with_clashing_columns,
)

TRICKY_TEXTS = [
    "It's 2024: we'll see.\nIT'S  ΟΔΟΣ ΟΔΟΣ.",
    "e ́ é ' s 's",
    "a<|endoftext|>b <|startoftext|>",
    "日本語　テキスト​!",
]


def decode_token_ids(packed):
    return np.frombuffer(packed, "<u4").tolist()


def unpack_documents(segments, sequence_length):
    """Assert that the packed segments are contiguous and reassemble them into documents."""
    documents, position = [], 0
    for segment in segments.orderBy("sequence_id", "offset").collect():
        assert (segment.sequence_id, segment.offset) == divmod(
            position, sequence_length
        )
        assert 0 < segment.length <= sequence_length - segment.offset
        if segment.start == 0:
            documents.append((segment.doc_id, segment.doc_tokens, []))
        doc_id, doc_tokens, ids = documents[-1]
        assert (segment.doc_id, segment.doc_tokens, segment.start) == (
            doc_id,
            doc_tokens,
            len(ids),
        )
        ids += decode_token_ids(segment.ids)
        position += segment.length
    assert all(len(ids) == doc_tokens for _, doc_tokens, ids in documents)
    return Counter((doc_id, tuple(ids)) for doc_id, _, ids in documents)


def reference_tokenize(rows, vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary.path)
    return Counter(
        (
            doc_id,
            (
                *tokenizer.encode(text or "", add_special_tokens=False).ids,
                vocabulary.end_id,
            ),
        )
        for doc_id, text, *_ in rows
    )


@pytest.mark.parametrize("sequence_length", [1, 7, 2048])
def test_each_token_appears_in_exactly_one_segment(spark, sequence_length):
    rows = list(enumerate([*TRICKY_TEXTS, *(random_text(n, n) for n in range(50))]))
    segments = pack(make_docs_df(spark, rows), word_vocabulary(), sequence_length)
    assert unpack_documents(segments, sequence_length) == reference_tokenize(
        rows, word_vocabulary()
    )


def test_word_cache_matches_full_text_tokenization_across_scripts(spark):
    rng = random.Random(0)
    # Latin, Greek and Cyrillic, with control characters and combining marks.
    characters = list(map(chr, range(0x530)))
    texts = [f"{c} {c}{c} a{c} {c}a É{c}. {c}ß?! {c}'s" for c in characters]
    texts += [
        "".join(rng.choices([*characters, *" .ae" * 200], k=300)) for _ in range(300)
    ]
    rows = list(enumerate(texts))
    vocabulary = word_vocabulary()
    assert unpack_documents(
        pack(make_docs_df(spark, rows), vocabulary), 2048
    ) == reference_tokenize(rows, vocabulary)


def test_matches_full_text_tokenization_on_sample_data(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    expected = reference_tokenize(docs.collect(), word_vocabulary())
    assert unpack_documents(pack(docs, word_vocabulary()), 2048) == expected


def test_whitespace_preserving_vocabulary_uses_full_text_tokenization(spark):
    vocabulary = Vocabulary(
        str(Path(word_vocabulary().path).with_name("byte_bpe_50k.json")), 50256
    )
    rows = list(enumerate(TRICKY_TEXTS))
    assert unpack_documents(
        pack(make_docs_df(spark, rows), vocabulary, 16), 16
    ) == reference_tokenize(rows, vocabulary)


def test_handles_edge_case_rows(spark):
    docs = with_clashing_columns(make_docs_df(spark, EDGE_CASE_ROWS).repartition(20))
    assert unpack_documents(pack(docs, word_vocabulary()), 2048) == reference_tokenize(
        EDGE_CASE_ROWS, word_vocabulary()
    )
    assert (
        assemble_sequences(pack(make_docs_df(spark, []), word_vocabulary())).collect()
        == []
    )


@pytest.mark.parametrize(("n_last", "padded"), [(3, 8), (4, 4), (8, 8)])
def test_pads_only_last_sequence_unless_length_is_power_of_two(spark, n_last, padded):
    docs = make_docs_df(spark, [(1, "a " * 4), (2, "a " * (2 + n_last))]).orderBy(
        "doc_id"
    )
    first, last = (
        assemble_sequences(pack(docs, word_vocabulary(), 8), 8, 99)
        .orderBy("sequence_id")
        .collect()
    )
    a_id = decode_token_ids(first.ids)[0]
    assert decode_token_ids(first.ids) == [a_id, a_id, a_id, a_id, 1, a_id, a_id, a_id]
    assert first.boundaries == [(0, 5, 1), (5, 3, 2)]
    assert decode_token_ids(last.ids) == [a_id] * (n_last - 1) + [1] + [99] * (
        padded - n_last
    )
    assert last.n_tokens == n_last


def test_manifest_contains_checksum_of_token_ids(spark):
    (segment,) = with_checksums(
        pack(make_docs_df(spark, [(5, None)]), word_vocabulary())
    ).collect()
    assert segment == (5, 0, 1, zlib.crc32(b"\1\0\0\0"), 1, 0, 0)
