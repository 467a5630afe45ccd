"""Test the keyword-based secret scan against plain regexes. All credentials here are fake."""

import hashlib
import random
import re
import string
import zlib

import pyarrow.parquet as pq

from lanewise.llm.secret_scan import scan_secrets, secret_scan_query
from tests.llm.corpus import make_docs_df, make_document_table, make_edge_case_docs
from tests.support import assert_rows, collect_rows

REFERENCE_RULES = [
    (
        "assign",
        r"(?ai)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
]


def searched(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_secret_spans(spark, texts):
    rows = (
        scan_secrets(make_docs_df(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    return [list(map(tuple, row.spans)) for row in rows]


def encode_in_base(number, alphabet, length):
    base = len(alphabet)
    return "".join(alphabet[number // base**i % base] for i in reversed(range(length)))


def test_matches_full_text_regex_search(spark):
    rng = random.Random(0)
    fragments = [
        *"password PassWd secre secret token TOKEN toKen ſecret api_key ApiKey".split(),
        *"AKIA akia ABCDEF12 0123456789abcdef 0123456789abcdef f İ😀 \x80 \" ' = = :".split(),
        " ",
        "\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(3000)]
    expected = list(map(searched, texts))
    assert {span[0] for spans in expected for span in spans} == {
        "assign",
        "access",
        "hex",
    }
    assert collect_secret_spans(spark, texts) == expected


def test_token_detection_requires_valid_checksum(spark):
    body = "MadeUpForThisTest" + "x" * 13
    base62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
    body_with_checksum = body + encode_in_base(zlib.crc32(body.encode()), base62, 6)
    key = bytes.fromhex("0488ade4") + bytes(range(74))
    key += hashlib.sha256(hashlib.sha256(key).digest()).digest()[:4]
    tokens = {
        "github_token": f"ghp_{body_with_checksum}",
        "npm_token": f"npm_{body_with_checksum}",
        "wallet_key": encode_in_base(
            int.from_bytes(key), re.sub("[0OIl]", "", base62), 111
        ),
        "age_key": "AGE-SECRET-KEY-1" + "GFPYYSJZ" * 6 + "GFPQ4EGAEX",
    }
    spans = collect_secret_spans(spark, [f"é {token}." for token in tokens.values()])
    assert spans == [[(kind, 2, 2 + len(token))] for kind, token in tokens.items()]
    assert (
        collect_secret_spans(
            spark, [f"{token[:20]}7{token[21:]}" for token in tokens.values()]
        )
        == [[]] * 4
    )


def test_private_key_detection_requires_key_body(spark):
    pem_template = "-----BEGIN EC PRIVATE KEY-----\n{}\n-----END EC PRIVATE KEY-----"
    realistic_key = pem_template.format("TWFkZSB1cA" * 8)
    spans = collect_secret_spans(
        spark, [realistic_key, pem_template.format("paste it here")]
    )
    assert spans == [[("private_key", 0, len(realistic_key))], []]


def test_scans_repeated_keywords_in_linear_time(spark):
    texts = ["f" * 500_000, "AKIA" * 100_000, "token " * 100_000, "token=" * 100_000]
    assert collect_secret_spans(spark, texts) == list(map(searched, texts))


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_docs(spark)
    assert collect_rows(
        scan_secrets(docs).filter("size(spans) = 0"), "doc_id"
    ) == collect_rows(docs, "doc_id")
    assert scan_secrets(make_docs_df(spark, [])).collect() == []


def test_summary_counts_and_hashes_spans_of_basic_secret_types(spark, tmp_path):
    age_key = "AGE-SECRET-KEY-1" + "GFPYYSJZ" * 6 + "GFPQ4EGAEX"
    rows = [(1, f"token={'ab' * 16} {age_key}"), (2, None)]
    pq.write_table(make_document_table(rows), tmp_path / "documents.parquet")
    basic_spans = "assign:0:38,hex:6:38"
    expected = [
        (
            1,
            1,
            0,
            1,
            hashlib.sha256(basic_spans.encode()).hexdigest(),
            f"{basic_spans},age_key:39:113",
        ),
        (2, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
    ]
    assert_rows(secret_scan_query(spark, str(tmp_path)), expected)


def test_long_hex_dump_produces_single_span(spark):
    # Synthetic input: three million hex digits, then an assignment that overlaps the last digit.
    (row,) = scan_secrets(
        make_docs_df(spark, [(1, "0f" * 1_500_000 + "api_key=notarealkey")])
    ).collect()
    assert row.spans == [("hex", 0, 3_000_001), ("assign", 3_000_000, 3_000_019)]
