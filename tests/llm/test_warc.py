"""Byte-exact round-trip tests for WARC files and the archive. All records are synthetic."""

import base64
import gzip
import hashlib
import random
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lanewise.llm.warc_archive import WarcArchive
from lanewise.llm.warc_files import header_field, read_warc, write_warc
from lanewise.llm.warc_pages import archive_pages, index_pages, warc_round_trip_query
from tests.llm.corpus import LONG_TEXT, with_clashing_columns
from tests.support import assert_rows, physical_plan, collect_rows, settings

PAGE_SCHEMA = "page_id long, url string, html string"


def make_raw_record(fields, block):
    return b"WARC/1.0\r\n%bcontent-length:  %d\r\n\r\n%b\r\n\r\n" % (
        fields,
        len(block),
        block,
    )


HTTP_CONTENT_TYPE_HEADER = b"Content-Type: application/http\r\n"
BINARY_PAYLOAD = bytes(range(256)) + b"\r\n\r\nWARC/1.0\r\n"
RECORDS = [
    make_raw_record(
        b"WARC-Type: warcinfo\r\nX-Folded: one\r\n two \xff\r\n",
        b"software: none\r\n\r\n",
    ),
    make_raw_record(
        b"WARC-Type: response\r\n" + HTTP_CONTENT_TYPE_HEADER,
        b"HTTP/1.1 200 OK\r\nA: 1\r\n\r\n" + BINARY_PAYLOAD,
    ),
    make_raw_record(
        b"WARC-Type: response\r\n" + HTTP_CONTENT_TYPE_HEADER,
        b"HTTP/1.0 200 OK\nA: 2\n\n" + BINARY_PAYLOAD,
    ),
    make_raw_record(
        b"WARC-Type: request\r\n" + HTTP_CONTENT_TYPE_HEADER, b"GET / HTTP/1.1\r\n\r\n"
    ),
    *[make_raw_record(b"WARC-Type: resource\r\n", BINARY_PAYLOAD)] * 2,
    make_raw_record(b"", b""),
]


def members(folder):
    """Yield the decompressed content of each non-empty gzip member."""
    for file in sorted(folder.glob("*.warc.gz")):
        data = file.read_bytes()
        while data:
            decompressor = zlib.decompressobj(wbits=31)
            content = decompressor.decompress(data)
            data = decompressor.unused_data
            assert decompressor.eof
            if content:
                yield content


def digest(html):
    payload = (html or "").encode()
    return len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_external_files_round_trip_byte_for_byte(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.warc").write_bytes(b"".join(RECORDS))
    (tmp_path / "in/b.warc.gz").write_bytes(b"".join(map(gzip.compress, RECORDS)))
    WarcArchive(spark, str(tmp_path / "it's here")).store(
        read_warc(spark, str(tmp_path / "in"))
    )

    archive = WarcArchive(spark, str(tmp_path / "it's here"))
    assert_rows(
        archive.payloads().select("payload"),
        [(BINARY_PAYLOAD,), (b"software: none\r\n\r\n",)],
    )
    write_warc(archive.records().orderBy("file", "record_no"), str(tmp_path / "out"))
    assert list(members(tmp_path / "out")) == RECORDS * 2
    assert spark.catalog.listTables(pattern="warc*") == []
    with pytest.raises(FileExistsError):
        archive.store(archive.records())


@pytest.mark.parametrize(("file_bytes", "n_files"), [(10**8, 1), (1000, 2)])
def test_record_over_16_mib_is_written_intact(spark, tmp_path, file_bytes, n_files):
    size = 2**24 + 5
    header = F.lit(b"WARC/1.0\r\ncontent-length:  %d\r\n\r\n" % size).alias("header")
    payload = F.repeat(F.col("id").cast("string"), size).cast("binary").alias("payload")
    records_df = spark.range(2, numPartitions=1).select(header, payload)
    write_warc(records_df, str(tmp_path / "out"), file_bytes)
    assert len(list(tmp_path.glob("out/*.warc.gz"))) == n_files
    assert list(members(tmp_path / "out")) == [
        make_raw_record(b"", n * size) for n in (b"0", b"1")
    ]
    assert_rows(
        read_warc(spark, str(tmp_path / "out")).select(F.length("payload")),
        [(size,)] * 2,
    )


def test_gzip_files_are_streamed_regardless_of_size_and_content(spark, tmp_path):
    rng = random.Random(0)
    blocks = [
        b"\r" * 30_000,
        b"\xef\xbb\xbf",
        *(rng.randbytes(n * n) for n in range(250)),
    ]
    records = [make_raw_record(b"", block) for block in blocks]
    (tmp_path / "members.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "solid.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    (tmp_path / "empty.warc.gz").write_bytes(gzip.compress(b""))
    (tmp_path / "misnamed.warc").write_bytes(gzip.compress(records[0]))
    counts = {
        "members.warc.gz": len(blocks),
        "solid.warc.gz": len(blocks),
        "misnamed.warc": 1,
    }
    small_limits = {
        "spark.sql.sources.binaryFile.maxLength": "1000",
        "spark.sql.files.maxPartitionBytes": "100000",
    }
    with settings(spark, small_limits):
        records_df = read_warc(spark, str(tmp_path))
        assert_rows(
            records_df.select(
                F.substring_index("file", "/", -1), "record_no", "payload"
            ),
            [
                (name, n, blocks[n])
                for name, count in counts.items()
                for n in range(count)
            ],
        )


@pytest.mark.parametrize(
    ("name", "pack"), [("a.warc", bytes), ("a.warc.gz", gzip.compress)]
)
@pytest.mark.parametrize(
    "damaged", [RECORDS[1][:-9], RECORDS[1][:-1], b"<html>\r\n\r\n"]
)
def test_read_error_identifies_corrupt_record(spark, tmp_path, damaged, name, pack):
    (tmp_path / name).write_bytes(pack(RECORDS[0] + damaged))
    with pytest.raises(Exception, match=f"record 1 of .*{name} is damaged"):
        read_warc(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("payloads", [[b"changed"], []], ids=["changed", "lost"])
def test_detects_corrupt_or_missing_payload(spark, tmp_path, payloads):
    archive = WarcArchive(spark, str(tmp_path / "archive"))
    archive.store(
        spark.createDataFrame([(b"h", b"original")], "header binary, payload binary")
    )
    (file,) = (tmp_path / "archive/payloads").glob("*.parquet")
    stored = pq.read_table(file).slice(0, len(payloads))
    pq.write_table(
        stored.set_column(1, "payload", pa.array(payloads, pa.binary())), file
    )
    file.with_name(f".{file.name}.crc").unlink()
    with pytest.raises(Exception, match="lost or damaged"):
        archive.records().collect()


def test_skewed_payloads_are_deduplicated_and_read_with_bucketed_scan(spark, tmp_path):
    payload = F.when(F.col("id") % 3 == 0, "popular").otherwise(
        F.col("id").cast("string")
    )
    records_df = spark.range(3000).select(
        F.col("id").cast("string").cast("binary").alias("header"),
        F.lit("clashes").alias("digest"),
        payload.cast("binary").alias("payload"),
    )
    archive = WarcArchive(spark, str(tmp_path / "archive"))
    archive.store(records_df)
    assert archive.payloads().count() == 2001
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert collect_rows(archive.records()) == collect_rows(records_df)
        assert "Bucketed: true" in physical_plan(archive.records())


def test_edge_case_pages_round_trip_with_revisit_records(spark, tmp_path):
    pages = {
        (1, "http://a/", "same é"): 7,
        (7, None, "same é"): None,
        (None, "http://b/", "same é"): 7,
        (2, "http://c/\r\nWARC-Type: revisit", "WARC/1.1\r\n\r\n\x00"): None,
        (3, "", None): 4,
        (4, "http://d/", ""): None,
        (4, "http://d/", LONG_TEXT): None,
        (None, None, "no id"): None,
    }
    pages_df = with_clashing_columns(
        spark.createDataFrame([*pages, *pages], PAGE_SCHEMA)
    )
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    expected = [
        (page_id, *digest(html), "revisit" if refers_to else "response", refers_to)
        for (page_id, _, html), refers_to in pages.items()
    ]
    assert_rows(warc_round_trip_query(spark, str(tmp_path)), expected * 2)


def test_payloads_below_min_revisit_bytes_get_no_revisit_record(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(n, "http://a/", "x" * (2 + n % 2)) for n in range(4)], PAGE_SCHEMA
    )
    archive = WarcArchive(spark, str(tmp_path / "archive"))
    archive_pages(pages_df, archive, min_revisit_bytes=3)
    references_df = index_pages(archive.records()).select("page_id", "refers_to")
    assert_rows(references_df, [(0, None), (1, 3), (2, None), (3, None)])
    content_types_df = archive.records().select(
        header_field(F.col("header"), "content-type")
    )
    assert collect_rows(content_types_df) == Counter(
        {("application/http; msgtype=response",): 4}
    )


def test_empty_input_produces_no_records(spark, tmp_path):
    spark.createDataFrame([], PAGE_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert warc_round_trip_query(spark, str(tmp_path)).collect() == []
