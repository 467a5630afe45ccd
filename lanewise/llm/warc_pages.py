"""Archive crawled pages as WARC records, using revisit records to deduplicate payloads."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.llm.documents import materialize_and_join, null_to_empty, read_corpus
from lanewise.llm.warc_archive import WarcArchive, content_address
from lanewise.llm.warc_files import header_field, read_warc, sha1_base32, write_warc
from lanewise.storage import materialize, work_folder

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE_ID_FIELD = "WARC-Page-ID"


def _record_id(page: Column) -> Column:
    """Build a name-based UUID from the page and its payload digest, so reruns are deterministic."""
    md5_hex = F.md5(F.concat(F.to_json(page), F.col("sha1")))
    return F.regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _target_uri(page: Column) -> Column:
    uri = F.coalesce(F.nullif(page["url"], F.lit("")), F.lit("about:blank"))
    for char in "\t\n\r ":
        uri = F.replace(uri, F.lit(char), F.lit(f"%{ord(char):02X}"))
    return uri


def _header_block(first_line: str, fields: dict[str, Column]) -> Column:
    """Format the non-null ``fields`` as a header terminated by a blank line."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n"))


def _is_revisit() -> Column:
    return F.isnotnull("original") & ~F.equal_null("page.page_id", "original.page_id")


def _build_record_header(date: str) -> Column:
    page = F.col("page")
    original = F.col("original")
    size = F.col("size")
    is_revisit = _is_revisit()
    http_header = _header_block(
        "HTTP/1.1 200 OK",
        {"Content-Type": F.lit("text/html; charset=utf-8"), "Content-Length": size},
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(page),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": _target_uri(page),
        _PAGE_ID_FIELD: page["page_id"],
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "sha1"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id(original)),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, _target_uri(original)),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header)
        + F.when(is_revisit, 0).otherwise(size),
    }
    return F.concat(_header_block("WARC/1.1", fields), http_header).cast("binary")


def archive_pages(
    pages: DataFrame,
    archive: WarcArchive,
    min_revisit_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z",
) -> None:
    """Store a record for each row of ``page_id``, ``url`` and ``html``, captured at ``date``.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the highest id becomes
    the response and the others become revisits. Rows tied for the highest id are all responses, and
    duplicate rows produce identical records. Null ids sort lowest, null html is treated as empty,
    and a missing URL defaults to ``about:blank``.
    """
    payload = null_to_empty("html").cast("binary")
    metadata = pages.select(
        F.struct("page_id", F.col("url").cast("string").alias("url")).alias("page"),
        content_address(payload).alias("digest"),
        sha1_base32(payload).alias("sha1"),
        F.octet_length(payload).cast("long").alias("size"),
    )
    metadata = materialize(metadata, "pages").withColumn(
        "content", F.coalesce("digest", F.lit(b""))
    )
    originals = (
        metadata.filter(F.col("size") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page").alias("original"), F.count("*").alias("n"))
        .filter(F.col("n") > 1)
    )
    record = F.struct(_build_record_header(date).alias("header")).alias("record")
    response_digest = F.when(~_is_revisit(), F.col("digest")).alias("digest")
    headers = materialize_and_join(metadata, originals, ["content"], "left").select(
        record, response_digest
    )
    archive.store_parts(headers, pages.select(payload.alias("payload")))


def index_pages(records: DataFrame) -> DataFrame:
    """List the pages in records written by :func:`archive_pages`, resolving revisit records.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``,
    the id of the page that holds a revisit's payload. Size and digest are computed from the payload
    bytes. The job fails if a response's declared digest does not match.
    """

    def get_field(name: str) -> Column:
        return header_field(F.col("header"), name)

    metadata = records.select(
        get_field(_PAGE_ID_FIELD).cast("long").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        sha1_base32(F.col("payload")).alias("payload_digest"),
        get_field("WARC-Type").alias("record_type"),
        F.coalesce(get_field("WARC-Refers-To"), get_field("WARC-Record-ID")).alias(
            "response_id"
        ),
        get_field("WARC-Payload-Digest").alias("declared"),
    )
    metadata = materialize(metadata, "records")
    digest = F.col("payload_digest")
    error = F.raise_error(F.concat(F.lit("wrong payload digest in "), "response_id"))
    responses = metadata.filter(F.col("record_type") == "response").withColumn(
        "payload_digest",
        F.when(F.col("declared") == F.concat(F.lit("sha1:"), digest), digest).otherwise(
            error
        ),
    )
    originals = responses.select(
        "response_id",
        "payload_bytes",
        "payload_digest",
        F.col("page_id").alias("refers_to"),
    )
    revisits = metadata.filter(F.col("record_type") == "revisit")
    revisits = revisits.select("page_id", "record_type", "response_id")
    revisit_targets = materialize_and_join(
        originals, revisits.select("response_id").distinct(), ["response_id"]
    )
    resolved_revisits = materialize_and_join(
        revisits, revisit_targets.distinct(), ["response_id"], "left"
    )
    return responses.unionByName(resolved_revisits, allowMissingColumns=True).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def warc_round_trip_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, export them as WARC files, then read them back and index them."""
    archive = WarcArchive(spark, work_folder(spark, "archive"))
    export_dir = work_folder(spark, "warc")
    archive_pages(read_corpus(spark, data_dir, "pages"), archive)
    write_warc(archive.records(), export_dir)
    return index_pages(read_warc(spark, export_dir))
