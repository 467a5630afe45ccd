"""A content-addressed archive of WARC records.

Payloads are deduplicated and keyed by SHA-256. Record headers are stored separately, byte for byte,
each with its payload's digest, so that a join reconstructs the original records.

Payloads are shuffled once on write and bucketed by digest, so reads only shuffle the headers.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.storage import qualify_path, read_json, require_absent, write_json


def content_address(payload: Column) -> Column:
    """Return the SHA-256 digest that keys a payload, or null if the payload is null or empty."""
    return F.when(F.octet_length(payload) > 0, F.unhex(F.sha2(payload, 256)))


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Bucketing requires a catalog table. The table is external, so dropping it keeps the files.
    """
    table_name = f"warc_payloads_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _payload_or_error(is_valid: Column, message: str) -> Column:
    """Return the payload if ``is_valid``; otherwise fail with ``message`` and the digest."""
    error = F.raise_error(F.concat(F.lit(f"{message}: "), F.hex("digest")))
    return F.when(is_valid, F.col("payload")).otherwise(error)


class WarcArchive:
    """A write-once archive in a directory. The manifest marks the write as complete."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        # The catalog would resolve a relative path against the warehouse directory.
        self._folder = qualify_path(spark, folder)

    def store(self, records: DataFrame) -> None:
        """Store records with ``header`` and ``payload``. Other columns are stored with the headers.

        Duplicate records are preserved. A null payload is treated as empty.
        """
        metadata = F.struct(
            *(records[f"`{name}`"] for name in records.columns if name != "payload")
        )
        digest = content_address(F.col("payload")).alias("digest")
        self.store_parts(
            records.select(metadata.alias("record"), digest), records.select("payload")
        )

    def store_parts(self, headers: DataFrame, payloads: DataFrame) -> None:
        """Store deduplicated ``payloads``, and ``headers`` (a ``record`` struct and a ``digest``).

        To detect collisions, the job fails if payloads with the same digest differ on a second,
        independent hash.
        """
        require_absent(self._spark, self._folder)
        n_buckets = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        hashed = payloads.filter(F.octet_length("payload") > 0).select(
            content_address(F.col("payload")).alias("digest"),
            F.xxhash64("payload").alias("check"),
            "payload",
        )
        deduplicated = hashed.groupBy("digest").agg(
            F.first("payload").alias("payload"),
            (F.min("check") == F.max("check")).alias("agree"),
        )
        verified = _payload_or_error(
            F.col("agree"), "different payloads have one digest"
        ).alias("payload")
        writer = deduplicated.select("digest", verified).write.bucketBy(
            n_buckets, "digest"
        )
        with _temporary_table(self._spark) as table_name:
            writer.saveAsTable(
                table_name,
                "parquet",
                path=f"{self._folder}/payloads",
                compression="zstd",
            )
        headers.write.parquet(f"{self._folder}/headers", compression="zstd")
        write_json(
            self._spark, f"{self._folder}/manifest.json", {"n_buckets": n_buckets}
        )

    def _n_buckets(self) -> int:
        return int(read_json(self._spark, f"{self._folder}/manifest.json")["n_buckets"])

    def payloads(self) -> DataFrame:
        """Return every distinct non-empty ``payload`` with its ``digest``."""
        location = f"{self._folder}/payloads".replace("\\", "\\\\").replace("'", "\\'")
        with _temporary_table(self._spark) as table_name:
            self._spark.sql(
                f"CREATE TABLE {table_name} (digest binary, payload binary) USING parquet "
                f"CLUSTERED BY (digest) INTO {self._n_buckets()} BUCKETS LOCATION '{location}'"
            )
            return self._spark.table(table_name)

    def records(self) -> DataFrame:
        """Reconstruct the records. A missing or corrupted payload fails the job."""
        headers = self._spark.read.parquet(f"{self._folder}/headers")
        payloads = self.payloads()
        n_buckets = self._n_buckets()
        non_empty = headers.filter(F.col("digest").isNotNull())

        # Salt hot keys to avoid join skew. Fewer than n_buckets digests can have more records than
        # the average bucket, so the hot keys are safe to broadcast.
        rows_per_bucket = max(headers.count() / n_buckets, 1)
        n_salts = F.ceil(F.count("*") / rows_per_bucket).alias("n_salts")
        hot_keys = F.broadcast(
            non_empty.groupBy("digest").agg(n_salts).filter(F.col("n_salts") > 1)
        )
        header_salt = F.pmod(F.xxhash64("record.header"), F.col("n_salts")).alias(
            "salt"
        )
        all_salts = F.explode(F.sequence(F.lit(0), F.col("n_salts") - 1)).alias("salt")
        salted_payloads = payloads.join(hot_keys, "digest").select(
            "digest", "payload", all_salts
        )
        salted_headers = non_empty.join(hot_keys, "digest").select(
            "digest", "record", header_salt
        )
        hot_records = salted_headers.join(
            salted_payloads, ["digest", "salt"], "left"
        ).drop("salt")
        unsalted_headers = non_empty.join(hot_keys, "digest", "anti").hint(
            "shuffle_hash"
        )

        joined = unsalted_headers.join(payloads, "digest", "left").unionByName(
            hot_records
        )
        digest_matches = content_address(F.col("payload")) == F.col("digest")
        verified = joined.withColumn(
            "payload", _payload_or_error(digest_matches, "a payload is lost or damaged")
        )
        empty = headers.filter(F.col("digest").isNull()).withColumn(
            "payload", F.lit(b"")
        )
        return verified.unionByName(empty).select("record.*", "payload")
