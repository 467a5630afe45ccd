"""Hourly tables that are updated incrementally as new batches and late reports arrive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.domain import REPORT_FIELDS
from lanewise.functions.aggregates import report_count
from lanewise.functions.arithmetic import as_long, truncating_div
from lanewise.functions.clock import HOUR, day_start, hour_start
from lanewise.functions.predicates import on_exit_lane, all_not_null
from lanewise.operators.lateness import judged_for_lateness
from lanewise.sinks.merged_table import MergedTable
from lanewise.sources.archive import write_report_deliveries
from lanewise.sources.tables import read_reports
from lanewise.storage import materialize, temporary_folder, work_folder


def _row_hash() -> Column:
    return F.xxhash64(*(as_long(name) for name in ("seq", *REPORT_FIELDS)))


def _filter_unapplied(
    batch: DataFrame, min_seq: int, max_seq: int, applied: list[list[int]]
) -> DataFrame:
    """Drop reports in the ``applied`` ranges, each given as ``[first_seq, last_seq, checksum]``."""
    overlapping = [
        entry for entry in applied if entry[0] <= max_seq and min_seq <= entry[1]
    ]
    if not overlapping:
        return batch
    seq = F.col("seq")
    checks = [
        F.bit_xor(F.when(seq.between(first_seq, last_seq), _row_hash())).eqNullSafe(
            checksum
        )
        for first_seq, last_seq, checksum in overlapping
        if min_seq <= first_seq and last_seq <= max_seq
    ]
    if not checks or not all(batch.agg(*checks).first()):
        raise ValueError(
            f"seq {min_seq} to {max_seq} overlaps an earlier delivery but does not provably repeat it; "
            "number each delivery on from the one before"
        )
    for first_seq, last_seq, _ in overlapping:
        batch = batch.filter(~seq.between(first_seq, last_seq))
    return batch


class SegmentHoursTable:
    """Hourly metrics per expressway and segment, loaded incrementally in batches.

    A batch (delivery) holds all reports in a ``seq`` range. The table stores sums rather than means,
    so earlier batches are never reread, and it commits each range together with its metrics.
    Batches may therefore arrive in any order, overlap or be replayed.

    Previously loaded ``seq`` values must identify the same reports. This is verified using checksums
    of each earlier batch and of its first and last report. An overlapping batch is rejected if a
    checksum differs or if it fully contains none of the checksummed ranges.
    """

    _SCHEMA = (
        "xway int, seg int, hour_start bigint, first_seq bigint, first_time int, last_seq bigint, "
        "n_reports bigint, n_exit_reports bigint, speed_sum bigint"
    )

    def __init__(self, spark: SparkSession, path: str):
        self._table = MergedTable(
            spark, path, self._SCHEMA, partition=day_start("hour_start")
        )

    def load(self, batch: DataFrame) -> bool:
        """Merge a batch into the table. Return False if it was empty or already applied."""
        hash_aggs = [
            F.bit_xor(_row_hash()),
            F.min_by(_row_hash(), "seq"),
            F.max_by(_row_hash(), "seq"),
        ]
        min_seq, max_seq, *checksums = batch.agg(
            F.min("seq"), F.max("seq"), *hash_aggs
        ).first()
        if min_seq is None:
            return False
        applied = self._table.progress() or []
        batch = _filter_unapplied(batch, min_seq, max_seq, applied)
        if batch.isEmpty():
            return False

        changes = batch.filter(all_not_null("xway", "seg", "spd")).select(
            "xway",
            "seg",
            hour_start(),
            F.col("seq").alias("first_seq"),
            F.col("time_s").alias("first_time"),
            F.col("seq").alias("last_seq"),
            F.lit(1).alias("n_reports"),
            F.when(on_exit_lane(), 1).otherwise(0).alias("n_exit_reports"),
            F.col("spd").alias("speed_sum"),
        )
        new_ranges = zip(
            (min_seq, min_seq, max_seq), (max_seq, min_seq, max_seq), checksums
        )
        self._table.merge(changes, self._combine, progress=[*applied, *new_ranges])
        return True

    def read(self) -> DataFrame:
        """Read the current hourly metrics."""
        avg_speed = truncating_div("speed_sum", "n_reports")
        metrics = self._table.read().withColumn("avg_speed", avg_speed)
        return metrics.drop("first_seq", "speed_sum")

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        return df.groupBy("xway", "seg", "hour_start").agg(
            F.min("first_seq").alias("first_seq"),
            F.min_by("first_time", "first_seq").alias("first_time"),
            F.max("last_seq").alias("last_seq"),
            *(
                F.sum(name).alias(name)
                for name in ("n_reports", "n_exit_reports", "speed_sum")
            ),
        )


class HourlyExitCounts:
    """Published hourly exit counts that can be restated after late reports arrive."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "hour_start bigint, n_reports bigint, edition int"
        self._table = MergedTable(
            spark, path, schema, partition=day_start("hour_start")
        )

    def publish(self, reports: DataFrame) -> None:
        """Write the hourly counts, excluding late reports as a streaming job would."""
        with judged_for_lateness(reports.filter(on_exit_lane()), HOUR) as exits:
            self._replace(
                exits.filter(~F.col("is_late"))
                .groupBy(hour_start())
                .agg(report_count())
            )

    def restate(self, reports: DataFrame) -> DataFrame:
        """Upsert the hours whose stored count differs from the full count and return the corrections.

        ``reports`` must be complete for every hour that it covers.
        """
        full_counts = (
            reports.filter(on_exit_lane()).groupBy(hour_start()).agg(report_count())
        )
        corrections = materialize(
            self.read()
            .withColumnRenamed("n_reports", "published_reports")
            .join(
                full_counts.withColumnRenamed("n_reports", "restated_reports"),
                "hour_start",
                "right",
            )
            .withColumn(
                "change_kind", F.expr("nvl2(published_reports, 'update', 'insert')")
            )
            .fillna({"published_reports": 0})
            .filter(F.col("published_reports") != F.col("restated_reports")),
            "corrections",
        )
        if not corrections.isEmpty():
            self._replace(
                corrections.withColumnRenamed("restated_reports", "n_reports")
            )
        return corrections

    def read(self) -> DataFrame:
        """Read the current ``hour_start`` and ``n_reports``."""
        return self._table.read().drop("edition")

    def _replace(self, counts: DataFrame) -> None:
        def keep_latest(df: DataFrame) -> DataFrame:
            return df.groupBy("hour_start").agg(
                F.max_by("n_reports", "edition").alias("n_reports"),
                F.max("edition").alias("edition"),
            )

        version = (self._table.progress() or 0) + 1
        self._table.merge(
            counts.withColumn("edition", F.lit(version)), keep_latest, progress=version
        )


def upsert_segment_hours_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed in three batches and return the hourly segment metrics."""
    reports = read_reports(spark, data_dir)
    table = SegmentHoursTable(spark, work_folder(spark, "segment-hours"))
    with temporary_folder(spark) as temp_dir:
        for batch_path in write_report_deliveries(reports, temp_dir, n_deliveries=3):
            table.load(spark.read.schema(reports.schema).parquet(batch_path))
    return table.read()


def restate_late_hours_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish hourly exit counts, restate them with late reports and return the corrections."""
    reports = read_reports(spark, data_dir)
    counts = HourlyExitCounts(spark, work_folder(spark, "hourly-exit-counts"))
    counts.publish(reports)
    return counts.restate(reports)
