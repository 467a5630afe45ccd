"""Base classes for streaming jobs: file discovery, checkpointing and lifecycle management.

Spark's file source discovers new files, but fills rate-limited batches by modification time,
which does not reflect the order of files that were copied in or written in parallel. The source
is therefore used only to list paths, which are then sorted by name and split into batches.
"""

import math
import re
from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from lanewise.sources.tables import SCHEMAS
from lanewise.sources.text import read_lines
from lanewise.storage import (
    Publisher,
    list_children,
    exists,
    make_folder,
    read_json,
    require_absent,
    scoped_intermediates,
    write_json,
)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that discovers files recursively, regardless of their age."""
    return spark.readStream.options(maxFileAge="3650000d", recursiveFileLookup=True)


@dataclass(frozen=True)
class Feed:
    """The input directory and checkpoint location of a single streaming job.

    Files must appear atomically and in report order. Files discovered in the same trigger are read
    in name order. Modification times are ignored.
    """

    spark: SparkSession
    path: str
    checkpoint: str
    max_files_per_batch: int | None = None

    def __post_init__(self):
        if self.max_files_per_batch is not None and self.max_files_per_batch < 1:
            raise ValueError(
                f"a batch needs at least one file, not {self.max_files_per_batch}"
            )

    def folder(self, name: str) -> str:
        """Return the path of ``name`` under the checkpoint directory."""
        return f"{self.checkpoint}/{name}"


@dataclass(frozen=True)
class MicroBatchFiles:
    """The files of one micro-batch. ``more_waiting`` is true if its trigger has files pending."""

    spark: SparkSession
    paths: list[str]
    more_waiting: bool

    def reports(self) -> DataFrame:
        """Read the files as Parquet with the position report schema."""
        reader = self.spark.read.schema(SCHEMAS["position_reports"])
        return reader.parquet(*self._literal_paths(), recursiveFileLookup=True)

    def lines(self) -> DataFrame:
        """Read the files as lines of text."""
        return read_lines(self.spark, self._literal_paths())

    def _literal_paths(self) -> list[str]:
        return [re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in self.paths]


class LiveJob(ABC):
    """A streaming job with exactly-once semantics.

    The job may stop or fail at any point. A new instance with the same feed and outputs resumes
    without losing or duplicating rows. Starting fails if the checkpoint is new but an output
    already exists, or if the checkpoint belongs to a job with different outputs or ``parameters``.
    """

    def __init__(self, feed: Feed, *outputs: str, parameters: object = None):
        self.feed = feed
        self._outputs = outputs
        self._identity = [type(self).__name__, repr(parameters), *outputs]

    @abstractmethod
    def apply(self, batch_files: MicroBatchFiles, batch_id: int) -> None:
        """Process a micro-batch. IDs start at 0, and only the last batch is retried on failure."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the output published so far."""

    def flush(self, batch_id: int) -> None:
        """Publish any results still waiting for more input as one extra, final batch."""
        return

    def start(self, **trigger_options) -> StreamingQuery:
        """Start or resume in the background, passing options to ``DataStreamWriter.trigger``."""
        if exists(self.feed.spark, self.feed.folder("finished")):
            raise RuntimeError(f"the job in {self.feed.checkpoint} has ended for good")
        self._claim_checkpoint()
        path_stream = (
            create_file_stream_reader(self.feed.spark)
            .load(self.feed.path, "binaryFile", _BINARY_FILE_SCHEMA)
            .select("path")
        )
        writer = path_stream.writeStream.foreachBatch(self._take_in)
        writer = writer.trigger(**trigger_options) if trigger_options else writer
        return writer.start(checkpointLocation=self.feed.folder("stream"))

    def catch_up(self) -> None:
        """Process all available files and stop without flushing pending state."""
        self.start(availableNow=True).awaitTermination()

    def finish(self) -> None:
        """Process the remaining files, permanently close the input and flush. Idempotent."""
        spark = self.feed.spark
        if not exists(spark, self.feed.folder("finished")):
            self.catch_up()
            make_folder(spark, self.feed.folder("finished"))
        if trigger_ids := list_children(spark, self.feed.folder("cuts"), "[0-9]*"):
            if n_batches := self._n_batches_up_to(max(map(int, trigger_ids))):
                self.flush(n_batches)

    def _take_in(self, new_files: DataFrame, trigger_id: int) -> None:
        spark = self.feed.spark
        plan_dir = self.feed.folder(f"cuts/{trigger_id}")
        # Only paths are collected, and Spark's file source already holds those on the driver.
        paths = sorted(path for (path,) in new_files.collect())
        if not exists(spark, plan_dir):
            self._record_cut(trigger_id, len(paths))
        plan = read_json(spark, f"{plan_dir}/cut.json")
        for batch_id, start in enumerate(
            range(0, len(paths), plan["n_files"]), plan["first_batch"]
        ):
            end = start + plan["n_files"]
            if exists(spark, f"{plan_dir}/done-{batch_id}"):
                continue
            with scoped_intermediates(spark):
                self.apply(
                    MicroBatchFiles(spark, paths[start:end], end < len(paths)), batch_id
                )
            make_folder(spark, f"{plan_dir}/done-{batch_id}")

    def _record_cut(self, trigger_id: int, n_new_files: int) -> None:
        """Persist batch boundaries up front, so a retry reuses them even if the limit changes."""
        files_per_batch = self.feed.max_files_per_batch or max(n_new_files, 1)
        first_batch_id = self._n_batches_up_to(trigger_id - 1) if trigger_id else 0
        end_batch_id = first_batch_id + math.ceil(n_new_files / files_per_batch)
        plan = {
            "n_files": files_per_batch,
            "first_batch": first_batch_id,
            "end": end_batch_id,
        }
        publisher = Publisher(self.feed.spark, self.feed.folder("cuts"))
        with publisher.publish(str(trigger_id)) as staging_dir:
            write_json(self.feed.spark, f"{staging_dir}/cut.json", plan)
        publisher.retain({str(trigger_id)})

    def _n_batches_up_to(self, trigger_id: int) -> int:
        return read_json(
            self.feed.spark, self.feed.folder(f"cuts/{trigger_id}/cut.json")
        )["end"]

    def _claim_checkpoint(self) -> None:
        spark = self.feed.spark
        metadata_path = self.feed.folder("job.json")
        if not exists(spark, metadata_path):
            require_absent(spark, *self._outputs)
            write_json(spark, metadata_path, self._identity)
        elif (owner := read_json(spark, metadata_path)) != self._identity:
            raise ValueError(f"{self.feed.checkpoint} belongs to another job: {owner}")


class MicroBatchJob(LiveJob):
    """A streaming job that applies batch DataFrame operations to each micro-batch.

    This lets the job pre-aggregate a hot key before sorting, whereas a stateful operator would
    send all of that key's rows to a single task.
    """

    @abstractmethod
    def source(self, batch_files: MicroBatchFiles) -> DataFrame:
        """Return the micro-batch rows to pass to :meth:`process`."""

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process a micro-batch. The same batch is retried after a failure."""

    def apply(self, batch_files: MicroBatchFiles, batch_id: int) -> None:
        self.process(self.source(batch_files), batch_id)
