"""A Parquet table with atomic, partition-level merges."""

from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from lanewise.sinks.batches import create_empty_df
from lanewise.storage import Publisher, list_children, read_json, write_json

_PARTITION_COLUMN = "part"

# Rebalance before writing when a merge affects more partitions than this, to avoid small files.
_MAX_FILES_PER_TASK = 8


class MergedTable:
    """A copy-on-write table that rewrites only the partitions affected by a change.

    A merge writes those partitions to a new version folder, together with a manifest that maps
    every partition to its current version. The folder is committed with an atomic rename, so
    readers and restarted writers never see a partial merge. Concurrent writers are not supported.

    ``partition`` computes a row's partition value, a non-null integer. Rows that need to be merged
    with each other must be in the same partition.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, partition: Column):
        self.path = path
        self._spark = spark
        self._schema = StructType.fromDDL(schema)
        self._partition = partition.alias(_PARTITION_COLUMN)
        self._publisher = Publisher(spark, path)

    def progress(self) -> Any:
        """Return the progress marker committed with the last merge, or None before the first."""
        return self._manifest()["progress"]

    def read(self) -> DataFrame:
        """Read the current rows."""
        versions = self._manifest()["partitions"]
        return self._read(versions, versions)

    def merge(
        self,
        changes: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        progress: Any,
    ) -> None:
        """Rewrite the partitions affected by ``changes`` and record the writer's ``progress``.

        ``combine`` receives the union of those partitions' existing rows and the changes, and
        returns their new contents. ``changes`` is evaluated twice.
        """
        manifest = self._manifest()
        df = changes.to(self._schema)
        partition_values = df.select(self._partition).distinct().collect()
        affected_partitions = [
            f"{_PARTITION_COLUMN}={value}" for (value,) in partition_values
        ]
        merged = combine(
            df.unionByName(self._read(manifest["partitions"], affected_partitions))
        )
        merged = merged.to(self._schema).select("*", self._partition)
        if len(affected_partitions) > _MAX_FILES_PER_TASK:
            merged = merged.hint("rebalance", _PARTITION_COLUMN)
        self._commit(manifest, merged, progress)

    def _manifest(self) -> dict:
        versions = list_children(self._spark, self.path, "v[0-9]*")
        if not versions:
            return {"number": 0, "partitions": {}, "progress": None}
        return read_json(self._spark, f"{self.path}/{versions[-1]}/_manifest.json")

    def _read(self, versions: dict[str, str], partitions: Iterable[str]) -> DataFrame:
        folders = [
            f"{self.path}/{versions[part]}/{part}"
            for part in partitions
            if part in versions
        ]
        if not folders:
            return create_empty_df(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(*folders)

    def _commit(self, prev_manifest: dict, df: DataFrame, progress: Any) -> None:
        version_no = prev_manifest["number"] + 1
        version = f"v{version_no:010d}"
        with self._publisher.publish(version) as folder:
            df.write.partitionBy(_PARTITION_COLUMN).parquet(folder)
            written = dict.fromkeys(
                list_children(self._spark, folder, f"{_PARTITION_COLUMN}=*"), version
            )
            partitions = prev_manifest["partitions"] | written
            manifest = {
                "number": version_no,
                "partitions": partitions,
                "progress": progress,
            }
            write_json(self._spark, f"{folder}/_manifest.json", manifest)
        # Retain the previous snapshot for readers that started before this merge.
        self._publisher.retain(
            {version, f"v{version_no - 1:010d}", *prev_manifest["partitions"].values()}
        )
