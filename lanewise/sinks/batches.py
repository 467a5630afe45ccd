"""Idempotent file sinks for streaming micro-batches.

Spark retries interrupted micro-batches. Each batch is therefore committed atomically to its own
subfolder, and is skipped if that subfolder already exists.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lanewise.storage import Publisher, list_children, exists

# Number of same-level folders that a change log compacts into one.
_COMPACTION_FACTOR = 8


def _folder_name(batch_id: int) -> str:
    return f"batch={batch_id:010d}"


class AppendLog:
    """An append-only table with exactly-once writes per micro-batch."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        *,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ):
        self.path = path
        self._spark = spark
        self._schema = StructType.fromDDL(schema)
        self._format = file_format
        self._partition_by = partition_by
        self._publisher = Publisher(spark, path)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append ``df``, conformed to the table schema, unless the batch is already committed."""
        if exists(self._spark, f"{self.path}/{_folder_name(batch_id)}"):
            return
        writer = (
            df.to(self._schema)
            .write.format(self._format)
            .partitionBy(*self._partition_by)
        )
        with self._publisher.publish(_folder_name(batch_id)) as folder:
            writer.save(folder)

    def read(self) -> DataFrame:
        """Read all committed batches."""
        if not exists(self._spark, self.path):
            return create_empty_df(self._spark, self._schema)
        df = self._spark.read.load(self.path, self._format, self._schema)
        return df.select(*self._schema.names)

    def added_by(self, batch_id: int) -> DataFrame:
        """Read the rows appended by the given batch."""
        folder = f"{self.path}/{_folder_name(batch_id)}"
        return self._spark.read.load(folder, self._format, self._schema).select(
            *self._schema.names
        )


class ChangeLog:
    """A merge-on-read table to which each micro-batch appends only its changes.

    ``combine`` reduces rows to a smaller, equivalent set, and may be applied to any contiguous
    range of batches. Every eighth batch compacts the previous seven into its own folder, every 64th
    the previous 63, and so on. Write and read amplification are therefore logarithmic in the number
    of batches, however large the table is relative to a batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
    ):
        self.path = path
        self._spark = spark
        self._schema = StructType.fromDDL(schema)
        self._combine = combine
        self._publisher = Publisher(spark, path)

    def append(self, changes: DataFrame, batch_id: int) -> None:
        """Append a batch's changes, unless a previous attempt already committed them."""
        if exists(self._spark, f"{self.path}/{_folder_name(batch_id)}"):
            return
        old_folders = self._folders(batch_id)
        new_folders = self._folders(batch_id + 1)
        df = changes.to(self._schema)
        if folders_to_compact := old_folders - new_folders:
            df = self._combine(df.union(self._read(folders_to_compact))).to(
                self._schema
            )
        with self._publisher.publish(_folder_name(batch_id)) as folder:
            df.write.parquet(folder)
        # Retain the previous state for retries of this batch and for in-flight readers.
        self._publisher.retain(old_folders | new_folders)

    def before(self, batch_id: int) -> DataFrame:
        """Read the uncombined changes of all earlier batches. Filter them before combining."""
        return self._read(self._folders(batch_id))

    def read(self) -> DataFrame:
        """Read the current rows."""
        folder_names = list_children(self._spark, self.path, "batch=*")
        n_batches = (
            int(folder_names[-1].removeprefix("batch=")) + 1 if folder_names else 0
        )
        return self._combine(self.before(n_batches)).to(self._schema)

    @staticmethod
    def _folders(n_batches: int) -> set[str]:
        """Return the names of the folders that cover the first ``n_batches`` batches."""
        folder_names, batch_span = set(), 1
        while n_batches:
            while n_batches % (batch_span * _COMPACTION_FACTOR) == 0:
                batch_span *= _COMPACTION_FACTOR
            folder_names.add(_folder_name(n_batches - 1))
            n_batches -= batch_span
        return folder_names

    def _read(self, folder_names: set[str]) -> DataFrame:
        if not folder_names:
            return create_empty_df(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(
            *(f"{self.path}/{n}" for n in folder_names)
        )


class SnapshotStore:
    """A store for small job state, saved as a full snapshot in every micro-batch.

    Each batch reads only the previous batch's snapshot, so retries are idempotent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._publisher = Publisher(spark, path)
        self._schema: StructType | None = None

    def before(self, batch_id: int) -> DataFrame | None:
        """Read the previous batch's snapshot, or return None for the first batch."""
        return self._read(batch_id - 1) if batch_id > 0 else None

    def save(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write the batch's snapshot, unless it is already committed, and read it back."""
        name = _folder_name(batch_id)
        if not exists(self._spark, f"{self.path}/{name}"):
            with self._publisher.publish(name) as folder:
                df.write.parquet(folder)
            self._publisher.retain({_folder_name(batch_id - 1), name})
        self._schema = df.schema
        return self._read(batch_id)

    def _read(self, batch_id: int) -> DataFrame:
        folder = f"{self.path}/{_folder_name(batch_id)}"
        return self._spark.read.load(folder, "parquet", self._schema)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    nulls = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    ]
    return spark.range(1).selectExpr(*nulls).filter("false")
