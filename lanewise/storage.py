"""Hadoop file system utilities and the shared working directory for intermediate results."""

import json
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, SparkSession

# Track the directories this process created, which are therefore safe for it to delete.
_published: dict[str, set[str]] = {}
_intermediates: list[str] = []
_scope: ContextVar[list[str]] = ContextVar("intermediates", default=_intermediates)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require_absent(spark: SparkSession, *paths: str | None) -> None:
    """Raise if any path is duplicated or already exists, so that a job fails fast."""
    output_paths = [path.rstrip("/") for path in paths if path is not None]
    if len(set(output_paths)) < len(output_paths):
        raise ValueError(f"every output needs a path of its own: {output_paths}")
    for path in output_paths:
        if exists(spark, path):
            raise FileExistsError(f"refusing to overwrite {path}")


def list_children(spark: SparkSession, directory: str, pattern: str = "*") -> list[str]:
    """Return the sorted child names matching a glob, or ``[]`` if the directory is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    return sorted(
        status.getPath().getName() for status in fs.listStatus(hadoop_path, glob_filter)
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, which need not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def enclosing_folder(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of the nearest existing directory at or above ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    directory = fs.makeQualified(hadoop_path)
    while not fs.isDirectory(directory):
        directory = directory.getParent()
    return directory.toString().rstrip("/")


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents. Do nothing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory. Its files appear all at once on file systems with atomic renames."""
    require_absent(spark, target)
    fs, destination = _resolve_hadoop_path(spark, target)
    if not fs.rename(_resolve_hadoop_path(spark, source)[1], destination):
        raise OSError(f"could not move {source} to {target}")


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON document to a new file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON document."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def _remove_owned_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory that this module created during the current run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def _work_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="lanewise-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/lanewise/{sc.applicationId}"


def work_folder(spark: SparkSession, label: str) -> str:
    """Name a new folder below ``spark.checkpoint.dir``. It is not created yet."""
    return f"{_work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def temporary_folder(spark: SparkSession, parent: str | None = None) -> Iterator[str]:
    """Yield a unique path under ``parent`` or the working directory, and delete it on exit.

    Under ``parent``, the name starts with an underscore so that Spark's readers ignore it.
    """
    path = (
        f"{parent}/_staging-{uuid.uuid4().hex}"
        if parent
        else work_folder(spark, "staging")
    )
    try:
        yield path
    finally:
        _remove_owned_folder(spark, path)


class Publisher:
    """Publishes directories atomically and tracks them for later cleanup."""

    def __init__(self, spark: SparkSession, parent: str):
        self._spark = spark
        self._parent = parent
        self._made = _published.setdefault(parent, set())

    @contextmanager
    def publish(self, name: str) -> Iterator[str]:
        """Yield a hidden staging directory and rename it to ``name`` if the block succeeds."""
        with temporary_folder(self._spark, self._parent) as staging_dir:
            yield staging_dir
            move(self._spark, staging_dir, f"{self._parent}/{name}")
        self._made.add(name)

    def retain(self, names: set[str]) -> None:
        """Delete directories not in ``names``, but only those this process published here."""
        for name in self._made - names:
            _remove_owned_folder(self._spark, f"{self._parent}/{name}")
        self._made &= names


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Truncate lineage by writing Parquet to the working directory, which survives executor loss."""
    path = work_folder(rows.sparkSession, label)
    rows.write.parquet(path)
    _scope.get().append(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def discard_intermediates(spark: SparkSession) -> None:
    """Delete the tables written by :func:`materialize`. Call once no result depends on them."""
    while _intermediates:
        _remove_owned_folder(spark, _intermediates.pop())


@contextmanager
def scoped_intermediates(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables written by :func:`materialize` inside the block."""
    paths: list[str] = []
    token = _scope.set(paths)
    try:
        yield
    finally:
        _scope.reset(token)
        for path in paths:
            _remove_owned_folder(spark, path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
