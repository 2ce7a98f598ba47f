"""Helpers for folders on the cluster's shared file system."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from fieldlake.session import MissingSettingError, is_local, run_concurrently

_READY_MARKER = "_READY"
_PUBLISHED_MARKER = "_PUBLISHED"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a path or glob pattern matches any file or folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return bool(file_system.globStatus(hadoop_path))


def glob_paths(spark: SparkSession, path: str) -> list[str]:
    """Return the fully qualified URIs of the files and folders matching a path or glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    statuses = file_system.globStatus(hadoop_path) or ()
    return [status.getPath().toUri().toASCIIString() for status in statuses]


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder if it does not exist, and return its fully qualified URI."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def build_file_stream_reader(
    spark: SparkSession, schema: str, max_files: int | None
) -> DataStreamReader:
    """Build a reader that reads each file once, oldest first, up to ``max_files`` per micro-batch.

    With the default ``maxFileAge``, Spark would skip late-arriving files modified over a week ago.
    """
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir``. Only local mode can fall back to a temporary folder."""
    context = spark.sparkContext
    configured = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if configured:
        return configured
    if not is_local(spark):
        raise MissingSettingError(
            "spark.checkpoint.dir must name a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="fieldlake-"))
    return context.getCheckpointDir()


class ScratchFolder:
    """A temporary folder for intermediate tables, under the shared checkpoint folder.

    It is deleted on exit from a ``with`` block, or otherwise when the application ends.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = f"{get_checkpoint_folder(spark)}/fieldlake-{uuid.uuid4().hex}"
        self._file_system, self._own_folder = _resolve_hadoop_path(spark, self.root)
        self._file_system.mkdirs(self._own_folder)
        self._file_system.deleteOnExit(self._own_folder)

    def __enter__(self) -> ScratchFolder:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._file_system.delete(self._own_folder, True)
        self._file_system.cancelDeleteOnExit(self._own_folder)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def save(self, df: DataFrame, *partition_cols: str) -> DataFrame:
        """Materialize ``df`` as Parquet to truncate its lineage and survive executor loss."""
        path = self.path(uuid.uuid4().hex)
        df.write.parquet(path, partitionBy=list(partition_cols) or None)
        return self.spark.read.schema(df.schema).parquet(path)


class StagingFolder:
    """A durable staging area that makes partition overwrites recoverable.

    Spark deletes a partition's old files before moving the new ones in. If the application stops
    in between, only the staged copy remains, and recovery calls ``publish`` on it again.
    """

    def __init__(
        self, spark: SparkSession, folder: str, publish: Callable[[str], None]
    ):
        self.spark = spark
        self.folder = folder
        self.publish = publish
        self._file_system, _ = _resolve_hadoop_path(spark, folder)

    def pass_through(self, df: DataFrame, *prerequisites: Callable[[], None]) -> None:
        """Stage ``df`` while the ``prerequisites`` run, then publish and delete the staged copy."""
        staging_path = f"{self.folder}/{uuid.uuid4().hex}"
        run_concurrently(
            self.spark, lambda: df.write.parquet(staging_path), *prerequisites
        )
        self._file_system.create(self._path(staging_path, _READY_MARKER)).close()
        self.publish(staging_path)
        # Delete the marker first so that a partially deleted folder never looks complete.
        self._file_system.delete(self._path(staging_path, _READY_MARKER), False)
        self._file_system.delete(self._path(staging_path), True)

    def finish_pending(self) -> None:
        """Publish batches fully staged by interrupted runs. Mark their folders, but keep them."""
        for marker in (
            self._file_system.globStatus(self._path(self.folder, "*", _READY_MARKER))
            or ()
        ):
            staging_path = marker.getPath().getParent().toString()
            if not self._file_system.exists(
                self._path(staging_path, _PUBLISHED_MARKER)
            ):
                self.publish(staging_path)
                self._file_system.create(
                    self._path(staging_path, _PUBLISHED_MARKER)
                ).close()

    def _path(self, *parts: str):
        return _resolve_hadoop_path(self.spark, "/".join(parts))[1]
