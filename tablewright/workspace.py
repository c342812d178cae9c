"""Utilities for the shared storage that holds job checkpoints and, by default, job output."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession


class FolderSize(NamedTuple):
    """File count and total size of a folder."""

    n_files: int
    n_bytes: int


class ManagedFolder:
    """A uniquely named folder created by this run, and therefore safe to rename or delete."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self._spark = spark
        self._parent = parent
        self._id = uuid.uuid4().hex
        self.path = f"{parent}/{label}-{self._id}"
        file_system, hadoop_path = _locate(spark, self.path)
        file_system.mkdirs(hadoop_path)

    def relabel(self, label: str) -> None:
        """Change the folder's name prefix to ``label`` with a single rename."""
        move(self._spark, self.path, new_path := f"{self._parent}/{label}-{self._id}")
        self.path = new_path

    def discard(self) -> None:
        """Recursively delete the folder."""
        file_system, hadoop_path = _locate(self._spark, self.path)
        file_system.delete(hadoop_path, True)


@contextmanager
def new_folder(spark: SparkSession, parent: str, label: str) -> Iterator[ManagedFolder]:
    """Create and yield a folder named ``<label>-<uuid>``, deleting it if the ``with`` block raises."""
    folder = ManagedFolder(spark, parent, label)
    try:
        yield folder
    except Exception:
        folder.discard()
        raise


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    current_checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or current_checkpoint_dir
    if folder is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tablewright-"))
        return sc.getCheckpointDir()
    if current_checkpoint_dir is None:
        sc.setCheckpointDir(folder)
    return folder


def resolve_output_folder(spark: SparkSession, out: str | None) -> str:
    """Return ``out`` as a fully qualified URI, defaulting to a unique path in shared storage."""
    return qualify_path(
        spark, out or f"{get_shared_folder(spark)}/run-{uuid.uuid4().hex}"
    )


def create_temp_folder(spark: SparkSession) -> str:
    """Create an empty, uniquely named folder in shared storage that is deleted when the session's JVM exits."""
    path = ManagedFolder(spark, get_shared_folder(spark), "scratch").path
    file_system, hadoop_path = _locate(spark, path)
    file_system.deleteOnExit(hadoop_path)
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage to truncate their lineage and survive executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table and read them back.

    Prefer this to ``materialize`` in iterative algorithms, or when a downstream join needs accurate size statistics.
    A checkpoint inherits its plan's size estimate, which every self-join squares until planning overflows, whereas a
    written table gets fresh statistics. The table's uniquely named folder is deleted when the session's JVM exits.
    """
    spark = rows.sparkSession
    path = f"{get_shared_folder(spark)}/pass-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    file_system, hadoop_path = _locate(spark, path)
    file_system.deleteOnExit(hadoop_path)
    return spark.read.schema(rows.schema).parquet(path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify ``path`` with the scheme Spark resolves for it, so that Python tasks use the same file system."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or folder matches a path or glob."""
    file_system, hadoop_path = _locate(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths of the files and folders that match a glob."""
    file_system, hadoop_path = _locate(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if the folder does not exist."""
    file_system, hadoop_path = _locate(spark, folder)
    statuses = (
        file_system.listStatus(hadoop_path)
        if file_system.isDirectory(hadoop_path)
        else ()
    )
    return [status.getPath().getName() for status in statuses]


def move(spark: SparkSession, path: str, target: str) -> None:
    """Rename a file or folder, creating the target's parent if needed. The target must not exist."""
    (file_system, source_path), (_, target_path) = _locate(spark, path), _locate(
        spark, target
    )
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"cannot rename {path} to {target}")


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a folder."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.isDirectory(hadoop_path)


def measure(spark: SparkSession, path: str) -> FolderSize:
    """Return the file count and total size of a file or folder, or zeros if it does not exist."""
    file_system, hadoop_path = _locate(spark, path)
    if not file_system.exists(hadoop_path):
        return FolderSize(0, 0)
    summary = file_system.getContentSummary(hadoop_path)
    return FolderSize(summary.getFileCount(), summary.getLength())


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    file_system, hadoop_path = _locate(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.writeBytes(text)
    finally:
        stream.close()


def _locate(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
