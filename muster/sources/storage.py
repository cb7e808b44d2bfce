"""File system helpers for storage shared by all executors."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from muster.settings import SettingsError


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory configured in ``spark.checkpoint.dir``, setting it on the SparkContext if needed.

    Only local sessions may leave it unset. They fall back to a temporary directory that is deleted on exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise SettingsError(
                "spark.checkpoint.dir must name a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="muster-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{ensure_checkpoint_dir(spark)}/muster-{label}-{uuid.uuid4().hex}"


class ManagedFolder:
    """A uniquely named folder created by this run. The library never deletes anything outside managed folders."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self._spark = spark
        self.path = f"{parent}/{label}-{uuid.uuid4().hex}"
        fs, path = _get_fs_and_path(spark, self.path)
        fs.mkdirs(path)

    def reveal(self) -> None:
        """Rename the folder to drop the leading underscore that hides it from Spark readers."""
        parent, _, name = self.path.rpartition("/")
        fs, hidden_path = _get_fs_and_path(self._spark, self.path)
        self.path = f"{parent}/{name.removeprefix('_')}"
        if not fs.rename(hidden_path, _get_fs_and_path(self._spark, self.path)[1]):
            raise OSError(f"{hidden_path} could not be renamed")

    def remove(self, entry: str = "") -> None:
        """Recursively delete ``entry``, or the entire folder if no entry is given."""
        fs, path = _get_fs_and_path(self._spark, f"{self.path}/{entry}")
        fs.delete(path, True)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary folder for intermediate tables and delete it on exit."""
    folder = ManagedFolder(spark, ensure_checkpoint_dir(spark), "muster-scratch")
    try:
        yield folder.path
    finally:
        folder.remove()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI, which resolves identically on all executors and in non-Hadoop libraries."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toUri().toASCIIString()


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a folder, or an empty list if it does not exist."""
    fs, path = _get_fs_and_path(spark, folder)
    return (
        [status.getPath().getName() for status in fs.listStatus(path)]
        if fs.exists(path)
        else []
    )


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty file, failing if it exists."""
    fs, path = _get_fs_and_path(spark, location)
    fs.create(path, False).close()


def _get_fs_and_path(spark: SparkSession, location: str):
    """Return the Hadoop FileSystem and Path for a location. Supports any URI scheme that Spark can read."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
