"""Read and write binary files from tasks, on storage shared by all executors.

Each file has a unique name and becomes visible only once it is listed in a Parquet table that Spark has committed.
Orphaned files from failed or speculative attempts are therefore never read, and no file is overwritten or renamed.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession

from muster.sources.storage import qualify_path


@dataclass(frozen=True)
class ArrowFolder:
    """A folder on a file system supported by Arrow: a shared mount, HDFS or an object store."""

    uri: str

    def create(self, suffix: str) -> tuple[str, pa.NativeFile]:
        """Create a uniquely named file and return its name and output stream."""
        fs, path = FileSystem.from_uri(self.uri)
        fs.create_dir(path)
        name = uuid.uuid4().hex + suffix
        return name, fs.open_output_stream(f"{path}/{name}", compression=None)

    def open(self, name: str) -> pa.NativeFile:
        fs, path = FileSystem.from_uri(self.uri)
        return fs.open_input_file(f"{path}/{name}")


def resolve_arrow_folder(spark: SparkSession, location: str) -> ArrowFolder:
    return ArrowFolder(re.sub("^s3[an]:", "s3:", qualify_path(spark, location)))


def repartition_listing(listing: DataFrame, *partition_cols: str | Column) -> DataFrame:
    """Repartition rows that each reference a lot of data. Spark would otherwise see a small table and use one task."""
    return listing.repartition(
        int(listing.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        *partition_cols,
    )
