"""Parquet table readers and writers. Schemas are always explicit, never inferred."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from muster.schemas import LANDED_TABLES, TABLE_SCHEMAS
from muster.sources.storage import exists, new_scratch_path


def table_file_name(table: str) -> str:
    """Return a table's file name. Inputs and outputs share this convention so that jobs can be chained."""
    return f"{table}.parquet"


def table_path(folder: str, table: str) -> str:
    return f"{folder}/{table_file_name(table)}"


def has_table(spark: SparkSession, folder: str, table: str) -> bool:
    return exists(spark, table_path(folder, table))


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a table from a file or folder. Landing tables may also have one subfolder per delivery."""
    reader = spark.read.schema(TABLE_SCHEMAS[table]).option(
        "recursiveFileLookup", table in LANDED_TABLES
    )
    return reader.parquet(table_path(folder, table))


def add_copy_number(payloads_df: DataFrame) -> DataFrame:
    """Add a ``copy`` column that distinguishes duplicates of a payload. The input must be read directly from files."""
    return payloads_df.selectExpr(
        "*", "xxhash64(_metadata.file_path, _metadata.row_index) AS copy"
    )


def read_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return add_copy_number(read_table(spark, folder, "api_payloads"))


def read_landing_tables(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return read_payloads(spark, folder), read_table(spark, folder, "api_manifest")


def read_lookups(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "branches"), read_table(spark, folder, "cities")


def read_table_stream(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Stream the Parquet files that land in a table's folder or its per-delivery subfolders."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table]).option(
        "recursiveFileLookup", True
    )
    return reader.parquet(table_path(folder, table))


def write_table(
    rows: DataFrame, folder: str | None, table: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new table and return a DataFrame that reads it back. Fails if the table already exists.

    If no folder is given, the table is written to a new scratch path on shared storage.
    """
    spark = rows.sparkSession
    path = table_path(folder or new_scratch_path(spark, table), table)
    rows.write.parquet(
        path, mode="errorifexists", partitionBy=list(partition_by) or None
    )
    stored_df = spark.read.schema(rows.schema).parquet(path)
    return stored_df.select(*rows.columns) if partition_by else stored_df
