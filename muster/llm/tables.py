"""Corpus table schemas and helpers. Schemas are declared, never inferred."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from muster.operators.joins import materialize_join_side
from muster.sources.tables import table_path

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}


def read_corpus_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(table_path(folder, table))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 8 MB, unless the session already configures a size.

    The default is eight times larger, and several copies of each batch are held outside the Spark-managed heap.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, 8 << 20)


def row_key() -> Column:
    """Return a 64-bit hash key for a document. Unlike ``doc_id``, it is never null and only exact duplicates share it."""
    return F.xxhash64("doc_id", "text")


def exclude_by_row_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join documents on ``row_key`` against the single-column ``keys``. If ``keys`` is small, no text is shuffled."""
    keys = materialize_join_side(keys.toDF("key").distinct())
    return docs.join(keys, row_key() == keys["key"], "left_anti")
