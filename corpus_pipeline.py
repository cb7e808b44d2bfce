"""Build training token shards from raw documents: ``spark-submit corpus_pipeline.py DATA OUT``.

The pipeline filters toxic documents, removes near-duplicates, drops documents that overlap the benchmark, mixes the
rest by the recipe's weights, and writes the result as token ids. Each stage is checkpointed to Parquet and read back,
so a lost executor costs at most part of one stage, and every stage's output can be inspected. An interrupted run
resumes after its last completed stage.

The first four stages preserve their input columns, including extra ones. Null and empty texts pass the three filters.
An empty input produces an empty result. See the operators' docstrings for other edge cases.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from muster.llm.decontamination import drop_contaminated
from muster.llm.jaccard_join import drop_near_duplicates
from muster.llm.jobs import RECIPE, store_tokens
from muster.llm.mixing import mix
from muster.llm.tables import read_corpus_table
from muster.llm.toxicity import drop_toxic, fit_toxicity
from muster.session import build_session
from muster.sources.snapshots import SnapshotStore
from muster.sources.storage import new_scratch_path
from muster.sources.tables import table_path, write_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a classifier on the labelled documents and drop toxic rows. Keeps all rows if either class has no labels."""
    labels = read_corpus_table(spark, sf_dir, "labels").selectExpr(
        "doc_id", "toxic AS label"
    )
    return drop_toxic(
        docs, fit_toxicity(read_corpus_table(spark, sf_dir, "documents"), labels)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row per connected component, linking rows at 80% Jaccard similarity of five-word shingles."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or the whole item if it is shorter."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents according to the recipe. A document selected in two epochs appears twice."""
    return mix(docs, RECIPE, epoch_column=None)


def write_token_shards(
    spark: SparkSession, docs: DataFrame, sf_dir: str, out: str | None = None
) -> DataFrame:
    """Write every row's token ids, and return ``(doc_id, start, n_tokens, ids_crc32)`` as read back from the shards."""
    return store_tokens(docs, out)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("token_shards", write_token_shards),
]


def run(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each to its own folder under ``out`` or a new shared scratch path.

    Stages already committed under ``out`` are skipped, so use a separate ``out`` for each version of a corpus.
    """
    out = out or new_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not get_stage_folder(spark, out, name):
            with SnapshotStore(spark, out).commit() as folder:
                stage_kwargs = {"out": folder} if stage is write_token_shards else {}
                write_table(stage(spark, docs, sf_dir, **stage_kwargs), folder, name)
        docs = spark.read.parquet(table_path(get_stage_folder(spark, out, name), name))
    return docs


def get_stage_folder(spark: SparkSession, out: str, name: str) -> str | None:
    """Return a stage's output folder, or None if it has not completed. The last stage's folder is the token store."""
    snapshot = SnapshotStore(spark, out).latest(name)
    return snapshot.folder if snapshot else None


if __name__ == "__main__":
    run(build_session(), *sys.argv[1:])
