"""Jobs that run the corpus operators with production settings, given a Spark session and the input table folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from muster.functions.columns import named_exprs
from muster.llm import (
    decontamination,
    jaccard_join,
    mixing,
    quality,
    secret_scan,
    token_store,
    toxicity,
    warc,
)
from muster.llm.fingerprints import Fingerprinter
from muster.llm.samples import held_out
from muster.llm.shingle_blocks import SimilarityConfig
from muster.llm.tables import read_corpus_table
from muster.llm.url_filter import ALLOW, BLOCK, classify_urls
from muster.sources.storage import new_scratch_path

# One source is the open crawl and the rest are curated. Low-resource languages are upsampled, up to two epochs.
RECIPE = mixing.Recipe(
    levels=(
        mixing.Level(
            "if(source = 'src0', 'crawl', 'curated')", {"crawl": 0.3, "curated": 0.7}
        ),
        mixing.Level(
            "lang", {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}, default=0.05
        ),
        mixing.Level("source"),
    ),
    share=0.9,
    max_epochs=2,
)
# Curated URL allowlist and blocklist entries, as (host, path, verdict).
URL_LIST = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)
TOKENIZER, END_ID = "word_bpe_49k.json", 1
QUALITY_THRESHOLD = 0.3


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, with a digest of the matched item ids."""
    index = decontamination.build_index(
        read_corpus_table(spark, folder, "documents"), new_scratch_path(spark, "index")
    )
    matches = decontamination.find_matches(
        index, read_corpus_table(spark, folder, "benchmark")
    )
    summary_cols = named_exprs(
        n_items="bigint(size(item_ids))",
        items_sha256="sha2(array_join(sort_array(cast(item_ids AS array<string>)), ','), 256)",
        contaminated="n_hit > 0",
    )
    return decontamination.summarize_contamination(index, matches).select(
        "doc_id", "n_words", "n_hit", *summary_cols
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Sample documents according to ``RECIPE``, returning one row per selected document and ``epoch``."""
    return mixing.mix(read_corpus_table(spark, folder, "documents"), RECIPE)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality with a model trained without the 20% holdout set."""
    docs = read_corpus_table(spark, folder, "documents")
    model = quality.fit_quality(docs, _read_training_labels(spark, folder, "quality"))
    return _select_predictions(quality.score_quality(docs, model), QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's toxicity and locate toxic sentences with a model trained without the holdout set."""
    docs = read_corpus_table(spark, folder, "documents")
    model = toxicity.fit_toxicity(docs, _read_training_labels(spark, folder, "toxic"))
    sentences = _format_spans(F.col("sentences"), "start", "end").alias("sentences")
    return _select_predictions(
        toxicity.score_toxicity(docs, model), toxicity.THRESHOLD, sentences
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign every document to a near-duplicate group, using a Jaccard threshold of 0.85 on four-word shingles."""
    groups = jaccard_join.near_duplicate_groups(
        read_corpus_table(spark, folder, "documents"), SimilarityConfig(4, 0.85)
    )
    return groups.select("doc_id", "n_shingles", "component_id")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 128-byte fingerprint per document, so documents can be compared without their original text."""
    docs = read_corpus_table(spark, folder, "documents")
    return docs.select(
        "doc_id", Fingerprinter().fingerprint("text").alias("fingerprint")
    )


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's secret counts by kind, a digest of the pattern-matched spans, and all spans as text."""

    def count_secrets(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda secret: secret["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    pattern_matches = F.filter(
        "secrets", lambda secret: secret["kind"] != secret_scan.RANDOM
    )
    return secret_scan.scan_secrets(
        read_corpus_table(spark, folder, "documents")
    ).select(
        "doc_id",
        *map(count_secrets, ("assign", "access", "hex")),
        F.sha2(_format_spans(pattern_matches, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("secrets"), "kind", "start", "end").alias("spans"),
        count_secrets(secret_scan.RANDOM),
    )


def archive_pages(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive and read back the record metadata. ``out`` defaults to a new shared folder."""
    out = out or new_scratch_path(spark, "archive")
    records = warc.read_records(
        warc.write_archive(read_corpus_table(spark, folder, "pages"), out), out
    )
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "record_id",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify every page with the curated URL list, falling back to rules mined from the URLs that it labels."""
    entries = spark.createDataFrame(
        URL_LIST, "host string, path string, verdict string"
    )
    verdicts = classify_urls(read_corpus_table(spark, folder, "pages"), entries)
    return verdicts.withColumn("mined_rule", F.array_join("mined_rule", " "))


def token_shards(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write all documents as token shards, then read back each document's location, length and checksum."""
    return store_tokens(read_corpus_table(spark, folder, "documents"), out)


def store_tokens(
    docs: DataFrame, out: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Run ``token_shards`` on the given documents. The paths default to a new shared folder and ``$TOKENIZER_DIR``."""
    out = out or new_scratch_path(docs.sparkSession, "tokens")
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    return token_store.read_documents(
        token_store.write_tokens(docs, out, tokenizer_path, END_ID), out, with_ids=False
    )


def _read_training_labels(
    spark: SparkSession, folder: str, label_col: str
) -> DataFrame:
    return (
        read_corpus_table(spark, folder, "labels")
        .filter(~held_out())
        .select("doc_id", F.col(label_col).alias("label"))
    )


def _select_predictions(
    scored: DataFrame, threshold: float, *extra_cols: Column
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        *extra_cols,
    )


def _format_spans(spans: Column, *fields: str) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", *(span[name] for name in fields))
        ),
        ",",
    )
