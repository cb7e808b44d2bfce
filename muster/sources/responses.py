"""Read API responses saved as plain files, in either of two layouts.

One file per response, where a failed fetch has the suffix ``.failed`` instead of ``.json``::

    <folder>/<cycle_no>/manifest.json
    <folder>/<cycle_no>/<entity>/<chunk_no>.json

Or JSON Lines files anywhere under ``<folder>/journal/``, with one response per line matching ``RESPONSE_SCHEMA``.

Each response is read by a single task, so a large catalog must be split into many chunks, each a JSON array. Spark
ignores files whose names start with a dot or an underscore, so write each file under such a name and then rename it.
"""

from __future__ import annotations

from urllib.parse import unquote, urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from muster.functions.columns import named_exprs
from muster.functions.json_text import is_json
from muster.operators.joins import skew_safe_join
from muster.schemas import ENTITIES
from muster.sources.storage import exists, qualify_path

MANIFEST, PAYLOAD = "manifest", "payload"
# For a manifest, response_id equals cycle_no and url is null.
RESPONSE_SCHEMA = "kind string, response_id bigint, cycle_no bigint, url string, saved_at timestamp_ntz, body string"

_CHUNK_DIGITS = 10
_RESPONSE_FILE_PATTERN = rf"\A([0-9]{{1,8}})/(?:manifest|({'|'.join(ENTITIES)})/([0-9]{{1,{_CHUNK_DIGITS}}}))\.(?:json|failed)\z"


def read_saved_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read all responses with their source ``file``. Unrecognized files and invalid journal lines have a null ``kind``.

    A chunk saved as a separate file gets its entity's URL from the manifest file of its cycle. If there is none,
    the URL falls back to the file name, which leaves the chunk unrouted.
    """
    root = unquote(urlparse(qualify_path(spark, folder)).path).rstrip("/")
    responses = _read_response_files(spark, folder, root)
    return (
        responses.unionByName(_read_journal(spark, folder, root))
        if exists(spark, f"{folder}/journal")
        else responses
    )


def _read_response_files(spark: SparkSession, folder: str, root: str) -> DataFrame:
    contents = spark.read.load(folder, format="binaryFile", recursiveFileLookup=True)
    # Spark returns no row for an empty file, so take the paths from the file listing.
    paths = spark.createDataFrame(
        [(uri,) for uri in contents.inputFiles()], "uri string"
    )
    paths = paths.select(_relative_path(root, "uri")).filter(
        "NOT startswith(file, 'journal/')"
    )
    contents = contents.select(
        _relative_path(root, "_metadata.file_path"), "modificationTime", "content"
    )

    cycle_no, entity, chunk_no = (
        F.regexp_extract("file", _RESPONSE_FILE_PATTERN, group) for group in (1, 2, 3)
    )
    files = paths.join(
        contents.filter(cycle_no != "").hint("merge"), "file", "left"
    ).select(
        "file",
        F.when(entity != "", PAYLOAD).when(cycle_no != "", MANIFEST).alias("kind"),
        cycle_no.try_cast("bigint").alias("cycle_no"),
        entity.alias("entity"),
        chunk_no.try_cast("bigint").alias("chunk_no"),
        *named_exprs(
            saved_at="coalesce(CAST(modificationTime AS timestamp_ntz), localtimestamp())",
            body="IF(endswith(file, '.failed'), NULL, coalesce(string(content), ''))",
        ),
    )
    manifests = files.filter(f"kind = '{MANIFEST}' AND body IS NOT NULL")
    urls = manifests.selectExpr(
        "cycle_no", "from_json(body, 'map<string,string>') AS urls"
    )
    feed_no = f"cycle_no * {len(ENTITIES)} + array_position(array{ENTITIES}, entity)"
    return skew_safe_join(files, urls, "cycle_no").selectExpr(
        "file",
        "kind",
        f"coalesce(({feed_no}) * {10**_CHUNK_DIGITS} + chunk_no, cycle_no) AS response_id",
        "cycle_no",
        f"IF(kind = '{PAYLOAD}', coalesce(urls[entity], file), NULL) AS url",
        "saved_at",
        "body",
    )


def _read_journal(spark: SparkSession, folder: str, root: str) -> DataFrame:
    lines = spark.read.text(f"{folder}/journal", recursiveFileLookup=True).filter(
        "trim(value) != ''"
    )
    parsed = F.from_json(F.when(is_json("value"), F.col("value")), RESPONSE_SCHEMA)
    is_valid = f"""cycle_no IS NOT NULL AND saved_at IS NOT NULL AND CASE kind
        WHEN '{MANIFEST}' THEN response_id = cycle_no AND url IS NULL
        WHEN '{PAYLOAD}' THEN response_id IS NOT NULL AND url IS NOT NULL END"""
    responses = lines.select(
        _relative_path(root, "_metadata.file_path"), F.inline_outer(F.array(parsed))
    )
    return responses.withColumn("kind", F.expr(f"IF({is_valid}, kind, NULL)"))


def _relative_path(root: str, uri_col: str) -> Column:
    """Convert a file URI column to a path relative to ``root``."""
    path = F.url_decode(
        F.replace(F.parse_url(uri_col, F.lit("PATH")), F.lit("+"), F.lit("%2B"))
    )
    return F.substr(path, F.lit(len(root) + 2)).alias("file")
