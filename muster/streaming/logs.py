"""Streaming jobs over worker logs. Records may be duplicated or hours late; late data is never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from muster.functions.columns import named_exprs
from muster.functions.masking import format_log_line, mask_fields
from muster.operators.keyed import last_per_key
from muster.sources.tables import table_path
from muster.streaming.control import MergedTable, deduplicate_stream, start

WINDOW_DURATION = "300 seconds"

_LINES_SCHEMA = "log_id bigint, line string"
_WINDOWS_SCHEMA = """
    window_start timestamp_ntz, logger string, records bigint, warnings bigint, errors bigint, error_share double,
    last_error_at timestamp_ntz"""


def start_log_masking(
    logs: DataFrame, out: str, interval_seconds: int | None = None
) -> StreamingQuery:
    """Mask, deduplicate and append log lines. Unmasked data never reaches a shuffle, the state store or the sink."""
    masked_df = deduplicate_stream(
        logs.select("log_id", mask_fields(format_log_line()).alias("line")), "log_id"
    )
    writer = masked_df.writeStream.format("parquet").option(
        "path", table_path(out, "masked_logs")
    )
    return start(logs.sparkSession, writer, out, interval_seconds)


def read_masked_lines(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(_LINES_SCHEMA).parquet(table_path(out, "masked_logs"))


def start_error_windows(
    logs: DataFrame, out: str, interval_seconds: int | None = None
) -> StreamingQuery:
    """Count records, warnings and errors per logger in event-time windows. Late records update earlier windows."""
    agg_exprs = {
        "records": "count(*)",
        "warnings": "count_if(level = 'WARNING')",
        "errors": "count_if(level = 'ERROR')",
        "error_share": "count_if(level = 'ERROR') / count(*)",
        "last_error_at": "max(IF(level = 'ERROR', ts, NULL))",
    }
    windows_df = (
        deduplicate_stream(logs.select("log_id", "ts", "level", "logger"), "log_id")
        .groupBy(F.window("ts", WINDOW_DURATION), "logger")
        .agg(*named_exprs(**agg_exprs))
        .selectExpr("window.start AS window_start", "logger", *agg_exprs)
    )
    sink = _window_table(logs.sparkSession, out).sink(lambda batch: batch)
    return start(
        logs.sparkSession,
        windows_df.writeStream.outputMode("update").foreachBatch(sink),
        out,
        interval_seconds,
    )


def read_error_windows(spark: SparkSession, out: str) -> DataFrame:
    """Read the current counts for all windows, including the most recent one."""
    return _window_table(spark, out).read()


def _window_table(spark: SparkSession, out: str) -> MergedTable:
    def get_latest_versions(versions_df: DataFrame) -> DataFrame:
        # A window is rewritten only when it gains records, so the highest count identifies the latest version.
        return last_per_key(
            versions_df,
            versions_df.columns[:2],
            versions_df.columns[2:],
            order="records",
        )

    return MergedTable(spark, out, _WINDOWS_SCHEMA, get_latest_versions)
