"""Jobs on the sync workers' logs. Log records delivered more than once are deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muster.functions.columns import named_exprs
from muster.functions.masking import (
    SENSITIVE_FIELDS,
    count_unmasked_values,
    format_log_line,
    mask_fields,
)
from muster.operators.ordered import max_before, min_after, sum_before
from muster.schemas import ENTITIES
from muster.sources.tables import read_table, write_table

# Worker log messages. The patterns capture the batch number, the entity and the record count.
STARTED = "cycle started"
FINISHED = "cycle finished"
_BATCH_PATTERN = rf"\Abatch ([0-9]{{1,9}}) of ({'|'.join(ENTITIES)}) "
_SENT_PATTERN = _BATCH_PATTERN + r"sent with ([0-9]{1,9}) records\z"
_ROLLED_BACK_PATTERN = _BATCH_PATTERN + r"rolled back\z"

_LOG_ORDER = ("ts", "log_id")


def mask_logs(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Format each record as a log line, mask its tax ids and client codes, and write only the masked text."""
    masked = (
        read_table(spark, data_dir, "sync_logs")
        .withColumn("plain", format_log_line())
        .withColumn("line", mask_fields("plain"))
        .selectExpr("log_id", "line", "line != plain AS changed")
    )
    return write_table(masked.distinct(), out, "masked_logs")


def log_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that still expose a tax id or client code after masking. The leaked values are not returned."""
    leak_counts = F.create_map(
        *(
            column
            for field in SENSITIVE_FIELDS
            for column in (F.lit(field), count_unmasked_values("line", field))
        )
    )
    return (
        read_table(spark, data_dir, "sync_logs")
        .filter(F.concat("level", "logger", "message").rlike("['\"]:"))
        .withColumn("line", mask_fields(format_log_line()))
        .select(
            "log_id", "worker", "ts", F.explode(leak_counts).alias("field", "leaks")
        )
        .filter("leaks > 0")
        .select("log_id", "field", "worker", "ts", F.col("leaks").cast("bigint"))
        .distinct()
    )


def log_cycle_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each worker's logs into sync runs, with timing, completion status and consecutive failure count."""
    event_flags = named_exprs(
        starts=f"message = '{STARTED}'",
        finishes=f"message = '{FINISHED}'",
        is_error="level = 'ERROR'",
    )
    logs = read_table(spark, data_dir, "sync_logs")
    records = logs.select("worker", *_LOG_ORDER, *event_flags).distinct()
    run_aggs = {
        "started_at": "min(ts)",
        "ended_at": "max(ts)",
        "records": "count(*)",
        "errors": "count_if(is_error)",
        "finished": "any(finishes)",
    }
    runs = (
        sum_before(
            records,
            ["worker"],
            _LOG_ORDER,
            F.expr("int(starts)"),
            "started",
            at_most=logs,
        )
        .withColumn("run_no", F.expr("started + int(starts)"))
        .filter("run_no > 0")
        .groupBy("worker", "run_no")
        .agg(*named_exprs(start_log_id="max(log_id) FILTER (WHERE starts)", **run_aggs))
    )
    successful_run_no = F.expr("IF(finished AND errors = 0, run_no, NULL)")
    consecutive_failures = F.col("run_no") - F.coalesce(
        successful_run_no, "last_good", F.lit(0)
    )
    with_last_success = max_before(
        runs,
        ["worker"],
        ["run_no"],
        successful_run_no,
        "last_good",
        at_most=logs.filter(logs.message == STARTED),
    )
    return with_last_success.select(
        "start_log_id",
        "worker",
        *run_aggs,
        consecutive_failures.alias("failing_streak"),
    )


def log_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the batches and records that workers sent and rolled back, per day and entity."""
    logs = read_table(spark, data_dir, "sync_logs")
    batch_events = (
        logs.filter(F.col("message").rlike(f"{_SENT_PATTERN}|{_ROLLED_BACK_PATTERN}"))
        .withColumn("words", F.split("message", " "))
        .select(
            "worker",
            *_LOG_ORDER,
            *named_exprs(
                batch="words[1]", entity="words[3]", size="bigint(get(words, 6))"
            ),
        )
        .distinct()
    )
    event_struct = F.expr(
        "struct(ts, log_id, batch, entity, size IS NULL AS is_rollback)"
    )
    return (
        min_after(
            batch_events, ["worker"], _LOG_ORDER, event_struct, "next", at_most=logs
        )
        .filter("size IS NOT NULL")
        .withColumn(
            "undone",
            F.expr("next.is_rollback AND next.batch = batch AND next.entity = entity"),
        )
        .groupBy(*named_exprs(log_date="CAST(ts AS date)"), "entity")
        .agg(
            *named_exprs(
                batches="count(*)",
                records="sum(size)",
                rolled_back_batches="count_if(undone)",
                rolled_back_records="sum(IF(undone, size, 0))",
                workers="count(DISTINCT worker)",
            )
        )
    )


def approx_batch_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily latency percentiles, measured from sending a batch to the worker's next non-warning record."""
    sent_entity = F.regexp_extract("message", _SENT_PATTERN, 2).alias("entity")
    logs = read_table(spark, data_dir, "sync_logs")
    records = logs.select(
        "worker", *_LOG_ORDER, sent_entity, *named_exprs(is_warning="level = 'WARNING'")
    ).distinct()
    percentiles_expr = "percentile_approx(micros, array(0.5, 0.95, 0.99), 10000)"
    percentile_aggs = {
        f"p{p}_micros": f"{percentiles_expr}[{index}]"
        for index, p in enumerate((50, 95, 99))
    }
    return (
        min_after(
            records,
            ["worker"],
            _LOG_ORDER,
            F.expr("IF(is_warning, NULL, ts)"),
            "done_at",
            at_most=logs,
        )
        .filter("entity != '' AND done_at IS NOT NULL")
        .withColumn("micros", F.expr("(done_at - ts) DIV INTERVAL '0.000001' SECOND"))
        .groupBy(*named_exprs(log_date="CAST(ts AS date)"), "entity")
        .agg(*named_exprs(batches="count(*)", **percentile_aggs))
    )
