"""Resumable sync that commits one cycle at a time, so it can be stopped and restarted at any point.

Applying a cycle is not idempotent: null site codes and non-numeric client codes would be inserted again. Each cycle's
masters, reports, ledger entry and receipts are therefore committed atomically as one snapshot, and a run processes
only payloads without a receipt. An out-of-order cycle does not block others, and entities added later are backfilled.
"""

from __future__ import annotations

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muster.concurrency import background
from muster.functions.columns import named_exprs
from muster.operators.payloads import build_inventory
from muster.operators.receipts import admit_news, cycles_with_news, feed_completeness
from muster.plans.sync import (
    Masters,
    apply_records,
    settings_for,
    stage_records,
    write_arrival_reports,
)
from muster.schemas import MASTER_TABLE_BY_ENTITY, TABLE_SCHEMAS
from muster.settings import SettingsError, SyncSettings
from muster.sources.snapshots import SnapshotStore
from muster.sources.storage import scratch_folder
from muster.sources.tables import read_payloads, read_table, write_table

log = logging.getLogger(__name__)

# Ledger columns for each master table: (rows inserted by the cycle, total rows after the cycle).
_LEDGER_COUNTS = {
    "client_master": ("new_clients", "client_rows"),
    "site_master": ("new_sites", "site_rows"),
}


def sync_resume(
    spark: SparkSession, data_dir: str, out: str | None = None, pause_after: int = 1
) -> DataFrame:
    """Sync ``pause_after`` cycles, stop, resume from persisted state only, and return the ledger of applied cycles."""
    settings = settings_for(spark, data_dir, out)
    ResumableSync(spark, settings).catch_up(max_cycles=pause_after)
    resumed_sync = ResumableSync(spark, settings)
    resumed_sync.catch_up()
    return resumed_sync.ledger()


class ResumableSync:
    """An incremental sync that keeps all of its state in snapshots under ``settings.out_dir``."""

    def __init__(self, spark: SparkSession, settings: SyncSettings) -> None:
        self._spark = spark
        self._settings = settings
        replaced_tables = [*_LEDGER_COUNTS, "feed_completeness", "unused_payloads"]
        self._snapshots = SnapshotStore(
            spark, f"{settings.out_dir}/cycles", replaced_tables, settings.copies_kept
        )
        if self._snapshots.latest() != self._snapshots.latest("receipts"):
            raise SettingsError(
                f"{settings.out_dir} has no receipts, so its cycles would be applied again"
            )

    def catch_up(
        self, payloads: DataFrame | None = None, max_cycles: int | None = None
    ) -> list[int]:
        """Commit each cycle that has payloads without a receipt, and return the committed cycle numbers.

        ``payloads`` defaults to all landed payloads. Payloads that can no longer be applied in order leave the
        master tables unchanged and are listed with a reason in the ``unused_payloads`` report.
        """
        settings = self._settings
        payloads = (
            read_payloads(self._spark, settings.data_dir)
            if payloads is None
            else payloads
        )
        manifest = read_table(self._spark, settings.data_dir, "api_manifest")
        receipts = self.history("receipts")
        pending_cycles = cycles_with_news(
            payloads, manifest, receipts, settings.entities
        )[:max_cycles]
        if not pending_cycles:
            self._report_silent_cycles(receipts, manifest)
            return []

        inventory = build_inventory(
            payloads.filter(F.col("cycle_no").isin(pending_cycles)),
            manifest,
            settings.entities,
        )
        accepted_payloads, new_receipts = admit_news(inventory, receipts)
        feeds = (
            new_receipts.filter("records > 0")
            .select("cycle_no", "entity", "reason")
            .distinct()
            .collect()
        )
        with scratch_folder(self._spark) as staging_dir:
            records = stage_records(
                accepted_payloads, settings.entities, settings.target, staging_dir
            )
            for cycle_no in pending_cycles:
                cycle_feeds = [feed for feed in feeds if feed.cycle_no == cycle_no]
                with self._snapshots.commit() as folder, background(
                    self._spark
                ) as submit:
                    submit(
                        write_table,
                        new_receipts.filter(f"cycle_no = {cycle_no}"),
                        folder,
                        "receipts",
                    )
                    if cycle_no == pending_cycles[-1]:
                        submit(
                            write_arrival_reports,
                            receipts.unionByName(new_receipts),
                            manifest,
                            settings.entities,
                            folder,
                        )
                    affected_tables = {
                        MASTER_TABLE_BY_ENTITY[feed.entity]
                        for feed in cycle_feeds
                        if not feed.reason
                    }
                    self._apply(
                        cycle_no,
                        records.filter(f"cycle_no = {cycle_no}"),
                        affected_tables,
                        folder,
                    )
                log.info("cycle %d committed", cycle_no)
                for feed in (feed for feed in cycle_feeds if feed.reason):
                    log.warning("cycle %d: records of %s were set aside: %s", *feed)
        return pending_cycles

    def masters(self) -> Masters:
        """Return both master tables as of the last commit, or from the input folder if nothing is committed yet."""
        snapshots = {table: self._snapshots.latest(table) for table in _LEDGER_COUNTS}
        return {
            table: read_table(
                self._spark,
                snapshot.folder if snapshot else self._settings.data_dir,
                table,
            )
            for table, snapshot in snapshots.items()
        }

    def ledger(self) -> DataFrame:
        """Return one row per cycle with counts of committed records, inserted rows and resulting master table rows.

        A cycle whose feeds landed at different times has multiple commits, which are aggregated here.
        """
        entries = self.history("ledger")
        sums = {
            name: f"sum({name})"
            for name in (
                "committed",
                *(inserted for inserted, _ in _LEDGER_COUNTS.values()),
            )
        }
        initial_counts = {
            total: f"min({total} - {inserted})"
            for inserted, total in _LEDGER_COUNTS.values()
        }
        running_totals = {
            total: F.expr(
                f"min({total}) OVER () + sum({inserted}) OVER (ORDER BY cycle_no)"
            )
            for inserted, total in _LEDGER_COUNTS.values()
        }
        return (
            entries.groupBy("cycle_no")
            .agg(*named_exprs(**sums, **initial_counts))
            .withColumns(running_totals)
        )

    def history(self, table: str) -> DataFrame:
        """Read ``receipts``, ``rejects``, ``batches`` or ``feed_counts`` across all committed cycles."""
        return self._snapshots.read_all(table, TABLE_SCHEMAS[table])

    def report(self, table: str) -> DataFrame:
        """Read the last completed run's ``feed_completeness`` or ``unused_payloads`` report, covering all cycles."""
        return self._snapshots.read_latest(table, TABLE_SCHEMAS[table])

    def superseded(self) -> list[str]:
        """List the master and report versions from earlier runs that exceed the ``settings.copies_kept`` limit."""
        return self._snapshots.superseded()

    def _report_silent_cycles(self, receipts: DataFrame, manifest: DataFrame) -> None:
        """Update only the reports for cycles with a manifest, possibly failed, but no payloads, as in an API outage."""
        entities = self._settings.entities
        if (
            not feed_completeness(receipts, manifest, entities)
            .subtract(self.report("feed_completeness"))
            .isEmpty()
        ):
            with self._snapshots.commit() as folder:
                write_table(receipts.limit(0), folder, "receipts")
                write_arrival_reports(receipts, manifest, entities, folder)

    def _apply(
        self, cycle_no: int, records: DataFrame, affected_tables: set[str], folder: str
    ) -> None:
        before = self.masters()
        # Copy a master table with no records in this cycle only if no snapshot contains it yet.
        for table in before.keys() - affected_tables:
            if not self._snapshots.latest(table):
                write_table(before[table], folder, table)
        to_update = {table: before[table] for table in affected_tables}
        after = (
            before | apply_records(records, to_update, self._settings, folder)
            if to_update
            else before
        )
        feed_counts = (
            read_table(self._spark, folder, "feed_counts") if to_update else None
        )
        write_table(
            _build_ledger_entry(cycle_no, before, after, feed_counts), folder, "ledger"
        )


def _build_ledger_entry(
    cycle_no: int, before: Masters, after: Masters, feed_counts: DataFrame | None
) -> DataFrame:
    """Count stored rows independently of the merge, in a single aggregation that reads no master table columns."""
    count_dfs = [] if feed_counts is None else [feed_counts.select("committed")]
    for table, (inserted, total) in _LEDGER_COUNTS.items():
        count_dfs.append(
            before[table].selectExpr("0 AS committed", f"-1 AS {inserted}")
        )
        count_dfs.append(after[table].selectExpr(f"1 AS {inserted}", f"1 AS {total}"))
    counts = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), count_dfs)
    sums = {name: f"zeroifnull(sum({name}))" for name in counts.columns}
    return counts.select(*named_exprs(cycle_no=f"{cycle_no}L", **sums))
