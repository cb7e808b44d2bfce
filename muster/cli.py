"""Command-line interface: ``python -m muster``."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from muster.jobs import JOBS
from muster.plans.database_sync import set_up_database, sync_to_database
from muster.plans.landing import land_responses
from muster.plans.resumable import ResumableSync
from muster.plans.sync import run_sync
from muster.schemas import ENTITIES
from muster.session import build_session
from muster.settings import (
    COMPARISONS,
    QUARANTINE,
    STOP,
    CommitPolicy,
    SettingsError,
    SyncSettings,
    Target,
)
from muster.sources.database import Database
from muster.sources.tables import (
    read_lookups,
    read_table,
    read_table_stream,
    write_table,
)
from muster.streaming.daemon import start_sync_daemon
from muster.streaming.intake import start_payload_intake
from muster.streaming.logs import start_error_windows, start_log_masking
from muster.streaming.points import start_latest_points

# A JDBC URL may contain a password, so it is not accepted as a command-line argument.
DATABASE_URL_VARIABLE = "MUSTER_DATABASE_URL"


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s - [%(levelname)s] - %(name)s - %(message)s")
    logging.getLogger("muster").setLevel(logging.INFO)
    try:
        args.command(args)
    except SettingsError as error:
        parser.error(str(error))


def _cmd_land(args: argparse.Namespace) -> None:
    """Add new saved responses to the manifest and payload tables, and list the files that could not be landed."""
    land_responses(_session_from_args(args), args.data, args.out).show(
        100, truncate=False
    )


def _cmd_sync(args: argparse.Namespace) -> None:
    """Apply all landed cycles and write the master tables once, at the end."""
    settings = _settings(args)
    run_sync(_session_from_args(args), settings)
    read_table(_session_from_args(args), args.out, "feed_counts").orderBy(
        "cycle_no", "entity"
    ).show(100)


def _cmd_resume(args: argparse.Namespace) -> None:
    """Apply pending cycles to the output folder, committing after each one."""
    settings = _settings(args, copies_kept=args.copies_kept)
    sync = ResumableSync(_session_from_args(args), settings)
    sync.catch_up()
    sync.ledger().orderBy("cycle_no", ascending=False).show()


def _cmd_superseded(args: argparse.Namespace) -> None:
    """Print the paths of superseded snapshots from earlier resume or daemon runs, for cleanup."""
    settings = SyncSettings(args.data, args.out, copies_kept=args.copies_kept)
    for path in ResumableSync(_session_from_args(args), settings).superseded():
        print(path)


def _cmd_daemon(args: argparse.Namespace) -> None:
    """Keep applying cycles as they land."""
    settings = _settings(
        args, interval_seconds=args.interval, copies_kept=args.copies_kept
    )
    start_sync_daemon(
        _session_from_args(args), settings, drain=args.drain
    ).awaitTermination()


def _cmd_database(args: argparse.Namespace) -> None:
    """Apply the new cycles to an SQL database, one transaction per batch."""
    policy = CommitPolicy(args.on_error, args.batch_size)
    target = _target_from_args(args)
    if not (url := os.environ.get(DATABASE_URL_VARIABLE)):
        raise SettingsError(
            f"{DATABASE_URL_VARIABLE} must hold the database's JDBC URL"
        )
    database = Database(_session_from_args(args), url)
    if args.set_up:
        set_up_database(database, args.data)
    sync_to_database(database, args.data, policy, target)


def _cmd_watch(args: argparse.Namespace) -> None:
    """Run one of the monitoring streams."""
    spark = _session_from_args(args)
    interval = None if args.drain else args.interval
    if args.stream == "payload_intake":
        query = start_payload_intake(
            read_table_stream(spark, args.data, "api_payloads"),
            args.data,
            args.out,
            interval,
        )
    elif args.stream == "latest_points":
        lookups = read_lookups(spark, args.data)
        query = start_latest_points(
            read_table_stream(spark, args.data, "point_feed"),
            *lookups,
            args.out,
            interval,
        )
    else:
        start_query = (
            start_log_masking if args.stream == "masked_logs" else start_error_windows
        )
        query = start_query(
            read_table_stream(spark, args.data, "sync_logs"), args.out, interval
        )
    query.awaitTermination()


def _cmd_run(args: argparse.Namespace) -> None:
    """Run one batch job, store its result and show the first rows."""
    job = JOBS[args.job]
    job_kwargs = {
        name: getattr(args, name)
        for name in ("out", "run_date")
        if name in inspect.signature(job).parameters
    }
    result = job(_session_from_args(args), args.data, **job_kwargs)
    (result if "out" in job_kwargs else write_table(result, args.out, args.job)).show()


def _session_from_args(args: argparse.Namespace) -> SparkSession:
    return build_session(
        args.master, dict(setting.partition("=")[::2] for setting in args.conf)
    )


def _settings(args: argparse.Namespace, **overrides: int) -> SyncSettings:
    policy = CommitPolicy(args.on_error, args.batch_size)
    return SyncSettings(
        args.data,
        args.out,
        tuple(args.entities),
        policy,
        target=_target_from_args(args),
        **overrides,
    )


def _target_from_args(args: argparse.Namespace) -> Target:
    return Target(args.comparison, args.fallback_branch, args.fallback_city)


def _build_parser() -> argparse.ArgumentParser:
    source, output, commits, entities, polling, retention = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    source.add_argument("--data", required=True, help="folder that holds the input")
    source.add_argument(
        "--master", help="Spark master URL; leave out under spark-submit"
    )
    source.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    output.add_argument("--out", required=True, help="folder to write to")
    commits.add_argument(
        "--batch-size",
        type=int,
        default=CommitPolicy.batch_size,
        help="records per batch",
    )
    commits.add_argument(
        "--on-error",
        choices=(STOP, QUARANTINE),
        default=STOP,
        help="what a bad record does",
    )
    commits.add_argument(
        "--comparison",
        choices=COMPARISONS,
        default=Target.comparison,
        help="how texts compare",
    )
    commits.add_argument(
        "--fallback-branch",
        type=int,
        default=Target.fallback_branch_id,
        help="id if none matches",
    )
    commits.add_argument(
        "--fallback-city",
        type=int,
        default=Target.fallback_city_id,
        help="id if none matches",
    )
    retention.add_argument(
        "--copies-kept",
        type=int,
        default=SyncSettings.copies_kept,
        help="of each master",
    )
    entities.add_argument(
        "--entities",
        nargs="+",
        choices=ENTITIES,
        default=ENTITIES,
        help="catalogs to apply",
    )
    polling.add_argument(
        "--interval",
        type=int,
        default=SyncSettings.interval_seconds,
        help="seconds between polls",
    )
    polling.add_argument(
        "--drain",
        action="store_true",
        help="stop once everything that has landed is done",
    )

    parser = argparse.ArgumentParser(
        prog="muster", description="Master-data synchronisation on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, parents=[source, *parents], help=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("land", _cmd_land, output)
    add_command("sync", _cmd_sync, output, entities, commits)
    add_command("resume", _cmd_resume, output, entities, commits, retention)
    add_command("daemon", _cmd_daemon, output, entities, commits, retention, polling)
    add_command("superseded", _cmd_superseded, output, retention)
    add_command("database", _cmd_database, commits).add_argument(
        "--set-up", action="store_true", help="create missing tables"
    )
    streams = ("masked_logs", "error_windows", "payload_intake", "latest_points")
    add_command("watch", _cmd_watch, output, polling).add_argument(
        "stream", choices=streams
    )
    run_parser = add_command("run", _cmd_run, output)
    run_parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="one of: %(choices)s"
    )
    run_parser.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=date.today(),
        help="date of new sites",
    )
    return parser
