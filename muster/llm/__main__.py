"""Command-line interface for running a single corpus job: ``python -m muster.llm JOB --data DATA --out OUT``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from muster.llm import jobs
from muster.session import build_session
from muster.sources.tables import write_table

JOBS = {
    job.__name__: job
    for job in (
        jobs.benchmark_overlap,
        jobs.source_mix,
        jobs.quality_scores,
        jobs.toxicity_scores,
        jobs.near_duplicates,
        jobs.document_fingerprints,
        jobs.secret_report,
        jobs.archive_pages,
        jobs.url_verdicts,
        jobs.token_shards,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="muster.llm", description="Run one corpus job and store its result."
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--data", required=True, help="folder that holds the input")
    parser.add_argument("--out", required=True, help="folder to write to")
    args = parser.parse_args(argv)
    job = JOBS[args.job]
    job_kwargs = {"out": args.out} if "out" in inspect.signature(job).parameters else {}
    write_table(
        job(build_session(), args.data, **job_kwargs), args.out, args.job
    ).show()


if __name__ == "__main__":
    main()
