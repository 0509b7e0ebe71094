"""Command line: list the trace jobs, or run one and write its result as Parquet.

    python -m tracelens list
    python -m tracelens run eviction_probability --trace /data/trace --out /data/out/evictions
    python -m tracelens convert --csv /data/raw --out /data/trace

Under spark-submit the session comes from the submit settings; otherwise a
local session with the recommended settings is built. Every job is a function
`<name>_job(spark, trace_dir)` of one of the analysis modules.
"""

from __future__ import annotations

import argparse
import importlib
import sys

JOB_MODULES = (
    "tracelens.plans.machines",
    "tracelens.plans.tasks",
    "tracelens.plans.disk",
    "tracelens.plans.usage",
    "tracelens.plans.runs",
    "tracelens.plans.load",
    "tracelens.plans.warehouse",
    "tracelens.plans.reliability",
    "tracelens.plans.programs",
    "tracelens.plans.prediction",
    "tracelens.plans.quality",
    "tracelens.plans.state",
    "tracelens.plans.models",
    "tracelens.plans.ingest",
    "tracelens.plans.report",
    "tracelens.streaming.jobs",
)


def find_jobs() -> dict:
    """Job name -> function of (spark, trace_dir), from the analysis modules."""
    jobs = {}
    for module_name in JOB_MODULES:
        module = importlib.import_module(module_name)
        for attr in dir(module):
            if attr.endswith("_job") and callable(getattr(module, attr)):
                jobs[attr[: -len("_job")]] = getattr(module, attr)
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tracelens", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the job names")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("--trace", required=True, help="folder with one <log>.parquet per log")
    run.add_argument("--out", required=True, help="folder to write the result to (Parquet)")
    convert = sub.add_parser("convert", help="convert headerless CSV logs to a Parquet trace")
    convert.add_argument("--csv", required=True, help="folder with one sub-folder of CSV per log")
    convert.add_argument("--out", required=True, help="trace folder to write <log>.parquet to")
    args = parser.parse_args(argv)

    if args.command == "convert":
        from tracelens.session import build_session
        from tracelens.sources.csv_text import convert_csv_trace

        for table, path in convert_csv_trace(build_session(), args.csv, args.out).items():
            print(f"{table}\t{path}")
        return 0

    jobs = find_jobs()
    if args.command == "list":
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see `python -m tracelens list`")

    from tracelens.session import build_session

    spark = build_session(app_name=f"tracelens-{args.job}")
    jobs[args.job](spark, args.trace).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
