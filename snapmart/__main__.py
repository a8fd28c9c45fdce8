"""Run one job from the command line.

    python -m snapmart <job> <folder> [--output PATH] [--show N] [--master URL]

The job's result is written as Parquet to PATH when given, else its first N
rows are printed. `python -m snapmart --list` names the jobs. A data-quality
report with a failed error-severity test ends the run with exit status 1
(warnings pass), unless `--report-only` is given.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from snapmart import jobs
from snapmart.plans import quality_suite
from snapmart.session import build_session


def available_jobs() -> dict:
    """Public functions of `snapmart.jobs` taking (spark, folder)."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "folder"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m snapmart", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("folder", nargs="?", help="folder holding the raw tables")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master URL (default: from the environment)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument(
        "--report-only",
        action="store_true",
        help="with data_quality_report: exit with status 0 even when an error-severity test fails",
    )
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list:
        for name, fn in sorted(registry.items()):
            summary = (inspect.getdoc(fn) or "").splitlines()[0] if inspect.getdoc(fn) else ""
            print(f"{name:34s} {summary}")
        return 0
    if args.job not in registry or not args.folder:
        parser.error("give a job name (see --list) and a folder")
    spark = build_session(master=args.master)
    result = registry[args.job](spark, args.folder)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    if not args.report_only and args.job == "data_quality_report":
        try:
            quality_suite.raise_on_errors(result)
        except quality_suite.QualityError as exc:
            print(exc, file=sys.stderr)
            return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
