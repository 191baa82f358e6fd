"""Run one job from the command line.

    python -m ledgerline list
    python -m ledgerline run <job> <tables_dir> [--out <path>] [--show <rows>] [--target <path>]
    spark-submit ledgerline/__main__.py run <job> <tables_dir> --out <path>

With ``--out`` the result is written as Parquet (replacing that folder);
otherwise the first ``--show`` rows are printed.  ``--target`` names the folder
of a job that writes tables or runs a stream, to replace or continue earlier work.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from ledgerline import jobs
from ledgerline.session import build_session


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerline", description="Run a ledgerline job.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=job_names())
    run.add_argument("tables_dir", help="folder holding <table>.parquet for the twelve tables")
    run.add_argument("--out", help="write the result as Parquet to this folder")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    run.add_argument("--target", help="folder in which a job that writes keeps its tables")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    job = getattr(jobs, args.job)
    if args.target and "target_dir" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} writes no tables of its own")
    spark = build_session()
    result = job(spark, args.tables_dir, **({"target_dir": args.target} if args.target else {}))
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
