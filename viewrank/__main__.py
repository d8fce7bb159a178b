"""Run one page-view job from the command line and write its result as Parquet.

    python -m viewrank <job> <tables folder> <output folder> [--master local[8]]

``python -m viewrank --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import sys

from viewrank.catalog import JOBS
from viewrank.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="viewrank", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", nargs="?", help="folder to write the result to")
    parser.add_argument("--master", default=None, help="Spark master, for example local[8]")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name, job in sorted(JOBS.items()):
            print(f"{name:28s} {(job.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in JOBS or not args.tables or not args.output:
        parser.error("give a known job, the tables folder and an output folder")
    spark = build_session(args.master)
    JOBS[args.job](spark, args.tables).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
