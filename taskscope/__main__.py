"""Run a job from the command line.

    python -m taskscope list
    python -m taskscope run task_inbox /data/audit --out /data/results/inbox
    python -m taskscope run task_inbox_page /data/audit --show 10
"""

from __future__ import annotations

import argparse
import sys

from taskscope.jobs.catalog import jobs
from taskscope.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="taskscope")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir", help="folder with one Parquet file per table")
    run.add_argument("--out", help="write the result here as Parquet (a new folder)")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    args = parser.parse_args(argv)

    catalog = jobs()
    if args.command == "list":
        for name, fn in catalog.items():
            print(f"{name:34s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in catalog:
        print(f"unknown job {args.job!r}; see 'python -m taskscope list'", file=sys.stderr)
        return 2
    spark = build_session(f"taskscope-{args.job}")
    result = catalog[args.job](spark, args.data_dir)
    if args.out:
        result.write.parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
