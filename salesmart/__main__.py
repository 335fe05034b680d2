"""Run one job from the command line.

    python -m salesmart JOB TABLES_DIR [--out PATH] [--show N] [--master URL]

Without ``--out`` the first N rows are printed; with it the result is
written as Parquet to PATH (which must not exist yet).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from salesmart import jobs
from salesmart.session import build_session


def job_names() -> list[str]:
    """Names of all jobs in ``salesmart.jobs``."""
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and not name.startswith("_")
                  and fn.__module__ == jobs.__name__)


def main(argv: list[str] | None = None) -> int:
    """Run the job named on the command line."""
    parser = argparse.ArgumentParser(prog="python -m salesmart", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=job_names(), metavar="JOB", help="job name, see --list")
    parser.add_argument("tables_dir", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from the environment")
    if argv is None:
        argv = sys.argv[1:]
    if argv[:1] == ["--list"]:
        print("\n".join(f"{n:34s} {(getattr(jobs, n).__doc__ or '').strip().splitlines()[0]}"
                        for n in job_names()))
        return 0
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = getattr(jobs, args.job)(spark, args.tables_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
