"""Command line: ``python -m nimbus <job> <data folder> [--out folder] [--show n]``."""

from __future__ import annotations

import argparse
import sys

from nimbus.plans.catalog import JOBS
from nimbus.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="nimbus", description="Run a warehouse job over a folder of input tables.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    result = JOBS[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
