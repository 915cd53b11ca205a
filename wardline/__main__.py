"""Runs one job from the command line: ``python -m wardline JOB TABLES_DIR [--rows N] [--out PATH]``.

Without ``--out`` the first rows of the result are printed; with it the whole
result is written as Parquet to PATH.
"""

from __future__ import annotations

import argparse
import inspect

from wardline import jobs
from wardline.session import local_session


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
    }


def main(argv: list[str] | None = None) -> None:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m wardline", description="Run one wardline job.")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("tables_dir", help="folder holding patient_docs.parquet, admission_extract.parquet, run_log.parquet")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="write the whole result as Parquet to this folder instead of printing")
    parser.add_argument("--cores", type=int, default=8, help="local cores when no cluster master is configured")
    args = parser.parse_args(argv)

    spark = local_session(args.cores)
    result = registry[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
