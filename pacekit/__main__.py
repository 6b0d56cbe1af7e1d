"""Run one job from the command line.

    python -m pacekit JOB TABLES_DIR [--out PATH] [--show N] [--target FOLDER]

The job reads its input tables from TABLES_DIR. With ``--out`` the full result
is written as Parquet to PATH (which must not exist yet); otherwise the first N
rows are printed. Jobs that load new data keep their table and progress in the
``--target`` folder, so that the next run with it goes on from there. The Spark session comes from the environment
(``spark-defaults.conf``, ``PYSPARK_SUBMIT_ARGS``), so the same command runs
locally or against a cluster master.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from pacekit import jobs


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
    }


def main(argv: list[str] | None = None) -> int:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m pacekit", description="Run a pacekit job.")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("tables_dir", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--out", help="write the full result as Parquet to this new path")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--target", help="folder in which a loading job keeps its table and progress between runs")
    args = parser.parse_args(argv)
    if args.target and "target" not in inspect.signature(known[args.job]).parameters:
        parser.error(f"{args.job} keeps nothing between runs, so it takes no --target")

    spark = SparkSession.builder.appName(f"pacekit-{args.job}").getOrCreate()
    result = known[args.job](spark, args.tables_dir, **({"target": args.target} if args.target else {}))
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
