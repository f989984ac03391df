"""Run one job from the command line.

    python -m txnflow JOB ROOT [--out PATH] [--show N]

``ROOT`` holds one Parquet table per name.  The result is written to
``--out`` as Parquet (replacing it), or its first rows are printed.
Jobs are looked up by name in ``txnflow.plans``.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from txnflow.plans import batch, investigations, loads, ml, streams

MODULES = (batch, investigations, loads, streams, ml)


def find_job(name: str) -> Callable[[SparkSession, str], DataFrame]:
    for module in MODULES:
        for candidate in (name, f"{name}_job"):
            job = getattr(module, candidate, None)
            if callable(job) and getattr(job, "__module__", "") == module.__name__:
                return job
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m txnflow", description="Run one bank-transfer job.")
    parser.add_argument("job")
    parser.add_argument("root", help="folder with one <table>.parquet per table")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"txnflow-{args.job}").getOrCreate()
    result = find_job(args.job)(spark, args.root)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main(sys.argv[1:])
