"""Run one job from the command line.

    python -m tillbook list
    python -m tillbook JOB DATA_DIR [--show N] [--out PATH]

DATA_DIR holds the raw tables as Parquet. Without --out the first N rows are
printed; with --out the whole result is written there as Parquet.
"""

from __future__ import annotations

import argparse
import sys

from tillbook.plans import jobs


def job_names() -> list[str]:
    return sorted(n[: -len("_job")] for n in dir(jobs) if n.endswith("_job") and callable(getattr(jobs, n)))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tillbook", description="Run a tillbook job.")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("data_dir", nargs="?", help="folder with the raw Parquet tables")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--out", help="write the whole result here as Parquet")
    args = parser.parse_args(argv)
    if args.job == "list":
        for name in job_names():
            doc = (getattr(jobs, f"{name}_job").__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0
    if args.job not in job_names() or not args.data_dir:
        parser.error(f"unknown job or missing data_dir; known jobs: {', '.join(job_names())}")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tillbook-{args.job}").getOrCreate()
    result = getattr(jobs, f"{args.job}_job")(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
