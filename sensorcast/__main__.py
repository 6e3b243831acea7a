"""Run one job from the command line and write its result.

    python -m sensorcast <job> <source folder> <output folder> [--format parquet|csv]
    python -m sensorcast --list
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from sensorcast.jobs import JOBS


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m sensorcast", description="Run one sensorcast job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("source", nargs="?", help="folder holding the landed <table>.parquet inputs")
    parser.add_argument("output", nargs="?", help="folder the result is written to (replaced)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(JOBS)))
        return 0
    if not (args.job and args.source and args.output):
        parser.error("job, source and output are required")
    if args.job not in JOBS:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = SparkSession.builder.appName(f"sensorcast-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.source)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", True).csv(args.output)
    else:
        writer.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
