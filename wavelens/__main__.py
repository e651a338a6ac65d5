"""Command line: run one job over a folder of raw tables and show or store its result.

    python -m wavelens analytics_titles_per_year /data/survey/raw
    python -m wavelens salary_median_by_country /data/survey/raw --out /data/reports/medians --format parquet
    python -m wavelens run_named_analysis /data/survey/raw analysis=employment_status_per_year
    python -m wavelens --list
"""

from __future__ import annotations

import argparse
import sys

from wavelens import jobs
from wavelens.arguments import job_names, read_parameters


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="wavelens", description="Run a survey analytics job on Spark.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("raw_dir", nargs="?", help="folder holding the raw Parquet tables")
    parser.add_argument("parameters", nargs="*", metavar="name=value", help="parameters of the job")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--out", help="store the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"], help="format of --out")
    parser.add_argument("--rows", type=int, default=50, help="rows to print when --out is not given")
    parser.add_argument("--master", help="Spark master; by default the session's own configuration")
    args = parser.parse_intermixed_args(argv)

    if args.list:
        print("\n".join(job_names()))
        return 0
    if not args.job or not args.raw_dir:
        parser.error("give a job and the raw folder, or --list")
    try:
        parameters = read_parameters(args.job, args.parameters)
    except ValueError as wrong:
        parser.error(f"{wrong}; see --list")

    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName(f"wavelens-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    result = getattr(jobs, args.job)(spark, args.raw_dir, **parameters)
    if args.out:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.format(args.format).save(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
