"""Run a named job: ``python -m eventflow <job> <input folder> [<output>]``.

Without an output the first rows are printed; with one the result is written
as Parquet. ``python -m eventflow --list`` lists the jobs. With ``--raw-logs`` the
input folder holds ride logs as text files, gzipped or plain.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from eventflow.jobs import all_jobs
from eventflow.session import new_work_dir
from eventflow.sources.rides import read_ride_log_files


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="eventflow", description=__doc__)
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("folder", nargs="?", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("output", nargs="?", help="write the result here as Parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    parser.add_argument("--raw-logs", action="store_true", help="the folder holds raw ride log files")
    parser.add_argument("--mode", default="errorifexists", help="write mode for the output")
    parser.add_argument("--ui", action="store_true", help="serve the Spark web UI while the job runs")
    args = parser.parse_args(argv)
    jobs = all_jobs()
    if args.list or not args.job:
        for name, fn in jobs.items():
            print(f"{name:34s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    if args.job not in jobs or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; see --list")
    spark = (
        SparkSession.builder.appName(f"eventflow-{args.job}")
        .config("spark.ui.enabled", "true" if args.ui else "false")
        .getOrCreate()
    )
    folder = args.folder
    if args.raw_logs:
        folder = new_work_dir(spark, "raw-logs")
        read_ride_log_files(spark, args.folder, full_names=True).write.parquet(f"{folder}/ride_log.parquet")
    result = jobs[args.job](spark, folder)
    if args.output:
        result.write.mode(args.mode).parquet(args.output)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
