"""Run one named job: ``python -m fleetlens <job> <base_dir> <out_dir>``.

Also works with ``spark-submit``; the session's settings (master, executors,
``spark.checkpoint.dir``) come from the submit command or the cluster.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from fleetlens.jobs import catalog


def main(argv: list[str] | None = None) -> None:
    jobs = catalog()
    parser = argparse.ArgumentParser(prog="fleetlens", description="Run one delivery-data job.")
    parser.add_argument("job", choices=sorted(jobs), metavar="job", help="one of: " + ", ".join(sorted(jobs)))
    parser.add_argument("base_dir", help="folder holding stop_log.parquet, route_summary.parquet, text_lines.parquet")
    parser.add_argument("out_dir", help="new folder for the job's result (parquet); must not exist")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"fleetlens-{args.job}").getOrCreate()
    jobs[args.job](spark, args.base_dir).write.mode("errorifexists").parquet(args.out_dir)


if __name__ == "__main__":
    main()
