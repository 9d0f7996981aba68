"""Run one job over a folder of tables from the command line.

    python -m feedpulse JOB --data-dir DIR [--run-date YYYY-MM-DD] [--output PATH]
    python -m feedpulse --list

A scheduler passes the run date; without it, daily jobs use the last day the feed log has
closed. With ``--output`` the result is written there as Parquet (the path must not exist
yet); otherwise the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from feedpulse.plans import catalog
from feedpulse.plans.settings import RUN_DATE_SETTING
from feedpulse.streaming import catalog as streaming_catalog

NOT_JOBS = {"run_date", "report_range"}


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every ``(spark, data_dir)`` job of the batch and streaming catalogs, by name."""
    found = {}
    for module in (catalog, streaming_catalog):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") and name not in NOT_JOBS:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m feedpulse", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("--data-dir", help="folder holding <table>.parquet")
    parser.add_argument("--run-date", help="run date, ISO yyyy-MM-dd; the report day is the day before")
    parser.add_argument("--output", help="write the result here as Parquet (must not exist)")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.data_dir:
        parser.error(f"give a job ({', '.join(sorted(available))}) and --data-dir")
    spark = SparkSession.builder.appName(f"feedpulse-{args.job}").getOrCreate()
    if args.run_date:
        spark.conf.set(RUN_DATE_SETTING, args.run_date)
    result = available[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
