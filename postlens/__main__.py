"""Run one batch job from the command line.

    python -m postlens list
    python -m postlens daily_likes /data/tables [--show 20]

The job's report and exports are written under ``spark.checkpoint.dir``
(a private folder in local mode when unset); the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from postlens.plans import campaigns, cleaning, graph, maintenance, privacy, quality, rankings, reports, sketches, suite

_MODULES = [reports, rankings, sketches, cleaning, maintenance, quality, graph, campaigns, privacy, suite]


def available_jobs() -> dict:
    """Job name (without the ``_job`` suffix) -> function of (spark, tables_dir)."""
    jobs = {}
    for mod in _MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if name.endswith("_job") and not name.startswith("_") and fn.__module__ == mod.__name__:
                jobs[name[: -len("_job")]] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="postlens", description="Run a postlens batch job.")
    parser.add_argument("job", help="job name, or 'list' to print the available jobs")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.job == "list":
        print("\n".join(sorted(jobs)))
        return
    if args.job not in jobs or not args.tables_dir:
        parser.error(f"unknown job or missing tables_dir; known jobs: {', '.join(sorted(jobs))}")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"postlens-{args.job}").getOrCreate()
    jobs[args.job](spark, args.tables_dir).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
