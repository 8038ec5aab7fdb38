"""Shared steps of the runnable jobs: where a run writes, and how a finished
report is stored once and read back for exports and for the caller."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.session import run_dir


def store_report(spark: SparkSession, report: DataFrame, out_dir: str,
                 order: list[str | Column] | None = None) -> DataFrame:
    """Write ``report`` as Parquet under ``out_dir/report`` and return it read back.

    The report is computed once; exports and the caller read the stored copy,
    which also cuts the lineage back to the raw tables.
    """
    path = f"{out_dir}/report"
    report.write.mode("errorifexists").parquet(path)
    back = spark.read.parquet(path)
    if order:
        back = back.orderBy(*[F.col(c).asc_nulls_last() if isinstance(c, str) else c
                              for c in order])
    return back


def run_report(spark: SparkSession, job: str, report: DataFrame,
               order: list[str | Column] | None = None,
               exports: dict[str, Callable[[DataFrame, str], None]] | None = None,
               out_dir: str | None = None) -> DataFrame:
    """Store a report under a fresh run folder, write its exports, return it."""
    out = out_dir or run_dir(spark, job)
    back = store_report(spark, report, out, order)
    for name, write in (exports or {}).items():
        write(back, f"{out}/{name}")
    return back
