"""Results of steps that may be stopped and run again.

Each attempt at a step writes to a folder of its own with Spark's writer, which marks
the folder when everything is there.  A step is done once one of its attempts has the
mark; what a stopped attempt left behind is never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from postlens.session import path_exists


def _fs(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder, none if it does not exist."""
    fs, p = _fs(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []


def finished(spark: SparkSession, step_dir: str) -> str | None:
    """The folder of a finished attempt at a step, if there is one."""
    for attempt in list_dir(spark, step_dir):
        if path_exists(spark, f"{step_dir}/{attempt}/_SUCCESS"):
            return f"{step_dir}/{attempt}"
    return None


def write_once(df: DataFrame, step_dir: str, partition_by: str | None = None) -> str:
    """Write the result of a step unless it is there; return its folder."""
    done = finished(df.sparkSession, step_dir)
    if done is None:
        done = f"{step_dir}/{uuid.uuid4().hex}"
        (df.write.partitionBy(partition_by) if partition_by else df.write).parquet(done)
    return done


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (an intermediate table)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
