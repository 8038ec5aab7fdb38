"""Exactly-once sinks for the streaming jobs.

Every micro-batch has its own ``batch_id=<n>`` folder, written by Spark's own
committer.  A restarted query replays the same rows for an unfinished batch id;
if that batch is there already the replay writes nothing, so nothing is doubled
and nothing is deleted.  Tables that change in
place keep each batch's changed rows; the current table takes, per key, the
row of the latest batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.sources.runs import finished, list_dir, write_once


def write_batch(df: DataFrame, table_dir: str, batch_id: int) -> DataFrame:
    """Write one micro-batch's rows to the table once, and return them as written."""
    return df.sparkSession.read.schema(df.schema).parquet(write_once(df, f"{table_dir}/batch_id={batch_id}"))


def run_stream(stream: DataFrame, out_dir: str, output_mode: str,
               on_batch: Callable[[DataFrame, int], None]) -> None:
    """Run ``stream`` over all input available now, handing each micro-batch
    to ``on_batch``; the checkpoint under ``out_dir`` lets a stopped run
    resume at the first unfinished batch."""
    query = (stream.writeStream.outputMode(output_mode)
             .option("checkpointLocation", f"{out_dir}/checkpoint")
             .foreachBatch(on_batch)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def read_batches(spark: SparkSession, table_dir: str, schema: str, last_only: bool = False) -> DataFrame:
    """The columns of ``schema`` and ``batch_id`` of all batches written so far, or of the last one.

    With the schema given, no job has to open the files to find it."""
    ids = sorted(int(n[9:]) for n in list_dir(spark, table_dir) if n.startswith("batch_id="))
    done = [path for i in ids if (path := finished(spark, f"{table_dir}/batch_id={i}"))]
    schema += ", batch_id int"
    if not done:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", table_dir).parquet(*(done[-1:] if last_only else done))


def read_current(spark: SparkSession, table_dir: str, keys: list[str], schema: str) -> DataFrame:
    """The current table: per key, the row written by the latest batch."""
    rows = read_batches(spark, table_dir, schema)
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return rows.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", "batch_id")
