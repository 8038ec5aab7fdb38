"""Values of earlier or later rows without pulling a large group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def max_before(df: DataFrame, order_col: str, value_col: str, out_col: str,
               partitions: int | None = None) -> DataFrame:
    """Add ``out_col``: the greatest ``value_col`` over rows whose
    ``order_col`` is strictly less than this row's (null when none).

    Rows are range-partitioned on ``order_col`` (equal keys share a
    partition), each partition's running maximum is computed in its own task,
    and the maxima of earlier partitions, one value per partition, are
    carried in with a small broadcast table.
    """
    n = partitions or max(1, df.sparkSession.sparkContext.defaultParallelism)
    per_key = df.groupBy(order_col).agg(F.max(value_col).alias("_m"))
    ranged = per_key.repartitionByRange(n, order_col).withColumn("_pid", F.spark_partition_id())
    w = Window.partitionBy("_pid").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.max("_m").over(w))
    part_max = ranged.groupBy("_pid").agg(F.max("_m").alias("_pm"))
    carry = part_max.withColumn(
        "_carry", F.max("_pm").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
    keyed = local.join(F.broadcast(carry.select("_pid", "_carry")), "_pid").select(
        order_col, F.greatest("_local", "_carry").alias(out_col))
    return df.join(keyed, order_col, "left")


def beside(rows: DataFrame, key: str, time: str, value: Column, later: bool = False,
           part: Column | None = None) -> DataFrame:
    """``rows`` with ``beside``: the value of the key's row before (or after) in time.

    ``part`` is the stretch of time that is ordered in one group, by default the day.
    Each stretch's first row looks at the nearest stretch with rows, so that a key with
    rows without end is never sorted as one group.
    """
    rows = rows.withColumn("_part", F.to_date(time) if part is None else part).withColumn("_value", value)
    at = F.col(time)
    edge = F.min_by("_value", at) if later else F.max_by("_value", at)
    parts = rows.groupBy(key, "_part").agg(edge.alias("_edge"))
    across = Window.partitionBy(key).orderBy(F.col("_part").desc() if later else F.col("_part"))
    parts = parts.select(key, "_part", F.lag("_edge").over(across).alias("_edge"))
    within = Window.partitionBy(key, "_part").orderBy(at.desc() if later else at)
    return rows.withColumn("_near", F.lag("_value").over(within)).join(parts, [key, "_part"]) \
        .withColumn("beside", F.coalesce("_near", "_edge")).drop("_part", "_value", "_near", "_edge")
