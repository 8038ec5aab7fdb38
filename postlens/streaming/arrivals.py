"""Export lines as a stream, and the two per-post views every streaming job
builds on: the first arrival of each post and its latest arrival.

Lines arrive in ascending ``collected_at`` order, as Parquet files; lines collected at
the same moment are never split between files.  Each view is one built-in streaming
aggregate, whose state (checkpointed with the query) holds nothing but the values that a
job asks for, one set per post.  Copies of a hot post are reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.schema import RAW_SCHEMA
from postlens.session import broadcast_if_small


#: Every batch has a fixed cost, so files that wait when a stream starts are taken in this many batches at most.
BACKLOG_BATCHES = 8


def read_export_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Export lines (declared raw schema) from Parquet files arriving under
    ``source_dir``, oldest file first, ``files_per_batch`` files per batch; by default
    as many as it takes to read all files in ``BACKLOG_BATCHES`` batches."""
    if files_per_batch is None:
        files = spark.read.schema(RAW_SCHEMA).option("recursiveFileLookup", "true").parquet(source_dir).inputFiles()
        files_per_batch = max(1, -(-len(files) // BACKLOG_BATCHES))
    return (spark.readStream.schema(RAW_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch)
            .option("recursiveFileLookup", "true")
            .parquet(source_dir))


def _ranked(stream: DataFrame, feeds: DataFrame, values: dict[str, Column]) -> DataFrame:
    """The asked values of lines with a post id, and what orders them."""
    dim = broadcast_if_small(feeds.select("feed_id", "feed_rank"))
    return stream.where(F.col("tweet_id").isNotNull()).join(dim, "feed_id", "left").select(
        "tweet_id", "collected_at", "feed_rank", "line_no", F.struct(*(c.alias(n) for n, c in values.items())).alias("v"))


def first_arrivals(stream: DataFrame, feeds: DataFrame, values: dict[str, Column]) -> DataFrame:
    """(tweet_id, first_collected, *values) of the line with the least (collected_at,
    feed_rank, line_no) of each non-null post id, a missing rank last.  In update mode a
    post is emitted, unchanged, with every batch that holds a copy of it."""
    order = F.struct("collected_at", F.col("feed_rank").isNull(), "feed_rank", "line_no")
    return _ranked(stream, feeds, values).groupBy("tweet_id").agg(
        F.min("collected_at").alias("first_collected"), F.min_by("v", order).alias("v")).select(
        "tweet_id", "first_collected", *(F.col(f"v.{n}").alias(n) for n in values))


def latest_arrivals(stream: DataFrame, feeds: DataFrame, values: dict[str, Column]) -> DataFrame:
    """(tweet_id, *values) of the line with the greatest (collected_at, feed_rank,
    line_no) of each non-null post id, a missing rank first; emitted as copies come in."""
    order = F.struct("collected_at", F.col("feed_rank").isNotNull(), "feed_rank", "line_no")
    return _ranked(stream, feeds, values).groupBy("tweet_id").agg(F.max_by("v", order).alias("v")).select(
        "tweet_id", *(F.col(f"v.{n}").alias(n) for n in values))
