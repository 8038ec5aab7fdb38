"""Load the stored post tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.schema import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` bound by column name to its declared schema.

    Parquet column order does not matter; filters and projections applied
    later are pushed into the scan by the optimizer.
    """
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def read_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean post table (18 columns)."""
    return read_table(spark, tables_dir, "posts")


def read_feed_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw export lines of all hashtag exports (23 columns)."""
    return read_table(spark, tables_dir, "feed_posts")


def read_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per hashtag export file."""
    return read_table(spark, tables_dir, "feeds")


def read_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stop-word list, tagged by language."""
    return read_table(spark, tables_dir, "stop_words")
