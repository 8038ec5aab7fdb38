"""Mention-graph and post-similarity jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.operators import graph as G
from postlens.plans.common import run_report
from postlens.sources.tables import read_feed_posts, read_feeds, read_posts


def mention_components_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected communities of the undirected mention graph."""
    out = G.mention_components(read_feed_posts(spark, tables_dir), read_feeds(spark, tables_dir))
    return run_report(spark, "mention_components", out)


def mention_rank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stationary importance of handles in the directed mention graph."""
    out = G.mention_rank(read_feed_posts(spark, tables_dir), read_feeds(spark, tables_dir))
    return run_report(spark, "mention_rank", out)


def near_duplicate_posts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of posts whose word sets are at least 80% alike."""
    from postlens.operators.similarity import near_duplicate_posts
    out = near_duplicate_posts(read_posts(spark, tables_dir))
    return run_report(spark, "near_duplicate_posts", out)
