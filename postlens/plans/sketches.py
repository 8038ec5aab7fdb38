"""Quantile, distinct-count and frequent-word jobs over the clean post table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.operators import sketches as S
from postlens.plans.common import run_report
from postlens.sources.tables import read_posts


def daily_likes_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact daily median and 90th percentile of likes."""
    return run_report(spark, "daily_likes_quantiles", S.daily_likes_quantiles(read_posts(spark, tables_dir)),
                      ["day"])


def approx_daily_likes_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate daily median and 90th percentile of likes, one pass."""
    return run_report(spark, "approx_daily_likes_quantiles",
                      S.approx_daily_likes_quantiles(read_posts(spark, tables_dir)), ["day"])


def approx_daily_authors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct authors per day."""
    return run_report(spark, "approx_daily_authors", S.approx_daily_authors(read_posts(spark, tables_dir)),
                      ["day"])


def approx_distinct_words_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated vocabulary sizes of post texts and bios."""
    return run_report(spark, "approx_distinct_words", S.approx_distinct_words(read_posts(spark, tables_dir)),
                      ["column_name"])


def approx_top_bio_words_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent bio words found in bounded memory."""
    return run_report(spark, "approx_top_bio_words", S.approx_top_bio_words(read_posts(spark, tables_dir)),
                      ["word"])
