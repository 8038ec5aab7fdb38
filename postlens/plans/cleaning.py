"""Cleaning jobs: merge exports, keep first copies, tokenize, prepare the clean
table, and the CSV interchange round trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators import prepare as P
from postlens.operators import reports as R
from postlens.plans.common import run_report
from postlens.schema import EXPORT_COLUMNS
from postlens.session import path_exists, run_dir
from postlens.sources.csv_io import (encode_clean_posts, read_clean_posts, read_counts, read_exports,
                                     write_clean_posts, write_counts, write_merged_posts)
from postlens.sources.tables import read_feed_posts, read_feeds, read_posts, read_stop_words


def prepare_posts_to(spark: SparkSession, tables_dir: str, out_dir: str,
                     overwrite: bool = False) -> DataFrame:
    """Prepare the clean table from the raw exports and store it under
    ``out_dir`` as Parquet (``posts``) and headerless CSV (``posts_csv``).

    Fails when the output exists unless ``overwrite`` is set.
    """
    mode = "overwrite" if overwrite else "errorifexists"
    if not overwrite and path_exists(spark, f"{out_dir}/posts"):
        raise FileExistsError(f"{out_dir}/posts exists; pass overwrite=True to replace it")
    clean = P.prepare_posts(read_feed_posts(spark, tables_dir), read_feeds(spark, tables_dir),
                            read_stop_words(spark, tables_dir))
    clean.write.mode(mode).parquet(f"{out_dir}/posts")
    stored = spark.read.parquet(f"{out_dir}/posts")
    write_clean_posts(stored, f"{out_dir}/posts_csv", mode)
    return stored


def prepare_posts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean post table from raw exports (one row per post id)."""
    return prepare_posts_to(spark, tables_dir, run_dir(spark, "prepare_posts"))


def tokenize_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every distinct export line's text and bio."""
    out = P.tokenize_lines(read_feed_posts(spark, tables_dir), read_stop_words(spark, tables_dir))
    return run_report(spark, "tokenize_text", out)


def dedup_feed_posts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One raw line per post id, the first in merge order."""
    out = P.dedup_posts(read_feed_posts(spark, tables_dir), read_feeds(spark, tables_dir))
    return run_report(spark, "dedup_feed_posts", out)


def merge_feed_exports_job(spark: SparkSession, tables_dir: str, append: bool = False,
                           out_dir: str | None = None) -> DataFrame:
    """Every export line with its export's rank, as a table and as one merged CSV
    with a single header.  Both are added to if ``append`` is set; without it a run
    into a folder that holds them fails and changes nothing."""
    out = out_dir or run_dir(spark, "merge_feed_exports")
    merged = P.merge_feeds(read_feed_posts(spark, tables_dir), read_feeds(spark, tables_dir))
    write_merged_posts(merged, f"{out}/merged_csv", append)
    merged.write.mode("append" if append else "errorifexists").parquet(f"{out}/table")
    return spark.read.parquet(f"{out}/table")


def encode_token_lists_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token lists in printed form; the clean table is written as headerless CSV."""
    out = run_dir(spark, "encode_token_lists")
    posts = read_posts(spark, tables_dir)
    write_clean_posts(posts, f"{out}/posts_csv")
    encoded = encode_clean_posts(posts).select("tweet_id", "tweet_tokenize", "user_tokenize")
    return run_report(spark, "encode_token_lists", encoded, out_dir=out)


def decode_token_lists_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token lists recovered from the clean CSV written from the post table."""
    out = run_dir(spark, "decode_token_lists")
    write_clean_posts(read_posts(spark, tables_dir), f"{out}/posts_csv")
    decoded = read_clean_posts(spark, f"{out}/posts_csv").select(
        "tweet_id", "tweet_tokenize", "user_tokenize")
    return run_report(spark, "decode_token_lists", decoded, out_dir=out)


def count_file_roundtrip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-source counts written as ``key<TAB>count`` lines and read back."""
    out = run_dir(spark, "count_file_roundtrip")
    write_counts(R.posts_by_source(read_posts(spark, tables_dir)), "source", "n_posts",
                 f"{out}/counts")
    back = read_counts(spark, f"{out}/counts", "source", "n_posts")
    return run_report(spark, "count_file_roundtrip", back, ["source"], out_dir=out)


def word_counts_by_feed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post-text word counts per export."""
    out = P.word_counts_by_feed(read_feed_posts(spark, tables_dir), read_feeds(spark, tables_dir),
                                read_stop_words(spark, tables_dir))
    return run_report(spark, "word_counts_by_feed", out)


def prepare_posts_from_exports(spark: SparkSession, exports_dir: str, tables_dir: str,
                               out_dir: str, overwrite: bool = False, append: bool = False) -> DataFrame:
    """The clean table straight from the CSV export files listed in the export table,
    with each post's printed id in ``raw_id``.

    It is stored under ``out_dir`` like that of :func:`prepare_posts_to`, beside one merged
    CSV of all lines (``merged_csv``); an existing one is added to if ``append`` is set.
    """
    mode = "overwrite" if overwrite else "errorifexists"
    if not overwrite and path_exists(spark, f"{out_dir}/posts"):
        raise FileExistsError(f"{out_dir}/posts exists; pass overwrite=True to replace it")
    feeds = read_feeds(spark, tables_dir)
    lines = read_exports(spark, exports_dir, feeds)
    write_merged_posts(lines.withColumn("tweet_id", F.col("raw_id")).select(*EXPORT_COLUMNS), f"{out_dir}/merged_csv", append)
    clean = P.prepare_exported_posts(lines, feeds, read_stop_words(spark, tables_dir))
    clean.write.mode(mode).parquet(f"{out_dir}/posts")
    stored = spark.read.parquet(f"{out_dir}/posts")
    write_clean_posts(stored, f"{out_dir}/posts_csv", mode)
    return stored
