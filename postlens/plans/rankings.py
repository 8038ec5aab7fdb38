"""Ranking jobs: top clients, words, posts and authors, globally and per group.

The two-step rankings (clients, words) pass their counts through a
tab-separated count file, the interchange format between the counting job
and the ranking job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.operators import ranking as K
from postlens.operators import reports as R
from postlens.operators.prepare import attach_post_text
from postlens.plans.common import run_report
from postlens.session import run_dir
from postlens.sources.csv_io import read_counts, write_counts
from postlens.sources.export import export_json_array, export_name_value
from postlens.sources.tables import read_feed_posts, read_feeds, read_posts


def top_sources_job(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Ten most used clients, ranked from the written per-source count file."""
    out = run_dir(spark, "top_sources")
    counts = R.posts_by_source(read_posts(spark, tables_dir))
    write_counts(counts, "source", "n_posts", f"{out}/counts")
    ranked = K.top_sources(read_counts(spark, f"{out}/counts", "source", "n_posts"), k)
    return run_report(spark, "top_sources", ranked, ["rank"],
                      {"json": lambda df, p: export_name_value(df, "source", "n_posts", p)},
                      out_dir=out)


def _top_words_job(spark: SparkSession, tables_dir: str, job: str, column: str,
                   k: int, exclude: tuple[str, ...] = ()) -> DataFrame:
    out = run_dir(spark, job)
    counts = R.word_counts(read_posts(spark, tables_dir), column)
    write_counts(counts, "word", "n", f"{out}/counts")
    ranked = K.top_words(read_counts(spark, f"{out}/counts", "word", "n"), k, exclude)
    return run_report(spark, job, ranked, ["rank"],
                      {"json": lambda df, p: export_name_value(df, "word", "n", p)},
                      out_dir=out)


def top_bio_words_job(spark: SparkSession, tables_dir: str, k: int = 100,
                      exclude: tuple[str, ...] = ()) -> DataFrame:
    """Hundred most frequent bio words, ranked from the written count file."""
    return _top_words_job(spark, tables_dir, "top_bio_words", "user_tokenize", k, exclude)


def top_tweet_words_job(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """Hundred most frequent post-text words, ranked from the written count file."""
    return _top_words_job(spark, tables_dir, "top_tweet_words", "tweet_tokenize", k)


def top_liked_posts_job(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Ten most liked posts with their first export line's text; publishes a
    JSON array of ``{tweet, likes}`` in rank order."""
    top = K.top_liked_posts(read_posts(spark, tables_dir), k)
    ranked = attach_post_text(top, read_feed_posts(spark, tables_dir), read_feeds(spark, tables_dir))
    ranked = ranked.select("rank", "tweet_id", "likes", "tweet")
    return run_report(spark, "top_liked_posts", ranked, ["rank"],
                      {"json": lambda df, p: export_json_array(df, "rank", ["tweet", "likes"], p)})


def most_retweeted_post_job(spark: SparkSession, tables_dir: str, k: int = 1) -> DataFrame:
    """The most reposted post with its text; publishes ``[{tweet, retweet_count}]``."""
    top = K.most_retweeted_post(read_posts(spark, tables_dir), k)
    ranked = attach_post_text(top, read_feed_posts(spark, tables_dir), read_feeds(spark, tables_dir))
    ranked = ranked.select("rank", "tweet_id", "retweet_count", "tweet")
    return run_report(spark, "most_retweeted_post", ranked, ["rank"],
                      {"json": lambda df, p: export_json_array(
                          df, "rank", ["tweet", "retweet_count"], p)})


def top_authors_job(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Ten authors with most posts."""
    return run_report(spark, "top_authors", K.top_authors(read_posts(spark, tables_dir), k), ["rank"])


def daily_top_liked_job(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Three most liked posts of each day."""
    return run_report(spark, "daily_top_liked", K.daily_top_liked(read_posts(spark, tables_dir), k),
                      ["day", "rank"])


def top_liked_per_state_job(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Three most liked posts of each state."""
    return run_report(spark, "top_liked_per_state",
                      K.top_liked_per_state(read_posts(spark, tables_dir), k), ["state", "rank"])


def daily_top_bio_words_job(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Ten most frequent bio words of each day."""
    return run_report(spark, "daily_top_bio_words",
                      K.daily_top_bio_words(read_posts(spark, tables_dir), k), ["day", "rank"])


def state_top_bio_words_job(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Five most frequent bio words of each state."""
    return run_report(spark, "state_top_bio_words",
                      K.state_top_bio_words(read_posts(spark, tables_dir), k), ["state", "rank"])


