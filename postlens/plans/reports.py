"""Jobs over the clean post table: daily series, regional, client, geographic
and author reports, each with its chart export where it has one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators import reports as R
from postlens.plans.common import run_report
from postlens.sources.csv_io import write_counts
from postlens.sources.export import export_heatmap, export_name_value, export_series
from postlens.sources.tables import read_posts


def _day_last():
    return [F.col("day").asc_nulls_last()]


def daily_posts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per day; exports ``{"value":[day, n]}`` lines."""
    report = R.daily_posts(read_posts(spark, tables_dir))
    return run_report(spark, "daily_posts", report, _day_last(),
                      {"json": lambda df, p: export_series(df, "day", "n_posts", p)})


def daily_likes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likes per posting day; exports ``{"value":[day, likes]}`` lines."""
    report = R.daily_likes(read_posts(spark, tables_dir))
    return run_report(spark, "daily_likes", report, _day_last(),
                      {"json": lambda df, p: export_series(df, "day", "likes", p)})


def daily_retweets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reposts per posting day; exports ``{"value":[day, retweets]}`` lines."""
    report = R.daily_retweets(read_posts(spark, tables_dir))
    return run_report(spark, "daily_retweets", report, _day_last(),
                      {"json": lambda df, p: export_series(df, "day", "retweets", p)})


def posts_by_source_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per client; writes ``source<TAB>count`` lines for the ranking job."""
    report = R.posts_by_source(read_posts(spark, tables_dir))
    return run_report(spark, "posts_by_source", report, ["source"],
                      {"counts": lambda df, p: write_counts(df, "source", "n_posts", p)})


def posts_by_state_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per state; exports ``{"value":[state, n]}`` lines."""
    report = R.posts_by_state(read_posts(spark, tables_dir))
    return run_report(spark, "posts_by_state", report, ["state"],
                      {"json": lambda df, p: export_series(df, "state", "n_posts", p)})


def retweets_by_state_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reposts per state; exports ``{"name":state,"value":n}`` lines."""
    report = R.retweets_by_state(read_posts(spark, tables_dir))
    return run_report(spark, "retweets_by_state", report, ["state"],
                      {"json": lambda df, p: export_name_value(df, "state", "retweets", p)})


def geo_heatmap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per exact coordinate pair; exports ``{"lat","lng","count"}`` lines."""
    report = R.geo_heatmap(read_posts(spark, tables_dir))
    return run_report(spark, "geo_heatmap", report, ["lat", "lng"],
                      {"json": export_heatmap})


def heatmap_grid_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per one-degree cell; exports ``{"lat","lng","count"}`` lines."""
    report = R.heatmap_grid(read_posts(spark, tables_dir))
    return run_report(spark, "heatmap_grid", report, ["lat_cell", "lng_cell"],
                      {"json": lambda df, p: export_heatmap(
                          df.select(F.col("lat_cell").alias("lat"), F.col("lng_cell").alias("lng"),
                                    "n_posts"), p)})


def hourly_posts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per clock hour."""
    report = R.hourly_posts(read_posts(spark, tables_dir))
    return run_report(spark, "hourly_posts", report, ["hour_start"],
                      {"json": lambda df, p: export_series(df, "hour_start", "n_posts", p)})


def daily_source_posts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per (day, client)."""
    report = R.daily_source_posts(read_posts(spark, tables_dir))
    return run_report(spark, "daily_source_posts", report, ["day", "source"])


def daily_state_posts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per (day, state)."""
    report = R.daily_state_posts(read_posts(spark, tables_dir))
    return run_report(spark, "daily_state_posts", report, ["day", "state"])


def state_engagement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts, likes, reposts and average likes per state."""
    report = R.state_engagement(read_posts(spark, tables_dir))
    return run_report(spark, "state_engagement", report, ["state"])


def source_engagement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts, likes, reposts and average likes per client."""
    report = R.source_engagement(read_posts(spark, tables_dir))
    return run_report(spark, "source_engagement", report, ["source"])


def daily_engagement_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One dashboard row per day."""
    report = R.daily_engagement_summary(read_posts(spark, tables_dir))
    return run_report(spark, "daily_engagement_summary", report, _day_last())


def daily_distinct_authors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct authors per day."""
    report = R.daily_distinct_authors(read_posts(spark, tables_dir))
    return run_report(spark, "daily_distinct_authors", report, _day_last())


def new_account_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the share of posts from accounts younger than 30 days."""
    report = R.new_account_share(read_posts(spark, tables_dir))
    return run_report(spark, "new_account_share", report, _day_last())


def source_share_by_state_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each client's share of posts within each state."""
    report = R.source_share_by_state(read_posts(spark, tables_dir))
    return run_report(spark, "source_share_by_state", report, ["state", "source"])


def place_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post counts rolled up state -> country -> continent -> total."""
    report = R.place_rollup(read_posts(spark, tables_dir))
    return run_report(spark, "place_rollup", report, ["level", "continent", "country", "state"])


def author_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-author activity."""
    report = R.author_activity(read_posts(spark, tables_dir))
    return run_report(spark, "author_activity", report)


def posts_per_author_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authors per post count."""
    report = R.posts_per_author_distribution(read_posts(spark, tables_dir))
    return run_report(spark, "posts_per_author_distribution", report, ["posts_per_author"])


def follower_tier_engagement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts and engagement per follower tier."""
    report = R.follower_tier_engagement(read_posts(spark, tables_dir))
    return run_report(spark, "follower_tier_engagement", report, ["tier"])


def likes_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per powers-of-ten likes bucket."""
    report = R.likes_histogram(read_posts(spark, tables_dir))
    return run_report(spark, "likes_histogram", report,
                      [F.col("bucket_low").asc_nulls_first(), F.col("bucket_high").asc_nulls_last()])


def bio_word_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bio word occurrences; writes ``word<TAB>count`` lines for the ranking job."""
    report = R.bio_word_counts(read_posts(spark, tables_dir))
    return run_report(spark, "bio_word_counts", report, None,
                      {"counts": lambda df, p: write_counts(df, "word", "n", p)})


def tweet_word_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post-text word occurrences; writes ``word<TAB>count`` lines."""
    report = R.tweet_word_counts(read_posts(spark, tables_dir))
    return run_report(spark, "tweet_word_counts", report, None,
                      {"counts": lambda df, p: write_counts(df, "word", "n", p)})


def bio_word_authors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bio words by distinct authors."""
    report = R.bio_word_authors(read_posts(spark, tables_dir))
    return run_report(spark, "bio_word_authors", report)


def geo_hotspot_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted k-means hot-spot centres of post coordinates; exports
    ``{"lat","lng","count"}`` lines for a summarized map."""
    from postlens.operators.geo import geo_hotspot_clusters
    report = geo_hotspot_clusters(read_posts(spark, tables_dir))
    return run_report(spark, "geo_hotspot_clusters", report, ["cluster"],
                      {"json": lambda df, p: export_heatmap(
                          df.select(F.col("center_lat").alias("lat"), F.col("center_lng").alias("lng"),
                                    "n_posts"), p)})


def state_daily_engagement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts, likes and reposts per (day, state)."""
    report = R.state_daily_engagement(read_posts(spark, tables_dir))
    return run_report(spark, "state_daily_engagement", report, ["day", "state"])


def source_daily_engagement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts, likes and reposts per (day, client)."""
    report = R.source_daily_engagement(read_posts(spark, tables_dir))
    return run_report(spark, "source_daily_engagement", report, ["day", "source"])
