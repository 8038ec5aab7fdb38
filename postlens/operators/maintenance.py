"""Keeping stored tables current: insert new posts, refresh engagement counts
from newer collections, and keep one current profile per author."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.operators.prepare import with_feed_rank
from postlens.schema import CLEAN_COLUMNS

PROFILE_COLUMNS = ["user_name", "user_screen_name", "user_description", "user_join_date",
                   "user_followers_count", "user_location"]


def insert_new_posts(target: DataFrame, source: DataFrame) -> DataFrame:
    """Every target row unchanged plus each source row with a non-null id the
    target does not hold; on a shared id the earlier (target) row wins."""
    fresh = source.where(F.col("tweet_id").isNotNull()).join(
        target.select("tweet_id"), "tweet_id", "left_anti")
    return target.select(*CLEAN_COLUMNS).unionByName(fresh.select(*CLEAN_COLUMNS))


def _latest(ranked: DataFrame, key: str, values: list[str]) -> DataFrame:
    """Per key, ``values`` of the line with the greatest (collected_at,
    feed_rank, line_no), as one partial-then-final aggregate, so a hot key is
    reduced on the map side."""
    order = F.struct("collected_at", "feed_rank", "line_no")
    return ranked.groupBy(key).agg(
        F.max_by(F.struct(*values), order).alias("_v"),
        F.count(F.lit(1)).alias("n_lines"),
        F.max(order).alias("_o"),
    ).select(key, *[F.col(f"_v.{c}").alias(c) for c in values], "n_lines",
             F.col("_o.collected_at").alias("last_collected_at"))


def refresh_engagement(posts: DataFrame, lines: DataFrame, feeds: DataFrame) -> DataFrame:
    """Likes and reposts of each post from its most recently collected line,
    each kept when that line's value is null; ``updated`` marks posts where
    at least one value came from that line."""
    ranked = with_feed_rank(
        lines.where(F.col("tweet_id").isNotNull())
        .select("tweet_id", "likes", "retweet_count", "collected_at", "feed_id", "line_no"), feeds)
    latest = _latest(ranked, "tweet_id", ["likes", "retweet_count"]).select(
        "tweet_id", F.col("likes").alias("_likes"), F.col("retweet_count").alias("_rts"),
        (F.col("likes").isNotNull() | F.col("retweet_count").isNotNull()).alias("_hit"))
    joined = posts.join(latest, "tweet_id", "left")
    return joined.select(
        *[F.coalesce("_likes", "likes").alias(c) if c == "likes"
          else F.coalesce("_rts", "retweet_count").alias(c) if c == "retweet_count"
          else F.col(c) for c in CLEAN_COLUMNS],
        F.coalesce("_hit", F.lit(False)).alias("updated"))


def author_profiles_latest(lines: DataFrame, feeds: DataFrame) -> DataFrame:
    """One profile per author from the most recently collected line, with the
    author's line count and that line's collection time."""
    ranked = with_feed_rank(
        lines.where(F.col("user_id").isNotNull())
        .select("user_id", *PROFILE_COLUMNS, "collected_at", "feed_id", "line_no"), feeds)
    out = _latest(ranked, "user_id", PROFILE_COLUMNS)
    return out.select("user_id", *PROFILE_COLUMNS, "n_lines", "last_collected_at")


def upsert_by_key(existing: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Rows of ``updates`` replace rows of ``existing`` with the same key."""
    kept = existing.join(updates.select(key), key, "left_anti")
    return kept.unionByName(updates.select(*existing.columns))
