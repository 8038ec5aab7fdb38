"""Top-k rankings, global and per group.

Global top-k plans as ``TakeOrderedAndProject``: each partition keeps its own
k best rows and only those reach the final task.  Per-group top-k uses
``row_number`` under a filter, which Spark plans with a ``WindowGroupLimit``
on both sides of the shuffle, so a group holding a third of all rows sends at
most k rows per map partition.  Ties are always broken by an ascending key, so
results are deterministic under any partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.columns import known_state, post_day, to_count
from postlens.operators.reports import word_counts


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows under ``order`` with a 1-based ``rank`` column.

    The limit runs before numbering, so the window that assigns ranks sees at
    most ``k`` rows.
    """
    limited = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return limited.withColumn("rank", F.row_number().over(w))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, ranked 1..k."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_sources(counts: DataFrame, k: int = 10) -> DataFrame:
    """The k most used clients from per-source counts (``source``, ``n_posts``)."""
    out = top_k(counts, [F.col("n_posts").desc(), F.col("source").asc()], k)
    return out.select("rank", "source", "n_posts").orderBy("rank")


def top_words(counts: DataFrame, k: int = 100, exclude: tuple[str, ...] = ()) -> DataFrame:
    """The k most frequent words from word counts (``word``, ``n``).

    ``exclude`` removes words after the cut, so the remaining ranks keep
    their numbers.
    """
    out = top_k(counts, [F.col("n").desc(), F.col("word").asc()], k)
    if exclude:
        out = out.where(~F.col("word").isin(*exclude))
    return out.select("rank", "word", "n").orderBy("rank")


def top_liked_posts(posts: DataFrame, k: int = 10) -> DataFrame:
    """The k posts with most (truncated) likes; null likes are not ranked."""
    scored = posts.select("tweet_id", to_count("likes").alias("likes")).where(
        F.col("likes").isNotNull())
    out = top_k(scored, [F.col("likes").desc(), F.col("tweet_id").asc_nulls_last()], k)
    return out.select("rank", "tweet_id", "likes")


def most_retweeted_post(posts: DataFrame, k: int = 1) -> DataFrame:
    """The k posts with most (truncated) reposts; no row for empty input."""
    scored = posts.select("tweet_id", to_count("retweet_count").alias("retweet_count")).where(
        F.col("retweet_count").isNotNull())
    out = top_k(scored, [F.col("retweet_count").desc(), F.col("tweet_id").asc_nulls_last()], k)
    return out.select("rank", "tweet_id", "retweet_count")


def top_authors(posts: DataFrame, k: int = 10) -> DataFrame:
    """The k authors with most posts, with the handle of their latest post."""
    latest = F.max_by(
        F.col("user_screen_name"),
        F.struct(F.col("created_at").isNotNull(), F.col("created_at"), F.col("tweet_id")),
    )
    per_author = (posts.where(F.col("user_id").isNotNull()).groupBy("user_id")
                  .agg(F.count(F.lit(1)).alias("n_posts"), latest.alias("user_screen_name")))
    out = top_k(per_author, [F.col("n_posts").desc(), F.col("user_id").asc()], k)
    return out.select("rank", "user_id", "user_screen_name", "n_posts").orderBy("rank")


def daily_top_liked(posts: DataFrame, k: int = 3) -> DataFrame:
    """The k most liked posts of each posting day."""
    scored = (posts.where(F.col("created_at").isNotNull())
              .select(post_day("created_at").alias("day"), "tweet_id",
                      to_count("likes").alias("likes"))
              .where(F.col("likes").isNotNull()))
    out = top_k_per_group(scored, ["day"],
                          [F.col("likes").desc(), F.col("tweet_id").asc_nulls_last()], k)
    return out.select("day", "rank", "tweet_id", "likes").orderBy("day", "rank")


def top_liked_per_state(posts: DataFrame, k: int = 3) -> DataFrame:
    """The k most liked posts of each state."""
    scored = (posts.where(known_state("state"))
              .select("state", "tweet_id", to_count("likes").alias("likes"))
              .where(F.col("likes").isNotNull()))
    out = top_k_per_group(scored, ["state"],
                          [F.col("likes").desc(), F.col("tweet_id").asc_nulls_last()], k)
    return out.select("state", "rank", "tweet_id", "likes").orderBy("state", "rank")


def _top_words_per_group(words: DataFrame, group: str, k: int) -> DataFrame:
    counts = words.groupBy(group, "word").agg(F.count(F.lit(1)).alias("n"))
    out = top_k_per_group(counts, [group], [F.col("n").desc(), F.col("word").asc()], k)
    return out.select(group, "rank", "word", "n").orderBy(group, "rank")


def daily_top_bio_words(posts: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent bio words of each posting day."""
    words = (posts.where(F.col("created_at").isNotNull())
             .select(post_day("created_at").alias("day"), F.explode("user_tokenize").alias("word")))
    return _top_words_per_group(words, "day", k)


def state_top_bio_words(posts: DataFrame, k: int = 5) -> DataFrame:
    """The k most frequent bio words of each state."""
    words = (posts.where(known_state("state"))
             .select("state", F.explode("user_tokenize").alias("word")))
    return _top_words_per_group(words, "state", k)


def top_bio_words(posts: DataFrame, k: int = 100, exclude: tuple[str, ...] = ()) -> DataFrame:
    return top_words(word_counts(posts, "user_tokenize"), k, exclude)


def top_tweet_words(posts: DataFrame, k: int = 100) -> DataFrame:
    return top_words(word_counts(posts, "tweet_tokenize"), k)
