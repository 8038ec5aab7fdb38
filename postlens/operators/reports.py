"""Grouped reports over the clean post table.

Each report is one lazy plan: a scan that reads only the columns it needs, a
partial (map-side) aggregate, one shuffle on the group key and the final
aggregate.  Hot keys (one news account, three dominant clients, the null
state) are absorbed by the partial aggregate, so no salting is needed.
Series, state lists and the heat map come out sorted by their key; large
keyed tables (vocabularies, per-author tables) are left unsorted, since a
global sort would add a shuffle no consumer needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.columns import (hour_start, known_state, post_day, source_key, sum_or_zero,
                                       to_count)


def _asc(*names: str) -> list[Column]:
    return [F.col(n).asc_nulls_last() for n in names]


def sort_report(df: DataFrame, *keys: str) -> DataFrame:
    """Order a report by its keys ascending (binary, code-point order), nulls last."""
    return df.orderBy(*_asc(*keys))


# ---------------------------------------------------------------- filters

def with_known_state(posts: DataFrame) -> DataFrame:
    """Rows whose state is neither null nor empty; no trimming or country test."""
    return posts.where(known_state("state"))


def with_coordinates(posts: DataFrame) -> DataFrame:
    """Rows that carry both a latitude and a longitude."""
    return posts.where(F.col("lat").isNotNull() & F.col("lng").isNotNull())


def explode_tokens(posts: DataFrame, column: str = "user_tokenize", *keep: str) -> DataFrame:
    """One row per token occurrence of a token-list column (``word``); null and
    empty lists give no rows."""
    return posts.select(*keep, F.explode(column).alias("word"))


# ---------------------------------------------------------------- daily series

def daily_posts(posts: DataFrame) -> DataFrame:
    """Posts per posting day; a null timestamp is its own (null) day."""
    out = posts.groupBy(post_day("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_posts"))
    return sort_report(out, "day")


def daily_likes(posts: DataFrame) -> DataFrame:
    """Sum of truncated likes per posting day, 0 when all are null."""
    out = posts.groupBy(post_day("created_at").alias("day")).agg(
        sum_or_zero(to_count("likes")).alias("likes"))
    return sort_report(out, "day")


def daily_retweets(posts: DataFrame) -> DataFrame:
    """Sum of truncated reposts per posting day, 0 when all are null."""
    out = posts.groupBy(post_day("created_at").alias("day")).agg(
        sum_or_zero(to_count("retweet_count")).alias("retweets"))
    return sort_report(out, "day")


def hourly_posts(posts: DataFrame) -> DataFrame:
    """Posts per clock hour of the zone-less posting time."""
    out = (posts.where(F.col("created_at").isNotNull())
           .groupBy(hour_start("created_at").alias("hour_start"))
           .agg(F.count(F.lit(1)).alias("n_posts")))
    return sort_report(out, "hour_start")


def daily_engagement_summary(posts: DataFrame) -> DataFrame:
    """One dashboard row per day: posts, likes, reposts, distinct authors and
    the reposts-per-like ratio (null when there are no likes)."""
    out = posts.groupBy(post_day("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_posts"),
        sum_or_zero(to_count("likes")).alias("likes"),
        sum_or_zero(to_count("retweet_count")).alias("retweets"),
        F.countDistinct("user_id").alias("n_authors"),
    )
    out = out.withColumn(
        "retweets_per_like",
        F.when(F.col("likes") != 0, F.col("retweets").cast("double") / F.col("likes")),
    )
    return sort_report(out, "day")


def daily_distinct_authors(posts: DataFrame) -> DataFrame:
    """Exact distinct authors and posts per day, over rows with an author."""
    out = (posts.where(F.col("user_id").isNotNull())
           .groupBy(post_day("created_at").alias("day"))
           .agg(F.countDistinct("user_id").alias("n_authors"),
                F.count(F.lit(1)).alias("n_posts")))
    return sort_report(out, "day")


def new_account_share(posts: DataFrame) -> DataFrame:
    """Per day, posts from accounts created less than 30 days before the post."""
    lag = F.col("created_at") - F.col("user_join_date")
    is_new = (F.col("user_join_date").isNotNull()
              & (lag >= F.expr("INTERVAL 0 SECONDS"))
              & (lag < F.expr("INTERVAL 30 DAYS")))
    out = (posts.where(F.col("created_at").isNotNull())
           .groupBy(post_day("created_at").alias("day"))
           .agg(F.count(F.lit(1)).alias("n_posts"),
                F.count(F.when(is_new, F.lit(1))).alias("n_new_account_posts")))
    out = out.withColumn("share_new", F.col("n_new_account_posts") / F.col("n_posts"))
    return sort_report(out, "day")


# ---------------------------------------------------------------- by key

def posts_by_source(posts: DataFrame) -> DataFrame:
    """Posts per client application; exact text, null and '' are one group ''."""
    out = posts.groupBy(source_key("source").alias("source")).agg(
        F.count(F.lit(1)).alias("n_posts"))
    return sort_report(out, "source")


def posts_by_state(posts: DataFrame) -> DataFrame:
    """Posts per state name; equal names in different countries merge."""
    out = with_known_state(posts).groupBy("state").agg(F.count(F.lit(1)).alias("n_posts"))
    return sort_report(out, "state")


def retweets_by_state(posts: DataFrame) -> DataFrame:
    """Sum of truncated reposts per state; states with a zero total stay."""
    out = with_known_state(posts).groupBy("state").agg(
        sum_or_zero(to_count("retweet_count")).alias("retweets"))
    return sort_report(out, "state")


def geo_heatmap(posts: DataFrame) -> DataFrame:
    """Posts per exact (lat, lng) pair, the weighted points of a heat map."""
    out = with_coordinates(posts).groupBy("lat", "lng").agg(
        F.count(F.lit(1)).alias("n_posts"))
    return sort_report(out, "lat", "lng")


def heatmap_grid(posts: DataFrame) -> DataFrame:
    """Posts per one-degree cell, keyed by the cell's south-west corner."""
    out = with_coordinates(posts).groupBy(
        F.floor("lat").cast("int").alias("lat_cell"),
        F.floor("lng").cast("int").alias("lng_cell"),
    ).agg(F.count(F.lit(1)).alias("n_posts"))
    return sort_report(out, "lat_cell", "lng_cell")


def _engagement(cols: list[Column]) -> list[Column]:
    likes = to_count("likes")
    return cols + [
        F.count(F.lit(1)).alias("n_posts"),
        sum_or_zero(likes).alias("likes"),
        sum_or_zero(to_count("retweet_count")).alias("retweets"),
        F.count(likes).alias("_n_likes"),
    ]


def _with_avg_likes(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "avg_likes",
        F.when(F.col("_n_likes") > 0, F.col("likes") / F.col("_n_likes")),
    ).drop("_n_likes")


def state_engagement(posts: DataFrame) -> DataFrame:
    """Posts, likes, reposts and average likes per state."""
    out = with_known_state(posts).groupBy("state").agg(*_engagement([]))
    return sort_report(_with_avg_likes(out), "state")


def source_engagement(posts: DataFrame) -> DataFrame:
    """Posts, likes, reposts and average likes per client application."""
    out = posts.groupBy(source_key("source").alias("source")).agg(*_engagement([]))
    return sort_report(_with_avg_likes(out), "source")


def follower_tier(c: str = "user_followers_count") -> Column:
    """Follower tier of an author by the stored (float) follower count."""
    v = F.col(c)
    return (F.when(v.isNull() | F.isnan(v) | (v < 0), F.lit("unknown"))
            .when(v < 100, F.lit("<100"))
            .when(v < 1000, F.lit("100-999"))
            .when(v < 10000, F.lit("1000-9999"))
            .when(v < 100000, F.lit("10000-99999"))
            .otherwise(F.lit("100000+")))


def follower_tier_engagement(posts: DataFrame) -> DataFrame:
    """Posts and engagement per follower tier."""
    out = posts.groupBy(follower_tier().alias("tier")).agg(*_engagement([]))
    return sort_report(_with_avg_likes(out), "tier")


def daily_source_posts(posts: DataFrame) -> DataFrame:
    """Posts per (day, client application), the daily client mix."""
    out = posts.groupBy(post_day("created_at").alias("day"),
                        source_key("source").alias("source")).agg(
        F.count(F.lit(1)).alias("n_posts"))
    return sort_report(out, "day", "source")


def daily_state_posts(posts: DataFrame) -> DataFrame:
    """Posts per (day, state) over rows with a known state."""
    out = with_known_state(posts).groupBy(
        post_day("created_at").alias("day"), "state").agg(F.count(F.lit(1)).alias("n_posts"))
    return sort_report(out, "day", "state")


def source_share_by_state(posts: DataFrame) -> DataFrame:
    """Each client's share of the posts within a state.

    The state totals come from a second aggregate of the (small) per-pair
    counts and are joined back on the state key, not from a window over the
    raw rows, so a state holding most posts is never pulled into one task.
    """
    pairs = with_known_state(posts).groupBy(
        "state", source_key("source").alias("source")).agg(F.count(F.lit(1)).alias("n_posts"))
    totals = pairs.groupBy("state").agg(F.sum("n_posts").alias("_total"))
    out = pairs.join(totals, "state").select(
        "state", "source", "n_posts", (F.col("n_posts") / F.col("_total")).alias("share"))
    return sort_report(out, "state", "source")


def place_rollup(posts: DataFrame) -> DataFrame:
    """Post counts rolled up state -> country -> continent -> grand total.

    One ``rollup`` aggregate; ``grouping_id`` tells a rolled-up null from a
    stored null.
    """
    agg = posts.rollup("continent", "country", "state").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.grouping_id("continent", "country", "state").alias("_gid"))
    level = (F.when(F.col("_gid") == 0, F.lit("state"))
             .when(F.col("_gid") == 1, F.lit("country"))
             .when(F.col("_gid") == 3, F.lit("continent"))
             .otherwise(F.lit("all")))
    out = agg.select(level.alias("level"), "continent", "country", "state", "n_posts")
    return sort_report(out, "level", "continent", "country", "state")


# ---------------------------------------------------------------- authors

def author_activity(posts: DataFrame) -> DataFrame:
    """Per author: posts, likes, reposts, first and last posting time."""
    out = (posts.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_posts"),
        sum_or_zero(to_count("likes")).alias("likes"),
        sum_or_zero(to_count("retweet_count")).alias("retweets"),
        F.min("created_at").alias("first_post_at"),
        F.max("created_at").alias("last_post_at")))
    return out


def posts_per_author_distribution(posts: DataFrame) -> DataFrame:
    """How many authors wrote exactly n posts, for each n that occurs."""
    per_author = (posts.where(F.col("user_id").isNotNull())
                  .groupBy("user_id").agg(F.count(F.lit(1)).alias("posts_per_author")))
    out = per_author.groupBy("posts_per_author").agg(F.count(F.lit(1)).alias("n_authors"))
    return sort_report(out, "posts_per_author")


def likes_histogram(posts: DataFrame) -> DataFrame:
    """Posts per powers-of-ten bucket of truncated likes.

    [0, 1), [1, 10), [10, 100) ...; negatives fall in [null, 0) and nulls in
    (null, null).  Bucket bounds are computed by integer comparison, not by a
    floating-point logarithm, so 1000 lands in [1000, 10000) exactly.
    """
    v = to_count("likes")
    # The number of decimal digits of a positive long is the length of its text.
    digits = F.length(v.cast("string"))
    low = (F.when(v.isNull(), F.lit(None).cast("long"))
           .when(v < 0, F.lit(None).cast("long"))
           .when(v == 0, F.lit(0).cast("long"))
           .otherwise(F.pow(F.lit(10), digits - 1).cast("long")))
    high = (F.when(v.isNull(), F.lit(None).cast("long"))
            .when(v < 0, F.lit(0).cast("long"))
            .when(v == 0, F.lit(1).cast("long"))
            .when(digits >= 19, F.lit(None).cast("long"))
            .otherwise(F.pow(F.lit(10), digits).cast("long")))
    out = posts.groupBy(low.alias("bucket_low"), high.alias("bucket_high")).agg(
        F.count(F.lit(1)).alias("n_posts"))
    return out.orderBy(F.col("bucket_low").asc_nulls_first(), F.col("bucket_high").asc_nulls_last())


# ---------------------------------------------------------------- words

def word_counts(posts: DataFrame, column: str = "user_tokenize") -> DataFrame:
    """Token occurrences of a token-list column, exact and case-sensitive.

    An author's bio counts once for every post it accompanies.
    """
    return explode_tokens(posts, column).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def bio_word_counts(posts: DataFrame) -> DataFrame:
    return word_counts(posts, "user_tokenize")


def tweet_word_counts(posts: DataFrame) -> DataFrame:
    return word_counts(posts, "tweet_tokenize")


def bio_word_authors(posts: DataFrame) -> DataFrame:
    """Per bio word: distinct authors using it and its occurrences.

    Occurrences are first summed per (author, word), which collapses the
    repeated bios of prolific accounts before the shuffle on the word.
    """
    per_author = (posts.where(F.col("user_id").isNotNull() & F.col("user_tokenize").isNotNull())
                  .select("user_id", F.explode("user_tokenize").alias("word"))
                  .groupBy("word", "user_id").agg(F.count(F.lit(1)).alias("n")))
    return per_author.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_authors"), F.sum("n").alias("n"))


def state_daily_engagement(posts: DataFrame) -> DataFrame:
    """Posts, likes and reposts per (day, state) over rows with a known state."""
    out = with_known_state(posts).groupBy(post_day("created_at").alias("day"), "state").agg(
        F.count(F.lit(1)).alias("n_posts"),
        sum_or_zero(to_count("likes")).alias("likes"),
        sum_or_zero(to_count("retweet_count")).alias("retweets"))
    return sort_report(out, "day", "state")


def source_daily_engagement(posts: DataFrame) -> DataFrame:
    """Posts, likes and reposts per (day, client application)."""
    out = posts.groupBy(post_day("created_at").alias("day"), source_key("source").alias("source")).agg(
        F.count(F.lit(1)).alias("n_posts"),
        sum_or_zero(to_count("likes")).alias("likes"),
        sum_or_zero(to_count("retweet_count")).alias("retweets"))
    return sort_report(out, "day", "source")
