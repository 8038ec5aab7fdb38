"""Quantiles, distinct counts and frequent words: exact versions that stay
distributed, and approximate versions with a small fixed memory per group.

Exact quantiles never sort a whole day in one task: values are first counted
per (day, value), which the partial aggregate shrinks to the distinct values
of a day, and only those are ordered to find the cumulative position.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.columns import post_day, to_count


def _daily_likes(posts: DataFrame) -> DataFrame:
    return (posts.select(post_day("created_at").alias("day"), to_count("likes").alias("v"))
            .where(F.col("v").isNotNull()))


def daily_likes_quantiles(posts: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of truncated likes per day.

    The p-quantile of sorted v1..vn is the smallest v_i with i >= p*n; the
    test is done in integers (2i >= n, 10i >= 9n), never in floating point.
    """
    counts = _daily_likes(posts).groupBy("day", "v").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("day").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.withColumn("cum", F.sum("c").over(w)).withColumn(
        "n", F.sum("c").over(Window.partitionBy("day")))
    out = cum.groupBy("day").agg(
        F.first("n").alias("n_values"),
        F.min(F.when(2 * F.col("cum") >= F.col("n"), F.col("v"))).alias("median_likes"),
        F.min(F.when(10 * F.col("cum") >= 9 * F.col("n"), F.col("v"))).alias("p90_likes"),
        F.max("v").alias("max_likes"),
    )
    return out.orderBy(F.col("day").asc_nulls_last())


def approx_daily_likes_quantiles(posts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """One-pass approximate median and 90th percentile per day (a quantile
    sketch per day, rank error about 1/accuracy); counts stay exact."""
    q = F.percentile_approx("v", [0.5, 0.9], accuracy)
    out = _daily_likes(posts).groupBy("day").agg(F.count(F.lit(1)).alias("n_values"), q.alias("q"))
    return out.select("day", "n_values", F.col("q")[0].alias("median_likes"),
                      F.col("q")[1].alias("p90_likes")).orderBy(F.col("day").asc_nulls_last())


def approx_daily_authors(posts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct authors per day (relative standard
    deviation ``rsd``; a few kilobytes of sketch per day)."""
    out = (posts.where(F.col("user_id").isNotNull())
           .groupBy(post_day("created_at").alias("day"))
           .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("n_authors_est")))
    return out.orderBy(F.col("day").asc_nulls_last())


def approx_distinct_words(posts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the vocabulary of post texts and of bios."""
    def one(column: str) -> DataFrame:
        return posts.select(F.explode(column).alias("w")).agg(
            F.approx_count_distinct("w", rsd).cast("double").alias("n_distinct_est")
        ).select(F.lit(column).alias("column_name"), "n_distinct_est")
    return one("tweet_tokenize").unionByName(one("user_tokenize"))


def approx_top_bio_words(posts: DataFrame, support: float = 0.005, counters: int = 250_000) -> DataFrame:
    """Frequent bio words (count >= ``support`` x all occurrences) with their
    estimated counts, in one pass and bounded memory.

    A frequent-items sketch of ``counters`` words is kept per task and merged.  Its
    counts are off by at most 3.5 / ``counters`` of all occurrences, which at half
    the support is under 1% of a word's count.  Words are reported from three
    quarters of the support on.
    """
    words = posts.select(F.explode("user_tokenize").alias("word")).where(F.col("word").isNotNull())
    most = math.ceil(2 / support)
    sketch = words.agg(F.count(F.lit(1)).alias("total"),
                       F.expr(f"approx_top_k(word, {most}, {counters})").alias("top"))
    found = sketch.select("total", F.explode("top").alias("t")).select(
        "total", F.col("t.item").alias("word"), F.col("t.count").cast("double").alias("n_est"))
    return found.where(F.col("n_est") >= 0.75 * support * F.col("total")).select("word", "n_est").orderBy(
        F.col("n_est").desc(), "word")
