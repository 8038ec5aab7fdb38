"""Streaming jobs over export lines arriving in collection order.

Each job takes the folder the export files arrive in (``source_dir``), the
folder of stored tables for the export list and stop words
(``tables_dir``), and a work folder (``out_dir``) holding its checkpoint and
sink tables.  It processes everything available, can be stopped and rerun
with the same ``out_dir`` at any point, and returns the sink's current table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.columns import known_state, post_day, sum_or_zero, to_count
from postlens.functions.text import hashtags, tokenize
from postlens.operators.ordered import max_before
from postlens.operators.prepare import stop_word_list
from postlens.operators.ranking import top_k
from postlens.sources.tables import read_feeds, read_stop_words
from postlens.streaming.arrivals import first_arrivals, latest_arrivals, read_export_stream
from postlens.streaming.sinks import read_batches, read_current, run_stream, write_batch


#: Spark joins posts that lie exactly one gap apart; sessions end after 30 quiet
#: minutes, so the gap is a microsecond shorter.
SESSION_GAP = "1799999999 microseconds"


def stream_session(spark: SparkSession, state_partitions: int | None = None) -> SparkSession:
    """A child session (same cluster, own SQL settings) for one streaming job.

    Stateful streaming fixes its number of state partitions when a query
    first starts and cannot coalesce them at run time, so the job sets it
    to the cluster's parallelism (or ``state_partitions``) on its own
    session instead of inheriting a batch-oriented shuffle setting; the
    caller's session is left unchanged.
    """
    child = spark.newSession()
    child.conf.set("spark.sql.shuffle.partitions",
                   str(state_partitions or max(1, spark.sparkContext.defaultParallelism)))
    return child


def _stream(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_export_stream(spark, source_dir)


def _new_posts(spark: SparkSession, source_dir: str, tables_dir: str, out_dir: str, values: dict[str, Column],
               on_new: Callable[[DataFrame, int], None] | None = None) -> str:
    """Store the asked values of each post once, in the batch where it first arrives, and
    hand these to ``on_new``; returns the folder of the stored posts.

    As lines arrive in the order of their collection, a post is new exactly if it was
    first collected after all posts of earlier batches.
    """
    posts_dir, seen_dir = f"{out_dir}/posts", f"{out_dir}/seen"

    def on_batch(df: DataFrame, bid: int) -> None:
        seen = read_batches(spark, seen_dir, "first_collected timestamp_ntz").where(F.col("batch_id") < bid)
        last = seen.agg(F.max("first_collected")).first()[0]
        new = df if last is None else df.where(F.col("first_collected") > F.lit(last).cast("timestamp_ntz"))
        new = write_batch(new, posts_dir, bid)
        if on_new is not None:
            on_new(new, bid)
        write_batch(new.agg(F.max("first_collected").alias("first_collected")), seen_dir, bid)

    firsts = first_arrivals(read_export_stream(spark, source_dir), read_feeds(spark, tables_dir), values)
    run_stream(firsts, out_dir, "update", on_batch)
    return posts_dir


def stream_dedup_posts(spark: SparkSession, source_dir: str, tables_dir: str, out_dir: str) -> DataFrame:
    """Each post once, at its first arrival, appended to a sink table."""
    spark = stream_session(spark)
    names = ["feed_id", "line_no", "collected_at", "created_at"]
    posts = _new_posts(spark, source_dir, tables_dir, out_dir, {c: F.col(c) for c in names})
    return read_batches(spark, posts, "tweet_id bigint, feed_id int, line_no bigint, collected_at timestamp_ntz, "
                        "created_at timestamp_ntz").select("tweet_id", *names)


def _counts_job(spark: SparkSession, source_dir: str, tables_dir: str, out_dir: str, values: dict[str, Column],
                keyed: Callable[[DataFrame], DataFrame], schema: str, count: str = "n_posts") -> DataFrame:
    """Running counts of the rows that ``keyed`` makes of new posts, by all their columns.
    Each batch stores its own counts, and the current ones are their sums."""
    counts_dir = f"{out_dir}/counts"

    def on_new(new: DataFrame, bid: int) -> None:
        rows = keyed(new)
        write_batch(rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias(count)), counts_dir, bid)

    _new_posts(spark, source_dir, tables_dir, out_dir, values, on_new)
    stored = read_batches(spark, counts_dir, f"{schema}, {count} bigint").drop("batch_id")
    keys = [c for c in stored.columns if c != count]
    return stored.groupBy(*keys).agg(F.sum(count).alias(count)).orderBy(*(F.col(c).asc_nulls_last() for c in keys))


def stream_daily_posts(spark: SparkSession, source_dir: str, tables_dir: str, out_dir: str) -> DataFrame:
    """Running count of distinct posts per posting day of their first arrival."""
    return _counts_job(stream_session(spark), source_dir, tables_dir, out_dir, {"day": post_day("created_at")},
                       lambda new: new.select("day"), "day date")


def stream_bio_word_counts(spark: SparkSession, source_dir: str, tables_dir: str,
                           out_dir: str) -> DataFrame:
    """Running bio word counts, each post's bio counted once (first arrival)."""
    spark = stream_session(spark)
    stop = stop_word_list(read_stop_words(spark, tables_dir))
    return _counts_job(spark, source_dir, tables_dir, out_dir, {"bio": F.col("user_description")},
                       lambda new: new.select(F.explode(tokenize("bio", stop)).alias("word")), "word string", "n")


def stream_hourly_hashtags(spark: SparkSession, source_dir: str, tables_dir: str,
                           out_dir: str) -> DataFrame:
    """Hashtag counts per one-hour tumbling window of posting time."""
    values = {"created_at": F.col("created_at"), "tags": hashtags("tweet")}
    return _counts_job(stream_session(spark), source_dir, tables_dir, out_dir, values,
                       lambda new: new.where(F.col("created_at").isNotNull()).select(
                           F.window("created_at", "1 hour")["start"].alias("window_start"), "tags").select(
                           "window_start", F.explode("tags").alias("hashtag")),
                       "window_start timestamp_ntz, hashtag string")


def stream_sliding_volume(spark: SparkSession, source_dir: str, tables_dir: str,
                          out_dir: str) -> DataFrame:
    """Post volume in one-hour windows sliding every fifteen minutes."""
    return _counts_job(stream_session(spark), source_dir, tables_dir, out_dir, {"created_at": F.col("created_at")},
                       lambda new: new.where(F.col("created_at").isNotNull()).select(
                           F.window("created_at", "60 minutes", "15 minutes").alias("w")).select(
                           F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end")),
                       "window_start timestamp_ntz, window_end timestamp_ntz")


def stream_author_sessions(spark: SparkSession, source_dir: str, tables_dir: str,
                           out_dir: str) -> DataFrame:
    """Each author's activity sessions, split by 30 quiet minutes.

    A late post can join two sessions, so sessions are made from the stored posts
    whenever the table is read.
    """
    spark = stream_session(spark)
    values = {"user_id": F.col("user_id"), "created_at": F.col("created_at")}
    posts = read_batches(spark, _new_posts(spark, source_dir, tables_dir, out_dir, values),
                         "user_id bigint, created_at timestamp_ntz")
    return (posts.where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
            .groupBy("user_id", F.session_window("created_at", SESSION_GAP).alias("s"))
            .agg(F.count(F.lit(1)).alias("n_posts"))
            .select("user_id", F.col("s.start").alias("session_start"),
                    (F.col("s.end") + F.expr("INTERVAL '0.000001' SECOND")).alias("session_end"), "n_posts")
            .orderBy("user_id", "session_start"))


def stream_state_retweets(spark: SparkSession, source_dir: str, tables_dir: str,
                          out_dir: str) -> DataFrame:
    """Repost totals per state, each post counted once with its newest copy.

    The stream keeps every post's newest state and reposts in a table, which is added up
    when it is read.
    """
    spark = stream_session(spark)
    values = {"state": F.col("state"), "retweets": to_count("retweet_count")}
    newest, current_dir = latest_arrivals(_stream(spark, source_dir), read_feeds(spark, tables_dir), values), f"{out_dir}/newest"
    run_stream(newest, out_dir, "update", lambda df, bid: write_batch(df, current_dir, bid))
    posts = read_current(spark, current_dir, ["tweet_id"], "tweet_id bigint, state string, retweets bigint")
    return posts.where(known_state()).groupBy("state").agg(
        F.count(F.lit(1)).alias("n_posts"), sum_or_zero("retweets").alias("retweets")).orderBy("state")


def stream_top_liked(spark: SparkSession, source_dir: str, tables_dir: str, out_dir: str,
                     k: int = 10) -> DataFrame:
    """The k most liked posts by each post's newest like count.

    The stream keeps the newest likes of every post as a table updated in
    place, and after each batch writes that batch's ranking.  A new ranking
    usually comes from the previous ranking merged with the posts whose likes
    changed in the batch: a post outside the list that did not change cannot
    overtake it.  Only when a listed post lost likes (or lost its count) is
    the ranking recomputed from the whole current table.
    """
    spark = stream_session(spark)
    newest = latest_arrivals(_stream(spark, source_dir), read_feeds(spark, tables_dir), {"likes": to_count("likes")})
    current_dir = f"{out_dir}/likes"
    ranking_dir = f"{out_dir}/top"
    order = [F.col("likes").desc(), F.col("tweet_id").asc()]

    def on_batch(df: DataFrame, bid: int) -> None:
        df = write_batch(df, current_dir, bid)
        rankings = read_batches(spark, ranking_dir, "rank int, tweet_id bigint, likes bigint")
        last = rankings.where(F.col("batch_id") < bid).agg(F.max("batch_id")).first()[0]
        if last is None:
            pool = None
        else:
            prev = rankings.where(F.col("batch_id") == last).select("tweet_id", "likes")
            # At most k posts are listed, so the batch is searched for them where it lies.
            listed = F.broadcast(prev.withColumnRenamed("likes", "old_likes"))
            again = df.join(listed, "tweet_id").select("tweet_id", "likes", "old_likes").collect()
            if all(r.likes is not None and r.likes >= r.old_likes for r in again):
                kept = prev.where(~F.col("tweet_id").isin([r.tweet_id for r in again]))
                pool = kept.unionByName(df.select("tweet_id", "likes"))
            else:
                pool = None
        if pool is None:
            pool = read_current(spark, current_dir, ["tweet_id"], "tweet_id bigint, likes bigint")
        ranked = top_k(pool.where(F.col("likes").isNotNull()), order, k)
        write_batch(ranked.select("rank", "tweet_id", "likes"), ranking_dir, bid)

    run_stream(newest, out_dir, "update", on_batch)
    rows = read_batches(spark, ranking_dir, "rank int, tweet_id bigint, likes bigint", last_only=True)
    return rows.drop("batch_id").orderBy("rank")


def stream_late_lines(spark: SparkSession, source_dir: str, tables_dir: str, out_dir: str,
                      late_hours: int = 72) -> DataFrame:
    """Lines whose posting time is more than ``late_hours`` behind the latest
    posting time seen in lines collected strictly earlier; written to a
    separate table while every line also goes on to the main table."""
    spark = stream_session(spark)
    late_dir, main_dir, seen_dir = f"{out_dir}/late", f"{out_dir}/lines", f"{out_dir}/seen"

    def on_batch(df: DataFrame, bid: int) -> None:
        lines = write_batch(df, main_dir, bid).select("feed_id", "line_no", "created_at", "collected_at")
        earlier = read_batches(spark, seen_dir, "max_created_at timestamp_ntz")
        prior = earlier.where(F.col("batch_id") < bid).agg(F.max("max_created_at")).first()[0]
        # Greatest posting time among this batch's lines collected strictly
        # before each line, combined with the maximum of earlier batches.
        before = max_before(lines, "collected_at", "created_at", "m_before")
        m = F.greatest(F.col("m_before"), F.lit(prior).cast("timestamp_ntz")) if prior is not None \
            else F.col("m_before")
        threshold = m - F.expr(f"INTERVAL {late_hours} HOURS")
        flagged = before.withColumn("threshold", threshold)
        late = flagged.where(F.col("created_at").isNotNull() & F.col("threshold").isNotNull()
                             & (F.col("created_at") < F.col("threshold")))
        # Copies of a line change no maximum, so only late lines are searched for them.
        write_batch(late.select("feed_id", "line_no", "created_at", "collected_at", "threshold")
                    .dropDuplicates(["feed_id", "line_no"]), late_dir, bid)
        write_batch(lines.agg(F.max("created_at").alias("max_created_at")), seen_dir, bid)

    run_stream(_stream(spark, source_dir), out_dir, "append", on_batch)
    late = read_batches(spark, late_dir, "feed_id int, line_no bigint, created_at timestamp_ntz, "
                        "collected_at timestamp_ntz, threshold timestamp_ntz")
    return late.drop("batch_id").dropDuplicates(["feed_id", "line_no"]).orderBy("feed_id", "line_no")


