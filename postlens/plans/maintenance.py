"""Jobs that change stored tables: insert newly exported posts, refresh
engagement counts, keep author profiles current, and prepare the clean table
one export at a time so that a stopped run can resume.

A job never writes into the table it starts from: its result goes to a new folder
through Spark's own writer, so a failed run leaves the stored table as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators import maintenance as M
from postlens.operators.prepare import prepare_posts
from postlens.schema import CLEAN_COLUMNS, RAW_SCHEMA
from postlens.session import run_dir
from postlens.sources.runs import finished, write_once
from postlens.sources.tables import read_feed_posts, read_feeds, read_posts, read_stop_words


def _stored(spark: SparkSession, df: DataFrame, job: str, out_dir: str | None) -> DataFrame:
    path = out_dir or run_dir(spark, job) + "/table"
    df.write.parquet(path)
    return spark.read.parquet(path)


def _clean_posts(spark: SparkSession, tables_dir: str, stored: str | None) -> DataFrame:
    posts = spark.read.parquet(stored) if stored else read_posts(spark, tables_dir)
    return posts.select(*CLEAN_COLUMNS)


def upsert_clean_posts_job(spark: SparkSession, tables_dir: str, stored: str | None = None,
                           out_dir: str | None = None) -> DataFrame:
    """The clean table with the posts prepared from the exports that it does not hold
    yet; its own rows win.  It starts from the folder ``stored``, or else from the post
    table, and writes to ``out_dir``, which must not exist."""
    source = prepare_posts(read_feed_posts(spark, tables_dir), read_feeds(spark, tables_dir),
                           read_stop_words(spark, tables_dir))
    merged = M.insert_new_posts(_clean_posts(spark, tables_dir, stored), source)
    return _stored(spark, merged, "upsert_clean_posts", out_dir)


def refresh_engagement_job(spark: SparkSession, tables_dir: str, stored: str | None = None,
                           out_dir: str | None = None) -> DataFrame:
    """Likes and reposts of the clean table refreshed from the most recently collected
    export lines; returns (tweet_id, likes, retweet_count, updated)."""
    refreshed = M.refresh_engagement(_clean_posts(spark, tables_dir, stored), read_feed_posts(spark, tables_dir),
                                     read_feeds(spark, tables_dir))
    return _stored(spark, refreshed, "refresh_engagement", out_dir).select("tweet_id", "likes", "retweet_count", "updated")


def author_profiles_latest_job(spark: SparkSession, tables_dir: str, stored: str | None = None,
                               out_dir: str | None = None) -> DataFrame:
    """Current author profiles, put by user_id into the author table ``stored``, if given."""
    merged = M.author_profiles_latest(read_feed_posts(spark, tables_dir), read_feeds(spark, tables_dir))
    if stored:
        merged = M.upsert_by_key(spark.read.parquet(stored), merged, "user_id")
    return _stored(spark, merged, "author_profiles_latest", out_dir)


# ---------------------------------------------------------------- resumable preparation

UNLISTED = "unlisted"


def _export_steps(spark: SparkSession, tables_dir: str) -> list[tuple[str, int | None]]:
    """Export files in merge order, then one step for lines of unlisted exports."""
    feeds = read_feeds(spark, tables_dir)
    rows = feeds.select("feed_id", "feed_rank", "file_path").orderBy(
        F.col("feed_rank").asc_nulls_last(), F.col("file_path").asc_nulls_last(), "feed_id").collect()
    return [(f"feed={r.feed_id}", r.feed_id) for r in rows] + [(UNLISTED, None)]


def prepare_by_export(spark: SparkSession, tables_dir: str, table_dir: str,
                      stop_after: int | None = None) -> DataFrame | None:
    """Prepare the clean table one export file at a time, in merge order.

    The lines are stored by export once.  Each export then adds only posts whose id (null
    included) the table does not hold yet.  A rerun skips finished exports and does an
    unfinished one anew, so however often the run is stopped, the final table equals a
    single full preparation.  ``stop_after`` ends the run after that many exports.
    """
    feeds, stop = read_feeds(spark, tables_dir), read_stop_words(spark, tables_dir)
    steps = _export_steps(spark, tables_dir)
    listed = [feed_id for _, feed_id in steps if feed_id is not None]
    by_export = write_once(read_feed_posts(spark, tables_dir), f"{table_dir}/lines", partition_by="feed_id")
    lines = spark.read.schema(RAW_SCHEMA).parquet(by_export)
    parts: list[str] = []
    left = len(steps) if stop_after is None else stop_after
    for name, feed_id in steps:
        done = finished(spark, f"{table_dir}/posts/{name}")
        if done is None:
            if not left:
                break
            left -= 1
            mine = F.col("feed_id") == feed_id if feed_id is not None else ~F.col("feed_id").isin(*listed)
            fresh = prepare_posts(lines.where(mine), feeds, stop)
            if parts:
                ids = spark.read.parquet(*parts).select(F.col("tweet_id").alias("_held"))
                fresh = fresh.join(ids, fresh["tweet_id"].eqNullSafe(ids["_held"]), "left_anti")
            done = write_once(fresh, f"{table_dir}/posts/{name}")
        parts.append(done)
    return spark.read.parquet(*parts) if parts else None


def resume_prepare_after_stop_job(spark: SparkSession, tables_dir: str,
                                  table_dir: str | None = None) -> DataFrame:
    """The clean table prepared export by export (resuming any earlier run
    that used the same ``table_dir``)."""
    table_dir = table_dir or run_dir(spark, "resume_prepare_after_stop") + "/posts"
    out = prepare_by_export(spark, tables_dir, table_dir)
    return out.select(*CLEAN_COLUMNS)
