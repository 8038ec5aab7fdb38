"""Streaming jobs on made-up export lines with a hot post id, null ids, ties
in collection time broken by feed rank, and a post whose newer copy moves
to another state."""

import datetime as dt
import os

import pytest

from postlens.schema import FEEDS_SCHEMA, RAW_COLUMNS, RAW_SCHEMA, STOP_WORDS_SCHEMA
from postlens.operators.ordered import max_before
from postlens.streaming import jobs
from postlens.streaming.arrivals import BACKLOG_BATCHES
from postlens.streaming.sinks import read_batches, write_batch

T0 = dt.datetime(2020, 11, 1, 12, 0)


def line(tweet_id, collected_min, feed_id, line_no, state=None, rts=None, likes=None,
         created=T0):
    row = dict.fromkeys(RAW_COLUMNS)
    row.update(tweet_id=tweet_id, created_at=created, collected_at=T0 + dt.timedelta(minutes=collected_min),
               feed_id=feed_id, line_no=line_no, state=state, retweet_count=rts, likes=likes,
               user_description="made up bio")
    return tuple(row[c] for c in RAW_COLUMNS)


@pytest.fixture()
def setup(spark, scratch):
    tables = os.path.join(scratch, "tables")
    spark.createDataFrame([(1, "a", "a.csv", 2, T0), (2, "b", "b.csv", 1, T0)], FEEDS_SCHEMA) \
        .write.parquet(os.path.join(tables, "feeds.parquet"))
    spark.createDataFrame([("bio", "en")], STOP_WORDS_SCHEMA).write.parquet(
        os.path.join(tables, "stop_words.parquet"))
    # Made-up lines: post 7 is hot (3000 copies in batch one, more later);
    # post 8 arrives in both feeds at the same minute (feed 2 has the lower rank);
    # post 9 moves from Ohio to Utah in a later collection.
    first = [line(7, 5 + i % 50, 1, 100 + i, "Ohio", 1.0, 10.0) for i in range(3000)]
    first += [line(8, 3, 1, 5, "Ohio", 2.0, 20.0), line(8, 3, 2, 9, "Utah", 4.0, 40.0)]
    first += [line(9, 1, 1, 1, "Ohio", 5.0, 5.0), line(None, 0, 1, 2, "Ohio", 1.0, 1.0)]
    second = [line(7, 500 + i, 2, 10_000 + i, "Ohio", 3.0, 30.0) for i in range(500)]
    second += [line(9, 600, 2, 20_000, "Utah", 6.0, 50.0)]
    source = os.path.join(scratch, "source")
    for name, rows in (("a", first), ("b", second)):
        path = os.path.join(source, name)
        spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1).write.parquet(path)
        stamp = T0.timestamp() + (0 if name == "a" else 100)
        for f in os.listdir(path):
            os.utime(os.path.join(path, f), (stamp, stamp))
    return source, tables, os.path.join(scratch, "work")


def test_first_arrivals_with_hot_post(spark, setup):
    source, tables, work = setup
    got = {r.tweet_id: (r.feed_id, r.line_no) for r in
           jobs.stream_dedup_posts(spark, source, tables, work).collect()}
    assert got == {7: (1, 100), 8: (2, 9), 9: (1, 1)}


def test_latest_arrivals_replace_earlier_copies(spark, setup):
    source, tables, work = setup
    got = {r.state: (r.n_posts, r.retweets) for r in
           jobs.stream_state_retweets(spark, source, tables, work).collect()}
    # Latest copies: 7 -> Ohio 3 (minute 999); 8 -> Ohio 2 (same minute in both
    # feeds, the higher feed_rank, feed 1, wins); 9 -> Utah 6.
    assert got == {"Ohio": (2, 5), "Utah": (1, 6)}


def test_top_liked_uses_newest_likes(spark, setup):
    source, tables, work = setup
    got = [(r.rank, r.tweet_id, r.likes) for r in jobs.stream_top_liked(spark, source, tables, work, k=2).collect()]
    assert got == [(1, 9, 50), (2, 7, 30)]


def test_many_waiting_files_take_few_batches(spark, setup, scratch):
    """Twenty made-up files, each with a new post and one that came before."""
    _, tables, work = setup
    source = os.path.join(scratch, "many")
    rows = [line(i // 2, i, 1, i) for i in range(-1, 39)]
    for i in range(20):
        path = os.path.join(source, f"{i:02}")
        spark.createDataFrame(rows[2 * i:2 * i + 2], RAW_SCHEMA).coalesce(1).write.parquet(path)
        for f in os.listdir(path):
            os.utime(os.path.join(path, f), (T0.timestamp() + i, T0.timestamp() + i))
    got = jobs.stream_dedup_posts(spark, source, tables, work).collect()
    assert {r.tweet_id: r.line_no for r in got} == {-1: -1} | {i: 2 * i for i in range(20)} and len(got) == 21
    assert len(os.listdir(os.path.join(work, "posts"))) <= BACKLOG_BATCHES


def test_stored_batches_are_read_without_a_job_for_their_schema(spark, scratch):
    sc, table = spark.sparkContext, os.path.join(scratch, "table")
    sc.setJobGroup(table, "write and read a batch")
    try:
        write_batch(spark.range(3), table, 0)
        rows = read_batches(spark, table, "id bigint")
        assert len(sc.statusTracker().getJobIdsForGroup(table)) == 1
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert sorted(map(tuple, rows.collect())) == [(0, 0), (1, 0), (2, 0)]


def test_late_lines_are_sought_in_the_stored_batch(spark, setup, monkeypatch):
    """The arriving files are read once; all further steps read the lines as stored."""
    source, tables, work = setup
    read = []

    def noted(df, *columns):
        read.append([f"{work}/lines/" in f for f in df.inputFiles()])
        return max_before(df, *columns)

    monkeypatch.setattr(jobs, "max_before", noted)
    # All posting times are equal, so with a limit of -1 hour every line but the first one collected is late.
    assert jobs.stream_late_lines(spark, source, tables, work, late_hours=-1).count() == 3504
    assert len(read) == 2 and all(files and all(files) for files in read)
