"""Laws the reports obey on the real small tables, and plan shapes that keep
them scalable."""

import json
import os

import pytest
from pyspark.sql import functions as F

from postlens.operators import ranking as K
from postlens.operators import reports as R
from postlens.operators.prepare import dedup_posts
from postlens.schema import CLEAN_SCHEMA
from postlens.sources.tables import read_feed_posts, read_feeds, read_posts


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def posts(spark, tables):
    return read_posts(spark, tables).cache()


def total(df, col):
    return df.agg(F.sum(col)).first()[0] or 0


def test_counts_sum_to_row_counts(posts):
    n = posts.count()
    assert total(R.daily_posts(posts), "n_posts") == n
    assert total(R.posts_by_source(posts), "n_posts") == n
    assert total(R.daily_source_posts(posts), "n_posts") == n
    located = posts.where("lat is not null and lng is not null").count()
    assert total(R.geo_heatmap(posts), "n_posts") == located
    assert total(R.heatmap_grid(posts), "n_posts") == located
    assert total(R.likes_histogram(posts), "n_posts") == n


def test_state_reports_share_keys(posts):
    a = {r.state for r in R.posts_by_state(posts).collect()}
    b = {r.state for r in R.retweets_by_state(posts).collect()}
    assert a == b
    shares = R.source_share_by_state(posts).groupBy("state").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r.s - 1.0) < 1e-9 for r in shares)


def test_rollup_levels_each_sum_to_rows(posts):
    n = posts.count()
    for r in R.place_rollup(posts).groupBy("level").agg(F.sum("n_posts").alias("s")).collect():
        assert r.s == n


def test_keep_first_is_idempotent(spark, tables):
    lines, feeds = read_feed_posts(spark, tables), read_feeds(spark, tables)
    once = dedup_posts(lines, feeds)
    twice = dedup_posts(once, feeds)
    key = ["tweet_id", "feed_id", "line_no"]
    assert sorted(map(tuple, once.select(*key).collect()), key=str) == \
        sorted(map(tuple, twice.select(*key).collect()), key=str)
    ids = {r.tweet_id for r in lines.select("tweet_id").distinct().collect()}
    assert ids == {r.tweet_id for r in once.select("tweet_id").collect()}


def test_repartitioning_changes_nothing(posts):
    for op in (R.daily_likes, R.bio_word_counts, K.daily_top_liked, K.state_top_bio_words):
        base = sorted(map(tuple, op(posts).collect()), key=str)
        assert sorted(map(tuple, op(posts.repartition(5)).collect()), key=str) == base


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm_and_scale(posts, spark, tables):
    for op in (R.daily_posts, R.daily_likes, R.posts_by_state, R.geo_heatmap, R.bio_word_counts,
               R.source_share_by_state, R.place_rollup, K.top_liked_posts, K.daily_top_liked):
        plan = _plan(op(posts))
        assert "Python" not in plan and "ArrowEval" not in plan
    for df in (K.top_liked_posts(posts), K.most_retweeted_post(posts),
               K.top_sources(R.posts_by_source(posts)), K.top_words(R.bio_word_counts(posts))):
        assert "TakeOrderedAndProject" in _plan(df)
    assert "WindowGroupLimit" in _plan(K.daily_top_liked(posts))
    lines, feeds = read_feed_posts(spark, tables), read_feeds(spark, tables)
    assert "WindowGroupLimit" in _plan(dedup_posts(lines, feeds))
    # A read option keeps the cache manager from reusing the module's cached table.
    fresh = (spark.read.schema(CLEAN_SCHEMA).option("recursiveFileLookup", "false")
             .parquet(os.path.join(tables, "posts.parquet")))
    plan = _plan(R.daily_likes(fresh))
    scan = [line for line in plan.split("\n") if "FileScan" in line][0]
    assert "created_at" in scan and "likes" in scan and "user_tokenize" not in scan
    assert "partial_sum" in plan


def test_json_lines_parse(spark, tables):
    from postlens.sources.export import heatmap_json, name_value_json, series_json
    posts = read_posts(spark, tables)
    for df in (series_json(R.daily_likes(posts), "day", "likes"),
               name_value_json(R.retweets_by_state(posts), "state", "retweets"),
               heatmap_json(R.geo_heatmap(posts))):
        for r in df.collect():
            json.loads(r.value)
    first = json.loads(series_json(R.daily_posts(posts), "day", "n_posts").first().value)
    assert isinstance(first["value"][0], str) and isinstance(first["value"][1], int)
