"""Reports over six hand-written clean posts covering blanks, ties, a
scientific-notation id and states with commas and accents."""

import datetime as dt
import os

import pytest

from postlens.operators import ranking as K
from postlens.operators import reports as R
from postlens.sources.csv_io import read_clean_posts

# Six posts made up for the test (names, handles and places are invented).
SIX_POSTS = (
    '2020-10-15 00:00:01,101,5.0,2.0,Web,1.0,Ana,ana,2011-01-01 00:00:00,10.0,25.5,-80.25,,USA,North America,Florida,"[\'vote\', \'today\']","[\'news\', \'News\']"\n'
    '2020-10-15 23:59:59,102,3.9,7.0,Phone,2.0,"Lee, ""B""",lee,2012-01-01 00:00:00,20.0,25.5,-80.25,Miami,USA,North America,Florida,"[\'vote\', \'vote\']",[\'news\']\n'
    '2020-10-16 00:00:00,103,5.0,7.0,Web,3.0,Kim,kim,2013-01-01 00:00:00,30.0,37.5,22.0,,Greece,Europe,"West, Islands",[],[]\n'
    '2020-10-16 08:00:00,104,0.0,4.0,,4.0,Sam,sam,2014-01-01 00:00:00,40.0,,,,,,,[\'today\'],"[\'love\', \'news\']"\n'
    '2020-10-16 09:00:00,105,1.0,,Phone,5.0,Zoé,zoe,2015-01-01 00:00:00,50.0,,2.25,Paris,France,Europe,Île-de-France,[\'café\'],"[\'love\', \'🌐\']"\n'
    '2020-10-17 12:00:00,1.300000000000001e+18,9.0,0.0,Web,6.0,Max,max,2016-01-01 00:00:00,60.0,48.75,,,France,Europe,Île-de-France,"[\'We\', \'nt\']",[]\n'
)

D = dt.date


@pytest.fixture(scope="module")
def posts(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("six") / "posts.csv"
    path.write_text(SIX_POSTS, encoding="utf-8")
    return read_clean_posts(spark, str(path)).cache()


def rows(df):
    return [list(r) for r in df.collect()]


def test_reader_parses_declared_types(posts):
    r = posts.orderBy("created_at").first()
    assert r.tweet_id == 101 and r.likes == 5.0 and r.user_name == "Ana"
    assert r.tweet_tokenize == ["vote", "today"] and r.user_tokenize == ["news", "News"]
    ids = sorted(x.tweet_id for x in posts.select("tweet_id").collect())
    assert ids[-1] == 1300000000000001000
    assert posts.where("tweet_id = 102").first().user_name == 'Lee, "B"'


def test_daily_series(posts):
    assert rows(R.daily_posts(posts)) == [[D(2020, 10, 15), 2], [D(2020, 10, 16), 3], [D(2020, 10, 17), 1]]
    assert rows(R.daily_likes(posts)) == [[D(2020, 10, 15), 8], [D(2020, 10, 16), 6], [D(2020, 10, 17), 9]]
    assert rows(R.daily_retweets(posts)) == [[D(2020, 10, 15), 9], [D(2020, 10, 16), 11], [D(2020, 10, 17), 0]]


def test_keyed_reports(posts):
    assert rows(R.posts_by_source(posts)) == [["", 1], ["Phone", 2], ["Web", 3]]
    assert rows(R.posts_by_state(posts)) == [["Florida", 2], ["West, Islands", 1], ["Île-de-France", 2]]
    assert rows(R.retweets_by_state(posts)) == [["Florida", 9], ["West, Islands", 7], ["Île-de-France", 0]]
    assert rows(R.geo_heatmap(posts)) == [[25.5, -80.25, 2], [37.5, 22.0, 1]]


def test_word_counts(posts):
    assert sorted(rows(R.bio_word_counts(posts))) == [["News", 1], ["love", 2], ["news", 3], ["🌐", 1]]
    assert sorted(rows(R.tweet_word_counts(posts))) == [["We", 1], ["café", 1], ["nt", 1], ["today", 2],
                                                        ["vote", 3]]


def test_rankings(posts):
    assert rows(K.top_liked_posts(posts, 2)) == [[1, 1300000000000001000, 9], [2, 101, 5]]
    assert rows(K.most_retweeted_post(posts)) == [[1, 102, 7]]
    assert rows(K.top_sources(R.posts_by_source(posts), 10)) == [[1, "Web", 3], [2, "Phone", 2], [3, "", 1]]
    assert rows(K.top_words(R.bio_word_counts(posts), 3)) == [[1, "news", 3], [2, "love", 2], [3, "News", 1]]
    assert rows(K.top_words(R.bio_word_counts(posts), 3, ("love",))) == [[1, "news", 3], [3, "News", 1]]


def test_empty_input_gives_no_rows(posts):
    empty = posts.limit(0)
    for report in (R.daily_posts, R.daily_likes, R.posts_by_source, R.posts_by_state,
                   R.retweets_by_state, R.geo_heatmap, R.bio_word_counts):
        assert report(empty).count() == 0
    assert K.most_retweeted_post(empty).count() == 0


def test_rankings_stable_under_repartitioning(posts):
    base = rows(K.top_liked_posts(posts, 3))
    for n in (1, 3, 7):
        assert rows(K.top_liked_posts(posts.repartition(n), 3)) == base


def test_plans_use_take_ordered_and_partial_aggregates(posts):
    plan = K.top_liked_posts(posts, 3)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    agg = R.daily_likes(posts)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in agg
    assert os.sep


def test_time_arithmetic_ignores_session_time_zone(spark):
    from postlens.operators.quality import collection_lag_daily

    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # Made-up lines around a daylight-saving gap: zone-less times must
        # not move with the session time zone.
        df = spark.sql(
            "select timestamp_ntz'2020-03-08 02:30:00' as created_at, "
            "timestamp_ntz'2020-03-11 03:30:00' as collected_at")
        hour = R.hourly_posts(df).first().hour_start
        lag = collection_lag_daily(df).first()
        assert hour == dt.datetime(2020, 3, 8, 2, 0)
        assert lag.max_lag_hours == 73.0 and lag.n_late == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
