"""Bucket and window boundaries on made-up clean posts."""

import datetime as dt

from postlens.operators import reports as R
from postlens.schema import CLEAN_COLUMNS, CLEAN_SCHEMA

T0 = dt.datetime(2020, 11, 1, 12, 0)


def posts(spark, rows):
    out = []
    for i, values in enumerate(rows):
        row = dict.fromkeys(CLEAN_COLUMNS)
        row.update(tweet_id=i + 1, created_at=T0, **values)
        out.append(tuple(row[c] for c in CLEAN_COLUMNS))
    return spark.createDataFrame(out, CLEAN_SCHEMA)


def test_likes_histogram_buckets(spark):
    # Made-up like counts at and around the bucket bounds.
    likes = [0.0, 0.9, 1.0, 9.9, 10.0, 99.0, 100.0, 999.0, 1000.0, -1.0, -0.5, None, 3.9]
    got = {(r.bucket_low, r.bucket_high): r.n_posts
           for r in R.likes_histogram(posts(spark, [{"likes": v} for v in likes])).collect()}
    assert got == {(0, 1): 3, (1, 10): 3, (10, 100): 2, (100, 1000): 2, (1000, 10000): 1,
                   (None, 0): 1, (None, None): 1}


def test_follower_tiers(spark):
    # Made-up follower counts at and around the tier bounds.
    counts = [0.0, 99.9, 100.0, 999.5, 1000.0, 9999.0, 10000.0, 99999.9, 100000.0, -1.0, None]
    got = {r.tier: r.n_posts for r in R.follower_tier_engagement(
        posts(spark, [{"user_followers_count": v} for v in counts])).collect()}
    assert got == {"<100": 2, "100-999": 2, "1000-9999": 2, "10000-99999": 2, "100000+": 1,
                   "unknown": 2}


def test_new_account_window(spark):
    # Made-up join dates: exactly 30 days before is not new; a join after the
    # post is not new either.
    joins = [T0 - dt.timedelta(days=30), T0 - dt.timedelta(days=30) + dt.timedelta(microseconds=1),
             T0, T0 + dt.timedelta(seconds=1), None]
    row = R.new_account_share(posts(spark, [{"user_join_date": j} for j in joins])).first()
    assert (row.n_posts, row.n_new_account_posts) == (5, 2)
    assert row.share_new == 0.4
