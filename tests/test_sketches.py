"""Approximate reports stay inside their error bounds against exact answers."""

import os

import pytest
from pyspark.sql import functions as F

from postlens.operators import reports as R
from postlens.operators import sketches as S
from postlens.sources.tables import read_posts


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def posts(spark, data_root, request):
    return read_posts(spark, os.path.join(data_root, request.param)).cache()


def test_distinct_authors_within_five_percent(posts):
    exact = {r.day: r.n_authors for r in R.daily_distinct_authors(posts).collect()}
    est = {r.day: r.n_authors_est for r in S.approx_daily_authors(posts).collect()}
    assert set(exact) == set(est)
    for day, n in exact.items():
        assert abs(est[day] - n) <= 0.05 * n


def test_distinct_words_within_five_percent(posts):
    est = {r.column_name: r.n_distinct_est for r in S.approx_distinct_words(posts).collect()}
    for column in ("tweet_tokenize", "user_tokenize"):
        exact = posts.select(F.explode(column).alias("w")).distinct().count()
        assert abs(est[column] - exact) <= 0.05 * exact


def test_quantiles_within_rank_error(posts):
    values = {}
    for r in (posts.select(F.to_date("created_at").alias("day"),
                           F.col("likes").try_cast("long").alias("v"))
              .where("v is not null").collect()):
        values.setdefault(r.day, []).append(r.v)
    for r in S.approx_daily_likes_quantiles(posts).collect():
        vs = sorted(values[r.day])
        n = len(vs)
        assert r.n_values == n
        for p, got in ((0.5, r.median_likes), (0.9, r.p90_likes)):
            positions = [i + 1 for i, v in enumerate(vs) if v == got]
            assert positions, "value must occur that day"
            assert min(abs(i - p * n) for i in positions) <= 0.01 * n + 1


def test_exact_quantiles_follow_definition(posts):
    values = {}
    for r in (posts.select(F.to_date("created_at").alias("day"),
                           F.col("likes").try_cast("long").alias("v"))
              .where("v is not null").collect()):
        values.setdefault(r.day, []).append(r.v)
    for r in S.daily_likes_quantiles(posts).collect():
        vs = sorted(values[r.day])
        n = len(vs)
        assert r.median_likes == next(v for i, v in enumerate(vs, 1) if 2 * i >= n)
        assert r.p90_likes == next(v for i, v in enumerate(vs, 1) if 10 * i >= 9 * n)
        assert r.max_likes == vs[-1]


def test_frequent_bio_words_bounds(posts):
    exact = {r.word: r.n for r in R.bio_word_counts(posts).collect()}
    total = sum(exact.values())
    got = {r.word: r.n_est for r in S.approx_top_bio_words(posts).collect()}
    for w, n in exact.items():
        if n >= 0.005 * total:
            assert w in got
    for w, est in got.items():
        assert exact[w] >= 0.0025 * total
        assert abs(est - exact[w]) <= 0.01 * exact[w]
