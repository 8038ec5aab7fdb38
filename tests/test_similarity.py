"""Near-duplicate pairs equal an all-pairs brute force on real and made-up posts."""

import itertools
import os
import random

import pytest

from postlens.operators.similarity import candidates, near_duplicate_posts, word_sets
from postlens.sources.tables import read_posts


def brute(rows, t=0.8, min_words=5):
    sets = {i: set(ws) for i, ws in rows if ws is not None and len(set(ws)) >= min_words}
    out = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        inter = len(sets[a] & sets[b])
        union = len(sets[a] | sets[b])
        if inter * 5 >= union * 4:
            out[(a, b)] = inter / union
    return out


def check(spark, df):
    rows = [(r.tweet_id, r.tweet_tokenize) for r in df.collect()]
    got = {(r.tweet_id_a, r.tweet_id_b): r.similarity for r in near_duplicate_posts(df).collect()}
    exp = brute(rows)
    assert set(got) == set(exp)
    for k, v in exp.items():
        assert abs(got[k] - v) < 1e-12


def test_made_up_posts(spark):
    base = ["w1", "w2", "w3", "w4", "w5", "w6", "w7", "w8", "w9", "w10"]
    rows = [
        (1, base), (2, base + ["extra"]), (3, base[:8] + ["x", "y"]), (4, base[:4]),
        (5, base + base), (6, None), (7, []), (8, ["a", "b", "c", "d", "e"]),
        (9, ["a", "b", "c", "d", "e", "f"]), (10, ["a", "b", "c", "d", "e", "f", "g", "h"]),
    ]
    check(spark, spark.createDataFrame(rows, "tweet_id bigint, tweet_tokenize array<string>"))


def test_small_tables(spark, data_root):
    for name in ("sf0.001", "odd"):
        check(spark, read_posts(spark, os.path.join(data_root, name)))


def test_random_edits(spark):
    """Made-up sets of few words, so that many pairs lie just above or below the limit."""
    pick = random.Random(5)
    rows, words = [], [f"w{i}" for i in range(30)]
    for i in range(400):
        base = pick.choice(rows)[1] if rows and pick.random() < 0.7 else pick.sample(words, pick.randint(5, 24))
        kept = [w for w in base if pick.random() > 0.06]
        rows.append((i, kept + pick.sample(words, pick.randint(0, 2))))
    check(spark, spark.createDataFrame(rows, "tweet_id bigint, tweet_tokenize array<string>"))


def test_long_and_short_sets(spark):
    """Made-up sets around the length from which runs of neighbours are compared."""
    pick = random.Random(6)
    rows, words = [], [f"w{i}" for i in range(150)]
    for i in range(300):
        base = pick.choice(rows)[1] if rows and pick.random() < 0.8 else pick.sample(words, pick.randint(30, 70))
        rows.append((i, [w for w in base if pick.random() > 0.07] + pick.sample(words, pick.randint(0, 5))))
    check(spark, spark.createDataFrame(rows, "tweet_id bigint, tweet_tokenize array<string>"))


def test_common_words_make_few_candidates(spark):
    """Made-up posts of the same common words, each with rarer words of its own, are hardly ever compared."""
    pick = random.Random(7)
    common, rare = [f"c{i}" for i in range(12)], [f"r{i}" for i in range(400)]
    rows = [(i, pick.sample(common, 7) + pick.sample(rare, 4)) for i in range(2000)]
    posts = spark.createDataFrame(rows, "tweet_id bigint, tweet_tokenize array<string>")
    assert candidates(word_sets(posts, 5), 0.8, 5).count() < 1000


def test_sets_too_small_for_the_threshold(spark):
    posts = spark.createDataFrame([], "tweet_id bigint, tweet_tokenize array<string>")
    assert near_duplicate_posts(posts).count() == 0
    with pytest.raises(ValueError):
        near_duplicate_posts(posts, threshold=0.6)
