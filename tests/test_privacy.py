"""Shareable posts and deletion requests against plain versions, on stored and made-up rows."""

from collections import Counter, defaultdict

import pytest

from postlens.operators import privacy as P
from postlens.plans import privacy as J
from postlens.sources.tables import read_feed_posts, read_posts
from tests.oracle import same_rows


def plain_places(rows, least):
    """The places of (user_id, place) rows after coarsening; None for rows left out."""
    places = [list(p) for _, p in rows]
    for part in range(5):
        authors = defaultdict(set)
        for (user, _), place in zip(rows, places):
            authors[tuple(place)].add(user)
        few = [len(authors[tuple(p)] - {None}) < least for p in places]
        if part == 4:
            return [None if f else tuple(p) for f, p in zip(few, places)]
        for f, place in zip(few, places):
            if f:
                place[part] = None


@pytest.mark.parametrize("tables", ["sf_small", "odd_dir"])
def test_shareable_posts_match_plain_coarsening(spark, request, tables):
    posts = read_posts(spark, request.getfixturevalue(tables))
    rows = posts.select("user_id", "likes", "source", *P.PLACE).collect()
    expected = plain_places([(r.user_id, r[3:]) for r in rows], 10)
    got = J.shareable_posts_job(spark, request.getfixturevalue(tables), "made-up secret").collect()
    assert Counter(str((r.likes, r.source, *r[5:])) for r in got) == Counter(
        str((r.likes, r.source, *p)) for r, p in zip(rows, expected) if p)
    shared = defaultdict(set)
    for r in got:
        shared[r[5:]].add(r.author_code)
    assert all(len(codes - {None}) >= 10 for codes in shared.values())


def test_author_codes_depend_on_the_secret(spark):
    posts = spark.createDataFrame([(u, None, 1.0, 2.0, "app", "a", "b", "c", "d") for u in [None, *range(12), 3]],
                                  "user_id long, created_at timestamp_ntz, likes double, retweet_count double, source string, "
                                  "city string, state string, country string, continent string")
    one, other = ([r.author_code for r in P.shareable_posts(posts, s).collect()] for s in ("made up", "another"))
    assert len(one) == 14 and len(set(one)) == 13 and set(one) & set(other) == {None}
    assert P.shareable_posts(posts.limit(0), "made up").count() == 0


def test_mentions_of_erased_accounts_are_masked(spark, sf_small, scratch):
    """Made-up texts beside the stored tables."""
    lines = spark.createDataFrame([(1, 1, "@Ann, @ann_b @ANN@ann @ x@ann", None), (1, 2, None, "by @bob"), (1, 3, "ann @anna", "")],
                                  "feed_id int, line_no long, tweet string, user_description string")
    masked = P.mask_mentions(lines, spark.createDataFrame([("ann",), ("bob",)], "handle string")).orderBy("line_no").collect()
    assert [tuple(r)[2:] for r in masked] == [("@removed, @ann_b @removed@removed @ x@removed", None, 4), (None, "by @removed", 1),
                                              ("ann @anna", "", 0)]
    closed = read_feed_posts(spark, sf_small).where("user_id % 3 = 0").select("user_id")
    J.erase_accounts(spark, sf_small, closed, f"{scratch}/out")
    left = {n: spark.read.parquet(f"{scratch}/out/{n}") for n in ("feed_posts", "posts", "author_profiles", "handles")}
    gone = {r.user_id for r in closed.collect()}
    assert left["posts"].count() == sum(r.user_id not in gone for r in read_posts(spark, sf_small).select("user_id").collect())
    assert all(left[n].join(closed, "user_id", "left_semi").count() == 0 for n in ("feed_posts", "posts", "author_profiles"))
    again = P.mask_mentions(left["feed_posts"].drop("n_masked"), left["handles"])
    assert same_rows(again.select(*P.TEXTS), left["feed_posts"].select(*P.TEXTS))
