"""Campaign, history and place reports against their reference SQL and on made-up rows."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from postlens.operators import campaign_sql as Q
from postlens.operators import campaigns as C
from postlens.operators import history as H
from postlens.operators import names as N
from postlens.operators.places import fill_missing_states
from postlens.plans import campaigns as J
from postlens.sources.tables import read_feed_posts, read_feeds, read_posts
from tests.oracle import assert_same, same_rows

NAMES = ["trending_hashtags", "feed_keywords", "copied_text_spread", "leading_feed_by_state", "engagement_history",
         "compare_clean_tables", "fill_missing_states", "report_revisions", "profile_at_post", "camp_mentions",
         "unify_report_names"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("tables", ["sf_small", "odd_dir"])
def test_job_matches_reference(spark, request, name, tables):
    folder = request.getfixturevalue(tables)
    assert_same(getattr(J, name + "_job")(spark, folder), folder, getattr(Q, name.upper() + "_SQL"))


def test_extended_history_equals_a_rebuild(spark, sf_small):
    lines, feeds = read_feed_posts(spark, sf_small), read_feeds(spark, sf_small)
    late = F.pmod(F.xxhash64("tweet_id", "collected_at"), F.lit(3)) == 0
    old = H.observations(lines.where(~late), feeds)
    history, seen = H.extend_history(H.periods(old), old, H.observations(lines.where(late), feeds))
    whole = H.observations(lines, feeds)
    assert same_rows(history, H.periods(whole)) and same_rows(seen, whole)


def test_comparing_tables_both_ways(spark, sf_small):
    a = read_posts(spark, sf_small)
    b = a.where("tweet_id % 5 > 0").withColumn("likes", F.when(F.col("tweet_id") % 7 == 0, None).otherwise(F.col("likes")))
    assert H.compare_tables(a, a, "tweet_id").count() == 0
    there, back = H.compare_tables(a, b, "tweet_id"), H.compare_tables(b, a, "tweet_id")
    swapped = F.when(F.col("status") == "added", "removed").when(F.col("status") == "removed", "added").otherwise("changed")
    assert {r.status for r in there.collect()} == {"removed", "changed"}
    assert same_rows(back, there.withColumn("status", swapped))


def test_nearest_place_at_the_poles_and_the_date_line(spark):
    """Made-up places, a third of them at one spot."""
    pick = random.Random(4)
    rows = [(i, 89.95, pick.uniform(-180, 180)) for i in range(40)] + [(i, 10.0, s * 179.99) for i in range(40, 60) for s in (1, -1)]
    rows += [(i, pick.uniform(-1, 1), pick.uniform(-1, 1)) for i in range(60, 300)] + [(300, 10.0, 0.0)] * 150
    rows += [(301, float("nan"), 1.0), (302, 91.0, 1.0), (303, None, 1.0), (304, 90.0, 5.0)]
    posts = [(n, lat, lng, pick.choice([None, "", "Ohio", "Utah"])) for n, (_, lat, lng) in enumerate(rows)]
    got = {r.tweet_id: r for r in fill_missing_states(
        spark.createDataFrame(posts, "tweet_id long, lat double, lng double, state string")).collect()}
    counts = {}
    for _, lat, lng, state in posts:
        if state and lat is not None and abs(lat) <= 90:
            counts.setdefault((lat, lng), {}).setdefault(state, []).append(1)
    places = {p: min(c, key=lambda s: (-len(c[s]), s)) for p, c in counts.items()}

    def km(a, b, c, d):
        a, b, c, d = map(math.radians, (a, b, c, d))
        return 12742 * math.asin(min(1, math.sqrt(math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2)))

    assert len(got) == len(posts)
    for n, lat, lng, state in posts:
        near = [(round(km(lat, lng, *p), 9), p) for p in places] if not state and lat is not None and abs(lat) <= 90 else []
        best = min([x for x in near if x[0] <= 50], default=None)
        assert (got[n].state, got[n].filled) == ((places[best[1]], True) if best else (state, False))
        assert best is None or abs(got[n].distance_km - best[0]) < 1e-6


@pytest.mark.parametrize("seed", [1, 2])
def test_copying_networks_equal_all_pairs(spark, seed):
    """Made-up posts: few texts, one of them in a third of all posts, many at the same hour."""
    pick, start = random.Random(seed), dt.datetime(2020, 11, 1)
    rows = []
    for i in range(400):
        text = "everywhere" if i % 3 == 0 else f"text {pick.randint(0, 60)}"
        text += pick.choice(["", " @someone", "  https://example.org/a"])
        rows.append((i, pick.choice([None, *range(150)]), pick.choice([None, *[start + dt.timedelta(hours=h) for h in range(0, 900, 12)]]),
                     pick.choice([None, "", "@only", text, text, text, text]), 1, i))
    lines = spark.createDataFrame(rows, "tweet_id long, user_id long, created_at timestamp_ntz, tweet string, feed_id int, line_no long")
    feeds = spark.createDataFrame([(1, 1, "a.csv")], "feed_id int, feed_rank int, file_path string")
    posts = [(u, t, " ".join(w for w in (x or "").split() if w[0] != "@" and "://" not in w)) for _, u, t, x, *_ in rows]
    near, texts = {}, {}
    for u, t, x in posts:
        for v, s, y in posts:
            if x and x == y and None not in (u, v, t, s) and u != v and abs(t - s) <= dt.timedelta(hours=24):
                near.setdefault(u, set()).add(v)
                texts.setdefault(u, set()).add(x)
    expected = set()
    for u in near:
        network, edge = {u}, [u]
        while edge:
            edge = [w for v in edge for w in near[v] if w not in network and not network.add(w)]
        expected.add((u, min(network), len(network), len(texts[u])))
    got = C.copying_networks(C.copying_links(lines.unionByName(lines), feeds)).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_copying_networks_of_the_tables(spark, odd_dir):
    out = J.copying_networks_job(spark, odd_dir)
    assert out.where("n_accounts < 2 or n_texts < 1 or network_id > user_id").count() == 0


def test_unified_names_stay(spark, sf_small):
    once = J.unify_report_names_job(spark, sf_small)
    again = N.unify_names(once, N.renames(once))
    assert once.where("changed").count() > 0 and again.where("changed").count() == 0
