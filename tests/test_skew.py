"""Keep-first and latest-value logic on made-up lines where one post id and
one author hold most rows, spread over many partitions."""

import datetime as dt

from pyspark.sql import functions as F

from postlens.operators.maintenance import author_profiles_latest
from postlens.operators.prepare import dedup_posts
from postlens.schema import FEEDS_SCHEMA, RAW_COLUMNS, RAW_SCHEMA

T0 = dt.datetime(2020, 11, 1)


def test_hot_keys(spark):
    rows = []
    for i in range(20_000):
        row = dict.fromkeys(RAW_COLUMNS)
        # Made-up lines: post 1 and author 42 are hot; every 7th line has no id.
        row.update(tweet_id=None if i % 7 == 0 else (1 if i % 3 else 1000 + i),
                   user_id=42 if i % 4 else 1000 + i, feed_id=1 + i % 2, line_no=20_000 - i,
                   collected_at=T0 + dt.timedelta(seconds=i), user_name=f"name{i}")
        rows.append(tuple(row[c] for c in RAW_COLUMNS))
    lines = spark.createDataFrame(rows, RAW_SCHEMA).repartition(16)
    feeds = spark.createDataFrame([(1, "a", "a.csv", 1, T0), (2, "b", "b.csv", 2, T0)], FEEDS_SCHEMA)

    first = {r.tweet_id: r.line_no for r in dedup_posts(lines, feeds).collect()}
    hot = [r for r in rows if r[1] == 1]
    exp_hot = min((r[RAW_COLUMNS.index("feed_id")], r[RAW_COLUMNS.index("line_no")]) for r in hot)
    assert first[1] == exp_hot[1]
    nulls = [r for r in rows if r[1] is None]
    assert first[None] == min((r[21], r[22]) for r in nulls)[1]
    assert len(first) == len({r[1] for r in rows})

    prof = author_profiles_latest(lines, feeds).where(F.col("user_id") == 42).first()
    hot_author = [r for r in rows if r[RAW_COLUMNS.index("user_id")] == 42]
    latest = max(hot_author, key=lambda r: r[RAW_COLUMNS.index("collected_at")])
    assert prof.n_lines == len(hot_author)
    assert prof.user_name == latest[RAW_COLUMNS.index("user_name")]
