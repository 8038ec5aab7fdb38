"""Data-quality reports on made-up lines covering cases the stored tables do
not: an export without lines, Unicode white space, differing repeated lines."""

import datetime as dt

import pytest

from postlens.operators import quality as Q
from postlens.schema import FEEDS_SCHEMA, RAW_COLUMNS, RAW_SCHEMA

T0 = dt.datetime(2020, 11, 1)


def line(**values):
    row = dict.fromkeys(RAW_COLUMNS)
    row.update(collected_at=T0, **values)
    return tuple(row[c] for c in RAW_COLUMNS)


@pytest.fixture()
def data(spark):
    # Made-up lines: export 3 has none; line (1, 2) is loaded twice with
    # different likes; sources hold a no-break space and an ideographic space.
    rows = [
        line(tweet_id=1, feed_id=1, line_no=2, source="\u00a0", created_at=T0),
        line(tweet_id=2, feed_id=1, line_no=3, source="\u3000 ", likes=1.0),
        line(tweet_id=2, feed_id=1, line_no=3, source="\u3000 ", likes=1.0),
        line(tweet_id=1, feed_id=2, line_no=2, source="x", likes=-1.0),
        line(tweet_id=None, feed_id=2, line_no=3, source="", likes=2.0),
        line(tweet_id=3, feed_id=2, line_no=4, likes=5.0),
        line(tweet_id=3, feed_id=2, line_no=4, likes=6.0),
    ]
    lines = spark.createDataFrame(rows, RAW_SCHEMA)
    feeds = spark.createDataFrame([(1, "a", "a.csv", 1, T0), (2, "b", "b.csv", 2, T0),
                                   (3, "c", "c.csv", 3, T0)], FEEDS_SCHEMA)
    return lines, feeds


def test_feed_summary_reports_empty_exports(data):
    lines, feeds = data
    got = {r.feed_id: (r.n_lines, r.n_posts, r.n_repeated_lines, r.n_null_ids)
           for r in Q.feed_summary(lines, feeds).collect()}
    assert got == {1: (3, 2, 1, 0), 2: (4, 2, 1, 1), 3: (0, 0, 0, 0)}


def test_feed_overlap_lists_every_pair(data):
    lines, feeds = data
    got = {(r.feed_a, r.feed_b): r.n_shared for r in Q.feed_overlap(lines, feeds).collect()}
    assert got == {(1, 2): 1, (1, 3): 0, (2, 3): 0}


def test_blank_values_include_unicode_white_space(data):
    lines, _ = data
    got = {r.column_name: (r.n_rows, r.n_null, r.n_blank) for r in Q.column_null_report(lines).collect()}
    assert got["source"] == (7, 2, 4)
    assert got["likes"] == (7, 1, None)
    assert len(got) == 23


def test_repeated_lines_flag_differences(data):
    lines, _ = data
    got = {(r.feed_id, r.line_no): (r.copies, r.identical)
           for r in Q.duplicate_lines_report(lines).collect()}
    assert got == {(1, 3): (2, True), (2, 4): (2, False)}


def test_validation_reasons(data):
    lines, _ = data
    got = {(r.feed_id, r.line_no, r.reason) for r in Q.validate_feed_rows(lines).collect()}
    assert (2, 2, "bad_likes") in got and (2, 3, "missing_id") in got
    assert (1, 2, "missing_created_at") not in got
    assert (1, 3, "missing_created_at") in got


def test_copies_with_a_value_in_another_column_differ(spark):
    rows = [line(feed_id=1, line_no=2, city="Lima"), line(feed_id=1, line_no=2, country="Lima"),
            line(feed_id=1, line_no=3, city="Lima"), line(feed_id=1, line_no=3, city="Lima")]
    got = Q.duplicate_lines_report(spark.createDataFrame(rows, RAW_SCHEMA)).collect()
    assert {(r.line_no, r.copies, r.identical) for r in got} == {(2, 2, False), (3, 2, True)}
