"""CSV interchange: raw exports, count files and the clean-table CSV."""

import csv
import glob
import io
import os

import pytest
from pyspark.sql import functions as F

from postlens.operators.prepare import dedup_posts, tokenize_lines
from postlens.sources.export import json_array
from tests.oracle import same_rows
from postlens.sources.csv_io import (read_clean_posts, read_counts, read_raw_posts,
                                     write_clean_posts, write_counts, write_raw_posts)

# Two made-up exports narrowed to three columns; the second repeats its header
# inside the file, as a merged file does.
FEED_A = 'tweet_id,tweet,likes\n1,"two\nlines, ""q""",1.0\n2,bare\rcr,2.0\n3,"end\\",3.0\n1,dup,9.0\n'
FEED_B = 'tweet_id,tweet,likes\n2,later,7.0\ntweet_id,tweet,likes\n4,,4.0\n'


@pytest.fixture()
def feeds_dir(scratch):
    for name, text in (("a.csv", FEED_A), ("b.csv", FEED_B)):
        with open(os.path.join(scratch, name), "w", encoding="utf-8", newline="") as f:
            f.write(text)
    return scratch


def test_raw_exports_merge_and_keep_first(spark, feeds_dir):
    a = read_raw_posts(spark, os.path.join(feeds_dir, "a.csv")).withColumn("feed_id", F.lit(1))
    b = read_raw_posts(spark, os.path.join(feeds_dir, "b.csv")).withColumn("feed_id", F.lit(2))
    lines = a.unionByName(b)
    assert lines.count() == 6
    feeds = spark.createDataFrame([(1, "a", "a.csv", 1), (2, "b", "b.csv", 2)],
                                  "feed_id int, hashtag string, file_path string, feed_rank int")
    first = dedup_posts(lines.drop("file_path"), feeds)
    got = {r.tweet_id: (r.likes, r.tweet) for r in first.collect()}
    assert got == {1: (1.0, 'two\nlines, "q"'), 2: (2.0, "bare\rcr"), 3: (3.0, "end\\"), 4: (4.0, None)}
    stop = spark.createDataFrame([("the", "en")], "word string, lang string")
    toks = {r.line_no: r.tweet_tokens for r in tokenize_lines(
        lines.where("feed_id = 2").drop("file_path"), stop).collect()}
    assert toks[4] == []


def test_count_file_round_trip_keeps_awkward_keys(spark, scratch):
    keys = ["", " Postwave Web", "postwave web", 'say "hi"', "tab\there", "new\nline", "comma,s",
            "car\rriage", "back\\slash", "  "]
    df = spark.createDataFrame([(k, i + 1) for i, k in enumerate(keys)], "source string, n_posts bigint")
    path = os.path.join(scratch, "counts")
    write_counts(df, "source", "n_posts", path)
    back = read_counts(spark, path, "source", "n_posts")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_clean_csv_round_trip(spark, sf_small, scratch):
    posts = spark.read.parquet(f"{sf_small}/posts.parquet")
    path = os.path.join(scratch, "clean")
    write_clean_posts(posts, path)
    back = read_clean_posts(spark, path)
    cols = ["tweet_id", "created_at", "likes", "source", "user_name", "state", "lat",
            "tweet_tokenize", "user_tokenize"]
    assert same_rows(back.select(*cols), posts.select(*cols))


def test_writers_refuse_existing_output(spark, scratch):
    df = spark.createDataFrame([("x", 1)], "source string, n_posts bigint")
    path = os.path.join(scratch, "once")
    write_counts(df, "source", "n_posts", path)
    with pytest.raises(Exception):
        write_counts(df, "source", "n_posts", path)


def test_merged_csv_appends_only_when_asked(spark, sf_small, scratch):
    lines = spark.read.parquet(f"{sf_small}/feed_posts.parquet").limit(5)
    path = os.path.join(scratch, "merged")
    write_raw_posts(lines, path)
    with pytest.raises(Exception):
        write_raw_posts(lines, path)
    write_raw_posts(lines, path, "append")
    back = spark.read.options(header=True, multiLine=True, escape='"').csv(path)
    assert back.count() == 10


def test_prepare_from_csv_exports_equals_prepare_from_table(spark, odd_dir, scratch):
    from postlens.operators.prepare import prepare_posts
    from postlens.plans.cleaning import prepare_posts_from_exports
    from postlens.schema import CLEAN_COLUMNS
    from postlens.sources.csv_io import write_exports
    from postlens.sources.tables import read_feed_posts, read_feeds, read_stop_words

    lines, feeds = read_feed_posts(spark, odd_dir), read_feeds(spark, odd_dir)
    exports = os.path.join(scratch, "exports")
    write_exports(lines, feeds, exports)
    got = prepare_posts_from_exports(spark, exports, odd_dir, os.path.join(scratch, "out"))
    exp = prepare_posts(lines, feeds, read_stop_words(spark, odd_dir))
    assert same_rows(got.select(*CLEAN_COLUMNS), exp.select(*CLEAN_COLUMNS))


def test_carriage_return_in_the_first_key_survives(spark, scratch):
    rows = [("a\rb", 1), ("c\r\nd", 2), ("e", 3)]
    write_counts(spark.createDataFrame(rows, "key string, n long").coalesce(1), "key", "n", f"{scratch}/counts")
    assert sorted(tuple(r) for r in read_counts(spark, f"{scratch}/counts").collect()) == rows


def test_null_text_stays_in_the_json_array(spark):
    df = spark.createDataFrame([(1, None, 5)], "rank int, tweet string, likes int")
    assert json_array(df, "rank", ["tweet", "likes"]).first()[0] == '[{"tweet":null,"likes":5}]'


def test_author_ids_written_as_floats_are_kept(spark, scratch):
    with open(f"{scratch}/feed.csv", "w") as f:
        f.write("tweet_id,tweet,user_id\n1,made up,360666534.0\n")
    assert read_raw_posts(spark, f"{scratch}/feed.csv").first().user_id == 360666534


def test_merging_again_adds_lines_only_when_asked(spark, sf_small, scratch):
    from postlens.plans.cleaning import merge_feed_exports_job

    n = merge_feed_exports_job(spark, sf_small, out_dir=scratch).count()
    with pytest.raises(FileExistsError):
        merge_feed_exports_job(spark, sf_small, out_dir=scratch)
    assert spark.read.parquet(f"{scratch}/table").count() == n
    assert merge_feed_exports_job(spark, sf_small, append=True, out_dir=scratch).count() == 2 * n
    merged = "".join(open(f, encoding="utf-8", newline="").read() for f in sorted(glob.glob(f"{scratch}/merged_csv/part-*")))
    rows = list(csv.reader(io.StringIO(merged, newline="")))
    headers = [i for i, r in enumerate(rows) if r[0] == "created_at"]
    assert headers == [0] and len(rows) == 2 * n + 1


def test_posts_with_unreadable_ids_stay_apart(spark, scratch):
    from postlens.operators.prepare import prepare_exported_posts

    with open(f"{scratch}/feed.csv", "w") as f:
        f.write("tweet_id,tweet,source\nabc,made up,\nabd,also made up,web\nabc,a later copy,web\n,no id,web\n,none,web\n5,five,web\n")
    lines = read_raw_posts(spark, f"{scratch}/feed.csv").withColumn("feed_id", F.lit(1)).drop("file_path")
    feeds = spark.createDataFrame([(1, "feed.csv", 1)], "feed_id int, file_path string, feed_rank int")
    stop = spark.createDataFrame([("up", "en")], "word string, lang string")
    got = {r.raw_id: (r.tweet_id, r.source, r.tweet_tokenize) for r in prepare_exported_posts(lines, feeds, stop).collect()}
    assert got == {"abc": (None, None, ["made"]), "abd": (None, "web", ["also", "made"]), None: (None, "web", ["no", "id"]),
                   "5": (5, "web", ["five"])}
