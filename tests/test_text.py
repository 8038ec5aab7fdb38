import pytest
from pyspark.sql import functions as F

from postlens.functions.text import decode_tokens, encode_tokens, hashtags, mentions, tokenize

STOP = "a and by do for i in is it m of on s t the this to we with y".split()

# Texts made up for the test, one per tokenizer rule and edge case.
CASES = [
    ("We don't vote, we VOTE!", ["We", "nt", "vote", "VOTE"]),
    ("#Plan2024 @city_hall https://t.co/Ab12", ["Plan2024", "cityhall", "https", "tcoAb12"]),
    ("U.S. well-known 1,000 at 10:30", ["US", "wellknown", "1000", "at", "1030"]),
    ("café ⬇️ 🌐news", ["café", "⬇️", "🌐news"]),
    ("I’m here", ["I", "’", "here"]),
    ("salt &amp; pepper", ["salt", "amp", "pepper"]),
    ("go go...go--go", ["go", "go", "go", "go"]),
    ("the !!!", []),
    (None, []),
    ("It's. JOHN'S end's", ["It", "JOHN", "S", "end"]),
    ("a,,b x:z 3:4 «quoted»", ["b", "x", "z", "34", "«", "quoted", "»"]),
    ("tab\there　ideographic nbsp", ["tab", "here", "ideographic", "nbsp"]),
]


@pytest.mark.parametrize("text,expected", CASES)
def test_tokenize_rules(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(tokenize("t", STOP).alias("k")).first().k == expected


def test_stop_words_are_exact_and_case_sensitive(spark):
    df = spark.createDataFrame([("The the and and",)], "t string")
    got = df.select(tokenize("t", ["the", "and "]).alias("k")).first().k
    assert got == ["The", "and", "and"]


def test_hashtags_and_mentions(spark):
    df = spark.createDataFrame([("#Vote #vote #Día_1 #koteñ a#b @Ana_B @ana_b x@y.z #",)], "t string")
    row = df.select(hashtags("t").alias("h"), mentions("t").alias("m")).first()
    assert sorted(row.h) == sorted(["vote", "día_1", "koteñ", "b"])
    assert row.m == ["ana_b", "ana_b", "y"]


def test_hashtags_of_null_text_is_empty(spark):
    df = spark.createDataFrame([(None,)], "t string")
    row = df.select(hashtags("t").alias("h"), mentions("t").alias("m")).first()
    assert row.h == [] and row.m == []


def test_encode_decode_round_trip(spark):
    lists = [["vote", "today"], ["news"], [], None, ["🌐", "café", "a,b"]]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lists)], "i int, v array<string>")
    rows = df.select("i", encode_tokens("v").alias("e")).select(
        "i", "e", decode_tokens("e").alias("d")).orderBy("i").collect()
    assert [r.e for r in rows] == ["['vote', 'today']", "['news']", "[]", None, "['🌐', 'café', 'a,b']"]
    assert [r.d for r in rows] == lists


def test_tokenizer_plan_has_no_python(spark):
    df = spark.createDataFrame([("x y",)], "t string").select(tokenize("t", STOP).alias("k"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert F is not None


def test_long_stop_list_gives_the_same_tokens(spark, odd_dir):
    from postlens.operators.prepare import prepare_posts
    from postlens.sources.tables import read_feed_posts, read_feeds, read_stop_words

    lines, feeds, stop = read_feed_posts(spark, odd_dir), read_feeds(spark, odd_dir), read_stop_words(spark, odd_dir)
    unused = spark.range(3_000).select(F.concat(F.lit("unused word "), "id").alias("word"), F.lit("en").alias("lang"))

    def tokens(words):
        rows = prepare_posts(lines, feeds, words).select("tweet_id", "tweet_tokenize", "user_tokenize").collect()
        return {r.tweet_id: (r.tweet_tokenize, r.user_tokenize) for r in rows}

    short = tokens(stop)
    assert None in short and short[None] != ([], [])
    assert tokens(stop.select("word", "lang").unionByName(unused)) == short


def test_text_after_a_contraction_and_a_period_stays_joined(spark):
    df = spark.createDataFrame([("don't.Next it's, “we'll” go",)], "t string")
    assert df.select(tokenize("t")).first()[0] == ["do", "ntNext", "it", "s", "“", "we", "ll", "”", "go"]
