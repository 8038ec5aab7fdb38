"""Declared schemas of the post tables.

Every reader binds columns by name to these schemas instead of inferring
types, so a malformed file fails loudly rather than silently changing a type.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 18 columns of the clean post table, in the order of its headerless CSV form.
CLEAN_COLUMNS = [
    "created_at", "tweet_id", "likes", "retweet_count", "source", "user_id",
    "user_name", "user_screen_name", "user_join_date", "user_followers_count",
    "lat", "lng", "city", "country", "continent", "state",
    "tweet_tokenize", "user_tokenize",
]

COLUMN_TYPES = {
    "created_at": T.TimestampNTZType(),
    "tweet_id": T.LongType(),
    "tweet": T.StringType(),
    "likes": T.DoubleType(),
    "retweet_count": T.DoubleType(),
    "source": T.StringType(),
    "user_id": T.LongType(),
    "user_name": T.StringType(),
    "user_screen_name": T.StringType(),
    "user_description": T.StringType(),
    "user_join_date": T.TimestampNTZType(),
    "user_followers_count": T.DoubleType(),
    "user_location": T.StringType(),
    "lat": T.DoubleType(),
    "lng": T.DoubleType(),
    "city": T.StringType(),
    "country": T.StringType(),
    "continent": T.StringType(),
    "state": T.StringType(),
    "state_code": T.StringType(),
    "collected_at": T.TimestampNTZType(),
    "feed_id": T.IntegerType(),
    "line_no": T.LongType(),
    "tweet_tokenize": T.ArrayType(T.StringType()),
    "user_tokenize": T.ArrayType(T.StringType()),
}

# Raw export lines as merged from all hashtag exports, in their stored order.
RAW_COLUMNS = [
    "created_at", "tweet_id", "tweet", "likes", "retweet_count", "source",
    "user_id", "user_name", "user_screen_name", "user_description",
    "user_join_date", "user_followers_count", "user_location", "lat", "lng",
    "city", "country", "continent", "state", "state_code", "collected_at",
    "feed_id", "line_no",
]

# Columns of one export file itself (the file id and line number come from the load).
EXPORT_COLUMNS = RAW_COLUMNS[:-2]


def struct_of(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, COLUMN_TYPES[c], True) for c in columns])


CLEAN_SCHEMA = struct_of(CLEAN_COLUMNS)
RAW_SCHEMA = struct_of(RAW_COLUMNS)

FEEDS_SCHEMA = T.StructType([
    T.StructField("feed_id", T.IntegerType(), True),
    T.StructField("hashtag", T.StringType(), True),
    T.StructField("file_path", T.StringType(), True),
    T.StructField("feed_rank", T.IntegerType(), True),
    T.StructField("exported_at", T.TimestampNTZType(), True),
])

STOP_WORDS_SCHEMA = T.StructType([
    T.StructField("word", T.StringType(), True),
    T.StructField("lang", T.StringType(), True),
])

COUNTS_SCHEMA = "key string, n bigint"

TABLE_SCHEMAS = {
    "feed_posts": RAW_SCHEMA,
    "posts": CLEAN_SCHEMA,
    "feeds": FEEDS_SCHEMA,
    "stop_words": STOP_WORDS_SCHEMA,
}
