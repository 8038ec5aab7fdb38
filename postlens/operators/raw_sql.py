"""Reference SQL (DuckDB dialect) for the jobs over raw export lines, over
views named after the stored tables.  Tests compare the Spark jobs with it.

DuckDB's regular expressions have no look-around, so the tokenizer's colon
and contraction rules are written with a captured following character that
is put back; they split words exactly as the Spark rules do.
"""

from postlens.schema import RAW_COLUMNS

_RAW = ", ".join(RAW_COLUMNS)
_CLEAN_NO_TOKENS = ("created_at, tweet_id, likes, retweet_count, source, user_id, user_name, "
                    "user_screen_name, user_join_date, user_followers_count, lat, lng, city, "
                    "country, continent, state")

# One-row relation holding the English stop list as column _stop; tokenizing
# queries list it in their FROM clause.
STOP_LIST_SQL = ("(SELECT coalesce(list(DISTINCT word), CAST([] AS VARCHAR[])) AS _stop "
                 "FROM stop_words WHERE lang = 'en') AS _s")


def tokens_sql(col: str) -> str:
    """DuckDB expression tokenizing ``col`` under the tokenizer rules."""
    t = f"coalesce(CAST({col} AS VARCHAR), '')"
    t = rf"""regexp_replace({t}, '[;@#$%&?!*()\[\]{{}}<>"]|\.{{2,}}|--', ' ', 'g')"""
    t = rf"regexp_replace({t}, '[:,]+([^0-9]|$)', ' \1', 'g')"
    t = rf"regexp_replace({t}, '([«»“”‘’„])', ' \1 ', 'g')"
    t = rf"""regexp_replace({t}, '(?i)(n''t|''(?:s|m|d|ll|re|ve))([\t-\r .]|$)', ' \1\2', 'g')"""
    t = rf"regexp_replace({t}, '[!-/:-@\[-`{{-~]', '', 'g')"
    t = rf"regexp_split_to_array({t}, '[\t-\r\p{{Z}}]+')"
    return f"list_filter({t}, lambda w: w <> '' AND NOT list_contains(_stop, w))"


_HASHTAGS = r"list_distinct(list_transform(regexp_extract_all(coalesce(tweet, ''), '#([\p{L}\p{Nd}\p{M}_]+)', 1), lambda h: lower(h)))"
MENTIONS_SQL = r"list_transform(regexp_extract_all(coalesce(tweet, ''), '@([A-Za-z0-9_]+)', 1), lambda h: lower(h))"

# Every export line with its export's rank and file, numbered in merge order per post id.
_RANKED = """
SELECT f.*, d.feed_rank, d.file_path,
       row_number() OVER (PARTITION BY f.tweet_id
                          ORDER BY d.feed_rank NULLS LAST, d.file_path NULLS LAST, f.line_no) AS rn
FROM feed_posts f LEFT JOIN feeds d USING (feed_id)"""

DEDUP_FEED_POSTS_SQL = f"SELECT {_RAW} FROM ({_RANKED}) WHERE rn = 1"

MERGE_FEED_EXPORTS_SQL = f"""
SELECT {", ".join("f." + c for c in RAW_COLUMNS)}, d.feed_rank
FROM feed_posts f LEFT JOIN feeds d USING (feed_id)"""

TOKENIZE_TEXT_SQL = f"""
SELECT feed_id, line_no, {tokens_sql("tweet")} AS tweet_tokens,
       {tokens_sql("user_description")} AS bio_tokens
FROM (SELECT DISTINCT feed_id, line_no, tweet, user_description FROM feed_posts), {STOP_LIST_SQL}"""

PREPARE_POSTS_SQL = f"""
SELECT {_CLEAN_NO_TOKENS}, {tokens_sql("tweet")} AS tweet_tokenize,
       {tokens_sql("user_description")} AS user_tokenize
FROM ({_RANKED}), {STOP_LIST_SQL} WHERE rn = 1"""

UPSERT_CLEAN_POSTS_SQL = f"""
SELECT {_CLEAN_NO_TOKENS}, tweet_tokenize, user_tokenize FROM posts
UNION ALL
SELECT * FROM ({PREPARE_POSTS_SQL})
WHERE tweet_id IS NOT NULL AND tweet_id NOT IN (SELECT tweet_id FROM posts)"""

VALIDATE_FEED_ROWS_SQL = """
SELECT DISTINCT feed_id, line_no, reason FROM (
  SELECT feed_id, line_no, 'missing_id' AS reason FROM feed_posts WHERE tweet_id IS NULL
  UNION ALL SELECT feed_id, line_no, 'missing_created_at' FROM feed_posts WHERE created_at IS NULL
  UNION ALL SELECT feed_id, line_no, 'bad_likes' FROM feed_posts
    WHERE likes IS NOT NULL AND (isnan(likes) OR isinf(likes) OR likes < 0)
  UNION ALL SELECT feed_id, line_no, 'bad_retweets' FROM feed_posts
    WHERE retweet_count IS NOT NULL AND (isnan(retweet_count) OR isinf(retweet_count)
                                         OR retweet_count < 0))"""

FEED_SUMMARY_SQL = """
SELECT d.feed_id, d.hashtag, coalesce(s.n_lines, 0) AS n_lines, coalesce(s.n_posts, 0) AS n_posts,
       coalesce(s.n_lines - s.n_line_no, 0) AS n_repeated_lines,
       coalesce(s.n_null_ids, 0) AS n_null_ids, s.first_created_at, s.last_created_at
FROM feeds d LEFT JOIN (
  SELECT feed_id, count(*) AS n_lines, count(DISTINCT tweet_id) AS n_posts,
         count(DISTINCT line_no) AS n_line_no, count(*) FILTER (WHERE tweet_id IS NULL) AS n_null_ids,
         min(created_at) AS first_created_at, max(created_at) AS last_created_at
  FROM feed_posts GROUP BY feed_id) s USING (feed_id)"""

FEED_OVERLAP_SQL = """
WITH ids AS (SELECT DISTINCT feed_id, tweet_id FROM feed_posts WHERE tweet_id IS NOT NULL)
SELECT a.feed_id AS feed_a, b.feed_id AS feed_b,
       (SELECT count(*) FROM ids x JOIN ids y ON x.tweet_id = y.tweet_id
        WHERE x.feed_id = a.feed_id AND y.feed_id = b.feed_id) AS n_shared
FROM feeds a JOIN feeds b ON a.feed_id < b.feed_id"""

DUPLICATE_LINES_REPORT_SQL = f"""
SELECT feed_id, line_no, count(*) AS copies,
       count(DISTINCT struct_pack({", ".join(f"{c} := {c}" for c in RAW_COLUMNS)})) = 1 AS identical
FROM feed_posts GROUP BY feed_id, line_no HAVING count(*) > 1"""

_STRING_COLUMNS = {"tweet", "source", "user_name", "user_screen_name", "user_description",
                   "user_location", "city", "country", "continent", "state", "state_code"}


def _null_row(c: str) -> str:
    blank = (rf"count(*) FILTER (WHERE regexp_full_match({c}, '[\s\p{{Z}}\x{{85}}\x{{1C}}-\x{{1F}}]*'))"
             if c in _STRING_COLUMNS else "CAST(NULL AS BIGINT)")
    return (f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) - count({c}) AS n_null, "
            f"{blank} AS n_blank FROM feed_posts")


COLUMN_NULL_REPORT_SQL = "\nUNION ALL ".join(_null_row(c) for c in RAW_COLUMNS)

COLLECTION_LAG_DAILY_SQL = """
SELECT CAST(created_at AS DATE) AS day, count(*) AS n_lines,
       count(*) FILTER (WHERE date_diff('microsecond', created_at, collected_at)
                              > CAST(259200000000 AS BIGINT)) AS n_late,
       max(date_diff('microsecond', created_at, collected_at) / 3600000000.0) AS max_lag_hours
FROM feed_posts GROUP BY 1"""

FIRST_LINES_SQL = f"SELECT * FROM ({_RANKED}) WHERE rn = 1 AND tweet_id IS NOT NULL"

HASHTAG_COUNTS_SQL = f"""
SELECT hashtag, count(*) AS n_posts
FROM (SELECT unnest({_HASHTAGS}) AS hashtag FROM ({FIRST_LINES_SQL})) GROUP BY 1"""

DAILY_HASHTAG_TREND_SQL = f"""
SELECT day, hashtag, count(*) AS n_posts
FROM (SELECT CAST(created_at AS DATE) AS day, unnest({_HASHTAGS}) AS hashtag FROM ({FIRST_LINES_SQL}))
GROUP BY 1, 2"""

HASHTAG_PAIRS_SQL = f"""
WITH t AS (SELECT tweet_id, unnest({_HASHTAGS}) AS tag FROM ({FIRST_LINES_SQL}))
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_posts
FROM t a JOIN t b ON a.tweet_id = b.tweet_id AND a.tag < b.tag GROUP BY 1, 2"""

MENTION_COUNTS_SQL = f"""
SELECT handle, count(*) AS n_mentions, count(DISTINCT tweet_id) AS n_posts,
       count(DISTINCT user_id) AS n_authors
FROM (SELECT tweet_id, user_id, unnest({MENTIONS_SQL}) AS handle FROM ({FIRST_LINES_SQL})) GROUP BY 1"""

WORD_COUNTS_BY_FEED_SQL = f"""
SELECT d.hashtag, w.word, count(*) AS n
FROM (SELECT feed_id, unnest({tokens_sql("tweet")}) AS word
      FROM (SELECT DISTINCT feed_id, line_no, tweet FROM feed_posts), {STOP_LIST_SQL}) w
JOIN feeds d USING (feed_id) GROUP BY 1, 2"""

_LATEST = """
SELECT f.*, d.feed_rank,
       row_number() OVER (PARTITION BY f.{key}
                          ORDER BY f.collected_at DESC, d.feed_rank DESC NULLS LAST,
                                   f.line_no DESC) AS rn,
       count(*) OVER (PARTITION BY f.{key}) AS n_lines
FROM feed_posts f LEFT JOIN feeds d USING (feed_id) WHERE f.{key} IS NOT NULL"""

AUTHOR_PROFILES_LATEST_SQL = f"""
SELECT user_id, user_name, user_screen_name, user_description, user_join_date,
       user_followers_count, user_location, n_lines, collected_at AS last_collected_at
FROM ({_LATEST.format(key="user_id")}) WHERE rn = 1"""

REFRESH_ENGAGEMENT_SQL = f"""
SELECT p.tweet_id, coalesce(l.likes, p.likes) AS likes,
       coalesce(l.retweet_count, p.retweet_count) AS retweet_count,
       coalesce(l.likes IS NOT NULL OR l.retweet_count IS NOT NULL, false) AS updated
FROM posts p LEFT JOIN (SELECT * FROM ({_LATEST.format(key="tweet_id")}) WHERE rn = 1) l
  USING (tweet_id)"""

_PRINTED = "CASE WHEN {c} IS NULL THEN NULL ELSE '[' || array_to_string(list_transform({c}, lambda w: '''' || w || ''''), ', ') || ']' END"

ENCODE_TOKEN_LISTS_SQL = f"""
SELECT tweet_id, {_PRINTED.format(c="tweet_tokenize")} AS tweet_tokenize,
       {_PRINTED.format(c="user_tokenize")} AS user_tokenize FROM posts"""

DECODE_TOKEN_LISTS_SQL = "SELECT tweet_id, tweet_tokenize, user_tokenize FROM posts"

COUNT_FILE_ROUNDTRIP_SQL = """
SELECT coalesce(source, '') AS source, count(*) AS n_posts FROM posts GROUP BY 1"""

DAILY_MENTION_TREND_SQL = f"""
SELECT day, handle, count(*) AS n_mentions, count(DISTINCT tweet_id) AS n_posts
FROM (SELECT CAST(created_at AS DATE) AS day, tweet_id, unnest({MENTIONS_SQL}) AS handle
      FROM ({FIRST_LINES_SQL}))
GROUP BY 1, 2"""

HASHTAG_TOP_AUTHORS_SQL = f"""
SELECT hashtag, rank, user_id, n_posts FROM (
  SELECT hashtag, user_id, n_posts,
         CAST(row_number() OVER (PARTITION BY hashtag ORDER BY n_posts DESC, user_id) AS INTEGER) AS rank
  FROM (SELECT hashtag, user_id, count(*) AS n_posts
        FROM (SELECT user_id, unnest({_HASHTAGS}) AS hashtag FROM ({FIRST_LINES_SQL})
              WHERE user_id IS NOT NULL)
        GROUP BY 1, 2))
WHERE rank <= 3"""

MENTION_PAIRS_SQL = f"""
WITH m AS (SELECT DISTINCT tweet_id, unnest({MENTIONS_SQL}) AS handle
           FROM ({FIRST_LINES_SQL}))
SELECT a.handle AS handle_a, b.handle AS handle_b, count(*) AS n_posts
FROM m a JOIN m b ON a.tweet_id = b.tweet_id AND a.handle < b.handle GROUP BY 1, 2"""

HASHTAG_FIRST_SEEN_SQL = f"""
SELECT hashtag, created_at AS first_at, tweet_id AS first_tweet_id, user_id AS first_user_id,
       user_screen_name AS first_screen_name
FROM (SELECT *, unnest({_HASHTAGS}) AS hashtag FROM ({FIRST_LINES_SQL}))
QUALIFY row_number() OVER (PARTITION BY hashtag ORDER BY created_at NULLS LAST, tweet_id) = 1"""

BIO_HASHTAG_USAGE_SQL = f"""
WITH current AS (
  SELECT user_id, user_description AS tweet FROM author_profiles WHERE user_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id
                             ORDER BY collected_at DESC NULLS LAST, profile_id DESC NULLS LAST) = 1)
SELECT hashtag, count(*) AS n_authors FROM (SELECT unnest({_HASHTAGS}) AS hashtag FROM current) GROUP BY 1"""
