"""Reference SQL (DuckDB dialect) stating the exact result of each report over
views named after the stored tables.  Tests run these next to the Spark
operators and compare the rows."""

# Truncated counts and the posting day, as SQL expressions.
_LIKES = "TRY_CAST(trunc(likes) AS BIGINT)"
_RTS = "TRY_CAST(trunc(retweet_count) AS BIGINT)"
_DAY = "CAST(created_at AS DATE)"

DAILY_POSTS_SQL = f"""
SELECT {_DAY} AS day, count(*) AS n_posts FROM posts GROUP BY 1"""

DAILY_LIKES_SQL = f"""
SELECT {_DAY} AS day, CAST(coalesce(sum({_LIKES}), 0) AS BIGINT) AS likes FROM posts GROUP BY 1"""

DAILY_RETWEETS_SQL = f"""
SELECT {_DAY} AS day, CAST(coalesce(sum({_RTS}), 0) AS BIGINT) AS retweets FROM posts GROUP BY 1"""

POSTS_BY_SOURCE_SQL = """
SELECT coalesce(source, '') AS source, count(*) AS n_posts FROM posts GROUP BY 1"""

TOP_SOURCES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n_posts DESC, source) AS INTEGER) AS rank, source, n_posts
FROM ({POSTS_BY_SOURCE_SQL}) ORDER BY rank LIMIT 10"""

POSTS_BY_STATE_SQL = """
SELECT state, count(*) AS n_posts FROM posts WHERE state <> '' GROUP BY 1"""

RETWEETS_BY_STATE_SQL = f"""
SELECT state, CAST(coalesce(sum({_RTS}), 0) AS BIGINT) AS retweets
FROM posts WHERE state <> '' GROUP BY 1"""

GEO_HEATMAP_SQL = """
SELECT lat, lng, count(*) AS n_posts FROM posts
WHERE lat IS NOT NULL AND lng IS NOT NULL GROUP BY 1, 2"""

HEATMAP_GRID_SQL = """
SELECT CAST(floor(lat) AS INTEGER) AS lat_cell, CAST(floor(lng) AS INTEGER) AS lng_cell,
       count(*) AS n_posts
FROM posts WHERE lat IS NOT NULL AND lng IS NOT NULL GROUP BY 1, 2"""

BIO_WORD_COUNTS_SQL = """
SELECT word, count(*) AS n FROM (SELECT unnest(user_tokenize) AS word FROM posts) GROUP BY 1"""

TWEET_WORD_COUNTS_SQL = """
SELECT word, count(*) AS n FROM (SELECT unnest(tweet_tokenize) AS word FROM posts) GROUP BY 1"""

TOP_BIO_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM ({BIO_WORD_COUNTS_SQL}) ORDER BY rank LIMIT 100"""

TOP_TWEET_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM ({TWEET_WORD_COUNTS_SQL}) ORDER BY rank LIMIT 100"""

# Text of each post's first export line, in merge order.
FIRST_TEXT_SQL = """
SELECT tweet_id, tweet FROM (
  SELECT f.tweet_id, f.tweet, row_number() OVER (
    PARTITION BY f.tweet_id ORDER BY d.feed_rank NULLS LAST, d.file_path NULLS LAST, f.line_no) AS rn
  FROM feed_posts f LEFT JOIN feeds d USING (feed_id) WHERE f.tweet_id IS NOT NULL)
WHERE rn = 1"""

TOP_LIKED_POSTS_SQL = f"""
WITH top AS (
  SELECT CAST(row_number() OVER (ORDER BY {_LIKES} DESC, tweet_id) AS INTEGER) AS rank,
         tweet_id, {_LIKES} AS likes
  FROM posts WHERE {_LIKES} IS NOT NULL ORDER BY rank LIMIT 10)
SELECT top.rank, top.tweet_id, top.likes, t.tweet
FROM top LEFT JOIN ({FIRST_TEXT_SQL}) t USING (tweet_id)"""

MOST_RETWEETED_POST_SQL = f"""
WITH top AS (
  SELECT CAST(row_number() OVER (ORDER BY {_RTS} DESC, tweet_id) AS INTEGER) AS rank,
         tweet_id, {_RTS} AS retweet_count
  FROM posts WHERE {_RTS} IS NOT NULL ORDER BY rank LIMIT 1)
SELECT top.rank, top.tweet_id, top.retweet_count, t.tweet
FROM top LEFT JOIN ({FIRST_TEXT_SQL}) t USING (tweet_id)"""

DAILY_SOURCE_POSTS_SQL = f"""
SELECT {_DAY} AS day, coalesce(source, '') AS source, count(*) AS n_posts FROM posts GROUP BY 1, 2"""

DAILY_STATE_POSTS_SQL = f"""
SELECT {_DAY} AS day, state, count(*) AS n_posts FROM posts WHERE state <> '' GROUP BY 1, 2"""

_ENGAGEMENT = f"""count(*) AS n_posts,
       CAST(coalesce(sum({_LIKES}), 0) AS BIGINT) AS likes,
       CAST(coalesce(sum({_RTS}), 0) AS BIGINT) AS retweets,
       CASE WHEN count({_LIKES}) > 0
            THEN CAST(coalesce(sum({_LIKES}), 0) AS DOUBLE) / count({_LIKES}) END AS avg_likes"""

STATE_ENGAGEMENT_SQL = f"""
SELECT state, {_ENGAGEMENT} FROM posts WHERE state <> '' GROUP BY 1"""

SOURCE_ENGAGEMENT_SQL = f"""
SELECT coalesce(source, '') AS source, {_ENGAGEMENT} FROM posts GROUP BY 1"""

FOLLOWER_TIER_ENGAGEMENT_SQL = f"""
SELECT CASE WHEN user_followers_count IS NULL OR isnan(user_followers_count)
                 OR user_followers_count < 0 THEN 'unknown'
            WHEN user_followers_count < 100 THEN '<100'
            WHEN user_followers_count < 1000 THEN '100-999'
            WHEN user_followers_count < 10000 THEN '1000-9999'
            WHEN user_followers_count < 100000 THEN '10000-99999'
            ELSE '100000+' END AS tier,
       {_ENGAGEMENT}
FROM posts GROUP BY 1"""

DAILY_ENGAGEMENT_SUMMARY_SQL = f"""
SELECT day, n_posts, likes, retweets, n_authors,
       CASE WHEN likes <> 0 THEN CAST(retweets AS DOUBLE) / likes END AS retweets_per_like
FROM (SELECT {_DAY} AS day, count(*) AS n_posts,
             CAST(coalesce(sum({_LIKES}), 0) AS BIGINT) AS likes,
             CAST(coalesce(sum({_RTS}), 0) AS BIGINT) AS retweets,
             count(DISTINCT user_id) AS n_authors
      FROM posts GROUP BY 1)"""

DAILY_TOP_LIKED_SQL = f"""
SELECT day, rank, tweet_id, likes FROM (
  SELECT {_DAY} AS day, tweet_id, {_LIKES} AS likes,
         CAST(row_number() OVER (PARTITION BY {_DAY} ORDER BY {_LIKES} DESC, tweet_id) AS INTEGER)
           AS rank
  FROM posts WHERE created_at IS NOT NULL AND {_LIKES} IS NOT NULL)
WHERE rank <= 3"""

TOP_LIKED_PER_STATE_SQL = f"""
SELECT state, rank, tweet_id, likes FROM (
  SELECT state, tweet_id, {_LIKES} AS likes,
         CAST(row_number() OVER (PARTITION BY state ORDER BY {_LIKES} DESC, tweet_id) AS INTEGER)
           AS rank
  FROM posts WHERE state <> '' AND {_LIKES} IS NOT NULL)
WHERE rank <= 3"""

DAILY_TOP_BIO_WORDS_SQL = f"""
SELECT day, rank, word, n FROM (
  SELECT day, word, n,
         CAST(row_number() OVER (PARTITION BY day ORDER BY n DESC, word) AS INTEGER) AS rank
  FROM (SELECT day, word, count(*) AS n
        FROM (SELECT {_DAY} AS day, unnest(user_tokenize) AS word
              FROM posts WHERE created_at IS NOT NULL) GROUP BY 1, 2))
WHERE rank <= 10"""

STATE_TOP_BIO_WORDS_SQL = """
SELECT state, rank, word, n FROM (
  SELECT state, word, n,
         CAST(row_number() OVER (PARTITION BY state ORDER BY n DESC, word) AS INTEGER) AS rank
  FROM (SELECT state, word, count(*) AS n
        FROM (SELECT state, unnest(user_tokenize) AS word FROM posts WHERE state <> '')
        GROUP BY 1, 2))
WHERE rank <= 5"""

PLACE_ROLLUP_SQL = """
SELECT CASE grouping(continent, country, state)
         WHEN 0 THEN 'state' WHEN 1 THEN 'country' WHEN 3 THEN 'continent' ELSE 'all' END AS level,
       continent, country, state, count(*) AS n_posts
FROM posts GROUP BY ROLLUP (continent, country, state)"""

BIO_WORD_AUTHORS_SQL = """
SELECT word, count(DISTINCT user_id) AS n_authors, count(*) AS n
FROM (SELECT user_id, unnest(user_tokenize) AS word FROM posts
      WHERE user_id IS NOT NULL AND user_tokenize IS NOT NULL)
GROUP BY 1"""

HOURLY_POSTS_SQL = """
SELECT date_trunc('hour', created_at) AS hour_start, count(*) AS n_posts
FROM posts WHERE created_at IS NOT NULL GROUP BY 1"""

SOURCE_SHARE_BY_STATE_SQL = """
SELECT state, source, n_posts, CAST(n_posts AS DOUBLE) / sum(n_posts) OVER (PARTITION BY state) AS share
FROM (SELECT state, coalesce(source, '') AS source, count(*) AS n_posts
      FROM posts WHERE state <> '' GROUP BY 1, 2)"""

AUTHOR_ACTIVITY_SQL = f"""
SELECT user_id, count(*) AS n_posts,
       CAST(coalesce(sum({_LIKES}), 0) AS BIGINT) AS likes,
       CAST(coalesce(sum({_RTS}), 0) AS BIGINT) AS retweets,
       min(created_at) AS first_post_at, max(created_at) AS last_post_at
FROM posts WHERE user_id IS NOT NULL GROUP BY 1"""

TOP_AUTHORS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_posts DESC, user_id) AS INTEGER) AS rank,
       user_id, user_screen_name, n_posts
FROM (SELECT user_id, count(*) AS n_posts,
             arg_max_null(user_screen_name, (created_at IS NOT NULL, created_at, tweet_id)) AS user_screen_name
      FROM posts WHERE user_id IS NOT NULL GROUP BY 1)
ORDER BY rank LIMIT 10"""

POSTS_PER_AUTHOR_DISTRIBUTION_SQL = """
SELECT posts_per_author, count(*) AS n_authors
FROM (SELECT user_id, count(*) AS posts_per_author FROM posts WHERE user_id IS NOT NULL GROUP BY 1)
GROUP BY 1"""

NEW_ACCOUNT_SHARE_SQL = f"""
SELECT day, n_posts, n_new_account_posts, CAST(n_new_account_posts AS DOUBLE) / n_posts AS share_new
FROM (SELECT {_DAY} AS day, count(*) AS n_posts,
             count(*) FILTER (WHERE user_join_date IS NOT NULL
               AND date_diff('microsecond', user_join_date, created_at) >= 0
               AND date_diff('microsecond', user_join_date, created_at) < CAST(2592000000000 AS BIGINT))
               AS n_new_account_posts
      FROM posts WHERE created_at IS NOT NULL GROUP BY 1)"""

LIKES_HISTOGRAM_SQL = f"""
SELECT CASE WHEN v IS NULL OR v < 0 THEN NULL WHEN v = 0 THEN 0
            ELSE CAST(10 ** (length(CAST(v AS VARCHAR)) - 1) AS BIGINT) END AS bucket_low,
       CASE WHEN v IS NULL THEN NULL WHEN v < 0 THEN 0 WHEN v = 0 THEN 1
            ELSE CAST(10 ** length(CAST(v AS VARCHAR)) AS BIGINT) END AS bucket_high,
       count(*) AS n_posts
FROM (SELECT {_LIKES} AS v FROM posts) GROUP BY 1, 2"""

DAILY_DISTINCT_AUTHORS_SQL = f"""
SELECT {_DAY} AS day, count(DISTINCT user_id) AS n_authors, count(*) AS n_posts
FROM posts WHERE user_id IS NOT NULL GROUP BY 1"""

DAILY_LIKES_QUANTILES_SQL = f"""
SELECT day, count(*) AS n_values,
       CAST(quantile_disc(v, 0.5) AS BIGINT) AS median_likes,
       CAST(quantile_disc(v, 0.9) AS BIGINT) AS p90_likes, max(v) AS max_likes
FROM (SELECT {_DAY} AS day, {_LIKES} AS v FROM posts WHERE {_LIKES} IS NOT NULL) GROUP BY 1"""

STATE_DAILY_ENGAGEMENT_SQL = f"""
SELECT {_DAY} AS day, state, count(*) AS n_posts,
       CAST(coalesce(sum({_LIKES}), 0) AS BIGINT) AS likes,
       CAST(coalesce(sum({_RTS}), 0) AS BIGINT) AS retweets
FROM posts WHERE state <> '' GROUP BY 1, 2"""

SOURCE_DAILY_ENGAGEMENT_SQL = f"""
SELECT {_DAY} AS day, coalesce(source, '') AS source, count(*) AS n_posts,
       CAST(coalesce(sum({_LIKES}), 0) AS BIGINT) AS likes,
       CAST(coalesce(sum({_RTS}), 0) AS BIGINT) AS retweets
FROM posts GROUP BY 1, 2"""
