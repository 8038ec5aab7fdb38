"""DuckDB SQL stating the exact result of the campaign, history, place and name reports."""

from postlens.operators.raw_sql import (DAILY_HASHTAG_TREND_SQL, FIRST_LINES_SQL, MENTIONS_SQL, PREPARE_POSTS_SQL,
                                        STOP_LIST_SQL, tokens_sql)
from postlens.schema import CLEAN_COLUMNS

TRENDING_HASHTAGS_SQL = f"""
WITH d AS (SELECT * FROM ({DAILY_HASHTAG_TREND_SQL}) WHERE day IS NOT NULL),
w AS (SELECT a.day, a.hashtag, a.n_posts, CAST(coalesce(sum(b.n_posts), 0) AS BIGINT) AS week
      FROM d a LEFT JOIN d b ON a.hashtag = b.hashtag AND b.day BETWEEN a.day - 7 AND a.day - 1 GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY 7 * n_posts - week DESC, hashtag) AS rank
      FROM w WHERE 7 * n_posts > week)
SELECT day, CAST(rank AS INTEGER) AS rank, hashtag, n_posts, week / 7.0::DOUBLE AS week_average,
       n_posts - week / 7.0::DOUBLE AS rise FROM r WHERE rank <= 10"""

FEED_KEYWORDS_SQL = f"""
WITH c AS (SELECT feed_id, hashtag, word, count(*) AS n
           FROM (SELECT feed_id, unnest({tokens_sql("tweet")}) AS word
                 FROM (SELECT DISTINCT feed_id, line_no, tweet FROM feed_posts), {STOP_LIST_SQL})
           JOIN feeds USING (feed_id) GROUP BY ALL),
t AS (SELECT *, sum(n) OVER (PARTITION BY word) - n AS m, sum(n) OVER (PARTITION BY feed_id) AS c1,
             sum(n) OVER () - sum(n) OVER (PARTITION BY feed_id) AS d1 FROM c),
s AS (SELECT *, ln((n + 0.5::DOUBLE) * (d1 - m + 0.5::DOUBLE) / ((m + 0.5::DOUBLE) * (c1 - n + 0.5::DOUBLE)))
                / sqrt(1 / (n + 0.5::DOUBLE) + 1 / (m + 0.5::DOUBLE) + 1 / (c1 - n + 0.5::DOUBLE)
                       + 1 / (d1 - m + 0.5::DOUBLE)) AS score FROM t),
r AS (SELECT *, row_number() OVER (PARTITION BY feed_id ORDER BY score DESC, word) AS rank FROM s)
SELECT feed_id, CAST(rank AS INTEGER) AS rank, hashtag, word, n, CAST(m AS BIGINT) AS n_elsewhere, score
FROM r WHERE rank <= 50"""

COPIED_TEXT_SPREAD_SQL = r"""
WITH p AS (SELECT * FROM (SELECT f.*, row_number() OVER (PARTITION BY tweet_id
             ORDER BY feed_rank NULLS LAST, file_path NULLS LAST, line_no) AS rn
           FROM feed_posts f LEFT JOIN feeds USING (feed_id) WHERE tweet_id IS NOT NULL) WHERE rn = 1),
t AS (SELECT *, trim(regexp_replace(regexp_replace(regexp_replace(tweet, 'https?://[^\x09-\x0D\p{Zs}]*', '', 'g'),
             '@[A-Za-z0-9_]+', '', 'g'), '[\x09-\x0D\p{Zs}]+', ' ', 'g')) AS text FROM p),
g AS (SELECT *, row_number() OVER (PARTITION BY text ORDER BY created_at NULLS LAST, tweet_id) AS k,
             max(created_at) OVER (PARTITION BY text) AS last_at, count(*) OVER (PARTITION BY text) AS n_posts
      FROM t WHERE text <> ''),
a AS (SELECT text, count(DISTINCT user_id) AS n_authors FROM t GROUP BY text)
SELECT tweet_id AS first_tweet_id, user_id AS first_user_id, created_at AS first_at, last_at, tweet, n_posts, n_authors
FROM g JOIN a USING (text) WHERE k = 1 AND n_authors >= 2"""

LEADING_FEED_BY_STATE_SQL = """
WITH p AS (SELECT DISTINCT ON (feed_id, tweet_id) feed_id, tweet_id, state FROM feed_posts
           WHERE tweet_id IS NOT NULL ORDER BY feed_id, tweet_id, line_no),
c AS (SELECT state, feed_id, count(*) AS n_posts FROM p WHERE state <> '' GROUP BY ALL),
r AS (SELECT c.*, hashtag, row_number() OVER w AS k, coalesce(lead(n_posts) OVER w, 0) AS n_second
      FROM c LEFT JOIN feeds USING (feed_id)
      WINDOW w AS (PARTITION BY state ORDER BY n_posts DESC, feed_rank NULLS LAST, feed_id))
SELECT state, feed_id, hashtag, n_posts, n_second FROM r WHERE k = 1"""

ENGAGEMENT_HISTORY_SQL = """
WITH o AS (SELECT DISTINCT ON (tweet_id, collected_at) tweet_id, collected_at, likes, retweet_count
           FROM feed_posts LEFT JOIN feeds USING (feed_id) WHERE tweet_id IS NOT NULL
           ORDER BY tweet_id, collected_at, feed_rank DESC NULLS LAST, line_no DESC),
b AS (SELECT *, row_number() OVER w AS k, lag(likes) OVER w AS l, lag(retweet_count) OVER w AS r
      FROM o WINDOW w AS (PARTITION BY tweet_id ORDER BY collected_at))
SELECT tweet_id, collected_at AS valid_from,
       lead(collected_at) OVER (PARTITION BY tweet_id ORDER BY collected_at) AS valid_to, likes, retweet_count
FROM b WHERE k = 1 OR likes IS DISTINCT FROM l OR retweet_count IS DISTINCT FROM r"""

_CHANGED = ", ".join(f"CASE WHEN s.{c} IS DISTINCT FROM n.{c} THEN '{c}' END"
                     for c in sorted(CLEAN_COLUMNS) if c != "tweet_id")
COMPARE_CLEAN_TABLES_SQL = f"""
WITH n AS (SELECT * FROM ({PREPARE_POSTS_SQL}) WHERE tweet_id IS NOT NULL),
b AS (SELECT tweet_id, CASE WHEN s.tweet_id IS NULL THEN 'added' WHEN n.tweet_id IS NULL THEN 'removed'
                            ELSE 'changed' END AS status,
             list_filter([{_CHANGED}], lambda c: c IS NOT NULL) AS names
      FROM posts s FULL JOIN n USING (tweet_id))
SELECT tweet_id, status, CASE WHEN status = 'changed' THEN names ELSE CAST([] AS VARCHAR[]) END AS changed_columns
FROM b WHERE status <> 'changed' OR len(names) > 0"""

FILL_MISSING_STATES_SQL = """
WITH p AS (SELECT *, coalesce(abs(lat) <= 90 AND abs(lng) <= 180, false) AS usable FROM posts),
k AS (SELECT DISTINCT ON (lat, lng) lat, lng, state
      FROM (SELECT lat, lng, state, count(*) AS n FROM p WHERE usable AND state <> '' GROUP BY ALL)
      ORDER BY lat, lng, n DESC, state),
q AS (SELECT DISTINCT lat, lng FROM p WHERE usable AND coalesce(state, '') = ''),
d AS (SELECT q.lat, q.lng, k.lat AS klat, k.lng AS klng, k.state,
             2 * 6371 * asin(sqrt(least(1, pow(sin(radians(k.lat - q.lat) / 2), 2) + cos(radians(q.lat))
             * cos(radians(k.lat)) * pow(sin(radians(k.lng - q.lng) / 2), 2)))) AS km FROM q, k),
f AS (SELECT DISTINCT ON (lat, lng) lat, lng, state, km FROM d WHERE km <= 50 ORDER BY lat, lng, round(km, 9), klat, klng)
SELECT tweet_id, coalesce(f.state, p.state) AS state, f.km IS NOT NULL AS filled, f.km AS distance_km
FROM p LEFT JOIN f ON p.usable AND coalesce(p.state, '') = '' AND p.lat = f.lat AND p.lng = f.lng"""

REPORT_REVISIONS_SQL = """
WITH l AS (SELECT f.*, feed_rank, CAST(collected_at AS DATE) AS c FROM feed_posts f LEFT JOIN feeds USING (feed_id)
           WHERE tweet_id IS NOT NULL),
p AS (SELECT tweet_id, CAST(min(created_at) AS DATE) AS day FROM l GROUP BY 1),
d AS (SELECT DISTINCT day, c AS as_of FROM l JOIN p USING (tweet_id)),
n AS (SELECT DISTINCT ON (d.day, as_of, tweet_id) d.day, as_of, tweet_id, likes, retweet_count
      FROM d JOIN p ON d.day IS NOT DISTINCT FROM p.day JOIN l USING (tweet_id) WHERE c <= as_of
      ORDER BY d.day, as_of, tweet_id, collected_at DESC, feed_rank DESC NULLS LAST, line_no DESC)
SELECT day, as_of, count(*) AS n_posts, CAST(coalesce(sum(trunc(likes)), 0) AS BIGINT) AS likes,
       CAST(coalesce(sum(trunc(retweet_count)), 0) AS BIGINT) AS retweets FROM n GROUP BY ALL"""

PROFILE_AT_POST_SQL = """
SELECT DISTINCT ON (tweet_id) tweet_id, profile_id, a.collected_at AS fetched_at, a.user_description, a.user_followers_count
FROM posts p LEFT JOIN author_profiles a ON a.user_id = p.user_id AND a.collected_at <= p.created_at
ORDER BY tweet_id, a.collected_at DESC NULLS LAST, profile_id DESC"""

CAMP_MENTIONS_SQL = f"""
WITH p AS (SELECT tweet_id, lower(user_screen_name) AS account, list_distinct({MENTIONS_SQL}) AS handles
           FROM ({FIRST_LINES_SQL}) WHERE user_screen_name IS NOT NULL),
c AS (SELECT DISTINCT ON (account) account, feed_id AS camp
      FROM (SELECT account, feed_id, feed_rank, count(DISTINCT tweet_id) AS n
            FROM feed_posts JOIN feeds USING (feed_id) JOIN p USING (tweet_id) GROUP BY ALL)
      ORDER BY account, n DESC, feed_rank, feed_id),
m AS (SELECT a.camp AS from_feed, b.camp AS to_feed, a.account
      FROM (SELECT account, unnest(handles) AS handle FROM p) s JOIN c a USING (account) JOIN c b ON b.account = s.handle
      WHERE s.account <> s.handle),
g AS (SELECT f.feed_id AS from_feed, t.feed_id AS to_feed, count(account) AS n_mentions, count(DISTINCT account) AS n_accounts
      FROM feeds f CROSS JOIN feeds t LEFT JOIN m ON m.from_feed = f.feed_id AND m.to_feed = t.feed_id GROUP BY ALL)
SELECT *, n_mentions / nullif(sum(n_mentions) OVER (PARTITION BY from_feed), 0)::DOUBLE AS share FROM g"""

_NAMES = ["source", "city", "state", "country"]
_TRIMMED = r"regexp_replace({c}, '^[\x09-\x0D\p{{Zs}}]+|[\x09-\x0D\p{{Zs}}]+$', '', 'g')"
UNIFY_REPORT_NAMES_SQL = f"""
WITH p AS (SELECT tweet_id, {", ".join(f"{c}, {_TRIMMED.format(c=c)} AS t_{c}" for c in _NAMES)} FROM ({FIRST_LINES_SQL})),
{", ".join(f"""n_{c} AS (SELECT DISTINCT ON (lower(v)) lower(v) AS k, v FROM (SELECT t_{c} AS v, count(*) AS n FROM p
WHERE t_{c} IS NOT NULL GROUP BY 1) ORDER BY lower(v), n DESC, v)""" for c in _NAMES)}
SELECT tweet_id, {", ".join(f"n_{c}.v AS {c}" for c in _NAMES)},
       {" OR ".join(f"p.{c} IS DISTINCT FROM n_{c}.v" for c in _NAMES)} AS changed
FROM p {" ".join(f"LEFT JOIN n_{c} ON n_{c}.k = lower(t_{c})" for c in _NAMES)}"""
