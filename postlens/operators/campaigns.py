"""Reports on campaigns: rising hashtags, telling words, copied texts and who copies whom,
leading hashtags by state, mentions between the camps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.columns import hour_start, known_state
from postlens.functions.text import mentions
from postlens.operators.graph import connected_components
from postlens.operators.ordered import beside
from postlens.operators.prepare import first_lines, tokenize_lines
from postlens.operators.ranking import top_k_per_group
from postlens.operators.tags import daily_hashtag_trend
from postlens.session import broadcast_if_small

#: White space: tab to carriage return, and the Unicode space separators.
SPACE = r"\x09-\x0D\p{Zs}"


def trending_hashtags(lines: DataFrame, feeds: DataFrame, k: int = 10) -> DataFrame:
    """(day, rank, hashtag, n_posts, week_average, rise): per posting day, the ``k``
    hashtags that rose most above their average of the seven calendar days before.  Days
    without posts count as 0.  Rises are compared as whole numbers, seven times as large."""
    daily = daily_hashtag_trend(lines, feeds).where(F.col("day").isNotNull())
    week = Window.partitionBy("hashtag").orderBy(F.unix_date("day")).rangeBetween(-7, -1)
    rising = daily.withColumn("week", F.coalesce(F.sum("n_posts").over(week), F.lit(0))) \
        .withColumn("sevenfold", 7 * F.col("n_posts") - F.col("week")).where(F.col("sevenfold") > 0)
    top = top_k_per_group(rising, ["day"], [F.col("sevenfold").desc(), F.col("hashtag").asc()], k)
    average = F.col("week") / F.lit(7.0)
    return top.select("day", "rank", "hashtag", "n_posts", average.alias("week_average"),
                      (F.col("n_posts") - average).alias("rise"))


def feed_keywords(lines: DataFrame, feeds: DataFrame, stop_words: DataFrame, k: int = 50) -> DataFrame:
    """(feed_id, rank, hashtag, word, n, n_elsewhere, score): the ``k`` words that most set
    each export apart, by the log odds of the word there against all other exports,
    divided by their standard error."""
    tags = broadcast_if_small(feeds.select("feed_id", "hashtag"))
    words = tokenize_lines(lines, stop_words).select("feed_id", F.explode("tweet_tokens").alias("word"))
    counts = words.groupBy("feed_id", "word").agg(F.count(F.lit(1)).alias("n")).join(tags, "feed_id")
    # A word has one row per export, so neither sum needs more than the counts of one word or export.
    sizes = counts.groupBy("feed_id").agg(F.sum("n").alias("size"))
    total = F.sum("size").over(Window.partitionBy())
    sizes = broadcast_if_small(sizes.select("feed_id", "size", (total - F.col("size")).alias("size_elsewhere")))
    scored = counts.withColumn("n_elsewhere", F.sum("n").over(Window.partitionBy("word")) - F.col("n")).join(sizes, "feed_id")
    here, there = F.col("n") + 0.5, F.col("n_elsewhere") + 0.5
    rest_here, rest_there = F.col("size") - F.col("n") + 0.5, F.col("size_elsewhere") - F.col("n_elsewhere") + 0.5
    odds = F.log((here * rest_there) / (there * rest_here))
    scored = scored.withColumn("score", odds / F.sqrt(1 / here + 1 / there + 1 / rest_here + 1 / rest_there))
    top = top_k_per_group(scored, ["feed_id"], [F.col("score").desc(), F.col("word").asc()], k)
    return top.select("feed_id", "rank", "hashtag", "word", "n", "n_elsewhere", "score")


def bare_text(text: str) -> Column:
    """A post's text without links, mentions and differences in white space."""
    bare = F.regexp_replace(text, rf"https?://[^{SPACE}]*+", "")
    bare = F.regexp_replace(bare, "@[A-Za-z0-9_]++", "")
    return F.trim(F.regexp_replace(bare, rf"[{SPACE}]++", " "))


def copied_text_spread(lines: DataFrame, feeds: DataFrame) -> DataFrame:
    """(first_tweet_id, first_user_id, first_at, last_at, tweet, n_posts, n_authors): texts
    that at least two accounts posted, apart from links, mentions and white space, with
    their first post.  Posts are added up by author first, so neither a text that
    everybody copies nor an account that repeats itself gathers in one task."""
    posts = first_lines(lines, feeds, ["user_id", "created_at", "tweet"])
    first = F.struct(F.col("created_at").isNull().alias("undated"), "created_at", "tweet_id", "user_id", "tweet")
    by_author = posts.withColumn("text", bare_text("tweet")).where("text <> ''").groupBy(F.sha2("text", 256).alias("text"), "user_id").agg(
        F.min(first).alias("first"), F.max("created_at").alias("last_at"), F.count(F.lit(1)).alias("n_posts"))
    spread = by_author.groupBy("text").agg(F.min("first").alias("first"), F.max("last_at").alias("last_at"),
                                           F.sum("n_posts").alias("n_posts"), F.count("user_id").alias("n_authors"))
    return spread.where("n_authors >= 2").select(
        F.col("first.tweet_id").alias("first_tweet_id"), F.col("first.user_id").alias("first_user_id"),
        F.col("first.created_at").alias("first_at"), "last_at", "first.tweet", "n_posts", "n_authors")


def leading_feed_by_state(lines: DataFrame, feeds: DataFrame) -> DataFrame:
    """(state, feed_id, hashtag, n_posts, n_second): the export with most posts in each
    state, and how many the one in second place has.  A post counts once in every export
    that holds it, where its first line there puts it."""
    placed = lines.where(F.col("tweet_id").isNotNull()).groupBy("feed_id", "tweet_id").agg(
        F.min_by(F.struct("state"), "line_no").alias("at")).select("feed_id", "at.state")
    counts = placed.where(known_state()).groupBy("state", "feed_id").agg(F.count(F.lit(1)).alias("n_posts"))
    ranked = counts.join(broadcast_if_small(feeds.select("feed_id", "hashtag", "feed_rank")), "feed_id", "left")
    top = top_k_per_group(ranked, ["state"], [F.col("n_posts").desc(), F.col("feed_rank").asc_nulls_last(),
                                              F.col("feed_id").asc()], 2)
    first = F.max(F.when(F.col("rank") == 1, F.struct("feed_id", "hashtag", "n_posts")))
    second = F.coalesce(F.max(F.when(F.col("rank") == 2, F.col("n_posts"))), F.lit(0))
    return top.groupBy("state").agg(first.alias("f"), second.alias("n_second")).select("state", "f.*", "n_second")


def copying_links(lines: DataFrame, feeds: DataFrame, hours: int = 24) -> DataFrame:
    """(text, user_a, user_b): different accounts that posted the same text one after the
    other, at most ``hours`` apart.  Two posts of a text that lie so close have only such
    neighbours between them, so these links join the same accounts as all pairs would."""
    posts = first_lines(lines, feeds, ["user_id", "created_at", "tweet"]).withColumn("text", bare_text("tweet")).where(
        F.col("user_id").isNotNull() & F.col("created_at").isNotNull() & (F.col("text") != ""))
    posts = posts.select(F.sha2("text", 256).alias("text"), "user_id", "created_at")
    near = beside(posts, "text", "created_at", F.struct("user_id", "created_at"), part=hour_start("created_at"))
    return near.where((F.col("beside.user_id") != F.col("user_id"))
                      & (F.col("created_at") <= F.col("beside.created_at") + F.make_dt_interval(hours=F.lit(hours)))) \
        .select("text", F.col("beside.user_id").alias("user_a"), F.col("user_id").alias("user_b"))


def copying_networks(links: DataFrame) -> DataFrame:
    """(user_id, network_id, n_accounts, n_texts): accounts joined by copied texts, directly
    or through others; a network is named by its smallest account."""
    members = connected_components(links.select(F.col("user_a").alias("src"), F.col("user_b").alias("dst")))
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("n_accounts"))
    texts = links.select("text", F.explode(F.array("user_a", "user_b")).alias("node")).distinct() \
        .groupBy("node").agg(F.count(F.lit(1)).alias("n_texts"))
    return members.join(sizes, "component").join(texts, "node").select(
        F.col("node").alias("user_id"), F.col("component").alias("network_id"), "n_accounts", "n_texts")


def camp_mentions(lines: DataFrame, feeds: DataFrame) -> DataFrame:
    """(from_feed, to_feed, n_mentions, n_accounts, share): how often the accounts of each
    camp mention those of each camp.  An account belongs to the export with most of its
    posts; a post counts once for each handle in it, the author's own left out."""
    camps = broadcast_if_small(feeds.select("feed_id", "feed_rank"))
    posts = first_lines(lines, feeds, ["user_screen_name", "tweet"]).where(F.col("user_screen_name").isNotNull()) \
        .select("tweet_id", F.lower("user_screen_name").alias("account"), F.array_distinct(mentions("tweet")).alias("handles"))
    held = lines.where(F.col("tweet_id").isNotNull()).select("tweet_id", "feed_id").distinct().join(camps, "feed_id")
    in_feed = held.join(posts.select("tweet_id", "account"), "tweet_id").groupBy("account", "feed_rank", "feed_id") \
        .agg(F.count(F.lit(1)).alias("n"))
    camp = in_feed.groupBy("account").agg(F.min(F.struct(-F.col("n"), "feed_rank", "feed_id")).alias("most")) \
        .select("account", F.col("most.feed_id").alias("camp"))
    # Mentions are added up by pair of accounts, then by account and camp, before each join.
    said = posts.select("account", F.explode("handles").alias("handle")).where("account <> handle") \
        .groupBy("account", "handle").agg(F.count(F.lit(1)).alias("n"))
    to_camp = said.join(camp.select(F.col("account").alias("handle"), F.col("camp").alias("to_feed")), "handle") \
        .groupBy("account", "to_feed").agg(F.sum("n").alias("n"))
    between = to_camp.join(camp.withColumnRenamed("camp", "from_feed"), "account").groupBy("from_feed", "to_feed") \
        .agg(F.sum("n").alias("n_mentions"), F.count(F.lit(1)).alias("n_accounts"))
    ids = feeds.select(F.col("feed_id").alias("from_feed")).distinct()
    every = ids.withColumn("all", F.collect_list("from_feed").over(Window.partitionBy())) \
        .select("from_feed", F.explode("all").alias("to_feed"))
    return every.join(between, ["from_feed", "to_feed"], "left").na.fill(0, ["n_mentions", "n_accounts"]).withColumn(
        "share", F.try_divide("n_mentions", F.sum("n_mentions").over(Window.partitionBy("from_feed"))))
