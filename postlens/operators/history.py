"""The history of like and repost counts, of daily totals and of profiles, and comparing tables.

What was collected about each post is kept beside the periods made from it, so that a
later export, even one with older collections, gives the same periods as making them all
anew, and only posts that it names are worked on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.columns import post_day, to_count
from postlens.operators.ordered import beside
from postlens.operators.prepare import with_feed_rank

COUNTS = ["likes", "retweet_count"]


def _one_per_time(lines: DataFrame) -> DataFrame:
    """The line that counts for each post and collection time: highest rank, then line number."""
    order = F.struct(F.col("feed_rank").isNotNull(), "feed_rank", "line_no")
    best = F.max_by(F.struct("feed_rank", "line_no", *COUNTS), order)
    return lines.groupBy("tweet_id", "collected_at").agg(best.alias("b")).select("tweet_id", "collected_at", "b.*")


def observations(lines: DataFrame, feeds: DataFrame) -> DataFrame:
    """(tweet_id, collected_at, feed_rank, line_no, likes, retweet_count): what each
    collection says about each post."""
    ranked = with_feed_rank(lines.where(F.col("tweet_id").isNotNull())
                            .select("tweet_id", "collected_at", "feed_id", "line_no", *COUNTS), feeds)
    return _one_per_time(ranked)


def periods(seen: DataFrame) -> DataFrame:
    """(tweet_id, valid_from, valid_to, likes, retweet_count) from observations: a period
    lasts until a collection with other counts; a post's last one has no end."""
    before = beside(seen, "tweet_id", "collected_at", F.struct(*COUNTS))
    same = F.col("beside").isNotNull()
    for c in COUNTS:
        same &= F.col(c).eqNullSafe(F.col(f"beside.{c}"))
    opened = before.where(~same).drop("beside")
    return beside(opened, "tweet_id", "collected_at", F.col("collected_at"), later=True).select(
        "tweet_id", F.col("collected_at").alias("valid_from"), F.col("beside").alias("valid_to"), *COUNTS)


def extend_history(history: DataFrame, seen: DataFrame, new: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The periods and observations after ``new`` observations came in.  Posts that these
    do not name keep their periods."""
    everything = _one_per_time(seen.unionByName(new))
    touched = new.select("tweet_id").distinct()
    fresh = periods(everything.join(touched, "tweet_id", "left_semi"))
    return history.join(touched, "tweet_id", "left_anti").unionByName(fresh), everything


def compare_tables(stored: DataFrame, rebuilt: DataFrame, key: str) -> DataFrame:
    """(key, status, changed_columns) for each key on which two tables with the same
    columns differ: ``added`` to the rebuilt table, ``removed`` from it, or ``changed``.
    Keys must not repeat; rows with a null key are left out."""
    columns = sorted(c for c in stored.columns if c != key)
    sides = [t.where(F.col(key).isNotNull()).select(key, F.struct(*columns).alias(side))
             for t, side in ((stored, "_old"), (rebuilt, "_new"))]
    both = sides[0].join(sides[1], key, "full")
    names = F.array_compact(F.array(*(
        F.when(~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")), F.lit(c)) for c in columns)))
    status = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").otherwise("changed")
    out = both.select(key, status.alias("status"), names.alias("_names"))
    return out.where((F.col("status") != "changed") | (F.size("_names") > 0)).select(
        key, "status", F.when(F.col("status") == "changed", F.col("_names")).otherwise(
            F.array().cast("array<string>")).alias("changed_columns"))


def report_revisions(lines: DataFrame, feeds: DataFrame) -> DataFrame:
    """(day, as_of, n_posts, likes, retweets): the totals of each posting day as they stood
    at the end of each date on which posts of that day were collected.

    Each date's collections are turned into what they change in the totals, and the
    changes are added up, so no post is counted anew for every later date.
    """
    ranked = with_feed_rank(lines.where(F.col("tweet_id").isNotNull()).select(
        "tweet_id", "created_at", "collected_at", "feed_id", "line_no", *COUNTS), feeds)
    order = F.struct("collected_at", F.col("feed_rank").isNotNull(), "feed_rank", "line_no")
    counts = F.struct(*(F.coalesce(to_count(c), F.lit(0)).alias(c) for c in COUNTS))
    daily = ranked.groupBy("tweet_id", post_day("collected_at").alias("as_of")).agg(
        F.max_by(counts, order).alias("now"), F.min("created_at").alias("created_at"))
    post = Window.partitionBy("tweet_id")
    steps = daily.select("as_of", "now", post_day(F.min("created_at").over(post)).alias("day"),
                         F.lag("now").over(post.orderBy("as_of")).alias("then"))
    changes = steps.groupBy("day", "as_of").agg(
        F.count_if(F.col("then").isNull()).alias("n_posts"),
        *(F.sum(F.col(f"now.{c}") - F.coalesce(f"then.{c}", F.lit(0))).alias(c) for c in COUNTS))
    so_far = Window.partitionBy("day").orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)
    return changes.select("day", "as_of", F.sum("n_posts").over(so_far).alias("n_posts"),
                          F.sum("likes").over(so_far).alias("likes"), F.sum("retweet_count").over(so_far).alias("retweets"))


def profile_at_post(posts: DataFrame, profiles: DataFrame) -> DataFrame:
    """(tweet_id, profile_id, fetched_at, user_description, user_followers_count): each
    post with its author's last profile fetched by the time of the post; of profiles
    fetched at once, the one with the highest id.  Without one the columns are null.

    Posts and profiles of an author are put in one order of time, day by day; each day
    starts from the last profile of the days before.  An author with very many posts is
    thus spread over the days, and posts are never paired with all profiles.
    """
    profile = F.struct("collected_at", "profile_id", "user_description", "user_followers_count")
    known = F.col("user_id").isNotNull() & F.col("created_at").isNotNull()
    fetched = profiles.where(F.col("user_id").isNotNull() & F.col("collected_at").isNotNull()).select(
        "user_id", F.col("collected_at").alias("at"), F.lit(False).alias("is_post"), profile.alias("profile"))
    events = posts.where(known).select("user_id", F.col("created_at").alias("at"), F.lit(True).alias("is_post"), "tweet_id") \
        .unionByName(fetched, allowMissingColumns=True).withColumn("day", F.to_date("at"))
    past = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("user_id", "day").agg(F.max("profile").alias("last")) \
        .select("user_id", "day", F.max("last").over(past).alias("before"))
    today = Window.partitionBy("user_id", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    found = events.withColumn("latest", F.max("profile").over(today)).where("is_post").join(days, ["user_id", "day"]) \
        .select("tweet_id", F.coalesce("latest", "before").alias("p"))
    rest = posts.where(~known).select("tweet_id")
    return found.unionByName(rest, allowMissingColumns=True).select(
        "tweet_id", "p.profile_id", F.col("p.collected_at").alias("fetched_at"), "p.user_description", "p.user_followers_count")
