"""Jobs on campaigns, on the history of counts and profiles, and on the names of places and clients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.operators import campaigns as C
from postlens.operators import history as H
from postlens.operators import names as N
from postlens.operators.places import fill_missing_states
from postlens.operators.prepare import first_lines, prepare_posts
from postlens.plans.common import run_report
from postlens.schema import CLEAN_COLUMNS
from postlens.session import run_dir
from postlens.sources.tables import read_feed_posts, read_feeds, read_posts, read_stop_words, read_table


def trending_hashtags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten hashtags of each day that rose most above their week before."""
    out = C.trending_hashtags(read_feed_posts(spark, tables_dir), read_feeds(spark, tables_dir))
    return run_report(spark, "trending_hashtags", out, ["day", "rank"])


def feed_keywords_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifty words that most set each export apart from the others."""
    out = C.feed_keywords(read_feed_posts(spark, tables_dir), read_feeds(spark, tables_dir),
                          read_stop_words(spark, tables_dir))
    return run_report(spark, "feed_keywords", out, ["feed_id", "rank"])


def copied_text_spread_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts that several accounts posted, with their first post."""
    out = C.copied_text_spread(read_feed_posts(spark, tables_dir), read_feeds(spark, tables_dir))
    return run_report(spark, "copied_text_spread", out)


def leading_feed_by_state_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The searched hashtag with most posts in each state."""
    out = C.leading_feed_by_state(read_feed_posts(spark, tables_dir), read_feeds(spark, tables_dir))
    return run_report(spark, "leading_feed_by_state", out, ["state"])


def fill_missing_states_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The state of every post, taken from the nearest known place where it is missing."""
    return run_report(spark, "fill_missing_states", fill_missing_states(read_posts(spark, tables_dir)))


def engagement_history_job(spark: SparkSession, tables_dir: str, previous: str | None = None,
                           out_dir: str | None = None) -> DataFrame:
    """Each post's like and repost counts as validity periods.

    ``out_dir`` gets the periods (``history``) and what they were made from
    (``observations``).  With ``previous``, the folder of an earlier run, the exports of
    ``tables_dir`` extend its history; the earlier folder stays as it is.
    """
    out = out_dir or run_dir(spark, "engagement_history")
    seen = H.observations(read_feed_posts(spark, tables_dir), read_feeds(spark, tables_dir))
    if previous is None:
        seen.write.parquet(f"{out}/observations")
        history = H.periods(spark.read.parquet(f"{out}/observations"))
    else:
        history, everything = H.extend_history(spark.read.parquet(f"{previous}/history"),
                                               spark.read.parquet(f"{previous}/observations"), seen)
        everything.write.parquet(f"{out}/observations")
    history.write.parquet(f"{out}/history")
    return spark.read.parquet(f"{out}/history")


def compare_clean_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every post that would be added, lost or changed if the clean table were rebuilt."""
    rebuilt = prepare_posts(read_feed_posts(spark, tables_dir), read_feeds(spark, tables_dir),
                            read_stop_words(spark, tables_dir))
    out = H.compare_tables(read_posts(spark, tables_dir).select(*CLEAN_COLUMNS), rebuilt, "tweet_id")
    return run_report(spark, "compare_clean_tables", out)


def report_revisions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each posting day's totals changed as later collections came in."""
    out = H.report_revisions(read_feed_posts(spark, tables_dir), read_feeds(spark, tables_dir))
    return run_report(spark, "report_revisions", out, ["day", "as_of"])


def profile_at_post_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each post with its author's profile as it was when the post was made."""
    out = H.profile_at_post(read_posts(spark, tables_dir), read_table(spark, tables_dir, "author_profiles"))
    return run_report(spark, "profile_at_post", out)


def copying_networks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts that post the same texts within a day of each other, as networks."""
    out = run_dir(spark, "copying_networks")
    C.copying_links(read_feed_posts(spark, tables_dir), read_feeds(spark, tables_dir)).write.parquet(f"{out}/links")
    return run_report(spark, "copying_networks", C.copying_networks(spark.read.parquet(f"{out}/links")), out_dir=out)


def camp_mentions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much the camps behind the searched hashtags mention each other and themselves."""
    out = C.camp_mentions(read_feed_posts(spark, tables_dir), read_feeds(spark, tables_dir))
    return run_report(spark, "camp_mentions", out, ["from_feed", "to_feed"])


def unify_report_names_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every post with one spelling for each client application and place.  The list of
    renamed spellings is stored beside the report; being small, it is then broadcast."""
    out = run_dir(spark, "unify_report_names")
    posts = first_lines(read_feed_posts(spark, tables_dir), read_feeds(spark, tables_dir), N.NAME_COLUMNS)
    N.renames(posts).write.parquet(f"{out}/renames")
    return run_report(spark, "unify_report_names", N.unify_names(posts, spark.read.parquet(f"{out}/renames")), out_dir=out)
