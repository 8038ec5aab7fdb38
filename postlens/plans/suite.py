"""The end-to-end run: raw exports (stored lines or CSV export files) ->
clean table -> the twelve chart reports.

The clean table is prepared once and stored (Parquet and CSV); every report
then reads the stored table, so tokenizing and deduplication are never
repeated.  Rankings of posts attach text from the same raw exports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.operators import ranking as K
from postlens.operators import reports as R
from postlens.operators.prepare import attach_post_text
from postlens.plans.cleaning import prepare_posts_from_exports, prepare_posts_to
from postlens.plans.common import store_report
from postlens.session import run_dir
from postlens.sources.csv_io import read_counts, read_exports, write_counts
from postlens.sources.export import (export_heatmap, export_json_array, export_name_value,
                                     export_series)
from postlens.sources.tables import read_feed_posts, read_feeds


def report_suite_job(spark: SparkSession, tables_dir: str, exports_dir: str | None = None) -> DataFrame:
    """Prepare the clean table and write all twelve reports with their
    exports; returns one row per report: name, rows and output folder.

    The raw lines come from the stored export-line table, or, with
    ``exports_dir``, straight from the CSV export files the export table lists.
    """
    root = run_dir(spark, "report_suite")
    feeds = read_feeds(spark, tables_dir)
    if exports_dir is None:
        posts = prepare_posts_to(spark, tables_dir, f"{root}/clean")
        lines = read_feed_posts(spark, tables_dir)
    else:
        posts = prepare_posts_from_exports(spark, exports_dir, tables_dir, f"{root}/clean")
        lines = read_exports(spark, exports_dir, feeds)
    done: list[tuple[str, int, str]] = []

    def finish(name: str, report: DataFrame, order: list[str], export=None) -> DataFrame:
        out = f"{root}/{name}"
        back = store_report(spark, report, out, order)
        if export is not None:
            export(back, f"{out}/json")
        done.append((name, back.count(), out))
        return back

    finish("daily_posts", R.daily_posts(posts), ["day"],
           lambda d, p: export_series(d, "day", "n_posts", p))
    finish("daily_likes", R.daily_likes(posts), ["day"],
           lambda d, p: export_series(d, "day", "likes", p))
    finish("daily_retweets", R.daily_retweets(posts), ["day"],
           lambda d, p: export_series(d, "day", "retweets", p))
    sources = finish("posts_by_source", R.posts_by_source(posts), ["source"])
    write_counts(sources, "source", "n_posts", f"{root}/posts_by_source/counts")
    finish("top_sources", K.top_sources(read_counts(spark, f"{root}/posts_by_source/counts",
                                                     "source", "n_posts")), ["rank"],
           lambda d, p: export_name_value(d, "source", "n_posts", p))
    finish("posts_by_state", R.posts_by_state(posts), ["state"],
           lambda d, p: export_series(d, "state", "n_posts", p))
    finish("retweets_by_state", R.retweets_by_state(posts), ["state"],
           lambda d, p: export_name_value(d, "state", "retweets", p))
    finish("geo_heatmap", R.geo_heatmap(posts), ["lat", "lng"], export_heatmap)
    words = finish("bio_word_counts", R.bio_word_counts(posts), ["word"])
    write_counts(words, "word", "n", f"{root}/bio_word_counts/counts")
    finish("top_bio_words", K.top_words(read_counts(spark, f"{root}/bio_word_counts/counts",
                                                    "word", "n")), ["rank"],
           lambda d, p: export_name_value(d, "word", "n", p))
    liked = attach_post_text(K.top_liked_posts(posts), lines, feeds)
    finish("top_liked_posts", liked.select("rank", "tweet_id", "likes", "tweet"), ["rank"],
           lambda d, p: export_json_array(d, "rank", ["tweet", "likes"], p))
    shared = attach_post_text(K.most_retweeted_post(posts), lines, feeds)
    finish("most_retweeted_post", shared.select("rank", "tweet_id", "retweet_count", "tweet"),
           ["rank"], lambda d, p: export_json_array(d, "rank", ["tweet", "retweet_count"], p))
    return spark.createDataFrame(done, "report string, n_rows bigint, path string").orderBy("report")
