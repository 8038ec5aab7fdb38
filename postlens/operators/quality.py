"""Data-quality reports over raw export lines: validation with quarantine,
per-export summaries and overlaps, repeated lines, missing values and
collection lag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.functions.columns import ntz_micros, post_day
from postlens.schema import RAW_COLUMNS

REASONS = ["missing_id", "missing_created_at", "bad_likes", "bad_retweets"]


def _bad_count(c: str) -> Column:
    v = F.col(c)
    return v.isNotNull() & (F.isnan(v) | (v < 0) | (v == float("inf")) | (v == float("-inf")))


def failure_reasons(lines: DataFrame) -> DataFrame:
    """Every line with ``reasons``, the list of rules it fails (maybe empty)."""
    checks = [
        F.when(F.col("tweet_id").isNull(), F.lit("missing_id")),
        F.when(F.col("created_at").isNull(), F.lit("missing_created_at")),
        F.when(_bad_count("likes"), F.lit("bad_likes")),
        F.when(_bad_count("retweet_count"), F.lit("bad_retweets")),
    ]
    return lines.withColumn("reasons", F.filter(F.array(*checks), lambda r: r.isNotNull()))


def split_valid(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(passing lines unchanged, failing lines whole with their ``reasons``)."""
    tagged = failure_reasons(lines)
    passed = tagged.where(F.size("reasons") == 0).drop("reasons")
    failed = tagged.where(F.size("reasons") > 0)
    return passed, failed


def validate_feed_rows(lines: DataFrame) -> DataFrame:
    """One row per failing (feed_id, line_no, reason); repeated lines give one row."""
    _, failed = split_valid(lines.select("feed_id", "line_no", "tweet_id", "created_at",
                                         "likes", "retweet_count"))
    return failed.select("feed_id", "line_no", F.explode("reasons").alias("reason")).distinct()


def feed_summary(lines: DataFrame, feeds: DataFrame) -> DataFrame:
    """Per export: lines, distinct posts, repeated lines, missing ids and the
    posting-time range; exports without lines report zeros."""
    per_feed = lines.groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.countDistinct("tweet_id").alias("n_posts"),
        F.countDistinct("line_no").alias("_n_line_no"),
        F.count(F.when(F.col("tweet_id").isNull(), F.lit(1))).alias("n_null_ids"),
        F.min("created_at").alias("first_created_at"),
        F.max("created_at").alias("last_created_at"),
    )
    zero = F.lit(0).cast("long")
    out = feeds.select("feed_id", "hashtag").join(per_feed, "feed_id", "left").select(
        "feed_id", "hashtag",
        F.coalesce("n_lines", zero).alias("n_lines"),
        F.coalesce("n_posts", zero).alias("n_posts"),
        (F.coalesce("n_lines", zero) - F.coalesce("_n_line_no", zero)).alias("n_repeated_lines"),
        F.coalesce("n_null_ids", zero).alias("n_null_ids"),
        "first_created_at", "last_created_at",
    )
    return out.orderBy("feed_id")


def _pairs(ids: Column) -> Column:
    """All (a, b) with a < b from an array of distinct ids."""
    return F.flatten(F.transform(
        ids, lambda a: F.transform(F.filter(ids, lambda b: b > a),
                                   lambda b: F.struct(a.alias("a"), b.alias("b")))))


def feed_overlap(lines: DataFrame, feeds: DataFrame) -> DataFrame:
    """Distinct posts shared by each unordered pair of exports (0 when none).

    Each post's set of exports is gathered on the post id (at most one entry
    per export), and pairs are formed inside that small set.  The report has a
    row for every pair of exports; these are laid out by many tasks, each
    pairing its share of the exports with the later ones.
    """
    per_post = (lines.where(F.col("tweet_id").isNotNull())
                .select("tweet_id", "feed_id").distinct()
                .groupBy("tweet_id").agg(F.array_sort(F.collect_set("feed_id")).alias("ids")))
    shared = (per_post.select(F.explode(_pairs(F.col("ids"))).alias("p"))
              .groupBy(F.col("p.a").alias("feed_a"), F.col("p.b").alias("feed_b"))
              .agg(F.count(F.lit(1)).alias("n_shared")))
    all_ids = feeds.agg(F.array_sort(F.collect_set("feed_id")).alias("ids"))
    later = all_ids.select("ids", F.posexplode("ids").alias("at", "feed_a")).select(
        "feed_a", F.slice("ids", F.col("at") + 2, F.size("ids")).alias("later"))
    all_pairs = later.repartition("feed_a").select("feed_a", F.explode("later").alias("feed_b"))
    out = all_pairs.join(shared, ["feed_a", "feed_b"], "left").select(
        "feed_a", "feed_b", F.coalesce("n_shared", F.lit(0).cast("long")).alias("n_shared"))
    return out.orderBy("feed_a", "feed_b")


def duplicate_lines_report(lines: DataFrame) -> DataFrame:
    """(feed_id, line_no) loaded more than once; ``identical`` when every copy
    is equal in every column (nulls equal to nulls).

    Copies are compared by two hashes of the whole row, 96 bits together, so only the
    keys and hashes are shuffled and not the texts.
    """
    columns = [F.col(c) for c in RAW_COLUMNS]
    # Hashes skip nulls; the flags tell apart rows that hold one value in different columns.
    flags = F.concat(*(F.when(c.isNull(), "1").otherwise("0") for c in columns))
    row = F.struct(F.xxhash64(flags, *columns), F.hash(flags, *columns))
    return (lines.groupBy("feed_id", "line_no")
            .agg(F.count(F.lit(1)).alias("copies"), F.min(row).alias("_lo"), F.max(row).alias("_hi"))
            .where(F.col("copies") > 1)
            .select("feed_id", "line_no", "copies", (F.col("_lo") == F.col("_hi")).alias("identical")))


# A value that is empty or only white space (Unicode White_Space property).
BLANK = r"^\p{IsWhite_Space}*$"


def column_null_report(lines: DataFrame) -> DataFrame:
    """Rows, nulls and blanks of every column, all in one pass over the table."""
    fields = lines.schema.fields
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for f in fields:
        aggs.append(F.count(F.when(F.col(f.name).isNull(), F.lit(1))).alias(f"null__{f.name}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count(F.when(F.col(f.name).rlike(BLANK), F.lit(1))).alias(f"blank__{f.name}"))
    totals = lines.agg(*aggs)
    entries = [
        F.struct(F.lit(f.name).alias("column_name"),
                 F.col(f"null__{f.name}").alias("n_null"),
                 (F.col(f"blank__{f.name}") if isinstance(f.dataType, T.StringType)
                  else F.lit(None).cast("long")).alias("n_blank"))
        for f in fields
    ]
    out = totals.select("n_rows", F.explode(F.array(*entries)).alias("e")).select(
        F.col("e.column_name").alias("column_name"), "n_rows",
        F.col("e.n_null").alias("n_null"), F.col("e.n_blank").alias("n_blank"))
    return out


def collection_lag_daily(lines: DataFrame, late_hours: int = 72) -> DataFrame:
    """Per posting day: lines, lines collected more than ``late_hours`` after
    posting, and the largest lag in hours."""
    lag_us = ntz_micros("collected_at") - ntz_micros("created_at")
    out = lines.groupBy(post_day("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(lag_us > F.lit(late_hours * 3_600_000_000), F.lit(1))).alias("n_late"),
        F.max(lag_us / F.lit(3_600_000_000.0)).alias("max_lag_hours"),
    )
    return out.orderBy(F.col("day").asc_nulls_last())


