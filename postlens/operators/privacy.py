"""Protecting authors: a post table that may be shared, and the removal of closed accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.columns import post_day
from postlens.functions.text import mentions
from postlens.session import run_dir

#: A place from its smallest part to its largest.
PLACE = ["city", "state", "country", "continent"]
LINE = ["feed_id", "line_no"]
TEXTS = ["tweet", "user_description"]


def _key(columns: list[str]) -> Column:
    """One text for a combination of values, in which null equals null only."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def coarsen_places(posts: DataFrame, authors: int = 10) -> DataFrame:
    """(place, city, state, country, continent): for every combination of places in
    ``posts``, named by ``place``, how much of it may be told.

    The parts are left out one after another, the smallest first, in all combinations that
    fewer than ``authors`` authors share by then.  Combinations that still have fewer at
    the end are missing.  Posts are read once; the steps work on places and their authors.
    """
    spark, folder = posts.sparkSession, run_dir(posts.sparkSession, "coarsen_places")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    seen = stored(posts.select(*PLACE, "user_id").distinct().withColumn("place", _key(PLACE)), "authors")
    known = seen.where(F.col("user_id").isNotNull()).select("place", "user_id")
    places = seen.select("place", *PLACE).distinct()
    for part in [*PLACE, None]:
        now = places.withColumn("_now", _key(PLACE))
        shared = known.join(now.select("place", "_now"), "place").select("_now", "user_id").distinct() \
            .groupBy("_now").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= authors)
        if part is None:
            return stored(now.join(shared, "_now", "left_semi").select("place", *PLACE), "places")
        places = stored(now.join(shared, "_now", "left").withColumn(part, F.when(F.col("_n").isNotNull(), F.col(part)))
                        .select("place", *PLACE), part)


def shareable_posts(posts: DataFrame, secret: str, authors: int = 10) -> DataFrame:
    """(day, author_code, likes, retweet_count, source, city, state, country, continent):
    posts without texts and ids, in places that at least ``authors`` authors share.

    The code of an author depends on ``secret``: keep it to get the same codes in a later
    copy, and keep it from those who get the copy, as user ids are easily tried out.
    """
    code = F.sha2(F.concat(F.lit(secret), F.sha2(F.concat(F.lit(secret), F.col("user_id").cast("string")), 256)), 256)
    kept = posts.select(post_day("created_at").alias("day"), code.alias("author_code"), "likes", "retweet_count", "source",
                        _key(PLACE).alias("place"))
    return kept.join(coarsen_places(posts, authors), "place").drop("place")


def handles_of(accounts: DataFrame, *tables: DataFrame) -> DataFrame:
    """(handle): every lower-cased name that the accounts have in any of the tables."""
    names = None
    for table in tables:
        found = table.select("user_id", F.lower("user_screen_name").alias("handle")).where(F.col("handle").isNotNull()) \
            .distinct().join(accounts, "user_id", "left_semi").select("handle")
        names = found if names is None else names.unionByName(found)
    return names.distinct()


def mask_mentions(lines: DataFrame, handles: DataFrame) -> DataFrame:
    """``lines`` with ``@removed`` for every mention of a handle in the post text and the
    author bio, and ``n_masked``, the mentions replaced.  Lines are told apart by export and
    line number; only mentions are compared with the handles, so these may be any number."""
    said = F.array_distinct(F.concat(*(mentions(c) for c in TEXTS)))
    found = lines.select(*LINE, F.explode(said).alias("handle")).join(handles, "handle", "left_semi") \
        .groupBy(*LINE).agg(F.collect_set("handle").alias("_masked"))
    out = lines.join(found, LINE, "left")
    for c in TEXTS:
        out = out.withColumn(f"_{c}", F.regexp_extract_all(c, F.lit("@[A-Za-z0-9_]++|[^@]++|@"), F.lit(0)))

    def masked(piece: Column) -> Column:
        return piece.startswith("@") & F.array_contains("_masked", F.lower(F.substring(piece, 2, 1_000_000)))

    count = sum((F.coalesce(F.size(F.filter(f"_{c}", masked)), F.lit(0)) for c in TEXTS), F.lit(0))
    texts = {c: F.when(F.col("_masked").isNull(), F.col(c)).otherwise(F.array_join(
        F.transform(f"_{c}", lambda p: F.when(masked(p), "@removed").otherwise(p)), "")) for c in TEXTS}
    return out.withColumn("n_masked", F.when(F.col("_masked").isNull(), 0).otherwise(count).cast("long")) \
        .withColumns(texts).drop("_masked", *(f"_{c}" for c in TEXTS))
