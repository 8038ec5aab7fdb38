"""One spelling for each client application and place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.operators.campaigns import SPACE

NAME_COLUMNS = ["source", "city", "state", "country"]


def _trimmed(name: str) -> Column:
    return F.regexp_replace(name, rf"^[{SPACE}]++|[{SPACE}]++$", "")


def renames(posts: DataFrame) -> DataFrame:
    """(field, spelling, name): every spelling in ``NAME_COLUMNS`` that gives way to a more
    frequent one.  Spellings of a name differ only in case or outer white space; of
    equally frequent ones the smallest in code-point order stays."""
    values = F.array(*(F.struct(F.lit(c).alias("field"), _trimmed(c).alias("spelling")) for c in NAME_COLUMNS))
    counts = posts.select(F.inline(values)).where(F.col("spelling").isNotNull()) \
        .groupBy("field", "spelling").agg(F.count(F.lit(1)).alias("n"))
    same = Window.partitionBy("field", F.lower("spelling")).orderBy(F.col("n").desc(), "spelling")
    return counts.select("field", "spelling", F.first("spelling").over(same).alias("name")).where("spelling <> name")


def unify_names(posts: DataFrame, renamed: DataFrame) -> DataFrame:
    """(tweet_id, source, city, state, country, changed): each post with the names that
    ``renames`` settled on.  Null stays null, and white space alone becomes empty."""
    out = posts.select("tweet_id", *NAME_COLUMNS, *(_trimmed(c).alias(f"_{c}") for c in NAME_COLUMNS))
    for c in NAME_COLUMNS:
        names = renamed.where(F.col("field") == c).select(F.col("spelling").alias(f"_{c}"), F.col("name").alias(f"_new_{c}"))
        out = out.join(names, f"_{c}", "left")
    new = {c: F.coalesce(f"_new_{c}", f"_{c}") for c in NAME_COLUMNS}
    changed = F.lit(False)
    for c in NAME_COLUMNS:
        changed |= ~F.col(c).eqNullSafe(new[c])
    return out.select("tweet_id", *(new[c].alias(c) for c in NAME_COLUMNS), changed.alias("changed"))
