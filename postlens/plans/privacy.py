"""Jobs that protect authors: a shareable copy of the clean table, and deletion requests."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from postlens.operators import privacy as P
from postlens.plans.common import run_report
from postlens.session import run_dir
from postlens.sources.tables import read_feed_posts, read_posts, read_table


def shareable_posts_job(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """The clean table with authors masked and places coarsened until ten authors share
    each.  Without a ``secret`` the codes of authors are new in every run."""
    return run_report(spark, "shareable_posts", P.shareable_posts(read_posts(spark, tables_dir), secret or secrets.token_hex(32)))


def erase_accounts(spark: SparkSession, tables_dir: str, closed: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Carry out deletion requests for the accounts in ``closed`` (user_id).

    ``out_dir`` gets ``feed_posts``, ``posts`` and ``author_profiles`` without their rows,
    and without mentions of their handles in the texts of the exports.  The tables read
    stay as they are until the new ones take their place.  Returns (feed_id, line_no, tweet,
    user_description, n_masked) of the export lines that remain.
    """
    out = out_dir or run_dir(spark, "erase_accounts")
    tables = {"feed_posts": read_feed_posts(spark, tables_dir).dropDuplicates(P.LINE), "posts": read_posts(spark, tables_dir),
              "author_profiles": read_table(spark, tables_dir, "author_profiles")}
    closed.select("user_id").where("user_id is not null").distinct().write.parquet(f"{out}/closed")
    closed = spark.read.parquet(f"{out}/closed")
    P.handles_of(closed, *tables.values()).write.parquet(f"{out}/handles")
    for name, table in tables.items():
        kept = table.join(closed, "user_id", "left_anti").select(*table.columns)
        if name == "feed_posts":
            kept = P.mask_mentions(kept, spark.read.parquet(f"{out}/handles"))
        kept.write.parquet(f"{out}/{name}")
    return spark.read.parquet(f"{out}/feed_posts").select(*P.LINE, *P.TEXTS, "n_masked")
