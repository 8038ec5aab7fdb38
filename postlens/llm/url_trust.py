"""Filtering pages by rules, and by the company their hosts keep.

Rules allow or block hosts and paths.  For pages that no rule covers, the link graph
decides: trust starts at hosts with allowed pages and follows links, since good hosts
tend to link to good ones; distrust starts at hosts most of whose pages are blocked and
goes against the links, since who links to bad hosts is suspect.  Both are personalised
PageRanks over the same host graph.  A host is blocked if too small a share of what
reaches it is trust.

All steps are DataFrame joins and aggregates; only the total change of a round and the
sums of the seeds reach the Spark driver.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.session import run_dir

#: Host and path: what follows the first "://", cut at the path, query and fragment.
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: A host named in a page: in a full link, or as the owner in a copyright line.
NAMED_HOST = r"(?<=//|&copy; )[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
#: Rounds that are planned together before their result is stored.
ROUNDS_AT_ONCE = 4


class Rule(NamedTuple):
    """A verdict for a host with its subdomains and the paths under one."""

    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    """The host with A-Z lower-cased; empty for a null url or one without "://"."""
    return F.coalesce(F.translate(F.regexp_extract(url, URL, 1), ascii_uppercase, ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def match_rule(host: Column, path: Column, rules: list[Rule]) -> tuple[Column, Column]:
    """The longest fitting rule, written as host and path, and its verdict; nulls if none fits."""
    name = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        name = F.when(fits, rule.host + rule.path).otherwise(name)
        verdict = F.when(fits, rule.verdict).otherwise(verdict)
    return name, verdict


def host_links(pages: DataFrame) -> DataFrame:
    """(src, dst, n): how many pages of a host name each other host."""
    named = F.array_distinct(F.transform(F.regexp_extract_all("html", F.lit(NAMED_HOST), F.lit(0)),
                                         lambda h: F.translate(h, ascii_uppercase, ascii_lowercase)))
    return (pages.select(F.col("host").alias("src"), F.explode(named).alias("dst"))
            .where((F.col("src") != "") & (F.col("src") != F.col("dst")))
            .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n")))


def propagate(links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """(host, trust, distrust) of every host that either reaches.

    ``links`` holds (src, dst, n), ``seeds`` (host, trust, distrust) with non-negative
    weights.  Each column of seeds is scaled to a sum of 1.  Trust moves along the
    links, distrust against them, each split by the links' weights; a share of
    ``damping`` moves on in every round.  Rounds go on until the total change is below
    ``tolerance``; as every round shrinks the change by ``damping``, this always ends.
    """
    spark, out = links.sparkSession, run_dir(links.sparkSession, "url_trust")
    ways = links.select(F.lit("trust").alias("kind"), "src", "dst", "n").unionByName(
        links.select(F.lit("distrust").alias("kind"), F.col("dst").alias("src"), F.col("src").alias("dst"), "n"))
    totals = ways.groupBy("kind", "src").agg(F.sum("n").alias("total"))
    ways.join(totals, ["kind", "src"]).select("kind", "src", "dst", (F.col("n") / F.col("total")).alias("share")) \
        .write.parquet(f"{out}/links")
    ways = spark.read.parquet(f"{out}/links")
    total = seeds.agg(F.sum("trust"), F.sum("distrust")).first()
    start = None
    for kind, all_of_kind in zip(("trust", "distrust"), total):
        part = seeds.where(F.col(kind) > 0).select(F.lit(kind).alias("kind"), "host",
                                                   (F.col(kind) / F.lit(float(all_of_kind or 1))).alias("seed"))
        start = part if start is None else start.unionByName(part)
    start.write.parquet(f"{out}/seeds")
    start = spark.read.parquet(f"{out}/seeds")
    rank, done = start.select("kind", "host", F.col("seed").alias("value")), 0
    while True:
        before = rank
        for _ in range(ROUNDS_AT_ONCE):
            moved = ways.join(rank.withColumnRenamed("host", "src"), ["kind", "src"]).select(
                "kind", F.col("dst").alias("host"), (F.col("share") * F.col("value") * damping).alias("value"))
            rank = (moved.unionByName(start.select("kind", "host", (F.col("seed") * (1 - damping)).alias("value")))
                    .groupBy("kind", "host").agg(F.sum("value").alias("value")))
        done += 1
        rank.write.parquet(f"{out}/rank-{done}")
        rank = spark.read.parquet(f"{out}/rank-{done}")
        change = (rank.unionByName(before.withColumn("value", -F.col("value"))).groupBy("kind", "host")
                  .agg(F.sum("value").alias("d")).agg(F.sum(F.abs("d"))).first()[0])
        if (change or 0.0) < tolerance:
            break
    value = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("value")).otherwise(0.0)).alias(kind)
    return rank.groupBy("host").agg(value("trust"), value("distrust"))


def host_seeds(ruled: DataFrame) -> DataFrame:
    """(host, trust, distrust) from the rules' verdicts in column ``ruled``, null where none fits.

    Trust is the share of a host's pages that are allowed.  Distrust is the share that
    is blocked less the share that no rule covers, so that a rule for one path does not
    condemn a host whose other pages are no part of it.
    """
    share = lambda which: F.count(F.when(which, 1)) / F.count(F.lit(1))
    blocked, open_ = share(F.col("ruled") == "block"), share(F.col("ruled").isNull())
    return ruled.groupBy("host").agg(share(F.col("ruled") == "allow").alias("trust"),
                                     F.greatest(blocked - open_, F.lit(0.0)).alias("distrust"))


def judge_pages(pages: DataFrame, rules: list[Rule], min_trust: float = 0.5) -> DataFrame:
    """(page_id, host, path, rule, verdict, trust, distrust) for every page.

    The longest fitting rule decides; else a page is blocked if trust makes up less
    than ``min_trust`` of what reached its host, both in the unit of the seeds.  Without
    links and with the default, that is where rules block over half of the host's pages.
    Pages of hosts that nothing reached, and pages without a host, are allowed.  A null
    html links to nothing; repeated rows are judged each by itself.
    """
    placed = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "html")
    rule, verdict = match_rule(F.col("host"), F.col("path"), rules)
    ruled = placed.withColumns({"rule": rule, "ruled": verdict})
    seeds = host_seeds(ruled)
    reached = propagate(host_links(placed), seeds)
    trust, distrust = (F.col(kind) * F.lit(total or 0.0) for kind, total in zip(
        ("trust", "distrust"), seeds.agg(F.sum("trust"), F.sum("distrust")).first()))
    # The margin keeps rounding from deciding a tie.
    bad = trust < min_trust * (1 - 1e-9) * (trust + distrust)
    return ruled.drop("html").join(reached, "host", "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce("ruled", F.when(bad, "block").otherwise("allow")).alias("verdict"), "trust", "distrust")
