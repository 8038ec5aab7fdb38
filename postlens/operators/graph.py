"""The mention graph: who mentions whom, its connected communities and a
stationary importance score.

Both analyses iterate joins and aggregates over edge and node DataFrames.
Every iteration's node table is written to the shared folder and read back, so the
lineage stays one step long and a lost executor only recomputes one step.
The small per-iteration convergence numbers are the only values brought to
the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.operators.tags import post_mentions
from postlens.session import run_dir
from postlens.sources.runs import remove_own

#: Scores are sent to all executors, through the driver, in every round only if they are this few.
MAX_BROADCAST_NODES = 20_000


def mention_links(lines: DataFrame, feeds: DataFrame) -> DataFrame:
    """(tweet_id, src, dst): the lower-cased author handle and each handle its
    post mentions (repeats kept), from each post's first export line."""
    m = post_mentions(lines, feeds).where(F.col("user_screen_name").isNotNull())
    return m.select("tweet_id", F.lower("user_screen_name").alias("src"),
                    F.explode("handles").alias("dst"))


class _Iterations:
    """Each iteration's table is written as Parquet to a fresh folder under
    the shared folder and read back, so lineage is one step long and a lost
    executor recomputes at most one step.  The previous step's folder, made
    by this run, is removed once the next one is written."""

    def __init__(self, spark, name: str):
        self.spark = spark
        self.base = run_dir(spark, name)
        self.i = 0
        self.previous: str | None = None

    def write(self, df: DataFrame) -> DataFrame:
        path = f"{self.base}/step-{self.i}"
        self.i += 1
        df.write.parquet(path)
        if self.previous is not None:
            remove_own(self.spark, self.previous)
        self.previous = path
        return self.spark.read.parquet(path)


def _both_ways(pairs: DataFrame) -> DataFrame:
    """(u, v) for every edge in both directions."""
    return pairs.select("u", "v").unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _star(pairs: DataFrame, larger: bool) -> DataFrame:
    """One star step over edges (u, v): each node ``u`` finds the smallest node
    ``m`` among itself and its neighbours, and its larger (or its smaller)
    neighbours are linked to ``m`` instead of ``u``.

    The smallest neighbour comes from an aggregate that combines before the
    shuffle, and is joined back to the edges, so a hub with many neighbours is
    never gathered in one group and the planner may split its rows.
    """
    around = _both_ways(pairs) if larger else pairs
    least = around.groupBy(F.col("u").alias("hub")).agg(F.min("v").alias("m"))
    near = around.join(least, F.col("u") == F.col("hub")).select("u", "v", F.least("u", "m").alias("m"))
    if larger:
        out = near.where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        out = near.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            near.select("u", F.col("m").alias("v")))
    return out.where(F.col("u") != F.col("v")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component): the smallest node id reachable from each node.

    ``edges`` holds (src, dst) pairs, read as undirected; rows with a null end
    are ignored.  Alternating star steps relink larger neighbours and then
    smaller neighbours to the smallest node nearby, until every node hangs
    directly from the smallest node of its component.  The number of edges
    never grows, and a component of any size takes about log(size) rounds.
    """
    store = _Iterations(edges.sparkSession, "connected_components")
    ends = edges.select(F.col("src").alias("u"), F.col("dst").alias("v")).where(
        F.col("u").isNotNull() & F.col("v").isNotNull())
    nodes_path = f"{store.base}/nodes"
    _both_ways(ends).select(F.col("u").alias("node")).distinct().write.parquet(nodes_path)
    # Each edge once, from its larger to its smaller end.
    links = store.write(ends.where(F.col("u") != F.col("v"))
                        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        links = store.write(_star(_star(links, larger=True), larger=False))
    nodes = edges.sparkSession.read.parquet(nodes_path)
    return nodes.join(links.select(F.col("u").alias("node"), "v"), "node", "left").select(
        "node", F.coalesce("v", "node").alias("component"))


def mention_components(lines: DataFrame, feeds: DataFrame) -> DataFrame:
    """(handle, component) over the undirected mention graph."""
    links = mention_links(lines, feeds).select("src", "dst")
    out = connected_components(links)
    return out.select(F.col("node").alias("handle"), "component")


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
             max_iterations: int = 1000) -> DataFrame:
    """(node, score): the fixed point of PageRank with weighted edges.

    ``edges`` holds (src, dst, w).  A node without out-edges spreads its
    score evenly over all nodes; scores sum to 1.  Iterates until the total
    absolute change is below ``tol``.

    Nodes without in-edges all have the same score, so a single number stands for
    them and the rounds only pass over the nodes that something links to.
    """
    spark = edges.sparkSession
    store = _Iterations(spark, "pagerank")
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_weight"))
    ends = edges.select(F.col("src").alias("node"), F.lit(True).alias("has_out"), F.lit(False).alias("linked")).unionByName(
        edges.select(F.col("dst").alias("node"), F.lit(False).alias("has_out"), F.lit(True).alias("linked")))
    nodes_path, shares_path, probs_path = (f"{store.base}/{name}" for name in ("nodes", "shares", "edges"))
    ends.groupBy("node").agg(F.max("has_out").alias("has_out"), F.max("linked").alias("linked")).write.parquet(nodes_path)
    nodes = spark.read.parquet(nodes_path)
    n, n_linked, n_dangling = nodes.agg(F.count(F.lit(1)), F.count_if("linked"), F.count_if(~F.col("has_out"))).first()
    if n == 0:
        return spark.createDataFrame([], "node string, score double")

    def joined(scores: DataFrame) -> DataFrame:
        return F.broadcast(scores) if n_linked <= MAX_BROADCAST_NODES else scores.hint("merge")

    edges.join(out_w, "src").join(nodes.select(F.col("node").alias("src"), "linked"), "src").select(
        "src", "dst", (F.col("w") / F.col("out_weight")).alias("p"), "linked").write.parquet(shares_path)
    shares = spark.read.parquet(shares_path)
    shares.where("linked").select("src", "dst", "p").write.parquet(probs_path)
    probs = spark.read.parquet(probs_path)
    # What each node gets from those without in-edges, as a multiple of their score.
    even = shares.where(~F.col("linked")).groupBy(F.col("dst").alias("node")).agg(F.sum("p").alias("even"))
    ranks = store.write(nodes.where("linked").join(even, "node", "left").select(
        "node", "has_out", F.coalesce("even", F.lit(0.0)).alias("even"), F.lit(1.0 / n).alias("score")))
    unlinked, dangling = 1.0 / n, n_dangling / n
    for _ in range(max_iterations):
        contrib = (probs.join(joined(ranks.select(F.col("node").alias("src"), F.col("score").alias("s"))), "src")
                   .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("p") * F.col("s")).alias("c")))
        before, unlinked = unlinked, (1.0 - damping) / n + damping * dangling / n
        ranks = store.write(ranks.join(joined(contrib), "node", "left").select(
            "node", "has_out", "even",
            (F.lit(unlinked) + F.lit(damping) * (F.coalesce("c", F.lit(0.0)) + F.col("even") * F.lit(before)))
            .alias("score"), F.col("score").alias("old")))
        stats = ranks.agg(F.sum(F.abs(F.col("score") - F.col("old"))).alias("delta"),
                          F.sum(F.when(~F.col("has_out"), F.col("score"))).alias("dangling")).first()
        dangling = stats.dangling or 0.0
        delta = stats.delta + (n - n_linked) * abs(unlinked - before)
        if delta < tol:
            return ranks.select("node", "score").unionByName(
                nodes.where(~F.col("linked")).select("node", F.lit(unlinked).alias("score")))
    raise RuntimeError(f"scores still change by {delta} after {max_iterations} rounds")


def mention_rank(lines: DataFrame, feeds: DataFrame) -> DataFrame:
    """(handle, score): PageRank of the directed mention graph, an edge from
    author to each distinct handle of a post, weighted by posts, no self-loops."""
    links = (mention_links(lines, feeds).where(F.col("src") != F.col("dst"))
             .select("tweet_id", "src", "dst").distinct()
             .groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("w")))
    out = pagerank(links)
    return out.select(F.col("node").alias("handle"), "score")
