"""Merkle manifests of a table: digests that prove which rows it holds.

The rows of a group, in order, are the leaves of a tree.  Every ``FANOUT`` consecutive
nodes have a parent, whose digest is that of their digests; the groups' top nodes are
the leaves of one more tree, whose top is the root.

A node is labelled with the interval of leaf ranks that it covers.  The intervals of a
level have equal widths, so a node's ancestor is found by a join on the bucket that
its interval starts in, and checked by containment.  A node's siblings are what its
parent's interval holds besides its own.  The hashes beside the way to the root, which
prove a row, are thus handed down from level to level, and no task ever sees more than
one family of nodes at a time, however many rows a group has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.session import run_dir

FANOUT = 3


def digest(*parts: Column) -> Column:
    """The SHA-256, as hex text, of the parts put together."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def record_digest(*columns: Column) -> Column:
    """The digest of a row: each value's text with its length in bytes before it, ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to with the siblings of its proof."""
    return F.aggregate(proof, leaf, lambda node, level: digest(level["left"], node, level["right"]))


def proof_digest(proof: Column) -> Column:
    """The digest of all siblings of a proof, from the leaf to the root."""
    return digest(F.array_join(F.transform(proof, lambda level: F.concat(level["left"], level["right"])), ""))


class _Store:
    """Writes tables to one folder and reads them back, so that lineage stays short."""

    def __init__(self, spark):
        self.spark, self.out, self.tables = spark, run_dir(spark, "manifest"), 0

    def __call__(self, df: DataFrame) -> DataFrame:
        self.tables += 1
        path = f"{self.out}/{self.tables}"
        df.write.parquet(path)
        return self.spark.read.parquet(path)


def _ranked(rows: DataFrame, order: list[str], store: _Store) -> DataFrame:
    """Add each row's interval of leaf ranks within its group, ``lo`` to ``hi``, and the
    group's number of rows ``n``.  Rows are sorted in ranges; only a range's number of
    rows is carried over to the next, so a group may be of any size."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = ["grp", *order]
    placed = store(rows.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
                   .withColumn("at", F.monotonically_increasing_id()))
    part = F.shiftright("at", 33).alias("part")
    ranges = placed.groupBy("grp", part).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("rows"))
    group = Window.partitionBy("grp")
    before = group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("grp", "part", (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("shift"),
                           F.sum("rows").over(group).alias("n"))
    return placed.withColumn("part", part).join(ranges, ["grp", "part"]) \
        .withColumn("lo", F.col("at") + F.col("shift")).withColumn("hi", F.col("lo") + 1).drop("part", "at", "shift")


def _bucket(width: int) -> Column:
    return F.floor(F.col("lo") / F.lit(width)).cast("long").alias("bucket")


def _families(nodes: DataFrame, width: int) -> DataFrame:
    """The parents, each covering up to ``width`` leaves, of the nodes of one level."""
    children = F.sort_array(F.collect_list(F.struct("lo", "hi", "node")))
    return nodes.groupBy("grp", "n", _bucket(width)).agg(children.alias("children")).select(
        "grp", "n", F.col("children")[0]["lo"].alias("lo"), F.element_at("children", -1)["hi"].alias("hi"),
        digest(F.array_join("children.node", "")).alias("node"), "children")


def _handed_down(nodes: DataFrame, parents: DataFrame, width: int) -> DataFrame:
    """Attach to each node what its parent knows, with the node's siblings put before the proof."""
    above = parents.select(F.col("grp").alias("_grp"), _bucket(width).alias("_bucket"), F.col("lo").alias("_lo"),
                           F.col("hi").alias("_hi"), F.col("children").alias("family"), "top", "root", "proof")
    inside = (F.col("grp") == F.col("_grp")) & (_bucket(width) == F.col("_bucket")) \
        & (F.col("lo") >= F.col("_lo")) & (F.col("hi") <= F.col("_hi"))

    def siblings(beside) -> Column:
        return F.array_join(F.transform(F.filter("family", beside), lambda c: c["node"]), "")

    level = F.struct(siblings(lambda c: c["hi"] <= F.col("lo")).alias("left"),
                     siblings(lambda c: c["lo"] >= F.col("hi")).alias("right"))
    return nodes.join(above, inside).select(*nodes.columns, "top", "root", F.concat(F.array(level), "proof").alias("proof"))


def _proved(leaves: DataFrame, store: _Store, of_tops) -> DataFrame:
    """Add to the leaves of all groups the digest ``top`` of their group, the ``root`` and the proof.

    ``of_tops`` takes the groups' top nodes and returns (grp, top, root, proof) for each group.
    """
    levels, width = [store(leaves)], 1
    largest = levels[0].agg(F.max("n")).first()[0] or 0
    while width < largest:
        width *= FANOUT
        levels.append(store(_families(levels[-1].where(F.col("n") > width // FANOUT), width)))
    is_top = F.col("hi") - F.col("lo") == F.col("n")
    tops = levels[0].where(is_top).select("grp", "node")
    for level in levels[1:]:
        tops = tops.unionByName(level.where(is_top).select("grp", "node"))
    known = store(of_tops(tops))
    proved = levels[-1].where(is_top).join(known, "grp")
    for depth in range(len(levels) - 2, -1, -1):
        proved = _handed_down(levels[depth].where(~is_top), store(proved) if depth % 4 == 3 else proved, width) \
            .unionByName(levels[depth].where(is_top).join(known, "grp"))
        width //= FANOUT
    return proved


def prove_rows(rows: DataFrame, group_col: str, order_cols: list[str], leaf_col: str) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to every row.

    ``leaf_col`` holds the row's digest.  Leaves are ordered by ``order_cols``, equal ones
    by their digest, null first; groups by name, a null group first.  ``proof`` lists for
    each level the digests ``left`` and ``right`` of the node on the way to the root.  An
    empty table has no rows to prove.
    """
    store = _Store(rows.sparkSession)
    mine = rows.columns
    named = rows.select(F.struct(*mine).alias("row"), F.col(leaf_col).alias("node"),
                        *[F.col(c).alias(f"key{i}") for i, c in enumerate(order_cols)],
                        # Null becomes the empty name and any other name gets a mark, so null comes first.
                        F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("")).alias("grp"))
    order = [f"key{i}" for i in range(len(order_cols))] + ["node"]

    def of_tops(tops: DataFrame) -> DataFrame:
        named_tops = store(tops.select(F.lit("").alias("grp"), F.col("grp").alias("name"), "node"))
        whole = _proved(_ranked(named_tops, ["name"], store), store, lambda top: top.select(
            "grp", F.col("node").alias("top"), F.col("node").alias("root"),
            F.array().cast("array<struct<left string, right string>>").alias("proof")))
        return whole.select(F.col("name").alias("grp"), F.col("node").alias("top"), "root", "proof")

    leaves = _ranked(store(named), order, store).drop(*order[:-1])
    return _proved(leaves, store, of_tops).select("row.*", F.col("top").alias("subroot"), "root", "proof")
