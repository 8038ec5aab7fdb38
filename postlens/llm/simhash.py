"""SimHash near-duplicate detection with vantage points.

Every text gets a 64-bit fingerprint; texts whose fingerprints differ in few
bits are linked, and linked texts form groups.

The links are found by a vantage-point search.  The 64 bits are cut into parts,
so many that two linked fingerprints differ by at most one bit in some part.
For each part a few fixed vantage points are laid out, and a fingerprint lives in
the cell given by its Hamming distances to them.  One level of vantage points is
added per tenfold growth of the table, so cells stay about equally full.  By the
triangle inequality a neighbour one bit away lies at a distance one more or one
less from every vantage point, so a fingerprint only has to visit the few cells
that its single-bit neighbours can live in; all others are pruned.  Within a cell
the full bit distance decides, so no link is missed and none is false.
"""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.operators.graph import connected_components
from postlens.session import run_dir

SHINGLE_SEED = 42
#: A cell with more entries is split into blocks that are compared pairwise.
BLOCK_ROWS = 4096
#: Fingerprints per cell that the depth of the search aims at.
CELL_ROWS = 250


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """The SimHash of a UTF-8 text, unsigned.

    A-Z are lower-cased, words are separated by ASCII white space, and each run
    of ``shingle_words`` words is hashed with XXH64; repeats count.  A bit is set
    if more than half the hashes have it.  A text with fewer words is one
    shingle; a null text or one without words has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle_words:
        return digest(b" ".join(words), SHINGLE_SEED)
    n = len(words) - shingle_words + 1
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, n, 65536):
        part = words[start:start + 65536 + shingle_words - 1]
        shingles = map(b" ".join, zip(*(part[k:] for k in range(shingle_words))))
        hashes = np.array([digest(s, SHINGLE_SEED) for s in shingles], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n).view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(doc_id, print): the fingerprint of every text as a signed 64-bit integer."""

    def run(batches):
        for batch in batches:
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            prints = np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))],
                                             names=["doc_id", "print"])

    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return source.mapInArrow(run, "doc_id long, print long")


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _cells(prints: DataFrame, max_bits: int, depth: int) -> DataFrame:
    """(cell, print, home): the cell each fingerprint lives in, for each part of
    the bits, and the cells that its neighbours across a bit set only in them
    live in (``home`` false)."""
    parts = (max_bits + 2) // 2
    pick = random.Random(SHINGLE_SEED)
    visits = []
    for part in range(parts):
        bits = range(part * 64 // parts, (part + 1) * 64 // parts)
        mask = sum(1 << b for b in bits)
        points = [pick.getrandbits(64) & mask for _ in range(depth)]
        own = F.col("print").bitwiseAND(F.lit(_signed(mask)))
        cell = F.lit(part).cast("long")
        for p in points:
            cell = cell * 65 + F.bit_count(own.bitwiseXOR(F.lit(_signed(p))))
        visits.append(F.struct(cell.alias("cell"), F.lit(True).alias("home")))
        # Setting a clear bit moves the fingerprint one away from or towards each
        # vantage point; bits that move it alike lead to the same cell.
        moves: dict[int, int] = {}
        for b in bits:
            step = 0
            for p in points:
                step = step * 65 + (-1 if p >> b & 1 else 1)
            moves[step] = moves.get(step, 0) | 1 << b
        for step, group in sorted(moves.items()):
            can_move = F.bitwise_not("print").bitwiseAND(F.lit(_signed(group))) != 0
            visits.append(F.when(can_move, F.struct((cell + step).alias("cell"), F.lit(False).alias("home"))))
    return prints.select("print", F.explode(F.array_compact(F.array(*visits))).alias("v")).select(
        "v.cell", "print", "v.home")


def _blocks(cells: DataFrame) -> DataFrame:
    """Cut cells with more than ``BLOCK_ROWS`` entries into a grid of blocks:
    entry blocks down, home blocks across, each pair of blocks once."""
    big = (cells.groupBy("cell").count().where(F.col("count") > BLOCK_ROWS)
           .select("cell", F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("cuts")))
    dealt = cells.join(big, "cell", "left").withColumn("cuts", F.coalesce("cuts", F.lit(1))).withColumn(
        "own", F.pmod(F.xxhash64("print"), F.col("cuts")).cast("int"))

    def meet(i, j, down, across):
        return F.struct(i.alias("i"), j.alias("j"), F.lit(down).alias("down"), F.lit(across).alias("across"))

    own = F.col("own")
    blocks = F.transform(F.sequence(F.lit(0), F.col("cuts") - 1), lambda other: F.when(
        ~F.col("home"), F.array(meet(own, other, True, False))).when(
        other == own, F.array(meet(own, own, True, True))).when(
        other < own, F.array(meet(other, own, False, True))).otherwise(
        F.array(meet(own, other, True, False), meet(other, own, False, True))))
    return dealt.select("cell", "print", F.explode(F.flatten(blocks)).alias("b")).select(
        "cell", "b.i", "b.j", "print", "b.down", "b.across")


def _link_block(down: np.ndarray, across: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Enough pairs (a, b) at 1 to ``max_bits`` bits to connect whatever such
    pairs connect; a group of n fingerprints yields at most n - 1 pairs."""
    nodes = np.unique(np.concatenate([down, across]))
    label = np.arange(len(nodes))
    at_down, at_across = np.searchsorted(nodes, down), np.searchsorted(nodes, across)
    links = []
    for start in range(0, len(down), 256):
        apart = np.bitwise_count(down[start:start + 256, None] ^ across[None, :])
        near = (apart <= max_bits) & (apart > 0)
        for row in np.flatnonzero(near.any(axis=1)):
            met = np.unique(np.append(label[at_across[near[row]]], label[at_down[start + row]]))
            if len(met) > 1:
                links += [(nodes[met[0]], nodes[m]) for m in met[1:]]
                label[np.isin(label, met[1:])] = met[0]
    return links


def linked_fingerprints(prints: DataFrame, max_bits: int, rows: int) -> DataFrame:
    """(src, dst): links that connect all fingerprints within ``max_bits`` bits.

    ``prints`` holds ``rows`` distinct fingerprints in column ``print``.
    """
    depth = min(9, max(1, math.ceil(math.log10(max(rows, 1) / CELL_ROWS))))

    def link(table: pa.Table) -> pa.Table:
        values = table.column("print").to_numpy().view(np.uint64)
        down, across = table.column("down").to_numpy(), table.column("across").to_numpy()
        links = np.array(_link_block(values[down], values[across], max_bits), dtype=np.uint64).reshape(-1, 2)
        return pa.table({"src": links[:, 0].copy().view(np.int64), "dst": links[:, 1].copy().view(np.int64)})

    blocks = _blocks(_cells(prints, max_bits, depth))
    return blocks.groupBy("cell", "i", "j").applyInArrow(link, "src long, dst long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    Texts are linked if their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest id reachable over links.  Equal texts have
    equal fingerprints and are compared once.  Null and empty texts share
    fingerprint 0 and so one group.  Rows that repeat an id are all returned; a
    null id is returned as null and never names a group that has another id.
    """
    spark = docs.sparkSession
    out = run_dir(spark, "simhash")
    fingerprints(docs, shingle_words, id_col, text_col).write.parquet(f"{out}/prints")
    prints = spark.read.parquet(f"{out}/prints")
    prints.groupBy("print").agg(F.min("doc_id").alias("first_id")).write.parquet(f"{out}/distinct")
    distinct = spark.read.parquet(f"{out}/distinct")
    linked_fingerprints(distinct.select("print"), max_bits, distinct.count()).write.parquet(f"{out}/links")
    groups = connected_components(spark.read.parquet(f"{out}/links")).withColumnRenamed("node", "print")
    named = distinct.join(groups, "print", "left").withColumn("component", F.coalesce("component", "print"))
    names = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named.join(names, "component").select("print", "component_id").write.parquet(f"{out}/groups")
    return prints.join(spark.read.parquet(f"{out}/groups"), "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
