"""Fill-in-the-middle examples and table manifests against plain versions, on made-up rows."""

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from postlens.llm import infill, manifest

ODD_TEXTS = [None, "", "a", "  ", "Ünïcode 🎉 é straße", "holds <M> itself", "<S", "<P<S", "a<b<c>", "x" * 3000,
             "\n\n", "two words", "same", "same", "end<"]


def test_examples_match_plain_cuts_and_restore_the_text(spark):
    pick = random.Random(1)
    texts = ODD_TEXTS + ["".join(pick.choice("ab <PSM>é\n") for _ in range(pick.randint(0, 300))) for _ in range(300)]
    rows = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)] + [(None, "no id here", "x", 0)],
                                 "doc_id long, text string, form string, n int")
    made = infill.rearrange(rows).withColumn("back", infill.restored(F.col("output"), F.col("form"))).collect()
    forms = set()
    for r in made:
        text = "no id here" if r.doc_id is None else texts[r.doc_id] or ""
        tokens = re.findall("[A-Za-z]+|[^A-Za-z]", text)
        digest = hashlib.sha256(f"1:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()
        h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
        a, b = sorted((h[0] % (len(tokens) + 1), h[1] % (len(tokens) + 1)))
        prefix, middle, suffix = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
            expected = ("plain", text, None, None)
        elif h[3] % 100 < 20:
            expected = ("spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(prefix), len(middle))
        else:
            expected = ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(prefix), len(middle))
        assert (r.n, r.form, r.output, r.prefix_chars, r.middle_chars) == (len(tokens), *expected)
        assert r.back == text
        forms.add(r.form)
    assert forms == {"plain", "spm", "psm"} and len(made) == len(rows.collect())
    assert infill.rearrange(rows.limit(0)).count() == 0


def test_index_finds_every_boundary_of_long_uneven_texts():
    pick = np.random.default_rng(3)
    for steps in (pick.integers(1, 12, 50_000), np.where(pick.random(20_000) < 0.001, 100_000, 1), np.ones(9, int)):
        offsets = np.concatenate([[0], np.cumsum(steps)])
        index = infill.RankIndex(offsets)
        assert [index.offset(r) for r in range(len(offsets))] == offsets.tolist()
        assert len(index.starts) < max(2, len(offsets) / 100)


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """The top of a tree and the siblings of each leaf."""
    proofs, at, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for i, place in enumerate(at):
            start = place - place % 3
            proofs[i] += [x for j, x in enumerate(nodes[start:start + 3], start) if j != place]
            at[i] = place // 3
        nodes = [h(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], proofs


def test_manifest_matches_a_plain_tree(spark):
    groups = {None: 5, "": 1, "a": 100, "é": 28, "z": 3, "=": 2}
    rows = [(i * 7 % 1009, g, f"text {i}") for i, g in enumerate(g for g, n in groups.items() for _ in range(n))]
    rows += [(5000, "z", None), (5000, "z", None), (None, "z", "no id")]
    table = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, source string, text string, lo int, node int")
    leaf = manifest.record_digest(F.col("doc_id"), F.col("text"))
    changed = manifest.record_digest(F.col("doc_id"), F.replace("text", F.lit("text 1"), F.lit("")))
    made = manifest.prove_rows(table.withColumn("leaf", leaf).withColumn("changed", changed), "source", ["doc_id"], "leaf")
    made = made.withColumn("back", manifest.folded(F.col("leaf"), F.col("proof"))) \
        .withColumn("other", manifest.folded(F.col("changed"), F.col("proof"))) \
        .withColumn("proof", manifest.proof_digest(F.col("proof")))

    def plain_leaf(doc_id, text):
        return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, text)))

    tops, expected = {}, []
    for group in sorted(groups, key=lambda g: (g is not None, (g or "").encode())):
        mine = sorted((i is not None, i or 0, plain_leaf(i, t)) for i, s, t in rows if s == group)
        top, proofs = plain_tree([m[2] for m in mine])
        tops[group] = top
        expected += [(group, m[2], top, p) for m, p in zip(mine, proofs)]
    root, above = plain_tree(list(tops.values()))
    above = dict(zip(tops, above))
    got = made.collect()
    assert sorted((str(r.source), r.leaf, r.subroot, r.proof) for r in got) == sorted(
        (str(g), leaf, top, h(*p, *above[g])) for g, leaf, top, p in expected)
    assert {r.root for r in got} == {r.back for r in got} == {root}
    assert all((r.other == root) == ("text 1" not in (r.text or "")) for r in got)
    assert manifest.prove_rows(table.withColumn("leaf", leaf).limit(0), "source", ["doc_id"], "leaf").count() == 0
