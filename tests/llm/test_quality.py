"""Quality scores on made-up texts: clean sentences against repeated words, shouting and stray marks."""

import random

import numpy as np

from postlens.llm import quality
from tests.llm.test_corpus_operators import ODD_TEXTS, sentence


def spoilt(seed):
    words = sentence(seed).split()
    return random.Random(seed).choice([
        " ".join(w for w in words[:6] for _ in range(20)),
        " ".join(w.upper() + "!!" for w in words),
        " ".join(w + random.Random(w).choice(["###", "$$$", "%%%"]) for w in words)])


def test_held_out_texts_are_told_apart(spark):
    texts = [sentence(i) if i % 3 else spoilt(i) for i in range(600)] + ODD_TEXTS
    docs = spark.createDataFrame([(i, t, 7, 0.5) for i, t in enumerate(texts)] + [(None, "no id", 7, 0.5)],
                                 "doc_id long, text string, label int, score double")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)] + [(None, 1), (401, None), (99_999, 1)],
                                   "doc_id long, good int")
    model = quality.fit(docs, labels, "good")
    made = quality.score(docs, model).collect()
    assert len(made) == len(texts) + 1 and all(0 <= r.score <= 1 for r in made)
    held = {r.doc_id: r.score for r in made if r.doc_id is not None and 400 <= r.doc_id < 600}
    assert np.mean([(s >= 0.3) == (i % 3 > 0) for i, s in held.items()]) > 0.97
    # Equal texts have equal scores.
    scores = {r.doc_id: r.score for r in made}
    assert scores[600 + 6] == scores[600 + 7]


def test_votes_match_a_plain_search():
    texts = [sentence(i) if i % 2 else spoilt(i) for i in range(120)]
    x = np.array([quality.terms(t) for t in texts], dtype=np.float32)
    labels = np.arange(120) % 2
    model = quality.NeighbourModel(x[:100], labels[:100], np.ones(quality.SLOTS), dimensions=16, neighbours=5)
    placed = model._placed(model._weighted(x))
    for i, score in zip(range(100, 120), model.score(x[100:])):
        nearest = sorted(((float(placed[i] @ placed[j]), labels[j]) for j in range(100)), reverse=True)[:5]
        votes = [(max(1e-6, likeness) ** 8, label) for likeness, label in nearest]
        assert abs(score - sum(v for v, label in votes if label) / sum(v for v, _ in votes)) < 1e-3


def test_terms_of_pieces_do_not_depend_on_their_place():
    a, b = quality.terms("one two"), quality.terms("  one \n two ")
    words = slice(quality.SHAPES, quality.SHAPES + quality.WORDS)
    assert (a[words] == b[words]).all() and a[words].sum() == 1


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "a text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, good int")
    assert quality.fit(docs, labels, "good") is None
    assert {r.score for r in quality.score(docs, None).collect()} == {0.5}
    one = spark.createDataFrame([(1, 0)], "doc_id long, good int")
    assert {r.score for r in quality.score(docs, quality.fit(docs, one, "good")).collect()} == {0.0}
    assert quality.score(docs.limit(0), quality.fit(docs, one, "good")).count() == 0
