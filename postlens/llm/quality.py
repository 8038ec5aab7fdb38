"""Quality scores by the votes of similar labelled texts.

A text is described by how it is written rather than by what it says: the shapes of
its words and marks, its words, and how often words and lines return.  These terms are
weighted by how rare they are in the whole corpus, and a singular value decomposition
of labelled texts turns them into a few latent dimensions.  Each text is compared with
every labelled one in that space, and the most similar ones vote with their likeness.

Labelled texts are a bounded sample; the weights of terms come from all texts, and
every text is scored whole.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Slots for hashed runs of shapes, for hashed words, and for repetition.
SHAPES, WORDS, REPEATS = 1024, 1024, 64
SLOTS = SHAPES + WORDS + REPEATS
#: Code points that stand for a kind of character.
UPPER, LOWER, DIGIT, SPACE, NEWLINE = range(1, 6)
_KIND: list[np.ndarray] = []


def _kinds() -> np.ndarray:
    """The kind of each code point, or the code point itself; made once per process."""
    if not _KIND:
        def kind(c: int) -> int:
            char = chr(c)
            if char.isalpha():
                return UPPER if char.isupper() else LOWER
            return DIGIT if char.isdigit() else NEWLINE if char in "\n\r" else SPACE if char.isspace() else c
        _KIND.append(np.array([kind(c) for c in range(sys.maxunicode + 1)], dtype=np.uint32))
    return _KIND[0]


def _pieces(points: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """A hash of each run of characters that are ``inside``."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    at = np.arange(len(points), dtype=np.uint64)
    begin = np.zeros_like(at)
    begin[starts] = starts
    place = at - np.maximum.accumulate(begin)
    mixed = (points.astype(np.uint64) + 1) * ((place * np.uint64(2) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
    mixed ^= mixed >> np.uint64(29)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed * np.uint64(0xBF58476D1CE4E5B9), dtype=np.uint64)])
    return sums[ends] - sums[starts]


def _share(slots: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(slots.astype(np.int64), minlength=n) / max(1, len(slots))


def _repeats(pieces: np.ndarray) -> np.ndarray:
    """Half of the slots for repetition: how many pieces there are, how many of them are
    new, and how many equal the one before, each as one of a few steps."""
    out, n = np.zeros(REPEATS // 2), len(pieces)
    new = len(np.unique(pieces)) / n if n else 1.0
    same = float((pieces[1:] == pieces[:-1]).mean()) if n > 1 else 0.0
    out[min(9, n.bit_length() // 2)] = 0.3
    out[10 + int(new * 10)] = 1.0
    out[21 + int(np.ceil(same * 10))] = 1.0
    return out


def terms(text: str | None) -> np.ndarray:
    """The share of each term in a text.  A text without words still has its slots for repetition."""
    points = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), dtype="<u4")
    kinds = _kinds()[points]
    # Runs of one kind of letter, digit or space count once.
    shapes = kinds[np.concatenate([[True], (kinds[1:] != kinds[:-1]) | (kinds[1:] > NEWLINE)])] if len(kinds) else kinds
    of_shapes, grams = np.zeros(SHAPES), shapes
    for order in (1, 2, 3, 4):
        of_shapes += _share((grams * np.uint32(2654435761)) >> np.uint32(22), SHAPES) / 4
        if len(shapes) > order:
            grams = grams[:-1] * np.uint32(0x01000193) + shapes[order:]
    words, lines = _pieces(points, (kinds != SPACE) & (kinds != NEWLINE)), _pieces(points, kinds != NEWLINE)
    return np.concatenate([of_shapes, _share(words >> np.uint64(54), WORDS), _repeats(words), _repeats(lines)])


class NeighbourModel:
    """Latent vectors of labelled texts, and what is needed to place others among them."""

    def __init__(self, x: np.ndarray, labels: np.ndarray, weights: np.ndarray, dimensions: int, neighbours: int):
        self.weights, self.neighbours = weights.astype(np.float32), min(neighbours, len(x))
        self.labels = labels.astype(np.float32)
        weighted = self._weighted(x)
        # The leading right singular vectors, by subspace iteration.
        axes = np.random.default_rng(0).standard_normal((x.shape[1], min(dimensions, *x.shape))).astype(np.float32)
        for _ in range(8):
            axes = np.linalg.qr(weighted.T @ (weighted @ axes))[0]
        self.axes = axes
        self.vectors = self._placed(weighted)

    def _weighted(self, x: np.ndarray) -> np.ndarray:
        x = np.sqrt(x, dtype=np.float32) * self.weights
        return x / np.maximum(1e-9, np.linalg.norm(x, axis=1, keepdims=True))

    def _placed(self, weighted: np.ndarray) -> np.ndarray:
        y = weighted @ self.axes
        return y / np.maximum(1e-9, np.linalg.norm(y, axis=1, keepdims=True))

    def score(self, x: np.ndarray) -> np.ndarray:
        """The share of label 1 in the votes of each row's nearest labelled texts."""
        likeness = self._placed(self._weighted(x)) @ self.vectors.T
        nearest = np.argpartition(-likeness, self.neighbours - 1, axis=1)[:, :self.neighbours]
        votes = np.maximum(1e-6, np.take_along_axis(likeness, nearest, axis=1)) ** 8
        return np.clip((votes * self.labels[nearest]).sum(axis=1) / votes.sum(axis=1), 0, 1)


def document_frequencies(docs: DataFrame, text_col: str = "text") -> tuple[int, np.ndarray]:
    """The number of texts, and in how many of them each term occurs."""
    def run(batches):
        seen, n = np.zeros(SLOTS + 1, dtype=np.int64), 0
        for batch in batches:
            for text in batch.column(0):
                seen[:-1] += terms(text.as_py()) > 0
            n += len(batch)
        seen[-1] = n
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(SLOTS + 1)), pa.array(seen)], names=["slot", "n"])

    counted = docs.select(F.col(text_col).cast("string")).mapInArrow(run, "slot long, n long")
    found = {r["slot"]: r["n"] for r in counted.groupBy("slot").agg(F.sum("n").alias("n")).collect()}
    return found.get(SLOTS, 0), np.array([found.get(i, 0) for i in range(SLOTS)])


def fit(docs: DataFrame, labels: DataFrame, label_col: str, sample_rows: int = 4000, dimensions: int = 48,
        neighbours: int = 15) -> NeighbourModel | None:
    """Place about ``sample_rows`` labelled texts among each other.

    ``labels`` holds (doc_id, ``label_col``), the label 0 or 1; null ones are left out.
    Labelled rows are drawn by a hash of their id, so the drawn ones have a bounded
    number and may be sent to every worker.  None if no document has a label.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label_col).isNotNull()).select(
        "doc_id", F.col(label_col).cast("float").alias("label"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    drawn = known.where(draw < int(np.ceil(1e6 * sample_rows / max(1, known.count()))))
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(drawn), "doc_id")

    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([terms(t.as_py()).astype(np.float32).tobytes() for t in batch.column(1)],
                                           pa.binary())], names=["label", "x"])

    rows = texts.select("label", "text").mapInArrow(run, "label float, x binary").collect()
    if not rows:
        return None
    rows.sort(key=lambda r: (r["label"], bytes(r["x"])))
    n, frequencies = document_frequencies(docs)
    weights = np.log((1 + n) / (1 + frequencies)) + 0.5
    return NeighbourModel(np.array([np.frombuffer(r["x"], dtype=np.float32) for r in rows]),
                          np.array([r["label"] for r in rows]), weights, dimensions, neighbours)


def score(docs: DataFrame, model: NeighbourModel | None, keep: list[str | Column] | None = None) -> DataFrame:
    """The columns ``keep`` (doc_id by default) with ``score``, from 0 to 1: how likely label 1 is.

    A null text counts as empty; empty texts are compared like any other.  Without a
    model, as when there are no labels, every score is 0.5.
    """
    source = docs.select(F.col("text").cast("string").alias("_text"), *(keep or ["doc_id"]))

    def run(batches):
        for batch in batches:
            scores = np.full(len(batch), 0.5)
            for start in range(0, len(batch) if model else 0, 512):
                x = np.array([terms(t.as_py()) for t in batch.column(0)[start:start + 512]], dtype=np.float32)
                scores[start:start + 512] = model.score(x)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(scores)],
                                             names=[*batch.schema.names[1:], "score"])

    return source.mapInArrow(run, source.drop("_text").schema.add("score", "double"))
