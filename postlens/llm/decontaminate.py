"""Finding benchmark items in training texts.

The items form a BM25 inverted index.  Every text is cut into overlapping passages,
long enough that any item lies whole in one of them, and every passage is a query:
all items that reach a share of their own full score are retrieved.

Retrieval follows block-max WAND.  Items lie in blocks, and each term knows its
greatest weight in every block.  A passage's terms are added up by block first;
where even these bounds stay under the threshold, no item of the block is looked
at.  The terms that occur in most items weigh next to nothing; they are not followed
into their blocks, but their greatest weights are added to every bound.  Many
passages go through this at once, as arrays.  Items that remain are scored exactly.

A retrieved item counts only if both its question and its answer are found in the
passage: in runs of five words, or as nearly the same words in order, since one changed
word breaks most runs of a short part.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"\w+")
K1, B = 1.2, 0.75
#: Items in a block of the index.
BLOCK_ITEMS = 4
#: Bounds of passages and blocks that are held at once.
BOUNDS = 2_000_000
#: What the terms that are not followed into the blocks may add to a score at most.
LIGHT_SHARE = 0.1
#: Items in one index; a larger benchmark is searched with one index after another.
INDEX_ITEMS = 20_000
#: Tokens that are searched at once.
BATCH_TOKENS = 500_000


def words(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def runs(tokens: list[str], length: int) -> set[tuple[str, ...]]:
    """All runs of ``length`` words; the whole sequence if it is shorter."""
    return {tuple(tokens[i:i + length]) for i in range(max(1, len(tokens) - length + 1))} if tokens else set()


def kept_in_order(part: list[str], tokens: list[str]) -> float:
    """The share of ``part`` that is left after the fewest words are changed, added or
    dropped to make it a stretch of ``tokens``.

    Myers' algorithm: bit i of ``up`` and ``down`` tells whether the number of edits
    grows or falls from the first i words of the part to the first i + 1."""
    places: dict[str, int] = {}
    for i, word in enumerate(part):
        places[word] = places.get(word, 0) | 1 << i
    every, last = (1 << len(part)) - 1, 1 << len(part) - 1
    up, down, edits, fewest = every, 0, len(part), len(part)
    for word in tokens:
        same = places.get(word, 0)
        across = (((same & up) + up) ^ up) | same
        grows, falls = down | every & ~(across | up), up & across
        edits += bool(grows & last) - bool(falls & last)
        fewest = min(fewest, edits)
        grows, falls, same = grows << 1, falls << 1, same | down
        up, down = every & (falls | ~(same | grows)), every & grows & same
    return 1 - fewest / len(part)


class ItemIndex:
    """The inverted index of some items, with weights as shares of an item's full score."""

    def __init__(self, items: list[tuple[int, str, str]], documents: dict[str, int], total: int, mean_words: float):
        self.ids = [i for i, _, _ in items]
        self.parts = [(words(question), words(answer)) for _, question, answer in items]
        self.longest = max([1, *(len(q) + len(a) for q, a in self.parts)])
        self.terms: dict[str, int] = {}
        self.weights: list[dict[int, float]] = []
        postings = []
        for k, (question, answer) in enumerate(self.parts):
            counts, length = Counter(question + answer), len(question) + len(answer)
            weight = {self.terms.setdefault(t, len(self.terms) + 1):
                      math.log(1 + (total - documents[t] + 0.5) / (documents[t] + 0.5))
                      * c * (K1 + 1) / (c + K1 * (1 - B + B * length / mean_words)) for t, c in counts.items()}
            full = sum(weight.values())
            self.weights.append({t: w / full for t, w in weight.items()})
            postings += [(t, k // BLOCK_ITEMS, w) for t, w in self.weights[-1].items()]
        self.blocks = -(-len(items) // BLOCK_ITEMS)
        # Greatest weight by (term, block), in order of term; term 0 is any unknown word.
        best: dict[tuple[int, int], float] = {}
        for t, block, w in postings:
            best[t, block] = max(w, best.get((t, block), 0.0))
        pairs = sorted(best)
        term = np.array([t for t, _ in pairs], dtype=np.int64)
        self.block = np.array([b for _, b in pairs], dtype=np.int64)
        self.bound = np.array([best[p] for p in pairs])
        self.first = np.searchsorted(term, np.arange(len(self.terms) + 2))
        spread = np.diff(self.first)
        # The widest spread terms weigh least.  They are left out of the sums by block
        # as far as all their weights together stay under LIGHT_SHARE.
        top = np.zeros(len(self.terms) + 1)
        np.maximum.at(top, term, self.bound)
        wide = np.argsort(-spread, kind="stable")
        light = wide[np.cumsum(top[wide]) <= LIGHT_SHARE]
        self.slack, self.followed = np.zeros(len(top)), spread.copy()
        self.slack[light], self.followed[light] = top[light], 0

    def candidates(self, tokens: np.ndarray, passage: np.ndarray, threshold: float) -> np.ndarray:
        """(passage, block) rows whose bound reaches the threshold.  ``tokens`` holds
        the distinct terms of each passage, ``passage`` the passage of each, ascending."""
        found = [np.empty((0, 2), dtype=np.int64)]
        rows = max(1, BOUNDS // self.blocks)
        for start in range(0, int(passage[-1]) + 1 if len(passage) else 0, rows):
            a, b = np.searchsorted(passage, [start, start + rows])
            term, row = tokens[a:b], passage[a:b] - start
            n = self.followed[term]
            # Where each followed term's entries lie in the index, one after another.
            at = np.arange(n.sum()) + np.repeat(self.first[term] - np.cumsum(n) + n, n)
            bound = np.bincount(np.repeat(row, n) * self.blocks + self.block[at], weights=self.bound[at],
                                minlength=rows * self.blocks).reshape(rows, self.blocks)
            bound += np.bincount(row, weights=self.slack[term], minlength=rows)[:, None]
            found.append(np.argwhere(bound >= threshold - 1e-9) + [start, 0])
        return np.concatenate(found)


def _search(index: ItemIndex, texts: list[tuple[int, list[str]]], threshold: float, run_words: int,
            overlap: float) -> list[tuple[int, int, float, float, float]]:
    """Items found in some texts, the best passage of each text and item."""
    step = index.longest
    get = index.terms.get
    ids = [np.array([get(w, 0) for w in tokens], dtype=np.int64) for _, tokens in texts]
    # Passage k of a text covers its k-th and (k + 1)-th step.
    n_passages = [max(1, -(-len(t) // step) - 1) for _, t in texts]
    bases = [0, *accumulate(n_passages)]
    term, place = [], []
    for base, n, t in zip(bases, n_passages, ids):
        at = np.arange(len(t)) // step
        term += [t, t]
        place += [np.where(at < n, base + at, -1), np.where(at > 0, base + at - 1, -1)]
    term, place = np.concatenate(term), np.concatenate(place)
    known = (term > 0) & (place >= 0)
    pairs = np.unique(place[known] * (len(index.terms) + 1) + term[known])
    place, term = np.divmod(pairs, len(index.terms) + 1)
    found: dict[tuple[int, int], tuple[float, float, float]] = {}
    for passage, block in index.candidates(term, place, threshold):
        a, b = np.searchsorted(place, [passage, passage + 1])
        have = term[a:b].tolist()
        text = int(np.searchsorted(bases, passage, side="right")) - 1
        for k in range(block * BLOCK_ITEMS, min((block + 1) * BLOCK_ITEMS, len(index.ids))):
            weight = index.weights[k]
            score = sum(weight.get(t, 0.0) for t in have)
            if score < threshold:
                continue
            size = sum(map(len, index.parts[k]))
            if size < run_words and size < len(texts[text][1]):
                continue
            start = (int(passage) - bases[text]) * step
            window = texts[text][1][start:start + 2 * step]
            shares = []
            for part in index.parts[k]:
                wanted = runs(part, run_words)
                share = len(wanted & runs_of_length(window, min(run_words, len(part)))) / len(wanted) if wanted else 1.0
                shares.append(share if share >= overlap else max(share, kept_in_order(part, window)))
            if min(shares) >= overlap:
                key = (text, k)
                found[key] = max(found.get(key, (0.0, 0.0, 0.0)), (score, *shares))
    return [(texts[t][0], index.ids[k], *values) for (t, k), values in found.items()]


def runs_of_length(tokens: list[str], length: int) -> set[tuple[str, ...]]:
    return set(zip(*(tokens[i:] for i in range(length))))


def _indexes(items: DataFrame):
    """One index after another over (item_id, question, answer) rows; document
    frequencies count all items."""

    def tokens(batches):
        for batch in batches:
            for item_id, question, answer in zip(*(c.to_pylist() for c in batch.columns)):
                found = words(question) + words(answer)
                if found:
                    yield pa.RecordBatch.from_pydict({"item_id": pa.array([item_id], pa.int64()),
                                                      "words": pa.array([found], pa.list_(pa.string()))})

    lists = items.mapInArrow(tokens, "item_id long, words array<string>")
    total, mean = lists.agg(F.count(F.lit(1)), F.avg(F.size("words"))).first()
    if not total:
        return
    parts = -(-total // INDEX_ITEMS)
    part = F.pmod(F.xxhash64("item_id"), F.lit(parts))
    terms = lists.select(part.alias("part"), F.explode(F.array_distinct("words")).alias("term"))
    documents = terms.groupBy("term").count()
    for k in range(parts):
        known = documents.join(terms.where(F.col("part") == k).select("term").distinct(), "term").collect()
        rows = [tuple(r) for r in items.where(part == k).collect() if words(r[1]) or words(r[2])]
        if rows:
            yield ItemIndex(sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1] or "")),
                            {r["term"]: r["count"] for r in known}, total, mean)


def contaminated(docs: DataFrame, items: DataFrame, threshold: float = 0.6, run_words: int = 5, overlap: float = 0.8,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, item_id, score, question_overlap, answer_overlap) for every item found in a text.

    ``items`` holds (item_id, question, answer); an item without words is never
    found, one without an answer is judged by its question, and one of fewer than
    ``run_words`` words, which any text may hold by chance, is found only where it is all
    there is.  ``score`` is the BM25
    score of the best passage as a share of the item's score for itself.  A null or
    empty text holds no item; rows that repeat an id are searched each by itself.
    """
    schema = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "question", "answer")

    def search(index: ItemIndex) -> DataFrame:
        def run(batches):
            for batch in batches:
                waiting, size = [], 0
                last = batch.num_rows - 1
                for i, (doc_id, text) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1))):
                    tokens = words(text.as_py())
                    waiting.append((doc_id, tokens))
                    size += len(tokens)
                    if size >= BATCH_TOKENS or i == last:
                        rows = _search(index, waiting, threshold, run_words, overlap)
                        if rows:
                            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64()]
                            yield pa.RecordBatch.from_arrays(
                                [pa.array(c, type=t) for c, t in zip(zip(*rows), kinds)],
                                names=["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])
                        waiting, size = [], 0

        return source.mapInArrow(run, schema)

    found = [search(index) for index in _indexes(items)]
    return reduce(DataFrame.unionByName, found) if found else docs.sparkSession.createDataFrame([], schema)


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """(item_id, question, answer) from (item_id, text) rows, whose texts are searched
    as a whole: the answer is empty."""
    return benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("question"),
                            F.lit("").alias("answer"))
