"""Language identification in two steps: family first, language within it second.

A text is described by its letter n-grams, hashed into a fixed number of slots.
Linear support vector machines tell the families apart (one against the rest);
within the winning family, one machine for each pair of languages votes.  Close
relatives are thus separated by machines that saw nothing but the two of them.

The machines are fitted on a bounded sample of labelled texts; predictions cover
every text whole.
"""

from __future__ import annotations

import sys
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Slots for hashed n-grams.
SLOTS = 4096
#: Families of common languages, by ISO 639-1 code; any other is a family of its own.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is af lb fy yi",
    "romance": "fr es it pt ro ca gl oc la",
    "slavic": "ru uk be pl cs sk bg mk sr hr bs sl",
    "baltic": "lt lv",
    "uralic": "fi et hu",
    "celtic": "ga gd cy br",
    "turkic": "tr az kk uz ky tk tt",
    "indic": "hi ur bn pa gu mr ne si or as",
    "iranian": "fa ku ps tg",
    "semitic": "ar he mt am",
    "malayic": "id ms jv su tl",
    "sinitic": "zh yue",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
_LETTER: list[np.ndarray] = []


def _is_letter() -> np.ndarray:
    """Whether each code point is a letter; made once per process."""
    if not _LETTER:
        _LETTER.append(np.array([chr(c).isalpha() for c in range(sys.maxunicode + 1)]))
    return _LETTER[0]


def features(text: str | None) -> np.ndarray | None:
    """Square roots of the shares of the text's letters, letter pairs and triples
    in ``SLOTS`` slots; runs of other characters count as one space.  None if the
    text has no letter."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), dtype="<u4")
    letter = _is_letter()[points]
    if not letter.any():
        return None
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    codes = np.where(letter, points, 32)[keep].astype(np.uint32)
    codes = np.concatenate([np.array([32], dtype=np.uint32), codes])
    counts = np.zeros(SLOTS)
    grams = codes
    for order in (1, 2, 3):
        slots = (grams * np.uint32(2654435761)) >> np.uint32(20)
        counts += np.bincount(slots, minlength=SLOTS) / len(slots)
        if len(codes) > order:
            grams = grams[:-1] * np.uint32(0x01000193) + codes[order:]
    return np.sqrt(counts / 3).astype(np.float32)


def fit_svm(x: np.ndarray, positive: np.ndarray, regular: float = 1e-4, steps: int = 300) -> np.ndarray:
    """Weights (the last one is the offset) of a linear support vector machine with
    squared hinge loss; both classes weigh the same however many rows they have.
    With a matrix for ``positive``, one machine is fitted for each of its columns."""
    x = np.hstack([x, np.ones((len(x), 1), dtype=np.float32)])
    y = np.where(positive, 1, -1).astype(np.float32)
    share = np.where(positive, 0.5 / np.maximum(1, positive.sum(axis=0)),
                     0.5 / np.maximum(1, (~positive).sum(axis=0))).astype(np.float32)
    w = ahead = np.zeros((x.shape[1], *positive.shape[1:]), dtype=np.float32)
    for step in range(steps):  # accelerated gradient descent; rows have norm sqrt(2)
        gap = np.maximum(0, 1 - y * (x @ ahead))
        slope = regular * ahead - 2 * (x.T @ (share * gap * y))
        before, w = w, ahead - slope / (4 + regular)
        ahead = w + step / (step + 3) * (w - before)
    return w


def _chance(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-4 * np.clip(margin, -20, 20)))


class LanguageModel:
    """Fitted machines for families and for pairs of languages within each."""

    def __init__(self, x: np.ndarray, langs: list[str]):
        labels = np.array(langs, dtype=object)
        self.members: dict[str, list[str]] = {}
        for lang in sorted(set(langs)):
            self.members.setdefault(FAMILY_OF.get(lang, lang), []).append(lang)
        self.families = sorted(self.members)
        family = np.array([FAMILY_OF.get(lang, lang) for lang in langs], dtype=object)
        self.of_family = fit_svm(x, np.array([family == f for f in self.families]).T).T
        self.of_pair = {}
        for members in self.members.values():
            for a, b in combinations(members, 2):
                rows = (labels == a) | (labels == b)
                self.of_pair[a, b] = fit_svm(x[rows], labels[rows] == a)

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The language of each row and its score from 0 to 1: the chance of the
        family times the mean chance against its relatives."""
        chance = _chance(x @ self.of_family[:, :-1].T + self.of_family[:, -1])
        if len(self.families) == 1:
            chance[:] = 1
        best = chance.argmax(axis=1)
        lang, score = np.empty(len(x), dtype=object), chance.max(axis=1).astype(float)
        for k, family in enumerate(self.families):
            rows, members = np.flatnonzero(best == k), self.members[family]
            votes, belief = np.zeros((2, len(rows), len(members)))
            for a, b in combinations(range(len(members)), 2):
                w = self.of_pair[members[a], members[b]]
                p = _chance(x[rows] @ w[:-1] + w[-1])
                for i, q in ((a, p), (b, 1 - p)):
                    votes[:, i] += q >= 0.5
                    belief[:, i] += q / (len(members) - 1)
            winner = (votes + belief / 2).argmax(axis=1)
            lang[rows] = np.array(members, dtype=object)[winner]
            if len(members) > 1:
                score[rows] *= belief[np.arange(len(rows)), winner]
        return lang, score


def fit(labelled: DataFrame, sample_rows: int = 3000) -> LanguageModel | None:
    """Fit on about ``sample_rows`` texts, shared evenly among the languages.

    ``labelled`` holds (doc_id, text, lang).  Texts are drawn by a hash of their
    id.  None if no labelled text has a letter.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not counts:
        return None
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    wanted = F.lit(False)
    for lang, n in counts.items():
        wanted |= (F.col("lang") == lang) & (draw < int(np.ceil(1e6 * sample_rows / len(counts) / n)))

    def run(batches):
        for batch in batches:
            found = [(lang, v.tobytes()) for text, lang in zip(*(c.to_pylist() for c in batch.columns))
                     if (v := features(text)) is not None]
            yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                              pa.array([f[1] for f in found], pa.binary())], names=["lang", "x"])

    rows = usable.where(wanted).select("text", "lang").mapInArrow(run, "lang string, x binary").collect()
    rows.sort(key=lambda r: (r["lang"], bytes(r["x"])))
    if not rows:
        return None
    return LanguageModel(np.array([np.frombuffer(r["x"], dtype=np.float32) for r in rows]), [r["lang"] for r in rows])


def predict(docs: DataFrame, model: LanguageModel | None, text_col: str = "text",
            keep: list[str | Column] | None = None) -> DataFrame:
    """The columns ``keep`` (doc_id by default) with ``lang_pred`` and ``score``.

    A null text or one without letters is ``und`` with score 0, as is every text
    when there was nothing to learn from.
    """
    source = docs.select(F.col(text_col).cast("string").alias("_text"), *(keep or ["doc_id"]))

    def run(batches):
        for batch in batches:
            texts = batch.column(0)
            langs, scores = np.full(len(texts), "und", dtype=object), np.zeros(len(texts))
            for start in range(0, len(texts) if model else 0, 512):
                found = [features(t.as_py()) for t in texts[start:start + 512]]
                rows = [i for i, v in enumerate(found) if v is not None]
                if rows:
                    at = start + np.array(rows)
                    langs[at], scores[at] = model.predict(np.array([found[i] for i in rows]))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(langs, pa.string()), pa.array(scores)],
                                             names=[*batch.schema.names[1:], "lang_pred", "score"])

    schema = source.drop("_text").schema.add("lang_pred", "string").add("score", "double")
    return source.mapInArrow(run, schema)


def recognised(docs: DataFrame, model: LanguageModel, min_score: float = 0.4, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, unchanged, whose texts are in a language that the model knows.

    Dropped are null texts, those without letters and those that score under
    ``min_score``: of 9,000 labelled texts that the model had not seen none scored under
    0.47, while texts in other languages mostly stay under 0.4.  With only two
    families, one of them always agrees by half at least; strangers are then told by the
    machines within a family, and not at all in a family of one language.
    """
    def run(batches):
        for batch in batches:
            texts, keep = batch.column(text_col), np.zeros(len(batch), dtype=bool)
            for start in range(0, len(batch), 512):
                found = [features(t.as_py()) for t in texts[start:start + 512]]
                rows = [i for i, v in enumerate(found) if v is not None]
                if rows:
                    keep[start + np.array(rows)] = model.predict(np.array([found[i] for i in rows]))[1] >= min_score
            yield batch.filter(pa.array(keep))

    return docs.mapInArrow(run, docs.schema)


def identify(docs: DataFrame, held_out: Column) -> DataFrame:
    """(doc_id, held_out, lang_pred, score): learn from the labelled documents that
    are not held out, predict the language of all."""
    rows = docs.select("doc_id", "text", "lang", held_out.alias("held_out"))
    return predict(rows, fit(rows.where("not held_out")), keep=["doc_id", "held_out"])
