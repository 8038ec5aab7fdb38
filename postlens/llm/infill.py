"""Fill-in-the-middle examples: a text is cut in three, and its middle moves to the end.

Cuts fall between tokens: a run of ASCII letters, or any other single character.  The
offsets of all token boundaries of a text are held in a learned index.  Line segments
map a boundary's rank to its offset with a bounded error, and a byte for each boundary
holds what is left, so that a cut is looked up exactly without the list of offsets.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The marks before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: How far a segment may miss an offset; with rounding it must fit a signed byte.
MAX_ERROR = 120


def boundaries(text: str) -> np.ndarray:
    """Offsets, in code points, of all token boundaries: 0, those between tokens, the end."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    letter = ((points | 32) - np.uint32(97)) < 26
    inner = np.flatnonzero(~(letter[1:] & letter[:-1])) + 1
    return np.concatenate([[0], inner, [len(points)] if len(points) else []]).astype(np.int64)


class RankIndex:
    """Finds the offset of a boundary from its rank."""

    def __init__(self, offsets: np.ndarray, max_error: int = MAX_ERROR):
        self.starts, self.bases, self.slopes = [], [], []
        start = 0
        while start < len(offsets):
            end, slope = self._segment(offsets, start, max_error)
            self.starts.append(start)
            self.bases.append(int(offsets[start]))
            self.slopes.append(slope)
            start = end
        self.starts = np.array(self.starts)
        self.bases, self.slopes = np.array(self.bases), np.array(self.slopes)
        self.residuals = (offsets - self._predict(np.arange(len(offsets)))).astype(np.int8)

    @staticmethod
    def _segment(offsets: np.ndarray, start: int, max_error: int) -> tuple[int, float]:
        """The end and slope of the longest line from boundary ``start`` that misses no
        offset by more than ``max_error``: each offset narrows the slopes still possible."""
        low, high, at, width = 0.0, np.inf, start + 1, 512
        while at < len(offsets):
            ahead = offsets[at:at + width]
            steps = np.arange(at - start, at - start + len(ahead))
            rise = ahead - offsets[start]
            lows = np.maximum.accumulate(np.maximum((rise - max_error) / steps, low))
            highs = np.minimum.accumulate(np.minimum((rise + max_error) / steps, high))
            crossed = lows > highs
            fit = int(crossed.argmax()) if crossed.any() else len(ahead)
            if fit:
                low, high = lows[fit - 1], highs[fit - 1]
            at += fit
            if fit < len(ahead):
                break
            width *= 2
        return at, (low + high) / 2 if at > start + 1 else 0.0

    def _predict(self, ranks):
        segment = np.searchsorted(self.starts, ranks, side="right") - 1
        return np.rint(self.bases[segment] + self.slopes[segment] * (ranks - self.starts[segment])).astype(np.int64)

    def offset(self, rank: int) -> int:
        """The exact offset of a boundary: the prediction and the residual stored for it."""
        return int(self._predict(rank)) + int(self.residuals[rank])


def rearrange(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20,
              id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n, form, output, prefix_chars, middle_chars) for every row.

    ``n`` is the number of tokens.  Both cuts and the form are drawn from a hash of the
    seed and the id, so a document is always cut alike.  ``plain`` texts stay as they
    are: about ``plain_percent`` of all, empty ones, and those that hold a mark
    themselves; their lengths are null.  Of the others about ``suffix_first_percent``
    have the form ``spm`` (suffix, prefix, middle), the rest ``psm``.  A null text counts
    as empty, a null id as an empty one; rows that repeat an id are cut alike.
    """
    names = ["doc_id", "n", "form", "output", "prefix_chars", "middle_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64()]

    def one(doc_id: int | None, text: str) -> tuple:
        offsets = boundaries(text)
        n = len(offsets) - 1
        digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        first, second, plain, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
        if not text or plain % 100 >= 100 - plain_percent or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)):
            return n, "plain", text, None, None
        index = RankIndex(offsets)
        a, b = (index.offset(rank) for rank in sorted((first % (n + 1), second % (n + 1))))
        prefix, middle, suffix = text[:a], text[a:b], text[b:]
        if order % 100 < suffix_first_percent:
            return n, "spm", f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}", a, b - a
        return n, "psm", f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}", a, b - a

    def run(batches):
        for batch in batches:
            ids = batch.column(0)
            rows = [one(i.as_py(), text.as_py() or "") for i, text in zip(ids, batch.column(1))]
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays([ids, *(pa.array(c, k) for c, k in zip(columns, kinds[1:]))], names=names)

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")) \
        .mapInArrow(run, "doc_id long, n long, form string, output string, prefix_chars long, middle_chars long")


def restored(output: Column, form: Column) -> Column:
    """The text that a rearranged one was made from.  Its parts hold no mark, and marks
    cannot overlap, so each mark of the form is found exactly once."""
    after_prefix = F.split_part(output, F.lit(PREFIX), F.lit(2))
    after_suffix = F.split_part(output, F.lit(SUFFIX), F.lit(2))
    middle = F.split_part(output, F.lit(MIDDLE), F.lit(2))
    psm = F.concat(F.split_part(after_prefix, F.lit(SUFFIX), F.lit(1)), middle,
                   F.split_part(after_suffix, F.lit(MIDDLE), F.lit(1)))
    spm = F.concat(F.split_part(after_prefix, F.lit(MIDDLE), F.lit(1)), middle,
                   F.split_part(after_suffix, F.lit(PREFIX), F.lit(1)))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
