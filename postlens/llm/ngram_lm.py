"""An interpolated modified Kneser-Ney bigram model of the corpus.

Spark counts the model: tasks count what they read, sort it and send it on in
packed arrays, one for each slice of the key space, and one task per slice adds
them up.  Keys are spread by hash, so no word, however frequent, fills a slice.

The model is stored as sorted hash arrays in the shared folder:

* words: per slice the sorted 64-bit hashes; a word's number is its place in all.
  Beside them lie its count, the number of different words before it, and how many
  different words follow it once, twice, or more often.
* pairs: per slice the sorted hashes of the numbered word pairs, as a table of
  65,536 offsets by the upper bits and an array of the 32 bits below, with one
  byte for the count and a list of the few larger counts.

Workers map these files into memory, so all tasks on a machine share one copy and
only the pages that are used are read.
"""

from __future__ import annotations

import math
import tempfile
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.storage import new_file, open_folder
from postlens.session import run_dir

#: Words hold no white space, so these hashes stand for the bounds of a text alone.
START, END = xxhash.xxh64_intdigest(b" "), xxhash.xxh64_intdigest(b"\n")
#: A task counts so many tokens before it sends them on, and scores so many at once.
COUNTED_TOKENS = 4_000_000
SCORED_TOKENS = 500_000
#: Characters of text for each slice of the key space; there are at least 64 slices.
SLICE_CHARS = 50_000_000
#: Odd multiplier that spreads pair keys; its inverse takes a key back.
SPREAD = 0x9E3779B97F4A7C15
FIELDS = ("count", "before", "once", "twice", "often")


def pack(values: np.ndarray, ascending: bool = False) -> bytes:
    """Compress unsigned integers by byte planes; ascending ones by their steps."""
    values = values.astype(np.uint64)
    if ascending:
        values = np.diff(values, prepend=np.uint64(0))
    return zstandard.ZstdCompressor(level=1).compress(values.view(np.uint8).reshape(-1, 8).T.tobytes())


def unpack(data: bytes, ascending: bool = False) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), dtype=np.uint8).reshape(8, -1)
    values = np.ascontiguousarray(planes.T).view(np.uint64).reshape(-1)
    return np.cumsum(values, dtype=np.uint64) if ascending else values


def _write(folder: str, *arrays: np.ndarray) -> str:
    fs, path = new_file(folder, ".bin")
    with fs.open_output_stream(path) as file:
        for array in arrays:
            file.write(array.tobytes())
    return path


def _map(path: str) -> np.ndarray:
    """The bytes of a file, mapped into memory.  From a store that cannot be mapped
    the file is first copied to an unnamed temporary file."""
    fs, inner = open_folder(path)
    if fs.type_name == "local":
        return np.memmap(inner, dtype=np.uint8, mode="r")
    copy = tempfile.TemporaryFile()
    with fs.open_input_stream(inner) as file:
        while block := file.read(1 << 24):
            copy.write(block)
    copy.flush()
    return np.memmap(copy, dtype=np.uint8, mode="r")


def _sums(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, and the sums of their values."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, int)
    return keys[first], *(np.add.reduceat(v[order], first) if len(first) else v[:0] for v in values)


def hash_text(text: bytes | None) -> list[int]:
    """Hashes of the start, the words and the end of a text.  A-Z are lower-cased;
    words are separated by ASCII white space."""
    return [START, *map(xxhash.xxh64_intdigest, (text or b"").lower().split()), END]


def _texts(column: pa.Array):
    """Hashed texts of a batch in groups of about ``SCORED_TOKENS`` tokens, whole
    texts each: (all hashes, where each text begins)."""
    group, starts = [], []
    size = 0
    for text in column.cast(pa.binary()):
        hashes = np.array(hash_text(text.as_py()), dtype=np.uint64)
        group.append(hashes)
        starts.append(size)
        size += len(hashes)
        if size >= SCORED_TOKENS:
            yield np.concatenate(group), np.array(starts)
            group, starts, size = [], [], 0
    if group:
        yield np.concatenate(group), np.array(starts)


def _gathered(batches):
    """Token hashes of many batches at a time."""
    waiting, size = [], 0
    for batch in batches:
        for hashes, _ in _texts(batch.column(0)):
            waiting.append(hashes)
            size += len(hashes)
            if size >= COUNTED_TOKENS:
                yield np.concatenate(waiting)
                waiting, size = [], 0
    if waiting:
        yield np.concatenate(waiting)


@dataclass(frozen=True)
class Slices:
    """Files of one kind, in order of slice: their paths and numbers of entries."""

    bits: int
    paths: tuple[str, ...]
    sizes: tuple[int, ...]

    def bases(self) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(self.sizes, dtype=np.int64)]).astype(np.int64)

    def parts(self, ascending: np.ndarray):
        """(slice, from, to) of each slice that sorted 64-bit keys touch."""
        ends = np.searchsorted(ascending >> np.uint64(64 - self.bits), np.arange(len(self.paths) + 1, dtype=np.uint64))
        for k in np.flatnonzero(np.diff(ends)):
            yield int(k), int(ends[k]), int(ends[k + 1])


@lru_cache(maxsize=4)
def _mapped(slices: Slices) -> list[np.ndarray | None]:
    return [_map(p) if p else None for p in slices.paths]


def word_numbers(words: Slices, hashes: np.ndarray) -> np.ndarray:
    """The number of each hashed word, -1 for words that are not in the model."""
    distinct, back = np.unique(hashes, return_inverse=True)
    numbers, bases, files = np.full(len(distinct), -1, dtype=np.int64), words.bases(), _mapped(words)
    for k, a, b in words.parts(distinct):
        if words.sizes[k]:
            known = files[k][:8 * words.sizes[k]].view(np.uint64)
            at = np.minimum(np.searchsorted(known, distinct[a:b]), len(known) - 1)
            numbers[a:b] = np.where(known[at] == distinct[a:b], at + bases[k], -1)
    return numbers[back]


def _pair_slots(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Offset slot and stored 32 bits of spread pair keys within their slice."""
    below = keys << np.uint64(bits)
    return (below >> np.uint64(48)).astype(np.int64), ((below << np.uint64(16)) >> np.uint64(32)).astype(np.uint32)


def pair_counts(pairs: Slices, keys: np.ndarray) -> np.ndarray:
    """Counts of spread pair keys; 0 for pairs that are not in the model."""
    distinct, back = np.unique(keys, return_inverse=True)
    counts, files = np.zeros(len(distinct), dtype=np.int64), _mapped(pairs)
    for k, a, b in pairs.parts(distinct):
        n = pairs.sizes[k]
        if not n:
            continue
        data = files[k]
        offsets = data[:4 * 65537].view(np.uint32)
        stored = data[4 * 65537:4 * (65537 + n)].view(np.uint32)
        small = data[4 * (65537 + n):4 * (65537 + n) + n]
        large = np.frombuffer(data[4 * (65537 + n) + n:].tobytes(), dtype=np.uint64).reshape(2, -1)
        slot, wanted = _pair_slots(distinct[a:b], pairs.bits)
        low, high = offsets[slot].astype(np.int64), offsets[slot + 1].astype(np.int64)
        limit = high.copy()
        for _ in range(int((high - low).max()).bit_length()):
            middle = np.minimum((low + high) // 2, n - 1)
            less = (stored[middle] < wanted) & (low < high)
            low, high = np.where(less, middle + 1, low), np.where(less, high, np.minimum(high, np.maximum(middle, low)))
        at = np.minimum(low, n - 1)
        found = (low < limit) & (stored[at] == wanted)
        count = np.where(found, small[at], 0).astype(np.int64)
        full = np.flatnonzero(count == 255)
        count[full] = large[1][np.searchsorted(large[0], at[full].astype(np.uint64))]
        counts[a:b] = count
    return counts[back]


def discounts(n: list[int]) -> list[float]:
    """Modified Kneser-Ney discounts for counts 0, 1, 2 and more, from the numbers
    of entries seen once to four times; where one of these is missing, 0.5."""
    if not n[0] or not n[1]:
        return [0.0, 0.5, 0.5, 0.5]
    y = n[0] / (n[0] + 2 * n[1])
    out = [0.0]
    for i in (1, 2, 3):
        d = i - (i + 1) * y * n[i] / n[i - 1] if n[i - 1] else 0.5
        out.append(min(max(d, 0.05), i))
    return out


@dataclass(frozen=True)
class BigramModel:
    """Where the arrays lie, and the totals that hold for the whole model."""

    words: Slices
    stats: Slices
    pairs: Slices
    tokens: int
    types: int
    pair_discounts: tuple[float, ...]
    word_discounts: tuple[float, ...]
    word_reserve: float
    pair_types: int
    stride: int = field(default=1)

    def _word_stats(self, numbers: np.ndarray) -> np.ndarray:
        """Rows of FIELDS for word numbers; zeros for unknown words."""
        distinct, back = np.unique(numbers, return_inverse=True)
        out, bases, files = np.zeros((len(distinct), len(FIELDS)), dtype=np.int64), self.stats.bases(), _mapped(self.stats)
        ends = np.searchsorted(distinct, bases)
        for k in np.flatnonzero(np.diff(ends)):
            a, b = ends[k], ends[k + 1]
            table = files[k]
            n, at = self.stats.sizes[k], distinct[a:b] - bases[k]
            out[a:b, 0] = table[:8 * n].view(np.uint64)[at]
            out[a:b, 1:] = table[8 * n:].view(np.uint32).reshape(4, n)[:, at].T
        return out[back]

    def score(self, hashes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
        """Per text: tokens, known tokens, base score and model score, in log10."""
        numbers = word_numbers(self.words, hashes)
        stats = self._word_stats(numbers)
        begins = np.zeros(len(hashes), dtype=bool)
        begins[starts] = True
        now = np.flatnonzero(~begins)
        word, context = stats[now], stats[now - 1]
        base = np.log10((word[:, 0] + 1) / (self.tokens + self.types + 1))
        known = (numbers[now] >= 0) & (numbers[now - 1] >= 0)
        count = np.zeros(len(now), dtype=np.int64)
        count[known] = pair_counts(self.pairs, pair_keys(numbers[now - 1][known], numbers[now][known], self.stride))
        by_count, by_spread = np.array(self.pair_discounts), np.array(self.word_discounts)
        follows = (np.maximum(word[:, 1] - by_spread[np.minimum(word[:, 1], 3)], 0) / max(1, self.pair_types)
                   + self.word_reserve / (self.types + 1))
        seen = context[:, 0]
        reserve = np.where(seen > 0, context[:, 2:] @ by_count[1:] / np.maximum(seen, 1), 1.0)
        chance = np.maximum(count - by_count[np.minimum(count, 3)], 0) / np.maximum(seen, 1) + reserve * follows
        at = starts - np.arange(len(starts))
        total = lambda values: np.add.reduceat(values, at)
        return total(np.ones(len(now), dtype=np.int64)), total((word[:, 0] > 0).astype(np.int64)), total(base), total(
            np.log10(chance))


def pair_keys(before: np.ndarray, word: np.ndarray, stride: int) -> np.ndarray:
    return (before.astype(np.uint64) * np.uint64(stride) + word.astype(np.uint64)) * np.uint64(SPREAD)


SLICE_ROWS = "slice int, path string, n long, total long, n1 long, n2 long, n3 long, n4 long, keys binary, data binary"


def _row(slice_: int, **values) -> dict:
    return {"slice": slice_, "path": None, "n": 0, "total": 0, "n1": 0, "n2": 0, "n3": 0, "n4": 0, "keys": None,
            "data": None} | values


def _table(rows: list[dict]) -> pa.Table:
    kinds = {"slice": pa.int32(), "path": pa.string(), "keys": pa.binary(), "data": pa.binary()}
    names = [f.split(" ")[0] for f in SLICE_ROWS.split(", ")]
    return pa.Table.from_pylist(rows, schema=pa.schema([(n, kinds.get(n, pa.int64())) for n in names]))


def _dealt(keys: np.ndarray, bits: int):
    """Counted keys of one task, one packed row for each slice."""
    keys, counts = np.unique(keys, return_counts=True)
    ends = np.searchsorted(keys >> np.uint64(64 - bits), np.arange(2 ** bits + 1, dtype=np.uint64))
    rows = [_row(k, keys=pack(keys[a:b], ascending=True), data=pack(counts[a:b]))
            for k, (a, b) in enumerate(zip(ends, ends[1:])) if b > a]
    return _table(rows).to_batches()


def _merged(table: pa.Table) -> tuple[int, np.ndarray, np.ndarray]:
    keys = np.concatenate([unpack(k, ascending=True) for k in table.column("keys").to_pylist()])
    counts = np.concatenate([unpack(d) for d in table.column("data").to_pylist()])
    return table.column("slice")[0].as_py(), *_sums(keys, counts)


def _tally(counts: np.ndarray) -> dict:
    return {f"n{i}": int((counts == i).sum()) for i in (1, 2, 3, 4)}


def _slices(bits: int, rows: list) -> Slices:
    by = {r["slice"]: r for r in rows}
    return Slices(bits, tuple(by[k]["path"] if k in by else "" for k in range(2 ** bits)),
                  tuple(by[k]["n"] if k in by else 0 for k in range(2 ** bits)))


def _stored_pairs(keys: np.ndarray, counts: np.ndarray, bits: int, folder: str) -> str:
    slot, stored = _pair_slots(keys, bits)
    large = np.flatnonzero(counts >= 255)
    return _write(folder, np.searchsorted(slot, np.arange(65537)).astype(np.uint32), stored,
                  np.minimum(counts, 255).astype(np.uint8), large.astype(np.uint64), counts[large].astype(np.uint64))


def train(texts: DataFrame, text_col: str = "text") -> BigramModel:
    """Count and store the model of all texts; a null text is an empty one."""
    folder = run_dir(texts.sparkSession, "ngram_lm")
    source = texts.select(F.col(text_col).cast("string").alias("text"))
    chars = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(6, math.ceil(math.log2(max(1, chars / SLICE_CHARS))))

    def count_words(batches):
        for hashes in _gathered(batches):
            yield from _dealt(hashes, bits)

    def store_words(table: pa.Table) -> pa.Table:
        k, keys, counts = _merged(table)
        bounds = np.isin(keys, np.array([START], dtype=np.uint64))
        return _table([_row(k, path=_write(folder, keys, counts.astype(np.uint64)), n=len(keys),
                            total=int(counts[~bounds].sum()), n1=int((~bounds).sum()))])

    found = source.mapInArrow(count_words, SLICE_ROWS).groupBy("slice").applyInArrow(store_words, SLICE_ROWS).collect()
    words = _slices(bits, found)
    stride, bases = max(1, sum(words.sizes)), words.bases()
    back = np.uint64(pow(SPREAD, -1, 1 << 64))

    def count_pairs(batches):
        for hashes in _gathered(batches):
            numbers = word_numbers(words, hashes)
            inside = np.flatnonzero(hashes[1:] != np.uint64(START))
            yield from _dealt(pair_keys(numbers[inside], numbers[inside + 1], stride), bits)

    def store_pairs(table: pa.Table) -> pa.Table:
        """Store a slice, and send what it knows of each word to the word's slice."""
        k, keys, counts = _merged(table)
        rows = [_row(-1 - k, path=_stored_pairs(keys, counts, bits, folder), n=len(keys), **_tally(counts))]
        plain = keys * back
        first, second = plain // np.uint64(stride), plain % np.uint64(stride)
        one = np.ones(len(keys), dtype=np.uint64)
        none = np.zeros(len(keys), dtype=np.uint64)
        numbers, *sums = _sums(np.concatenate([second, first]), np.concatenate([one, none]), *(
            np.concatenate([none, (np.minimum(counts, 3) == i).astype(np.uint64)]) for i in (1, 2, 3)))
        ends = np.searchsorted(numbers, bases.astype(np.uint64))
        rows += [_row(s, keys=pack(numbers[a:b], ascending=True), data=pack(np.concatenate([v[a:b] for v in sums])))
                 for s, (a, b) in enumerate(zip(ends, ends[1:])) if b > a]
        return _table(rows)

    def store_stats(table: pa.Table) -> pa.Table:
        k = table.column("slice")[0].as_py()
        if k < 0:
            return table
        stats = np.zeros((4, words.sizes[k]), dtype=np.uint32)
        for keys, data in zip(table.column("keys").to_pylist(), table.column("data").to_pylist()):
            at = unpack(keys, ascending=True).astype(np.int64) - bases[k]
            stats[:, at] += unpack(data).reshape(4, -1).astype(np.uint32)
        counts = _map(words.paths[k])[8 * words.sizes[k]:].view(np.uint64)
        return _table([_row(k, path=_write(folder, counts, stats), n=words.sizes[k], total=int(stats[0].sum()),
                            **_tally(stats[0]), data=None)])

    rows = (source.mapInArrow(count_pairs, SLICE_ROWS).groupBy("slice").applyInArrow(store_pairs, SLICE_ROWS)
            .groupBy("slice").applyInArrow(store_stats, SLICE_ROWS).drop("keys", "data").collect())
    rows = [r.asDict() for r in rows]
    pairs = [r | {"slice": -1 - r["slice"]} for r in rows if r["slice"] < 0]
    stats = [r for r in rows if r["slice"] >= 0]
    tally = lambda of: [sum(r[f"n{i}"] for r in of) for i in (1, 2, 3, 4)]
    by_count, by_spread = discounts(tally(pairs)), discounts(tally(stats))
    pair_types, types = sum(r["total"] for r in stats), sum(r["n1"] for r in found)
    spread = tally(stats)
    # What the discounts take from the words' shares is left for unknown words.
    more = max(0, types - spread[0] - spread[1])
    reserve = (by_spread[1] * spread[0] + by_spread[2] * spread[1] + by_spread[3] * more) / pair_types if pair_types else 1.0
    return BigramModel(words, _slices(bits, stats), _slices(bits, pairs), sum(r["total"] for r in found), types,
                       tuple(by_count), tuple(by_spread), reserve, pair_types, stride)


def score(docs: DataFrame, model: BigramModel, id_col: str = "doc_id", text_col: str = "text",
          held_out: Column | None = None) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score).

    A text's tokens are its words and one end.  ``score`` is the model's log10
    probability of the text, ``base_score`` that of counts plus one; perplexity is
    ``10 ** (-score / n_tokens)``.  A null text counts as empty.
    """

    def run(batches):
        for batch in batches:
            parts = [model.score(hashes, starts) for hashes, starts in _texts(batch.column(2))]
            if parts:
                tokens, known, base, scores = (np.concatenate(c) for c in zip(*parts))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(tokens), pa.array(known),
                     pa.array(np.full(len(tokens), model.tokens, dtype=np.int64)), pa.array(base), pa.array(scores)],
                    names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       (F.lit(False) if held_out is None else held_out).alias("held_out"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    return rows.mapInArrow(run, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                                "base_score double, score double")
