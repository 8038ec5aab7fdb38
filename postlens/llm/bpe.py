"""Byte-pair encoding and decoding with a word-end vocabulary.

Reads a ``tokenizers`` JSON file whose model is BPE with an end-of-word suffix
and whose texts are normalised (NFC, lower case) and cut into words by a
pattern that drops white space.

A word is encoded on a contiguous rank array: the boundaries of its parts and,
beside each, the merge rank of the two parts that meet there.  The least rank is
found by scanning the array, its boundary is deleted, and only the ranks of the
two neighbouring boundaries are looked up again.  Words are short, so the scan
beats a heap.  Text repeats its words, so the ids of recent words are kept.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NO_MERGE = 1 << 60
#: Longer words, in bytes, are merged with a heap: there a scan for each merge would take too long.
SHORT_WORD = 400
#: Bytes of words and their ids that a worker keeps, with about 200 for each entry's own
#: objects; beyond them it starts anew.
KEPT_BYTES = 80_000_000
#: Texts that are encoded before their ids are handed on.
SLICE_ROWS = 256
#: Control characters that Python splits at but that are no white space in Unicode.
SEPARATORS = "\x1c\x1d\x1e\x1f"
SPACE = regex.compile(r"\p{White_Space}+")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies:
    visible Latin-1 characters stand for themselves, the others follow U+0100."""
    shown = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or 0xAE <= b]
    hidden = {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in shown)}
    return [hidden.get(b, chr(b)) for b in range(256)]


class WordBpe:
    """Encoder and decoder for one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.end = model["end_of_word_suffix"]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        #: (left id, right id) -> rank, and the id that the merge of a rank makes.
        self.ranks = {(self.ids[a], self.ids[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [self.ids[a + b] for a, b in pairs]
        self.byte_ids = [self.ids[s] for s in byte_symbols()]
        self.last_byte_ids = [self.ids[s + self.end] for s in byte_symbols()]
        pattern = next(step["pattern"]["Regex"] for step in spec["pre_tokenizer"]["pretokenizers"]
                       if step["type"] == "Split")
        self.words = regex.compile(pattern)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.at_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.tokens = [""] * (1 + max([*self.ids.values(), *self.special.values()]))
        for token, i in [*self.ids.items(), *self.special.items()]:
            self.tokens[i] = token
        self.kept: dict[str, tuple[int, ...]] = {}
        self.kept_bytes = 0

    def _keep(self, piece: str, ids: tuple[int, ...]) -> tuple[int, ...]:
        self.kept_bytes += 200 + len(piece) + 8 * len(ids)
        if self.kept_bytes > KEPT_BYTES:
            self.kept.clear()
            self.kept_bytes = 200 + len(piece) + 8 * len(ids)
        self.kept[piece] = ids
        return ids

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word of the split pattern."""
        data = word.encode("utf-8")
        parts = [self.byte_ids[b] for b in data]
        parts[-1] = self.last_byte_ids[data[-1]]
        rank_of = self.ranks.get
        if len(parts) > SHORT_WORD:
            return self._merge_long(parts)
        # ranks[i] is the rank of merging parts i and i + 1.
        ranks = [rank_of(pair, NO_MERGE) for pair in zip(parts, parts[1:])]
        while ranks:
            least = min(ranks)
            if least == NO_MERGE:
                break
            i = ranks.index(least)
            parts[i] = self.merged[least]
            del parts[i + 1], ranks[i]
            if i < len(ranks):
                ranks[i] = rank_of((parts[i], parts[i + 1]), NO_MERGE)
            if i:
                ranks[i - 1] = rank_of((parts[i - 1], parts[i]), NO_MERGE)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        """The same merges for a long word; boundaries are linked, ranks lie in a heap."""
        rank_of, n = self.ranks.get, len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        waiting = [(r, i) for i, pair in enumerate(zip(parts, parts[1:])) if (r := rank_of(pair)) is not None]
        heapify(waiting)
        while waiting:
            rank, i = heappop(waiting)
            j = after[i]
            # A deleted part is -1, so ranks of pairs that are gone never match.
            if j == n or rank_of((parts[i], parts[j])) != rank:
                continue
            parts[i], parts[j] = self.merged[rank], -1
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            for left in (before[i], i):
                right = after[left] if left >= 0 else n
                if right < n and (r := rank_of((parts[left], parts[right]))) is not None:
                    heappush(waiting, (r, left))
        return [p for p in parts if p >= 0]

    def _encode_piece(self, piece: str) -> tuple[int, ...]:
        found = self.words.findall(piece)
        if found == [piece]:
            return self._keep(piece, tuple(self.encode_word(piece)))
        ids: list[int] = []
        for word in found:
            ids += self.kept.get(word) or self._keep(word, tuple(self.encode_word(word)))
        return self._keep(piece, tuple(ids))

    def encode(self, text: str) -> list[int]:
        """Ids of a text.  The strings of special tokens become those tokens."""
        out: list[int] = []
        for section in self.at_special.split(text) if "<|" in text else [text]:
            if section in self.special:
                out.append(self.special[section])
                continue
            if not section.isascii():
                section = unicodedata.normalize("NFC", section).replace("Σ", "σ")
            section = section.lower()
            # No word of the pattern spans white space, so the pieces between are independent.
            odd = any(c in section for c in SEPARATORS)
            kept = self.kept
            for piece in SPACE.split(section) if odd else section.split():
                out += kept.get(piece) or self._encode_piece(piece)
        return out

    def decode(self, ids: list[int]) -> str:
        """The tokens of the ids, joined by spaces; special tokens stay."""
        return " ".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=1)
def word_bpe(path: str) -> WordBpe:
    """The encoder of this process; tasks that share a worker share what it keeps."""
    return WordBpe(path)


def encode_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """(doc_id, token_ids, decoded) for every row; a null text counts as empty.

    ``token_ids`` holds the ids as little-endian unsigned 32-bit integers.  The
    vocabulary file is read by every worker, so its path must exist there.
    """
    return _encoded(docs, tokenizer_file, id_col, text_col, "doc_id long, token_ids binary, decoded string",
                    lambda ids, decoded: (ids, decoded))


def encode_digests(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) for every row: the length and
    the hex digests of what ``encode_documents`` returns, without moving it."""
    return _encoded(docs, tokenizer_file, id_col, text_col,
                    "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string",
                    lambda ids, decoded: (len(ids) // 4, hashlib.sha256(ids).hexdigest(),
                                          hashlib.sha256(decoded.encode("utf-8")).hexdigest()))


def _encoded(docs: DataFrame, tokenizer_file: str, id_col: str, text_col: str, schema: str, result) -> DataFrame:
    names = [field.split(" ")[0] for field in schema.split(", ")]
    kinds = {"long": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    types = [kinds[field.split(" ")[1]] for field in schema.split(", ")]

    def run(batches):
        bpe = word_bpe(tokenizer_file)
        for batch in batches:
            for start in range(0, len(batch), SLICE_ROWS):
                part, rows = batch.slice(start, SLICE_ROWS), []
                for text in part.column(1):
                    ids = bpe.encode(text.as_py() or "")
                    rows.append(result(np.array(ids, dtype="<u4").tobytes(), bpe.decode(ids)))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(c, type=t) for c, t in zip(zip(*rows), types[1:]))], names=names)

    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return source.mapInArrow(run, schema)
