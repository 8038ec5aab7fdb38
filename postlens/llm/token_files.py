"""Token ids in bit-plane files.

A file holds the ids of consecutive documents as one sequence, cut into blocks of
``BLOCK_IDS`` ids.  A block is stored as byte planes: first the lowest byte of
every id, then the next, and so on.  The upper planes of a vocabulary's ids hardly
vary, so each plane is compressed by itself with zstandard; a plane of zeros takes
no bytes.

    magic "PLNS0001"
    planes of block 0, of block 1, ...
    index: one record of 1 + 4 unsigned 64-bit integers per block: its number of
           ids and the compressed length of each plane
    documents: doc_id (signed) and number of ids, 64 bits each, per document
    footer: number of blocks, number of documents, offset of the index, magic

All integers are little-endian.  The index lets a reader fetch any block alone.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm.storage import new_file, open_folder
from postlens.session import run_dir

MAGIC = b"PLNS0001"
BLOCK_IDS = 1 << 16
PLANES = 4
#: A file is closed and a new one begun after so many ids.
FILE_IDS = 1 << 27
#: A worker keeps the ids of the last one to two times so many different pieces.
KEPT_PIECES = 500_000


class PieceEncoder:
    """Ids of whole texts from a byte-level ``tokenizers`` file, piece by piece.

    The split pattern of byte-level vocabularies never joins a space to the
    visible characters before it, so a text may be cut before every single space
    or line break that stands between visible characters.  Such pieces repeat
    often; their ids are kept.  Where white space meets white space, the pieces
    around it stay together.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.kept: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.marks = {mark: self._encode_all([mark])[0] for mark in ",."}

    def _encode_all(self, pieces: list[str]) -> list[bytes]:
        return [np.array(e.ids, dtype="<u4").tobytes()
                for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        # After this, a piece starts with a line break or stands for " " and itself.
        first, *rest = text.replace("\n", " \n").split(" ")
        found = [self.kept.get(p) for p in rest]
        if None in found:
            missing = {p for p, ids in zip(rest, found) if ids is None}
            if any(not p or p[-1].isspace() for p in missing):
                return self._encode_all([text])[0]
            learned = self._learn(missing)
            found = [learned[p] if ids is None else ids for p, ids in zip(rest, found)]
        if first[-1:].isspace():
            return self._encode_all([text])[0]
        return self._encode_all([first])[0] + b"".join(found) if first else b"".join(found)

    def _learn(self, pieces: set[str]) -> dict[str, bytes]:
        """A table with the ids of new pieces, kept for later texts.

        A comma or full stop after a letter is always cut off by the split pattern,
        so the word before it is looked up alone.
        """
        if len(self.kept) > KEPT_PIECES:
            self.kept, self.older = {}, self.kept

        def known(word: str) -> bytes | None:
            return self.kept.get(word) or self.older.get(word)

        bare = {p: p[:-1] if p[-1] in self.marks and p[-2:-1].isalpha() else p for p in pieces}
        new = [p for p in set(bare.values()) if known(p) is None]
        self.kept.update(zip(new, self._encode_all([p if p[0] == "\n" else " " + p for p in new])))
        for piece, word in bare.items():
            self.kept[piece] = known(word) if piece == word else known(word) + self.marks[piece[-1]]
        return self.kept


@lru_cache(maxsize=1)
def piece_encoder(path: str) -> PieceEncoder:
    """The encoder of this process; tasks that share a worker share what it keeps."""
    return PieceEncoder(path)


class PlaneWriter:
    """Writes one file; ids arrive document by document."""

    def __init__(self, folder: str):
        fs, self.path = new_file(folder, ".planes")
        self.file = fs.open_output_stream(self.path)
        self.file.write(MAGIC)
        self.packer = zstandard.ZstdCompressor(level=3)
        self.at, self.ids, self.waiting = len(MAGIC), 0, bytearray()
        self.blocks: list[list[int]] = []
        self.documents: list[tuple[int, int]] = []

    def add(self, doc_id: int, ids: bytes) -> None:
        self.documents.append((doc_id, len(ids) // 4))
        self.ids += len(ids) // 4
        self.waiting += ids
        while len(self.waiting) >= 4 * BLOCK_IDS:
            self._write_block(self.waiting[:4 * BLOCK_IDS])
            del self.waiting[:4 * BLOCK_IDS]

    def _write_block(self, ids: bytes) -> None:
        planes = np.frombuffer(ids, dtype=np.uint8).reshape(-1, PLANES).T
        packed = [self.packer.compress(p.tobytes()) if p.any() else b"" for p in planes]
        self.file.write(b"".join(packed))
        self.at += sum(map(len, packed))
        self.blocks.append([len(ids) // 4, *map(len, packed)])

    def close(self) -> None:
        if self.waiting:
            self._write_block(self.waiting)
        self.file.write(np.array(self.blocks, dtype="<u8").tobytes())
        self.file.write(np.array(self.documents, dtype="<i8").tobytes())
        self.file.write(np.array([len(self.blocks), len(self.documents), self.at], dtype="<u8").tobytes() + MAGIC)
        self.file.close()


def read_documents(path: str) -> Iterator[tuple[int, np.ndarray]]:
    """(doc_id, ids) of every document of a file, one block in memory at a time."""
    fs, inner = open_folder(path)
    with fs.open_input_file(inner) as file:
        footer = 3 * 8 + len(MAGIC)
        file.seek(file.size() - footer)
        tail = file.read(footer)
        if tail[24:] != MAGIC:
            raise ValueError(f"{path} is no complete token file")
        n_blocks, n_documents, at = (int(x) for x in np.frombuffer(tail[:24], dtype="<u8"))
        file.seek(at)
        blocks = np.frombuffer(file.read(n_blocks * 8 * (1 + PLANES)), dtype="<u8").reshape(-1, 1 + PLANES)
        documents = np.frombuffer(file.read(n_documents * 16), dtype="<i8").reshape(-1, 2)
        file.seek(len(MAGIC))
        unpacker = zstandard.ZstdDecompressor()
        ready, upcoming = [np.empty(0, dtype="<u4")], iter(blocks.tolist())
        have = 0
        for doc_id, length in documents.tolist():
            while have < length:
                n, *sizes = next(upcoming)
                ids = np.zeros((n, PLANES), dtype=np.uint8)
                for plane, size in enumerate(sizes):
                    if size:
                        ids[:, plane] = np.frombuffer(unpacker.decompress(file.read(size)), dtype=np.uint8)
                ready.append(ids.reshape(-1).view("<u4"))
                have += n
            joined = np.concatenate(ready) if len(ready) > 1 else ready[0]
            yield doc_id, joined[:length]
            ready, have = [joined[length:]], have - length


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int, folder: str, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Encode every text, append ``end_id`` and write the ids in ascending id order.

    Returns (part, file, path, n_ids), one row per file written by the attempts
    that succeeded; in order of part and file the files hold one sequence.  A null
    text counts as empty.  Rows with a null id are left out, as they have no place
    in the order; rows that repeat an id are all written, side by side.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
               .where("doc_id is not null").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
               .select(F.spark_partition_id().alias("part"), "doc_id", "text"))

    def run(batches):
        encoder, end = piece_encoder(tokenizer_file), np.array([end_id], dtype="<u4").tobytes()
        writer, part, done = None, 0, []
        for batch in batches:
            for part, doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                if writer is None:
                    writer = PlaneWriter(folder)
                writer.add(doc_id, encoder.encode(text or "") + end)
                if writer.ids >= FILE_IDS:
                    writer.close()
                    done.append(writer)
                    writer = None
        if writer is not None:
            writer.close()
            done.append(writer)
        if done:
            yield pa.RecordBatch.from_pylist(
                [{"part": part, "file": i, "path": w.path, "n_ids": w.ids} for i, w in enumerate(done)],
                schema=pa.schema([("part", pa.int32()), ("file", pa.int32()), ("path", pa.string()),
                                  ("n_ids", pa.int64())]))

    return ordered.mapInArrow(run, "part int, file int, path string, n_ids long")


def read_token_files(files: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in the files.

    ``start`` counts the ids of all documents before it, ``ids_crc32`` is the
    unsigned CRC-32 of its ids as little-endian unsigned 32-bit integers.  Only the
    list of files, one row each, is ordered as a whole.
    """
    before = Window.orderBy("part", "file").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("base", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))
    n_files = max(1, files.count())

    def run(batches):
        for batch in batches:
            for path, base in zip(*(c.to_pylist() for c in batch.columns)):
                rows = []
                for doc_id, ids in read_documents(path):
                    rows.append((doc_id, base, len(ids), zlib.crc32(ids.tobytes())))
                    base += len(ids)
                yield pa.RecordBatch.from_arrays([pa.array(c, type=pa.int64()) for c in zip(*rows)],
                                                 names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return placed.select("path", "base").repartition(n_files).mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def store_tokens(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Write all documents as token files in the shared folder and read them back."""
    spark = docs.sparkSession
    out = run_dir(spark, "token_files")
    write_token_files(docs, tokenizer_file, end_id, f"{out}/planes").write.parquet(f"{out}/files")
    return read_token_files(spark.read.parquet(f"{out}/files"))
