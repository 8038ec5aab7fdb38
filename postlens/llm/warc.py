"""Web pages as WARC records in ZIP-packaged archives.

Each archive is a ZIP file with two stored (uncompressed) members: the WARC file,
whose records are compressed one by one, and an index with the place of every
record.  A reader parses the ZIP directory, classic or ZIP64, finds where the
members lie and fetches records by their byte ranges; nothing is unpacked to disk.

A payload that occurs again is not stored again: the later pages become revisit
records that refer to the first page.
"""

from __future__ import annotations

import hashlib
import io
import struct
import zipfile
import zlib
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.storage import new_file, open_folder
from postlens.session import run_dir

RECORDS_MEMBER = "archive/data.warc.gz"
INDEX_MEMBER = "indexes/records.idx"
#: An archive is closed and a new one begun after so many bytes of records.
ARCHIVE_BYTES = 1 << 30
#: Records are read in ranges of about so many compressed bytes.
RANGE_BYTES = 4 << 20
#: Shorter payloads are stored again; a reference would take as much room.
MIN_REVISIT_BYTES = 100
PAGE_URN = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def encode_record(page_id: int | None, url: str | None, payload: bytes, payload_bytes: int, digest: str,
                  refers_to: int | None, date: str) -> bytes:
    """One compressed record: a response with its payload, or a revisit of the
    record ``refers_to`` that keeps only the HTTP header."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {payload_bytes}\r\n\r\n"
    block = http.encode("ascii") + (payload if refers_to is None else b"")
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"),
              ("WARC-Record-ID", f"<{PAGE_URN}{'' if page_id is None else page_id}>"),
              ("WARC-Date", date), ("WARC-Payload-Digest", f"sha256:{digest}"),
              ("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(block)))]
    if url is not None:
        fields.append(("WARC-Target-URI", url.replace("\r", "%0D").replace("\n", "%0A")))
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<{PAGE_URN}{refers_to}>"), ("WARC-Profile", REVISIT_PROFILE)]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    packer = zlib.compressobj(level=1, wbits=31)
    return packer.compress(head.encode("utf-8") + block + b"\r\n\r\n") + packer.flush()


def decode_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """The WARC fields, HTTP fields and payload of one compressed record."""
    head, rest = zlib.decompress(data, wbits=31).split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    http, payload = rest[:int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    return fields, dict(line.split(": ", 1) for line in http.decode("ascii").split("\r\n")[1:]), payload


class _Stream(io.RawIOBase):
    """A sink that can only be appended to, as object stores offer."""

    def __init__(self, sink):
        self.sink = sink

    def writable(self) -> bool:
        return True

    def write(self, data) -> int:
        self.sink.write(bytes(data))
        return len(data)


class ArchiveWriter:
    """Writes one archive as a stream, so any store will do."""

    def __init__(self, folder: str):
        fs, self.path = new_file(folder, ".wacz")
        self.sink = fs.open_output_stream(self.path)
        self.zip = zipfile.ZipFile(_Stream(self.sink), "w", zipfile.ZIP_STORED)
        self.records = self.zip.open(RECORDS_MEMBER, "w", force_zip64=True)
        self.lengths: list[int] = []
        self.size = 0

    def add(self, record: bytes) -> None:
        self.records.write(record)
        self.lengths.append(len(record))
        self.size += len(record)

    def close(self) -> None:
        self.records.close()
        self.zip.writestr(INDEX_MEMBER, struct.pack(f"<{len(self.lengths)}Q", *self.lengths))
        self.zip.close()
        self.sink.close()


class Member(NamedTuple):
    """A stored member of a ZIP file: where its bytes begin and how many there are."""

    start: int
    size: int


def zip_members(file) -> dict[str, Member]:
    """The stored members of an open, seekable ZIP file by name.

    Reads the end record, the ZIP64 end record where a field of the first is
    full, the central directory, and of each member only its local header.
    """
    length = file.size() if isinstance(file, pa.NativeFile) else file.seek(0, io.SEEK_END)

    def read(at: int, size: int) -> bytes:
        file.seek(at)
        return file.read(size)

    tail_at = max(0, length - 22 - 0xFFFF)
    tail = read(tail_at, length - tail_at)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("no ZIP end record: the archive is cut off or no ZIP file")
    count, size, at = struct.unpack_from("<HII", tail, end + 10)
    if count == 0xFFFF or size == 0xFFFFFFFF or at == 0xFFFFFFFF:
        locator = read(tail_at + end - 20, 20)
        if locator[:4] != b"PK\6\7":
            raise ValueError("the ZIP64 end record is missing")
        end64 = read(struct.unpack_from("<Q", locator, 8)[0], 56)
        count, size, at = struct.unpack_from("<QQQ", end64, 32)
    directory, members, pos = read(at, size), {}, 0
    for _ in range(count):
        method, = struct.unpack_from("<H", directory, pos + 10)
        packed, full, n_name, n_extra, n_comment = struct.unpack_from("<IIHHH", directory, pos + 20)
        header, = struct.unpack_from("<I", directory, pos + 42)
        name = directory[pos + 46:pos + 46 + n_name].decode("utf-8")
        extra, pos = directory[pos + 46 + n_name:pos + 46 + n_name + n_extra], pos + 46 + n_name + n_extra + n_comment
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:  # 64-bit values of just those fields that are full
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            extra = extra[4 + n:]
        if method == 0:
            local_name, local_extra = struct.unpack_from("<HH", read(header, 30), 26)
            members[name] = Member(header + 30 + local_name + local_extra, packed)
    return members


def _with_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """(page_id, url, html, payload_bytes, digest, refers_to); only digests that
    occur again are joined back, so distinct pages are not moved for it."""
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        html.alias("html"), F.octet_length(html).cast("long").alias("payload_bytes"),
                        F.sha2(html.cast("binary"), 256).alias("digest"))
    again = (rows.where(F.col("payload_bytes") >= min_revisit_bytes).groupBy("digest")
             .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1")
             .select("digest", "first_id"))
    return rows.join(again, "digest", "left").withColumn(
        "refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))).drop("first_id")


def write_archives(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z",
                   min_revisit_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Write every page as a record; returns (path), one row per archive whose
    writing attempt succeeded.

    A null html is an empty payload, a null url leaves the target field out.  Of
    pages with equal payloads of at least ``min_revisit_bytes`` bytes the one with
    the smallest id is the response, repeated rows of that id included.
    """
    rows = _with_revisits(pages, min_revisit_bytes).select(
        "page_id", "url", "html", "payload_bytes", "digest", "refers_to")

    def run(batches):
        writer = None
        for batch in batches:
            for page_id, url, html, size, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                writer = writer or ArchiveWriter(folder)
                writer.add(encode_record(page_id, url, html.encode("utf-8"), size, digest, refers_to, date))
                if writer.size >= ARCHIVE_BYTES:
                    writer.close()
                    yield pa.RecordBatch.from_pydict({"path": [writer.path]})
                    writer = None
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_pydict({"path": [writer.path]})

    return rows.mapInArrow(run, "path string")


def _ranges(batches):
    """Cut the records member of each archive into ranges of whole records."""
    for batch in batches:
        for path in batch.column(0).to_pylist():
            fs, inner = open_folder(path)
            with fs.open_input_file(inner) as file:
                members = zip_members(file)
                index = members[INDEX_MEMBER]
                file.seek(index.start)
                lengths = struct.unpack(f"<{index.size // 8}Q", file.read(index.size))
            at, group, rows = members[RECORDS_MEMBER].start, [], []
            for length in lengths:
                group.append(length)
                if sum(group) >= RANGE_BYTES or len(group) >= 1000:
                    rows.append({"path": path, "start": at, "lengths": group})
                    at, group = at + sum(group), []
            if group:
                rows.append({"path": path, "start": at, "lengths": group})
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(
                [("path", pa.string()), ("start", pa.int64()), ("lengths", pa.list_(pa.int64()))]))


def _page_number(urn: str | None) -> int | None:
    number = (urn or "").removeprefix(f"<{PAGE_URN}").removesuffix(">")
    return int(number) if number else None


def _records(batches):
    """Fetch each range and describe its records."""
    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64())])
    for batch in batches:
        for path, start, lengths in zip(*(c.to_pylist() for c in batch.columns)):
            fs, inner = open_folder(path)
            with fs.open_input_file(inner) as file:
                file.seek(start)
                data, at, rows = file.read(sum(lengths)), 0, []
            for length in lengths:
                fields, http, payload = decode_record(data[at:at + length])
                at += length
                kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha256:")
                if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
                    raise ValueError(f"{path}: the payload of {fields['WARC-Record-ID']} is damaged")
                rows.append((_page_number(fields["WARC-Record-ID"]),
                             len(payload) if kind == "response" else int(http["Content-Length"]), digest, kind,
                             _page_number(fields.get("WARC-Refers-To"))))
            yield pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(zip(*rows), schema)],
                                             schema=schema)


def read_archives(archives: DataFrame) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) of every
    record in the archives listed in column ``path``.

    The digest of each response is computed from its payload and must match the
    record's own; size and digest of a revisit are those of the full payload.
    """
    spread = max(1, archives.sparkSession.sparkContext.defaultParallelism, archives.count())
    ranges = archives.select("path").repartition(spread).mapInArrow(
        _ranges, "path string, start long, lengths array<long>")
    return ranges.repartition(4 * spread).mapInArrow(
        _records, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write all pages to archives in the shared folder and read them back."""
    spark = pages.sparkSession
    out = run_dir(spark, "warc")
    write_archives(pages, f"{out}/archives").write.parquet(f"{out}/files")
    return read_archives(spark.read.parquet(f"{out}/files"))
