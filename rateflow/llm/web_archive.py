"""Stores web pages as WARC records in seekable Zstandard archives, and reads them back.

Records are compressed in frames of about a megabyte, each on its own, and many
frames form one archive.  A seek table at the archive's end lists the frames'
sizes, in the published seekable format: any Zstandard tool reads the whole file,
and a reader that knows a record's frame and its place there unpacks that frame
alone.  :func:`index` maps record identifiers to such places.

A payload that several pages share is stored once; the others' records say that
they revisit it.
"""

from __future__ import annotations

import hashlib
import io
import struct
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

FRAME_BYTES = 1 << 20  # of records, before compression
ARCHIVE_BYTES = 32 << 20  # of frames
LEAST_SHARED = 100  # bytes of a payload that is worth a revisit record

# The seekable format: the seek table is a skippable frame that ends in a footer.
_SKIPPABLE = 0x184D2A5E
_SEEKABLE = 0x8F92EAB1
_FOOTER = "<IBI"  # number of frames, flags, _SEEKABLE
_FOOTER_BYTES = 9
_END = _SEEKABLE.to_bytes(4, "little").decode("latin-1")

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Record(NamedTuple):
    page_id: int | None
    url: str | None
    record_type: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page(name: str | None) -> int | None:
    digits = (name or "")[len("<urn:page:") : -1]
    return int(digits) if digits else None


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC/1.1 record: a response with its payload, or a revisit of the page ``refers_to`` without it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    kind = "response" if refers_to is None else "revisit"
    fields = [("WARC-Type", kind), ("WARC-Record-ID", _name(page_id)), ("WARC-Date", date)]
    if url is not None:
        # A line end would start another header field.
        fields.append(("WARC-Target-URI", url.replace("\r", "%0D").replace("\n", "%0A")))
    fields.append(("WARC-Payload-Digest", f"sha256:{digest}"))
    if refers_to is not None:
        fields += [("WARC-Profile", _PROFILE), ("WARC-Refers-To", _name(refers_to))]
        payload = b""
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(http) + len(payload)))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return b"".join((head.encode(), http, payload, b"\r\n\r\n"))


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def parse_record(frame: bytes, offset: int) -> tuple[Record, int]:
    """The record that begins at ``offset`` of an unpacked frame, and where the next one begins.

    A payload that doesn't match its digest raises ValueError.
    """
    block = frame.index(b"\r\n\r\n", offset) + 4
    fields = _fields(frame[offset : block - 4])
    end = block + int(fields["Content-Length"])
    body = frame.index(b"\r\n\r\n", block) + 4
    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha256:"), fields["WARC-Type"]
    payload = frame[body:end] if kind == "response" else None
    if payload is not None and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"{fields['WARC-Record-ID']}: the payload does not match its digest")
    size = int(_fields(frame[block : body - 4])["Content-Length"])
    page_id, refers_to = _page(fields["WARC-Record-ID"]), _page(fields.get("WARC-Refers-To"))
    return Record(page_id, fields.get("WARC-Target-URI"), kind, refers_to, size, digest, payload), end + 4


def seek_table(archive: BinaryIO) -> list[tuple[int, int]]:
    """Where each frame of an archive begins, and its compressed size; reads only the table."""
    archive.seek(-_FOOTER_BYTES, io.SEEK_END)
    frames, flags, magic = struct.unpack(_FOOTER, archive.read(_FOOTER_BYTES))
    if magic != _SEEKABLE or flags & 0x7C:
        raise ValueError("not a seekable Zstandard archive")
    entry = "<III" if flags & 0x80 else "<II"  # packed and unpacked size, perhaps a checksum
    size = frames * struct.calcsize(entry)
    archive.seek(-_FOOTER_BYTES - size, io.SEEK_END)
    places, at = [], 0
    for packed, *_ in struct.iter_unpack(entry, archive.read(size)):
        places.append((at, packed))
        at += packed
    return places


def unpack(archive: BinaryIO, place: tuple[int, int]) -> bytes:
    """One frame of an archive, unpacked; reads only that frame."""
    archive.seek(place[0])
    return zstandard.ZstdDecompressor().decompress(archive.read(place[1]))


def fetch(archive: BinaryIO, frame: int, offset: int) -> Record:
    """The record at a place that :func:`index` gives, from any file object that can seek."""
    return parse_record(unpack(archive, seek_table(archive)[frame]), offset)[0]


class _Archive:
    """Gathers records into frames, and frames into one archive."""

    def __init__(self):
        self.packer, self.open, self.held, self.frames, self.sizes, self.size = zstandard.ZstdCompressor(), [], 0, [], [], 0

    def add(self, record: bytes, frame_bytes: int) -> None:
        self.open.append(record)
        self.held += len(record)
        if self.held >= frame_bytes:
            self.close_frame()

    def close_frame(self) -> None:
        if self.open:
            self.frames.append(self.packer.compress(b"".join(self.open)))
            self.sizes.append((len(self.frames[-1]), self.held))
            self.size += len(self.frames[-1])
            self.open, self.held = [], 0

    def close(self) -> bytes:
        """The archive but for the last four bytes of its footer, which end every file."""
        self.close_frame()
        table = b"".join(struct.pack("<II", *s) for s in self.sizes)
        head = struct.pack("<II", _SKIPPABLE, len(table) + _FOOTER_BYTES)
        return b"".join((*self.frames, head, table, struct.pack(_FOOTER, len(self.sizes), 0, _SEEKABLE)[:-4]))


def first_holders(pages: DataFrame, least: int = LEAST_SHARED) -> DataFrame:
    """The pages with payload, payload_digest, and refers_to: the first page with the same payload, null for that page itself."""
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    told = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("payload_digest"))
    long_ = F.octet_length("payload") >= least
    shared = told.where(long_).groupBy("payload_digest").agg(F.min("page_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    found = told.join(shared.where("_n > 1").drop("_n"), "payload_digest", "left")
    return found.select("*", F.when(~F.col("page_id").eqNullSafe(F.col("_first")), F.col("_first")).alias("refers_to")).drop("_first")


def write(
    pages: DataFrame, path: str, date: str, least: int = LEAST_SHARED, frame_bytes: int = FRAME_BYTES, archive_bytes: int = ARCHIVE_BYTES
) -> None:
    """Write a record for every page below ``path``, a new folder on any store that Spark writes.

    ``pages`` has page_id, url and html; other columns are left out.  ``date``
    (like 2024-05-01T12:00:00Z) is when the pages were fetched.  A null html is an
    empty payload, a null url gives a record without one.  Of equal payloads of
    ``least`` bytes or more the page with the smallest page_id holds the text; if
    that id occurs twice with the same payload, both rows hold it.  Without pages
    no archive holds a record.

    Spark's text writer makes the files, so a lost or repeated task leaves no half
    archive.  It ends every row with the separator, here the last bytes of an
    archive's footer, and one row fills one file.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive = _Archive()

        def closed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([archive.close()], pa.binary())], ["value"])

        for batch in batches:
            for digest, page_id, url, payload, refers_to in zip(*batch.columns, strict=True):
                archive.add(
                    record_bytes(page_id.as_py(), url.as_py(), payload.as_py(), digest.as_py(), refers_to.as_py(), date), frame_bytes
                )
                if archive.size >= archive_bytes:
                    yield closed()
                    archive = _Archive()
        if archive.sizes or archive.open:
            yield closed()

    rows = first_holders(pages, least).select("payload_digest", "page_id", "url", "payload", "refers_to")
    packed = rows.mapInArrow(pack, "value binary")
    writer = packed.select(F.col("value").cast("string")).write.mode("errorifexists")
    writer.option("maxRecordsPerFile", 1).option("encoding", "latin1").option("lineSep", _END).text(path)


_RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, archive string, frame int, offset long"


def read(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record of the archives below ``path``, checked against its digest.

    Columns page_id, url, record_type, refers_to, payload_bytes and payload_digest
    (of the full payload, for revisits too), archive (the file), frame, offset (in
    the unpacked frame) and payload, null for revisits.  Without ``payloads`` that
    column is left out.
    """
    schema = T._parse_datatype_string(_RECORD + (", payload binary" if payloads else ""))
    arrow = to_arrow_schema(schema)

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(*batch.columns, strict=True):
                archive = io.BytesIO(content.as_buffer())
                for number, place in enumerate(seek_table(archive)):
                    frame, offset, rows = unpack(archive, place), 0, []
                    while offset < len(frame):
                        record, end = parse_record(frame, offset)
                        rows.append({**record._asdict(), "archive": name.as_py(), "frame": number, "offset": offset})
                        offset = end
                    yield pa.RecordBatch.from_pylist(rows, arrow)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("path", "content").mapInArrow(unpacked, schema)


def index(spark: SparkSession, path: str) -> DataFrame:
    """Where each page's record lies: page_id, archive, frame, offset; see :func:`fetch`."""
    return read(spark, path, payloads=False).select("page_id", "archive", "frame", "offset")
