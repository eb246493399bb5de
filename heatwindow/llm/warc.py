"""Web pages as WARC archives in seekable Zstandard bundles.

Records are grouped into independent Zstandard frames, so a reader decompresses
only the frame that it needs. A seek table in the format's own skippable frame
ends each archive; ordinary tools read the file as one Zstandard stream. The
index returned by the writer maps each record to its frame and its offset in it.

A payload that occurs more than once is stored with one page, and the other
pages become revisit records that name it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatwindow.llm.storage import file_system, materialize, spread

FRAME_BYTES = 1 << 18
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "page_id long, path string, frame int, offset int, length int"
PAGES = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"


def record(page_id: int | None, url: str | None, payload: bytes, digest: bytes, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One WARC record; a revisit has the HTTP header only."""
    name = lambda page: f"<urn:page:{'' if page is None else page}>"
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "urn:page:unknown")
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    if not revisit:
        block += payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": name(page_id), "WARC-Date": date, "WARC-Target-URI": target,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}", "Content-Type": "application/http;msgtype=response", "Content-Length": len(block),
    }
    if revisit:
        fields |= {"WARC-Profile": PROFILE, "WARC-Refers-To": name(refers_to)}
    return "WARC/1.1\r\n{}\r\n\r\n".format("\r\n".join(f"{k}: {v}" for k, v in fields.items())).encode() + block + b"\r\n\r\n"


def parse(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """The WARC fields, the HTTP fields and the payload of a record."""
    fields = lambda lines: dict(line.split(": ", 1) for line in lines.decode().split("\r\n")[1:])
    head, _, rest = data.partition(b"\r\n\r\n")
    warc = fields(head)
    http, _, payload = rest[: int(warc["Content-Length"])].partition(b"\r\n\r\n")
    return warc, fields(http), payload


def seek_table(file) -> list[tuple[int, int]]:
    """Start and compressed size of every frame of an archive."""
    size = file.size()
    file.seek(size - 9)
    frames, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEKABLE:
        raise ValueError("no seek table at the end of the archive")
    file.seek(size - 9 - 8 * frames)
    table, at = [], 0
    for packed, _ in struct.iter_unpack("<II", file.read(8 * frames)):
        table.append((at, packed))
        at += packed
    return table


class Archive:
    """Writes records into frames, and the seek table at the end."""

    def __init__(self, stream):
        self.stream, self.frames, self.held, self.size = stream, [], [], 0
        self.packer = zstandard.ZstdCompressor(level=3)

    def add(self, data: bytes) -> tuple[int, int, int]:
        """Frame, offset in the frame, and length of the record."""
        if self.held and self.size + len(data) > FRAME_BYTES:
            self._flush()
        place = len(self.frames), self.size, len(data)
        self.held.append(data)
        self.size += len(data)
        return place

    def _flush(self) -> None:
        packed = self.packer.compress(b"".join(self.held))
        self.stream.write(packed)
        self.frames.append((len(packed), self.size))
        self.held, self.size = [], 0

    def close(self) -> None:
        if self.held:
            self._flush()
        self.stream.write(struct.pack("<II", SKIPPABLE, 8 * len(self.frames) + 9))
        self.stream.write(b"".join(struct.pack("<II", *frame) for frame in self.frames))
        self.stream.write(struct.pack("<IBI", len(self.frames), 0, SEEKABLE))
        self.stream.close()


def write_archives(pages: DataFrame, folder: str, date: str, id: str = "page_id", url: str = "url", html: str = "html", least: int = 1000) -> DataFrame:
    """Writes one record per page and returns the index (page_id, path, frame, offset, length).

    Of pages with equal payloads of at least ``least`` bytes, that with the
    largest id is a response, and the others revisit it; all rows of that id are
    responses where it is repeated. Null html is an empty payload. Pages with a
    null id are responses only where no page with an id has their payload.
    """
    payload = F.encode(F.coalesce(F.col(html), F.lit("")), "UTF-8")
    pages = pages.select(F.col(id).cast("long").alias("page_id"), F.col(url).alias("url"), payload.alias("payload"))
    pages = pages.withColumns({"digest": F.unhex(F.sha1("payload")), "bytes": F.octet_length("payload")})
    repeated = pages.where(F.col("bytes") >= least).groupBy("digest", "bytes").agg(F.max("page_id").alias("response"), F.count("*").alias("n")).where("n > 1")
    linked = pages.join(repeated, ["digest", "bytes"], "left").select("page_id", "url", "payload", "digest", "response")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, path = None, ""
        for batch in batches:
            rows = []
            for i in range(batch.num_rows):
                page_id, link, data, digest, response = (column[i].as_py() for column in batch.columns)
                if archive is None:
                    files, at = file_system(folder)
                    files.create_dir(at, recursive=True)
                    name = f"{uuid.uuid4().hex}.warc.zst"
                    archive, path = Archive(files.open_output_stream(f"{at}/{name}", compression=None)), f"{folder}/{name}"
                revisit = response is not None and response != page_id
                frame, offset, length = archive.add(record(page_id, link, data, digest, response, revisit, date))
                rows.append({"page_id": page_id, "path": path, "frame": frame, "offset": offset, "length": length})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("page_id", pa.int64()), ("path", pa.string()), ("frame", pa.int32()), ("offset", pa.int32()), ("length", pa.int32())]))
        if archive is not None:
            archive.close()

    return materialize(linked.mapInArrow(write, INDEX), "archive-index")


def read_archives(index: DataFrame) -> DataFrame:
    """One row per record of the index, from the archives.

    ``payload_bytes`` and ``payload_digest`` (SHA-1 in hex) describe the full
    payload, also for revisits, whose ``refers_to`` is the page that holds it.
    """

    def number(name: str) -> int | None:
        return int(name[10:-1]) if name[10:-1] else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, file, table, frame, data, unpacker = None, None, [], None, b"", zstandard.ZstdDecompressor()
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                if row["path"] != path:
                    path, frame = row["path"], None
                    files, at = file_system(path)
                    file = files.open_input_file(at)
                    table = seek_table(file)
                if row["frame"] != frame:
                    frame = row["frame"]
                    file.seek(table[frame][0])
                    data = unpacker.decompress(file.read(table[frame][1]))
                warc, http, payload = parse(data[row["offset"] : row["offset"] + row["length"]])
                revisit = warc["WARC-Type"] == "revisit"
                digest = base64.b32decode(warc["WARC-Payload-Digest"][5:]) if revisit else hashlib.sha1(payload).digest()
                rows.append({
                    "page_id": number(warc["WARC-Record-ID"]), "url": warc["WARC-Target-URI"],
                    "payload_bytes": int(http["Content-Length"]) if revisit else len(payload), "payload_digest": digest.hex(),
                    "record_type": warc["WARC-Type"], "refers_to": number(warc["WARC-Refers-To"]) if revisit else None,
                })
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]))

    records = spread(index, "path", F.floor(F.col("frame") / 16)).sortWithinPartitions("path", "frame", "offset")
    return records.mapInArrow(read, PAGES)
