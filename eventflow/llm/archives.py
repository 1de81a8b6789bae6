"""Web archives in ZIP packages, read record by record where they lie.

A package is a ZIP file whose members are stored as they are: WARC records, each
compressed by itself, and an index of where each record begins. A reader parses
the ZIP directory at the end of the file, reads the index, and then fetches the
records it wants by their byte ranges; nothing is extracted."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.llm.components import stored
from eventflow.llm.packed import slices

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"

# The ZIP format's records: local header, data descriptor with 64-bit sizes,
# central directory entry, 64-bit end of directory and its locator, and end.
LOCAL, DESCRIPTOR, ENTRY = struct.Struct("<4s5H3I2H"), struct.Struct("<4sI2Q"), struct.Struct("<4s6H3I5H2I")
END64, LOCATOR, END = struct.Struct("<4sQ2H2I4Q"), struct.Struct("<4sIQI"), struct.Struct("<4s4H2IH")
BIG, BIG_COUNT = 0xFFFFFFFF, 0xFFFF

#: Bytes of records that a task fetches at least, if there are as many.
RANGE_BYTES = 1 << 25

#: Tasks that fetch records, at the most; each then fetches more.
MOST_TASKS = 50_000


class PackageWriter:
    """Writes stored members one after the other, with 64-bit sizes."""

    def __init__(self, stream):
        self.stream, self.at, self.entries = stream, 0, []

    def write(self, data: bytes) -> None:
        self.stream.write(data)
        self.at += len(data)

    def member(self, name: str, parts: Iterator[bytes]) -> None:
        begin, crc = self.at, 0
        # Flag 8: sizes and checksum follow the data.
        self.write(LOCAL.pack(b"PK\3\4", 45, 8, 0, 0, 33, 0, 0, 0, len(name), 0) + name.encode())
        data = self.at
        for part in parts:
            crc = zlib.crc32(part, crc)
            self.write(part)
        size = self.at - data
        self.write(DESCRIPTOR.pack(b"PK\7\10", crc, size, size))
        extra = struct.pack("<2H3Q", 1, 24, size, size, begin)
        self.entries.append(ENTRY.pack(b"PK\1\2", 45, 45, 8, 0, 0, 33, crc, BIG, BIG, len(name), len(extra), 0, 0, 0, 0, BIG) + name.encode() + extra)

    def close(self) -> None:
        begin, n = self.at, len(self.entries)
        self.write(b"".join(self.entries))
        end = self.at
        self.write(END64.pack(b"PK\6\6", END64.size - 12, 45, 45, 0, 0, n, n, end - begin, begin))
        self.write(LOCATOR.pack(b"PK\6\7", 0, end, 1))
        self.write(END.pack(b"PK\5\6", 0, 0, BIG_COUNT, BIG_COUNT, BIG, BIG, 0))


def _read(file, at: int, size: int) -> bytes:
    file.seek(at)
    return file.read(size)


def members(file) -> dict[str, tuple[int, int]]:
    """Offset and size of the data of each stored member of a ZIP file."""
    size = file.size()
    tail = _read(file, max(0, size - END.size - BIG_COUNT), min(size, END.size + BIG_COUNT))
    at = tail.rfind(b"PK\5\6")
    if at < 0:
        raise ValueError("no ZIP directory")
    *_, n, length, begin, _ = END.unpack_from(tail, at)
    if BIG in (length, begin) or n == BIG_COUNT:
        _, _, end64, _ = LOCATOR.unpack_from(tail, at - LOCATOR.size)
        *_, length, begin = END64.unpack(_read(file, end64, END64.size))
    directory, at, found = _read(file, begin, length), 0, {}
    while at < length:
        _, _, _, _, method, _, _, _, packed, full, name_size, extra_size, note_size, _, _, _, local = ENTRY.unpack_from(directory, at)
        at += ENTRY.size
        name, extra = directory[at : at + name_size].decode(), directory[at + name_size : at + name_size + extra_size]
        at += name_size + extra_size + note_size
        while len(extra) >= 4:
            kind, size = struct.unpack_from("<2H", extra)
            if kind == 1:  # the 64-bit values of the fields that are full, in this order
                values = iter(struct.unpack_from(f"<{size // 8}Q", extra, 4))
                full, packed, local = (next(values) if x == BIG else x for x in (full, packed, local))
            extra = extra[4 + size :]
        if method == 0:
            *_, name_size, extra_size = LOCAL.unpack(_read(file, local, LOCAL.size))
            found[name] = (local + LOCAL.size + name_size + extra_size, packed)
    return found


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(id_: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response with its payload, or a revisit with the headers alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + payload if refers_to is None else http
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if id_ is None else id_}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda c: quote(c[0]), url or ""),
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(body)),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + body + b"\r\n\r\n"


def _write(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        # A task that runs twice writes two packages; only the one whose name
        # comes back is read.
        name, index = f"{uuid.uuid4().hex}.zip", []

        def records() -> Iterator[bytes]:
            at = 0
            for batch in slices(batches, "html"):
                for r in batch.to_pylist():
                    data = gzip.compress(_record(r["id"], r["url"], (r["html"] or "").encode(), r["refers_to"], date), 3, mtime=0)
                    index.append(json.dumps({"offset": at, "length": len(data)}))
                    at += len(data)
                    yield data

        with store.open_output_stream(f"{root}/{name}") as stream:
            package = PackageWriter(stream)
            package.member(RECORDS, records())
            package.member(INDEX, iter([("\n".join(index)).encode()]))
            package.close()
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([len(index)])], ["package", "records"])

    return run


def write_archives(pages: DataFrame, folder: str, date: str, least_bytes: int = 0, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Write a WARC record for each page into ZIP packages in a new ``folder``
    that all machines can reach, and return their paths: ``(package, records)``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with
    the largest id is a response, and the others are revisits that refer to it.
    Null html counts as empty. Rows that repeat the largest id are responses
    too, and so are rows without an id unless another row has one."""
    pages = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.coalesce(html_column, F.lit("")).alias("html"))
    pages = pages.withColumn("payload", F.sha1("html"))
    copies = pages.filter(F.octet_length("html") >= least_bytes).groupBy("payload").agg(F.max("id").alias("last"), F.count("*").alias("n"))
    copies = stored(copies.filter("n > 1").select("payload", "last"), "copies")
    refers_to = F.when(~F.col("id").eqNullSafe(F.col("last")), F.col("last"))
    rows = pages.join(copies, "payload", "left").select("id", "url", "html", refers_to.alias("refers_to"))
    return stored(rows.mapInArrow(_write(folder, date), "package string, records long"), "packages")


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for package in batch.column("package").to_pylist():
            store, path = fs.FileSystem.from_uri(package)
            with store.open_input_file(path) as file:
                found = members(file)
                begin, _ = found[RECORDS]
                rows = [json.loads(line) for line in _read(file, *found[INDEX]).splitlines()]
            at, length = [begin + r["offset"] for r in rows], [r["length"] for r in rows]
            yield pa.RecordBatch.from_arrays([pa.array([package] * len(rows), pa.string()), pa.array(at, pa.int64()), pa.array(length, pa.int64())], ["package", "offset", "length"])


def _header(block: bytes) -> dict[str, str]:
    return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in block.decode("utf-8", "replace").split("\r\n")[1:])}


def _page(urn: str | None) -> int | None:
    return int(urn[10:-1]) if urn and urn[10:-1] else None


def _fetch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for f in frames:
        for package, some in f.groupby("package"):
            store, path = fs.FileSystem.from_uri(package)
            rows, size = [], 0
            with store.open_input_file(path) as file:
                for at, length in some.sort_values("offset")[["offset", "length"]].itertuples(index=False):
                    warc, _, body = gzip.decompress(_read(file, at, length)).partition(b"\r\n\r\n")
                    head = _header(warc)
                    http, _, payload = body[: int(head["content-length"])].partition(b"\r\n\r\n")
                    full = head["warc-type"] == "response"
                    digest = head["warc-payload-digest"].removeprefix("sha1:")
                    if full and _digest(payload) != digest:
                        raise ValueError(f"{package}: the record at {at} is damaged")
                    rows.append((_page(head["warc-record-id"]), head["warc-target-uri"], int(_header(http)["content-length"]), digest, head["warc-type"], _page(head.get("warc-refers-to")), payload if full else None))
                    size += len(payload)
                    if size > RANGE_BYTES // 4:
                        yield _frame(rows)
                        rows, size = [], 0
            yield _frame(rows)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    f = pd.DataFrame(rows, columns=["id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"])
    return f.astype({"id": "Int64", "refers_to": "Int64"})


def read_archives(packages: DataFrame) -> DataFrame:
    """The records of ZIP packages, given the column ``package`` with their
    paths: ``(id, url, payload_bytes, payload_digest, record_type, refers_to,
    payload)``. Revisits have no payload, but the length and digest of theirs."""
    index = stored(packages.select("package").mapInArrow(_index, "package string, offset long, length long"), "index")
    # The index is small whatever it points to, so the records' bytes set the number of tasks.
    size = index.agg(F.sum("length")).first()[0] or 0
    tasks = min(MOST_TASKS, 1 + size // RANGE_BYTES)
    ranges = index.withColumn("range", F.floor(F.col("offset") / RANGE_BYTES)).repartition(tasks, "package", "range")
    return ranges.drop("range").mapInPandas(
        _fetch, "id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
    )
