"""Web archives in ZIP packages: WARC records written and read by range.

A package is a ZIP file with two stored (uncompressed) members: the archive,
whose records are gzip members of their own, and an index of their positions.
A reader needs the end of the file for the ZIP directory, the index for the
records, and then only the bytes of the records it wants; nothing is unpacked.
Files are opened with ``pyarrow.fs``, so packages may lie in any store that it
reaches from the executors.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pandas as pd
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import tidemark._shipping as _shipping
from tidemark.llm.storage import stored

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.txt"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = "<urn:record:{}>"


def warc_record(key: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record; a revisit keeps the HTTP header and leaves out the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _ID.format(key),
        "WARC-Date": date,
        "WARC-Target-URI": "".join((url or "").split()),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(body),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": _ID.format(refers_to), "WARC-Profile": REVISIT}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return head.encode() + b"\r\n" + body + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def parse_record(data: bytes) -> tuple[int, bytes | None, int, str, str, int | None]:
    """Key, payload (null for a revisit), its length and digest, type and the record revisited."""
    head, rest = data.split(b"\r\n\r\n", 1)
    fields = _fields(head)
    http, payload = rest[: int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    number = lambda name: int(fields[name].rstrip(">").rpartition(":")[2]) if name in fields else None
    kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].partition(":")[2]
    if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"record {fields['WARC-Record-ID']} does not match its digest")
    length = int(_fields(http)["Content-Length"])
    return number("WARC-Record-ID"), payload if kind == "response" else None, length, digest, kind, number("WARC-Refers-To")


def _read(file: BinaryIO, start: int, length: int) -> bytes:
    file.seek(start)
    return file.read(length)


def stored_members(file: BinaryIO, size: int) -> dict[str, tuple[int, int]]:
    """Start and length of every stored member, from the ZIP or ZIP64 directory."""
    tail = _read(file, max(0, size - 65_557), min(size, 65_557))
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file")
    count, length, at = struct.unpack_from("<HII", tail, end + 10)
    if 0xFFFF == count or 0xFFFFFFFF in (length, at):
        locator = _read(file, size - len(tail) + end - 20, 20)
        count, length, at = struct.unpack_from("<QQQ", _read(file, struct.unpack_from("<Q", locator, 8)[0], 56), 32)
    directory, found, i = _read(file, at, length), {}, 0
    for _ in range(count):
        method, packed, full = struct.unpack_from("<10xH8xII", directory, i)
        name_n, extra_n, comment_n, start = struct.unpack_from("<28xHHH8xI", directory, i)
        name = directory[i + 46 : i + 46 + name_n].decode()
        extra = directory[i + 46 + name_n : i + 46 + name_n + extra_n]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:  # the values that do not fit in 32 bits, in this order
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                full, packed, start = (next(wide) if v == 0xFFFFFFFF else v for v in (full, packed, start))
            extra = extra[4 + n :]
        if method == 0:
            found[name] = (start + 30 + sum(struct.unpack("<HH", _read(file, start + 26, 4))), full)
        i += 46 + name_n + extra_n + comment_n
    return found


def write_packages(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html", least: int = 0) -> DataFrame:
    """Write every page as a WARC record; returns the packages, ``path, records``.

    One package per task.  Of pages with equal payloads of at least ``least``
    bytes, the one with the smallest key is stored and the others refer to it.
    A null page has an empty payload.  A task that is run again writes a new
    file, and only files of tasks that ended well are returned.
    """
    rows = pages.select(F.col(key).cast("long").alias("key"), F.col(url).alias("url"), F.coalesce(F.col(html).cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("sha1", F.sha1("payload"))
    same = rows.where(F.octet_length("payload") >= least).groupBy("sha1").agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("n"))
    same = stored(same.where("n > 1").drop("n"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    store, root = pyarrow.fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path = f"{folder}/{uuid.uuid4().hex}.zip"
        store, name = pyarrow.fs.FileSystem.from_uri(path)
        lines, at = [], 0
        batch = next(batches, None)
        if batch is None:
            return
        with store.open_output_stream(name) as out, zipfile.ZipFile(out, "w") as package:
            with package.open(ARCHIVE, "w", force_zip64=True) as archive:
                while batch is not None:
                    for k, u, payload, sha1, first in zip(batch["key"], batch["url"], batch["payload"], batch["sha1"], batch["first"]):
                        digest = base64.b32encode(bytes.fromhex(sha1)).decode()
                        refers = None if first is None or int(first) == k else int(first)
                        packer = zlib.compressobj(3, wbits=31)
                        record = packer.compress(warc_record(k, u, payload, digest, refers, date)) + packer.flush()
                        archive.write(record)
                        lines.append(f"{at} {len(record)} {k}\n")
                        at += len(record)
                    batch = next(batches, None)
            package.writestr(INDEX, "".join(lines))
        yield pd.DataFrame({"path": [path], "records": [len(lines)]})

    # Keys travel as text where they may be null: pandas would round them.
    small = rows.where("key is not null").join(same.withColumnRenamed("sha1", "same"), F.col("sha1") == F.col("same"), "left")
    return stored(small.select("key", "url", "payload", "sha1", F.col("first").cast("string").alias("first")).mapInPandas(write, "path string, records long"))


def read_packages(packages: DataFrame, span: int = 32_000_000) -> DataFrame:
    """Every record of the packages named in ``path``.

    ``key, payload, payload_bytes, payload_digest, record_type, refers_to``.
    The indexes are dealt out in spans of about ``span`` bytes, so a large
    package is read by many tasks.
    """

    def opened(path: str):
        store, name = pyarrow.fs.FileSystem.from_uri(path)
        return store.open_input_file(name)

    def locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                with opened(path) as file:
                    members = stored_members(file, file.size())
                    start, length = members[INDEX]
                    index = pd.read_csv(io.BytesIO(_read(file, start, length)), sep=" ", names=["at", "length", "key"])
                index["part"] = index["at"] // span
                for _, part in index.groupby("part"):
                    yield pd.DataFrame({"path": [path], "start": [members[ARCHIVE][0] + part["at"].iloc[0]], "lengths": [part["length"].to_numpy()]})

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["key", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to"]
        for batch in batches:
            for path, start, lengths in zip(batch["path"], batch["start"], batch["lengths"]):
                rows = []
                with opened(path) as file:
                    for length in lengths:
                        rows.append(parse_record(zlib.decompress(_read(file, start, int(length)), wbits=31)))
                        start += int(length)
                        if len(rows) == 500:
                            yield pd.DataFrame(rows, columns=names, dtype=object).astype({"refers_to": "Int64"})
                            rows = []
                yield pd.DataFrame(rows, columns=names, dtype=object).astype({"refers_to": "Int64"})

    spans = packages.select("path").mapInPandas(locate, "path string, start long, lengths array<long>")
    spans = spans.repartition(max(1, packages.count()), "path", "start")
    schema = "key long, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"
    return spans.mapInPandas(read, schema)
