"""Web archives packaged as ZIP files: writing them, and reading records in place.

A package holds two stored (uncompressed) members: ``archive/data.warc.gz``, WARC
records compressed one by one, and ``indexes/index.cdxj``, a line per record with
its address and its place in the first member. As members are stored, a place in a
member is a place in the package: a reader takes the ZIP directory and the index
and then fetches single records by their byte range, without unpacking anything.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kassenwerk.llm.storage import new_folder, open_folder, stored

RECORDS = "archive/data.warc.gz"
INDEX = "indexes/index.cdxj"

# Payloads shorter than this are stored again rather than referred to.
MIN_REVISIT_BYTES = 100

# Bytes that a reader fetches at once when it wants neighbouring records.
READ_BYTES = 8 << 20

# Profile of a revisit record whose payload equals that of the record it names.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Signatures and fixed parts of ZIP structures: end of central directory, its
# ZIP64 locator and ZIP64 form, central directory entry, local file header.
END = struct.Struct("<4s4H2LH")
LOCATOR64 = struct.Struct("<4sLQL")
END64 = struct.Struct("<4sQ2H2L4Q")
ENTRY = struct.Struct("<4s6H3L5H2L")
LOCAL = struct.Struct("<4s5H3L2H")


@dataclass(frozen=True)
class Member:
    """Where a package member lies and how it is stored (method 0: as it is)."""

    name: str
    method: int
    size: int
    header: int


def package_members(source: pa.NativeFile) -> dict[str, Member]:
    """The members of a ZIP package by name, from its central directory.

    Reads the end of the file and the directory alone; ZIP64 packages and members
    of any size are understood.
    """
    size = source.size()
    tail_at = max(0, size - END.size - 0xFFFF - LOCATOR64.size)
    tail = source.read_at(size - tail_at, tail_at)
    at = tail.rfind(b"PK\x05\x06")
    if at < 0:
        raise ValueError("not a ZIP package")
    _, _, _, _, count, length, start, _ = END.unpack_from(tail, at)
    if at >= LOCATOR64.size and tail[at - LOCATOR64.size :].startswith(b"PK\x06\x07"):
        _, _, end64, _ = LOCATOR64.unpack_from(tail, at - LOCATOR64.size)
        count, length, start = END64.unpack(source.read_at(END64.size, end64))[-3:]
    directory, at, found = source.read_at(length, start), 0, {}
    for _ in range(count):
        fields = ENTRY.unpack_from(directory, at)
        method, packed, plain = fields[4], fields[8], fields[9]
        name_size, extra_size, comment_size, header = fields[10], fields[11], fields[12], fields[16]
        at += ENTRY.size
        name = directory[at : at + name_size].decode("utf-8", "replace")
        extra = directory[at + name_size : at + name_size + extra_size]
        at += name_size + extra_size + comment_size
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<2H", extra)
            if kind == 1:  # 64-bit values, only of the fields that overflowed
                values = list(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                plain = values.pop(0) if plain == 0xFFFFFFFF else plain
                packed = values.pop(0) if packed == 0xFFFFFFFF else packed
                header = values.pop(0) if header == 0xFFFFFFFF else header
            extra = extra[4 + n :]
        found[name] = Member(name, method, packed, header)
    return found


def member_start(source: pa.NativeFile, member: Member) -> int:
    """Place of a stored member's first byte in the package."""
    if member.method:
        raise ValueError(f"{member.name} is compressed and cannot be read in place")
    fields = LOCAL.unpack(source.read_at(LOCAL.size, member.header))
    return member.header + LOCAL.size + fields[-2] + fields[-1]


def record_id(key: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{key}')}>"


def warc_record(key: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record: an HTTP response, or a revisit that leaves out the payload.

    The HTTP header of a revisit still tells the payload's length.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    header = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_id(key),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if url is not None:
        # Control characters would end the header line.
        header["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url)
    if refers_to is not None:
        header |= {"WARC-Refers-To": record_id(refers_to), "WARC-Profile": SAME_PAYLOAD}
    lines = "".join(f"{name}: {value}\r\n" for name, value in header.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], int, bytes | None]:
    """Header fields, payload length and payload (None for a revisit) of a WARC record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = int(re.search(rb"Content-Length: (\d+)", http)[1])
    return fields, length, payload if fields["WARC-Type"] == "response" else None


def first_pages(pages: DataFrame, key: str, body: str) -> DataFrame:
    """For each page that repeats the payload of one with a smaller key: ``key`` and ``refers_to``."""
    payloads = pages.select(
        F.col(key), F.sha2(body, 256).alias("digest"), F.octet_length(body).alias("bytes")
    ).where(F.col("bytes") >= MIN_REVISIT_BYTES)
    groups = (
        payloads.groupBy("digest")
        .agg(F.min(key).alias("refers_to"), F.count(F.lit(1)).alias("pages"))
        .where("pages > 1")
        .drop("pages")
    )
    return payloads.join(groups, "digest").where(F.col(key) != F.col("refers_to")).select(key, "refers_to").distinct()


def write_packages(
    pages: DataFrame, date: str, key: str = "page_id", url: str = "url", html: str = "html"
) -> DataFrame:
    """Write a WARC record for every page into ZIP packages; returns the list of packages.

    The payload is the page's html in UTF-8, empty for a null. Of pages with equal
    payloads of at least 100 bytes the one with the smallest ``key`` is stored, the
    others become revisits of it. A page without ``key`` is never referred to and
    never a revisit, and rows that repeat a ``key`` are written once each, the copies
    of a stored page as further responses. ``date`` is the capture time for all
    records (``2025-01-31T00:00:00Z``). Other columns are neither read nor stored.

    The list holds ``path`` and ``records`` of each package in the shared folder.
    """
    folder = new_folder(pages.sparkSession, "web-archive")
    rows = pages.select(
        pages[key].cast("long").alias("key"),
        pages[url].cast("string").alias("url"),
        F.coalesce(pages[html], F.lit("")).alias("html"),
    )
    marked = rows.join(first_pages(rows, "key", "html"), "key", "left")

    def run(batches):
        context, package, index, at = TaskContext.get(), None, [], 0
        files, root = open_folder(folder)
        path = f"{root}/part-{context.partitionId():06d}-{context.taskAttemptId()}.wacz"
        for batch in batches:
            for row in zip(*[batch.column(c) for c in ("key", "url", "html", "refers_to")]):
                page, address, body, refers_to = (v.as_py() for v in row)
                if package is None:
                    files.create_dir(root, recursive=True)
                    stream = files.open_output_stream(path)
                    package = zipfile.ZipFile(stream, "w", zipfile.ZIP_STORED)
                    member = package.open(RECORDS, "w", force_zip64=True)
                payload = body.encode()
                digest = hashlib.sha256(payload).hexdigest()
                record = gzip.compress(warc_record(page, address, payload, digest, refers_to, date), 1, mtime=0)
                member.write(record)
                index.append(json.dumps({"page": page, "url": address, "refers_to": refers_to, "offset": at, "length": len(record)}))
                at += len(record)
        if package is not None:
            member.close()
            package.writestr(INDEX, "\n".join(index))
            package.close()
            stream.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [len(index)]})

    packages = stored(marked.mapInArrow(run, "path string, records long"), "web-archive-list")
    return packages.withMetadata("path", {"folder": folder})


def package_index(source: pa.NativeFile) -> tuple[int, list[dict]]:
    """Place of the records in a package, and its index entries in the order of the records."""
    members = package_members(source)
    listed = source.read_at(members[INDEX].size, member_start(source, members[INDEX]))
    return member_start(source, members[RECORDS]), [json.loads(line) for line in listed.splitlines()]


def read_ranges(source: pa.NativeFile, start: int, entries: list[dict]) -> Iterator[tuple[dict, bytes]]:
    """The records of index ``entries``; neighbouring ones are fetched together."""
    at = 0
    while at < len(entries):
        first, to = entries[at]["offset"], at + 1
        while (
            to < len(entries)
            and entries[to]["offset"] == entries[to - 1]["offset"] + entries[to - 1]["length"]
            and entries[to]["offset"] + entries[to]["length"] - first <= READ_BYTES
        ):
            to += 1
        end = entries[to - 1]["offset"] + entries[to - 1]["length"]
        data = source.read_at(end - first, start + first)
        for entry in entries[at:to]:
            place = entry["offset"] - first
            yield entry, zlib.decompress(data[place : place + entry["length"]], wbits=31)
        at = to


RECORD_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("record_type", T.StringType()),
        T.StructField("refers_to", T.LongType()),
        T.StructField("payload_bytes", T.LongType()),
        T.StructField("payload_digest", T.StringType()),
        T.StructField("payload", T.BinaryType()),
    ]
)


def read_packages(packages: DataFrame, urls: list[str] | None = None) -> DataFrame:
    """The records of the listed packages, or only those of the given addresses.

    Returns ``page_id``, ``url``, ``record_type`` (``response`` or ``revisit``),
    ``refers_to`` (the page whose payload a revisit repeats), ``payload_bytes`` and
    ``payload_digest`` of the full payload, and ``payload``, null for revisits.
    """
    spark = packages.sparkSession
    folder = packages.schema["path"].metadata["folder"]
    wanted = None if urls is None else set(urls)
    count = packages.count()

    def records(path: str) -> Iterator[dict]:
        files, _ = open_folder(folder)
        with files.open_input_file(path) as source:
            start, entries = package_index(source)
            if wanted is not None:
                entries = [e for e in entries if e["url"] in wanted]
            for entry, record in read_ranges(source, start, entries):
                fields, length, payload = parse_record(record)
                stated = fields["WARC-Payload-Digest"].removeprefix("sha256:")
                if payload is not None and hashlib.sha256(payload).hexdigest() != stated:
                    raise ValueError(f"{path} holds a damaged record of {entry['url']}")
                yield {
                    "page_id": entry["page"],
                    "url": entry["url"],
                    "record_type": fields["WARC-Type"],
                    "refers_to": entry["refers_to"],
                    "payload_bytes": length,
                    "payload_digest": stated,
                    "payload": payload,
                }

    def run(batches):
        from pyspark.sql.pandas.types import to_arrow_schema

        schema, held, size = to_arrow_schema(RECORD_SCHEMA), [], 0
        for batch in batches:
            for path in batch.column("path").to_pylist():
                for record in records(path):
                    held.append(record)
                    size += record["payload_bytes"]
                    if size > READ_BYTES or len(held) >= 10_000:
                        yield pa.RecordBatch.from_pylist(held, schema=schema)
                        held, size = [], 0
        if held:
            yield pa.RecordBatch.from_pylist(held, schema=schema)

    return packages.select("path").coalesce(1).repartition(max(1, count)).mapInArrow(run, RECORD_SCHEMA)
