"""Token files: ids packed at the vocabulary's width, with an index for random access.

A file holds blocks of ``BLOCK_IDS`` ids, each id in as many bits as the largest
id of the vocabulary needs, the first id in the lowest bits. Behind the blocks
lie the documents' keys, the place of each document's first id, the byte offset
of each block, and a trailer of fixed size. A reader fetches the trailer and the
index, then only the blocks that it wants, and unpacks each with numpy.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from kassenwerk.llm import bpe
from kassenwerk.llm.storage import new_folder, open_folder, stored

BLOCK_IDS = 1 << 16
MAGIC = b"kwtokens"
# Documents, ids, blocks, bits of an id, ids of a block, magic.
TRAILER = struct.Struct("<QQQII8s")

MANIFEST = T.StructType(
    [
        T.StructField("part", T.IntegerType()),
        T.StructField("path", T.StringType()),
        T.StructField("documents", T.LongType()),
        T.StructField("ids", T.LongType()),
    ]
)


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` at ``bits`` bits each, lowest bits first, filled up to a whole byte."""
    if bits in (8, 16, 32):  # the same layout as plain integers of that size
        return ids.astype(f"<u{bits // 8}").tobytes()
    planes = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(planes[:, :bits].ravel(), bitorder="little").tobytes()


def unpack_bits(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of a packed block as unsigned 32-bit integers."""
    if bits in (8, 16, 32):
        return np.frombuffer(data, f"<u{bits // 8}", count).astype("<u4")
    planes = np.zeros((count, 32), np.uint8)
    planes[:, :bits] = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits, bitorder="little").reshape(
        count, bits
    )
    return np.packbits(planes, axis=1, bitorder="little").view("<u4").ravel()


class TokenFileWriter:
    """Writes one token file to an open stream, holding one block and the index."""

    def __init__(self, stream, bits: int):
        self._stream, self._bits = stream, bits
        self._rest, self._keys, self._starts, self._blocks = np.empty(0, np.uint32), [], [], [0]
        self.documents = self.ids = 0

    def add(self, keys: np.ndarray, ids: np.ndarray, offsets: np.ndarray) -> None:
        """Append documents: their keys, all their ids, and the offsets of each one's ids."""
        self._keys.append(keys.astype("<i8"))
        self._starts.append((offsets[:-1] + self.ids).astype("<u8"))
        self.documents += len(keys)
        self.ids += len(ids)
        ids = np.concatenate([self._rest, ids])
        full = len(ids) // BLOCK_IDS * BLOCK_IDS
        for at in range(0, full, BLOCK_IDS):
            self._write(ids[at : at + BLOCK_IDS])
        self._rest = ids[full:]

    def _write(self, ids: np.ndarray) -> None:
        block = pack_bits(ids, self._bits)
        self._stream.write(block)
        self._blocks.append(self._blocks[-1] + len(block))

    def close(self) -> None:
        if len(self._rest):
            self._write(self._rest)
        for part in (*self._keys, *self._starts, np.array(self._blocks, "<u8")):
            self._stream.write(part.tobytes())
        self._stream.write(
            TRAILER.pack(self.documents, self.ids, len(self._blocks) - 1, self._bits, BLOCK_IDS, MAGIC)
        )


@dataclass
class TokenFile:
    """Random access to the documents of one token file, given an object with read_at and size."""

    source: pa.NativeFile

    def __post_init__(self):
        size = self.source.size()
        n, self.ids, blocks, self.bits, self.block_ids, magic = TRAILER.unpack(
            self.source.read_at(TRAILER.size, size - TRAILER.size)
        )
        if magic != MAGIC:
            raise ValueError("not a token file")
        length = 16 * n + 8 * (blocks + 1)
        index = self.source.read_at(length, size - TRAILER.size - length)
        self.keys = np.frombuffer(index, "<i8", n)
        self.starts = np.append(np.frombuffer(index, "<u8", n, 8 * n), [np.uint64(self.ids)]).astype(np.int64)
        self.blocks = np.frombuffer(index, "<u8", blocks + 1, 16 * n).astype(np.int64)

    def read(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` to ``stop`` (exclusive), from the blocks that hold them."""
        if stop <= start:
            return np.empty(0, "<u4")
        first, last = start // self.block_ids, (stop - 1) // self.block_ids
        data = self.source.read_at(int(self.blocks[last + 1] - self.blocks[first]), int(self.blocks[first]))
        parts = [
            unpack_bits(
                data[self.blocks[b] - self.blocks[first] : self.blocks[b + 1] - self.blocks[first]],
                self.bits,
                min(self.block_ids, self.ids - b * self.block_ids),
            )
            for b in range(first, last + 1)
        ]
        return np.concatenate(parts)[start - first * self.block_ids : stop - first * self.block_ids]

    def document(self, number: int) -> np.ndarray:
        """The ids of the document with this number in the file."""
        return self.read(int(self.starts[number]), int(self.starts[number + 1]))


def write_token_files(
    docs: DataFrame, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Write the ids of all texts in ascending order of ``key``; returns the list of files.

    Each partition of a range partitioning by ``key`` writes one file in the shared
    folder. The list holds ``part`` (ascending as the keys do), ``path``,
    ``documents`` and ``ids``; a file that a failed task left behind is not in it.
    ``end_id`` follows each document's ids. ``key`` must be a whole number; null
    keys are refused. A null text counts as empty. Rows with the same key are
    ordered by text. Other columns are neither read nor stored. An empty table
    gives an empty list.
    """
    folder = new_folder(docs.sparkSession, "token-files")

    def run(batches):
        encoder, writer, context = bpe.load(tokenizer), None, TaskContext.get()
        files, root = open_folder(folder)
        path = f"{root}/part-{context.partitionId():06d}-{context.taskAttemptId()}.tokens"
        for batch in bpe.chunks(batches, "text"):
            if batch.column("key").null_count:
                raise ValueError("a document without a key cannot be stored")
            if writer is None:
                files.create_dir(root, recursive=True)
                stream = files.open_output_stream(path)
                writer = TokenFileWriter(stream, max(1, (max(encoder.size - 1, end_id)).bit_length()))
            ids, offsets = encoder.encode(batch.column("text"))
            writer.add(
                batch.column("key").to_numpy(),
                np.insert(ids, offsets[1:], end_id),
                offsets + np.arange(len(offsets)),
            )
        if writer is not None:
            writer.close()
            stream.close()
            yield pa.RecordBatch.from_pylist(
                [{"part": context.partitionId(), "path": path, "documents": writer.documents, "ids": writer.ids}],
                schema=pa.schema(
                    [("part", pa.int32()), ("path", pa.string()), ("documents", pa.int64()), ("ids", pa.int64())]
                ),
            )

    rows = docs.select(docs[key].cast("long").alias("key"), docs[text].cast("string").alias("text"))
    ordered = rows.repartitionByRange("key").sortWithinPartitions("key", "text")
    files = ordered.mapInArrow(run, MANIFEST)
    return stored(files, "token-files-list").withMetadata("path", {"folder": folder})


def read_token_files(files: DataFrame, key: str = "doc_id") -> DataFrame:
    """All documents of the listed token files, in any order.

    Returns ``key``; ``start``, the ids of all documents before it in the order of
    the files; ``ids``, its own ids as little-endian unsigned 32-bit integers.
    """
    spark = files.sparkSession
    folder = files.schema["path"].metadata["folder"]
    base, rows = 0, []
    for file in sorted(files.collect(), key=lambda f: f.part):  # one row for each file
        rows.append((file.path, base))
        base += file.ids
    schema = T.StructType(
        [
            T.StructField(key, T.LongType()),
            T.StructField("start", T.LongType()),
            T.StructField("ids", T.BinaryType()),
        ]
    )

    def documents(path: str, base: int) -> Iterator[pa.RecordBatch]:
        source, _ = open_folder(folder)
        with source.open_input_file(path) as stream:
            file = TokenFile(stream)
            n, at = len(file.keys), 0
            while at < n:
                # As many whole documents as a few blocks hold, or one long one.
                to = max(at + 1, int(np.searchsorted(file.starts, file.starts[at] + 32 * BLOCK_IDS, "right")) - 1)
                starts = file.starts[at : to + 1]
                ids = file.read(int(starts[0]), int(starts[-1]))
                places = pa.py_buffer(((starts - starts[0]) * 4).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(file.keys[at:to]),
                        pa.array(base + starts[:-1]),
                        pa.Array.from_buffers(pa.binary(), to - at, [None, places, pa.py_buffer(ids)]),
                    ],
                    schema.names,
                )
                at = to

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                yield from documents(row["path"], row["base"])

    listed = spark.createDataFrame(rows, "path string, base long")
    return listed.coalesce(1).repartition(max(1, len(rows))).mapInArrow(run, schema)
