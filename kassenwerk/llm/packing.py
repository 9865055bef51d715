"""Packing documents into training sequences of one length: concatenate and cut.

All token ids form one long stream, document after document, which is cut every
``length`` ids. A first pass encodes the texts, counts the ids of each partition
and stores them; prefix sums over the partitions' totals then tell where in the
stream each document begins, so a second pass can cut every document by itself.
Nothing is shuffled and only the last sequence needs padding.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kassenwerk.llm import bpe
from kassenwerk.llm.storage import stored


def _encoded(docs: DataFrame, tokenizer: str, end_id: int, key: str, text: str) -> DataFrame:
    """Each document's ids with ``end_id`` behind them, and its place in its partition's stream."""

    def run(batches):
        encoder, part, before = bpe.load(tokenizer), TaskContext.get().partitionId(), 0
        for batch in bpe.chunks(batches, "text"):
            ids, offsets = encoder.encode(batch.column("text"))
            ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
            offsets = offsets + np.arange(len(offsets))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("key"),
                    pa.array(np.full(batch.num_rows, part, np.int32)),
                    pa.array(before + offsets[:-1]),
                    pa.array(np.diff(offsets)),
                    pa.Array.from_buffers(
                        pa.binary(), batch.num_rows, [None, pa.py_buffer((offsets * 4).astype(np.int32)), pa.py_buffer(ids)]
                    ),
                ],
                ["key", "part", "part_start", "doc_tokens", "ids"],
            )
            before += offsets[-1]

    schema = T.StructType(
        [
            T.StructField("key", docs.schema[key].dataType),
            T.StructField("part", T.IntegerType()),
            T.StructField("part_start", T.LongType()),
            T.StructField("doc_tokens", T.LongType()),
            T.StructField("ids", T.BinaryType()),
        ]
    )
    return docs.select(docs[key].alias("key"), docs[text].cast("string").alias("text")).mapInArrow(run, schema)


def pack(
    docs: DataFrame, tokenizer: str, end_id: int, length: int = 1024, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Pieces of documents that together fill sequences of ``length`` token ids.

    Returns one row per piece: ``key``; ``start``, the ids of its document before
    it; ``length``; ``doc_tokens``, all ids of the document; ``sequence_id`` and
    ``offset``, where the piece lies; ``sequence_length``, the length that its
    sequence is padded to; ``ids``, the piece as little-endian unsigned 32-bit
    integers. Pieces fill each sequence from offset 0 without gaps. The last
    sequence is padded to ``length`` unless its ids fill a power of two.

    A null text counts as empty and gives one piece that holds ``end_id`` alone.
    Repeated rows are packed once each, other columns are neither read nor
    returned, and an empty table gives no piece.
    """
    encoded = stored(_encoded(docs, tokenizer, end_id, key, text), "packing-ids")
    # One row for each partition of the first pass, however many documents it had.
    totals = {
        r.part: r.total
        for r in encoded.groupBy("part").agg(F.max(F.col("part_start") + F.col("doc_tokens")).alias("total")).collect()
    }
    base = np.zeros(max(totals, default=-1) + 2, np.int64)
    for part, total in totals.items():
        base[part + 1] = total
    base = np.cumsum(base)
    last, rest = divmod(int(base[-1]), length)
    last_length = rest if rest & (rest - 1) == 0 else length

    def cut(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            begin = base[batch.column("part").to_numpy()] + batch.column("part_start").to_numpy()
            tokens = batch.column("doc_tokens").to_numpy()
            first = begin // length
            pieces = (begin + tokens - 1) // length - first + 1
            row = np.repeat(np.arange(len(begin)), pieces)
            sequence = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = np.maximum(sequence * length, begin[row])
            stop = np.minimum((sequence + 1) * length, (begin + tokens)[row])
            # The ids of a batch lie in one buffer, so pieces are new offsets into it.
            blob = batch.column("ids")
            at = np.frombuffer(blob.buffers()[1], np.int32)[blob.offset : blob.offset + len(blob) + 1]
            ends = np.append(at[0], at[0] + np.cumsum((stop - start) * 4)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("key").take(pa.array(row)),
                    pa.array(start - begin[row]),
                    pa.array(stop - start),
                    pa.array(tokens[row]),
                    pa.array(sequence),
                    pa.array(start - sequence * length),
                    pa.array(np.where(sequence == last, last_length, length).astype(np.int64)),
                    pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(ends), blob.buffers()[2]]),
                ],
                ["key", "start", "length", "doc_tokens", "sequence_id", "offset", "sequence_length", "ids"],
            )

    schema = T.StructType(
        [T.StructField("key", docs.schema[key].dataType)]
        + [
            T.StructField(name, T.LongType())
            for name in ("start", "length", "doc_tokens", "sequence_id", "offset", "sequence_length")
        ]
        + [T.StructField("ids", T.BinaryType())]
    )
    return encoded.mapInArrow(cut, schema).withColumnRenamed("key", key)
