"""Byte-level BPE encoding and decoding with forced-boundary splitting.

A merge can only join bytes that stand next to each other inside some
vocabulary token. Where two neighbouring bytes do so in no token, every
encoding has a boundary. The texts of a batch are cut at such places, the
distinct fragments are encoded once, and each text's ids are put together from
those of its fragments. As words repeat, this encodes a fraction of the text.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# The split pattern of the byte-level pre-tokenizer.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Bytes of text that are encoded together; bounds the memory of a task.
CHUNK_BYTES = 12 << 20


def _byte_of_symbol() -> dict[str, int]:
    """Printable characters that stand for the 256 byte values in vocabulary files.

    Printable Latin-1 characters stand for themselves, the other byte values for
    the characters from code point 256 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _may_end_space(before: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Could these two bytes end a white-space character beyond ASCII?

    True for all such characters (NEL, NBSP, U+1680, U+2000 to U+3000) and for
    some others, at which texts are then not cut.
    """
    return (last >= 0x80) & ((before == 0xC2) | ((before >= 0x80) & (before <= 0x81)) | (before == 0x9A))


class ByteBpe:
    """Encoder and decoder for the vocabulary of one tokenizer file.

    Gives the ids that the tokenizer file's own library gives without special
    tokens around the text. The file must hold a byte-level BPE model whose ids
    follow the order of its merges and whose added tokens contain no white space.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, pre = spec["model"], spec["pre_tokenizer"] or {}
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        if (
            model["type"] != "BPE"
            or pre.get("type") != "ByteLevel"
            or pre.get("add_prefix_space")
            or not pre.get("use_regex", True)
            or spec["normalizer"]
            or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"])
            or any(len(text.split()) != 1 or text.strip() != text for text in added)
        ):
            raise ValueError(f"{path} holds no plain byte-level BPE model")
        merged = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        order = [model["vocab"]["".join(m)] for m in merged]
        if order != sorted(order):
            raise ValueError(f"the ids of {path} do not follow its merges")
        to_byte = _byte_of_symbol()
        ranks = {
            bytes(to_byte[c] for c in token): i for token, i in model["vocab"].items() if token not in added
        }
        self._encoder = tiktoken.Encoding(
            "vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added
        )
        self.size = max(*ranks.values(), *added.values(), 0) + 1
        self.tokens: list[bytes] = [b""] * self.size
        for token, i in ranks.items():
            self.tokens[i] = token
        for text, i in added.items():
            self.tokens[i] = text.encode()
        self._lengths = np.array([len(t) for t in self.tokens], np.int64)
        self._cuts = self._forced_cuts()

    def _forced_cuts(self) -> np.ndarray:
        """For each pair of neighbouring bytes: is there a boundary in every encoding?

        Taken are pairs that occur inside no token and whose second byte is white
        space after a byte that is none, because the split pattern also ends a
        word there, whatever stands around it.
        """
        inside = np.zeros((256, 256), bool)
        for token in self.tokens:
            if len(token) > 1:
                b = np.frombuffer(token, np.uint8)
                inside[b[:-1], b[1:]] = True
        cuts = np.zeros((256, 256), bool)
        for space in b" \t\n\v\f\r":
            cuts[0x21:, space] = True
        return cuts & ~inside

    def _fragments(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Where the fragments of the texts in ``data`` begin, and the end."""
        cut = np.zeros(len(data) + 1, bool)
        if len(data) > 1:
            forced = np.flatnonzero(self._cuts.ravel()[(data[:-1].astype(np.uint16) << 8) | data[1:]])
            forced = forced[~_may_end_space(data[np.maximum(forced - 1, 0)], data[forced])]
            cut[forced + 1] = True
        cut[starts] = True
        cut[len(data)] = True
        return np.flatnonzero(cut)

    def _encode_distinct(self, fragments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``fragments`` in a row, and where those of each one end.

        Fragments that begin with white space and end without any are encoded as
        one text, as there is a forced boundary between them; its tokens' lengths
        tell them apart. The few others are encoded one by one.
        """
        offsets = np.frombuffer(fragments.buffers()[1], np.int64)[: len(fragments) + 1]
        raw = np.frombuffer(fragments.buffers()[2] or b"", np.uint8)[: offsets[-1]]
        first, last = raw[offsets[:-1]], raw[offsets[1:] - 1]
        before = raw[np.maximum(offsets[1:] - 2, 0)]
        joins = self._cuts[0x61, first] & (last > 0x20) & ~_may_end_space(before, last)
        sizes = np.diff(offsets)
        text = raw[np.repeat(joins, sizes)].tobytes().decode()
        ids = self._encoder.encode_to_numpy(text, allowed_special="all")
        token_ends = np.cumsum(self._lengths[ids])
        ends = np.searchsorted(token_ends, np.cumsum(sizes[joins]), side="right")
        counts = np.zeros(len(fragments), np.int64)
        counts[joins] = np.diff(ends, prepend=0)
        single = [
            self._encoder.encode_to_numpy(fragments[int(i)].as_py(), allowed_special="all")
            for i in np.flatnonzero(~joins)
        ]
        counts[~joins] = [len(s) for s in single]
        out = np.empty(counts.sum(), np.uint32)
        from_text = np.repeat(joins, counts)
        out[from_text] = ids
        if single:
            out[~from_text] = np.concatenate(single)
        return out, np.cumsum(counts)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``texts`` (null: empty) in a row, and the offsets of each text's ids."""
        texts = texts.fill_null("").cast(pa.large_string())
        if texts.offset:
            texts = pa.concat_arrays([texts, texts.slice(0, 0)])
        at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[at[0] : at[-1]]
        starts = at - at[0]
        if not len(data):
            return np.empty(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        bounds = self._fragments(data, starts)
        fragments = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data))
        coded = fragments.dictionary_encode()
        ids, ends = self._encode_distinct(coded.dictionary)
        codes = coded.indices.to_numpy()
        counts = np.diff(ends, prepend=0)
        sizes = counts[codes]
        place = np.cumsum(sizes)
        shift = (ends - counts)[codes] - (place - sizes)
        taken = np.repeat(shift, sizes)
        taken += np.arange(len(taken))
        offsets = np.concatenate(([0], place))[np.searchsorted(bounds, starts)]
        return ids[taken], offsets

    def decode(self, ids: np.ndarray) -> str:
        """The text behind ``ids``; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=4)
def load(path: str) -> ByteBpe:
    """The encoder for a tokenizer file, read once in each Python process."""
    return ByteBpe(path)


def chunks(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in pieces of about CHUNK_BYTES of text."""
    for batch in batches:
        texts = batch.column(column)
        sizes = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            done = sizes[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(sizes, done + CHUNK_BYTES, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def encode_and_decode(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every text, and the text that the ids decode to.

    Returns ``key``, ``ids`` (array of int) and ``decoded``, one row for each row
    of ``docs``; other columns are neither read nor returned. A null text counts
    as empty: no ids, an empty decoded text. Repeated rows stay. ``tokenizer`` is
    the path of a byte-level BPE file that every executor can read.
    """

    def run(batches):
        bpe = load(tokenizer)
        for batch in chunks(batches, "text"):
            ids, offsets = bpe.encode(batch.column("text"))
            decoded = [bpe.decode(ids[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("key"),
                    pa.ListArray.from_arrays(offsets.astype(np.int32), pa.array(ids.astype(np.int32))),
                    pa.array(decoded, pa.string()),
                ],
                ["key", "ids", "decoded"],
            )

    rows = docs.select(docs[key].alias("key"), docs[text].cast("string").alias("text"))
    schema = T.StructType(
        [
            T.StructField("key", docs.schema[key].dataType),
            T.StructField("ids", T.ArrayType(T.IntegerType())),
            T.StructField("decoded", T.StringType()),
        ]
    )
    return rows.mapInArrow(run, schema).withColumnRenamed("key", key)
