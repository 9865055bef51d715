"""Word shingles of texts as numbers, for whole batches at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

# Odd multipliers that mix the words of a shingle, one for each place in it.
_PLACES = np.random.default_rng(5).integers(0, 1 << 63, 64, np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    """64-bit numbers spread over the whole range, different ones staying different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The distinct shingles of each text as sorted 64-bit hashes.

    Words are runs of characters other than white space (space and U+0009 to
    U+000D), A to Z in lower case. A shingle is ``width`` words in a row; a text of
    fewer words is one shingle, a text without words or a null has none.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[at[0] : at[-1]]
    starts = at - at[0]
    data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    solid = ~((data == 32) | ((data >= 9) & (data <= 13)))
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    inner = starts[1:-1][starts[1:-1] < len(data)]
    begins[inner] = solid[inner]
    word_starts = np.append(np.cumsum(solid)[begins] - 1, solid.sum())
    first = np.append(0, np.cumsum(begins))[starts]
    words = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(),
        len(word_starts) - 1,
        [None, pa.py_buffer(word_starts.astype(np.int64)), pa.py_buffer(data[solid])],
    ).dictionary_encode()
    known = np.fromiter(map(xxhash.xxh3_64_intdigest, words.dictionary.to_pylist()), np.uint64, len(words.dictionary))
    hashed = known[words.indices.to_numpy()] if len(words) else np.empty(0, np.uint64)
    count = max(0, len(hashed) - width + 1)
    rows = np.full(count, width, np.uint64)
    for place in range(width):
        rows += hashed[place : place + count] * _PLACES[place]
    rows = _mixed(rows)
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= width:
            yield np.unique(rows[a : b - width + 1])
        elif b > a:
            short = np.uint64(b - a) + (hashed[a:b] * _PLACES[: b - a]).sum(dtype=np.uint64)
            yield _mixed(np.array([short], np.uint64))
        else:
            yield np.empty(0, np.uint64)
