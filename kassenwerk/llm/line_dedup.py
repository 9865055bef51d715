"""Removal of passages that repeat earlier ones, word by word, by winnowing.

Of every ``min_words + window_words`` neighbouring words, one run of ``min_words``
marks the text. Which one follows from these words alone, so texts that share a
passage of that length share a mark, wherever the passage stands. The first run of
each line is a mark too, so shorter passages are found if they begin a line.
Marks that occur more than once are looked up at their first occurrence anywhere. If
the words there are equal, too, the match is extended in both directions over equal
words, and the later passage is removed.
"""

from __future__ import annotations

import re
from bisect import bisect_left

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kassenwerk.llm.bpe import chunks
from kassenwerk.llm.storage import stored

MIN_WORDS = 30
WINDOW_WORDS = 20

NEW_LINE = 10

# Words are what ASCII white space separates.
_WORD = re.compile(r"[^ \t-\r]+")

# An odd number, whose powers tell the places in a run apart, and its inverse.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every word, whether it begins a line, and where the words of each text begin."""
    texts = texts.fill_null("").cast(pa.large_string())
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[at[0] : at[-1]]
    at = at - at[0]
    solid = ~((data == 32) | ((data >= 9) & (data <= 13)))
    apart = np.ones(len(data) + 1, bool)
    apart[1:-1] = ~solid[:-1]
    apart[at] = True
    starts = np.flatnonzero(solid & apart[:-1])
    apart[1:-1] = ~solid[1:]
    apart[at] = True
    sizes = np.flatnonzero(solid & apart[1:]) + 1 - starts
    first = np.searchsorted(starts, at)
    held = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(starts), [None, pa.py_buffer(np.append(0, np.cumsum(sizes))), pa.py_buffer(data[solid])]
    ).dictionary_encode()
    distinct = held.dictionary.to_pylist()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct))[held.indices.to_numpy()]
    line = np.searchsorted(np.flatnonzero(data == NEW_LINE), starts)
    begins = np.append(True, line[1:] != line[:-1])[: len(starts)]
    begins[first[:-1][first[:-1] < len(starts)]] = True
    return hashes, begins, first


def _run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words, given the hashes of the words."""
    powers = np.full((2, len(words)), [[BASE], [INVERSE]], np.uint64)
    powers[:, :1] = 1
    powers = np.cumprod(powers, axis=1, dtype=np.uint64)
    sums = np.append(np.uint64(0), np.cumsum(words * powers[0], dtype=np.uint64))
    runs = (sums[size:] - sums[:-size]) * powers[1, : max(0, len(words) - size + 1)]
    runs = (runs ^ (runs >> np.uint64(32))) * np.uint64(BASE)
    return runs ^ (runs >> np.uint64(29))


def marks(texts: pa.Array, min_words: int, window_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word and hash of every marked run.

    The smallest hash of a few words in a window, the leftmost of equal ones, tells
    which run is marked: the one that begins at its place modulo the number of runs.
    That marks fewer runs than the smallest hash of whole runs would.
    """
    words, begins, first = _words(texts)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    room = first[1:][text] - np.arange(len(words))
    window, runs = min_words + window_words, window_words + 1
    few = min(4, min_words)
    few += (min_words - few) % runs
    low = np.uint64((1 << 32) - 1)
    least = _run_hashes(words, few)
    least = (least & ~low) | np.arange(len(least), dtype=np.uint64)
    span, spans = 1, window - few + 1
    while span < spans:
        step = min(span, spans - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    whole = np.flatnonzero(room[: len(least)] >= window)
    begins[whole + ((least[whole] & low).astype(np.int64) - whole) % runs] = True
    at = np.flatnonzero(begins & (room >= min_words))
    return text[at], at - first[text[at]], _run_hashes(words, min_words)[at].view(np.int64)


def _read_marks(docs: DataFrame, min_words: int, window_words: int) -> DataFrame:
    """``key``, ``digest``, and first word ``at`` and ``hash`` of every marked run."""

    def run(batches):
        for batch in chunks(batches, "text"):
            rows, at, hashes = marks(batch.column("text"), min_words, window_words)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("key").take(pa.array(rows)),
                    batch.column("digest").take(pa.array(rows)),
                    pa.array(at.astype(np.int32)),
                    pa.array(hashes),
                ],
                ["key", "digest", "at", "hash"],
            )

    return docs.select("key", "digest", "text").mapInArrow(run, "key long, digest long, at int, hash long")


def words_digest(words: list[str]) -> bytes:
    """128 bits that tell runs of words apart, whatever white space is between them."""
    return xxhash.xxh3_128_digest(" ".join(words))


def _surroundings(min_words: int, reach: int):
    """Yields a digest of each run that is asked for, and the ``reach`` words before and after it."""

    def run(batches):
        last = None
        for batch in batches:
            out = {"hash": [], "key": [], "digest": [], "at": [], "run": [], "before": [], "after": []}
            for row in zip(*[batch.column(c) for c in ("key", "digest", "text", "asked")]):
                key, digest, text, asked = (v.as_py() for v in row)
                # Repeated rows follow each other.
                if last == (key, digest):
                    continue
                last = key, digest
                words = _WORD.findall(text)
                for mark in asked:
                    at, stop = mark["at"], mark["at"] + min_words
                    before, after = " ".join(words[max(0, at - reach) : at]), " ".join(words[stop : stop + reach])
                    values = (mark["hash"], key, digest, at, words_digest(words[at:stop]), before, after)
                    for name, value in zip(out, values):
                        out[name].append(value)
            types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(out.values(), types)], list(out))

    return run


def without_passages(text: str, hits: list[dict], min_words: int) -> tuple[str, int]:
    """``text`` without the runs at ``hits`` and the equal words around them, and how many lines lost words.

    A hit whose words differ from those of its first occurrence is passed over.
    Of the white space before and after a removed passage, the one with more line
    breaks stays.
    """
    words = _WORD.findall(text)
    gone = bytearray(len(words))
    for hit in hits:
        start, stop = hit["at"], hit["at"] + min_words
        if words_digest(words[start:stop]) != hit["run"]:
            continue
        for word in reversed(hit["before"].split(" ")):
            if not start or words[start - 1] != word:
                break
            start -= 1
        for word in hit["after"].split(" "):
            if stop == len(words) or words[stop] != word:
                break
            stop += 1
        gone[start:stop] = b"\1" * (stop - start)
    if not any(gone):
        return text, 0
    if all(gone):
        return "", text.count("\n") + 1
    spans = [m.span() for m in _WORD.finditer(text)]
    breaks, lines, pieces, kept = [m.start() for m in re.finditer("\n", text)], set(), [], 0
    start = gone.find(1)
    while start >= 0:
        stop = gone.find(0, start)
        stop = len(gone) if stop < 0 else stop
        first, last = spans[start][0], spans[stop - 1][1]
        lines.update(range(bisect_left(breaks, first), bisect_left(breaks, last) + 1))
        before = text[spans[start - 1][1] if start else 0 : first]
        after = text[last : spans[stop][0] if stop < len(spans) else len(text)]
        longer = before.count("\n") > after.count("\n") and stop < len(spans) or not start
        pieces += [text[kept : first - len(before)], before if longer else after]
        kept = last + len(after)
        start = gone.find(1, stop)
    return "".join(pieces) + text[kept:], len(lines)


def _cut(names: list[str], text: str, min_words: int):
    """Yields the columns ``names`` of each row with the cut text, and how many lines lost words."""

    def run(batches):
        for batch in batches:
            texts, lines = batch.column("text").to_pylist(), [0] * batch.num_rows
            for i, hits in enumerate(batch.column("hits")):
                if hits.is_valid:
                    texts[i], lines[i] = without_passages(texts[i], hits.as_py(), min_words)
            others = iter(batch.column("row").flatten())
            columns = [pa.array(texts, pa.string()) if c == text else next(others) for c in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(lines, pa.int32())], [*names, "removed_lines"])

    return run


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    window_words: int = WINDOW_WORDS,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """``docs`` without the passages that repeat an earlier one, wherever in a line they begin or end.

    Removed are only passages of at least ``min_words`` words, and every passage of
    ``window_words`` more is found. If parts of it first occurred in different texts,
    some words at its ends may stay. Earlier means in a row with a smaller ``key``, or
    further up in the same text; the first occurrence of a passage always stays. Words
    must be equal to the last character, the white space between them need not be.

    Returns all columns of ``docs`` with the new ``text``, and ``removed_lines``, the
    number of lines that went or lost words, which replaces a column of that name. A
    text that consists of repeated passages alone becomes empty; a null stays null.
    ``key`` must be a whole number, null counting as the smallest. Rows that repeat
    both key and text are treated alike, as one row.
    """
    names = [c for c in docs.columns if c != "removed_lines"]
    number = docs[key].cast("long")
    # The digest tells a null key from the smallest number, so that plain joins find both.
    rows = docs.select(
        F.struct(*[c for c in names if c != text]).alias("row"),
        F.coalesce(number, F.lit(-(1 << 63))).alias("key"),
        docs[text].cast("string").alias("text"),
        F.xxhash64(docs[text].cast("string"), number.isNull()).alias("digest"),
    )
    marked = stored(_read_marks(rows, min_words, window_words), "passage-marks")
    same_text = (F.col("key") == F.col("k")) & (F.col("digest") == F.col("d"))

    # Most marks occur once; only their hashes are shuffled to find that out. Grouped by
    # more than the join needs, so that Spark can split the marks of a common passage there.
    counts = marked.groupBy("hash", (F.col("hash") % 2).alias("half")).agg(F.count(F.lit(1)).alias("n"))
    repeated = counts.where("n > 1").select("hash")
    marked = stored(marked.join(repeated, "hash"), "repeated-marks")

    place = F.struct("key", "digest", "at")
    asked = (
        marked.groupBy("hash")
        .agg(F.min(place).alias("first"))
        .groupBy(F.col("first.key").alias("k"), F.col("first.digest").alias("d"))
        .agg(F.collect_list(F.struct("hash", "first.at")).alias("asked"))
    )
    # Both joins of the texts read the same columns, so that the texts are shuffled only once.
    firsts = (
        rows.join(asked, same_text)
        .select("row", "key", "digest", "text", "asked")
        .mapInArrow(
            _surroundings(min_words, window_words),
            "hash long, key long, digest long, at int, run binary, before string, after string",
        )
        .select("hash", place.alias("first"), "run", "before", "after")
    )
    hits = (
        marked.join(firsts, "hash")
        .where(place != F.col("first"))
        .groupBy(F.col("key").alias("k"), F.col("digest").alias("d"))
        .agg(F.collect_set(F.struct("at", "run", "before", "after")).alias("hits"))
    )

    fields = [T.StructField(f.name, T.StringType() if f.name == text else f.dataType) for f in docs.select(names).schema]
    return (
        rows.join(hits, same_text, "left")
        .select("row", "key", "digest", "text", "hits")
        .mapInArrow(_cut(names, text, min_words), T.StructType([*fields, T.StructField("removed_lines", T.IntegerType())]))
    )
