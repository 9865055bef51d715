"""Language identification by cross-parsing.

For each language a suffix automaton of labelled words knows every character
sequence that occurs in them. A text is parsed into phrases, each the longest
sequence that the automaton knows. A language whose words resemble the text's
yields long phrases, so few of them; the phrases are weighted with the bits that
it takes to point into the longest learned text, and the language with the fewest
bits wins. All languages share this weight, as phrases from a very short text would
else cost almost nothing.

Phrases end with a word, so each distinct word of a batch is parsed only once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kassenwerk.llm.bpe import chunks

UNKNOWN = "und"

# Bounds of what is learned from: labelled texts of each language (about), characters
# of one of them, and bytes of distinct words of each language.
SAMPLE_TEXTS = 400
SAMPLE_TEXT_CHARS = 100_000
SAMPLE_BYTES = 100_000

# Longer runs without white space are parsed in parts of this size.
WORD_BYTES = 64


@dataclass
class Automaton:
    """Suffix automaton of a text as arrays: sorted (state, byte) pairs and where they lead."""

    language: str
    steps: np.ndarray
    targets: np.ndarray
    first: np.ndarray
    bits: float

    @classmethod
    def of(cls, language: str, text: bytes) -> Automaton:
        moves, link, length, last = [{}], [-1], [0], 0
        for byte in text:
            new = len(moves)
            moves.append({})
            link.append(0)
            length.append(length[last] + 1)
            state, last = last, new
            while state >= 0 and byte not in moves[state]:
                moves[state][byte] = new
                state = link[state]
            if state < 0:
                continue
            old = moves[state][byte]
            if length[old] == length[state] + 1:
                link[new] = old
                continue
            # The known sequences of ``old`` part here: the shorter ones get a state of their own.
            split = len(moves)
            moves.append(dict(moves[old]))
            link.append(link[old])
            length.append(length[state] + 1)
            link[old] = link[new] = split
            while state >= 0 and moves[state].get(byte) == old:
                moves[state][byte] = split
                state = link[state]
        pairs = sorted((state << 8 | byte, to) for state, m in enumerate(moves) for byte, to in m.items())
        first = np.zeros(256, np.int64)
        first[list(moves[0])] = list(moves[0].values())
        keys, targets = np.array(pairs, np.int64).reshape(-1, 2).T.copy()
        return cls(language, keys, targets, first, float(np.log2(max(2, len(text)))))

    def phrases(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Into how many longest known phrases each word parses; words are given longest first."""
        state, count = np.zeros(len(sizes), np.int64), np.ones(len(sizes), np.int64)
        for step in range(int(sizes[0]) if len(sizes) else 0):
            live = int(np.searchsorted(-sizes, -step, side="left"))
            byte = data[starts[:live] + step].astype(np.int64)
            wanted = state[:live] << 8 | byte
            at = np.minimum(np.searchsorted(self.steps, wanted), len(self.steps) - 1)
            known = self.steps[at] == wanted
            count[:live] += ~known
            state[:live] = np.where(known, self.targets[at], self.first[byte])
        return count


def _words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of all lower-cased texts, each with a space before it, and each text's first word."""
    texts = pc.utf8_lower(texts.fill_null("").cast(pa.large_string()))
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[at[0] : at[-1]]
    # Every run of ASCII characters that are no letters becomes one space.
    space = (data < 0x61) | ((data > 0x7A) & (data < 0x80))
    kept = ~space
    kept[1:] |= kept[:-1]
    data, space = np.where(space, np.uint8(32), data)[kept], space[kept]
    starts = np.append(0, np.cumsum(kept))[at - at[0]]
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = space[1:]
    cut[starts] = cut[-1] = True
    bounds = np.flatnonzero(cut)
    sizes = np.diff(bounds)
    parts = -(-sizes // WORD_BYTES)
    within = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    bounds = np.append(np.repeat(bounds[:-1], parts) + WORD_BYTES * within, len(data))
    words = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    )
    return words.dictionary_encode(), np.searchsorted(bounds, starts)


def learn(docs: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang") -> list[Automaton]:
    """An automaton for each language of the labelled rows of ``docs``.

    Learns from about ``SAMPLE_TEXTS`` texts of each language, drawn by a hash of key and text, of up
    to ``SAMPLE_TEXT_CHARS`` characters each, and takes up to ``SAMPLE_BYTES`` of
    distinct words from them. Rows without text or label are left out.
    """
    rows = docs.select(
        docs[key].alias("key"), docs[text].cast("string").alias("text"), docs[language].cast("string").alias("language")
    )
    rows = rows.dropna(subset=["text", "language"]).where(F.length("text") <= SAMPLE_TEXT_CHARS).where(F.col("text").rlike(r"\p{L}"))
    counts = {r.language: r["count"] for r in rows.groupBy("language").count().collect()}
    if not counts:
        return []
    # Copies of a text are drawn apart from each other, so that no group of copies comes whole.
    share = F.create_map(*[F.lit(x) for name, n in counts.items() for x in (name, min(1.0, SAMPLE_TEXTS / n))])
    draw = F.pmod(F.xxhash64("key", "text"), F.lit(1 << 20)) / (1 << 20)
    sample: dict[str, list[str]] = {name: [] for name in counts}
    for row in rows.where(draw < share[F.col("language")]).orderBy("key", "text").collect():
        sample[row.language].append(row.text)
    automata = []
    for name, texts in sorted(sample.items()):
        if texts:
            words = _words(pa.array(texts))[0].dictionary
            held = np.frombuffer(b"".join(words.to_pylist())[:SAMPLE_BYTES], np.uint8)
            automata.append(Automaton.of(name, held.tobytes()))
    return automata


def identify(docs: DataFrame, automata: list[Automaton], key: str = "doc_id", text: str = "text") -> DataFrame:
    """The most likely language of every text, judged by the whole text alone.

    Returns ``key``, ``lang_pred`` and ``score``, one row for each row of ``docs``.
    The score is the likelihood of that language among the known ones, from 0 to 1.
    A text that is null or has no letter gets ``und`` with score 0, and so does every
    text if no language is known. Of equally likely languages the first by name
    wins. Other columns are neither read nor returned.
    """
    known = docs.sparkSession.sparkContext.broadcast(automata)
    weight = max((a.bits for a in automata), default=0.0)

    def run(batches):
        for batch in chunks(batches, "text"):
            texts = batch.column("text")
            lettered = pc.match_substring_regex(texts, r"\pL").fill_null(False).to_numpy(zero_copy_only=False)
            names, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            if known.value and lettered.any():
                coded, first = _words(texts)
                offsets = np.frombuffer(coded.dictionary.buffers()[1], np.int64)[: len(coded.dictionary) + 1]
                data = np.frombuffer(coded.dictionary.buffers()[2], np.uint8)
                order = np.argsort(-np.diff(offsets), kind="stable")
                starts, sizes, place = offsets[:-1][order], np.diff(offsets)[order], np.empty(len(order), np.int64)
                place[order] = np.arange(len(order))
                codes, bits = place[coded.indices.to_numpy()], []
                for automaton in known.value:
                    total = np.append(0, np.cumsum(automaton.phrases(data, starts, sizes)[codes]))
                    bits.append(weight * (total[first[1:]] - total[first[:-1]]))
                bits = np.array(bits)
                best = bits.argmin(axis=0)
                likely = 1 / np.exp2(np.maximum(bits.min(axis=0) - bits, -1000)).sum(axis=0)
                names[lettered] = np.array([a.language for a in known.value], object)[best][lettered]
                score[lettered] = likely[lettered]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(names, pa.string()), pa.array(score)], ["key", "lang_pred", "score"]
            )

    schema = T.StructType(
        [
            T.StructField("key", docs.schema[key].dataType),
            T.StructField("lang_pred", T.StringType()),
            T.StructField("score", T.DoubleType()),
        ]
    )
    rows = docs.select(docs[key].alias("key"), docs[text].cast("string").alias("text"))
    return rows.mapInArrow(run, schema).withColumnRenamed("key", key)
