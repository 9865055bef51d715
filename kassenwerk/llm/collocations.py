"""Phrases whose words occur together far more often than apart, mined level by level.

The occurrences of all words are stored once, in text order, as a table with one row
per block of texts in one language. To find phrases of one more word, occurrences of
frequent phrases are joined with the ones that begin a word later in the same piece of
text, groups of equal phrases are counted, and each block gets back which of its own
phrases are frequent. Infrequent ones are never extended.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kassenwerk.llm.bpe import chunks
from kassenwerk.llm.storage import new_folder, stored

MIN_COUNT = 30
MAX_WORDS = 4
TOP = 2000
# A phrase is dropped if a longer one that holds it occurs this often, in percent of its own count.
ABSORBED_PERCENT = 80
SCORE_SCALE = 2_000_000

# Text of one language that is stored as a block, and text of all languages that a task holds at most.
BLOCK_BYTES = 6 << 20
HELD_BYTES = 4 * BLOCK_BYTES

NO_LANGUAGE = "und"
PIECE_ENDS = np.frombuffer(b".,;:!?\n\v\f\r", np.uint8)
BLANKS = np.frombuffer(b" \t", np.uint8)

# Odd multipliers that tell the places of words in a phrase apart.
_PLACES = np.random.default_rng(13).integers(0, 1 << 63, 16, np.uint64) * np.uint64(2) + np.uint64(1)


def occurrences(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Codes of all words of ``texts`` in order, -1 after each piece, and the words behind the codes."""
    texts = texts.cast(pa.large_string())
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[at[0] : at[-1]]
    data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    ends = np.isin(data, PIECE_ENDS)
    solid = ~(ends | np.isin(data, BLANKS))
    # Where a word may begin: after a separator, and where a text begins.
    apart = np.append(True, ~solid[:-1])[: len(data)]
    apart[(at - at[0])[:-1][at[:-1] < at[-1]]] = True
    starts = np.flatnonzero(solid & apart)
    offsets = np.append(np.cumsum(solid)[starts] - 1, solid.sum())
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[solid]))
    coded = words.dictionary_encode()
    # A piece ends at each of its end marks and where its text ends.
    piece = np.append(0, np.cumsum(ends))[starts] + np.searchsorted(at - at[0], starts, side="right")
    breaks = np.flatnonzero(np.diff(piece)) + 1
    return np.insert(coded.indices.to_numpy().astype(np.int32), breaks, -1), coded.dictionary


def _blocks(docs: DataFrame) -> DataFrame:
    """The stored relation of word occurrences: one row for about BLOCK_BYTES of texts in one language."""

    def run(batches):
        held: dict[str, list[pa.Array]] = {}

        def release(lang):
            codes, words = occurrences(pa.concat_arrays(held.pop(lang)))
            if len(words):
                row = [uuid.uuid4().int >> 65, lang, codes.tobytes(), words.to_pylist(), int((codes >= 0).sum())]
                yield pa.RecordBatch.from_pylist([dict(zip(names, row))], schema=schema)

        for batch in chunks(batches, "text"):
            languages = batch.column("lang").dictionary_encode()
            for code, lang in enumerate(languages.dictionary.to_pylist()):
                spoken = pa.array(languages.indices.to_numpy() == code)
                held.setdefault(lang, []).append(batch.column("text").filter(spoken).cast(pa.large_string()))
            sizes = {lang: sum(texts.nbytes for texts in parts) for lang, parts in held.items()}
            for lang in sorted(sizes, key=sizes.get, reverse=True):
                if sizes[lang] >= BLOCK_BYTES or sum(sizes[other] for other in held) > HELD_BYTES:
                    yield from release(lang)
        for lang in list(held):
            yield from release(lang)

    names = ["block", "lang", "codes", "words", "n"]
    kinds = [pa.int64(), pa.string(), pa.binary(), pa.list_(pa.string()), pa.int64()]
    schema = pa.schema(list(zip(names, kinds)))
    return docs.mapInArrow(run, "block long, lang string, codes binary, words array<string>, n long")


def _word_hashes(lang: str, words: list[str]) -> np.ndarray:
    """Hash of each word of a language, and 0 for the break after a piece."""
    seed = xxhash.xxh3_64_intdigest(lang)
    return np.fromiter((xxhash.xxh3_64_intdigest(w, seed) for w in [*words, ""]), np.uint64, len(words) + 1)


def phrase_hashes(codes: np.ndarray, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``size`` words from each place on, and whether one piece holds them all."""
    count = max(0, len(codes) - size + 1)
    total, whole = np.full(count, size, np.uint64), np.ones(count, bool)
    for place in range(size):
        part = codes[place : place + count]
        total += hashes[part] * _PLACES[place]
        whole &= part >= 0
    total = (total ^ (total >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return (total ^ (total >> np.uint64(29))).view(np.int64), whole


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Block, language, codes, words, hashes of the words and frequent phrases of every row."""
    for batch in batches:
        columns = [batch.column(c) for c in ("block", "lang", "codes", "words")]
        frequent = batch.column("frequent") if "frequent" in batch.schema.names else [None] * batch.num_rows
        for block, lang, codes, words, known in zip(*columns, frequent):
            lang, words = lang.as_py(), words.values.to_pylist()
            known = None if known is None else np.sort(known.values.to_numpy())
            yield block.as_py(), lang, np.frombuffer(codes.as_buffer(), np.int32), words, _word_hashes(lang, words), known


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which of ``values`` are in the sorted array ``known``."""
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _extend(size: int):
    """Counts, per block, the phrases of ``size`` words whose parts of one word less are frequent."""

    def run(batches):
        for block, _, codes, _, hashes, frequent in _rows(batches):
            found, whole = phrase_hashes(codes, hashes, size)
            if size > 1:
                shorter = _among(phrase_hashes(codes, hashes, size - 1)[0], frequent)
                whole &= shorter[:-1] & shorter[1:]
            values, counts = np.unique(found[whole], return_counts=True)
            columns = [pa.array(np.full(len(values), block)), pa.array(values), pa.array(counts)]
            yield pa.RecordBatch.from_arrays(columns, ["block", "phrase", "n"])

    return run


def _spell(size: int):
    """Counts, per block, the frequent phrases of ``size`` words by their words."""

    def run(batches):
        for _, lang, codes, words, hashes, frequent in _rows(batches):
            found, whole = phrase_hashes(codes, hashes, size)
            at = np.flatnonzero(whole)
            at = at[_among(found[at], frequent)]
            order = np.lexsort([codes[at + place] for place in range(size)])
            parts = codes[at[order][:, None] + np.arange(size)]
            new = np.flatnonzero(np.append(True, (parts[1:] != parts[:-1]).any(axis=1))[: len(parts)])
            texts = [" ".join(map(words.__getitem__, p)) for p in parts[new].tolist()]
            counts = np.diff(np.append(new, len(parts)))
            columns = [pa.array([lang] * len(new), pa.string()), pa.array(texts, pa.string()), pa.array(counts)]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "n"])

    return run


def phrase_counts(
    docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, lang: str = "lang", text: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """How often each phrase of up to ``max_words`` words occurs, and how many words each language has.

    Returns ``lang``, ``phrase``, ``size`` and ``n`` of the phrases with ``min_count``
    occurrences or more, and ``lang`` and ``n``. Levels are mined by hash; the words of
    what is left are counted at the end, so equal hashes may cost work, but change no result.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.coalesce(docs[lang].cast("string"), F.lit(NO_LANGUAGE)).alias("lang"),
        F.coalesce(docs[text].cast("string"), F.lit("")).alias("text"),
    )
    tables: list[str] = []

    def bucketed(df: DataFrame, name: str) -> DataFrame:
        """``df`` as a table laid out by block, so that joins by block shuffle nothing."""
        tables.append(f"{name}_{uuid.uuid4().hex}")
        writer = df.write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "block")
        writer.option("path", new_folder(spark, name)).saveAsTable(tables[-1])
        return spark.table(tables[-1])

    try:
        known = blocks = bucketed(_blocks(rows), "word_occurrences")
        totals = stored(blocks.groupBy("lang").agg(F.sum("n").alias("n")), "word-totals")
        spelled = None
        for size in range(1, max_words + 1):
            found = known.mapInArrow(_extend(size), "block long, phrase long, n long")
            # However often a phrase occurs, it has one row per block here.
            total = F.sum("n").over(Window.partitionBy("phrase"))
            frequent = found.withColumn("total", total).where(F.col("total") >= min_count)
            lists = frequent.groupBy("block").agg(F.collect_list("phrase").alias("frequent"))
            known = blocks.join(bucketed(lists, f"frequent_phrases_{size}"), "block")
            counts = known.mapInArrow(_spell(size), "lang string, phrase string, n long")
            counts = counts.withColumn("size", F.lit(size))
            spelled = counts if spelled is None else spelled.unionByName(counts)
        counts = spelled.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
        return stored(counts, "phrase-counts"), totals
    finally:
        for table in tables:
            spark.sql(f"DROP TABLE IF EXISTS {table}")


def _parts(words: Column, sizes: Column) -> Column:
    """All runs of neighbouring words whose number is in ``sizes``, as texts."""

    def runs(size: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(words) - size + 1)
        return F.transform(starts, lambda start: F.array_join(F.slice(words, start, size), " "))

    return F.flatten(F.transform(sizes, runs))


def collocations(
    docs: DataFrame,
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
    top: int = TOP,
    lang: str = "lang",
    text: str = "text",
) -> DataFrame:
    """The ``top`` phrases of each language by how closely their words belong together.

    Texts are cut into pieces at ``. , ; : ! ?`` and line ends, and pieces into words at
    spaces and tabs; A to Z count as lower case. A phrase has 2 to ``max_words`` words
    and ``min_count`` occurrences or more. Its score compares them (``a``) with those of
    its two parts (``l`` and ``r``) at the cut where it holds worst: 2,000,000 * a / (l + r),
    rounded down. Phrases that mostly occur within a longer one are left out.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the
    language) and ``score``. Null texts and those without words add nothing, repeated rows
    count as often as they occur, and rows without a language form the language ``und``.
    Other columns are not read.
    """
    counts, totals = phrase_counts(docs, min_count, max_words, lang, text)
    words = F.split("phrase", " ")
    phrases = counts.where("size > 1").withColumnRenamed("n", "a")

    inner = _parts(words, F.sequence(F.lit(2), F.col("size") - 1))
    holders = counts.where("size > 2").select("lang", "n", F.explode(inner).alias("phrase"))
    most = holders.groupBy("lang", "phrase").agg(F.max("n").alias("held"))
    share = F.coalesce("held", F.lit(0)).cast("decimal(38,0)") * 100
    free = phrases.join(most, ["lang", "phrase"], "left").where(share < F.col("a").cast("decimal(38,0)") * ABSORBED_PERCENT)

    cuts = free.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).withColumns(
        {
            "first": F.array_join(F.slice(words, F.lit(1), F.col("k")), " "),
            "rest": F.array_join(F.slice(words, F.col("k") + 1, F.col("size") - F.col("k")), " "),
        }
    )
    first = counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    rest = counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    score = F.expr(f"(CAST(a AS decimal(20,0)) * {SCORE_SCALE}) div (CAST(l AS decimal(20,0)) + r)")
    scored = (
        cuts.join(first, ["lang", "first"])
        .join(rest, ["lang", "rest"])
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
        .select("lang", "phrase", "a", "cut.*")
    )
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    place = F.col("rank").cast("long").alias("rank")
    return ranked.join(totals, "lang").select("lang", place, "phrase", "a", "l", "r", "n", "score")
