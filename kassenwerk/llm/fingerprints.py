"""Document fingerprints by winnowing, and how alike two documents are.

A text's words are hashed in overlapping runs of ``gram`` words. Of every
``window`` neighbouring hashes the smallest is kept, the rightmost of equal ones,
with its position. Two texts that share a passage of at least ``gram + window - 1``
words therefore share at least one kept hash, wherever the passage stands.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

GRAM_WORDS = 5
WINDOW_GRAMS = 8

# A kept hash is one number: 32 bits of hash, then 31 bits that fall as the
# position rises. The smallest number of a window is then its smallest hash at
# the rightmost position.
POSITION_BITS = 31
LAST_POSITION = (1 << POSITION_BITS) - 1

WHITE_SPACE = " \t\n\x0b\f\r"


def winnow(text: Column, gram: int = GRAM_WORDS, window: int = WINDOW_GRAMS) -> Column:
    """The kept hashes of ``text`` with their positions, in text order.

    Words are what white space separates. A text of fewer than ``gram`` words is
    hashed as one run, one of fewer than ``window`` runs has one window, and a
    null text or one without words gives an empty array.
    """
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))

    def runs(words: Column) -> Column:
        hashed = F.transform(
            words,
            lambda word, i: F.shiftleft(
                F.xxhash64(word, *[F.get(words, i + k) for k in range(1, gram)]).bitwiseAND(0xFFFFFFFF), POSITION_BITS
            ).bitwiseOR(F.lit(LAST_POSITION) - i),
        )
        return F.slice(hashed, 1, F.greatest(F.size(words) - gram + 1, F.lit(1)))

    def pairwise(step: int) -> Callable[[Column], Column]:
        """The smaller of each value and the one ``step`` places on."""
        return lambda values: F.transform(values, lambda x, i: F.least(x, F.coalesce(F.get(values, i + step), x)))

    def minima(runs: Column) -> Column:
        # The smallest of 2, 4, 8 ... neighbours, each from two halves.
        smallest, span = runs, 1
        while span < window:
            step = min(span, window - span)
            smallest = _named(smallest, pairwise(step))
            span += step
        return F.array_distinct(F.slice(smallest, 1, F.greatest(F.size(runs) - window + 1, F.lit(1))))

    kept = _named(_named(F.split(trimmed, f"[{WHITE_SPACE}]+"), runs), minima)
    return F.when(trimmed == "", F.array().cast("array<bigint>")).otherwise(kept)


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def hashes(winnowed: Column) -> Column:
    """The kept hashes without their positions."""
    return F.transform(winnowed, lambda x: F.shiftright(x, POSITION_BITS))


def positions(winnowed: Column) -> Column:
    """Where the kept hashes begin, as word numbers from 0."""
    return F.transform(winnowed, lambda x: F.lit(LAST_POSITION) - x.bitwiseAND(LAST_POSITION))


def as_text(winnowed: Column) -> Column:
    """The fingerprint as text: hash and position of each kept run in hexadecimal."""
    return F.array_join(F.transform(winnowed, F.hex), " ")


def likeness(a: Column, b: Column) -> Column:
    """Shared part of two fingerprints' distinct hashes, from 0 to 1; two empty ones are alike."""
    both = F.size(F.array_union(a, b))
    return F.when(both == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / both)


def _range_bounds(keys: DataFrame, ranges: int) -> list[int]:
    """Keys that cut the table into about ``ranges`` even parts, the largest key first.

    They come from a sample of eight keys for each part. The bounds only spread
    the work; no result depends on them.
    """
    name = keys.columns[0]
    sample = keys.dropna().orderBy(F.xxhash64(name), name).limit(8 * ranges).collect()
    top = keys.agg(F.max(name)).first()[0]
    drawn = sorted({r[0] for r in sample}, reverse=True)
    return sorted({top, *drawn[:: max(1, len(drawn) // ranges)]} - {None}, reverse=True)


def _range_of(key: Column, bounds: list[int]) -> Column:
    """Number of the range that ``key`` lies in: how many bounds are not below it, less one.

    The bounds are searched in two steps, first blocks of bounds and then one block.
    """
    step = max(1, int(len(bounds) ** 0.5))
    blocks = [bounds[i : i + step] for i in range(0, len(bounds), step)]
    heads = F.array(*[F.lit(b[0]).cast("long") for b in blocks])
    nested = F.array(*[F.array(*[F.lit(x).cast("long") for x in b]) for b in blocks])
    block = F.size(F.filter(heads, lambda x: x >= key)) - 1
    within = F.size(F.filter(F.get(nested, block), lambda x: x >= key)) - 1
    return F.when(key.isNull(), len(bounds) - 1).otherwise(block * step + within)


def with_next(docs: DataFrame, columns: list[str], key: str, order: list[str]) -> DataFrame:
    """Each row with the ``columns`` of the next row in descending order of ``key``.

    They are returned as ``next_<column>``; the first row follows the last. Rows
    with one key are ordered by ``order``, null keys come last. Ranges of keys are
    sorted apart from each other. The first rows of a range also visit the range
    before, where they show the last row there what comes next.
    """
    spark = docs.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = _range_bounds(docs.select(key), ranges)
    if not bounds:
        bounds = [0]
    last = len(bounds) - 1
    own = _range_of(F.col(key), bounds)
    head = F.array_contains(F.array(*[F.lit(b).cast("long") for b in bounds]), F.col(key))
    before = F.when(own == 0, last).otherwise(own - 1)
    places = F.when(head, F.array(F.struct(own.alias("range"), F.lit(False).alias("visits")),
                                  F.struct(before.alias("range"), F.lit(True).alias("visits")))).otherwise(
        F.array(F.struct(own.alias("range"), F.lit(False).alias("visits")))
    )
    placed = docs.select("*", F.explode(places).alias("place")).select("*", "place.*").drop("place")
    ordered = Window.partitionBy("range").orderBy("visits", F.desc_nulls_last(key), *order)
    return (
        placed.select("*", *[F.lead(c).over(ordered).alias(f"next_{c}") for c in columns])
        .where("NOT visits")
        .drop("range", "visits")
    )


def compare_with_edited(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited version, and how alike they are.

    In the edited version the second half of the text, rounded down, is replaced by
    as many characters from the start of the next text (all of it if it is
    shorter), in descending order of ``key``; the first text follows the last.
    Shows how far a fingerprint moves when half of a document changes.

    Returns ``key``, ``n_chars``, ``edited`` (the edited text), ``winnowed`` and
    ``edited_winnowed`` (kept hashes with positions), ``near_edited`` and
    ``near_next`` (likeness to the edited and to the next text), one row for each
    row of ``docs``. A null text counts as empty. ``key`` must be a whole number;
    null keys come last, rows with one key are ordered by text. Other columns are
    neither read nor returned.
    """
    rows = docs.select(docs[key].cast("long").alias("key"), F.coalesce(docs[text], F.lit("")).alias("body"))
    rows = rows.withColumn("winnowed", winnow(F.col("body"))).withColumn("n_chars", F.length("body").cast("long"))
    paired = with_next(rows, ["body", "winnowed"], "key", ["body"])
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(
        F.substring("body", F.lit(1), (F.col("n_chars") - half).cast("int")), F.substring("next_body", F.lit(1), half)
    )
    return (
        paired.withColumn("edited", edited)
        .withColumn("edited_winnowed", winnow(F.col("edited")))
        .select(
            F.col("key").alias(key),
            "n_chars",
            "edited",
            "winnowed",
            "edited_winnowed",
            likeness(hashes(F.col("winnowed")), hashes(F.col("edited_winnowed"))).alias("near_edited"),
            likeness(hashes(F.col("winnowed")), hashes(F.col("next_winnowed"))).alias("near_next"),
        )
    )
