"""Mined phrases against a count of all phrases in memory; the texts are made up for the test."""

import random
import re
from collections import Counter, defaultdict

from kassenwerk.llm.collocations import collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, min_count, max_words, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, max_words + 1):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        phrases = {p: n for p, n in found.items() if n >= min_count and len(p) > 1}
        ranked = []
        for phrase, a in phrases.items():
            spaced = f" {' '.join(phrase)} "
            if any(len(p) > len(phrase) and spaced in f" {' '.join(p)} " and 100 * n >= 80 * a for p, n in phrases.items()):
                continue
            cuts = [(found[phrase[:k]], found[phrase[k:]]) for k in range(1, len(phrase))]
            score, _, (left, right) = min((2_000_000 * a // (x + y), k, (x, y)) for k, (x, y) in enumerate(cuts))
            ranked.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def test_phrases_equal_those_of_a_full_count(spark):
    draw = random.Random(3)
    gaps = [" "] * 8 + ["  ", "\t", ", ", ".\n", "\r\n"]
    words = "the a fox Fox ran é à b c d".split()
    rows = [
        (draw.choice(["en", "fr", None]), "".join(draw.choice(words) + draw.choice(gaps) for _ in range(draw.randrange(60))))
        for _ in range(300)
    ]
    # One phrase in a third of all rows, repeated rows, and texts without words.
    rows += [("en", "new york city hall")] * 150 + [("en", None), ("en", ""), ("xx", " ,.")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int").repartition(4)
    found = sorted(tuple(r) for r in collocations(docs, 5, 4, 50).collect())
    assert found == expected(rows, 5, 4, 50)
    assert ("en", 1, "new york city hall") in {r[:3] for r in found}


def test_an_empty_table_has_no_phrases(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
