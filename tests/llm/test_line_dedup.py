"""Removed passages against a search through all runs of words; the texts are made up for the test."""

import random

from kassenwerk.llm.line_dedup import remove_repeated_passages, without_passages, words_digest

MIN, WINDOW = 4, 3


def runs(words, size):
    return [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]


def is_part(part, whole):
    rest = iter(whole)
    return all(word in rest for word in part)


def test_all_repeated_passages_go_and_no_other_word(spark):
    draw = random.Random(4)
    passages = [[f"p{n}w{i}" for i in range(draw.randrange(3, 20))] for n in range(12)]
    texts = []
    for n in range(80):
        words = []
        for part in range(draw.randrange(5)):
            words += draw.choice(passages) if draw.random() < 0.6 else [f"t{n}x{part}y{i}" for i in range(draw.randrange(9))]
        texts.append("".join(word + draw.choice([" ", " ", " ", "\n", "  ", "\t"]) for word in words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {r.doc_id: r.text.split() for r in remove_repeated_passages(docs, MIN, WINDOW).collect()}

    short, long = set(), set()
    for n, text in enumerate(texts):
        words, own = text.split(), [False] * len(text.split())
        for i, run in enumerate(runs(words, MIN)):
            if run in short:
                own[i : i + MIN] = [True] * MIN
            short.add(run)
        # What never occurred before stays, in order, and no long passage of an earlier text does.
        assert is_part([w for w, repeated in zip(words, own) if not repeated], found[n])
        assert is_part(found[n], words)
        assert not long.intersection(runs(found[n], MIN + WINDOW))
        long.update(runs(words, MIN + WINDOW))


def test_equal_marks_over_different_words_delete_nothing():
    hit = {"at": 0, "run": words_digest("one two three".split()), "before": "", "after": ""}
    assert without_passages("one two  three\nfour", [hit], 3) == ("four", 1)
    assert without_passages("one two tree four", [hit], 3) == ("one two tree four", 0)
