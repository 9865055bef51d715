"""Token counts against the library, with and without stored counts; the texts are made up for the test."""

import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

from kassenwerk.llm.token_counts import count_tokens

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
PIECES = ["'s", " ", "  ", "\n", "\t", "é", "a", "B", "12", "!?", "　", "漢字", "😀", "<s>", "▁", "word", "\x00", "\r\n", "ﬁ"]


@pytest.fixture(scope="module")
def expected():
    draw = random.Random(2)
    texts = [None, "", " ", "x" * 3000, *("".join(draw.choices(PIECES, k=draw.randrange(20))) for _ in range(300))]
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    return {i: (text, len((text or "").encode()), len(library.encode(text or ""))) for i, text in enumerate(texts)}


def test_counts_equal_the_library_and_misses_alone_are_encoded(spark, tmp_path, expected):
    cache = str(tmp_path / "counts")
    rows = [(i, text, "x", 1) for i, (text, _, _) in expected.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, content string, n_tokens int").repartition(3)

    def counted(docs):
        return sorted(tuple(r) for r in count_tokens(docs, MODEL, cache).collect())

    want = sorted((i, *sizes) for i, (_, *sizes) in expected.items())
    # A first part, then everything twice: only new texts are added to the cache.
    assert count_tokens(docs.where("doc_id < 100"), MODEL, cache).count() == 100
    stored = spark.read.parquet(cache).count()
    assert stored == len({expected[i][0] or "" for i in range(100)})
    assert counted(docs) == want
    assert counted(docs.unionByName(docs)) == sorted(want * 2)
    assert spark.read.parquet(cache).count() == len({text or "" for text, _, _ in expected.values()})


def test_stored_counts_are_used_for_their_tokenizer_only(spark, tmp_path):
    cache = str(tmp_path / "counts")
    docs = spark.createDataFrame([(None, "two words")], "doc_id long, text string")
    assert count_tokens(docs, MODEL, cache).first().n_tokens == 2
    changed = spark.read.parquet(cache).withColumn("n_tokens", F.lit(77).cast("long"))
    other = str(tmp_path / "changed")
    changed.write.parquet(other)
    assert count_tokens(docs, MODEL, other).first().n_tokens == 77
    foreign = str(tmp_path / "foreign")
    changed.withColumn("tokenizer", F.lit("another")).write.parquet(foreign)
    assert count_tokens(docs, MODEL, foreign).first().n_tokens == 2


def test_an_empty_table_has_no_counts(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert count_tokens(docs, MODEL, str(tmp_path / "counts")).collect() == []
