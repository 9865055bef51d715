"""Token counts that are computed once for each distinct text and kept in a cache.

The cache is a Parquet table of text digests, tokenizer versions and counts. Texts
are looked up by digest; only those that no earlier run counted with the same
tokenizer file are encoded, each once however often it occurs, and appended.
"""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassenwerk.llm.bpe import chunks

CACHE_SCHEMA = "content binary, n_tokens long, tokenizer string"

# Spaces between two words. No token holds one after another character, so the words
# around it are encoded as if each stood alone. U+2581 is how tokens write a space.
BETWEEN_WORDS = re.compile(r"(?<=[^ ▁]) (?=[\s\S])")

# Distinct words whose counts a Python process remembers.
KNOWN_WORDS = 1_000_000


class PieceCounter:
    """Counts the tokens of texts as the sentencepiece library does for one model file.

    The model must take texts as they are and begin each with a space.
    """

    def __init__(self, path: str):
        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = map(self._model.id_to_piece, range(self._model.get_piece_size()))
        if self._model.normalize(" ﬁ  A ") != "▁▁ﬁ▁▁A▁" or any(re.search("[^▁]▁", p) for p in pieces):
            raise ValueError(f"{path} normalises texts or holds tokens that span words")
        self._known: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[int]:
        words = [BETWEEN_WORDS.split(text) for text in texts]
        if len(self._known) > KNOWN_WORDS:
            self._known.clear()
        new = list(set().union(*words).difference(self._known))
        self._known.update(zip(new, map(len, self._model.encode(new, num_threads=1))))
        return [sum(map(self._known.__getitem__, w)) for w in words]


@lru_cache(maxsize=4)
def load(path: str) -> PieceCounter:
    """The counter for a model file, read once in each Python process."""
    return PieceCounter(path)


def _encoded(model: str):
    """Yields digest and number of tokens of each text."""

    def run(batches):
        for batch in chunks(batches, "body"):
            counts = load(model).count(batch.column("body").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("content"), pa.array(counts, pa.int64())], ["content", "n_tokens"])

    return run


def count_tokens(docs: DataFrame, model: str, cache: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Number of tokens of every text, without any that mark its begin or end.

    ``model`` is the path of a sentencepiece file that the driver and all executors can
    read; its content, not its name, tells versions apart. ``cache`` is the address of
    the table of counts, which is created where it is missing. Texts are compared to
    the last character, as white space and case change the tokens. Entries that two
    runs appended at the same time do no harm.

    Returns ``key``, ``n_bytes`` (of the text in UTF-8) and ``n_tokens``, one row for each
    row of ``docs``, repeated ones and null keys included. A null text counts as empty
    and has neither bytes nor tokens. Other columns are neither read nor returned.
    """
    spark = docs.sparkSession
    with open(model, "rb") as file:
        version = hashlib.sha256(file.read()).hexdigest()
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("ignore").parquet(cache)

    def counted() -> DataFrame:
        stored = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
        # Grouped by more than the lookup needs, so that Spark can split the rows of a common text there.
        return stored.groupBy("tokenizer", "content").agg(F.min("n_tokens").alias("n_tokens")).drop("tokenizer")

    body = F.coalesce(docs[text].cast("string"), F.lit(""))
    rows = docs.select(docs[key].alias("key"), body.alias("body"), F.unhex(F.sha2(body, 256)).alias("content"))
    # Copies within a partition are combined before texts are shuffled.
    distinct = rows.select("content", "body").distinct()
    misses = distinct.join(counted(), "content", "left_anti")
    new = misses.mapInArrow(_encoded(model), "content binary, n_tokens long")
    new.withColumn("tokenizer", F.lit(version)).write.mode("append").parquet(cache)

    sized = rows.select("key", "content", F.octet_length("body").cast("long").alias("n_bytes"))
    return sized.join(counted(), "content").select(F.col("key").alias(key), "n_bytes", "n_tokens")
