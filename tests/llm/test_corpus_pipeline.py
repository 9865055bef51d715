"""The corpus pipeline on a small test folder: each stage keeps what it should."""

import os

import corpus_pipeline
from kassenwerk.sources.tables import read_table


def test_stages_keep_the_columns_and_clean_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = read_table(spark, folder, "documents")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder).cache()
        assert kept.columns == columns
        assert 0.5 * docs.count() < kept.count() <= docs.count(), name
        docs = kept
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert pieces.select("doc_id").distinct().count() == docs.count()
