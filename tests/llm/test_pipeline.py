"""The corpus pipeline from documents to packed sequences."""

from corpus_pipeline import STAGES, run
from reachkit.llm.storage import stored


def test_stages_keep_columns_and_rows_that_pass(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, odd), name)
        assert docs.columns == columns
    assert 0 < docs.count() < before
    assert run(spark, odd).select("doc_id").distinct().count() == docs.count()
