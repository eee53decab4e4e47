"""The corpus pipeline over the landed documents."""

import corpus_pipeline


def test_stages_keep_the_documents_table(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    given = documents
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, given, sf001).cache()
        assert kept.schema.names == documents.schema.names and 0 < kept.count() <= given.count()
        given = kept
    ids = {r.doc_id for r in given.select("doc_id").collect()}
    assert len(ids) == given.count()
