import corpus_pipeline


def test_stages_keep_columns_and_order(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").filter("doc_id < 200")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001).cache()
        assert docs.columns == columns, name
        assert 0.7 * before <= docs.count() <= before
    assert corpus_pipeline.STAGES[-1][1](spark, docs, sf001).select("doc_id").distinct().count() == docs.count()


def test_stages_take_odd_and_empty_tables(spark, sf001, odd_documents, no_documents):
    for docs in (odd_documents, no_documents):
        for _, stage in corpus_pipeline.STAGES:
            stage(spark, docs, sf001).count()
