import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, sf_small):
    before = spark.read.parquet(f"{sf_small}/documents.parquet")
    after = corpus_pipeline.run(spark, sf_small)
    assert after.columns == [*before.columns, "copies"]
    assert 0.5 * before.count() < after.count() <= before.count()
    assert after.select("doc_id").distinct().count() == after.count()
