"""The pipeline's stages on the smallest tables."""

import corpus_pipeline


def test_stages_keep_clean_documents_and_columns(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, small), "stage")
        assert docs.columns == columns, name
        assert 0 < docs.count() <= before, name
        before = docs.count()
    encoded = corpus_pipeline.encode(spark, docs, small)
    assert encoded.count() == before and encoded.filter("not restored").count() == 0


def test_one_document_of_each_group_stays(spark, small):
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(1, text, "en", "s", 1), (1, text, "en", "s", 1), (2, text + " more", "en", "s", 1), (3, "other", "en", "s", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    assert sorted(r.doc_id for r in corpus_pipeline.keep_one_of_each(spark, docs, small).collect()) == [1, 3]
