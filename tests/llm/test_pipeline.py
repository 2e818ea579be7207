import corpus_pipeline


def test_stages_clean_the_odd_documents(spark, odd_dir):
    before = spark.read.parquet(f"{odd_dir}/documents.parquet")
    out = corpus_pipeline.run(spark, odd_dir)
    assert out.columns == [*before.columns, "pieces"]
    ids = [r.doc_id for r in out.select("doc_id").collect()]
    assert len(set(ids)) == len(ids) and 0.6 * before.count() < len(ids) < before.count()


def test_boilerplate_goes_from_texts_with_more_common_lines_than_own_ones(spark, odd_dir):
    rows = [(k, f"Home\nAbout us\n{k} is told of in this paragraph, which no other document has\nImprint") for k in range(10)]
    docs = spark.createDataFrame([(*r, 90) for r in rows], "doc_id long, text string, n_chars long")
    out = corpus_pipeline.drop_boilerplate(spark, docs, odd_dir).collect()
    assert {r.text for r in out} == {text.split("\n")[2] for _, text in rows}


def test_stages_take_repeated_missing_and_no_rows(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").limit(60)
    text = docs.filter("n_chars > 400").first().text
    more = spark.createDataFrame([(None, text + " one more word here", None, None, None), (5000, None, "en", "s", 0), (5000, None, "en", "s", 0)], docs.schema)
    docs = docs.union(docs).union(more)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, odd_dir)
        assert out.columns == docs.columns and out.count() > 10
        assert stage(spark, docs.limit(0), odd_dir).count() == 0
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, odd_dir)
    assert kept.groupBy("doc_id").count().filter("count > 1").count() == 0
