import os

import corpus_pipeline


def test_stages_filter_and_encode(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    documents = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    result = corpus_pipeline.run(spark, folder).collect()
    assert 0.5 * documents.count() < len(result) < documents.count()
    assert len({r.doc_id for r in result}) == len(result)
    assert all(r.text is not None and r.ids is not None for r in result)


def test_stages_take_odd_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    rows = [(1, None, None, None, None), (2, "", "en", "s", 0), (3, "one line of text here", "en", "s", 21), (3, "one line of text here", "en", "s", 21),
            (None, "a row without an id", None, "s", 1)]
    for docs in (spark.createDataFrame(rows, columns), spark.createDataFrame([], columns)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, docs, folder).columns == docs.columns
            stage(spark, docs, folder).collect()
    kept = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, columns), folder).collect()
    assert sorted(str(r.doc_id) for r in kept) == ["1", "3", "None"]


def test_rows_with_one_id_or_none_are_judged_singly(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    item = spark.read.parquet(os.path.join(folder, "benchmark.parquet")).where("length(text) > 100").orderBy("item_id").first().text
    rows = [(1, "the river runs past the old mill and on to the sea"), (1, "nobody at the market had ever seen such large pears"), (2, "the river runs past the old mill and on to the sea"),
            (None, "a page that has no id but is still a page of its own"), (None, item), (3, item), (3, "this page only shares its id with a leaked one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    once = corpus_pipeline.keep_one_of_each_group(spark, docs, folder)
    assert sorted(map(repr, map(tuple, once.collect()))) == sorted(map(repr, [rows[0], rows[1], rows[3], rows[5], rows[6]]))
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, folder)
    assert sorted(map(repr, map(tuple, clean.collect()))) == sorted(map(repr, [*rows[:4], rows[6]]))
