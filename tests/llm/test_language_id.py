import os

from pyspark.sql import functions as F

from cohortkit.llm.language_id import predict_language, train_language_model

SCHEMA = "doc_id long, text string, lang string, score string"


def test_held_out_accuracy(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = predict_language(docs.where(held), train_language_model(docs.where(~held))).join(docs, "doc_id").where("lang is not null")
    assert found.where("lang_pred = lang").count() >= 0.97 * found.count()


def test_unseen_words_odd_texts_and_ties(spark):
    train = [(1, "the thing with the ring", "en", ""), (2, "der ding mit dem ring", "de", ""), (3, None, "fr", ""), (4, "le la les", None, "")]
    model = train_language_model(spark.createDataFrame(train, SCHEMA))
    assert model.languages == ["de", "en"]
    odd = [(1, "thething withe", None, "x"), (2, None, "en", "x"), (3, "12 % ½ _", "en", "x"), (4, "", "en", "x"), (5, "漢字", None, "x"), (5, "dem " * 50000, None, "x")]
    found = [(r.doc_id, r.lang_pred) for r in predict_language(spark.createDataFrame(odd, SCHEMA), model).collect()]
    assert sorted(found) == [(1, "en"), (2, "und"), (3, "und"), (4, "und"), (5, "de"), (5, "de")]


def test_small_languages_keep_their_words(spark):
    large = [(i, " ".join(f"{a}{b}" for a in "bcdfg" for b in "aeiou"), "big", "") for i in range(50)]
    model = train_language_model(spark.createDataFrame([*large, (99, "zy zy wy", "small", "")], SCHEMA), words=2, grams=5)
    assert {"zy", "wy"} < set(model.words) and len(model.words) == 4


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    model = train_language_model(none)
    assert predict_language(none, model).count() == 0
    assert predict_language(spark.createDataFrame([(1, "word", "en", "")], SCHEMA), model).first().lang_pred == "und"
