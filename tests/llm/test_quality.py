import os

from pyspark.sql import functions as F

from cohortkit.llm.quality import quality_score, train_quality_model

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string"


def test_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 0
    model = train_quality_model(docs, labels.where(~held))
    tested = docs.join(labels.where(held), "doc_id")
    counts = {(r.good, r.kept): r["count"] for r in tested.select(
        (F.expr("quality = 1 and toxic = 0")).alias("good"), (quality_score(tested, model) >= 0.5).alias("kept")).groupBy("good", "kept").count().collect()}
    assert counts[True, True] >= 0.97 * (counts[True, True] + counts.get((True, False), 0))
    assert counts[False, False] >= 0.8 * (counts[False, False] + counts.get((False, True), 0))


def test_odd_rows(spark):
    odd = spark.createDataFrame([(1, None, None, None, None, ""), (1, "", "en", "s", 0, ""), (None, "x " * 60000, "en", "s", 120000, "")], DOCS)
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 1), (None, 1, 0), (2, None, 1)], "doc_id long, quality int, toxic int")
    for docs in (odd, odd.limit(0), odd.select("doc_id", "text")):
        for given in (labels, labels.limit(0)):
            scores = [r[0] for r in docs.select(quality_score(docs, train_quality_model(docs, given))).collect()]
            assert all(0 <= s <= 1 for s in scores)
