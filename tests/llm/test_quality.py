import zlib

from tablewright.llm import quality


def test_held_out_labels_are_predicted(spark, sf001):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    rows = quality.quality_of_documents(spark, sf001).collect()
    assert len(rows) == spark.read.parquet(f"{sf001}/documents.parquet").count()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows)
    tested = [r.predicted == labels[r.doc_id] for r in rows if r.held_out and r.doc_id in labels]
    assert len(tested) > 50 and sum(tested) >= 0.93 * len(tested)


def test_samples_are_never_empty(spark):
    ids = spark.range(3_000_000)
    assert quality.sample(ids, 2).count() == 2
    assert quality.sample(ids, 500).collect() == quality.sample(ids.repartition(5), 500).collect()
    assert quality.sample(ids.limit(3), 5).count() == 3


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 9), (1, None, 9), (None, "", 9), (3, "word " * 50_000, 9), (4, "a", 9)],
                                 "doc_id long, text string, Score int")
    labels = spark.createDataFrame([(1, 1), (3, 0), (4, 1), (4, None), (None, 1)], "doc_id long, quality int")
    usable = ~quality.is_held_out()
    model = quality.learn_quality(docs, labels, usable)
    scored = quality.score_texts(docs, model)
    assert scored.columns == ["doc_id", "text", "score"]
    assert [0 <= r.score <= 1 for r in scored.collect()] == [True] * 5
    assert quality.learn_quality(docs, labels.limit(0), usable) is None
    assert {r.score for r in quality.score_texts(docs, None).collect()} == {0.5}
    assert quality.score_texts(docs.limit(0), model).count() == 0
