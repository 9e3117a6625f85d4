import pytest

from marketlake.llm.quality import document_quality, good_documents, quality_scores


def test_held_out_accuracy(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    scores = document_quality(spark, root)
    assert scores.columns == ["doc_id", "held_out", "score", "predicted"]
    rows = scores.join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").where("held_out").collect()
    for label in (0, 1):
        own = [r for r in rows if r.quality == label]
        assert sum(r.predicted == label for r in own) >= 0.97 * len(own)


@pytest.fixture
def docs(spark):
    rows = [(1, "Plain words, in a plain line."), (2, None), (3, ""), (None, "some text"), (1, "twice"), (4, "A!! " * 5000)]
    return spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS score", "2 AS statistics")


def test_odd_rows_and_few_labels(spark, docs):
    labels = spark.createDataFrame([(1, 1), (4, 0), (5, 1), (None, 1), (2, None)], "doc_id long, good int")
    for known in (labels, labels.limit(0), labels.where("good = 1")):
        scores = quality_scores(docs, known).collect()
        assert len(scores) == 6 and all(0 <= r.score <= 1 for r in scores)
    assert good_documents(docs, labels).columns == docs.columns
    assert good_documents(docs, labels.limit(0)).count() == 6
    assert quality_scores(docs.limit(0), labels).count() == 0
