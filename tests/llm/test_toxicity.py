from rivulet.llm.toxicity import fit_severity, score_severity
from tests.llm.rows import LONG, documents


def test_held_out_labels(spark, sf):
    folder = sf.replace("sf0.01", "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = fit_severity(docs, labels.where("doc_id % 4 <> 0"))
    rows = score_severity(docs.where("doc_id % 4 = 0"), model).join(labels.select("doc_id", "toxic").withColumnRenamed(
        "toxic", "label"), "doc_id").collect()
    caught = sum(r.toxic for r in rows if r.label)
    assert caught >= 0.85 * sum(r.label for r in rows)
    assert sum(r.toxic for r in rows if not r.label) <= 0.02 * len(rows)
    assert all(0 <= r.severity <= 3 and (r.grade > 0) == r.toxic for r in rows)


def test_odd_rows_and_no_toxic_labels(spark):
    docs = documents(spark, [None, "", LONG], toxic=[1, 1, 1])
    labels = spark.createDataFrame([(0, 0), (1, None)], "doc_id long, toxic int")
    model = fit_severity(docs, labels)
    assert [r.toxic for r in score_severity(docs, model).collect()] == [False] * 3
    assert score_severity(docs.limit(0), model).count() == 0
