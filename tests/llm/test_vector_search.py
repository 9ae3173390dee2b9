import numpy as np
from pyspark.sql import functions as F

from rivulet.llm import vector_search
from rivulet.llm.vector_search import nearest_embeddings, top_k


def expected(rows, wanted, k=10):
    rows = [(i, np.floor(1024 * np.array(v, float)).astype(int)) for i, v in rows
            if v and all(x is not None and np.isfinite(x) for x in v)]
    out = set()
    for q, query in rows:
        if wanted(q):
            best = sorted((-int(query @ v), i) for i, v in rows if i != q and len(v) == len(query))[:k]
            out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    return out


def test_odd_vectors_ties_and_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 3)
    monkeypatch.setattr(vector_search, "CANDIDATE_BLOCK", 20)
    rng = np.random.default_rng(4)
    rows = [(i, rng.integers(-2, 3, 6).astype(float).tolist()) for i in range(90)]
    rows += [(90, None), (91, []), (92, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (93, [float("nan")] * 6), (94, [float("inf")] * 6),
             (95, [1.0, 2.0]), (100, [2.0, 1.0])]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, id int")
    found = top_k(table, F.col("vec_id") % 10 == 0, k=4)
    assert {tuple(r) for r in found.collect()} == expected(rows, lambda i: i % 10 == 0, 4)
    assert top_k(table.limit(0), F.lit(True)).count() == 0


def test_whole_table(spark, sf):
    rows = [tuple(r)[:2] for r in spark.read.parquet(f"{sf}/embeddings.parquet").select("vec_id", "embedding").collect()]
    assert {tuple(r) for r in nearest_embeddings(spark, sf).collect()} == expected(rows, lambda i: i % 100 == 0)
