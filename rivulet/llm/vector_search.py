"""Exact top-k search by inner product with multi-resolution segment bounds.

A vector cut into segments has a mean and a deviation in each. For segments of
length l these bound the distance of two vectors from below:

    |q - x|^2 >= sum l * ((mean_q - mean_x)^2 + (dev_q - dev_x)^2)

and, as |x|^2 is the sum of l * (mean_x^2 + dev_x^2), their inner product from
above by the sum of l * (mean_q * mean_x + dev_q * dev_x). Bounds with few
segments are cheap; candidates that pass go on to more segments, and only
survivors of the finest level are scored exactly.

Queries and candidates meet in cells of a grid, both sides in blocks of a fixed
size, so a cell's memory doesn't grow with the tables.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.sources.tables import read_table

SCALE = 1024  # components are floor(SCALE * x)
SEGMENTS = (4, 16, 32)  # coarse to fine
QUERY_BLOCK, CANDIDATE_BLOCK = 4096, 16384
_FOUND = "query_id long, vec_id long, score long"


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each segment, weighted so that products of rows are bounds."""
    length = -(-vectors.shape[1] // segments)
    padded = np.pad(vectors, ((0, 0), (0, segments * length - vectors.shape[1])))
    parts = padded.reshape(len(vectors), segments, length)
    return np.hstack([parts.mean(axis=2), parts.std(axis=2)]) * math.sqrt(length)


def exact_scores(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Integer inner products; beyond double precision in whole Python numbers."""
    if not len(vectors) or np.abs(vectors).max() * np.abs(query).max() * len(query) < 2**53:
        return (vectors @ query).astype(np.int64)
    large = [sum(int(a) * int(b) for a, b in zip(row, query)) for row in vectors]
    return np.array([min(max(s, -2**63), 2**63 - 1) for s in large], np.int64)


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                 k: int) -> list[tuple[int, int, int]]:
    """Each query's ``k`` best of a block by score, then smaller id, leaving out its own row."""
    levels = [(segment_statistics(queries, s), segment_statistics(vectors, s)) for s in SEGMENTS]
    slack = 1e-9 * np.linalg.norm(queries, axis=1) * np.linalg.norm(vectors, axis=1).max(initial=0) + 1e-6
    found = []
    for i, query in enumerate(queries):
        left = np.flatnonzero(ids != query_ids[i])
        least = -np.inf
        for own, others in levels:
            bound = others[left] @ own[i]
            if len(left) > k:
                # The k most promising rows give a score that the others have to reach.
                first = left[np.argpartition(-bound, k - 1)[:k]]
                least = max(least, exact_scores(vectors[first], query).min() - slack[i])
                left = left[bound >= least]
        scores = exact_scores(vectors[left], query)
        best = np.lexsort((ids[left], -scores))[:k]
        found += [(int(query_ids[i]), int(ids[left[b]]), int(scores[b])) for b in best]
    return found


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    vectors = table.column("vector").combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return table.column("id").to_numpy(), np.floor(SCALE * values).reshape(table.num_rows, -1)


def top_k(embeddings: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id",
          vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best rows for each query row.

    Fewer rows than ``k`` are all returned; equal scores go to the smaller id.
    Rows without an id, and vectors that are null, empty, or hold a null or
    non-finite component take no part; vectors of different lengths never meet.
    An id that repeats is searched for once and never finds itself.
    """
    vector = F.col(vector_col)
    usable = F.col(id_col).isNotNull() & (F.size(vector) > 0) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = embeddings.where(usable).select(F.col(id_col).cast("bigint").alias("id"), vector.alias("vector"),
                                           F.size(vector).alias("length"), is_query.alias("is_query"))
    sizes = rows.agg(F.count(F.lit(1)).alias("n"), F.count_if("is_query").alias("queries")).first()
    across, down = -(-sizes.n // CANDIDATE_BLOCK) or 1, -(-sizes.queries // QUERY_BLOCK) or 1

    def grid(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        # Each row has one block on its own side and meets all blocks of the other.
        return df.select("id", "vector", "length", F.pmod(F.xxhash64("id"), F.lit(own_blocks)).alias(own),
                         F.explode(F.expr(f"sequence(0L, {other_blocks - 1}L)")).alias(other))

    asked = grid(rows.where("is_query").dropDuplicates(["id"]), "down", down, "across", across)
    others = grid(rows, "across", across, "down", down)

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found = []
        if queries.num_rows and candidates.num_rows:
            found = search_block(*_matrix(queries), *_matrix(candidates), k)
        return pa.table([pa.array(c, pa.int64()) for c in (zip(*found) if found else ([], [], []))],
                        names=["query_id", "vec_id", "score"])

    cell = ["across", "down", "length"]
    found = asked.groupBy(*cell).cogroup(others.groupBy(*cell)).applyInArrow(search, _FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    return top_k(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
