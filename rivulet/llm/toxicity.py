"""Toxicity severity by cumulative-link ordinal regression on words.

Severity has ordered grades: 0 for a document labelled clean; a labelled toxic
one is graded 1, 2 or 3 by how large a share of its words are markers, words
common in toxic documents than in clean ones. The model scores a text
once, as a weighted sum over its words, and compares that one score with an
ascending threshold for each grade:

    P(grade > k) = sigmoid(score - threshold_k)

The grades share all weights, and the sum of these probabilities is the
expected severity. Features are words and, as many words of a family share a
stem, the beginnings of longer words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.documents import id_and_bytes, pieces, read_documents
from rivulet.sources.tables import read_table

GRADES = 4
_WORD = re.compile(r"[^\W\d_]+")


def features_of(text: bytes) -> list[str]:
    """The lower-cased words of a text, and the first five letters of longer ones, marked by a dash."""
    words = _WORD.findall(text.decode("utf-8", "replace").lower())
    return words + [word[:5] + "-" for word in words if len(word) > 5]


@dataclass(frozen=True)
class SeverityModel:
    weights: dict[str, float]
    thresholds: np.ndarray
    cutoff: float = 0.5  # P(grade > 0) from which a document counts as toxic

    def exceedance(self, text: bytes) -> np.ndarray:
        """P(grade > k) for k = 0, 1, 2."""
        counts = Counter(filter(self.weights.__contains__, features_of(text)))
        score = sum(self.weights[w] * (1 + np.log(n)) for w, n in counts.items())
        return 1 / (1 + np.exp(np.clip(self.thresholds - score, -50, 50)))


def fit_ordinal(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, grades: np.ndarray, n_columns: int,
                penalty: float = 2e-5, steps: int = 400, rate: float = 0.1) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ascending thresholds of a sparse matrix's rows by likelihood.

    Thresholds are a first value and positive gaps.
    """
    above = grades[:, None] > np.arange(GRADES - 1)
    at = np.concatenate([np.zeros(n_columns), [1.0], np.zeros(GRADES - 2)])
    mean, square = np.zeros_like(at), np.zeros_like(at)
    for step in range(1, steps + 1):
        weights, gaps = at[:n_columns], np.exp(at[n_columns + 1:])
        thresholds = at[n_columns] + np.concatenate([[0], np.cumsum(gaps)])
        score = np.bincount(rows, weights[columns] * values, len(grades))
        error = (1 / (1 + np.exp(np.clip(thresholds - score[:, None], -50, 50))) - above) / len(grades)
        by_threshold = -error.sum(axis=0)
        slope = np.concatenate([np.bincount(columns, error.sum(axis=1)[rows] * values, n_columns) + penalty * weights,
                                [by_threshold.sum()], np.cumsum(by_threshold[:0:-1])[::-1] * gaps])
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        at -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return at[:n_columns], at[n_columns] + np.concatenate([[0], np.cumsum(np.exp(at[n_columns + 1:]))])


def fit_severity(docs: DataFrame, labels: DataFrame, sample_docs: int = 20000, features: int = 500) -> SeverityModel:
    """Learn from about ``sample_docs`` labelled documents, drawn by a hash of the id.

    ``docs`` has ``doc_id, text``, ``labels`` has ``doc_id, toxic``. The
    ``features`` words whose share of documents differs most surely between
    toxic and clean ones are used, by three standard errors and in five
    documents at least. Without any toxic document every severity is 0.
    """
    known = labels.where(F.col("toxic").isNotNull()).select(F.col("doc_id").alias("id"), F.col("toxic").cast("int"))
    share = sample_docs / max(known.count(), 1)

    def drawn(rows: DataFrame, id_col: str) -> DataFrame:
        return rows.where(F.pmod(F.xxhash64(id_col, F.lit("sample")), F.lit(1 << 20)) < share * (1 << 20))

    # The sample's ids are bounded by sample_docs, so they go to the texts.
    rows = drawn(id_and_bytes(docs), "doc_id").join(
        F.broadcast(drawn(known, "id")), F.col("doc_id") == F.col("id")).select("toxic", "text")

    def document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for toxic, texts in pieces(batch):
                seen = Counter((word, t) for t, text in zip(toxic, texts) for word in {"", *features_of(text)})
                yield pa.record_batch([pa.array([w for w, _ in seen]), pa.array([t for _, t in seen], pa.int32()),
                                       pa.array(list(seen.values()))], names=["word", "toxic", "n"])

    counts = rows.mapInArrow(document_counts, "word string, toxic int, n long").groupBy("word").agg(
        F.sum(F.when(F.col("toxic") > 0, F.col("n")).otherwise(0)).alias("bad"),
        F.sum(F.when(F.col("toxic") > 0, 0).otherwise(F.col("n"))).alias("good"))
    every = counts.where("word = ''").first()  # each document counts once under the empty word
    if every is None or not every.bad or not every.good:
        return SeverityModel({}, np.full(GRADES - 1, 50.0))
    in_bad, in_good = (F.col("bad") + 0.5) / (every.bad + 1), (F.col("good") + 0.5) / (every.good + 1)
    error = F.sqrt(1 / (F.col("bad") + 0.5) + 1 / (F.col("good") + 0.5))
    chosen = (counts.where("word <> '' and bad + good >= 5")
                    .select("word", F.log(in_bad / in_good).alias("lift"), error.alias("error"))
                    .where(F.abs(F.col("lift")) > 3 * F.col("error"))
                    .orderBy(F.desc(F.abs(F.col("lift")) / F.col("error")), "word").limit(features).collect())
    index = {r.word: i for i, r in enumerate(chosen)}
    markers = {r.word for r in chosen if r.lift - 2 * r.error > np.log(4)}

    def sparse_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for toxic, texts in pieces(batch):
                found = [Counter(filter(index.__contains__, features_of(t))) for t in texts]
                yield pa.record_batch([
                    pa.array(toxic, pa.int32()), pa.array([[index[w] for w in c] for c in found], pa.list_(pa.int32())),
                    pa.array([list(map(float, c.values())) for c in found], pa.list_(pa.float64())),
                    pa.array([float(sum(n for w, n in c.items() if w in markers)) for c in found], pa.float64())],
                    names=["toxic", "columns", "counts", "marked"])

    data = rows.mapInArrow(sparse_rows, "toxic int, columns array<int>, counts array<double>, marked double").toPandas()
    toxic, marked = data.toxic.to_numpy() > 0, data.marked.to_numpy()
    cuts = np.quantile(marked[toxic], [1 / 3, 2 / 3])
    grades = np.where(toxic, 1 + np.searchsorted(cuts, marked), 0)
    rows_at = np.repeat(np.arange(len(data)), data["columns"].map(len))
    columns = np.concatenate([*data["columns"], []]).astype(int)
    values = 1 + np.log(np.concatenate([*data["counts"], []]))
    weights, thresholds = fit_ordinal(rows_at, columns, values, grades, len(index))
    score = np.bincount(rows_at, weights[columns] * values, len(data))
    return SeverityModel(dict(zip(index, weights.tolist())), thresholds,
                         best_cutoff(1 / (1 + np.exp(np.clip(thresholds[0] - score, -50, 50))), toxic))


def best_cutoff(probability: np.ndarray, toxic: np.ndarray) -> float:
    """The cutoff of the best F1 measure, halfway to the next lower probability."""
    order = np.argsort(-probability, kind="stable")
    p, hits = probability[order], np.cumsum(toxic[order])
    f1 = 2 * hits / (np.arange(1, len(p) + 1) + hits[-1])
    f1[:-1][p[:-1] == p[1:]] = 0  # equal probabilities can't be parted
    best = int(f1.argmax())
    return float((p[best] + (p[best + 1] if best + 1 < len(p) else 0)) / 2)


def score_severity(docs: DataFrame, model: SeverityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, severity, grade, toxic`` for every whole text.

    ``severity`` is the expected grade. ``toxic`` says that a grade above 0 is
    as likely as the model's cutoff asks; ``grade`` is then at least 1, and
    higher if that is more likely than not. Null and empty texts score as texts
    without known words.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_ids, texts in pieces(batch):
                above = np.array([model.exceedance(t) for t in texts])
                toxic = above[:, 0] >= model.cutoff
                grade = np.where(toxic, np.maximum((above > 0.5).sum(axis=1), 1), 0)
                yield pa.record_batch([pa.array(doc_ids, pa.int64()), pa.array(above.sum(axis=1)),
                                       pa.array(grade.astype(np.int32)), pa.array(toxic)],
                                      names=["doc_id", "severity", "grade", "toxic"])

    return id_and_bytes(docs, id_col, text_col).mapInArrow(
        score, "doc_id long, severity double, grade int, toxic boolean")


def grade_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of every document, learnt from the labelled ones."""
    docs = read_documents(spark, folder)
    return score_severity(docs, fit_severity(docs, read_table(spark, folder, "labels")))
