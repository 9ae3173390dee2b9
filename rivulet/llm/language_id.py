"""Language identification with a bit-sliced Bloom filter of byte n-grams.

Every language has a set of typical 4-byte n-grams. The sets share one Bloom
filter whose cells are bitmasks, one bit for each language: looking an n-gram
up gathers its cells and ANDs them, which answers for up to 64 languages at once.
A cell has as many masks as the languages need.
Each language's hits are counted over the whole text, what its share of full
cells would give by chance is taken off, and the rest is divided by the share
of its own texts that its n-grams cover. The largest count decides.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.documents import id_and_bytes, pieces, read_documents

UNDETERMINED = "und"
MASK_BITS = 64
CELL_BITS = 18
SHORT_SIZES = range(3, 11)  # texts of 8 to 1,024 bytes, as binary logarithms
MULTIPLIERS = (0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35)  # odd constants, one hash each
BLANK = 0x20202020  # the n-gram without a letter


class _Letters(dict):
    """Code points of letters and their marks as they are, all others as blanks."""

    def __missing__(self, point: int) -> int:
        self[point] = point if unicodedata.category(chr(point))[0] in "LM" else 32
        return self[point]


_LETTERS = _Letters()


def ngrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All 4-byte n-grams of the lower-cased texts end to end, and where each text's begin and end.

    What is not a letter separates words, and one blank stands for any run of
    it. So each n-gram of a text with letters holds a part of one; ``BLANK`` is
    found only between texts and in texts without letters.
    """
    words = [t.decode("utf-8", "replace").lower().translate(_LETTERS).encode().split() for t in texts]
    plain = [b" " + b" ".join(w) + b"   " for w in words]
    whole = b"".join(plain)
    grams = np.ndarray(len(whole) - 3, "<u4", whole, strides=(1,)).copy()
    ends = np.cumsum([len(p) for p in plain])
    starts = ends - [len(p) for p in plain]
    return grams, np.stack([starts, ends - 3], axis=1)


def has_letters(texts: list[bytes]) -> list[bool]:
    return [any(map(str.isalpha, t.decode("utf-8", "replace"))) for t in texts]


def cells(grams: np.ndarray) -> list[np.ndarray]:
    return [(grams * np.uint32(m)) >> np.uint32(32 - CELL_BITS) for m in MULTIPLIERS]


@dataclass(frozen=True)
class LanguageFilter:
    languages: list[str]  # most frequent first
    masks: list[np.ndarray]  # for each 64 languages: cell -> bit l set if an n-gram of the l-th falls there
    chance: np.ndarray  # per language, the share of unknown n-grams that hit
    cover: np.ndarray  # per language, the share of its n-grams in the filter

    @staticmethod
    def build(sets: pd.DataFrame, languages: list[str]) -> LanguageFilter:
        """``sets`` has ``lang, gram, share``: the n-grams of each language and their frequency in it."""
        own = dict(list(sets.groupby("lang")))
        masks, chance, cover = [], np.zeros(len(languages)), np.ones(len(languages))
        for first in range(0, len(languages), MASK_BITS):
            some = languages[first:first + MASK_BITS]
            width = next(t for t in (np.uint8, np.uint16, np.uint32, np.uint64) if len(some) <= np.iinfo(t).bits)
            mask = np.zeros(1 << CELL_BITS, width)
            for bit, language in enumerate(some):
                grams = own.get(language, sets[:0])
                for cell in cells(grams.gram.to_numpy(np.uint32)):
                    mask[cell] |= width(1 << bit)
                full = np.count_nonzero(mask & width(1 << bit)) / len(mask)
                chance[first + bit], cover[first + bit] = full ** len(MULTIPLIERS), max(grams.share.sum(), 1e-9)
            masks.append(mask)
        return LanguageFilter(languages, masks, chance, cover)

    def known(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Known n-grams of each text by language, as a typical text would have them, and all its n-grams."""
        grams, bounds = ngrams(texts)
        at = cells(grams)
        total = bounds[:, 1] - bounds[:, 0]
        counts = np.empty((len(texts), len(self.languages)))
        for language in range(len(self.languages)):
            part, bit = divmod(language, MASK_BITS)
            if bit == 0:
                found = np.bitwise_and.reduce([self.masks[part][c] for c in at])
            hit = (found >> found.dtype.type(bit)) & found.dtype.type(1)
            hits = np.add.reduceat(hit, bounds.ravel()[:-1], dtype=np.int64)[::2]
            real = (hits - total * self.chance[language]) / (1 - self.chance[language])
            counts[:, language] = np.maximum(real, 0) / self.cover[language]
        return counts, total

    def predict(self, texts: list[bytes]) -> tuple[list[str], list[float]]:
        counts, _ = self.known(texts)
        best = counts.argmax(axis=1)
        score = counts[np.arange(len(texts)), best] / np.maximum(counts.sum(axis=1), 1e-9)
        lettered = has_letters(texts)
        return ([self.languages[b] if ok else UNDETERMINED for b, ok in zip(best, lettered)],
                [float(s) if ok else 0.0 for s, ok in zip(score, lettered)])


def held_out(doc_id: Column) -> Column:
    """A third of all documents, by a checksum of the id, is never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit_languages(docs: DataFrame, sample_docs: int = 4000, set_size: int = 6000, id_col: str = "doc_id",
                  text_col: str = "text", lang_col: str = "lang") -> LanguageFilter:
    """Learn from about ``sample_docs`` labelled documents of each language.

    The sample is drawn by a hash of the id among documents that are not held
    out; a language with fewer gives all. Of each language's ``set_size`` most
    frequent n-grams those stay that are at least half as frequent in it as in
    any other.
    """
    labelled = docs.where(docs[lang_col].isNotNull() & docs[text_col].isNotNull() & ~held_out(docs[id_col]))
    sizes = (labelled.groupBy(F.col(lang_col).alias("lang")).agg(F.count(F.lit(1)).alias("n"))
                     .orderBy(F.desc("n"), "lang").collect())
    languages = [r.lang for r in sizes]
    if not languages:
        return LanguageFilter([UNDETERMINED], [np.zeros(1 << CELL_BITS, np.uint8)], np.zeros(1), np.ones(1))
    share = F.create_map(*[F.lit(v) for r in sizes for v in (r.lang, sample_docs / r.n)])[docs[lang_col]]
    draw = F.pmod(F.xxhash64(docs[id_col], F.lit("sample")), F.lit(1 << 20)) / (1 << 20)
    sample = labelled.where(draw < share).select(docs[lang_col].alias("lang"),
                                                 docs[text_col].cast("binary").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for langs, texts in pieces(batch):
                for language in set(langs):
                    grams, _ = ngrams([t for k, t in zip(langs, texts) if k == language])
                    values, counts = np.unique(grams[grams != BLANK], return_counts=True)
                    yield pa.record_batch([pa.array([language] * len(values)), pa.array(values.astype(np.int64)),
                                           pa.array(counts)], names=["lang", "gram", "n"])

    counted = (sample.mapInArrow(count, "lang string, gram long, n long")
                     .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("lang"))
    shares = counted.select("lang", "gram", share.alias("share"))
    top = shares.withColumn("most", F.max("share").over(Window.partitionBy("gram"))).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("share"), "gram")))
    sets = top.where((F.col("rank") <= set_size) & (F.col("share") * 2 >= F.col("most")))
    return LanguageFilter.build(sets.select("lang", "gram", "share").toPandas(), languages)


def identify(docs: DataFrame, model: LanguageFilter, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` for every whole text.

    ``und`` with score 0 for a null text or one without letters. A text whose
    n-grams are all unknown gets the most frequent language and score 0. Ties
    go to the more frequent language.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_ids, texts in pieces(batch):
                yield pa.record_batch([pa.array(doc_ids, pa.int64()), *map(pa.array, model.predict(texts))],
                                      names=["doc_id", "lang_pred", "score"])

    return id_and_bytes(docs, id_col, text_col).mapInArrow(
        predict, "doc_id long, lang_pred string, score double").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def fit_least_shares(docs: DataFrame, model: LanguageFilter, lost: float = 0.001, id_col: str = "doc_id",
                     text_col: str = "text", lang_col: str = "lang") -> np.ndarray:
    """The share of n-grams that the best language must cover, by the binary logarithm of their number.

    It is set on the labelled documents that are held out, so that about
    ``lost`` of them fall below it. Short texts vary more: their shares are
    measured on the beginnings of the same documents, and they never need more
    than whole documents do. Without such documents every share will do.
    """
    labelled = docs.where(docs[lang_col].isNotNull() & held_out(docs[id_col]))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in pieces(batch):
                texts = [t for t, ok in zip(texts, has_letters(texts)) if ok]
                for size in (0, *SHORT_SIZES):
                    cut = [t[:1 << size] for t in texts if len(t) > 1 << size] if size else texts
                    if cut:
                        counts, total = model.known(cut)
                        yield pa.record_batch([pa.array([size] * len(cut), pa.int32()),
                                               pa.array(counts.max(axis=1) / total)], names=["size", "share"])

    least = dict(id_and_bytes(labelled, id_col, text_col).mapInArrow(measure, "size int, share double")
                 .groupBy("size").agg(F.percentile_approx("share", lost, 100_000)).collect())
    whole = least.get(0, 0.0)
    return np.array([min(whole, least.get(max(size, SHORT_SIZES[0]), whole)) for size in range(64)])


def keep_identified(docs: DataFrame, model: LanguageFilter, least: np.ndarray | None = None,
                    text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns as they are, whose text is in a known language.

    Texts without letters go, and those of whose n-grams the best language
    covers less than ``least`` asks of their length; by default it asks for none.
    """
    at = docs.columns.index(text_col)
    least = np.zeros(64) if least is None else least

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(at).cast(pa.binary()).fill_null(b"")
            kept = []
            for _, run in pieces(pa.record_batch([pa.nulls(len(texts)), texts], names=["i", "t"])):
                counts, total = model.known(run)
                enough = counts.max(axis=1) / total >= least[np.log2(total).astype(int)]
                kept.extend(enough & has_letters(run))
            yield batch.filter(pa.array(kept, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def identify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from the labelled two thirds."""
    docs = read_documents(spark, folder)
    return identify(docs, fit_languages(docs))
