"""Token ids in ORC files, in document order, with metadata for pruned reads.

ORC stores the ids of each stripe with integer run-length encoding and keeps
row indexes and Bloom filters on the document ids, so a lookup reads only the
row groups that can hold the document, and stripes are read in parallel. Each
row also holds its part number and the count of ids before it in that part;
a manifest of part totals, read from those small columns alone, turns them
into positions in the whole token stream.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rivulet.llm.documents import id_and_bytes, pieces, read_documents, read_vocabulary
from rivulet.session import shuffle_partitions, work_dir

CACHED_WORDS = 900_000  # a worker's cache holds at most this many words
ORC_OPTIONS = {
    "compression": "zstd",
    "orc.create.index": "true",
    "orc.row.index.stride": "10000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}
_COLUMNS = "doc_id long, part int, offset long, n_tokens long, ids array<int>"


class WordCache(dict):
    """Word between white space -> its ids as little-endian 32-bit integers, encoded once.

    The vocabulary drops white space and merges nothing across it, so words can
    be encoded apart. A word of plain Latin letters is one piece and goes
    straight to the model; punctuation after a word is looked up apart; any
    other word passes the tokenizer's whole pipeline.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        mapped = ((c, tokenizer.pre_tokenizer.pre_tokenize_str(chr(c))) for c in range(33, 0x250) if chr(c).isalpha())
        self.letters = {c: "".join(piece for piece, _ in found) for c, found in mapped}

    def __missing__(self, raw: bytes) -> bytes:
        stem = raw.rstrip(b".,;:!?|#$%&*")
        if stem != raw and stem.decode("utf-8", "replace").isalpha():
            packed = self[stem] + self[raw[len(stem):]]
        else:
            packed = np.array(self.ids_of(raw.decode("utf-8", "replace")), "<i4").tobytes()
        if len(self) < CACHED_WORDS:
            self[raw] = packed
        return packed

    def ids_of(self, word: str) -> list[int]:
        lower = word.lower()
        if lower.isalpha() and max(lower) < "\u0250":
            return [t.id for t in self.tokenizer.model.tokenize(lower.translate(self.letters))]
        return self.tokenizer.encode(word, add_special_tokens=False).ids


@lru_cache(2)
def _words(vocabulary: bytes) -> WordCache:
    return WordCache(Tokenizer.from_str(vocabulary.decode()))


def encode_text(text: bytes, vocabulary: bytes) -> np.ndarray:
    return np.frombuffer(b"".join(map(_words(vocabulary).__getitem__, text.split())), "<i4")


def write_token_store(docs: DataFrame, path: str, vocabulary: bytes, end_id: int = 1,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the ids of every whole text, ``end_id`` after each, in id order.

    Null texts hold the end id alone. Rows that repeat an id follow each other,
    in text order; null ids come first.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(vocabulary)  # one vocabulary file of a few MB

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        part, offset = TaskContext.get().partitionId(), 0
        for batch in batches:
            for doc_ids, texts in pieces(batch):
                ids = [np.append(encode_text(t, shared.value), np.int32(end_id)) for t in texts]
                counts = np.array([len(i) for i in ids])
                ends = offset + np.cumsum(counts)
                values = pa.array(np.concatenate(ids))
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends - offset), pa.int32()), values)
                yield pa.record_batch([pa.array(doc_ids, pa.int64()), pa.array([part] * len(ids), pa.int32()),
                                       pa.array(ends - counts), pa.array(counts), lists],
                                      names=["doc_id", "part", "offset", "n_tokens", "ids"])
                offset = int(ends[-1])

    (id_and_bytes(docs, id_col, text_col)
        .repartitionByRange(shuffle_partitions(spark), "doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(encode, _COLUMNS)
        .write.options(**ORC_OPTIONS).orc(path))


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids``; ``start`` counts the ids of all documents before."""
    rows = spark.read.schema(_COLUMNS).orc(path)
    totals = rows.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per part written: bounded by the number of write tasks.
    manifest = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    return rows.join(F.broadcast(manifest), "part").select(
        "doc_id", (F.col("base") + F.col("offset")).alias("start"), "n_tokens", "ids")


def checksums(stored: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of stored ids as little-endian 32-bit integers."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(3)
            values = ids.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
            bounds = ids.offsets.to_numpy()
            sums = [zlib.crc32(values[a:b]) for a, b in zip(bounds, bounds[1:])]
            yield pa.record_batch([*batch.columns[:3], pa.array(sums, pa.int64())],
                                  names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return stored.mapInArrow(check, "doc_id long, start long, n_tokens long, ids_crc32 long")


def store_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's ids to a new token store and check them from its files."""
    path = work_dir(spark, "token-store")
    write_token_store(read_documents(spark, folder), path, read_vocabulary("word_bpe_49k.json"))
    return checksums(read_token_store(spark, path))
