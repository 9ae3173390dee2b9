"""Long repeated passages, found in suffix arrays around shared anchors.

Every byte covered by a string of ``length`` bytes that also starts anywhere
else is marked. The corpus is too large for one suffix array, so strings are
dealt by an anchor inside them: of all k-grams in a string the one with the
smallest hash. Equal strings have equal anchors, and neighbouring strings
mostly share theirs, so a document becomes a few stretches, each with one anchor.

* A stretch that occurs twice as a whole is repeated as a whole; counting its
  hash settles it without moving text.
* Distinct stretches with one anchor may share a part. Their suffixes from the
  anchor on are sorted, and a stack scan over the common prefixes of neighbours
  walks the tree of common-prefix intervals. Each interval's members are told
  apart by what stands left of the anchor: where they differ the repeat is
  maximal, and all members that share enough of it are occurrences.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.documents import id_and_bytes, pieces, read_documents
from rivulet.llm.exact_dedup import common_prefix
from rivulet.llm.ngram_join import mix
from rivulet.session import materialise

ANCHOR = 64  # bytes of an anchor's k-gram
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_U = np.uint64
_PLACE_BITS = 24


@lru_cache(2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    factors = np.array([[_BASE], [pow(_BASE, -1, 1 << 64)]], _U).repeat(n + 1, axis=1)
    factors[:, 0] = 1
    return tuple(np.cumprod(factors, axis=1, dtype=_U))


class RollingHash:
    """64-bit hashes of any substring from one pass over a text."""

    def __init__(self, text: bytes):
        size = 1 << max(len(text), 1 << 16).bit_length()
        powers, self.inverse = _powers(size)
        data = np.frombuffer(text, np.uint8).astype(_U) + _U(1)
        self.sums = np.concatenate([np.zeros(1, _U), np.cumsum(data * powers[:len(text)], dtype=_U)])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbours, from running minima of blocks in both directions."""
    n = len(values) - width + 1
    padded = np.pad(values, (0, -len(values) % width), constant_values=np.iinfo(values.dtype).max).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def stretches(text: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, stretch hash, start, anchor position and end of a text's stretches.

    A stretch holds the strings of ``length`` bytes that have the same anchor.
    """
    if len(text) < length:
        return tuple(np.zeros(0, t) for t in (_U, _U, np.int64, np.int64, np.int64))
    hashes = RollingHash(text)
    at = np.arange(len(text) - ANCHOR + 1)
    grams = hashes.of(at, at + ANCHOR)
    low = _U((1 << _PLACE_BITS) - 1)
    anchors = _sliding_minimum((grams & ~low) | (at.astype(_U) & low), length - ANCHOR + 1)
    start = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
    end = np.append(start[1:], len(anchors)) - 1 + length
    # The place bits count from the last multiple of their range before the start, or the next.
    place = (start & ~int(low)) | (anchors[start] & low).astype(np.int64)
    place += np.where(place < start, int(low) + 1, 0)
    return grams[place], hashes.of(start, end), start, place, end


def interval_tree(common: list[int]) -> Iterator[tuple[int, int, int]]:
    """Common-prefix intervals ``(prefix, first, last)`` of sorted suffixes, inner ones first.

    ``common[i]`` is the common prefix of suffixes i and i + 1.
    """
    stack: list[tuple[int, int]] = []
    for i, prefix in enumerate([*common, -1]):
        first = i
        while stack and stack[-1][0] > prefix:
            top, first = stack.pop()
            yield top, first, i
        if prefix >= 0 and (not stack or stack[-1][0] < prefix):
            stack.append((prefix, first))


def repeats(members: list[tuple[bytes, bytes]], length: int) -> Iterator[tuple[int, int, int]]:
    """``(member, left, right)`` for parts of stretches that recur in another one.

    A member is what stands left of the anchor, reversed, and the suffix from
    the anchor on; members come sorted by suffix. ``left`` and ``right`` count the
    bytes of a maximal repeat on either side of the anchor's start.
    """
    common = [common_prefix(a[1], b[1]) for a, b in zip(members, members[1:])]
    for right, first, last in interval_tree(common):
        least = length - right
        inside = sorted((m for m in range(first, last + 1) if len(members[m][0]) >= least), key=lambda m: members[m][0])
        shared = [common_prefix(members[a][0], members[b][0]) for a, b in zip(inside, inside[1:])]
        for m, before, after in zip(inside, [-1, *shared], [*shared, -1]):
            left = max(before, after)
            if left >= max(least, 0):
                yield m, left, right


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[list[int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return [(a, b) for a, b in merged]


def repeated_spans(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, start, end``: byte ranges covered by repeated strings; they may overlap.

    Strings never cross documents. Ids are expected to be unique, or their rows
    exact repeats, which then count as places of their own. Null and short
    texts have no strings.
    """
    rows = id_and_bytes(docs, id_col, text_col)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_ids, texts in pieces(batch):
                found = [stretches(t, length) for t in texts]
                columns = [np.concatenate(c) for c in zip(*found)]
                owners = [d for d, f in zip(doc_ids, found) for _ in range(len(f[0]))]
                yield pa.record_batch([pa.array(owners, pa.int64()), *(pa.array(c.view(np.int64)) for c in columns[:2]),
                                       *(pa.array(c.astype(np.int32)) for c in columns[2:])],
                                      names=["doc_id", "anchor", "stretch", "start", "place", "end"])

    cuts = materialise(rows.mapInArrow(
        cut, "doc_id long, anchor long, stretch long, start int, place int, end int"), "substring-dedup")
    distinct = cuts.groupBy("anchor", "stretch").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc_id", "start", "place", "end")).alias("at"))
    distinct = materialise(distinct, "substring-dedup")
    whole = cuts.join(distinct.where("copies > 1").select("anchor", "stretch"), ["anchor", "stretch"], "left_semi")
    several = distinct.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.min("copies").alias("least")).where(
        "n > 1 and least = 1").select("anchor")
    needed = (distinct.join(several, "anchor").select("at.*", "anchor", "copies").groupBy("doc_id")
                      .agg(F.collect_list(F.struct("anchor", "start", "place", "end", "copies")).alias("parts")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, parts in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                text = text.as_py()
                out = [(p["anchor"], text[p["start"]:p["place"]][::-1], text[p["place"]:p["end"]], doc_id, p["place"],
                        p["copies"]) for p in parts.as_py()]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), (
                    pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.int32(), pa.int64()))],
                    names=["anchor", "before", "suffix", "doc_id", "place", "copies"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        spans: list[tuple[int, int, int]] = []
        for _, group in groupby(members, key=lambda row: row[0]):
            held = list(group)
            # What recurs as a whole is marked already and only serves as a partner.
            spans += {(held[m][3], held[m][4] - left, held[m][4] + right)
                      for m, left, right in repeats([row[1:3] for row in held], length) if held[m][5] == 1}
            if len(spans) > 50_000:
                yield span_batch(spans)
                spans = []
        yield span_batch(spans)

    def span_batch(spans: list[tuple[int, int, int]]) -> pa.RecordBatch:
        return pa.record_batch([pa.array([s[i] for s in spans], t) for i, t in enumerate((pa.int64(), pa.int32(), pa.int32()))],
                               names=["doc_id", "start", "end"])

    parts = rows.join(needed, "doc_id").mapInArrow(
        read, "anchor long, before binary, suffix binary, doc_id long, place int, copies long")
    partial = parts.repartition("anchor").sortWithinPartitions("anchor", "suffix").mapInArrow(
        scan, "doc_id long, start int, end int")
    return whole.select("doc_id", "start", "end").union(partial)


def remove_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` after removing all repeated strings.

    Null and empty texts have 0 bytes and the digest of nothing. An empty table
    gives no rows.
    """
    spans = repeated_spans(docs, length, id_col, text_col).groupBy("doc_id").agg(
        F.collect_set(F.struct("start", "end")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text, found in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                text, kept, at = text.as_py(), hashlib.sha256(), 0
                merged = merge_spans([(s["start"], s["end"]) for s in found.as_py() or []])
                for start, end in merged:
                    kept.update(text[at:start])
                    at = end
                kept.update(text[at:])
                out.append((doc_id, len(text), sum(b - a for a, b in merged), len(merged), kept.hexdigest()))
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), [pa.int64()] * 4 + [pa.string()])],
                                  names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return id_and_bytes(docs, id_col, text_col).join(spans, "doc_id", "left").mapInArrow(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 400 bytes or more that recur anywhere."""
    return remove_repeats(read_documents(spark, folder))
