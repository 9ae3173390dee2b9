"""Exact duplicates: equal texts found in compressed radix tries.

Texts are dealt by length and a short content hash. Within one such key the
full byte strings are inserted into a radix trie whose terminal nodes hold the
identifier that owns the text and the number of its copies, so equality is
decided on the bytes themselves. Three steps keep memory and traffic bounded:

* each Arrow batch is reduced in a trie of its own before the shuffle, so a
  text repeated in a third of all rows sends one row per batch;
* after the shuffle Spark sorts rows by key (spilling as it must) and only the
  subtree of the current key is in memory;
* documents are joined to terminals by length and SHA-256; only texts with
  copies take part, and adaptive execution splits a hot text.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.documents import id_and_bytes, read_documents

_TERMINALS = pa.schema([("n_bytes", pa.int64()), ("crc", pa.int64()), ("text", pa.binary()),
                        ("owner", pa.int64()), ("copies", pa.int64())])
_OWNERS = pa.schema([("n_bytes", pa.int64()), ("digest", pa.binary()),
                     ("owner", pa.int64()), ("copies", pa.int64())])
_KEYS = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("digest", pa.binary())])


def common_prefix(a: bytes, b: bytes) -> int:
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while low + 1 < high:
        mid = (low + high) // 2
        if a[low:mid] == b[low:mid]:
            low = mid
        else:
            high = mid
    return low if a[low:high] != b[low:high] else high


class RadixTrie:
    """Byte strings with compressed edges; a node is [edge, children, owner, copies]."""

    def __init__(self, better: Callable[[int, int], int]):
        self.better = better
        self.root = [b"", {}, None, 0]

    def insert(self, text: bytes, owner: int | None, copies: int = 1) -> None:
        node, at = self.root, 0
        while at < len(text):
            child = node[1].get(text[at])
            if child is None:
                child = node[1][text[at]] = [text[at:], {}, None, 0]
                at = len(text)
            elif text.startswith(child[0], at):
                at += len(child[0])
            else:
                same = common_prefix(child[0], text[at:at + len(child[0])])
                upper = [child[0][:same], {child[0][same]: child}, None, 0]
                child[0] = child[0][same:]
                node[1][text[at]] = child = upper
                at += same
            node = child
        if node[2] is None or owner is None:
            node[2] = owner if node[2] is None else node[2]
        else:
            node[2] = self.better(node[2], owner)
        node[3] += copies

    def terminals(self) -> Iterator[tuple[bytes, int | None, int]]:
        stack = [(self.root, b"")]
        while stack:
            (edge, children, owner, copies), before = stack.pop()
            text = before + edge
            if copies:
                yield text, owner, copies
            stack.extend((child, text) for child in children.values())


def equal_text_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      keep: str = "smallest") -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when identical after lower-casing A-Z. ``keep`` names the
    copy that stays: the one with the ``smallest`` or ``largest`` id. A null
    text counts as empty. A row repeated with its id counts in ``group_size``
    and shares the decision on that id; a null id never owns a text that has
    another copy. An empty table gives no rows.
    """
    better = {"smallest": min, "largest": max}[keep]

    def reduce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trie = RadixTrie(better)
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                trie.insert(text.as_py().lower(), doc_id)
            yield from _batched(((len(text), zlib.crc32(text), text, owner, copies)
                                 for text, owner, copies in trie.terminals()), _TERMINALS)

    def merge_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def owners():
            trie, key = RadixTrie(better), None
            for batch in batches:
                for n_bytes, crc, text, owner, copies in zip(*(c.to_pylist() for c in batch.columns)):
                    if (n_bytes, crc) != key:
                        yield from trie.terminals()
                        trie, key = RadixTrie(better), (n_bytes, crc)
                    trie.insert(text, owner, copies)
            yield from trie.terminals()

        yield from _batched(((len(text), hashlib.sha256(text).digest(), owner, copies)
                             for text, owner, copies in owners() if copies > 1), _OWNERS)

    def key_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            yield pa.record_batch([batch.column(0), pa.array([len(t.as_py()) for t in texts], pa.int64()),
                                   pa.array([hashlib.sha256(t.as_py().lower()).digest() for t in texts],
                                            pa.binary())], schema=_KEYS)

    rows = id_and_bytes(docs, id_col, text_col)
    owners = (rows.mapInArrow(reduce_batches, "n_bytes long, crc long, text binary, owner long, copies long")
                  .repartition("n_bytes", "crc").sortWithinPartitions("n_bytes", "crc")
                  .mapInArrow(merge_subtrees, "n_bytes long, digest binary, owner long, copies long"))
    keyed = rows.mapInArrow(key_rows, "doc_id long, n_bytes long, digest binary")
    joined = keyed.join(owners, ["n_bytes", "digest"], "left")
    keep_id = F.coalesce("owner", "doc_id")
    return joined.select("doc_id", keep_id.alias("keep_id"),
                         F.coalesce("copies", F.lit(1)).cast("bigint").alias("group_size"),
                         F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
                         F.lower(F.hex("digest")).alias("text_sha256"))


def _batched(rows: Iterator[tuple], schema: pa.Schema, most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of about ``most_bytes`` of their binary values."""
    out, held = [], 0
    for row in rows:
        out.append(row)
        held += 64 + sum(len(v) for v in row if isinstance(v, bytes))
        if held > most_bytes:
            yield _to_batch(out, schema)
            out, held = [], 0
    if out:
        yield _to_batch(out, schema)


def _to_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def deduplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Copies of every document's text; of equal texts the latest row stays."""
    return equal_text_groups(read_documents(spark, folder), keep="largest")
