"""Near duplicates: documents whose sets of word shingles overlap.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold; a document's class is all it reaches over links. No link is lost,
and no step emits all pairs of a group:

1. Equal sets become one node.
2. Blocks. Hash ranges cut each set into parts. If two sets may differ in H
   shingles, at least m - H of m parts are equal in both, so linked sets share
   several signatures of non-empty parts. Each set can then do without its
   most common signatures, which shared passages cause, and still meets every
   partner under a rarer one. Sets that share a signature form blocks.
3. T-occurrence search. In a block the shingles have inverted lists. A query
   set asks for the sets that occur in at least T of its lists: the short
   lists are merged through a heap, and only what occurs there often enough is
   probed for in the long lists by binary search (DivideSkip). Sets already
   known to be connected to the query are skipped.

Blocks beyond one cell are cut into chunks: everything is searched in the first
chunk, then only sets outside the block's main class in the other chunks. So a
huge group of near copies takes a number of cells in proportion to its size.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.components import connected_components
from rivulet.llm.documents import id_and_bytes, pieces, read_documents
from rivulet.session import materialise, materialise_alone

CHUNK = 1024  # sets on either side of a cell
SPARE = 3  # signatures beyond the guaranteed ones, to do without common ones
_U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers."""
    x = (x ^ (x >> _U(32))) * _U(0xD6E8FEB86659FD93)
    x = (x ^ (x >> _U(32))) * _U(0xD6E8FEB86659FD93)
    return x ^ (x >> _U(32))


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Sorted hashes of the distinct ``width``-word shingles, A-Z lower-cased.

    Words are runs of bytes other than ASCII white space. With fewer words the
    whole sequence is one shingle; without words the set is empty.
    """
    words = text.lower().split()
    if not words:
        return np.zeros(0, _U)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), _U, len(words))
    width = min(width, len(words))
    rolled = np.full(len(words) - width + 1, width, _U)
    for i in range(width):
        rolled = mix(rolled) + hashes[i:len(words) - width + 1 + i]
    return np.unique(mix(rolled))


def linked(common: int, a: int, b: int, percent: int) -> bool:
    return 100 * common >= percent * (a + b - common)


class Parts:
    """Classes of set sizes, and for each the number of parts and the guarantee."""

    def __init__(self, percent: int, growth: float = 1.3):
        self.percent, self.growth = percent, growth
        # Smaller sets link only when equal.
        self.lower = [-(-percent // (100 - percent)) if percent < 100 else 1 << 62]
        self.differ: list[int] = []
        self.edges: list[np.ndarray] = []

    def classes(self, size: int) -> Iterator[int]:
        """Those in which a set of ``size`` can be the smaller or the larger of a pair."""
        while self.lower[-1] <= size:
            upper = max(self.lower[-1] + 1, int(self.lower[-1] * self.growth))
            differ = (upper - 1) * (100 - self.percent) // self.percent
            parts = differ + 1 + -(-differ // 12) + SPARE
            self.lower.append(upper)
            self.differ.append(differ)
            self.edges.append(np.array([(i << 64) // parts for i in range(parts)], _U))
        for k in range(len(self.differ) - 1, -1, -1):
            if size * self.percent > 100 * (self.lower[k + 1] - 1):
                return
            if self.lower[k] <= size:
                yield k

    def signatures(self, shingles: np.ndarray) -> Iterator[tuple[np.ndarray, int, int]]:
        """For each class: signatures, the class, and how many common ones can go."""
        sums = np.concatenate([np.zeros(1, _U), np.cumsum(mix(shingles + _U(1)), dtype=_U)])
        for k in self.classes(len(shingles)):
            at = np.append(np.searchsorted(shingles, self.edges[k]), len(shingles))
            place = (np.arange(len(at) - 1, dtype=_U) << _U(20)) + _U(k)
            found = mix(mix(sums[at[1:]] - sums[at[:-1]]) + mix(place))
            filled = at[1:] > at[:-1]
            # Of the parts equal in a linked pair, so many at least are not empty.
            sure = int(filled.sum()) - self.differ[k]
            yield (found[filled], k, sure - 1) if sure > 0 else (found, k, 0)


class DivideSkip:
    """Inverted lists over the shingles of a block's sets."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        shingles = np.concatenate(sets)
        owners = np.repeat(np.arange(len(sets)), self.sizes)
        order = np.lexsort((owners, shingles))
        self.shingles, self.owners = shingles[order], owners[order]

    def search(self, query: np.ndarray, percent: int, wanted: np.ndarray) -> list[int]:
        """Numbers of the ``wanted`` sets that link with ``query``."""
        least = -(-percent * len(query) // 100)  # no partner can do with fewer
        starts = np.searchsorted(self.shingles, query, "left")
        ends = np.searchsorted(self.shingles, query, "right")
        lists = sorted((self.owners[a:b] for a, b in zip(starts, ends) if b > a), key=len)
        if len(lists) < max(least, 1):
            return []
        n_long = min(int(least / (0.01 * np.log2(len(lists[-1]) + 1) + 1)), least - 1)
        short, long = lists[:len(lists) - n_long], lists[len(lists) - n_long:]
        merged = heapq.merge(*(own[wanted[own]].tolist() for own in short))
        counts = [(owner, n) for owner, same in groupby(merged) if (n := sum(1 for _ in same)) >= least - n_long]
        if not counts:
            return []
        found, common = (np.array(c) for c in zip(*counts))
        for own in long:
            at = np.searchsorted(own, found)
            common = common + (own[np.minimum(at, len(own) - 1)] == found)
        return [int(s) for s, c in zip(found, common) if linked(int(c), len(query), int(self.sizes[s]), percent)]


def link_cell(queries: list[tuple[int, np.ndarray]], indexed: list[tuple[int, np.ndarray]],
              percent: int) -> list[tuple[int, int]]:
    """Edges that connect all of a cell's sets that links connect."""
    nodes = list(dict.fromkeys([n for n, _ in indexed] + [n for n, _ in queries]))
    number = {n: i for i, n in enumerate(nodes)}
    label = np.arange(len(nodes))
    index = DivideSkip([s for _, s in indexed])
    for node, shingles in queries:
        own = number[node]
        for other in index.search(shingles, percent, label[:len(indexed)] != label[own]):
            if label[other] != label[own]:
                low, high = sorted((label[other], label[own]))
                label[label == high] = low
    return [(nodes[root], node) for node, root in zip(nodes, label) if nodes[root] != node]


def _search_cells(queries: DataFrame, indexed: DataFrame, percent: int) -> DataFrame:
    """Links between the queries and the indexed sets that meet in a cell."""

    def rows(table: pa.Table) -> list[tuple[int, np.ndarray]]:
        # A set comes more than once where the id of its document repeats.
        sets = dict(zip(table["node"].to_pylist(), table["shingles"].to_pylist()))
        return [(n, np.frombuffer(s, _U)) for n, s in sets.items()]

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        edges = link_cell(rows(asked), rows(held), percent) if asked.num_rows and held.num_rows else []
        return pa.table({"a": pa.array([a for a, _ in edges], pa.int64()),
                         "b": pa.array([b for _, b in edges], pa.int64())})

    cell = ["block", "asked", "held"]
    # Both sides stem from one table; new names tell their columns apart.
    queries, indexed = queries.toDF(*queries.columns), indexed.toDF(*indexed.columns)
    return queries.groupBy(*cell).cogroup(indexed.groupBy(*cell)).applyInArrow(search, "a long, b long")


def _upto(n: Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), n.cast("long") - 1))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document.

    ``component_id`` is the smallest id reachable over links, the document's
    own if it has none. Null texts and texts without words have no shingles and
    link with nothing; rows that repeat an id are one document. Sets are told
    apart by 64-bit hashes. The result is written, and what led to it deleted.
    """
    rows = id_and_bytes(docs, id_col, text_col)
    return materialise_alone(docs.sparkSession, "near-duplicates", lambda: _classes(rows, width, percent))


def _classes(rows: DataFrame, width: int, percent: int) -> DataFrame:

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            described = [(len(s), set_key(s)) for s in (shingle_set(t.as_py(), width) for t in batch.column(1))]
            yield pa.record_batch([batch.column(0), *(pa.array([d[i] for d in described], pa.int64()) for i in (0, 1))],
                                  names=["doc_id", "n_shingles", "node"])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = Parts(percent)
        for batch in batches:
            seen: set[int] = set()
            for _, texts in pieces(batch):
                found = [[np.zeros(0, _U)], [np.zeros(0, np.int64)], [np.zeros(0, np.int32)]]
                for text in texts:
                    shingles = shingle_set(text, width)
                    node = set_key(shingles)
                    if node is None or node in seen:
                        continue
                    seen.add(node)
                    for signatures, k, spare in parts.signatures(shingles):
                        found[0].append(signatures)
                        found[1].append(np.full(len(signatures), node, np.int64))
                        found[2].append(np.full(len(signatures), k << 16 | min(spare, 0xFFFF), np.int32))
                yield pa.record_batch([pa.array(np.concatenate(found[0]).view(np.int64)),
                                       pa.array(np.concatenate(found[1])), pa.array(np.concatenate(found[2]))],
                                      names=["signature", "node", "spare"])

    described = materialise(rows.mapInArrow(describe, "doc_id long, n_shingles long, node long"), "ngram-join")
    signed = rows.mapInArrow(sign, "signature long, node long, spare int").repartition("signature")
    # Both sides of the join read all columns, so that they share one shuffle.
    shared = signed.groupBy("signature").agg(
        F.min("node").alias("low"), F.max("node").alias("high"), F.max("spare").alias("spare")).where(
        "low < high and spare >= 0")
    meeting = materialise(signed.join(shared.select("signature"), "signature").distinct(), "ngram-join")
    # Without its most common signatures a set still meets every partner.
    common = meeting.groupBy("signature").agg(F.count(F.lit(1)).alias("sets"))
    order = Window.partitionBy("node", "spare").orderBy(F.desc("sets"), "signature")
    kept = (meeting.join(common, "signature").withColumn("place", F.row_number().over(order))
                   .where("place > spare & 65535").select("signature", "node"))
    first = kept.groupBy("signature").agg(F.min("node").alias("a"))
    blocks = connected_components(kept.join(first, "signature").select("a", F.col("node").alias("b")))

    # One document stands for each set of a block; its text gives the shingles.
    def read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for nodes, texts in pieces(batch):
                kept = [c.slice(at, len(nodes)) for c in batch.columns[2:]]
                yield pa.record_batch([pa.array(nodes, pa.int64()), *kept, pa.array(
                    [shingle_set(t, width).tobytes() for t in texts], pa.binary())],
                    names=["node", "block", "chunks", "shingles"])
                at += len(nodes)

    standing = (described.join(blocks, "node").groupBy("node", F.col("component").alias("block"))
                         .agg(F.min("doc_id").alias("doc_id")))
    chunks = F.ceil(F.count(F.lit(1)) / CHUNK).alias("chunks")
    sized = standing.join(standing.groupBy("block").agg(chunks), "block")
    sets = (rows.join(sized, "doc_id").select("node", "text", "block", "chunks")
                .mapInArrow(read_sets, "node long, block long, chunks long, shingles binary"))
    sets = materialise(sets.withColumn("chunk", F.pmod(F.xxhash64("node"), F.col("chunks"))), "ngram-join")
    columns = ["block", "asked", "held", "node", "shingles"]
    links = materialise(_search_cells(
        sets.withColumn("asked", F.col("chunk")).withColumn("held", F.lit(0).cast("long")).select(columns),
        sets.where("chunk = 0").withColumn("asked", _upto(F.col("chunks")))
            .withColumn("held", F.lit(0).cast("long")).select(columns), percent), "ngram-join")
    classes = connected_components(links)
    if not sets.where("chunks > 1").isEmpty():
        links = links.union(_search_rest(sets, classes, columns, percent))
        classes = connected_components(links)

    reached = described.join(classes, "node", "left").withColumn("class", F.coalesce("component", "node"))
    smallest = reached.where("node is not null").groupBy("class").agg(F.min("doc_id").alias("smallest"))
    return reached.join(smallest, "class", "left").select(
        "doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"))


def _search_rest(sets: DataFrame, classes: DataFrame, columns: list[str], percent: int) -> DataFrame:
    """Search the later chunks of large blocks for sets outside the main class."""
    large = sets.where("chunks > 1").join(classes, "node", "left").withColumn(
        "class", F.coalesce("component", "node"))
    main = (large.groupBy("block", "class").agg(F.count(F.lit(1)).alias("n"))
                 .groupBy("block").agg(F.max(F.struct("n", "class"))["class"].alias("main")))
    outside = large.where("chunk > 0").join(main, "block").where("class <> main")
    rounds = outside.groupBy("block").agg(F.ceil(F.count(F.lit(1)) / CHUNK).alias("rounds"))
    outside = outside.join(rounds, "block")
    queries = (outside.withColumn("asked", F.pmod(F.xxhash64("node", F.lit(1)), F.col("rounds")))
                      .withColumn("held", _upto(F.col("chunks"))).where("held > 0").select(columns))
    indexed = (large.where("chunk > 0").join(rounds, "block").withColumn("held", F.col("chunk"))
                    .withColumn("asked", _upto(F.col("rounds"))).select(columns))
    return _search_cells(queries, indexed, percent)


def set_key(shingles: np.ndarray) -> int | None:
    """A set's 64-bit hash; none for an empty set."""
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63) if len(shingles) else None


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents sharing 85 in 100 of their four-word shingles."""
    return near_duplicates(read_documents(spark, folder), width=4, percent=85)
