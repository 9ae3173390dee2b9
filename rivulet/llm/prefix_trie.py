"""Conversations as a prefix trie: what a cache of shared beginnings would save.

Every distinct sequence of first turns is a node. A turn becomes an id, made of
its role and text, and a conversation a row of positional id columns, on which
one ROLLUP aggregates the prefixes of all lengths together; ``grouping_id`` tells
their lengths. Longer conversations go on in further blocks of columns. Such a
block belongs to the node that its conversation reached before it, which a hash
over the earlier turns and their positions names, so all blocks take part in the
same ROLLUP, whatever the longest conversation.

Subtrees need no walk: a node's members are all conversations below it, so what
they add up to is a sum over members. For that each node is owned by its smallest
member. A first ROLLUP finds owners, and a second one sums over members what each
conversation's own nodes hold.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.mixing import word_count
from rivulet.operators.numbering import number_rows
from rivulet.session import materialise
from rivulet.sources.tables import read_table

BLOCK = 8  # turns
STRETCH = 4096  # blocks scanned together, so that a huge conversation spreads over tasks
_TURNS = [f"t{i}" for i in range(1, BLOCK + 1)]
_NODE = ["node_a", "node_b", "depth"]  # names a node: two hashes and the number of turns


def place_hash(turn: Column, place: Column, seed: str) -> Column:
    """Hash of a turn at its place; a prefix is named by the XOR of those of its turns."""
    return F.xxhash64(F.lit(seed), place.cast("bigint"), turn["id"])


def turn_blocks(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """A row for each conversation and block of turns: ids by position, and what came before."""
    text = [F.coalesce(F.col(c), F.lit("")) for c in ("role", "text")]
    ids = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), "turn",
        # The length keeps a role apart from the text after it.
        F.unhex(F.md5(F.concat(F.length(text[0]).cast("string"), F.lit(":"), *text))).alias("id"),
        word_count(F.col("text")).alias("words"))
    placed = number_rows(ids, ["conv_id", F.asc_nulls_first("turn"), "id"])
    whole = placed.groupBy("conv_id").agg(F.min("row_no").alias("first"), F.count(F.lit(1)).alias("turns"),
                                          F.sum("words").alias("words_in_all"))
    placed = placed.join(whole, "conv_id").withColumn("place", F.col("row_no") - F.col("first"))
    turn = F.struct("id", "words")
    blocks = placed.groupBy("conv_id", "turns", "words_in_all", F.floor(F.col("place") / BLOCK).alias("block")).agg(
        *[F.max(F.when(F.col("place") % BLOCK == i, turn)).alias(t) for i, t in enumerate(_TURNS)],
        *[F.bit_xor(place_hash(turn, F.col("place"), seed)).alias(f"own_{seed}") for seed in "ab"],
        F.sum("words").alias("own_words"))
    if conversations is not None:
        silent = (conversations.select(F.col("conv_id").cast("bigint").alias("conv_id")).where("conv_id is not null")
                               .distinct().join(whole, "conv_id", "left_anti"))
        blocks = blocks.unionByName(silent.select(
            "conv_id", *[F.lit(0).cast("bigint").alias(c) for c in ("turns", "words_in_all", "block", "own_a", "own_b",
                                                                   "own_words")]), allowMissingColumns=True)
    # What precedes a block: first in its stretch of blocks, then in earlier stretches.
    sums = {"node_a": (F.bit_xor, "own_a"), "node_b": (F.bit_xor, "own_b"), "words_before": (F.sum, "own_words")}
    blocks = blocks.withColumn("stretch", F.floor(F.col("block") / STRETCH))
    inside = Window.partitionBy("conv_id", "stretch").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (blocks.groupBy("conv_id", "stretch").agg(*[f(c).alias(n) for n, (f, c) in sums.items()])
                     .select("conv_id", "stretch", *[f(n).over(across).alias(f"past_{n}") for n, (f, _) in sums.items()])
                     .where("stretch > 0"))
    blocks = blocks.select("*", *[f(c).over(inside).alias(n) for n, (f, c) in sums.items()]).join(
        earlier, ["conv_id", "stretch"], "left")
    zero = F.lit(0).cast("bigint")
    here, past = ({n: F.coalesce(F.col(p + n), zero) for n in sums} for p in ("", "past_"))
    return blocks.select(
        "conv_id", "turns", "words_in_all", "block", "own_a", "own_b", *_TURNS,
        *[here[n].bitwiseXOR(past[n]).alias(n) for n in ("node_a", "node_b")],
        (here["words_before"] + past["words_before"]).alias("words_before"))


def hash_at(first: Column, seed: str) -> Callable[[Column, Column], Column]:
    """Hashes the turns of an array whose first one stands at place ``first``."""
    return lambda turn, place: place_hash(turn, first + place, seed)


def roll_up(blocks: DataFrame, sums: str) -> DataFrame:
    """All prefixes of the rows of ``blocks`` with their aggregates ``sums``: one row
    per node, with the node's name, its parent's, and the words of its turns."""
    ids = ", ".join(_TURNS)
    rolled = blocks.sparkSession.sql(f"""
        SELECT block, node_a, node_b, words_before, {ids},
               CAST({BLOCK} - bit_count(grouping_id()) AS INT) AS filled, {sums}
        FROM {{blocks}}
        GROUP BY block, node_a, node_b, words_before, ROLLUP ({ids})
        """, blocks=blocks)
    # Conversations that end before a position have no prefix there; what a later
    # block starts from is the last node of the block before.
    turns = F.array(*_TURNS)
    last = F.get(turns, F.col("filled") - 1)
    rolled = rolled.where((F.col("filled") == 0) & (F.col("block") == 0) | last.isNotNull())
    before = F.slice(turns, F.lit(1), F.greatest(F.col("filled") - 1, F.lit(0)))
    first = F.col("block") * BLOCK
    parent, own = [], []
    for seed in "ab":
        hashes = F.transform(before, hash_at(first, seed))
        above = F.aggregate(hashes, F.col(f"node_{seed}"), lambda a, b: a.bitwiseXOR(b))
        last_hash = F.when(last.isNotNull(), place_hash(last, first + F.col("filled") - 1, seed)).otherwise(0)
        parent.append(above.alias(f"parent_{seed}"))
        own.append(above.bitwiseXOR(last_hash).alias(f"node_{seed}"))
    above = F.aggregate(before, F.col("words_before"), lambda total, turn: total + turn["words"])
    kept = [c for c in rolled.columns if c not in ("block", *_NODE, "words_before", "filled", *_TURNS)]
    return rolled.select(*own, (first + F.col("filled")).alias("depth"), *parent,
                         F.coalesce(last["words"], F.lit(0)).alias("words"), above.alias("words_above"), *kept)


def end_digests(blocks: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each node.

    A digest reads its ids in order, so one task reads those of a node, but it
    keeps only the digest's state and the ids of a batch.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state, done = None, None, []
        for batch in batches:
            for conv_id, *node in zip(*(c.to_pylist() for c in batch.columns)):
                if node == key:
                    state.update(b",%d" % conv_id)
                    continue
                if key:
                    done.append((*key, state.hexdigest()))
                key, state = node, hashlib.sha256(b"%d" % conv_id)
            if done:
                yield rows(done)
                done = []
        if key:
            yield rows([(*key, state.hexdigest())])

    def rows(done: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c) for c in zip(*done)], names=[*_NODE, "ends_sha256"])

    last = F.floor(F.greatest(F.col("turns") - 1, F.lit(0)) / BLOCK)
    ends = blocks.where(F.col("block") == last).select(
        "conv_id", *[F.col(n).bitwiseXOR(F.col(own)).alias(n) for n, own in zip(_NODE, ("own_a", "own_b"))],
        F.col("turns").alias("depth"))
    return ends.repartition(*_NODE).sortWithinPartitions(*_NODE, "conv_id").mapInArrow(
        digest, "node_a long, node_b long, depth long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie over ``turns`` (``conv_id, turn, role, text``).

    A node is known by its smallest member ``conv_id`` and its ``depth``. Further
    columns: ``parent_conv_id`` (null for the root), ``n_convs`` members,
    ``n_children``, ``n_leaves`` below it or itself, ``saved_tokens`` (words that
    members of its subtree repeat), and ``ends_sha256`` over the ascending,
    comma-joined ids of the conversations that end there.

    Turns are taken by ``turn``, null first; those of equal ``turn`` in an order
    that depends on their content alone. Null roles and texts are empty; turns
    without ``conv_id`` are left out. ``conversations`` may name conversations
    without turns, which are members of the root. Without any conversation there
    is no node. Turns are told apart by 128-bit hashes.
    """
    blocks = materialise(turn_blocks(turns, conversations), "trie-blocks")
    nodes = materialise(roll_up(blocks, "min(conv_id) AS conv_id"), "trie-nodes")
    parents = [F.col("parent_a").alias("node_a"), F.col("parent_b").alias("node_b"),
               (F.col("depth") - 1).alias("depth")]
    children = nodes.where("depth > 0").groupBy(*parents).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = materialise(nodes.join(children, _NODE, "left").withColumn(
        "n_children", F.coalesce("n_children", F.lit(0).cast("bigint"))), "trie-nodes")

    # What each conversation owns: the words of its own nodes, and at most one leaf.
    owned = nodes.groupBy("conv_id").agg(
        F.sum("words").alias("own_words"), F.max((F.col("n_children") == 0).cast("bigint")).alias("leaf"))
    zero = F.lit(0).cast("bigint")
    members = blocks.join(owned, "conv_id", "left").withColumns(
        {"own_words": F.coalesce("own_words", zero), "leaf": F.coalesce("leaf", zero)})
    sums = roll_up(members, """
        count(*) AS n_convs, sum(leaf) AS n_leaves, sum(words_in_all) AS all_words, sum(own_words) AS all_own,
        min(struct(conv_id, words_in_all - own_words AS shared)) AS owner""")
    # Below a node each member repeats its remaining words, and each node is counted once.
    # The owner's own nodes above this one are not below it.
    saved = (F.col("all_words") - F.col("n_convs") * F.col("words_above") - F.col("all_own")
             - F.col("owner.shared") + F.col("words_above"))
    above = nodes.select(F.col("node_a").alias("parent_a"), F.col("node_b").alias("parent_b"),
                         (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.select(*_NODE, "parent_a", "parent_b", "conv_id", "n_children")
                 .join(sums.select(*_NODE, "n_convs", "n_leaves", saved.alias("saved_tokens")), _NODE)
                 .join(end_digests(blocks), _NODE, "left")
                 .join(above, ["parent_a", "parent_b", "depth"], "left")
                 .select("conv_id", F.col("depth").cast("bigint").alias("depth"), "parent_conv_id", "n_convs", "n_children",
                         "n_leaves", "saved_tokens",
                         F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))


def read_conversations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "conversations")
