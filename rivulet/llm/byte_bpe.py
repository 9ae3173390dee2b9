"""Byte-level BPE encoding and decoding with vectorised pre-tokenisation.

The pieces that byte-pair merging works on follow the split rule

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

No regular expression runs. A batch of texts becomes one array of code points
and one of their classes, which also tell what a look at the next code points
shows. For each class a transition function maps the open piece's state to the
next state. Composing such functions is associative: the array is cut into blocks
whose functions are composed side by side, the blocks' functions give each block
its first state, and the states tell where pieces begin. The slices feed a cache of
merged pieces; their offsets stay with the ids for decoding.
"""

from __future__ import annotations

import base64
import hashlib
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from rivulet.llm.documents import id_and_bytes, pieces, read_documents, read_vocabulary

SPACE, LETTER, NUMBER, OTHER = range(4)
# Code points with the Unicode property White_Space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
               0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
CACHED_PIECES = 600_000  # a worker's cache holds at most this many pieces

_ENCODED = pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int32())), ("offsets", pa.list_(pa.int32()))])


@lru_cache(1)
def code_point_classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)),
                        np.uint8, 0x110000)
    table[WHITE_SPACE] = SPACE
    return table


# States of the open piece: closed for what follows; a run of letters, numbers, other
# characters or white space; a space that joins the next word; an apostrophe that
# began a piece; the first letter of re, ve or ll after it.
CLOSED, IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_SPACES, JOINING, QUOTED, HALF = range(8)
# Classes beyond the first four: an apostrophe; one of the letters s, t, m, d; the
# first letter of re, ve, ll; the last white space before a word, plain or not.
QUOTE, SHORT, PAIR, PLAIN_LAST, OTHER_LAST = range(4, 9)
CLASSES = 9


@lru_cache(1)
def transitions() -> tuple[np.ndarray, np.ndarray]:
    """Next state and whether a piece begins, at ``class * 8 + state``. The classes
    follow once more for the first code point of a text, which any state begins anew."""
    leads_to = {LETTER: IN_LETTERS, SHORT: IN_LETTERS, PAIR: IN_LETTERS, NUMBER: IN_NUMBERS, OTHER: IN_OTHERS,
                QUOTE: QUOTED, SPACE: IN_SPACES, PLAIN_LAST: JOINING, OTHER_LAST: CLOSED}
    begun = np.repeat(np.array([leads_to[c] for c in range(CLASSES)], np.intp), 8).reshape(CLASSES, 8)
    after, begins = begun.copy(), np.ones((CLASSES, 8), bool)
    joined = [(c, s, leads_to[c]) for c, s in (
        (LETTER, IN_LETTERS), (SHORT, IN_LETTERS), (PAIR, IN_LETTERS), (NUMBER, IN_NUMBERS), (SPACE, IN_SPACES),
        (LETTER, JOINING), (SHORT, JOINING), (PAIR, JOINING), (NUMBER, JOINING))]
    joined += [(c, s, IN_OTHERS) for c in (OTHER, QUOTE) for s in (IN_OTHERS, JOINING, QUOTED)]
    joined += [(SHORT, QUOTED, CLOSED), (PAIR, QUOTED, HALF), *((c, HALF, CLOSED) for c in (LETTER, SHORT, PAIR))]
    for kind, state, following in joined:
        after[kind, state], begins[kind, state] = following, False
    return (np.concatenate([after, np.repeat(begun[:, :1], 8, axis=1)]).ravel(),
            np.concatenate([begins, np.ones_like(begins)]).ravel())


def states_before(kinds: np.ndarray) -> np.ndarray:
    """The state in which each code point finds the open piece, by composing transition functions."""
    after, _ = transitions()
    width = int(len(kinds) ** 0.5) + 1
    blocks = -(-len(kinds) // width)
    # What pads the last block follows all code points, so its class doesn't matter.
    steps = np.ascontiguousarray(np.pad(kinds.astype(np.intp) * 8, (0, blocks * width - len(kinds)))
                                 .reshape(blocks, width).T)
    composed = np.repeat(np.arange(8)[:, None], blocks, axis=1)
    for step in steps:
        composed = after.take(step + composed)
    state, entered = CLOSED, []
    for function in composed.T.tolist():
        entered.append(state)
        state = function[state]
    states, found = np.array(entered), np.empty((width, blocks), np.uint8)
    for i, step in enumerate(steps):
        found[i] = states
        states = after.take(step + states)
    return found.T.ravel()[:len(kinds)]


def piece_starts(codes: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Ascending positions at which pieces begin in texts laid end to end."""
    n = len(codes)
    if not n:
        return np.zeros(0, np.int64)
    kinds = code_point_classes()[codes]
    first = np.zeros(n + 1, bool)
    first[text_starts] = True
    inside = np.flatnonzero(~first[1:n])  # code points with another one after them
    last = inside[(kinds[inside] == SPACE) & (kinds[inside + 1] != SPACE)]
    pair = (codes[inside] << 8) | codes[inside + 1]
    pairs = inside[np.isin(pair, [(ord(a) << 8) | ord(b) for a, b in ("re", "ve", "ll")])]
    kinds[codes == ord("'")] = QUOTE
    kinds[np.isin(codes, [ord(c) for c in "stmd"])] = SHORT
    kinds[pairs] = PAIR
    kinds[last] = np.where(codes[last] == 32, PLAIN_LAST, OTHER_LAST)
    kinds[text_starts] += CLASSES
    return np.flatnonzero(transitions()[1].take(kinds.astype(np.intp) * 8 + states_before(kinds)))


class PieceCache(dict):
    """Piece -> ids; a miss merges the piece's bytes by rank."""

    def __init__(self, merge):
        self.merge = merge

    def __missing__(self, piece: str) -> tuple[int, ...]:
        ids = tuple(self.merge(piece))
        if len(self) < CACHED_PIECES:
            self[piece] = ids
        return ids


@lru_cache(2)
def _coder(ranks: bytes) -> tuple[PieceCache, list[bytes]]:
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    vocabulary = [b""] * (max(table.values()) + 1)
    for token, rank in table.items():
        vocabulary[rank] = token
    # The pattern takes each piece whole, so that only merging is left to do.
    merges = tiktoken.Encoding("pieces", pat_str=r"(?s:.)+", mergeable_ranks=table, special_tokens={})
    return PieceCache(merges.encode_ordinary), vocabulary


def encode_texts(texts: list[bytes], ranks: bytes) -> Iterator[tuple[list[int], np.ndarray]]:
    """For each text its ids, and for each piece the index of its first id."""
    cache, _ = _coder(ranks)
    strings = [t.decode("utf-8", "replace") for t in texts]
    whole = "".join(strings)
    codes = np.frombuffer(whole.encode("utf-32-le"), np.uint32)
    ends = np.cumsum([len(s) for s in strings])
    text_starts = np.concatenate([[0], ends[:-1]])
    starts = piece_starts(codes, text_starts[text_starts < len(codes)])
    bounds = np.append(starts, len(codes)).tolist()
    slices = [whole[a:b] for a, b in zip(bounds, bounds[1:])]
    cuts = np.searchsorted(starts, np.append(text_starts, len(codes))).tolist()
    for a, b in zip(cuts, cuts[1:]):
        merged = list(map(cache.__getitem__, slices[a:b]))
        offsets = np.cumsum([0, *map(len, merged)])[:-1]
        yield list(chain.from_iterable(merged)), offsets


def decode_ids(ids: list[int], ranks: bytes) -> bytes:
    return b"".join(map(_coder(ranks)[1].__getitem__, ids))


def encode_documents(docs: DataFrame, ranks: bytes, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``doc_id, ids, offsets``: token ids and the index of each piece's first id.

    A null or empty text has no ids. Rows that repeat give repeated results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # one vocabulary file of a few MB

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_ids, texts in pieces(batch):
                ids, offsets = zip(*encode_texts(texts, shared.value))
                yield pa.record_batch([pa.array(doc_ids, pa.int64()), pa.array(ids, pa.list_(pa.int32())),
                                       pa.array(offsets, pa.list_(pa.int32()))], schema=_ENCODED)

    return id_and_bytes(docs, id_col, text_col).mapInArrow(
        encode, "doc_id long, ids array<int>, offsets array<int>")


def encoding_digests(docs: DataFrame, ranks: bytes, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Encode, decode again, and return digests of the ids and of the bytes.

    ``doc_id, n_tokens, ids_sha256, decoded_sha256``; the ids are hashed as
    little-endian unsigned 32-bit integers where they are made, so that only
    digests leave the task.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_ids, texts in pieces(batch):
                rows = [(len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                         hashlib.sha256(decode_ids(ids, shared.value)).hexdigest())
                        for ids, _ in encode_texts(texts, shared.value)]
                yield pa.record_batch([pa.array(doc_ids, pa.int64()), *map(pa.array, zip(*rows))],
                                      names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return id_and_bytes(docs, id_col, text_col).mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encode_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document under the multilingual vocabulary."""
    return encoding_digests(read_documents(spark, folder), read_vocabulary("byte_bpe_multi_50k.tiktoken"))
