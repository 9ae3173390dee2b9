import base64
import hashlib
import random

import numpy as np
import tiktoken

from rivulet.llm.byte_bpe import (CLASSES, decode_ids, encode_corpus, encode_documents, encode_texts,
                                    states_before, transitions)
from rivulet.llm.documents import read_vocabulary
from tests.llm.rows import LONG, documents

RULE = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = read_vocabulary("byte_bpe_multi_50k.tiktoken")
PLAIN = tiktoken.Encoding("plain", pat_str=RULE, special_tokens={}, mergeable_ranks={
    base64.b64decode(a): int(b) for a, b in map(bytes.split, RANKS.splitlines())})


def test_ids_equal_the_regular_expression_path():
    rng = random.Random(2)
    parts = ["'", "s", "'re", "'ll", "ve", " ", "  ", "\n", "\t", " ", "　", "a", "É", "7", "½", "!", "_",
             "漢字", "é", "😀", "\x1c", " ", "'S", "d'", "\r\n", "r", "e", "l", "'v"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(4000)] + ["", LONG]
    encoded = encode_texts([t.encode() for t in texts], RANKS)
    for text, (ids, offsets) in zip(texts, encoded, strict=True):
        assert ids == PLAIN.encode_ordinary(text), repr(text)
        assert decode_ids(ids, RANKS) == text.encode()
        bounds = [*offsets.tolist(), len(ids)]
        assert b"".join(decode_ids(ids[a:b], RANKS) for a, b in zip(bounds, bounds[1:])) == text.encode()


def test_states_don_t_depend_on_how_blocks_are_cut():
    rng = np.random.default_rng(6)
    after, _ = transitions()
    for n in (1, 2, 3, 50, 1000):
        kinds = rng.integers(0, CLASSES, n).astype(np.uint8)
        state, expected = 0, []
        for kind in kinds.tolist():
            expected.append(state)
            state = int(after[kind * 8 + state])
        assert states_before(kinds).tolist() == expected


def test_odd_rows(spark):
    docs = documents(spark, [None, "", "it's", "it's"], ids=[1, 2, 3, 4], offsets=["x"] * 4)
    rows = {r.doc_id: r.ids for r in encode_documents(docs, RANKS).collect()}
    assert rows == {0: [], 1: [], 2: PLAIN.encode_ordinary("it's"), 3: PLAIN.encode_ordinary("it's")}
    assert encode_documents(docs.limit(0), RANKS).count() == 0


def test_whole_tables(spark, sf, odd):
    for folder in (sf, odd):
        docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
        wanted = set()
        for doc_id, text in docs:
            ids = PLAIN.encode_ordinary(text or "")
            wanted.add((doc_id, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                        hashlib.sha256((text or "").encode()).hexdigest()))
        assert {tuple(r) for r in encode_corpus(spark, folder).collect()} == wanted
