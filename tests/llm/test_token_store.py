import zlib

import numpy as np
from tokenizers import Tokenizer

from rivulet.llm.documents import read_vocabulary, vocabulary_path
from rivulet.llm.token_store import encode_text, read_token_store, store_corpus, write_token_store
from tests.llm.rows import LONG, documents

VOCABULARY = read_vocabulary("word_bpe_49k.json")
PLAIN = Tokenizer.from_file(vocabulary_path("word_bpe_49k.json"))


def plain_ids(text):
    return PLAIN.encode(text or "", add_special_tokens=False).ids


def test_words_encode_as_the_whole_text():
    texts = ["", "  ", "It's 1990s, isn't it?", "ÉCOLE école école ΑΣ ας İstanbul", "a b\x1cc　d",
             "x<|endoftext|> y <|startoftext|>", "stop... go!' 'tis don't' $$$ end$$$", "漢字かな😀", "ßẞ ŉ ª º ǅ", LONG]
    for text in texts:
        assert encode_text(text.encode(), VOCABULARY).tolist() == plain_ids(text), text[:50]


def test_store_round_trip(spark, tmp_path):
    texts = [None, "", "b a", "b a", LONG]
    docs = documents(spark, texts, part=[1] * 5, ids=["x"] * 5)
    write_token_store(docs, str(tmp_path / "store"), VOCABULARY, end_id=1)
    rows = read_token_store(spark, str(tmp_path / "store")).orderBy("doc_id").collect()
    assert [r.ids for r in rows] == [[*plain_ids(t), 1] for t in texts]
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[:-1].tolist()


def test_empty_store(spark, tmp_path):
    write_token_store(documents(spark, ["a"]).limit(0), str(tmp_path / "store"), VOCABULARY)
    assert read_token_store(spark, str(tmp_path / "store")).count() == 0


def test_whole_tables(spark, sf, odd):
    for folder in (sf, odd):
        docs = sorted((r.doc_id, r.text or "") for r in
                      spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect())
        rows = sorted(tuple(r) for r in store_corpus(spark, folder).collect())
        start = 0
        for (doc_id, text), row in zip(docs, rows, strict=True):
            ids = [*plain_ids(text), 1]
            assert row == (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
            start += len(ids)
