import hashlib
import random
from collections import defaultdict

from rivulet.llm.exact_dedup import RadixTrie, deduplicate_documents, equal_text_groups
from tests.llm.rows import LONG, documents


def lower_ascii(text):
    return (text or "").encode().lower()


def expected(rows, best):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[lower_ascii(text)].append(doc_id)
    return {(d, best(groups[lower_ascii(t)]), len(groups[lower_ascii(t)]), d == best(groups[lower_ascii(t)]),
             hashlib.sha256(lower_ascii(t)).hexdigest()) for d, t in rows}


def test_trie_holds_exactly_the_inserted_strings():
    rng = random.Random(5)
    words = [bytes(rng.choice(b"ab") for _ in range(rng.randrange(12))) for _ in range(500)]
    trie, best = RadixTrie(min), {}
    for i, word in enumerate(words):
        trie.insert(word, i)
        best.setdefault(word, i)
    assert {(w, owner, n) for w, owner, n in trie.terminals()} == {(w, best[w], words.count(w)) for w in best}


def test_groups_of_odd_rows(spark):
    texts = ["Same", "sAME", None, "", LONG, LONG.upper(), "É", "é", "same ", "x\x00y", None]
    docs = documents(spark, texts, owner=list(range(11)), copies=["c"] * 11)
    for keep, best in (("smallest", min), ("largest", max)):
        rows = equal_text_groups(docs, keep=keep).collect()
        assert {tuple(r) for r in rows} == expected(list(enumerate(texts)), best)


def test_empty_table_and_null_ids(spark):
    docs = documents(spark, ["a"])
    assert equal_text_groups(docs.limit(0)).count() == 0
    null_id = spark.createDataFrame([(None, "a"), (3, "a"), (3, "a")], "doc_id bigint, text string")
    assert sorted((r.doc_id or -1, r.keep_id, r.group_size, r.kept) for r in equal_text_groups(null_id).collect()) == [
        (-1, 3, 3, False), (3, 3, 3, True), (3, 3, 3, True)]


def test_whole_tables(spark, sf, odd):
    for folder in (sf, odd):
        rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
        assert {tuple(r) for r in deduplicate_documents(spark, folder).collect()} == expected(rows, max)
