import re
from collections import defaultdict

import pytest

from rivulet.llm.mixing import mix_documents, mix_sources
from tests.llm.rows import LONG, documents


def words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def shared_targets(sizes, weights=(5, 2, 1)):
    """Reshare what goes past three times a source's size until nothing does."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    target, capped = {}, set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in capped)
        open_weight = sum(weight[s] for s in sizes if s not in capped)
        target = {s: 3 * sizes[s] if s in capped else left * weight[s] / open_weight for s in sizes}
        over = {s for s in sizes if s not in capped and target[s] > 3 * sizes[s]}
        if not over:
            return target
        capped |= over


def check(rows, source_of, text_of):
    sizes, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in rows:
        assert r.size == words(text_of[r.doc_id])
        assert r.taken == r.size * r.copies and 0 <= r.copies <= 3
        source = source_of[r.doc_id]
        sizes[source] += r.size
        taken[source] += r.taken
        largest[source] = max(largest[source], r.size)
    targets = shared_targets(sizes)
    for r in rows:
        assert r.source_size == sizes[source_of[r.doc_id]]
        assert r.target == pytest.approx(targets[source_of[r.doc_id]])
    for source in sizes:
        assert abs(taken[source] - targets[source]) <= largest[source]


def test_targets_are_reshared_and_met(spark):
    texts = ["one two", "a b c d", LONG, None, "", "x y z", *["w " * 7] * 300]
    sources = ["a", "b", None, "c", "d", "B", *["b", "é", "e"] * 100]
    rows = mix_sources(documents(spark, texts, source=sources, size=sources, place=sources)).collect()
    assert len(rows) == len(texts)
    check(rows, dict(enumerate(sources)), dict(enumerate(texts)))


def test_empty_table_and_texts(spark):
    docs = documents(spark, [None, ""], source=["a", None])
    assert mix_sources(docs.limit(0)).count() == 0
    assert [(r.size, r.target, r.taken) for r in mix_sources(docs).collect()] == [(0, 0.0, 0)] * 2


def test_whole_tables_and_reruns(spark, sf, odd):
    for folder in (sf, odd):
        docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text").collect()
        rows = mix_documents(spark, folder).collect()
        assert sorted(rows) == sorted(mix_documents(spark, folder).collect())
        if len({r.doc_id for r in docs}) == len(docs):
            check(rows, {r.doc_id: r.source for r in docs}, {r.doc_id: r.text for r in docs})
