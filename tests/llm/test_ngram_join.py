import random

from rivulet.llm import ngram_join
from rivulet.llm.ngram_join import near_duplicates
from tests.llm.rows import LONG, documents


def expected(texts, width, percent):
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        n = min(width, len(words))
        sets.append({tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set())
    smallest = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b in range(a):
                if x and sets[b] and 100 * len(x & sets[b]) >= percent * len(x | sets[b]):
                    smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    return [(i, len(s), c) for i, (s, c) in enumerate(zip(sets, smallest))]


def test_classes_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "CHUNK", 8)  # so that blocks have several chunks
    rng = random.Random(3)
    base = [rng.choices([f"w{i}" for i in range(60)], k=n) for n in (12, 40, 90)]
    texts = [None, "", "one", "ONE", "one two", LONG, LONG.upper()]
    for words in base * 16:
        words = list(words)
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = rng.choice("xyz")
        texts.append(" ".join(words))
    docs = documents(spark, texts, node=[1] * len(texts), block=["x"] * len(texts))
    for width, percent in ((4, 85), (5, 80)):
        rows = sorted(tuple(r) for r in near_duplicates(docs, width, percent).collect())
        assert rows == expected(texts, width, percent)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_repeated_ids_are_one_document(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(1, text), (1, text), (1, text), (5, text + " x"), (5, text + " x"), (9, "other words than those above")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(1, 1)] * 3 + [(5, 1)] * 2 + [(9, 9)]
