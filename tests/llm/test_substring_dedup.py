import hashlib
import random
from collections import Counter

from rivulet.llm.substring_dedup import remove_repeated_passages, remove_repeats
from tests.llm.rows import LONG, documents


def expected(texts, length):
    """Mark every byte of every string that occurs more than once, one by one."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(hash(t[i:i + length]) for t in data for i in range(len(t) - length + 1))
    out = []
    for text in data:
        until, removed, spans, kept = 0, 0, 0, bytearray()
        inside = False
        for i in range(len(text)):
            if i + length <= len(text) and seen[hash(text[i:i + length])] > 1:
                until = i + length
            gone = i < until
            removed += gone
            spans += gone and not inside
            inside = gone
            if not gone:
                kept.append(text[i])
        out.append((len(text), removed, spans, hashlib.sha256(kept).hexdigest()))
    return out


def rows_of(df):
    return [tuple(r)[1:] for r in sorted(df.collect())]


def test_passages_of_all_kinds(spark):
    rng = random.Random(9)

    def noise(n):
        return "".join(rng.choices("abcdé ", k=n))

    passage, other = noise(700), noise(500)
    texts = [passage, noise(50) + passage[:450] + noise(90), passage[200:] + other, other[:405] + passage[-402:],
             noise(300), None, "", "x" * 900, "ab" * 400 + noise(20), noise(399), LONG[:3000],
             other[3:403], noise(30) + other[90:] + noise(10), *[noise(20) + passage[100:520] + noise(20) for _ in range(30)]]
    docs = documents(spark, texts, start=list(range(len(texts))), anchor=["x"] * len(texts))
    assert rows_of(remove_repeats(docs)) == expected(texts, 400)
    assert remove_repeats(docs.limit(0)).count() == 0


def test_whole_table(spark, sf):
    docs = spark.read.parquet(f"{sf}/documents.parquet").select("doc_id", "text").orderBy("doc_id").collect()
    assert rows_of(remove_repeated_passages(spark, sf)) == expected([r.text for r in docs], 400)
