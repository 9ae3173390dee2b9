import hashlib
import random
import re
import time

from pyspark.sql import functions as F

from rivulet.llm.personal_data import SpanScorer, find_in_documents, find_personal_data, fit_scorer, matches
from tests.llm.rows import LONG, documents

RULES = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, found):
    digits = [int(c) for c in found if c in "0123456789"]
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        doubled = [d * 2 - 9 * (d > 4) if i % 2 else d for i, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def expected(text):
    spans = sorted((m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for rank, (kind, rule) in enumerate(RULES.items())
                   for m in re.finditer(rule, text or "") if valid(kind, m[0]))
    counts = tuple(sum(s[1] == rank for s in spans) for rank in range(4))
    listed = ",".join(s[2] for s in spans)
    return (*counts, hashlib.sha256(listed.encode()).hexdigest()), set(filter(None, listed.split(",")))


def check(rows, texts):
    for row in rows:
        digest, base = expected(texts[row.doc_id])
        assert tuple(row)[1:6] == digest, texts[row.doc_id]
        assert base <= set(row.spans.split(",")) if base else True


def test_rules_on_odd_texts(spark):
    # Addresses and numbers are made up for the test.
    texts = [None, "", "a@b.c_d@e.f x@y", "é 1.2.3.4.5.6.7.8 999.1.1.1 001.002.003.004", "4111 1111-1111 1111, 4111111111111112",
             "😀 +1 (555) 010-9999 +12 +1 2 3 4 5 6 7 8 9", "1 2 " * 9000, "9" * 30000, "a." * 20000, LONG, "a@b..c a@b.c. @b.c",
             "+49.30.1234567.", "12-34-56-78-90-12-34 5"]
    rows = find_personal_data(documents(spark, texts, spans=["x"] * 13, base=[1] * 13), None).collect()
    assert len(rows) == len(texts)
    check(rows, texts)


def test_only_texts_with_the_sign_are_searched(spark):
    texts = [None, "", "a1", "@", "a1@b22", "1@"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string").select(
        "i", matches(F.col("text"), "[0-9]+", "@").alias("found")).orderBy("i").collect()
    assert rows[0].found is None
    assert [[tuple(m) for m in r.found] for r in rows[1:]] == [
        [], [], [], [(1, 2, "1", "a", "@b"), (4, 6, "22", "@b", "")], [(0, 1, "1", "", "@")]]


def test_trees_add_spans_and_keep_those_of_the_rules(spark):
    docs = documents(spark, ["call 555 010 9999 or +1 555 010 9999"])
    always = SpanScorer([(1.0, ("digits", 8.0, 0.0, 1.0))], 0.5)
    assert find_personal_data(docs, always).first().spans == "phone:5:17,phone:21:36"


def test_numbers_side_by_side_are_found_one_by_one(spark, sf):
    # Card numbers made up for the test: two in a row, and one before its expiry date.
    texts = ["pay 4111111111111111 5500005555555559 now", "pay 4111 1111 1111 1111 12/27 now"]
    checked = SpanScorer([(1.0, ("checked", 0.5, 0.0, ("digits", 15.5, 0.0, 1.0)))], 0.5)
    rows = find_personal_data(documents(spark, texts), checked).orderBy("doc_id").collect()
    assert [r.spans for r in rows] == ["card:4:20,card:21:37", "card:4:23"]
    learnt = fit_scorer(spark.read.parquet(f"{sf}/documents.parquet"))
    assert find_personal_data(documents(spark, texts[:1]), learnt).first().spans == "card:4:20,card:21:37"


def test_tables_of_numbers_hold_hardly_any(spark, sf):
    rng = random.Random(4)
    learnt = fit_scorer(spark.read.parquet(f"{sf}/documents.parquet"))
    assert learnt.threshold < float("inf")
    tables = [" ".join(str(rng.randrange(100, 10 ** rng.randint(3, 5))) for _ in range(200)) for _ in range(100)]
    added = sum(len([s for s in r.spans.split(",") if s]) - r.n_email - r.n_ip - r.n_card - r.n_phone
                for r in find_personal_data(documents(spark, tables), learnt).collect())
    assert added <= 10


def test_time_grows_with_length(spark, sf):
    rng = random.Random(5)
    learnt = fit_scorer(spark.read.parquet(f"{sf}/documents.parquet"))
    # Numbers, and phone numbers made up for the test.
    makers = [lambda: str(rng.randrange(100, 99999)) + " ", lambda: f"+1 555 {rng.randrange(1000000, 9999999)}\n"]
    for make in makers:
        taken = []
        for size in (100_000, 1_000_000):
            text = "".join(make() for _ in range(size // len(make())))[:size]
            docs = documents(spark, [text])
            start = time.monotonic()
            check(find_personal_data(docs, learnt).collect(), [text])
            taken.append(time.monotonic() - start)
        assert taken[1] < 20 * taken[0] + 5, taken


def test_all_documents_are_learnt_from(spark):
    # Card numbers made up for the test, in 8 of 40,000 documents.
    text = F.when(F.col("id") % 5000 == 8, "card 4111111111111111").otherwise("none")
    learnt = fit_scorer(spark.range(40_000).select(F.col("id").alias("doc_id"), text.alias("text")))
    assert learnt is not None and learnt.trees


def test_no_scorer_without_both_outcomes(spark):
    docs = documents(spark, ["no numbers", None])
    assert fit_scorer(docs) is None and fit_scorer(docs.limit(0)) is None
    assert find_personal_data(docs.limit(0), None).count() == 0


def test_whole_tables(spark, sf, odd):
    for folder in (sf, odd):
        texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
        check(find_in_documents(spark, folder).collect(), texts)
