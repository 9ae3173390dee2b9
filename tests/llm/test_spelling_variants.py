import random
import re
from collections import Counter

import numpy as np

from rivulet.llm import spelling_variants as variants
from rivulet.llm.spelling_variants import candidates, letter_counts, letters, one_edit, spelling_variants
from tests.llm.rows import LONG, documents


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(texts, shortest=5, least=3, ratio=2):
    counts = Counter(w for t in texts for w in re.findall(r"[a-zÀ-ÿ]+", (t or "").encode().lower().decode()))
    counts = {w: n for w, n in counts.items() if len(w) >= shortest and n >= least}
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v)) for w in counts if near[w]}
    form = {w: v for w, v in best.items() if counts[v] >= ratio * counts[w]}
    rows = set()
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        rows.add((word, n, len(near[word]), form.get(word), counts[form[word]] if word in form else None, root))
    return rows


def found(docs, **options):
    return {(r.word, r.n, r.n_near, r.form, r.form_n, r.root) for r in spelling_variants(docs, **options).collect()}


def test_search_finds_all_pairs_one_edit_apart():
    rng = random.Random(3)
    words = sorted({"".join(rng.choice("abcé") for _ in range(rng.choice((5, 6)))) for _ in range(900)})
    long, short = [w for w in words if len(w) == 6], [w for w in words if len(w) == 5]
    for asking, removed in ((long, 1), (short, 0)):
        a, b = letters(asking), letters(long)
        pairs = set()
        for x, y in candidates(letter_counts(b), letter_counts(a), np.full(len(a), removed, np.float32)):
            right = one_edit(a[x], b[y])
            new = list(zip(x[right].tolist(), y[right].tolist()))
            assert len(new) == len(set(new)) and not pairs & set(new)
            pairs |= set(new)
        assert pairs == {(i, j) for i, v in enumerate(asking) for j, w in enumerate(long) if one_apart(v, w)}


def test_groups_equal_brute_force_however_cells_are_cut(spark, monkeypatch):
    rng = random.Random(4)
    roots = ["".join(rng.choice("aeinrstéÀ") for _ in range(rng.randrange(5, 9))) for _ in range(60)]
    texts = []
    for _ in range(300):
        words = [rng.choice(roots) for _ in range(20)]
        texts.append(" ".join(w if rng.random() < 0.6 else w[:2] + rng.choice(["", "e", "sn"]) + w[3:] for w in words))
    docs = documents(spark, texts, word=list(range(300)), n=["x"] * 300)
    assert found(docs) == expected(texts)
    monkeypatch.setattr(variants, "CELL_LETTERS", 60)
    monkeypatch.setattr(variants, "LEAF", 2)
    assert found(docs) == expected(texts)
    assert found(docs, shortest=7, least=5, ratio=4) == expected(texts, 7, 5, 4)


def test_odd_texts(spark):
    run = "ab" * 9000  # a made-up run of letters far longer than any word
    texts = [None, "", "12 34", LONG, "Hello hello HELLO hallo hallo", "hallo ÉCOLES écoles", *[run, run + "b"] * 3,
             "×÷×÷× " * 3]
    assert found(documents(spark, texts)) == expected(texts)
    assert found(documents(spark, texts).limit(0)) == set()
    assert found(documents(spark, [None, "few words only"])) == set()


def test_chains_of_forms_lead_to_one_root(spark):
    chain = ["aaaaa", "aaaab", "aaabb", "aabbb", "abbbb", "bbbbb"]
    texts = [" ".join([word] * 3 * 2 ** i) for i, word in enumerate(chain)]
    assert {root for *_, root in found(documents(spark, texts))} == {"bbbbb"}
