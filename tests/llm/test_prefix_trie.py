import hashlib
from collections import Counter, defaultdict

from rivulet.llm import prefix_trie as trie
from rivulet.llm.prefix_trie import prefix_trie


def expected(convs):
    """Nodes of ``id: [(role, text), ...]``, found prefix by prefix."""
    members, children = defaultdict(list), Counter()
    for conv_id, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv_id)
    children.update(p[:-1] for p in members if p)
    leaves, saved = Counter(), Counter()
    for prefix, ids in members.items():
        for d in range(len(prefix) + 1):
            leaves[prefix[:d]] += not children[prefix]
            saved[prefix[:d]] += (len(ids) - 1) * len(prefix[-1][1].split()) if prefix else 0
    return {(min(ids), len(p), min(members[p[:-1]]) if p else None, len(ids), children[p], leaves[p], saved[p],
             hashlib.sha256(",".join(str(i) for i in sorted(ids) if len(convs[i]) == len(p)).encode()).hexdigest())
            for p, ids in members.items()}


def rows(spark, convs):
    data = [(c, i if i else None, role, text, 1, "x") for c, turns in convs.items() for i, (role, text) in enumerate(turns)]
    return spark.createDataFrame(data, "conv_id bigint, turn int, role string, text string, depth int, block string")


def test_long_and_shared_conversations(spark, monkeypatch):
    # Made-up turns: a common beginning longer than several blocks, and branches at many places.
    common = [("user" if i % 2 else "assistant", f"turn {i} of all") for i in range(50)]
    convs = {i: [*common[:i % 50], ("user", f"b{i % 3}"), *common[:i % 9]] for i in range(90)}
    convs |= {100: common, 101: common, 102: common[:8], 103: common[:16], 110: common[:7]}
    ids = spark.createDataFrame([(i,) for i in [*convs, 200, 7, None]], "conv_id bigint")
    for stretch in (4096, 2):
        monkeypatch.setattr(trie, "STRETCH", stretch)
        found = prefix_trie(rows(spark, convs), ids).collect()
        assert len(found) == len(set(found)) and {tuple(r) for r in found} == expected(convs | {200: []})


def test_odd_turns(spark):
    convs = {1: [("", ""), ("user", "")], 2: [("", "")], 5: [("u", "ser: a")], 6: [("us", "er: a")], 7: [("u", "w " * 50000)]}
    table = rows(spark, convs)
    nulls = spark.createDataFrame([(3, None, None, None, None, None), (None, 1, "user", "no conversation", 1, "x"),
                                   (4, 2, "b", "second", 1, "x"), (4, 2, "b", "second", 1, "x")], table.schema)
    convs |= {3: [("", "")], 4: [("b", "second")] * 2}
    assert {tuple(r) for r in prefix_trie(table.union(nulls)).collect()} == expected(convs)
    assert prefix_trie(table.limit(0)).count() == 0
