import datetime as dt
import re
from collections import Counter, defaultdict

import pytest

from rivulet.operators.inference import SORTS, infer_types, typed_rows
from rivulet.plans import replay_checks as P
from rivulet.plans import replay_sql as S
from tests.compare import assert_same_rows, oracle, spark_rows

CASES = [
    (P.demux_replay, S.DEMUX_REPLAY_SQL),
    (P.parse_replay_nation, S.PARSE_REPLAY_NATION_SQL),
    (P.parse_replay_customer, S.PARSE_REPLAY_CUSTOMER_SQL),
    (P.parse_replay_orders, S.PARSE_REPLAY_ORDERS_SQL),
    (P.parse_replay_lineitem, S.PARSE_REPLAY_LINEITEM_SQL),
    (P.quarantine_replay_lines, S.QUARANTINE_REPLAY_LINES_SQL),
    (P.replay_unknown_tags, S.REPLAY_UNKNOWN_TAGS_SQL),
    (P.replay_duplicate_lines, S.REPLAY_DUPLICATE_LINES_SQL),
    (P.replay_slice_balance, S.REPLAY_SLICE_BALANCE_SQL),
    (P.replay_orphan_rows, S.REPLAY_ORPHAN_ROWS_SQL),
    (P.replay_child_before_parent, S.REPLAY_CHILD_BEFORE_PARENT_SQL),
    (P.replay_head, S.REPLAY_HEAD_SQL),
    (P.number_replay_lines, S.NUMBER_REPLAY_LINES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    actual = spark_rows(job(spark, path))
    expected = oracle(path, sql)
    assert list(actual.columns) == list(expected.columns)
    assert_same_rows(actual, expected)


def test_parsers_and_quarantine_partition_lines(spark, sf):
    total = P.read_replay(spark, sf).count()
    parts = sum(P.parse_replay(spark, sf, t).count()
                for t in ["nation", "customer", "orders", "lineitem"])
    parts += P.quarantine_replay_lines(spark, sf).count()
    assert parts == total


def test_line_at(spark, sf):
    for position in [0, 17, 3000, 10**9]:
        actual = spark_rows(P.replay_line_at(spark, sf, position))
        expected = oracle(sf, S.REPLAY_LINE_AT_SQL.replace("75000", str(position)))
        assert_same_rows(actual, expected)


def test_numbering_spreads_over_partitions(spark, sf):
    from rivulet.operators.numbering import number_rows
    lines = P.read_replay(spark, sf)
    # every line gets the same order key: the tie-breaker must still number them densely
    numbered = number_rows(lines.withColumn("k", lines.line_no * 0), ["k"], partitions=5)
    got = sorted(r.row_no for r in numbered.select("row_no").collect())
    assert got == list(range(lines.count()))


def sort_of(value):
    if value == "":
        return "empties"
    if re.fullmatch("-?[0-9]+", value):
        return "integers" if -2 ** 63 <= int(value) < 2 ** 63 else "decimals"
    if re.fullmatch(r"-?[0-9]+\.[0-9]+", value):
        return "decimals"
    try:
        return "dates" if re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", value) and dt.date.fromisoformat(value) else "texts"
    except ValueError:
        return "texts"


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_inferred_types_fit_all_values(spark, request, folder):
    path = request.getfixturevalue(folder)
    counts = defaultdict(Counter)
    for row in P.read_replay(spark, path).collect():
        fields = (row.line[1:-1] if row.line.startswith('"') else row.line).split("|")
        if {"nation": 6, "customer": 10, "orders": 11, "lineitem": 18}.get(fields[-1]) == len(fields):
            for i, value in enumerate(fields[:-2]):
                counts[fields[-1], i][sort_of(value)] += 1
    found = P.infer_replay_types(spark, path).collect()
    assert {(r.table_name, r.position): {s: r[s] for s in SORTS if r[s]} for r in found} == dict(counts)


def test_one_late_value_decides_a_type(spark):
    # Values made up for the test: each column has one that rules out a narrower type.
    columns = [["1", "2", "x"], ["1", "", "2.5"], ["1", "2", "-3"], ["2020-01-01", "", "2020-02-29"], ["2020-01-01", "1", ""],
               ["", "", ""], ["2020-01-01", "2020-02-30", ""], ["9" * 19, "1", ""], ["1\n", "", ""]]
    rows = spark.createDataFrame([("t", list(v)) for v in zip(*columns)], "table_name string, fields array<string>")
    found = [r.inferred_type for r in infer_types(rows).orderBy("position").collect()]
    assert found == ["string", "double", "bigint", "date", "string", "string", "string", "double", "string"]
    assert typed_rows(rows, "t", found).dtypes[3] == ("c3", "date")
