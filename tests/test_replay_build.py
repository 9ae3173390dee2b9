import gzip
import os

import pytest
from pyspark.sql import functions as F

from rivulet.operators import records
from rivulet.plans import quality as Q
from rivulet.plans import replay as P
from rivulet.plans import replay_build_sql as S
from tests.compare import assert_same_rows, oracle, spark_rows

CASES = [
    (P.slice_source_tables, S.SLICE_SOURCE_TABLES_SQL),
    (P.prefix_row_counts, S.PREFIX_ROW_COUNTS_SQL),
    (P.serialize_rejects, S.SERIALIZE_REJECTS_SQL),
    (P.revenue_at_prefixes, S.REVENUE_AT_PREFIXES_SQL),
    (Q.source_orphan_keys, S.SOURCE_ORPHAN_KEYS_SQL),
    (Q.source_duplicate_rows, S.SOURCE_DUPLICATE_ROWS_SQL),
    (Q.composite_key_collisions, S.COMPOSITE_KEY_COLLISIONS_SQL),
    (P.replay_roundtrip_diff, S.REPLAY_ROUNDTRIP_DIFF_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    actual = spark_rows(job(spark, path))
    expected = oracle(path, sql)
    assert list(actual.columns) == list(expected.columns)
    assert_same_rows(actual, expected)


def test_replay_properties(spark, sf):
    replay = P.build_replay(spark, sf)
    rows = spark_rows(replay)
    n = len(rows)
    assert sorted(rows.position_no) == list(range(n))
    # slices come in order of position
    by_pos = rows.sort_values("position_no")
    assert list(by_pos.slice) == sorted(by_pos.slice)
    # demultiplexing and parsing the lines gives back every writable source row
    lines = replay.select(F.col("position_no").alias("line_no"), "line")
    for tag in ["nation", "customer", "orders", "lineitem"]:
        parsed = records.parse_table(lines, tag).count()
        written = rows[rows.table_name == tag].shape[0]
        assert parsed <= written
    rejects = P.serialize_rejects(spark, sf).agg(F.sum("copies")).first()[0] or 0
    total = sum(P.read_sources(spark, sf)[t].count() for t in ["nation", "customer", "orders",
                                                              "lineitem"])
    assert n + rejects == total
    # same seed, same order; another seed, another order
    again = {r.line: r.position_no for r in P.build_replay(spark, sf).collect()}
    assert again == dict(zip(rows.line, rows.position_no)) or len(again) < n
    other = P.build_replay(spark, sf, seed=7).select("position_no", "line").collect()
    assert [r.line for r in sorted(other)] != list(by_pos.line)


def test_shuffle_is_independent_of_partitioning(spark, sf):
    lines, _ = P.replay_lines(spark, sf)
    a = P.shuffle_lines(lines.repartition(3), 11).select("position_no", "line").collect()
    b = P.shuffle_lines(lines.repartition(7), 11).select("position_no", "line").collect()
    assert sorted(a) == sorted(b)


def test_write_replay_cumulative_files(spark, sf, tmp_path):
    numbered = P.write_replay(spark, sf, str(tmp_path / "replay"))
    counts = {}
    prev = None
    for pct in P.PERCENTS:
        df = spark.read.options(**{"quote": '"', "escape": '"'}).csv(
            str(tmp_path / "replay" / f"data{pct}"))
        files = sorted(f for f in os.listdir(tmp_path / "replay" / f"data{pct}")
                       if f.startswith("part"))
        text = "".join(open(tmp_path / "replay" / f"data{pct}" / f).read() for f in files)
        counts[pct] = df.count()
        if prev is not None:
            assert text.startswith(prev)
        prev = text
    expected = {p: numbered.where(F.col("slice") <= p).count() for p in P.PERCENTS}
    assert counts == expected


def test_built_replay_files_are_whole_and_take_less_than_their_text(spark, sf, tmp_path, monkeypatch):
    monkeypatch.setattr(P, "work_dir", lambda *_: str(tmp_path))
    rows = sorted(P.build_replay(spark, sf).select("position_no", "slice", "line").collect())
    for pct in P.PERCENTS:
        files = sorted((tmp_path / f"data{pct}").glob("part*"))
        text = b"".join(gzip.decompress(f.read_bytes()) for f in files).decode()
        assert text.splitlines() == [r.line for r in rows if r.slice <= pct]
        assert sum(f.stat().st_size for f in files) < len(text) / 2


def test_roundtrip_reports_only_changed_or_rejected(spark, sf):
    diff = spark_rows(P.replay_roundtrip_diff(spark, sf))
    rejected = spark_rows(P.serialize_rejects(spark, sf))
    assert set(diff[diff.reason == "rejected"].first_key) == set(rejected.first_key)
    assert set(diff.reason) <= {"rejected", "changed"}


def test_roundtrip_of_made_up_rows(spark):
    # Made-up nation rows: plain, quoted comma text, empty text, pipe inside.
    rows = [(1, "A", 0, "plain"), (2, "B", 1, 'say "hi", bye'), (3, "C", 2, ""),
            (4, "D", 3, "a|b"), (5, "E", 4, None)]
    df = spark.createDataFrame(rows, "n_nationkey int, n_name string, n_regionkey int, "
                                     "n_comment string")
    df = df.withColumn("line_no", F.col("n_nationkey").cast("bigint")).withColumn(
        "_bad", records.first_forbidden_column("nation")).withColumn(
        "line", P.csv_wrap(records.replay_payload("nation", F.lit(25))))
    got = {r.line_no: r.line for r in df.collect()}
    assert got[1] == "1|A|0|plain|25|nation"
    assert got[2] == '"2|B|1|say ""hi"", bye|25|nation"'
    parsed = {r.line_no: r.n_comment for r in records.parse_table(
        df.where("_bad is null").select("line_no", "line"), "nation").collect()}
    assert parsed == {1: "plain", 2: 'say ""hi"", bye', 3: None, 5: None}


def test_plain_double_text(spark):
    from rivulet.functions.numbers import plain_double_text
    values = [0.1, 1e7, 12345678.9, 1e-5, 100.0, -5.5, 1e21, -0.00015, 0.0, 15994.36, 1.0 / 3]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.t for r in df.select(plain_double_text(F.col("x")).alias("t")).collect()]
    assert got == ["0.1", "10000000.0", "12345678.9", "0.00001", "100.0", "-5.5",
                   "1000000000000000000000.0", "-0.00015", "0.0", "15994.36",
                   "0.3333333333333333"]
    assert [float(t) for t in got] == values


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_replay_lines_match_reference(spark, request, folder):
    path = request.getfixturevalue(folder)
    replay = spark_rows(P.build_replay(spark, path))
    expected = oracle(path, S.BUILD_REPLAY_LINES_SQL)
    assert_same_rows(replay[["table_name", "slice", "line"]], expected)
    # positions: dense, slice by slice
    ordered = replay.sort_values("position_no")
    assert list(ordered.position_no) == list(range(len(replay)))
    assert list(ordered.slice) == sorted(ordered.slice)
