"""Streams fed in micro-batches of known content, and the streamed evaluation."""

import pytest
from pyspark.sql import functions as F

from rivulet.operators import records
from rivulet.plans import replay
from rivulet.plans.payments_sql import PAYMENT_MATCH_ONCE_SQL
from rivulet.plans.replay import revenue_at_prefixes, serialize_rejects
from rivulet.streaming import evaluation, feeding, landing, prefixes
from rivulet.streaming.streaming_sql import RETURNED_REVENUE_MUX_SQL
from tests.compare import assert_same_rows, oracle, spark_rows


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_stopped_stream_gives_the_updates_of_an_unbroken_one(spark, request, folder):
    path = request.getfixturevalue(folder)
    found = spark_rows(feeding.replay_restart_resume(spark, path))
    expected = oracle(path, RETURNED_REVENUE_MUX_SQL)
    assert_same_rows(found[list(expected.columns)], expected)
    assert len(found) and set(found.run_no[found.batch_no <= 2]) <= {1} and set(found.run_no[found.batch_no > 2]) <= {2}
    for _, group in found.groupby("c_custkey"):
        assert group.sort_values("update_no").batch_no.is_monotonic_increasing


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_every_cut_gives_the_same_payment_pairs(spark, request, folder):
    path = request.getfixturevalue(folder)
    found = spark_rows(feeding.payment_match_stream_cuts(spark, path, cuts=(1, 4)))
    columns = ["order_ref", "left_seq", "right_seq", "trigger_side"]
    expected = oracle(path, PAYMENT_MATCH_ONCE_SQL)[columns]
    for cuts in (1, 4):
        assert_same_rows(found[found.cuts == cuts][columns], expected)
    assert not found[found.cuts == 1].carried.any() and found[found.cuts == 4].carried.any()


def test_parts_are_staged_in_one_pass(spark, tmp_path):
    rows = spark.range(10).selectExpr("id * 3 seq", "id _row_no")
    for total, parts, sizes in ((10, 4, [3, 3, 2, 2]), (2, 4, [1, 1, 0, 0]), (0, 1, [0])):
        staged = str(tmp_path / f"{total}")
        feeding.stage_parts(rows.where(F.col("_row_no") < total), total, parts, staged)
        found = [spark.read.schema("seq bigint").parquet(f"{staged}/{i + 1}").orderBy("seq").collect() for i in range(parts)]
        assert [len(f) for f in found] == sizes
        assert [r.seq for f in found for r in f] == [3 * i for i in range(total)]


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_streamed_revenue_differs_from_batch_only_by_rejected_rows(spark, request, folder, monkeypatch):
    path = request.getfixturevalue(folder)
    cut, with_slice = [], replay.with_slice
    with monkeypatch.context() as m:
        m.setattr(replay, "with_slice", lambda table, tag: cut.append(tag) or with_slice(table, tag))
        found = spark_rows(evaluation.stream_batch_evaluation(spark, path))
    assert cut == ["nation", "customer", "orders", "lineitem"]  # once for both answers
    batch = revenue_at_prefixes(spark, path).where("revenue is not null")
    assert len(found[found.batch_revenue.notna()]) == batch.select("pct", "c_custkey").distinct().count()
    assert (found.status == "match").any() and not (found.status == "extra").any()
    if not serialize_rejects(spark, path).count():
        assert (found.status == "match").all()


def test_lines_are_staged_by_slice_and_table(spark, tmp_path):
    lines = spark.createDataFrame([("nation", 25, "1|25|nation"), ("orders", 25, "7|25|orders"), ("orders", 25, "7|25|orders"),
                                   ("orders", 75, " é||75|orders")], "table_name string, slice int, line string")
    evaluation.stage_lines(lines.repartition(3), str(tmp_path / "staged"))
    found = spark.read.text(str(tmp_path / "staged"))
    assert sorted(found.select("table_name", "slice", "value").collect()) == sorted(lines.collect())
    for pct in replay.PERCENTS:  # each slice has a file, so that it makes up a micro-batch
        assert list((tmp_path / "staged" / f"slice={pct}").rglob("part-*"))
    one = found.where("table_name = 'orders'").select("value")
    assert len(one.inputFiles()) and "PartitionFilters: [isnotnull(table_name" in one._jdf.queryExecution().toString()


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_updates_per_prefix(spark, request, folder):
    path = request.getfixturevalue(folder)
    found = spark_rows(prefixes.revenue_at_replay_prefixes_updates(spark, path)).sort_values("pct")
    assert found.pct.tolist() == [25, 50, 75, 100] and found.updates.is_monotonic_increasing
    updates = oracle(path, RETURNED_REVENUE_MUX_SQL)
    last = found.iloc[-1]
    assert (last.updates, last.late_updates, last.customers) == (len(updates), 0, updates.c_custkey.nunique())


def test_text_lines_are_checked_once_for_both_outputs(spark):
    lines = spark.createDataFrame([("1|A|2||",), ("",), ("|B|2||",), ("2||||",), ("3|C|x||",)], "value string")
    checked = records.check_text_rows(lines, "nation").persist()
    rows, rejects = records.split_text_rows(checked, "nation")
    for found in (rows, rejects):  # what stands before the stored lines is worked out for each output
        assert "RLIKE" not in found._jdf.queryExecution().optimizedPlan().toString().split("InMemoryRelation")[0]
    assert sorted(map(tuple, rows.collect())) == [(1, "A", 2, None), (2, None, None, None)]
    assert sorted(r.value for r in rejects.collect()) == ["", "3|C|x||", "|B|2||"]
    checked.unpersist()


def test_text_rows_load_or_are_kept_aside(spark, tmp_path):
    texts = {
        "nation": "3|CANADA|1||\n|NO KEY|1||\n4|FOUR|x||\n\n5|FIVE|1|open\n6|SIX|1|a|b|\n7| SEVEN |2|ok|\n",
        "customer": "1|a||||0.5|m|broken\rin two|\n",
        "orders": "1|2|O|3.5|1995-02-29|p|c|0||\n1|2|O|3.5|1995-02-28|p|c|0||\n",
        "lineitem": "",
    }
    for tag, text in texts.items():
        (tmp_path / "text" / tag).mkdir(parents=True)
        (tmp_path / "text" / tag / "0.txt").write_text(text, newline="")
    folders = [str(tmp_path / name) for name in ("text", "tables", "checkpoint")]
    expected = {"nation": (7, 2, 5), "customer": (2, 0, 2), "orders": (2, 1, 1), "lineitem": (0, 0, 0)}
    for more in (0, 1):  # the second run resumes and finds one more file
        if more:
            (tmp_path / "text" / "nation" / "1.txt").write_text("8|EIGHT|1||\n")
            expected["nation"] = (8, 3, 5)
        rows = landing.run_text_landing(spark, *folders).collect()
        assert {r.table_name: (r.lines, r.loaded, r.quarantined) for r in rows} == expected
    names = spark.read.parquet(f"{folders[1]}/nation").where(F.col("n_comment").isNull()).select("n_name").collect()
    assert sorted(r.n_name for r in names) == ["CANADA", "EIGHT"]
