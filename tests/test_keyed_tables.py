from pyspark.sql import functions as F

from rivulet.plans.replay_checks import read_replay
from rivulet.streaming import landing, streaming_sql
from rivulet.streaming.keyed_tables import BucketedTable, KeyedTable
from rivulet.streaming.latest_rows import start_latest_revenue
from tests.compare import assert_same_rows, oracle, spark_rows


def test_a_batch_that_runs_again_changes_nothing(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path), buckets=3)
    schema = "k int, v string, n int"
    batches = [[(1, "a", 1), (None, "b", 2)], [(1, "c", 3), (2, "d", 4)], [(1, "old", 0), (None, "e", 5)]]
    for batch_id in (0, 1, 1, 2, 2):
        table.upsert(spark.createDataFrame(batches[batch_id], schema), batch_id, ["k"], "n")
    assert {tuple(r) for r in table.read().collect()} == {(1, "c", 3), (2, "d", 4), (None, "e", 5)}
    assert {tuple(r) for r in BucketedTable(spark, str(tmp_path), buckets=3).read(before=3).collect()} == {
        (1, "c", 3), (2, "d", 4), (None, "e", 5)}
    assert KeyedTable(spark, str(tmp_path / "none")).read() is None


def test_a_batch_of_one_key_leaves_other_buckets_alone(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path), buckets=8)
    rows = spark.range(200).selectExpr("id k", "'old' v", "0 n")
    table.upsert(rows.limit(0), 0, ["k"], "n")
    assert table.read().columns == ["k", "v", "n"] and table.read().count() == 0
    table.upsert(rows, 1, ["k"], "n")
    first = set(table.read().inputFiles())
    for batch_id in (2, 3, 4):
        table.upsert(rows.where("k = 7").selectExpr("k", "'new' v", f"{batch_id} n"), batch_id, ["k"], "n")
    assert len(first) == 8 and len(first & set(table.read().inputFiles())) == 7
    assert table.read().count() == 200
    assert [tuple(r) for r in table.read().where("v = 'new'").collect()] == [(7, "new", 4)]
    assert table.read(before=4).where("n = 3").count() == 1


def test_tables_survive_stops_and_late_old_lines(spark, odd, tmp_path):
    # Three batches in three runs, lines dealt by hash: older versions of a row
    # arrive after newer ones, and orders before their customers.
    lines, source = read_replay(spark, odd), str(tmp_path / "source")
    for i in range(3):
        part = lines.where(F.pmod(F.hash("line_no"), F.lit(3)) == i)
        part.coalesce(1).write.parquet(f"{source}/replay_lines-{i}.parquet")
        start_latest_revenue(spark, source, str(tmp_path / "out"), str(tmp_path / "c1")).awaitTermination()
        landing.start_upsert(spark, source, str(tmp_path / "customer"), str(tmp_path / "c2"),
                             "customer").awaitTermination()
    assert_same_rows(spark_rows(KeyedTable(spark, str(tmp_path / "out/totals")).read()),
                     oracle(odd, streaming_sql.LATEST_ROWS_REVENUE_MUX_SQL))
    assert_same_rows(spark_rows(landing.read_upserted(spark, str(tmp_path / "customer"), "customer")),
                     oracle(odd, streaming_sql.REPLAY_CUSTOMER_UPSERT_SQL))
