"""Lost revenue over a replay that sends rows again or corrects them.

Every row counts once, in its latest version: the four tables are kept by key, and
after each micro-batch the totals of just those customers are made anew whose own
row, nation, orders or order lines arrived in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.functions.money import discounted_price
from rivulet.operators import joins as J
from rivulet.operators import records
from rivulet.session import work_dir
from rivulet.streaming.keyed_tables import BucketedTable, KeyedTable
from rivulet.streaming.sources import stream_replay_lines

ROW_KEYS = {"nation": ["n_nationkey"], "customer": ["c_custkey"], "orders": ["o_orderkey"],
            "lineitem": ["l_orderkey", "l_linenumber"]}


def customer_revenue(tables: dict[str, DataFrame], orders_since: str, flag: str) -> DataFrame:
    """``c_custkey, c_name, n_name, revenue, lines`` of customers with a joined row."""
    joined = J.returned_lines(tables, orders_since=orders_since, flag=flag)
    return joined.groupBy("c_custkey", "c_name", "n_name").agg(
        F.sum(discounted_price()).alias("revenue"), F.count(F.lit(1)).alias("lines"))


def touched_customers(arrived: dict[str, DataFrame], orders_before: DataFrame,
                      now: dict[str, DataFrame]) -> DataFrame:
    """Keys of the customers whose totals the arrived rows can change, those an
    order is taken from included."""
    of_nation = now["customer"].join(
        arrived["nation"], F.col("c_nationkey") == F.col("n_nationkey"), "left_semi")
    of_lines = now["orders"].join(
        arrived["lineitem"], F.col("o_orderkey") == F.col("l_orderkey"), "left_semi")
    owners_before = orders_before.join(arrived["orders"].select("o_orderkey"), "o_orderkey", "left_semi")
    keys = [of_nation.select("c_custkey"), arrived["customer"].select("c_custkey")]
    keys += [rows.select(F.col("o_custkey").alias("c_custkey"))
             for rows in (of_lines, owners_before, arrived["orders"])]
    found = keys[0]
    for more in keys[1:]:
        found = found.unionByName(more)
    return found.where(F.col("c_custkey").isNotNull()).distinct()


def start_latest_revenue(spark: SparkSession, source: str, target: str, checkpoint: str, *,
                         orders_since: str = "1995-03-13", flag: str = "R", max_files: int | None = None,
                         file_glob: str = "replay_lines*.parquet", recursive: bool = False,
                         buckets: int = 16) -> StreamingQuery:
    """Keep ``target/totals``, one row per customer, and the current rows of each
    table beside it. Lines may come in any order: the greatest line number wins."""
    tables = {tag: BucketedTable(spark, f"{target}/{tag}", buckets) for tag in ROW_KEYS}
    totals = KeyedTable(spark, f"{target}/totals")

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            arrived = {tag: records.parse_table(batch, tag) for tag in ROW_KEYS}
            orders_before, held = tables["orders"].read(before=batch_id), totals.read(before=batch_id)
            for tag, key in ROW_KEYS.items():
                tables[tag].upsert(arrived[tag], batch_id, key, "line_no")
            now = {tag: table.read() for tag, table in tables.items()}
            if held is None:
                totals.write(customer_revenue(now, orders_since, flag), batch_id)
                return
            touched = touched_customers(arrived, orders_before, now)
            now["customer"] = now["customer"].join(touched, "c_custkey", "left_semi")
            totals.write(held.join(touched, "c_custkey", "left_anti").unionByName(
                customer_revenue(now, orders_since, flag)), batch_id)
        finally:
            batch.unpersist()

    lines = stream_replay_lines(spark, source, file_glob, max_files, recursive)
    return (lines.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def latest_rows_revenue_mux(spark: SparkSession, folder: str) -> DataFrame:
    """Lost revenue per customer of any nation, each replayed row in its latest version."""
    w = work_dir(spark, "latest_rows_revenue_mux")
    start_latest_revenue(spark, folder, w, f"{w}/checkpoint").awaitTermination()
    return KeyedTable(spark, f"{w}/totals").read()
