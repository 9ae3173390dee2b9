"""The running revenue query fed by four separate table streams.

Each source table is its own file stream; the chain of stream-stream joins
keeps every row, so the interleaving of the four streams does not change the
final totals. Each update is written as a UTF-8 text line (and as Parquet
for reading back), per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.functions.money import discounted_price
from rivulet.functions.messages import tuple_text
from rivulet.operators import joins as J
from rivulet.sources.tables import TABLE_TAGS
from rivulet.streaming.replay_jobs import REVENUE_GROUP
from rivulet.streaming.running import start_running_totals
from rivulet.streaming.sources import partitions_while_starting, state_partitions, stream_source

# Rows of four table streams carry no arrival number; within a micro-batch a
# group's rows are numbered in this order.
BATCH_ORDER = ["o_orderkey", "l_linenumber", "l_extendedprice", "l_discount"]


def start_table_streams(spark: SparkSession, source: str, target: str, checkpoint: str, *,
                        nation_name: str | None = None, order_day: str | None = None,
                        orders_since: str | None = None, flag: str = "R") -> StreamingQuery:
    """Start the running revenue query over the four ``src_`` table streams of
    ``source``; updates go to ``target/text`` and ``target/updates``."""
    tables = {tag: stream_source(spark, source, tag) for tag in TABLE_TAGS}
    joined = J.returned_lines(tables, nation_name=nation_name, order_day=order_day,
                              orders_since=orders_since, flag=flag,
                              extra={"lineitem": ["l_linenumber"]}, nation_copies=J.NATION_COPIES)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            text = tuple_text(*[F.col(c) for c in [
                "c_custkey", "c_name", "revenue", "c_acctbal", "n_name", "c_address", "c_phone",
                "c_comment", "update_no"]])
            batch.select(text.alias("value")).write.mode("overwrite").text(
                f"{target}/text/batch_id={batch_id}")
            batch.write.mode("overwrite").parquet(f"{target}/updates/batch_id={batch_id}")
        finally:
            batch.unpersist()

    return start_running_totals(joined, checkpoint, REVENUE_GROUP, BATCH_ORDER, discounted_price(), write)


def final_totals(spark: SparkSession, target: str) -> DataFrame:
    """Per group, the last update written: its revenue and the update count."""
    rows = spark.read.parquet(f"{target}/updates").drop("batch_id")
    last = F.max(F.struct("update_no", "revenue"))
    return rows.groupBy(*REVENUE_GROUP).agg(last.alias("u")).select(
        "c_custkey", "c_name", F.col("u.revenue").alias("revenue"), "c_acctbal", "n_name",
        "c_address", "c_phone", "c_comment", F.col("u.update_no").alias("updates"))


def _run(spark: SparkSession, folder: str, name: str, **filters) -> DataFrame:
    from rivulet.session import work_dir
    w = work_dir(spark, name)
    with partitions_while_starting(spark, state_partitions(spark)):
        q = start_table_streams(spark, folder, f"{w}/out", f"{w}/checkpoint", **filters)
    q.awaitTermination()
    return final_totals(spark, f"{w}/out")


def returned_revenue_day(spark: SparkSession, folder: str, nation_name: str = "CANADA",
                         order_day: str = "1995-02-06", flag: str = "R") -> DataFrame:
    """Final totals of the one-nation, one-day query over four table streams."""
    return _run(spark, folder, "returned_revenue_day", nation_name=nation_name,
                order_day=order_day, flag=flag)


def returned_revenue_since(spark: SparkSession, folder: str, orders_since: str = "1995-03-13",
                           flag: str = "R") -> DataFrame:
    """Final totals of the all-nations query since a date over four table streams."""
    return _run(spark, folder, "returned_revenue_since", orders_since=orders_since, flag=flag)
