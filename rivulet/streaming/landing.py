"""Landing the replay stream as typed tables, and upserting current rows.

``start_landing`` reads the replay once per micro-batch (the batch is cached
while its five outputs are written) and writes each line to exactly one
place: the typed nation, customer, orders or lineitem table, or the
quarantine with the reason it failed. Outputs are written per batch id, so a
batch replayed after a restart replaces its own files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.operators import records
from rivulet.sources.tables import LAYOUTS, TABLE_TAGS, ddl
from rivulet.streaming.keyed_tables import BucketedTable
from rivulet.streaming.sources import stream_replay_lines

DESTINATIONS = [*TABLE_TAGS, "quarantine"]


def _write(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def start_landing(spark: SparkSession, source: str, target: str, checkpoint: str,
                  max_files: int | None = None) -> StreamingQuery:
    """Land the replay in ``source`` as ``target/<table>`` and ``target/quarantine``."""
    lines = stream_replay_lines(spark, source, max_files=max_files)

    def land(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for tag in TABLE_TAGS:
                _write(records.parse_table(batch, tag), f"{target}/{tag}", batch_id)
            _write(records.quarantine(batch), f"{target}/quarantine", batch_id)
        finally:
            batch.unpersist()

    return (lines.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def landed_counts(spark: SparkSession, target: str) -> DataFrame:
    """Rows held by each landed destination."""
    out = None
    for dest in DESTINATIONS:
        part = spark.read.parquet(f"{target}/{dest}").agg(F.count(F.lit(1)).alias("row_count"))
        part = part.select(F.lit(dest).alias("destination"), "row_count")
        out = part if out is None else out.unionByName(part)
    return out


def run_landing(spark: SparkSession, source: str, target: str, checkpoint: str) -> DataFrame:
    """Land the replay found in ``source`` into ``target``; resumable on
    ``checkpoint``. Returns the row count of each destination."""
    start_landing(spark, source, target, checkpoint).awaitTermination()
    return landed_counts(spark, target)


def land_replay_tables(spark: SparkSession, folder: str) -> DataFrame:
    from rivulet.session import work_dir
    w = work_dir(spark, "land_replay_tables")
    return run_landing(spark, folder, f"{w}/tables", f"{w}/checkpoint")


def start_text_landing(spark: SparkSession, source: str, target: str, checkpoint: str, tag: str,
                       max_files: int | None = None) -> StreamingQuery:
    """Land the pipe-delimited text of one table, read from ``source``, as typed
    rows in ``target/<table>``; lines that don't parse go to
    ``target/quarantine/table_name=<table>``."""
    reader = spark.readStream
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))

    def land(batch: DataFrame, batch_id: int) -> None:
        checked = records.check_text_rows(batch, tag).persist()  # both outputs read it
        try:
            rows, rejects = records.split_text_rows(checked, tag)
            _write(rows, f"{target}/{tag}", batch_id)
            _write(rejects, f"{target}/quarantine/table_name={tag}", batch_id)
        finally:
            checked.unpersist()

    return (reader.text(source).writeStream.foreachBatch(land)
            .option("checkpointLocation", f"{checkpoint}/{tag}").trigger(availableNow=True).start())


def run_text_landing(spark: SparkSession, source: str, target: str, checkpoint: str,
                     max_files: int | None = None) -> DataFrame:
    """Land the text folders ``source/nation``, ``customer``, ``orders`` and
    ``lineitem``, each as its own stream, resumable on ``checkpoint``.

    Returns ``table_name, lines, loaded, quarantined`` of all that ``target`` holds.
    """
    queries = [start_text_landing(spark, f"{source}/{tag}", target, checkpoint, tag, max_files)
               for tag in TABLE_TAGS]
    for query in queries:
        query.awaitTermination()
    held = spark.read.schema("value string, table_name string").parquet(f"{target}/quarantine").select(
        "table_name", F.lit(0).alias("loaded"), F.lit(1).alias("quarantined"))
    for tag in TABLE_TAGS:
        rows = spark.read.schema(ddl(LAYOUTS[tag])).parquet(f"{target}/{tag}")
        # A count of its own, so that an empty table has its row as well.
        held = held.unionByName(rows.agg(F.count(F.lit(1)).alias("loaded")).select(
            F.lit(tag).alias("table_name"), "loaded", F.lit(0).alias("quarantined")))
    return held.groupBy("table_name").agg(
        F.sum(F.col("loaded") + F.col("quarantined")).alias("lines"),
        F.sum("loaded").alias("loaded"), F.sum("quarantined").alias("quarantined"))


UPSERT_KEYS = {"customer": "c_custkey", "orders": "o_orderkey"}


def start_upsert(spark: SparkSession, source: str, target: str, checkpoint: str, tag: str,
                 max_files: int | None = None, buckets: int = 16) -> StreamingQuery:
    """Merge the valid ``tag`` lines of the replay into a table keyed by the
    table's key, a later line replacing an earlier one.

    The row with the greatest line number stays, so repeated lines, reruns and
    restarts leave the table unchanged.
    """
    table = BucketedTable(spark, target, buckets)
    lines = stream_replay_lines(spark, source, max_files=max_files)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.upsert(records.parse_table(batch, tag), batch_id, [UPSERT_KEYS[tag]], "line_no")

    return (lines.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def read_upserted(spark: SparkSession, target: str, tag: str) -> DataFrame:
    return BucketedTable(spark, target).read().select(*[c for c, _ in LAYOUTS[tag]], "line_no")


def _upsert_job(spark: SparkSession, folder: str, tag: str) -> DataFrame:
    from rivulet.session import work_dir
    w = work_dir(spark, f"replay_{tag}_upsert")
    start_upsert(spark, folder, f"{w}/table", f"{w}/checkpoint", tag).awaitTermination()
    return read_upserted(spark, f"{w}/table", tag)


def replay_customer_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Current customer table kept from the replay, keyed by customer key."""
    return _upsert_job(spark, folder, "customer")


def replay_orders_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Current orders table kept from the replay, keyed by order key."""
    return _upsert_job(spark, folder, "orders")
