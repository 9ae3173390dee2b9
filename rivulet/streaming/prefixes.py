"""One stream consumed prefix by prefix: the replay's 25, 50, 75 and 100
percent inputs arrive as successive file drops into one source folder, and
the same checkpoint carries join and total state from one run to the next.
After each run the current totals are recorded for that prefix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import joins as J
from rivulet.operators import records
from rivulet.plans.replay_checks import read_replay
from rivulet.sources.tables import TABLE_TAGS
from rivulet.streaming.replay_jobs import LINE_NO, read_current, start_current_revenue, typed_streams
from rivulet.streaming.sources import partitions_while_starting, state_partitions, stream_replay_lines

PERCENTS = [25, 50, 75, 100]
PREFIX_GROUP = ["c_custkey", "c_name", "c_acctbal", "c_phone", "n_name"]


def slice_of_line(lines: DataFrame, valid_only: bool = False) -> DataFrame:
    """Each line's slice tag; lines without a readable one go with the last slice."""
    status = records.line_status(lines)
    if valid_only:
        status = status.where(F.col("reason").isNull())
    tag = F.get(F.col("_fields"), F.size("_fields") - 2)
    pct = F.when(tag.isin(*records.SLICE_TAGS), tag.cast("int")).otherwise(F.lit(100))
    return status.select("line_no", "line", pct.alias("pct"))


def run_prefixes(spark: SparkSession, lines: DataFrame, work: str,
                 nation_name: str = "CANADA", order_day: str = "1995-02-06",
                 flag: str = "R") -> DataFrame:
    """Drop each prefix's new lines into ``work/source``, run the stream to
    the end on ``work/checkpoint``, stop, record the totals; repeat."""
    sliced = slice_of_line(lines)
    recorded = None
    for pct in PERCENTS:
        (sliced.where(F.col("pct") == pct).select("line_no", "line").orderBy("line_no")
         .write.mode("overwrite").parquet(f"{work}/source/step{pct:03d}"))
        with partitions_while_starting(spark, state_partitions(spark)):
            q = start_current_revenue(spark, f"{work}/source", f"{work}/out",
                                      f"{work}/checkpoint", group=PREFIX_GROUP,
                                      nation_name=nation_name, order_day=order_day,
                                      orders_since=None, flag=flag, file_glob="*.parquet",
                                      recursive=True)
        q.awaitTermination()
        q.stop()
        totals = read_current(spark, f"{work}/out", PREFIX_GROUP) if _has_output(
            spark, f"{work}/out") else None
        if totals is not None:
            totals.withColumn("pct", F.lit(pct)).write.mode("overwrite").parquet(
                f"{work}/totals/pct={pct}")
    if recorded is None and _has_output(spark, f"{work}/totals"):
        recorded = spark.read.parquet(f"{work}/totals")
    if recorded is None:
        schema = "pct int, c_custkey bigint, c_name string, c_acctbal double, c_phone string, " \
                 "n_name string, revenue double, updates bigint"
        return spark.createDataFrame([], schema)
    return recorded.select(F.col("pct").cast("int"), *PREFIX_GROUP, "revenue",
                           F.col("updates").cast("bigint"))


def _has_output(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def revenue_at_replay_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """Final CANADA, 1995-02-06 totals after each cumulative replay prefix."""
    from rivulet.session import work_dir
    return run_prefixes(spark, read_replay(spark, folder), work_dir(spark, "replay_prefixes"))


def revenue_at_replay_prefixes_updates(spark: SparkSession, folder: str, nation_name: str = "CANADA",
                                       order_day: str = "1995-02-06", flag: str = "R") -> DataFrame:
    """Per prefix, the joined rows made only of its lines, how many of them were
    complete only after a later slice had begun, and their customers."""
    from rivulet.session import work_dir
    w = work_dir(spark, "prefix_updates")
    tables = {tag: table.withColumnRenamed("slice", f"{tag}_slice")
              for tag, table in typed_streams(stream_replay_lines(spark, folder), any_slice=False).items()}
    joined = J.returned_lines(tables, nation_name=nation_name, order_day=order_day, flag=flag,
                              extra={tag: [LINE_NO[tag], f"{tag}_slice"] for tag in TABLE_TAGS})
    with partitions_while_starting(spark, state_partitions(spark)):
        query = (joined.select("c_custkey", F.greatest(*LINE_NO.values()).alias("done"),
                               F.greatest(*[f"{tag}_slice" for tag in TABLE_TAGS]).alias("slice"))
                 .writeStream.format("parquet").option("path", f"{w}/joined")
                 .option("checkpointLocation", f"{w}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    valid = slice_of_line(read_replay(spark, folder), valid_only=True)
    later = valid.agg(*[F.min(F.when(F.col("pct") > p, F.col("line_no"))).alias(f"after{p}") for p in PERCENTS])
    prefixes = later.select(F.explode(F.array(*[
        F.struct(F.lit(p).alias("pct"), F.col(f"after{p}").alias("after")) for p in PERCENTS])).alias("p")).select("p.*")
    rows = spark.read.schema("c_custkey bigint, done bigint, slice int").parquet(f"{w}/joined")
    reached = rows.withColumn("prefix", F.explode(F.array(*map(F.lit, PERCENTS)))).where("slice <= prefix")
    counts = (reached.join(F.broadcast(prefixes), F.col("pct") == F.col("prefix")).groupBy("prefix")
              .agg(F.count(F.lit(1)).alias("updates"),
                   F.count(F.when(F.col("done") > F.col("after"), 1)).alias("late_updates"),
                   F.countDistinct("c_custkey").alias("customers")))
    return prefixes.join(counts, F.col("pct") == F.col("prefix"), "left").select(
        "pct", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("updates", "late_updates", "customers")])
