"""The whole evaluation: source tables to replay text, the text as a stream, and
the streamed revenue against the batch answer after each quarter of the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.functions.money import discounted_price
from rivulet.operators import joins as J
from rivulet.operators import records
from rivulet.plans.replay import PERCENTS, replay_lines, revenue_at_prefixes, sliced_sources
from rivulet.session import work_dir
from rivulet.sources.sinks import changelog_csv_options
from rivulet.sources.tables import TABLE_TAGS
from rivulet.streaming.feeding import feed
from rivulet.streaming.replay_jobs import REVENUE_GROUP, read_updates
from rivulet.streaming.running import start_running_totals
from rivulet.streaming.table_jobs import BATCH_ORDER


def stage_lines(lines: DataFrame, staged: str) -> None:
    """Write replay lines as text to ``staged/slice=<slice>/table_name=<table>``, all in
    one pass. A slice without lines has an empty file."""
    spark = lines.sparkSession
    # A task keeps a file open for each folder; otherwise it would sort its lines first.
    writers = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(writers)
    spark.conf.set(writers, str(len(PERCENTS) * len(TABLE_TAGS)))
    try:
        lines.select("line", "slice", "table_name").write.partitionBy("slice", "table_name").text(staged)
    finally:
        spark.conf.set(writers, before)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(staged).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for pct in PERCENTS:
        if not fs.exists(path(f"{staged}/slice={pct}")):
            lines.select("line").limit(0).write.text(f"{staged}/slice={pct}/table_name={TABLE_TAGS[0]}")


def start_text_revenue(spark: SparkSession, source: str, target: str, checkpoint: str,
                       nation_name: str, order_day: str, flag: str) -> StreamingQuery:
    """Running revenue over replay text that ``stage_lines`` wrote and that arrives in
    ``source``, every update a headerless CSV row under ``target/updates``. Each table
    is parsed from the files of its own folders."""
    lines = spark.readStream.text(source).select(
        F.lit(None).cast("bigint").alias("line_no"), F.col("value").alias("line"), "table_name")
    tables = {tag: records.parse_table(lines.where(F.col("table_name") == tag), tag) for tag in TABLE_TAGS}
    joined = J.returned_lines(tables, nation_name=nation_name, order_day=order_day, flag=flag,
                              extra={"lineitem": ["l_linenumber"]}, nation_copies=J.NATION_COPIES)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").options(**changelog_csv_options()).csv(
            f"{target}/updates/batch_id={batch_id}")

    return start_running_totals(joined, checkpoint, REVENUE_GROUP, BATCH_ORDER, discounted_price(), write, endless=True)


def totals_at_prefixes(updates: DataFrame) -> DataFrame:
    """``pct, c_custkey, stream_revenue, updates`` from updates whose ``batch_id``
    0 to 3 tells the quarter that brought them."""
    last = F.max(F.struct("update_no", "revenue"))
    steps = updates.groupBy("batch_id", *REVENUE_GROUP).agg(last.alias("last"))
    reached = steps.withColumn("pct", F.explode(F.array(*map(F.lit, PERCENTS)))).where(
        F.col("pct") > F.col("batch_id") * 25)
    return (reached.groupBy("pct", *REVENUE_GROUP).agg(F.max("last").alias("last"))
            .groupBy("pct", "c_custkey").agg(F.sum("last.revenue").alias("stream_revenue"),
                                             F.sum("last.update_no").alias("updates")))


def stream_batch_evaluation(spark: SparkSession, folder: str, nation_name: str = "CANADA",
                            order_day: str = "1995-02-06", flag: str = "R") -> DataFrame:
    """Per quarter and customer, the streamed and the batch revenue and whether
    they match. Rows that can't be written as lines are kept under ``rejects``;
    only they make the two differ."""
    w = work_dir(spark, "stream_batch_evaluation")
    tables = sliced_sources(spark, folder)
    lines, rejects = replay_lines(spark, folder, tables, "evaluation_lines")
    rejects.write.parquet(f"{w}/rejects")
    stage_lines(lines, f"{w}/staged")
    feed(spark, f"{w}/staged", f"{w}/source", [[f"slice={pct}"] for pct in PERCENTS], lambda: start_text_revenue(
        spark, f"{w}/source", f"{w}/out", f"{w}/checkpoint", nation_name, order_day, flag))
    streamed = totals_at_prefixes(read_updates(spark, f"{w}/out", REVENUE_GROUP, with_batch=True))
    batch = (revenue_at_prefixes(spark, folder, nation_name, order_day, flag, tables)
             .groupBy("pct", "c_custkey").agg(F.sum("revenue").alias("batch_revenue")))
    stream_revenue, batch_revenue = F.col("stream_revenue"), F.col("batch_revenue")
    status = (F.when(stream_revenue.isNull(), "missing").when(batch_revenue.isNull(), "extra")
               .when(F.abs(stream_revenue - batch_revenue) <= 0.01, "match").otherwise("mismatch"))
    return (streamed.join(batch, ["pct", "c_custkey"], "full")
            .where(stream_revenue.isNotNull() | batch_revenue.isNotNull())
            .select("pct", "c_custkey", "stream_revenue", "batch_revenue",
                    F.coalesce("updates", F.lit(0)).cast("bigint").alias("updates"), status.alias("status")))
