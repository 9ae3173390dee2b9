"""Jobs over a saved result changelog (``result_log``) of the streamed query.

The log lists, for each update, the customer, the running lost revenue, the
balance and the nation name, in file order (``line_no``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import changelog as C
from rivulet.operators import joins as J
from rivulet.operators.numbering import number_rows
from rivulet.operators.scans import running_totals
from rivulet.plans.revenue import NATION_NAME, ORDER_DAY, RETURN_FLAG, revenue_by_group
from rivulet.sources.sinks import changelog_csv_options
from rivulet.sources.tables import RESULT_LOG_SCHEMA, read_sources, read_table

GROUP = ["c_custkey", "c_name", "c_acctbal", "n_name"]
CHANGELOG_CSV_SCHEMA = "c_custkey bigint, c_name string, revenue double, c_acctbal double, n_name string"


def read_result_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "result_log").select(
        *[F.col(c.split()[0]) for c in RESULT_LOG_SCHEMA.split(", ")])


def read_changelog_csv(spark: SparkSession, path: str) -> DataFrame:
    """A headerless five-column changelog, with its explicit schema, from all CSV
    files below ``path``.

    ``line_no`` numbers the rows 0, 1, ... in the order they were written: by file
    path, which sorts by writing time, and then by place in the file. Values may
    hold line breaks, so a file is read by one task; write files of moderate size.
    """
    rows = (spark.read.schema(CHANGELOG_CSV_SCHEMA).options(**changelog_csv_options(), multiLine="true",
                                                            recursiveFileLookup="true").csv(path)
            .select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
                    F.monotonically_increasing_id().alias("_place")))
    return number_rows(rows, ["_file", "_block", "_place"], out="line_no").drop("_file", "_block", "_place")


def saved_changelog_updates(spark: SparkSession, path: str) -> DataFrame:
    """Every row of a saved changelog by ``position``, with the customer group's
    ``update_no`` 1, 2, ..."""
    log = read_changelog_csv(spark, path).withColumnRenamed("line_no", "position")
    return running_totals(log, GROUP, "position", {}, count="update_no").select(
        "position", "c_custkey", "c_name", "revenue", "c_acctbal", "n_name", "update_no")


def compact_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Largest revenue per customer group, as the evaluation compacts."""
    return C.compact_max(read_result_log(spark, folder), GROUP).select(*GROUP, "revenue")


def compact_changelog_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Latest non-null revenue per customer group, right even when totals fall."""
    return C.compact_latest(read_result_log(spark, folder), GROUP)


def changelog_monotonic_check(spark: SparkSession, folder: str) -> DataFrame:
    """Every step where a customer's streamed total falls."""
    steps = C.falling_steps(read_result_log(spark, folder), GROUP)
    return steps.select("line_no", *GROUP, "prev_revenue", "revenue")


def changelog_restart_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that repeat an earlier row of the same customer exactly."""
    compare = ["c_custkey", "c_name", "revenue", "c_acctbal", "n_name"]
    rows = C.repeated_rows(read_result_log(spark, folder), compare)
    return rows.select("line_no", "c_custkey", "revenue", "first_line_no")


def reconcile_stream_batch(spark: SparkSession, folder: str, nation_name: str = NATION_NAME,
                           order_day: str = ORDER_DAY, flag: str = RETURN_FLAG,
                           log: DataFrame | None = None) -> DataFrame:
    """Compacted streamed totals against the batch answer, per customer group. The
    changelog is ``log``, by default the table ``result_log``."""
    streamed = C.compact_latest(read_result_log(spark, folder) if log is None else log, GROUP).select(
        *GROUP, F.col("revenue").alias("stream_revenue"), F.lit(True).alias("_s_in"))
    rows = J.returned_lines(read_sources(spark, folder), nation_name=nation_name,
                            order_day=order_day, flag=flag)
    batch = (revenue_by_group(rows, GROUP).where(F.col("revenue").isNotNull())
             .select(*GROUP, F.col("revenue").alias("batch_revenue"),
                     F.lit(True).alias("_in_batch")))
    s = streamed.select(*[F.col(c).alias(f"_s_{c}") for c in GROUP], "stream_revenue", "_s_in")
    cond = [F.col(c).eqNullSafe(F.col(f"_s_{c}")) for c in GROUP]
    joined = batch.join(s, cond, "full_outer")
    keys = [F.coalesce(F.col(c), F.col(f"_s_{c}")).alias(c) for c in GROUP]
    in_batch, in_stream = F.col("_in_batch").isNotNull(), F.col("_s_in").isNotNull()
    status = (F.when(in_batch & in_stream,
                     F.when(F.abs(F.col("stream_revenue") - F.col("batch_revenue")) <= 0.01,
                            "match").otherwise("mismatch"))
              .when(in_batch, "missing").otherwise("extra"))
    return joined.select(*keys, "stream_revenue", "batch_revenue", status.alias("status"))


def write_reconciliation(spark: SparkSession, folder: str, target: str, changelog: str | None = None) -> None:
    """Write the comparison as a Parquet table; ``changelog`` may name saved CSV files."""
    log = read_changelog_csv(spark, changelog) if changelog else None
    reconcile_stream_batch(spark, folder, log=log).write.mode("overwrite").parquet(target)
