"""Dense row numbers and slices in a total order, without a single-task window.

A window ordered over a whole table runs in one task. Instead, rows are
range-partitioned on the order (Spark samples the bounds), sorted within each
partition, and numbered locally; a table of per-partition counts, one row per
partition, gives each partition its offset. A unique tie-breaker joins the
range key so that a value repeated in a third of all rows still spreads over
many partitions. The partitioned rows are checkpointed to the shared
checkpoint folder before counting, so counts and local numbers come from the
same materialised data even if executors are lost and upstream shuffles
replay in another order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.session import checkpoint_root, shuffle_partitions

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def _order_columns(order: list[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def number_rows(df: DataFrame, order: list[str | Column], out: str = "row_no",
                partitions: int | None = None) -> DataFrame:
    """Add ``out``: 0..n-1 in ``order``; rows equal in ``order`` get distinct
    numbers in an arbitrary order among themselves."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or shuffle_partitions(spark)
    cols = _order_columns(order)
    ranged = (df.withColumn("_tb", F.monotonically_increasing_id())
                .repartitionByRange(n, *cols, F.col("_tb"))
                .sortWithinPartitions(*cols, F.col("_tb"))
                .withColumn("_pid", F.spark_partition_id())
                .withColumn("_pos", F.monotonically_increasing_id()
                            .bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))))
    ranged = ranged.checkpoint(eager=True)
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a proven bound, so the offsets are broadcast.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (ranged.join(F.broadcast(offsets), "_pid")
                  .withColumn(out, F.col("_off") + F.col("_pos"))
                  .drop("_tb", "_pid", "_pos", "_off"))


def slice_index(row_no: Column, total: Column, parts: int = 4) -> Column:
    """Zero-based part of row ``row_no`` when ``total`` rows are cut into
    ``parts`` contiguous parts, earlier parts one row larger on remainders."""
    q = F.floor(total / parts)
    r = total - q * parts
    head = r * (q + 1)
    return F.when(row_no < head, F.floor(row_no / (q + 1))).otherwise(
        r + F.floor((row_no - head) / F.when(q == 0, F.lit(1)).otherwise(q))).cast("int")


def part_end(total: Column, part: int, parts: int = 4) -> Column:
    """Rows in the first ``part`` parts (``part`` = 1..parts)."""
    q = F.floor(total / parts)
    r = total - q * parts
    return (q * part + F.least(r, F.lit(part))).cast("bigint")
