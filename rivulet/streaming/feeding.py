"""Feeding a stream in micro-batches of known content, with stops in between.

The rows of a table are cut by position into parts. Each part is written to its
own folder beside the stream's source folder and moved there as a whole when its
turn comes, so it makes up exactly one micro-batch. (Where a file system can't
move a folder at once, let each run take one part.) Jobs here use this to audit
that state survives from batch to batch and over restarts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.operators.numbering import number_rows, slice_index
from rivulet.plans.payments import payment_sides
from rivulet.plans.replay_checks import read_replay
from rivulet.session import materialise, work_dir
from rivulet.streaming.matching import both_sides, start_matching
from rivulet.streaming.replay_jobs import REVENUE_GROUP, read_updates, start_running_revenue
from rivulet.streaming.sources import partitions_while_starting, state_partitions


def part_of_position(row_no: str, total: int, parts: int):
    """1, 2, ... ``parts`` for a row's position; earlier parts hold one row more on a remainder."""
    return slice_index(F.col(row_no), F.lit(total), parts) + 1


def part_end(total: int, part: int, parts: int) -> int:
    """Rows in the first ``part`` parts."""
    return total // parts * part + min(part, total % parts)


def stage_parts(rows: DataFrame, total: int, parts: int, staged: str) -> None:
    """Write numbered ``rows`` to ``staged/<part>``, all parts in one pass."""
    part = part_of_position("_row_no", total, parts).alias("part")
    rows.select(*[c for c in rows.columns if c != "_row_no"], part).write.partitionBy("part").parquet(staged)
    path = rows.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(staged).getFileSystem(rows.sparkSession.sparkContext._jsc.hadoopConfiguration())
    for i in range(1, parts + 1):
        if part_end(total, i, parts) == part_end(total, i - 1, parts):
            rows.drop("_row_no").limit(0).write.parquet(f"{staged}/{i}")
        elif not fs.rename(path(f"{staged}/part={i}"), path(f"{staged}/{i}")):
            raise OSError(f"cannot name part {i} in {staged}")


def feed(spark: SparkSession, staged: str, source: str, runs: list[list[int | str]],
         start: Callable[[], StreamingQuery]) -> None:
    """Move the folders ``staged/<part>`` to ``source`` one after the other, each
    once the stream has taken in the one before. ``runs`` lists the parts of each
    run; the stream stops after a run and ``start`` starts it again."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(staged).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(path(source))
    for run in runs:
        query = None
        for part in run:
            if not fs.rename(path(f"{staged}/{part}"), path(f"{source}/{part}")):
                raise OSError(f"cannot move part {part} to {source}")
            if query is None:
                with partitions_while_starting(spark, state_partitions(spark)):
                    query = start()
            query.processAllAvailable()
        query.stop()


def replay_restart_resume(spark: SparkSession, folder: str, nation_name: str = "CANADA",
                          order_day: str = "1995-02-06", flag: str = "R") -> DataFrame:
    """Every update of the running revenue over a replay that arrives in four
    micro-batches, with a stop after the second: the update, its ``batch_no`` and
    its ``run_no``."""
    w = work_dir(spark, "replay_restart_resume")
    lines = materialise(number_rows(read_replay(spark, folder), ["line_no"], out="_row_no"), "replay_parts")
    part = part_of_position("_row_no", lines.count(), 4)
    for i in range(1, 5):
        lines.where(part == i).select("line_no", "line").write.parquet(f"{w}/staged/{i}")
    feed(spark, f"{w}/staged", f"{w}/source", [[1, 2], [3, 4]], lambda: start_running_revenue(
        spark, f"{w}/source", f"{w}/out", f"{w}/checkpoint", nation_name=nation_name, order_day=order_day,
        flag=flag, file_glob="*.parquet", recursive=True, any_slice=False, endless=True))
    batch_no = F.col("batch_id").cast("int") + 1
    return read_updates(spark, f"{w}/out", REVENUE_GROUP, with_batch=True).select(
        *REVENUE_GROUP, "update_no", "revenue", batch_no.alias("batch_no"),
        F.when(batch_no <= 2, 1).otherwise(2).alias("run_no"))


def payment_match_stream_cuts(spark: SparkSession, folder: str, cuts: tuple[int, ...] = (1, 4, 16)) -> DataFrame:
    """The pairs of one-to-one payment matching when all payments arrive in 1, 4
    and 16 micro-batches; ``carried`` tells that a pair's earlier row waited from
    an earlier batch."""
    both = both_sides(*payment_sides(spark, folder))
    rows = materialise(number_rows(both, ["seq"], out="_row_no"), "payment_parts")
    total, found = rows.count(), None
    for n in cuts:
        w = work_dir(spark, f"payment_match_{n}")
        stage_parts(rows, total, n, f"{w}/staged")

        def start(w: str = w) -> StreamingQuery:
            arriving = (spark.readStream.schema(both.schema).option("recursiveFileLookup", "true")
                        .parquet(f"{w}/source"))
            return start_matching(arriving, f"{w}/pairs", f"{w}/checkpoint", "once",
                                  lambda pairs: pairs.drop("left_row", "right_row"), endless=True)

        feed(spark, f"{w}/staged", f"{w}/source", [list(range(1, n + 1))], start)
        # Parts follow each other in arrival order, so their first rows tell a row's part.
        firsts = rows.where(F.col("_row_no").isin([part_end(total, i, n) for i in range(n)])).select("seq").collect()
        first_part = sum((F.when(F.least("left_seq", "right_seq") >= r.seq, 1).otherwise(0) for r in firsts), F.lit(0))
        pairs = (spark.read.parquet(f"{w}/pairs")
                 .withColumn("batch_no", F.col("batch_id").cast("int") + 1)
                 .select(F.lit(n).alias("cuts"), F.col("key").alias("order_ref"), "left_seq", "right_seq", "trigger_side",
                         "batch_no", (first_part < F.col("batch_no")).alias("carried")))
        found = pairs if found is None else found.unionByName(pairs)
    return found
