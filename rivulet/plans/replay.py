"""Building the multiplexed replay from the source tables, and slicing.

Each table's rows, every copy kept, are ordered by key and cut into four
contiguous, near-equal quarters (slices 25, 50, 75, 100). Every row becomes
one text line ``fields|slice|table``; the lines of all four tables are
shuffled within each slice from a seed and numbered, all slice-25 lines
first. The four cumulative replay files are exact prefixes of one another.

The quarters are cut at keys that range counts find, without moving a row.
Positions come from the distributed numbering operator (range partitioning
plus per-partition offsets), so no step orders a whole table in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.money import discounted_price
from rivulet.functions.text import csv_wrap
from rivulet.operators import joins as J
from rivulet.operators import records
from rivulet.operators.numbering import number_rows, part_end
from rivulet.operators.selection import with_part
from rivulet.plans.revenue import NATION_NAME, ORDER_DAY, RETURN_FLAG
from rivulet.session import materialise, work_dir
from rivulet.sources.sinks import csv_options
from rivulet.sources.tables import LAYOUTS, SLICE_ORDER, read_sources

PERCENTS = [25, 50, 75, 100]
DEFAULT_SEED = 42


def _line_number(tag: str):
    return F.col("l_linenumber") if tag == "lineitem" else F.lit(None).cast("int")


def with_slice(table: DataFrame, tag: str) -> DataFrame:
    """Add ``slice``: 25, 50, 75 or 100, the quarter of the table in key order
    that a row belongs to. The quarters' first keys are looked up, so no row moves."""
    total = table.count()
    ends = [total // 4 * i + min(i, total % 4) for i in (1, 2, 3)]
    return with_part(table, SLICE_ORDER[tag], ends, "_quarter", total).withColumn(
        "slice", ((F.col("_quarter") + 1) * 25).cast("int")).drop("_quarter")


def sliced_sources(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The source tables by tag, every row with its slice."""
    return {tag: with_slice(table, tag) for tag, table in read_sources(spark, folder).items()}


def slice_source_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct source row with its slice and number of copies there."""
    out = None
    for tag, table in read_sources(spark, folder).items():
        part = with_slice(table, tag).select(
            F.lit(tag).alias("table_name"), F.col(LAYOUTS[tag][0][0]).cast("bigint").alias("first_key"),
            _line_number(tag).alias("line_number"), "slice")
        out = part if out is None else out.unionByName(part)
    return out.groupBy("table_name", "first_key", "line_number", "slice").agg(F.count(F.lit(1)).alias("copies"))


def prefix_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows in the 25, 50, 75 and 100 percent prefixes of each table; only
    the table sizes are needed, since the cut points follow from them."""
    out = None
    for tag, table in read_sources(spark, folder).items():
        n = table.select(SLICE_ORDER[tag][0]).agg(F.count(F.lit(1)).alias("n"))
        part = n.select(F.lit(tag).alias("table_name"),
                        F.explode(F.array(*[F.struct(F.lit(p).alias("pct"),
                                                     part_end(F.col("n"), p // 25).alias("c"))
                                            for p in PERCENTS])).alias("x"))
        part = part.select("table_name", F.col("x.pct").alias("pct"),
                           F.col("x.c").alias("row_count"))
        out = part if out is None else out.unionByName(part)
    return out


def serialize_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Source rows that cannot be written as replay lines, with the first
    offending column, copies merged."""
    out = None
    for tag, table in read_sources(spark, folder).items():
        first = LAYOUTS[tag][0][0]
        bad = table.withColumn("column_name", records.first_forbidden_column(tag)).where(
            F.col("column_name").isNotNull())
        part = (bad.groupBy(*[c for c, _ in LAYOUTS[tag]], "column_name")
                .agg(F.count(F.lit(1)).alias("copies"))
                .select(F.lit(tag).alias("table_name"),
                        F.col(first).cast("bigint").alias("first_key"),
                        _line_number(tag).alias("line_number"), "column_name", "copies"))
        out = part if out is None else out.unionByName(part)
    return out


def replay_lines(spark: SparkSession, folder: str, tables: dict[str, DataFrame] | None = None,
                 job: str | None = None) -> tuple[DataFrame, DataFrame]:
    """``(lines, rejects)``: every writable source row as ``table_name, slice,
    line`` (one row per copy), and the rows set aside because a value holds
    a delimiter or line break.

    ``tables`` are the ``sliced_sources`` of ``folder`` where the caller has them. With
    ``job`` all rows are materialised first, so that reading both makes the lines once."""
    sliced = None
    for tag, table in (tables or sliced_sources(spark, folder)).items():
        part = table.select(
            F.lit(tag).alias("table_name"), "slice",
            csv_wrap(records.replay_payload(tag, F.col("slice"))).alias("line"),
            records.first_forbidden_column(tag).alias("column_name"),
            F.col(LAYOUTS[tag][0][0]).cast("bigint").alias("first_key"), _line_number(tag).alias("line_number"))
        sliced = part if sliced is None else sliced.unionByName(part)
    if job:
        sliced = materialise(sliced, job)
    lines = sliced.where(F.col("column_name").isNull()).select("table_name", "slice", "line")
    rejects = sliced.where(F.col("column_name").isNotNull()).select(
        "table_name", "first_key", "line_number", "column_name")
    return lines, rejects


def shuffle_lines(lines: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Number lines 0..n-1: slice by slice, and within a slice in a
    pseudo-random order fixed by ``seed`` and the line text, so the result
    does not depend on partitioning or cluster size."""
    h = F.xxhash64(F.lit(seed), F.col("table_name"), F.col("line"))
    keyed = lines.withColumn("_h", h)
    numbered = number_rows(keyed, ["slice", "_h", "table_name", "line"], out="position_no")
    return numbered.drop("_h")


def build_replay(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Write the shuffled multiplexed replay as four cumulative files, and list its
    lines: ``table_name, slice, line, position_no``.

    The files hold two and a half times the replay, so they are written with gzip,
    which Spark's readers and streams unpack by themselves."""
    return write_replay(spark, folder, work_dir(spark, "replay"), seed, "gzip").select(
        "table_name", "slice", "line", "position_no")


def shuffle_replay_slices(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """The replay lines with seeded positions: ``position_no, slice, table_name, line``."""
    lines, _ = replay_lines(spark, folder)
    return shuffle_lines(lines, seed).select("position_no", "slice", "table_name", "line")


def write_replay(spark: SparkSession, folder: str, target: str, seed: int = DEFAULT_SEED,
                 compression: str = "none") -> DataFrame:
    """Write the replay as four cumulative one-column CSV folders
    ``data25 .. data100`` (each a prefix of the next, part files in position
    order) and the rejected rows to ``rejects``; returns the numbered lines.
    ``compression`` is any that Spark's CSV writer knows.

    Numbered lines sit in range partitions of position, so sorting within
    partitions keeps part files in global order without another shuffle.
    """
    lines, rejects = replay_lines(spark, folder)
    numbered = shuffle_lines(lines, seed)
    rejects.write.mode("overwrite").parquet(f"{target}/rejects")
    payload = F.when(F.col("line").startswith('"'),
                     F.replace(F.col("line").substr(F.lit(2), F.length("line") - F.lit(2)),
                               F.lit('""'), F.lit('"'))).otherwise(F.col("line"))
    for pct in PERCENTS:
        (numbered.where(F.col("slice") <= pct).sortWithinPartitions("position_no")
         .select(payload.alias("value"))
         .write.mode("overwrite").options(**csv_options(), compression=compression).csv(f"{target}/data{pct}"))
    return numbered


def replay_roundtrip_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Source rows that do not come back equal after writing them as replay
    lines and parsing the lines back (copies merged), and why.

    Each row is written and parsed back within the same row; only rows that do not
    survive are grouped, to merge their copies."""
    out = None
    for tag, table in read_sources(spark, folder).items():
        cols = [c for c, _ in LAYOUTS[tag]]
        first = cols[0]
        # Exploding the line makes it a column that the parser below reads many times
        # but that is worked out once.
        line = csv_wrap(records.replay_payload(tag, F.lit(25)))
        rows = table.select("*", records.first_forbidden_column(tag).alias("_bad"),
                            F.explode(F.array(line)).alias("_line"))
        rows = records.parse_inline(rows, "_line", tag, "_p_")
        same = F.col("_p_ok")
        for c in cols:
            same = same & F.col(c).eqNullSafe(F.col(f"_p_{c}"))
        reason = F.when(F.col("_bad").isNotNull(), "rejected").when(~same, "changed")
        # A filter on the reason would parse the line again for every column it tests.
        lost = rows.select(*cols, F.explode(F.array_compact(F.array(reason))).alias("reason"))
        part = (lost.groupBy(*cols, "reason").agg(F.count(F.lit(1)).alias("copies"))
                .select(F.lit(tag).alias("table_name"), F.col(first).cast("bigint").alias("first_key"),
                        _line_number(tag).alias("line_number"), "copies", "reason"))
        out = part if out is None else out.unionByName(part)
    return out


def revenue_at_prefixes(spark: SparkSession, folder: str, nation_name: str = NATION_NAME,
                        order_day: str = ORDER_DAY, flag: str = RETURN_FLAG,
                        tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """Batch answer of the one-nation, one-day query at the 25, 50, 75 and
    100 percent prefixes of every table, joining once.

    A joined row belongs to a prefix if all of its four rows do, that is if their
    largest slice does. ``tables`` are the ``sliced_sources`` of ``folder`` where the
    caller has them.
    """
    tables = {tag: t.withColumnRenamed("slice", f"{tag}_slice")
              for tag, t in (tables or sliced_sources(spark, folder)).items()}
    slices = [f"{tag}_slice" for tag in tables]
    joined = J.returned_lines(tables, nation_name=nation_name, order_day=order_day, flag=flag,
                              extra={tag: [f"{tag}_slice"] for tag in tables})
    sums = joined.groupBy(*J.EVALUATION_GROUP, F.greatest(*slices).alias("complete")).agg(
        F.sum(discounted_price()).alias("revenue"))
    reached = sums.withColumn("pct", F.explode(F.array(*map(F.lit, PERCENTS)))).where("complete <= pct")
    return reached.groupBy("pct", *J.EVALUATION_GROUP).agg(F.sum("revenue").alias("revenue")).select(
        "pct", "c_custkey", "c_name", "c_acctbal", "c_phone", "n_name", "revenue")
