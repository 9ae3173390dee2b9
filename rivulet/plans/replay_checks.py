"""Jobs over the multiplexed replay stream read as a table.

They route and type the replay lines, set aside lines no parser accepts, and
measure the stream's shape: slice balance, orphans, children arriving before
parents, repeated lines and unknown tags. Positions in arrival order come
from the distributed numbering operator, never from a global window.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.operators import records
from rivulet.operators.inference import infer_types, tagged_fields, typed_rows
from rivulet.operators.numbering import number_rows
from rivulet.operators.selection import cuts_at
from rivulet.session import materialise, work_dir
from rivulet.sources.tables import LAYOUTS, PARENT_LINKS, TABLE_TAGS, read_table


def read_replay(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "replay_lines").select("line_no", "line")


def demux_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Lines routed to the four tables by tag: ``line_no, table_name, payload``."""
    return records.demux(read_replay(spark, folder))


def write_demux(lines: DataFrame, target: str) -> None:
    """Land routed lines in one folder per table, reading the input once."""
    (records.demux(lines).write.mode("overwrite")
     .partitionBy("table_name").parquet(target))


def parse_replay(spark: SparkSession, folder: str, tag: str) -> DataFrame:
    """Typed rows of the valid ``tag`` lines."""
    return records.parse_table(read_replay(spark, folder), tag)


def parse_replay_nation(spark: SparkSession, folder: str) -> DataFrame:
    return parse_replay(spark, folder, "nation")


def parse_replay_customer(spark: SparkSession, folder: str) -> DataFrame:
    return parse_replay(spark, folder, "customer")


def parse_replay_orders(spark: SparkSession, folder: str) -> DataFrame:
    return parse_replay(spark, folder, "orders")


def parse_replay_lineitem(spark: SparkSession, folder: str) -> DataFrame:
    return parse_replay(spark, folder, "lineitem")


def quarantine_replay_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines no parser accepts, with the first reason each one fails."""
    return records.quarantine(read_replay(spark, folder))


def replay_unknown_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per unknown table tag, so dropped input is visible."""
    lines = records.with_payload(read_replay(spark, folder))
    return (lines.where(~F.col("table_name").isin(*TABLE_TAGS))
            .groupBy(F.col("table_name").alias("tag"))
            .agg(F.count(F.lit(1)).alias("lines"), F.min("line_no").alias("first_line_no")))


def replay_duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines stored more than once, compared byte for byte."""
    return (read_replay(spark, folder).groupBy("line")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("line_no").alias("first_line_no"),
                 F.max("line_no").alias("last_line_no"))
            .where(F.col("copies") >= 2))


def _valid_keys(lines: DataFrame) -> DataFrame:
    """``line_no, table_name, slice, key, parent_key`` of every valid line."""
    parts = []
    for tag in TABLE_TAGS:
        first = LAYOUTS[tag][0][0]
        parent = PARENT_LINKS.get(tag)
        parent_key = F.col(parent[0]).cast("bigint") if parent else F.lit(None).cast("bigint")
        parts.append(records.parse_table(lines, tag).select(
            "line_no", F.lit(tag).alias("table_name"), "slice",
            F.col(first).cast("bigint").alias("key"), parent_key.alias("parent_key")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def replay_slice_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Valid lines and distinct keys per table and slice tag, with the
    running count of lines up to each slice."""
    per = (_valid_keys(read_replay(spark, folder)).groupBy("table_name", "slice")
           .agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("key").alias("distinct_keys")))
    # At most four slices per table: the window runs over a handful of rows.
    upto = Window.partitionBy("table_name").orderBy("slice").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return per.withColumn("cumulative", F.sum("lines").over(upto))


def _children_with_parents(lines: DataFrame):
    valid = _valid_keys(lines)
    for child, (_, parent, _) in PARENT_LINKS.items():
        kids = valid.where((F.col("table_name") == child) & F.col("parent_key").isNotNull())
        parents = valid.where(F.col("table_name") == parent)
        yield child, parent, kids, parents


def replay_orphan_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Valid child lines whose parent key appears on no valid parent line."""
    out = None
    for child, parent, kids, parents in _children_with_parents(read_replay(spark, folder)):
        keys = parents.select(F.col("key").alias("parent_key")).distinct()
        part = kids.join(keys, "parent_key", "left_anti").select(
            "line_no", F.lit(child).alias("table_name"), F.lit(parent).alias("parent_table"),
            F.col("parent_key").alias("missing_key"))
        out = part if out is None else out.unionByName(part)
    return out


def replay_child_before_parent(spark: SparkSession, folder: str) -> DataFrame:
    """Valid child lines that arrive before the first valid line of their parent."""
    out = None
    for child, _, kids, parents in _children_with_parents(read_replay(spark, folder)):
        first = parents.groupBy(F.col("key").alias("parent_key")).agg(
            F.min("line_no").alias("parent_line_no"))
        part = (kids.join(first, "parent_key", "inner")
                .where(F.col("line_no") < F.col("parent_line_no"))
                .select("line_no", F.lit(child).alias("table_name"), "parent_key",
                        "parent_line_no",
                        (F.col("parent_line_no") - F.col("line_no")).alias("gap")))
        out = part if out is None else out.unionByName(part)
    return out


def replay_head(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first ``n`` lines in arrival order (a per-partition top-n, then one merge)."""
    head = read_replay(spark, folder).orderBy("line_no").limit(n)
    return head.select((F.row_number().over(Window.orderBy("line_no")) - 1).cast("bigint")
                       .alias("row_no"), "line_no", "line")


def number_replay_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Dense arrival positions 0..n-1 in line_no order."""
    numbered = number_rows(read_replay(spark, folder).select("line_no"), ["line_no"])
    return numbered.select("line_no", "row_no")


def replay_line_at(spark: SparkSession, folder: str, position: int = 75000) -> DataFrame:
    """The line at a zero-based arrival position; empty when there is none.

    The position's line number is found by counting ranges, and a filter on it
    reaches the scan that fetches the text.
    """
    lines = read_replay(spark, folder)
    if not 0 <= position < lines.count():
        return lines.where("false").select(F.lit(position).cast("bigint").alias("row_no"), "line_no", "line")
    [cut] = cuts_at(lines, ["line_no"], [position])
    return lines.where(F.col("line_no") == cut.key[0]).select(
        F.lit(position).cast("bigint").alias("row_no"), "line_no", "line")


def infer_replay_types(spark: SparkSession, folder: str) -> DataFrame:
    """Write the replay's four tables with column types inferred from all values;
    returns the types and the counts that decided them."""
    target = work_dir(spark, "inferred-tables")
    rows = tagged_fields(read_replay(spark, folder))
    types = materialise(infer_types(rows), "inferred-types")
    kinds = defaultdict(list)
    for row in types.orderBy("position").collect():  # one row per column
        kinds[row.table_name].append(row.inferred_type)
    for table, columns in kinds.items():
        typed_rows(rows, table, columns).write.parquet(f"{target}/{table}")
    return types
