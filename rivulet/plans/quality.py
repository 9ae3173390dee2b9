"""Data-quality checks on the source tables before they are replayed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.numbers import plain_double_text
from rivulet.operators import joins as J
from rivulet.sources.tables import LAYOUTS, PARENT_LINKS, read_sources

# Key columns of each source table.
TABLE_KEYS = {"customer": ["c_custkey"], "orders": ["o_orderkey"],
              "lineitem": ["l_orderkey", "l_linenumber"]}


def source_orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Child row copies per parent key that has no parent row; null parent
    keys are counted in one row per table."""
    t = read_sources(spark, folder)
    out = None
    for child, (child_col, parent, parent_col) in PARENT_LINKS.items():
        per_key = t[child].groupBy(F.col(child_col).cast("bigint").alias("missing_key")).agg(
            F.count(F.lit(1)).alias("row_count"))
        parents = t[parent].select(F.col(parent_col).cast("bigint").alias("missing_key")).distinct()
        orphan = per_key.join(parents, "missing_key", "left_anti")
        part = orphan.select(F.lit(child).alias("table_name"), "missing_key", "row_count")
        out = part if out is None else out.unionByName(part)
    return out


def source_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Keys held by two or more rows, with how many distinct rows share them
    (1 means exact repeats)."""
    t = read_sources(spark, folder)
    out = None
    for tag, keys in TABLE_KEYS.items():
        cols = [c for c, _ in LAYOUTS[tag]]
        distinct = t[tag].groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
        per_key = distinct.groupBy(*keys).agg(F.sum("_copies").alias("copies"),
                                              F.count(F.lit(1)).alias("variants"))
        line = F.col("l_linenumber") if tag == "lineitem" else F.lit(None).cast("int")
        part = per_key.where(F.col("copies") >= 2).select(
            F.lit(tag).alias("table_name"), F.col(keys[0]).cast("bigint").alias("first_key"),
            line.alias("line_number"), "copies", "variants")
        out = part if out is None else out.unionByName(part)
    return out


COMPOSITE_KEY_COLUMNS = ["c_custkey", "c_name", "c_acctbal", "c_phone", "n_name", "c_address",
                         "c_comment"]


def composite_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct customer groups that a separator-free concatenated key would
    merge: such a key cannot tell ``("ab", "c")`` from ``("a", "bc")``, which
    is why the jobs group on the columns themselves."""
    t = read_sources(spark, folder)
    groups = J.join_nation_customer(t["nation"], t["customer"]).select(
        *COMPOSITE_KEY_COLUMNS).distinct()

    def text(c: str):
        v = plain_double_text(F.col(c)) if c == "c_acctbal" else F.col(c).cast("string")
        return F.coalesce(v, F.lit("null"))
    keyed = groups.withColumn("composite_key", F.concat(*[text(c) for c in COMPOSITE_KEY_COLUMNS]))
    return (keyed.groupBy("composite_key")
            .agg(F.count(F.lit(1)).alias("group_count"), F.min("c_custkey").alias("min_custkey"),
                 F.max("c_custkey").alias("max_custkey"))
            .where(F.col("group_count") >= 2))
