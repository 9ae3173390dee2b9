"""Table layouts and batch readers.

The four order tables keep the public TPC-H column order. The same order is
the field order of a replay line, so one layout list drives reading Parquet,
serialising rows to text and parsing text back to rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Column layouts (name, Spark SQL type) of the four source tables, in TPC-H order.
NATION_COLUMNS = [
    ("n_nationkey", "int"), ("n_name", "string"), ("n_regionkey", "int"),
    ("n_comment", "string"),
]
CUSTOMER_COLUMNS = [
    ("c_custkey", "bigint"), ("c_name", "string"), ("c_address", "string"),
    ("c_nationkey", "int"), ("c_phone", "string"), ("c_acctbal", "double"),
    ("c_mktsegment", "string"), ("c_comment", "string"),
]
ORDERS_COLUMNS = [
    ("o_orderkey", "bigint"), ("o_custkey", "bigint"), ("o_orderstatus", "string"),
    ("o_totalprice", "double"), ("o_orderdate", "date"), ("o_orderpriority", "string"),
    ("o_clerk", "string"), ("o_shippriority", "int"), ("o_comment", "string"),
]
LINEITEM_COLUMNS = [
    ("l_orderkey", "bigint"), ("l_partkey", "bigint"), ("l_suppkey", "bigint"),
    ("l_linenumber", "int"), ("l_quantity", "double"), ("l_extendedprice", "double"),
    ("l_discount", "double"), ("l_tax", "double"), ("l_returnflag", "string"),
    ("l_linestatus", "string"), ("l_shipdate", "date"), ("l_commitdate", "date"),
    ("l_receiptdate", "date"), ("l_shipinstruct", "string"), ("l_shipmode", "string"),
    ("l_comment", "string"),
]

# Replay table tag -> column layout; the tag order is parent before child.
LAYOUTS = {
    "nation": NATION_COLUMNS,
    "customer": CUSTOMER_COLUMNS,
    "orders": ORDERS_COLUMNS,
    "lineitem": LINEITEM_COLUMNS,
}
TABLE_TAGS = list(LAYOUTS)

# Source table name of each replay tag in a folder of Parquet tables.
SOURCE_TABLES = {tag: f"src_{tag}" for tag in TABLE_TAGS}

# Key that orders each table when it is cut into slices; exact copies tie.
SLICE_ORDER = {
    "nation": ["n_nationkey"],
    "customer": ["c_custkey"],
    "orders": ["o_orderkey"],
    "lineitem": ["l_orderkey", "l_linenumber"],
}

# Child table -> (child column, parent table, parent column).
PARENT_LINKS = {
    "customer": ("c_nationkey", "nation", "n_nationkey"),
    "orders": ("o_custkey", "customer", "c_custkey"),
    "lineitem": ("l_orderkey", "orders", "o_orderkey"),
}

REPLAY_LINES_SCHEMA = "line_no bigint, line string"
RESULT_LOG_SCHEMA = ("line_no bigint, c_custkey bigint, c_name string, revenue double, "
                     "c_acctbal double, n_name string")
APP_PAYMENTS_SCHEMA = "seq bigint, order_ref string, source string, amount bigint"
PARTNER_PAYMENTS_SCHEMA = ("seq bigint, order_ref string, source string, status string, "
                           "amount bigint")
ROUTE_ROWS_SCHEMA = "seq bigint, route int, a int, b int"


def ddl(columns: list[tuple[str, str]]) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in columns)


def struct_of(columns: list[tuple[str, str]]) -> T.StructType:
    return T.StructType.fromDDL(ddl(columns))


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a folder; filters and projections reach the scan."""
    return spark.read.parquet(table_path(folder, name))


def read_source(spark: SparkSession, folder: str, tag: str) -> DataFrame:
    """A source order table by replay tag, with columns in layout order."""
    df = read_table(spark, folder, SOURCE_TABLES[tag])
    return df.select(*[df[c].cast(k).alias(c) for c, k in LAYOUTS[tag]])


def read_sources(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {tag: read_source(spark, folder, tag) for tag in TABLE_TAGS}
