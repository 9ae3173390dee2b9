"""The nation -> customer -> orders -> lineitem join chain.

Each step is an inner equi-join, so null keys never match and every copy of
a row on either side yields its own output row. Filters are applied to each
table before it joins, and each side is projected to the columns the rest of
the chain needs, so predicates and column pruning reach the Parquet scans.
Spark chooses broadcast or sort-merge joins from size estimates, adaptive
execution splits skewed join partitions (one order may hold a large share of
all lines), and the runtime bloom filter lets a selective orders side prune
the lineitem scan before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Customer columns carried through the chain (market segment is not kept).
CUSTOMER_FIELDS = ["c_custkey", "c_name", "c_address", "c_nationkey", "c_phone",
                   "c_acctbal", "c_comment"]
# In a stream nothing splits a hot key, and all customers belong to a few nations.
# The checkpoints of running streams rely on this number.
NATION_COPIES = 256
# The group of the running revenue query: customer and nation attributes.
CUSTOMER_GROUP = ["c_custkey", "c_name", "c_address", "c_phone", "c_acctbal",
                  "c_comment", "n_name"]
# The group of the batch evaluation (five attributes).
EVALUATION_GROUP = ["c_custkey", "c_name", "c_acctbal", "c_phone", "n_name"]


def _as_date(day: str | dt.date) -> Column:
    return F.lit(day if isinstance(day, dt.date) else dt.date.fromisoformat(day))


def filter_nation(nation: DataFrame, name: str | None) -> DataFrame:
    """Keep nations named exactly ``name`` (case and spaces matter)."""
    return nation if name is None else nation.where(F.col("n_name") == F.lit(name))


def filter_order_day(orders: DataFrame, day: str | dt.date | None) -> DataFrame:
    """Keep orders dated exactly ``day``."""
    return orders if day is None else orders.where(F.col("o_orderdate") == _as_date(day))


def filter_order_since(orders: DataFrame, day: str | dt.date | None) -> DataFrame:
    """Keep orders dated on or after ``day``; null dates fail."""
    return orders if day is None else orders.where(F.col("o_orderdate") >= _as_date(day))


def filter_returned(lineitem: DataFrame, flag: str | None = "R") -> DataFrame:
    """Keep lines whose return flag is exactly ``flag``."""
    return lineitem if flag is None else lineitem.where(F.col("l_returnflag") == F.lit(flag))


def join_nation_customer(nation: DataFrame, customer: DataFrame,
                         residual: Column | None = None,
                         nation_extra: list[str] = (),
                         customer_extra: list[str] = (), nation_copies: int = 1) -> DataFrame:
    """Customers with their nation name, on c_nationkey = n_nationkey.

    ``residual`` is an extra test on each matched pair, evaluated after the
    key match; by default there is none. With ``nation_copies`` each nation is
    copied so many times, and its customers spread over the copies.
    """
    n = nation.select("n_nationkey", "n_name", *nation_extra)
    c = customer.select(*CUSTOMER_FIELDS, *customer_extra)
    cond = F.col("c_nationkey") == F.col("n_nationkey")
    if residual is not None:
        cond = cond & residual
    if nation_copies == 1:
        return c.join(n, cond, "inner")
    n = n.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(nation_copies - 1))))
    c = c.withColumn("_spread", F.pmod(F.xxhash64("c_custkey"), F.lit(nation_copies)).cast("int"))
    return c.join(n, cond & (F.col("_spread") == F.col("_copy")), "inner").drop("_spread", "_copy")


def join_customer_orders(nation_customer: DataFrame, orders: DataFrame,
                         orders_extra: list[str] = ()) -> DataFrame:
    """Nation-tagged customers extended with the keys of their orders."""
    o = orders.select("o_orderkey", "o_custkey", *orders_extra)
    return (nation_customer.join(o, F.col("c_custkey") == F.col("o_custkey"), "inner")
            .drop("o_custkey"))


def join_orders_lineitem(customer_orders: DataFrame, lineitem: DataFrame,
                         lineitem_extra: list[str] = ()) -> DataFrame:
    """Every order line with its order, customer and nation."""
    li = lineitem.select("l_orderkey", "l_extendedprice", "l_discount", *lineitem_extra)
    return (customer_orders.join(li, F.col("o_orderkey") == F.col("l_orderkey"), "inner")
            .drop("l_orderkey"))


def returned_lines(tables: dict[str, DataFrame], *, nation_name: str | None = None,
                   order_day: str | dt.date | None = None,
                   orders_since: str | dt.date | None = None,
                   flag: str | None = "R",
                   extra: dict[str, list[str]] | None = None, nation_copies: int = 1) -> DataFrame:
    """The filtered four-table chain: one row per joined combination.

    ``tables`` maps ``nation, customer, orders, lineitem`` to frames in the
    source layouts; ``extra`` names further columns to carry per table.
    """
    extra = extra or {}
    nation = filter_nation(tables["nation"], nation_name)
    orders = filter_order_since(filter_order_day(tables["orders"], order_day), orders_since)
    lineitem = filter_returned(tables["lineitem"], flag)
    nc = join_nation_customer(nation, tables["customer"],
                              nation_extra=extra.get("nation", []),
                              customer_extra=extra.get("customer", []), nation_copies=nation_copies)
    nco = join_customer_orders(nc, orders, orders_extra=extra.get("orders", []))
    return join_orders_lineitem(nco, lineitem, lineitem_extra=extra.get("lineitem", []))
