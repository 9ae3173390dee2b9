"""Lost revenue from returned items, computed in batch.

The streamed query keeps, per customer of one nation, the revenue lost to
returned lines of orders placed on one day. These jobs compute the same
answer over whole tables, plus the wider analyses built on the same join
chain: all nations since a date, per nation, per order day, top customers
and approximate distinct counts and quantiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.money import discounted_price
from rivulet.operators import joins as J
from rivulet.sources.tables import read_sources

# Parameters of the streamed query and of its all-nations variant.
NATION_NAME = "CANADA"
ORDER_DAY = "1995-02-06"
RETURN_FLAG = "R"
ORDERS_SINCE = "1995-03-13"


def _sum_or_null(amount):
    """Sum of non-null amounts; null when every amount is null."""
    return F.sum(amount)


def revenue_by_group(joined: DataFrame, group: list[str], *, updates: bool = False) -> DataFrame:
    """Sum of discounted prices per group (nulls group together)."""
    aggs = [_sum_or_null(discounted_price()).alias("revenue")]
    if updates:
        aggs.append(F.count(F.lit(1)).alias("updates"))
    return joined.groupBy(*group).agg(*aggs)


def join_nation_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer row with its nation name."""
    t = read_sources(spark, folder)
    return J.join_nation_customer(t["nation"], t["customer"]).select(*J.CUSTOMER_FIELDS, "n_name")


def join_customer_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Nation-tagged customers with the keys of their orders."""
    t = read_sources(spark, folder)
    nc = J.join_nation_customer(t["nation"], t["customer"])
    return J.join_customer_orders(nc, t["orders"]).select(*J.CUSTOMER_FIELDS, "n_name", "o_orderkey")


def join_orders_lineitem(spark: SparkSession, folder: str) -> DataFrame:
    """Every order line denormalised with order key, customer and nation."""
    t = read_sources(spark, folder)
    return J.returned_lines(t, flag=None).select(
        *J.CUSTOMER_FIELDS, "n_name", "o_orderkey", "l_extendedprice", "l_discount")


def join_with_residual(spark: SparkSession, folder: str, residual: str | None = None) -> DataFrame:
    """Nation-customer join with an extra test on every matched pair.

    The default test repeats the key equality, compared by value; pass a SQL
    predicate such as ``"c_acctbal >= 0"`` for another test.
    """
    t = read_sources(spark, folder)
    test = F.expr(residual) if residual else (F.col("n_nationkey") == F.col("c_nationkey"))
    return J.join_nation_customer(t["nation"], t["customer"], residual=test).select(
        *J.CUSTOMER_FIELDS, "n_name")


def join_batch_four_way(spark: SparkSession, folder: str, nation_name: str = NATION_NAME,
                        order_day: str = ORDER_DAY, flag: str = RETURN_FLAG) -> DataFrame:
    """The filtered four-table join, keeping order date, line number and flag."""
    t = read_sources(spark, folder)
    rows = J.returned_lines(t, nation_name=nation_name, order_day=order_day, flag=flag,
                            extra={"orders": ["o_orderdate"],
                                   "lineitem": ["l_linenumber", "l_returnflag"]})
    return rows.select("n_nationkey", "n_name", "c_custkey", "c_name", "c_address", "c_phone",
                       "c_acctbal", "c_comment", "o_orderkey", "o_orderdate", "l_linenumber",
                       "l_extendedprice", "l_discount", "l_returnflag")


def revenue_by_customer(spark: SparkSession, folder: str, nation_name: str = NATION_NAME,
                        order_day: str = ORDER_DAY, flag: str = RETURN_FLAG) -> DataFrame:
    """Final lost revenue per customer of one nation for one order day,
    sorted by the five group columns: the batch truth of the streamed query."""
    t = read_sources(spark, folder)
    rows = J.returned_lines(t, nation_name=nation_name, order_day=order_day, flag=flag)
    return (revenue_by_group(rows, J.EVALUATION_GROUP)
            .select(*J.EVALUATION_GROUP, "revenue")
            .orderBy(*J.EVALUATION_GROUP))


def returned_items_detail(spark: SparkSession, folder: str, orders_since: str = ORDERS_SINCE,
                          flag: str = RETURN_FLAG) -> DataFrame:
    """Joined returned-line rows of all nations for orders since a date."""
    t = read_sources(spark, folder)
    rows = J.returned_lines(t, orders_since=orders_since, flag=flag)
    return rows.select(*J.CUSTOMER_FIELDS, "n_name", "o_orderkey", "l_extendedprice", "l_discount")


def final_totals(rows: DataFrame) -> DataFrame:
    """Final state of the running query: revenue and update count per group."""
    return revenue_by_group(rows, J.CUSTOMER_GROUP, updates=True).select(
        "c_custkey", "c_name", "revenue", "c_acctbal", "n_name", "c_address", "c_phone",
        "c_comment", "updates")


def returned_revenue_day_totals(spark: SparkSession, folder: str, nation_name: str = NATION_NAME,
                                order_day: str = ORDER_DAY, flag: str = RETURN_FLAG) -> DataFrame:
    """Final totals of the one-nation, one-day query (batch form)."""
    t = read_sources(spark, folder)
    return final_totals(J.returned_lines(t, nation_name=nation_name, order_day=order_day, flag=flag))


def returned_revenue_since_totals(spark: SparkSession, folder: str,
                                  orders_since: str = ORDERS_SINCE,
                                  flag: str = RETURN_FLAG) -> DataFrame:
    """Final totals of the all-nations query since a date (batch form)."""
    t = read_sources(spark, folder)
    return final_totals(J.returned_lines(t, orders_since=orders_since, flag=flag))


def revenue_by_nation_since(spark: SparkSession, folder: str, orders_since: str = ORDERS_SINCE,
                            flag: str = RETURN_FLAG) -> DataFrame:
    """Lost revenue, distinct customers and joined lines per nation."""
    t = read_sources(spark, folder)
    rows = J.returned_lines(t, orders_since=orders_since, flag=flag)
    return rows.groupBy("n_nationkey", "n_name").agg(
        F.sum(discounted_price()).alias("revenue"),
        F.countDistinct("c_custkey").alias("customers"),
        F.count(F.lit(1)).alias("lines"))


def returned_revenue_top20(spark: SparkSession, folder: str, orders_since: str = ORDERS_SINCE,
                           flag: str = RETURN_FLAG, top: int = 20) -> DataFrame:
    """The customers with the most lost revenue, ranked 1..top.

    Ordering then limiting plans a per-partition top-k followed by one small
    merge, so no full sort of the groups happens.
    """
    t = read_sources(spark, folder)
    rows = J.returned_lines(t, orders_since=orders_since, flag=flag)
    totals = revenue_by_group(rows, J.CUSTOMER_GROUP).where(F.col("revenue").isNotNull())
    order = [F.col("revenue").desc(), F.col("c_custkey").asc()] + [
        F.col(c).asc_nulls_first() for c in J.CUSTOMER_GROUP if c != "c_custkey"]
    best = totals.orderBy(*order).limit(top)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return best.select(rank.alias("revenue_rank"), "c_custkey", "c_name", "revenue", "c_acctbal",
                       "n_name", "c_address", "c_phone", "c_comment")


def returned_revenue_by_day(spark: SparkSession, folder: str, nation_name: str = NATION_NAME,
                            flag: str = RETURN_FLAG) -> DataFrame:
    """The one-nation query for every order day at once."""
    t = read_sources(spark, folder)
    orders = t["orders"].where(F.col("o_orderdate").isNotNull())
    rows = J.returned_lines({**t, "orders": orders}, nation_name=nation_name, flag=flag,
                            extra={"orders": ["o_orderdate"]})
    return revenue_by_group(rows, ["o_orderdate", *J.EVALUATION_GROUP]).select(
        "o_orderdate", *J.EVALUATION_GROUP, "revenue")


def approx_returned_customers_by_nation(spark: SparkSession, folder: str,
                                        orders_since: str = ORDERS_SINCE,
                                        flag: str = RETURN_FLAG, lg_k: int = 14) -> DataFrame:
    """Distinct customers per nation from a mergeable HLL sketch.

    The sketch keeps exact coupons while a nation has few customers, so small
    counts come out exact; with ``lg_k = 14`` the relative standard error
    of larger counts is under 1%.
    """
    t = read_sources(spark, folder)
    rows = J.returned_lines(t, orders_since=orders_since, flag=flag)
    return rows.groupBy("n_nationkey", "n_name").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("c_custkey", lg_k)).alias("customers"))


QUANTILES = [0.5, 0.9, 0.99]


def approx_revenue_quantiles_by_nation(spark: SparkSession, folder: str,
                                       orders_since: str = ORDERS_SINCE,
                                       flag: str = RETURN_FLAG,
                                       accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of per-customer lost revenue per
    nation, from a mergeable quantile summary with rank error 1/accuracy."""
    t = read_sources(spark, folder)
    rows = J.returned_lines(t, orders_since=orders_since, flag=flag)
    per_customer = (rows.groupBy("n_nationkey", "n_name", "c_custkey")
                    .agg(F.sum(discounted_price()).alias("revenue"))
                    .where(F.col("revenue").isNotNull()))
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    summary = per_customer.groupBy("n_nationkey", "n_name").agg(
        F.percentile_approx("revenue", qs, accuracy).alias("values"),
        F.count(F.lit(1)).alias("customers"))
    return summary.select(
        "n_nationkey", "n_name",
        F.posexplode(F.arrays_zip(qs.alias("q"), F.col("values").alias("v"))).alias("i", "qv"),
        "customers",
    ).select("n_nationkey", "n_name", F.col("qv.q").alias("q"),
             F.col("qv.v").alias("quantile_value"), "customers")
